"""How visitors move through the site, and whether the shop's own tracking sees them.

These jobs read the access log, the second one next to the behaviour files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.time import MS_PER_HOUR, MS_PER_SECOND, floor_div, utc_date
from clickpulse.operators.parse import parse_access_log
from clickpulse.plans.access import dedupe_access_log, kept_without_assets, requests
from clickpulse.plans.behavior import views

VISIT_GAP_S = 1_800
# An item's page, whatever its query string; the digits are the item id.
ITEM_PAGE = r"\A/item/([0-9]+)\.html(?:\?[\s\S]*)?\z"


def page_flow(spark: SparkSession, data_dir: str, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """How often visitors go from one page to the next: ``from_url, to_url, moves``.

    A visitor is an ip, and a visit ends when the next request comes more than ``gap_s``
    seconds later. The first request of a visit is a move from null and the last one a move to
    null. Style sheets, scripts and redelivered messages are left out.
    """
    first_deliveries = parse_access_log(dedupe_access_log(spark, data_dir))
    pages = first_deliveries.where(F.col("valid") & kept_without_assets(F.col("url"))).select(
        "ip", F.struct("event_ms", "record_id", "url").alias("page"), floor_div(F.col("event_ms"), MS_PER_HOUR).alias("hour")
    )
    # A busy ip is followed hour by hour, so that no task holds all of its requests. Its hours
    # are then joined up by their first and last pages.
    in_hour = Window.partitionBy("ip", "hour").orderBy("page")
    followed = pages.withColumn("before", F.lag("page").over(in_hour))
    hours = followed.groupBy("ip", "hour").agg(F.min("page").alias("first"), F.max("page").alias("last"))
    by_hour = Window.partitionBy("ip").orderBy("hour")
    ends = hours.select(
        F.lag("last").over(by_hour).alias("before"), F.col("first").alias("page"), "last", F.lead("hour").over(by_hour).isNull().alias("final")
    )
    leaving = ends.where("final").select(F.col("last").alias("before"), F.lit(None).cast(pages.schema["page"].dataType).alias("page"))
    steps = followed.where(F.col("before").isNotNull()).select("before", "page").unionAll(ends.select("before", "page")).unionAll(leaving)
    move = lambda a, b: F.struct(a.alias("from_url"), b.alias("to_url"))
    nowhere = F.lit(None).cast("string")
    one_visit = F.col("page.event_ms") - F.col("before.event_ms") <= gap_s * MS_PER_SECOND
    moves = F.when(one_visit, F.array(move(F.col("before.url"), F.col("page.url")))).otherwise(
        F.filter(
            F.array(move(F.col("before.url"), nowhere), move(nowhere, F.col("page.url"))),
            lambda m: m["from_url"].isNotNull() | m["to_url"].isNotNull(),
        )
    )
    return steps.select(F.inline(moves)).groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("moves"))


def item_tracking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked views of each item and day next to the requests for its page: ``item_id, view_date, views, requests``.

    An item whose page is requested while it has no views has lost its tracking. Requests of
    all methods count, redelivered ones included.
    """
    tracked = views(spark, data_dir, trimmed=True).select("item_id", "event_ms", F.lit(1).alias("view"), F.lit(0).alias("request"))
    # An id beyond 64 bits is no item's.
    asked_for = F.regexp_extract("url", ITEM_PAGE, 1).try_cast("bigint")
    asked = requests(spark, data_dir).select(asked_for.alias("item_id"), "event_ms", F.lit(0).alias("view"), F.lit(1).alias("request"))
    both = tracked.unionAll(asked.where(F.col("item_id").isNotNull()))
    return both.groupBy("item_id", utc_date(F.col("event_ms")).alias("view_date")).agg(
        F.sum("view").alias("views"), F.sum("request").alias("requests")
    )
