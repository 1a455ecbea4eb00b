"""Jobs over the shop behaviour files: ingestion, hot items, views, visitors by hour and day.

Every job takes the data folder holding ``behavior_lines.parquet`` and returns a DataFrame.
A *view* is a valid line whose behaviour is ``pv``; the hot-item rankings compare the
trimmed behaviour field and the hourly view and visitor counts the field as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.time import MS_PER_HOUR, tumbling_end_ms, utc_date
from clickpulse.operators.parse import BEHAVIOR_COLUMNS, parse_behavior
from clickpulse.operators.ranking import ITEM_REPORT_BOTTOM, ITEM_REPORT_HEADING, ITEM_REPORT_LINE, ITEM_REPORT_TOP, ranking_report, top_n
from clickpulse.operators.sequence import running_max_before
from clickpulse.operators.visitors import distinct_per_window
from clickpulse.operators.windows import sliding_counts, tumbling_counts
from clickpulse.sources.tables import behavior_lines
from clickpulse.sources.topic import HOT_ITEMS_TOPIC, topic_messages

VIEW = "pv"
HOT_ITEMS_SIZE_MS = 3_600_000
HOT_ITEMS_SLIDE_MS = 300_000
HOT_ITEMS_N = 3


def parsed_lines(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    """Every behaviour line with its typed fields and ``valid`` flag."""
    return parse_behavior(behavior_lines(spark, data_dir, ordered))


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_lines(spark, data_dir).where(F.col("valid"))


def views(spark: SparkSession, data_dir: str, trimmed: bool) -> DataFrame:
    """Valid lines whose behaviour is exactly ``pv`` (trimmed, or as written).

    Lines whose time no timestamp can hold lie in no window or day and are left out.
    """
    behavior = F.col("behavior") if trimmed else F.col("behavior_raw")
    return valid_lines(spark, data_dir).where((behavior == F.lit(VIEW)) & F.col("event_ms").isNotNull())


def parse_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour rows, one per valid line occurrence, with the source file name."""
    return valid_lines(spark, data_dir).select(*BEHAVIOR_COLUMNS, "file_name")


def behavior_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: lines that cannot be parsed, exactly as read, with their file."""
    return parsed_lines(spark, data_dir).where(~F.col("valid")).select("line", "file_name")


def item_window_counts(
    spark: SparkSession, data_dir: str, size_ms: int = HOT_ITEMS_SIZE_MS, slide_ms: int = HOT_ITEMS_SLIDE_MS
) -> DataFrame:
    """Views per item and sliding window: ``window_end_ms, item_id, cnt``."""
    # Counting the lines reads only the footers of the files.
    rows = behavior_lines(spark, data_dir).count()
    counts = sliding_counts(views(spark, data_dir, trimmed=True), ["item_id"], "event_ms", size_ms, slide_ms, rows=rows)
    return counts.select("window_end_ms", "item_id", "cnt")


def rank_items(counts: DataFrame, n: int = HOT_ITEMS_N) -> DataFrame:
    return top_n(counts, "window_end_ms", "item_id", n).select("window_end_ms", "rnk", "item_id", "cnt")


def hot_items(
    spark: SparkSession,
    data_dir: str,
    size_ms: int = HOT_ITEMS_SIZE_MS,
    slide_ms: int = HOT_ITEMS_SLIDE_MS,
    n: int = HOT_ITEMS_N,
) -> DataFrame:
    """The ``n`` most viewed items per sliding window: ``window_end_ms, rnk, item_id, cnt``."""
    return rank_items(item_window_counts(spark, data_dir, size_ms, slide_ms), n)


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's top-three items as the fixed-layout text report."""
    return ranking_report(
        hot_items(spark, data_dir), "item_id", ITEM_REPORT_TOP, ITEM_REPORT_HEADING, ITEM_REPORT_LINE, ITEM_REPORT_BOTTOM
    )


def hot_items_with_ties(spark: SparkSession, data_dir: str, n: int = HOT_ITEMS_N) -> DataFrame:
    """Items whose rank (1 + items with more views) is at most ``n``, ties kept."""
    ranked = top_n(item_window_counts(spark, data_dir), "window_end_ms", "item_id", n, ties=True)
    return ranked.select("window_end_ms", "item_id", "rnk", "cnt")


def hot_categories(spark: SparkSession, data_dir: str, n: int = HOT_ITEMS_N) -> DataFrame:
    """The ``n`` most viewed categories per sliding hour: ``window_end_ms, rnk, category_id, cnt``."""
    counts = sliding_counts(
        views(spark, data_dir, trimmed=True), ["category_id"], "event_ms", HOT_ITEMS_SIZE_MS, HOT_ITEMS_SLIDE_MS
    )
    return top_n(counts, "window_end_ms", "category_id", n).select("window_end_ms", "rnk", "category_id", "cnt")


def daily_hot_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most viewed items per UTC day: ``view_date, rnk, item_id, cnt``."""
    daily = (
        views(spark, data_dir, trimmed=True)
        .groupBy(utc_date(F.col("event_ms")).alias("view_date"), "item_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return top_n(daily, "view_date", "item_id", n).select("view_date", "rnk", "item_id", "cnt")


def hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views (field as written) with their hourly ``window_end_ms``."""
    return views(spark, data_dir, trimmed=False).withColumn(
        "window_end_ms", tumbling_end_ms(F.col("event_ms"), MS_PER_HOUR)
    )


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per UTC hour: ``window_end_ms, metric ('pv'), cnt``."""
    counts = tumbling_counts(views(spark, data_dir, trimmed=False), [], "event_ms", MS_PER_HOUR)
    return counts.select("window_end_ms", F.lit(VIEW).alias("metric"), "cnt")


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct viewers per UTC hour: ``window_end_ms, uv``."""
    return distinct_per_window(hourly_views(spark, data_dir), "window_end_ms", "user_id", "uv")


def daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers and views per UTC day: ``view_date, uv, views``."""
    daily = views(spark, data_dir, trimmed=False).select(utc_date(F.col("event_ms")).alias("view_date"), "user_id")
    per_user = daily.groupBy("view_date", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("view_date").agg(
        F.count(F.lit(1)).alias("uv"), F.sum("n").cast("bigint").alias("views")
    )


def behavior_mix_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per UTC hour and trimmed behaviour text: ``window_end_ms, behavior, cnt``."""
    dated = valid_lines(spark, data_dir).where(F.col("event_ms").isNotNull())
    counts = tumbling_counts(dated, ["behavior"], "event_ms", MS_PER_HOUR)
    return counts.select("window_end_ms", "behavior", "cnt")


def hot_visitors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` users with most views per UTC hour: ``window_end_ms, rnk, user_id, cnt``."""
    counts = tumbling_counts(views(spark, data_dir, trimmed=False), ["user_id"], "event_ms", MS_PER_HOUR)
    return top_n(counts, "window_end_ms", "user_id", n).select("window_end_ms", "rnk", "user_id", "cnt")


def behavior_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per behaviour file: lines, valid, invalid, views and the valid event-time range."""
    parsed = parsed_lines(spark, data_dir)
    is_view = F.col("valid") & (F.col("behavior") == F.lit(VIEW))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(is_view).alias("views"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
    )


def item_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items listed under two or more categories: ``item_id, categories, lines``."""
    per_pair = valid_lines(spark, data_dir).groupBy("item_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    per_item = per_pair.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("int").alias("categories"), F.sum("n").cast("bigint").alias("lines")
    )
    return per_item.where(F.col("categories") >= 2)


def late_views(spark: SparkSession, data_dir: str, block_rows: int = 1 << 20) -> DataFrame:
    """Views whose event time is behind the latest valid event time earlier in table order.

    Returns ``line, file_name, event_time, seen, lateness_ms``. ``seen`` is a running
    maximum over the valid lines in table order, computed block by block in parallel.
    """
    parsed = parsed_lines(spark, data_dir, ordered=True).select(
        "line", "file_name", "src_file", "src_row", "valid", "behavior", "event_ms", "event_time"
    )
    scanned = running_max_before(
        parsed, ["src_file", "src_row"], "event_ms", "seen_ms", block_rows=block_rows, position_col="src_row"
    )
    late = scanned.where(
        F.col("valid") & (F.col("behavior") == F.lit(VIEW)) & (F.col("event_ms") < F.col("seen_ms"))
    )
    return late.select(
        "line",
        "file_name",
        "event_time",
        F.timestamp_millis(F.col("seen_ms")).alias("seen"),
        (F.col("seen_ms") - F.col("event_ms")).alias("lateness_ms"),
    )


__all__ = [
    "behavior_bad_lines",
    "behavior_file_summary",
    "behavior_mix_hourly",
    "daily_hot_items",
    "daily_unique_visitors",
    "hot_categories",
    "hot_items",
    "hot_items_report",
    "hot_items_with_ties",
    "hot_visitors",
    "item_category_conflicts",
    "item_window_counts",
    "late_views",
    "page_views",
    "parse_behavior_lines",
    "publish_behavior_lines",
    "unique_visitors",
]


def publish_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages the behaviour loader writes to the hot-items topic: one per line, bad ones too."""
    return topic_messages(behavior_lines(spark, data_dir), HOT_ITEMS_TOPIC)
