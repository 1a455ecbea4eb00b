"""What users do over time: sessions, purchases after views, returning visitors, installs.

Each job follows one user or device through the whole input. All of them combine rows per
user before anything is ordered, so a very active user costs a task no more than the
distinct seconds or days of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.time import utc_date
from clickpulse.plans.behavior import VIEW, valid_lines, views
from clickpulse.plans.marketing import UNINSTALL, events

CART = "cart"
BUY = "buy"
SESSION_GAP_S = 1_800
INSTALL = "INSTALL"
PURCHASE = "PURCHASE"
# Sent by devices that hide their id.
HIDDEN_DEVICE = "00000000-0000-0000-0000-000000000000"


def user_sessions(spark: SparkSession, data_dir: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Visits of each user: ``user_id, session_start, session_end, events, views, purchases, items``.

    A session ends when the user's next line comes more than ``gap_s`` seconds later. Times
    are epoch seconds and ``items`` counts the distinct items among all lines.
    """
    per_second = (
        valid_lines(spark, data_dir)
        .groupBy("user_id", "event_s", "item_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("behavior") == VIEW).alias("views"),
            F.count_if(F.col("behavior") == BUY).alias("purchases"),
        )
    )
    in_order = Window.partitionBy("user_id").orderBy("event_s")
    # A gap too long for a 64-bit number is a gap as well.
    gap = F.try_subtract(F.col("event_s"), F.lag("event_s").over(in_order))
    starts = F.when(F.coalesce(gap > gap_s, F.lit(True)), F.col("event_s"))
    seconds = per_second.select("user_id", "event_s").distinct().withColumn("starts", starts)
    sessions = seconds.select("user_id", "event_s", F.max("starts").over(in_order).alias("session_start"))
    per_item = (
        per_second.join(sessions, ["user_id", "event_s"])
        .groupBy("user_id", "session_start", "item_id")
        .agg(F.max("event_s").alias("last"), *[F.sum(c).alias(c) for c in ("events", "views", "purchases")])
    )
    return per_item.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"),
        *[F.sum(c).alias(c) for c in ("events", "views", "purchases")],
        F.count(F.lit(1)).alias("items"),
    )


def item_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers of each item and how many put it in the cart or bought it: ``item_id, viewers, carted, bought``.

    A cart or buy line counts when it is at or after the user's first view of the item.
    """
    at = lambda behavior: F.when(F.col("behavior") == behavior, F.col("event_s"))
    per_user = (
        valid_lines(spark, data_dir)
        .groupBy("item_id", "user_id")
        .agg(F.min(at(VIEW)).alias("viewed"), F.max(at(CART)).alias("carted"), F.max(at(BUY)).alias("bought"))
        .where(F.col("viewed").isNotNull())
    )
    return per_user.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if(F.col("carted") >= F.col("viewed")).alias("carted"),
        F.count_if(F.col("bought") >= F.col("viewed")).alias("bought"),
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that users put in the cart and did not buy afterwards: ``user_id, item_id, carted_at``.

    ``carted_at`` is the user's latest cart line for the item, in epoch seconds. A purchase in
    the same second counts as one afterwards.
    """
    at = lambda behavior: F.max(F.when(F.col("behavior") == behavior, F.col("event_s")))
    return (
        valid_lines(spark, data_dir)
        .where(F.col("behavior").isin(CART, BUY))
        .groupBy("user_id", "item_id")
        .agg(at(CART).alias("carted_at"), at(BUY).alias("bought_at"))
        .where(F.col("carted_at").isNotNull() & (F.col("bought_at").isNull() | (F.col("bought_at") < F.col("carted_at"))))
        .drop("bought_at")
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors by the UTC day they first came and the day they viewed: ``first_date, view_date, users``."""
    days = views(spark, data_dir, trimmed=False).select("user_id", utc_date(F.col("event_ms")).alias("view_date")).distinct()
    first = F.min("view_date").over(Window.partitionBy("user_id"))
    return days.withColumn("first_date", first).groupBy("first_date", "view_date").agg(F.count(F.lit(1)).alias("users"))


def channel_install_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices each channel won per UTC day, and how many later bought or uninstalled.

    Returns ``install_date, channel, devices, buyers, leavers``. A device belongs to the
    channel of its earliest install with a channel, on ties the smallest; device ids are
    compared without letter case.
    """
    at = lambda behavior: F.when(F.col("behavior") == behavior, F.col("event_ms"))
    named = events(spark, data_dir).withColumn("device", F.lower("user_id")).where(F.col("device") != HIDDEN_DEVICE)
    install = F.when((F.col("behavior") == INSTALL) & F.col("channel").isNotNull(), F.struct("event_ms", "channel"))
    devices = (
        named.groupBy("device")
        .agg(F.min(install).alias("install"), F.max(at(PURCHASE)).alias("bought"), F.max(at(UNINSTALL)).alias("left"))
        .where(F.col("install").isNotNull())
    )
    return devices.groupBy(utc_date(F.col("install.event_ms")).alias("install_date"), F.col("install.channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_if(F.col("bought") >= F.col("install.event_ms")).alias("buyers"),
        F.count_if(F.col("left") >= F.col("install.event_ms")).alias("leavers"),
    )
