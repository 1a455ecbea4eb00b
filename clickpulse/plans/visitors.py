"""Hourly visitor jobs: the hashed-bitmap count, its running form and repeats, sketches.

Views here are valid behaviour lines whose behaviour field, as written, is ``pv``; hourly
windows are UTC hours named by their end in epoch milliseconds. The bitmap method sets
bit ``bit_offset(user_id)`` of an hourly 2^29-bit bitmap, so it can only undercount.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.hashing import DEFAULT_BITS, DEFAULT_SEED, bit_offset
from clickpulse.functions.time import MS_PER_HOUR, tumbling_end_ms, utc_date, utc_date_text
from clickpulse.operators.approx import distinct_sketch, heavy_hitters, sketch_estimate
from clickpulse.operators.visitors import (
    bitmap_distinct,
    lost_visitors,
    merged_bitmaps,
    numbered_views,
    repeat_views,
    running_counts,
    window_bitmaps,
)
from clickpulse.plans.behavior import hourly_views, views
from clickpulse.session import checkpoint_root
from clickpulse.sources.tables import visitor_count_store

SMALL_BITS = 64
# Columns of the count table that runs and streams keep up to date.
COUNT_TABLE = "window_end_ms bigint, uv bigint, updated_at timestamp"


def offset_of(bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED):
    """The bit-offset function for a bitmap of ``bits`` bits and multiplier ``seed``."""
    return lambda user_id: bit_offset(user_id, bits, seed)


def bitmap_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly views: ``window_end_ms, user_id, event_ms``."""
    return hourly_views(spark, data_dir).select("window_end_ms", "user_id", "event_ms")


def visitor_bit_offsets(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each distinct viewer's bit position: ``user_id, bit_offset``."""
    users = views(spark, data_dir, trimmed=False).select("user_id").distinct()
    return users.select("user_id", bit_offset(F.col("user_id"), bits, seed).alias("bit_offset"))


def bitmap_visitors(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """Distinct bit offsets among each hour's viewers: ``window_end_ms, uv``."""
    return bitmap_distinct(bitmap_views(spark, data_dir), offset_of(bits))


def bitmap_visitors_small(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bitmap count with a 64-bit bitmap, where collisions are frequent."""
    return bitmap_visitors(spark, data_dir, SMALL_BITS)


def running_visitors(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """One row per view that sets a new bit: ``window_end_ms, uv, user_id, event_time``.

    Views are taken per hour by event time, then user id; ``uv`` is the running count.
    """
    counts = running_counts(bitmap_views(spark, data_dir), offset_of(bits))
    return counts.select("window_end_ms", "uv", "user_id", F.timestamp_millis("event_ms").alias("event_time"))


def repeat_visits(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """One row per view whose bit was already set in its hour: ``window_end_ms, user_id, tag``."""
    return repeat_views(bitmap_views(spark, data_dir), offset_of(bits))


def running_visitors_with_repeats(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """Every view as a running count or a repeat: ``window_end_ms, event_time, user_id, uv, tag``."""
    numbered = numbered_views(bitmap_views(spark, data_dir), offset_of(bits))
    return numbered.select("window_end_ms", F.timestamp_millis("event_ms").alias("event_time"), "user_id", "uv", "tag")


def bitmap_lost_visitors(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """Viewers the bitmap misses in an hour: ``window_end_ms, user_id, bit_offset``."""
    return lost_visitors(bitmap_views(spark, data_dir), offset_of(bits))


def write_visitor_bitmaps(spark: SparkSession, data_dir: str, table: str, bits: int = DEFAULT_BITS) -> None:
    """Write each hour's visitor bitmap to ``table``: ``window_end_ms, bucket, bits``, 64 bits a row."""
    users = bitmap_views(spark, data_dir).select("window_end_ms", "user_id").distinct()
    offsets = users.select("window_end_ms", bit_offset(F.col("user_id"), bits).alias("bit_offset"))
    window_bitmaps(offsets).write.mode("overwrite").parquet(table)


def bitmap_rollup(bitmaps: DataFrame) -> DataFrame:
    """Visitors per UTC date and over all, from stored hourly bitmaps alone: ``period, uv``.

    A visitor of several hours or days counts once in each period.
    """
    day = utc_date(F.col("window_end_ms") - F.lit(MS_PER_HOUR)).cast("string")
    days = merged_bitmaps(bitmaps.withColumn("period", day), "period")
    total = merged_bitmaps(days.withColumn("all", F.lit("all")), "all").withColumnRenamed("all", "period")
    return days.unionByName(total).groupBy("period").agg(F.sum(F.bit_count("bits")).alias("uv"))


def bitmap_visitor_rollup(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the hourly visitor bitmaps, then count days and the whole period from them.

    Without ``table`` the bitmaps go to a folder of their own under the checkpoint folder.
    """
    table = table or f"{checkpoint_root(spark)}/visitor-bitmaps-{uuid.uuid4().hex}"
    write_visitor_bitmaps(spark, data_dir, table)
    return bitmap_rollup(spark.read.parquet(table))


def visitor_metrics_hourly(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """Per hour: views, exact visitors, bitmap visitors and repeats side by side.

    Three plain aggregates (per user, per bit, per hour) instead of distinct aggregates, so
    the plan has no row expansion, every step combines before it shuffles, and the bit
    offset is computed once per (hour, user).
    """
    per_user = (
        bitmap_views(spark, data_dir)
        .groupBy("window_end_ms", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("bit_offset", bit_offset(F.col("user_id"), bits))
    )
    per_bit = per_user.groupBy("window_end_ms", "bit_offset").agg(
        F.sum("n").alias("views"), F.count(F.lit(1)).alias("users")
    )
    per_hour = per_bit.groupBy("window_end_ms").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.sum("users").cast("bigint").alias("exact_uv"),
        F.count(F.lit(1)).alias("bitmap_uv"),
    )
    return per_hour.select("*", (F.col("views") - F.col("bitmap_uv")).alias("repeats"))


def latest_stored_counts(store: DataFrame) -> DataFrame:
    """The current value per window of the stored count table: the row with the latest write."""
    return (
        store.groupBy("window_end_ms")
        .agg(F.max(F.struct("updated_at", "uv")).alias("latest"))
        .select("window_end_ms", F.col("latest.uv").alias("uv"), F.col("latest.updated_at").alias("updated_at"))
    )


def merge_latest_counts(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert ``fresh`` (``window_end_ms, uv``) into the stored counts, one row per window.

    Windows in ``fresh`` take its count with the current time as ``updated_at``; the other
    windows keep their latest stored row.
    """
    current = latest_stored_counts(store)
    replaced = fresh.select("window_end_ms", "uv", F.current_timestamp().alias("updated_at"))
    kept = current.join(fresh.select("window_end_ms"), "window_end_ms", "left_anti")
    return kept.unionByName(replaced)


def latest_visitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's hourly bitmap counts merged into the stored count table."""
    return merge_latest_counts(visitor_count_store(spark, data_dir), bitmap_visitors(spark, data_dir))


def approx_unique_visitors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct viewers per UTC hour (HyperLogLog++): ``window_end_ms, uv_est``."""
    return hourly_views(spark, data_dir).groupBy("window_end_ms").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("uv_est")
    )


def hourly_visitor_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mergeable HLL sketch of the viewers per UTC hour: ``window_end_ms, day, sketch``."""
    hourly = hourly_views(spark, data_dir).withColumn(
        "day", utc_date_text(F.col("window_end_ms") - F.lit(MS_PER_HOUR))
    )
    return distinct_sketch(hourly, ["window_end_ms", "day"], "user_id")


def approx_visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per UTC day and over all days, from the hourly sketches."""
    # One rollup gives a row per day and a grand-total row (day null) from the same sketches.
    rolled = hourly_visitor_sketches(spark, data_dir).rollup("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    return rolled.select(
        F.coalesce(F.col("day"), F.lit("all")).alias("period"), sketch_estimate().cast("bigint").alias("uv_est")
    )


def approx_hot_items(spark: SparkSession, data_dir: str, support: float = 0.01, error: float = 0.0025) -> DataFrame:
    """Items with at least ``support`` of an hour's views: ``window_end_ms, item_id, est_cnt``.

    Views are compared on the trimmed behaviour, as in the hot-items ranking.
    """
    hourly = views(spark, data_dir, trimmed=True).select(
        tumbling_end_ms(F.col("event_ms"), MS_PER_HOUR).alias("window_end_ms"), "item_id"
    )
    return heavy_hitters(hourly, "window_end_ms", "item_id", support, error)
