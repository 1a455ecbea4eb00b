"""Jobs over the app-marketing events: activity per channel, devices, data quality.

Every job takes the data folder holding ``marketing_events.parquet``. Channels and
behaviours are grouped by their exact text; rows without a channel are left out of the
per-channel jobs, and uninstalls (``UNINSTALL`` exactly) are left out of the activity counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.time import MS_PER_HOUR, session_is_utc, tumbling_end_ms, utc_date, utc_text
from clickpulse.operators.ranking import top_n
from clickpulse.operators.windows import sliding_counts, window_start_ms
from clickpulse.operators.sequence import running_max_before
from clickpulse.sources.tables import marketing_events, with_table_order

CHANNEL_SIZE_MS = 3_600_000
CHANNEL_SLIDE_MS = 5_000
UNINSTALL = "UNINSTALL"
# Behaviour values the tracker defines.
KNOWN_BEHAVIORS = ["INSTALL", "DOWNLOAD", "PURCHASE", "UNINSTALL"]
# Sketch size for distinct devices: 2^14 registers, about 0.8 % standard error.
SKETCH_LG_K = 14


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events with ``event_ms`` (epoch milliseconds of event_time)."""
    return marketing_events(spark, data_dir).withColumn("event_ms", F.unix_millis(F.col("event_time")))


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that count as channel activity: a channel, and not an uninstall."""
    return events(spark, data_dir).where(
        F.col("channel").isNotNull() & ~F.col("behavior").eqNullSafe(F.lit(UNINSTALL))
    )


def _with_window_text(counts: DataFrame, size_ms: int) -> DataFrame:
    utc = session_is_utc(counts.sparkSession)
    return counts.select(
        utc_text(window_start_ms(F.col("window_end_ms"), size_ms), utc).alias("window_start"),
        utc_text(F.col("window_end_ms"), utc).alias("window_end"),
        "*",
    )


def channel_counts(
    spark: SparkSession, data_dir: str, size_ms: int = CHANNEL_SIZE_MS, slide_ms: int = CHANNEL_SLIDE_MS
) -> DataFrame:
    """Events per channel and sliding window: ``window_start, window_end, channel, behavior, cnt``.

    ``behavior`` is always the empty string: the count is per channel only.
    """
    counts = sliding_counts(activity(spark, data_dir), ["channel"], "event_ms", size_ms, slide_ms)
    return _with_window_text(counts, size_ms).select(
        "window_start", "window_end", "channel", F.lit("").alias("behavior"), "cnt"
    )


def channel_behavior_counts(
    spark: SparkSession, data_dir: str, size_ms: int = CHANNEL_SIZE_MS, slide_ms: int = CHANNEL_SLIDE_MS
) -> DataFrame:
    """Events per channel, behaviour and sliding window, same columns as :func:`channel_counts`."""
    counts = sliding_counts(activity(spark, data_dir), ["channel", "behavior"], "event_ms", size_ms, slide_ms)
    return _with_window_text(counts, size_ms).select("window_start", "window_end", "channel", "behavior", "cnt")


def channel_ranking(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` busiest channels per sliding window: ``window_end_ms, rnk, channel, cnt``."""
    counts = sliding_counts(activity(spark, data_dir), ["channel"], "event_ms", CHANNEL_SIZE_MS, CHANNEL_SLIDE_MS)
    return top_n(counts, "window_end_ms", "channel", n).select("window_end_ms", "rnk", "channel", "cnt")


def channel_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC day, channel and behaviour, uninstalls included."""
    with_channel = events(spark, data_dir).where(F.col("channel").isNotNull())
    return with_channel.groupBy(utc_date(F.col("event_ms")).alias("event_date"), "channel", "behavior").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def dedupe_marketing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct event row (nulls equal to nulls)."""
    return marketing_events(spark, data_dir).select("user_id", "behavior", "channel", "event_time").distinct()


def _devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows with a device id, the id folded to lower case."""
    return activity(spark, data_dir).where(F.col("user_id").isNotNull()).withColumn(
        "device", F.lower(F.col("user_id"))
    )


def channel_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices and events per channel and UTC hour: ``window_end_ms, channel, users, events``."""
    per_device = (
        _devices(spark, data_dir)
        .select(tumbling_end_ms(F.col("event_ms"), MS_PER_HOUR).alias("window_end_ms"), "channel", "device")
        .groupBy("window_end_ms", "channel", "device")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_device.groupBy("window_end_ms", "channel").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").cast("bigint").alias("events")
    )


def approx_channel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per UTC day and channel, from fixed-size HLL sketches."""
    return (
        _devices(spark, data_dir)
        .groupBy(utc_date(F.col("event_ms")).alias("event_date"), "channel")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("device", SKETCH_LG_K)).alias("users_est"))
    )


def marketing_event_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: rows, missing devices or channels, unexpected behaviours and exact repeats."""
    day = events(spark, data_dir).withColumn("event_date", utc_date(F.col("event_ms")))
    # Collapse identical rows first: each distinct row contributes its copies minus one.
    copies = day.groupBy("event_date", "user_id", "behavior", "channel", "event_time").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return copies.groupBy("event_date").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("user_id").isNull(), F.col("copies")).otherwise(0)).cast("bigint").alias("null_user"),
        F.sum(F.when(F.col("channel").isNull(), F.col("copies")).otherwise(0)).cast("bigint").alias("null_channel"),
        F.sum(F.when(~F.col("behavior").isin(KNOWN_BEHAVIORS), F.col("copies")).otherwise(0))
        .cast("bigint")
        .alias("other_behavior"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
    )


def late_marketing_events(spark: SparkSession, data_dir: str, block_rows: int = 1 << 20) -> DataFrame:
    """Events whose time is behind the latest event time of the rows before them in table order.

    Every row counts towards ``seen`` (an uninstall or a row without channel too, as they
    all move the channel stream's event time). Returns ``user_id, behavior, channel,
    event_time, seen, lateness_ms``; the running maximum is scanned in parallel blocks.
    """
    ordered = with_table_order(marketing_events(spark, data_dir)).withColumn(
        "event_ms", F.unix_millis(F.col("event_time"))
    )
    scanned = running_max_before(ordered, ["src_file", "src_row"], "event_ms", "seen_ms", "src_row", block_rows)
    late = scanned.where(F.col("event_ms") < F.col("seen_ms"))
    return late.select(
        "user_id",
        "behavior",
        "channel",
        "event_time",
        F.timestamp_millis(F.col("seen_ms")).alias("seen"),
        (F.col("seen_ms") - F.col("event_ms")).alias("lateness_ms"),
    )
