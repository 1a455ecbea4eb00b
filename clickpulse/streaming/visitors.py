"""Streaming bitmap visitor counts: running counts, repeat records and a latest-count table.

Each view (behaviour field ``pv`` as written) tests and sets its user's bit in its hour's
bitmap. A micro-batch is first reduced to one row per hour and user, with the number of
views, so a user with a million views costs as much as any other. Those rows are then held
against the bitmaps of the open hours, which are kept between batches in a
:class:`VersionedTable`: words of 64 bits, merged with ``bit_or``. The bits of an
hour are also its running total.

An hour closes once the largest event time seen reaches its end; later views for it are
dropped and its bitmap is no longer kept. New views are numbered per hour (event time, then
user id), continuing from the bits already set. Every output is written per batch and
the state that a batch starts from stays readable, so a repeated batch counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.hashing import DEFAULT_BITS, bit_offset
from clickpulse.functions.time import MS_PER_HOUR, tumbling_end_ms
from clickpulse.operators.parse import parse_behavior
from clickpulse.operators.sequence import number_within_groups
from clickpulse.operators.visitors import (
    NUMBERING_BLOCK_MS,
    REPEAT_TAG,
    bit_is_set,
    merged_bitmaps,
    offset_bucket,
    repeated_rows,
    users_by_bit,
    window_bitmaps,
)
from clickpulse.plans.behavior import VIEW
from clickpulse.plans.visitors import COUNT_TABLE, latest_stored_counts
from clickpulse.sources.versions import VersionedTable, read_latest
from clickpulse.streaming.jobs import start_with_handler
from clickpulse.streaming.sinks import write_batch

# Batches whose bits are added one by one before the open hours' bitmaps are written anew.
BITMAP_CHANGES = 8
BITMAPS = "window_end_ms bigint, bucket bigint, bits bigint"


def seed_count_table(spark: SparkSession, store: DataFrame, table: str) -> None:
    """Start the readable count table from the stored counts."""
    counts = VersionedTable(table, COUNT_TABLE)
    counts.write(latest_stored_counts(store).select("window_end_ms", "uv", "updated_at"), -1, counts.latest(spark, -1))


def _update_counts(spark: SparkSession, fresh: DataFrame, table: str, batch_id: int) -> None:
    """Replace the counts of the windows in ``fresh``; readers see all of them change at once."""
    counts = VersionedTable(table, COUNT_TABLE)
    before = counts.latest(spark, batch_id)
    kept = counts.rows(spark, before).join(fresh.select("window_end_ms"), "window_end_ms", "left_anti")
    rows = kept.unionByName(fresh.select("window_end_ms", "uv", F.current_timestamp().alias("updated_at")))
    counts.write(rows.coalesce(1), batch_id, before)


def running_counts_handler(out_dir: str, count_table: str | None = None, bits: int = DEFAULT_BITS):
    """``foreachBatch`` handler of parsed behaviour lines (``valid, event_ms, behavior_raw, user_id``)."""
    state = VersionedTable(f"{out_dir}/bitmaps", BITMAPS, BITMAP_CHANGES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = state.latest(spark, batch_id)
        seen = before.notes[0] if before else None
        timed = batch.where(F.col("valid") & F.col("event_ms").isNotNull()).withColumn("window_end_ms", tumbling_end_ms(F.col("event_ms"), MS_PER_HOUR))
        is_view = F.col("behavior_raw") == F.lit(VIEW)
        if seen is not None:
            is_view &= F.col("window_end_ms") > F.lit(seen)
        per_user = (
            timed.groupBy("window_end_ms", F.when(is_view, F.col("user_id")).alias("user_id"), F.coalesce(is_view, F.lit(False)).alias("is_view"))
            .agg(F.min("event_ms").alias("event_ms"), F.max("event_ms").alias("last_ms"), F.count(F.lit(1)).alias("views"))
            .persist()
        )
        newest = per_user.agg(F.max("last_ms")).first()[0]
        newest = max((t for t in (seen, newest) if t is not None), default=None)
        stored = merged_bitmaps(state.rows(spark, before), "window_end_ms")
        if seen is not None:
            stored = stored.where(F.col("window_end_ms") > F.lit(seen))
        users = users_by_bit(per_user.where("is_view"), lambda user: bit_offset(user, bits), number=F.sum("views"))
        users = users.withColumn("bucket", offset_bucket(F.col("bit_offset"))).join(stored, ["window_end_ms", "bucket"], "left")
        is_new = (F.col("place") == 1) & ~bit_is_set(F.col("bits"), F.col("bit_offset"))
        users = users.withColumn("is_new", is_new).drop("bits").persist()

        repeats = users.withColumn("n", F.col("views") - F.col("is_new").cast("int")).where("n > 0")
        repeats = repeated_rows(repeats, F.col("n")).select("window_end_ms", "user_id", F.lit(REPEAT_TAG).alias("tag"))
        write_batch(repeats, f"{out_dir}/repeats", batch_id)
        new = users.where("is_new")
        bases = stored.groupBy("window_end_ms").agg(F.sum(F.bit_count("bits")).alias("base"))
        numbered = number_within_groups(new.select("window_end_ms", "event_ms", "user_id"), "window_end_ms", ["event_ms", "user_id"], "k", NUMBERING_BLOCK_MS)
        running = numbered.join(bases, "window_end_ms", "left").select(
            "window_end_ms", (F.coalesce("base", F.lit(0)) + F.col("k")).alias("uv"), "user_id"
        )
        write_batch(running, f"{out_dir}/running", batch_id)
        if count_table:
            written = spark.read.schema("window_end_ms bigint, uv bigint, user_id bigint").parquet(f"{out_dir}/running/batch_id={batch_id}")
            _update_counts(spark, written.groupBy("window_end_ms").agg(F.max("uv").alias("uv")), count_table, batch_id)
        changed = window_bitmaps(new)
        if state.whole_is_due(before):
            changed = merged_bitmaps(stored.select("window_end_ms", "bucket", "bits").unionByName(changed), "window_end_ms")
        if newest is not None:
            changed = changed.where(F.col("window_end_ms") > F.lit(newest))
        state.write(changed, batch_id, before, (newest,))
        users.unpersist()
        per_user.unpersist()

    return handle


def start_running_visitors(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    count_table: str | None = None,
    bits: int = DEFAULT_BITS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write running counts to ``<out_dir>/running`` and repeats to ``<out_dir>/repeats``.

    With ``count_table``, also keep the latest count per window there, for
    :func:`read_count_table` at any time.
    """
    rows = parse_behavior(lines).select("valid", "event_ms", "behavior_raw", "user_id")
    return start_with_handler(rows, running_counts_handler(out_dir, count_table, bits), checkpoint, trigger)


def read_count_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete counts: ``window_end_ms, uv, updated_at``."""
    return read_latest(spark, table, COUNT_TABLE)
