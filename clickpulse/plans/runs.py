"""Runnable jobs: compute a result from the tables under a data folder and write tables.

Each run writes its outputs as Parquet under ``out_dir`` and returns a small summary
dict. Where one run delivers two results (hot items: counts and ranking), the first is
written and read back, so the second does not recompute it and a lost executor does not
send the job back to the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.time import utc_date
from clickpulse.operators.parse import BEHAVIOR_COLUMNS
from clickpulse.plans import access, behavior, marketing, visitors
from clickpulse.sources.sinks import write_table
from clickpulse.sources.tables import access_log_records, behavior_lines, visitor_count_store
from clickpulse.sources.versions import VersionedTable, read_latest


def ingest_behavior(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Typed behaviour rows to ``<out>/behavior``, bad lines to ``<out>/behavior_quarantine``."""
    parsed = behavior.parsed_lines(spark, data_dir)
    write_table(parsed.where(F.col("valid")).select(*BEHAVIOR_COLUMNS, "file_name"), f"{out_dir}/behavior")
    write_table(parsed.where(~F.col("valid")).select("line", "file_name"), f"{out_dir}/behavior_quarantine")
    return {
        "read": behavior_lines(spark, data_dir).count(),
        "valid": spark.read.parquet(f"{out_dir}/behavior").count(),
        "quarantined": spark.read.parquet(f"{out_dir}/behavior_quarantine").count(),
    }


def ingest_access_log(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Typed requests to ``<out>/requests``, bad records to ``<out>/requests_quarantine``."""
    write_table(access.parse_access_log_records(spark, data_dir), f"{out_dir}/requests")
    write_table(access.access_log_bad_lines(spark, data_dir), f"{out_dir}/requests_quarantine")
    return {
        "read": access_log_records(spark, data_dir).count(),
        "valid": spark.read.parquet(f"{out_dir}/requests").count(),
        "quarantined": spark.read.parquet(f"{out_dir}/requests_quarantine").count(),
    }


def _quarantine_lines(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_table(behavior.behavior_bad_lines(spark, data_dir), f"{out_dir}/behavior_quarantine")


def run_page_views(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Hourly views to ``<out>/page_views`` and hourly visitors to ``<out>/unique_visitors``.

    Lines that cannot be parsed go to ``<out>/behavior_quarantine``.
    """
    _quarantine_lines(spark, data_dir, out_dir)
    write_table(behavior.page_views(spark, data_dir), f"{out_dir}/page_views")
    write_table(behavior.unique_visitors(spark, data_dir), f"{out_dir}/unique_visitors")
    return {"hours": spark.read.parquet(f"{out_dir}/page_views").count()}


def run_running_visitors(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """The bitmap visitor job: running counts, repeats and the last count of each hour.

    Every view is judged once. New views go to ``<out>/running_visitors``, repeats to
    ``<out>/repeat_visits``, and each hour's last count to ``<out>/visitor_counts``; counts
    of earlier runs are replaced.
    """
    judged = f"{out_dir}/judged_views"
    write_table(visitors.running_visitors_with_repeats(spark, data_dir), judged)
    stored = spark.read.parquet(judged)
    new = stored.where(F.col("uv").isNotNull()).select("window_end_ms", "uv", "user_id", "event_time")
    write_table(new, f"{out_dir}/running_visitors")
    write_table(stored.where(F.col("uv").isNull()).select("window_end_ms", "user_id", "tag"), f"{out_dir}/repeat_visits")
    write_table(new.groupBy("window_end_ms").agg(F.max("uv").alias("uv")), f"{out_dir}/visitor_counts")
    return {"views": stored.count(), "hours": spark.read.parquet(f"{out_dir}/visitor_counts").count()}


def _by_day(ms_col: str = "window_end_ms"):
    return utc_date(F.col(ms_col)).alias("window_date")


def run_hot_items(spark: SparkSession, data_dir: str, out_dir: str, size_ms: int, slide_ms: int, n: int) -> dict:
    """Item window counts to ``<out>/item_window_counts``, the top-n to ``<out>/hot_items``.

    Both tables are partitioned by the UTC day of the window end and sorted by window end.
    Lines that cannot be parsed go to ``<out>/behavior_quarantine``.
    """
    _quarantine_lines(spark, data_dir, out_dir)
    counts = behavior.item_window_counts(spark, data_dir, size_ms, slide_ms)
    write_table(counts.select("*", _by_day()), f"{out_dir}/item_window_counts", ["window_date"], ["window_end_ms"])
    stored = spark.read.parquet(f"{out_dir}/item_window_counts").drop("window_date")
    ranking = behavior.rank_items(stored, n)
    write_table(ranking.select("*", _by_day()), f"{out_dir}/hot_items", ["window_date"], ["window_end_ms", "rnk"])
    return {"windows": spark.read.parquet(f"{out_dir}/hot_items").select("window_end_ms").distinct().count()}


def run_hot_urls(
    spark: SparkSession, data_dir: str, out_dir: str, size_ms: int, slide_ms: int, n: int, exclude: str
) -> dict:
    """The top-n URLs per window to ``<out>/hot_urls``, partitioned by day of the window end.

    Records that cannot be parsed go to ``<out>/requests_quarantine``.
    """
    write_table(access.access_log_bad_lines(spark, data_dir), f"{out_dir}/requests_quarantine")
    ranking = access.hot_urls(spark, data_dir, size_ms, slide_ms, n, exclude)
    write_table(ranking.select("*", _by_day()), f"{out_dir}/hot_urls", ["window_date"], ["window_end_ms", "rnk"])
    return {"windows": spark.read.parquet(f"{out_dir}/hot_urls").select("window_end_ms").distinct().count()}


def run_channel_counts(spark: SparkSession, data_dir: str, out_dir: str, size_ms: int, slide_ms: int) -> dict:
    """Per-channel window counts to ``<out>/channel_counts``, partitioned by day of the window end."""
    counts = marketing.channel_counts(spark, data_dir, size_ms, slide_ms)
    day = F.to_date(F.substring(F.col("window_end"), 1, 10)).alias("window_date")
    write_table(counts.select("*", day), f"{out_dir}/channel_counts", ["window_date"], ["window_end"])
    return {"rows": spark.read.parquet(f"{out_dir}/channel_counts").count()}


def run_latest_visitor_counts(spark: SparkSession, data_dir: str, table: str) -> dict:
    """Merge this run's hourly bitmap counts into the versioned count table at ``table``.

    The windows that this run computed are replaced, the others stay. Readers
    (:func:`read_visitor_counts`) see the counts before or after the run, never a mixture. When
    the table does not exist yet it starts from the stored count rows.
    """
    counts = VersionedTable(table, visitors.COUNT_TABLE)
    before = counts.latest(spark)
    current = counts.rows(spark, before) if before else visitor_count_store(spark, data_dir)
    fresh = visitors.bitmap_visitors(spark, data_dir)
    merged = visitors.merge_latest_counts(current, fresh).select("window_end_ms", "uv", "updated_at")
    counts.write(merged, before.number + 1 if before else 0, before)
    return {"windows": read_visitor_counts(spark, table).count()}


def read_visitor_counts(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete counts: ``window_end_ms, uv, updated_at``."""
    return read_latest(spark, table, visitors.COUNT_TABLE)
