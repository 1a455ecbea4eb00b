"""Readers for the clickstream tables, stored as Parquet under one data folder.

``<data_dir>/<name>.parquet`` holds each table. Readers select only the columns a job
needs, so the scan's ``ReadSchema`` stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BEHAVIOR_LINES = "behavior_lines"
ACCESS_LOG_RECORDS = "access_log_records"
MARKETING_EVENTS = "marketing_events"
VISITOR_COUNT_STORE = "visitor_count_store"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The whole table ``name`` under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def with_table_order(df: DataFrame) -> DataFrame:
    """Add ``src_file`` and ``src_row``: the position of each row in its Parquet file.

    Together they give the table order (the order in which the rows were written) without a
    global sort: the reader fills them from file metadata.
    """
    return df.select("*", F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.row_index").alias("src_row"))


def behavior_lines(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    """Raw behaviour CSV lines: ``line, file_name`` (plus the table order when ``ordered``)."""
    df = read_table(spark, data_dir, BEHAVIOR_LINES)
    return with_table_order(df) if ordered else df


def access_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumed access-log messages: ``record_id, topic_partition, broker_time, line``."""
    return read_table(spark, data_dir, ACCESS_LOG_RECORDS)


def marketing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-marketing events: ``user_id, behavior, channel, event_time``."""
    return read_table(spark, data_dir, MARKETING_EVENTS)


def visitor_count_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hourly visitor counts: ``window_end_ms, uv, updated_at`` (one row per write)."""
    return read_table(spark, data_dir, VISITOR_COUNT_STORE)
