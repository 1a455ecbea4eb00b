"""Hourly page views kept in a table that grows by one folder of behaviour files at a time.

Lines arrive late, so a day's folder also has views of earlier hours. A load counts only its own
folder and adds its hours to the table, next to what earlier loads found for the same hours;
the current count of an hour is the sum. Nothing that was loaded is counted again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.time import MS_PER_HOUR, tumbling_end_ms
from clickpulse.operators.parse import parse_behavior
from clickpulse.plans.behavior import VIEW
from clickpulse.session import checkpoint_root
from clickpulse.sources.sinks import upsert_partitions
from clickpulse.sources.tables import behavior_lines
from clickpulse.sources.versions import VersionedTable

# Views of an hour by the folder they came from; a null hour marks a folder that was loaded.
LOADED_HOURS = "folder string, window_end_ms bigint, cnt bigint"
# Loads that are added to the table before all of it is written anew.
LOADS_PER_REWRITE = 30


def folder_of(file_name: Column) -> Column:
    """A file's folder: its name up to the last slash, empty without one."""
    return F.regexp_extract(file_name, r"\A([\s\S]*)/", 1)


def _table(out_dir: str) -> VersionedTable:
    return VersionedTable(f"{out_dir}/page_views_by_folder", LOADED_HOURS, changes=LOADS_PER_REWRITE)


def load_folder(spark: SparkSession, data_dir: str, folder: str, out_dir: str) -> bool:
    """Add the views of one folder to the table under ``out_dir``; ``False`` if it was loaded before.

    Lines that cannot be parsed go to ``<out_dir>/quarantine``, partitioned by folder. Readers of
    :func:`loaded_page_views` see the counts before the load or after it. A load that failed
    is simply run again.
    """
    table = _table(out_dir)
    before = table.latest(spark)
    loaded = table.rows(spark, before)
    if not loaded.where(F.col("folder") == folder).isEmpty():
        return False
    lines = behavior_lines(spark, data_dir).where(F.col("file_name").startswith(folder) & (folder_of(F.col("file_name")) == folder))
    parsed = parse_behavior(lines)
    upsert_partitions(parsed.where(~F.col("valid")).select("line", "file_name", F.lit(folder).alias("folder")), f"{out_dir}/quarantine", ["folder"])
    counts = (
        parsed.where(F.col("valid") & (F.col("behavior_raw") == VIEW) & F.col("event_ms").isNotNull())
        .groupBy(tumbling_end_ms(F.col("event_ms"), MS_PER_HOUR).alias("window_end_ms"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.lit(folder).alias("folder"), "window_end_ms", "cnt")
    )
    new = counts.unionAll(spark.createDataFrame([(folder, None, 0)], LOADED_HOURS))
    table.write(loaded.unionAll(new) if table.whole_is_due(before) else new, before.number + 1 if before else 0, before)
    return True


def loaded_page_views(spark: SparkSession, out_dir: str) -> DataFrame:
    """Views per hour from all loads: ``window_end_ms, cnt, first_cnt, runs``.

    ``first_cnt`` is what the first folder with views of the hour had, and ``runs`` the number
    of folders that had any. Folders count in the order of their names, in whatever order
    they were loaded.
    """
    table = _table(out_dir)
    hours = table.rows(spark, table.latest(spark)).where(F.col("window_end_ms").isNotNull())
    return hours.groupBy("window_end_ms").agg(
        F.sum("cnt").alias("cnt"), F.min_by("cnt", "folder").alias("first_cnt"), F.count(F.lit(1)).alias("runs")
    )


def page_views_daily_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every folder that is not in the table yet, in order, and return the hourly counts.

    Without ``out_dir`` the table is a new one in the shared checkpoint folder.
    """
    out_dir = out_dir or f"{checkpoint_root(spark)}/page-views-{uuid.uuid4().hex}"
    folders = behavior_lines(spark, data_dir).select(folder_of(F.col("file_name")).alias("folder")).distinct()
    # One row per day of files.
    for row in folders.orderBy("folder").collect():
        load_folder(spark, data_dir, row["folder"], out_dir)
    return loaded_page_views(spark, out_dir)
