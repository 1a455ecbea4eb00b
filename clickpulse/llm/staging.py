"""Helpers shared by the operators: reading tables, saved intermediate tables, row groups."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, which a cluster names in ``spark.checkpoint.dir``.

    Only a local session may go without that setting, and gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local[") and context.master != "local":
                raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
            folder = tempfile.mkdtemp(prefix="clickpulse-checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later steps survive the loss of an executor without running the steps before.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def saved_table(df: DataFrame) -> DataFrame:
    """Like :func:`saved`, as Parquet, so that Spark knows the table's size when it plans joins."""
    path = f"{checkpoint_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split batches that are sorted by integer ``keys`` into one table per key value.

    Holds one group and one batch at a time.
    """
    parts: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for values in columns:
            change[1:] |= values[1:] != values[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            key = tuple(values[start] for values in columns)
            if parts and key != last:
                yield pa.Table.from_batches(parts)
                parts = []
            last = key
            parts.append(batch.slice(start, end - start))
    if parts:
        yield pa.Table.from_batches(parts)


def map_sorted_groups(
    df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.RecordBatch | None], schema: str, partitions: int | None = None
) -> DataFrame:
    """Apply ``function`` to the rows of each key, with the key's rows in one Arrow table.

    Like a grouped map, but many small groups share a batch. Keep groups bounded: split
    large ones with a further key column first. ``partitions`` fixes how many tasks share
    the groups, for rows so large that a task must not get many.
    """

    def run(batches):
        for group in sorted_groups(batches, keys):
            out = function(group)
            if out is not None and out.num_rows:
                yield out

    return df.repartition(*([partitions] if partitions else []), *keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
