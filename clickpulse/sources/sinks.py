"""Table and console sinks for batch results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, sort_within: list[str] | None = None) -> None:
    """Overwrite the Parquet table at ``path`` with ``df``."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def upsert_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for; keep all others.

    Used for the latest-count table keyed by window end: a run rewrites the windows it
    computed and leaves the rest readable as they were.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def print_sink(df: DataFrame, label: str | None = None, n: int = 20, truncate: bool = False) -> StreamingQuery | None:
    """Print a result: ``show`` for a batch frame, the console sink for a stream.

    ``label`` is printed before a batch result and names the streaming query, so two
    outputs of one pipeline (a result and its side output) can be told apart.
    """
    if df.isStreaming:
        writer = df.writeStream.format("console").option("truncate", str(truncate).lower()).option("numRows", str(n))
        if label:
            writer = writer.queryName(label)
        return writer.start()
    if label:
        print(label)
    df.show(n, truncate=truncate)
    return None
