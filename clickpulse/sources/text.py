"""Plain-text line sources, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per line of the text files at ``path``: ``line, file_name``.

    ``file_name`` is the full path of the file. Streaming picks up each new file once; the
    checkpoint of the query that consumes it records which files were read.
    """
    if streaming:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.load(path)
    else:
        df = spark.read.text(path)
    return df.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"))
