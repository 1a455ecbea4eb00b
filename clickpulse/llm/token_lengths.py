"""Token totals for every context limit, from one exact histogram of document lengths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.staging import read_table, saved
from clickpulse.llm.tokens import default_tokenizer_path, encode_text, load_encoder
from clickpulse.udf_shipping import ship_by_value

# Neighbouring lengths summed together first, so that no step orders all lengths at once.
BLOCK_LENGTHS = 1024


def _count_tokens(tokenizer_path: str):
    def run(batches):
        encoder = load_encoder(tokenizer_path)
        for batch in batches:
            counts = [len(encode_text(encoder, text or "")) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(counts, dtype=np.int64))], names=["n_tokens"])

    return run


def length_histogram(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Documents per exact encoded length: ``n_tokens, documents``. A null text has length 0."""
    ship_by_value()
    lengths = docs.select(text_col).mapInArrow(_count_tokens(tokenizer_path), "n_tokens bigint")
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit costs, for every limit at which the answer changes.

    One row per length that occurs, taken as the limit: ``context_limit``, ``documents``
    (of exactly this length), ``longer_documents``, ``longer_tokens`` (their total length),
    ``kept_tokens`` (the corpus total when longer documents are truncated), ``total_tokens``
    and ``quantile`` (share of documents that fit). Between two rows, ``longer_documents``
    and ``longer_tokens`` hold from the lower row, and ``kept_tokens`` grows by
    ``longer_documents`` a token. An empty table gives no rows.
    """
    sized = histogram.withColumn("tokens", F.col("n_tokens") * F.col("documents")).withColumn(
        "block", F.expr(f"n_tokens div {BLOCK_LENGTHS}")
    )
    blocks = sized.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum("tokens").alias("block_tokens"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = blocks.select(
        "block",
        F.coalesce(F.sum("block_documents").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("block_tokens").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("block_documents").over(everything).alias("all_documents"),
        F.sum("block_tokens").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = (
        sized.withColumn("near_documents", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
        .withColumn("near_tokens", F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
        .join(carried, "block")
        .withColumn("longer_documents", F.col("near_documents") + F.col("later_documents"))
        .withColumn("longer_tokens", F.col("near_tokens") + F.col("later_tokens"))
    )
    return summed.select(
        F.col("n_tokens").alias("context_limit"),
        "documents",
        "longer_documents",
        "longer_tokens",
        (F.col("all_tokens") - F.col("longer_tokens") + F.col("longer_documents") * F.col("n_tokens")).alias("kept_tokens"),
        F.col("all_tokens").alias("total_tokens"),
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("quantile"),
    )


def token_context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of ``documents`` for every context limit."""
    docs = read_table(spark, data_dir, "documents")
    return context_limits(saved(length_histogram(docs, default_tokenizer_path())))
