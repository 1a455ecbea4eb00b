"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before kept, written as Parquet and read
again, so a lost job continues from the last finished stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm.near_duplicates import drop_near_duplicates
from clickpulse.llm.packing import pack_documents
from clickpulse.llm.personal_data import redact_personal_data
from clickpulse.llm.quality_ranking import keep_good_documents, train_ranking
from clickpulse.llm.repeated_passages import remove_repeated_word_passages
from clickpulse.llm.staging import checkpoint_folder, read_table
from clickpulse.llm.tokens import default_tokenizer_path


def reject_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that a ranking learned from ``labels`` places above its threshold."""
    return keep_good_documents(docs, train_ranking(docs, read_table(spark, data_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of more than 50 words that occur elsewhere."""
    return remove_repeated_word_passages(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences, with the token ids of each piece."""
    return pack_documents(docs, default_tokenizer_path(), with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", reject_poor_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the packed pieces of the last one are returned."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
