"""Message-topic source and sink (Kafka wire format).

The Kafka connector is a separate package (``spark-sql-kafka``); these functions only build
the reader and writer, so they fail at ``load``/``save`` time when the connector is absent.
``topic_messages`` is the projection both sides share and can be checked without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_ITEMS_TOPIC = "hotitems"
ACCESS_LOG_TOPIC = "urlTopN"
MAX_PARTITIONS = 4096


def topic_messages(lines: DataFrame, topic: str, line_col: str = "line") -> DataFrame:
    """Keyless string messages for ``topic``: ``topic, msg_key, value``, one per input row."""
    return lines.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("msg_key"),
        F.col(line_col).alias("value"),
    )


def publish_lines(lines: DataFrame, servers: str, topic: str, line_col: str = "line") -> None:
    """Write every row of ``lines`` to ``topic`` as a keyless message, from all tasks.

    The Kafka sink flushes its producer before each task commits, so the job ends only after
    every message has been acknowledged.
    """
    messages = topic_messages(lines, topic, line_col).select(
        "topic", F.col("msg_key").alias("key"), "value"
    )
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest", streaming: bool = True) -> DataFrame:
    """String values of ``topic`` as records: ``record_id, topic_partition, broker_time, line``.

    ``starting_offsets`` is ``earliest`` (the access-log job) or ``latest`` (the hot-items
    topic variant).
    """
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return topic_records(raw)


def topic_records(raw: DataFrame) -> DataFrame:
    """Kafka rows (``partition, offset, timestamp, value``) in the columns of access-log records.

    ``record_id`` is ``offset * 4096 + partition``: unique within a topic of up to 4096
    partitions, and increasing in each partition.
    """
    return raw.select(
        (F.col("offset") * F.lit(MAX_PARTITIONS) + F.col("partition")).alias("record_id"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("line"),
    )
