"""Kafka topics in the table layout the jobs read, and job output back to a topic.

``from_kafka_records`` turns Kafka's record columns (key, value, topic,
partition, offset, timestamp) into the layout of the topic tables: ``topic``,
``kafka_partition``, ``kafka_offset``, ``kafka_ts`` and ``payload`` (the
value as UTF-8 text).  Every job then runs the same on a live topic as on a
stored table.

Spark's Kafka sink is at-least-once.  ``to_kafka_records`` therefore keys each
output record by a stable id of the input record it came from, so a reader can
drop the copies a replayed micro-batch writes again.

Reading and writing need Spark's Kafka connector on the classpath
(``spark-sql-kafka-0-10``); it is not exercised in this repository's tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("payload"),
    )


def read_topics_stream(
    spark: SparkSession, servers: str, topics: Sequence[str], starting: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """An unbounded stream of the topics' records; the query's checkpoint holds the offsets it resumes from."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return from_kafka_records(reader.load())


def to_kafka_records(df: DataFrame, id_cols: Sequence[str], value: str) -> DataFrame:
    """``key``: the id columns joined by ':' (stable across replays); ``value``: the text of ``value``."""
    key = F.concat_ws(":", *[F.col(c).cast("string") for c in id_cols])
    return df.select(key.alias("key"), F.col(value).cast("string").alias("value"))


def write_topic_stream(df: DataFrame, servers: str, topic: str, checkpoint: str, id_cols: Sequence[str], value: str):
    """Start writing a stream to ``topic``; returns the running query."""
    out = to_kafka_records(df, id_cols, value)
    return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
