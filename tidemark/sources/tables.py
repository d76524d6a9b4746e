"""Fixed schemas of the platform's inputs and a reader that applies them.

Topic tables carry the broker's record position (partition, offset) and
append time beside the decoded value.  Schemas are declared, never inferred,
so a changed producer cannot silently change a job's types; the parquet
reader then prunes to the columns a query touches and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_KAFKA = [
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
]


def _topic(value_fields: list[T.StructField], with_topic: bool = True) -> T.StructType:
    head = [T.StructField("topic", T.StringType())] if with_topic else []
    return T.StructType(head + _KAFKA + value_fields)


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "behavior_events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("category_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("brand", T.StringType()),
            T.StructField("money", T.DoubleType()),
            T.StructField("client_ip", T.StringType()),
        ]
        + _KAFKA
    ),
    "game_records": _topic([T.StructField("payload", T.StringType())]),
    "order_records": _topic([T.StructField("payload", T.StringType())]),
    "word_lines": _topic([T.StructField("line", T.StringType())]),
    "product_changes": T.StructType(
        [T.StructField("record_key", T.StringType())] + _KAFKA + [T.StructField("payload", T.StringType())]
    ),
    "payments": T.StructType(
        [
            T.StructField("payment_id", T.LongType()),
            T.StructField("order_id", T.StringType()),
            T.StructField("pay_time", T.TimestampType()),
            T.StructField("amount", T.DoubleType()),
            T.StructField("channel", T.StringType()),
            T.StructField("status", T.StringType()),
        ]
    ),
    "members": T.StructType(
        [
            T.StructField("member_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("gender", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("registered_at", T.TimestampType()),
            T.StructField("updated_at", T.TimestampType()),
        ]
    ),
    "category_dim": T.StructType(
        [
            T.StructField("category_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("parent_id", T.LongType()),
            T.StructField("updated_at", T.TimestampType()),
        ]
    ),
    "ip_ranges": T.StructType([T.StructField("line", T.StringType())]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of parquet files of one table as an unbounded stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
