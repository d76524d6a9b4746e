"""Jobs over the product table's change-capture events and the member table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import event_time
from tidemark.operators.aggregates import MergeableAggregate
from tidemark.plans import common as C


def product_change_events(spark: SparkSession, base: str) -> DataFrame:
    """Change events of shop.product decoded into typed before and after fields."""
    c = C.product_changes(spark, base)
    return c.select(
        "op", "id",
        F.col("before.name").alias("before_name"), F.col("after.name").alias("after_name"),
        F.col("before.price").alias("before_price"), F.col("after.price").alias("after_price"),
        F.col("after.category_id").alias("after_category_id"), F.col("after.brand").alias("after_brand"),
        "binlog_file", "binlog_pos", "change_ts",
    )


PRODUCT_CHANGE_EVENTS_SQL = C.with_sql(C.CHANGES_SQL) + """
SELECT op, id, before_name, after_name, before_price, after_price, after_category_id, after_brand,
       binlog_file, binlog_pos, change_ts FROM chg"""


def last_changes(changes: DataFrame) -> DataFrame:
    """The last change event per id by log position: id, op, after, binlog_file, binlog_pos."""
    pos = F.struct(F.col("binlog_file"), F.col("binlog_pos"))
    last = changes.groupBy("id").agg(F.max_by(F.struct("op", "after", "binlog_file", "binlog_pos"), pos).alias("_l"))
    return last.select("id", "_l.op", "_l.after", "_l.binlog_file", "_l.binlog_pos")


def live_rows(last: DataFrame) -> DataFrame:
    """Product rows from the last change per id, deletes removed."""
    a = F.col("after")
    return last.where(F.col("op") != "d").select(
        "id", a["name"].alias("name"), a["category_id"].alias("category_id"), a["brand"].alias("brand"),
        a["price"].alias("price"), event_time(a["updated_at"]).alias("updated_at"),
    )


def current_products(changes: DataFrame) -> DataFrame:
    """The current table from decoded changes: the last event per id by log position, deletes removed."""
    return live_rows(last_changes(changes))


def product_table_from_cdc(spark: SparkSession, base: str) -> DataFrame:
    """The current product table rebuilt from its change events (inserts, updates, deletes)."""
    return current_products(C.product_changes(spark, base))


PRODUCT_TABLE_FROM_CDC_SQL = C.with_sql(C.CHANGES_SQL) + """
SELECT id, after_name AS name, after_category_id AS category_id, after_brand AS brand, after_price AS price,
       epoch_ms(after_updated_at) AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY binlog_file DESC, binlog_pos DESC) AS rn FROM chg)
WHERE rn = 1 AND op <> 'd'"""


def avg_age_by_gender(spark: SparkSession, base: str) -> DataFrame:
    """Average member age per gender as stored, through a mergeable user-defined average."""
    m = C.members(spark, base)
    return AGE_AVERAGE.apply(m, ["gender"]).select("gender", "avg_age", "members")


# Average of non-NULL ages with the group size: accumulator (sum, count, rows), result sum / count.
AGE_AVERAGE = MergeableAggregate(
    add={
        "_sum": lambda: F.sum(F.col("age").cast("double")),
        "_cnt": lambda: F.count(F.col("age")),
        "_rows": lambda: F.count(F.lit(1)),
    },
    result={
        "avg_age": lambda: F.when(F.col("_cnt") > 0, F.col("_sum") / F.col("_cnt")),
        "members": lambda: F.col("_rows"),
    },
)


AVG_AGE_BY_GENDER_SQL = """
SELECT gender, avg(age)::DOUBLE AS avg_age, count(*) AS members FROM members GROUP BY gender"""
