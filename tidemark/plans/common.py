"""Cleaned inputs shared by the jobs, and their SQL counterparts for cross-checking.

Each loader reads one table with its fixed schema, keeps one copy of every
record and decodes the payload.  The ``*_SQL`` constants state the same
inputs in DuckDB SQL over views named like the tables; the jobs' reference
queries build on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.change_capture import decode_changes
from tidemark.sources.game_csv import parse_game_records, with_game_fields
from tidemark.sources.order_json import parse_orders
from tidemark.sources.records import RECORD_ID, distinct_records
from tidemark.sources.tables import read_table

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def _once(df: DataFrame, keep: Column | None, keys: Sequence[str] = RECORD_ID) -> DataFrame:
    """The rows that ``keep`` selects, one copy each; copies are exact, so filtering first moves fewer rows."""
    return distinct_records(df if keep is None else df.where(keep), keys)


def behavior(spark: SparkSession, base: str, keep: Column | None = None) -> DataFrame:
    """Behaviour events that ``keep`` selects, one copy per record."""
    return _once(read_table(spark, base, "behavior_events"), keep)


def game_records(spark: SparkSession, base: str) -> DataFrame:
    """Game topic records, one copy per record, payload not yet parsed."""
    return distinct_records(read_table(spark, base, "game_records"))


def game_topups(spark: SparkSession, base: str) -> DataFrame:
    """Parsed top-ups; records whose payload does not parse are dropped."""
    return distinct_records(parse_game_records(read_table(spark, base, "game_records")))


def game_checked(spark: SparkSession, base: str) -> DataFrame:
    """Every game record with ``valid``, ``reason`` and typed fields."""
    return with_game_fields(game_records(spark, base))


def orders(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed orders, one copy per record."""
    return distinct_records(parse_orders(read_table(spark, base, "order_records")))


def payments(spark: SparkSession, base: str, keep: Column | None = None) -> DataFrame:
    """Payments that ``keep`` selects, one copy per payment id."""
    return _once(read_table(spark, base, "payments"), keep, ["payment_id"])


def word_lines(spark: SparkSession, base: str, keep: Column | None = None) -> DataFrame:
    """Log lines that ``keep`` selects, one copy per record."""
    return _once(read_table(spark, base, "word_lines"), keep)


def product_changes(spark: SparkSession, base: str) -> DataFrame:
    """Decoded changes of shop.product, one copy per record, tombstones dropped."""
    return decode_changes(distinct_records(read_table(spark, base, "product_changes")))


def members(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "members")


def category_dim(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "category_dim")


def ip_ranges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ip_ranges")


def canonical_type_sql(col: str) -> str:
    return (
        f"CASE lower(trim({col}, ' \t\n\r')) WHEN 'view' THEN 'view' WHEN 'click' THEN 'click' "
        f"WHEN 'addcart' THEN 'addCart' WHEN 'focus' THEN 'focus' WHEN 'pay' THEN 'pay' END"
    )


# Behaviour events, one copy per record, with the canonical type as ``etype``.
BEHAVIOR_SQL = f"""
behavior AS (
  SELECT * EXCLUDE (kafka_ts), kafka_ts::TIMESTAMP AS kafka_ts,
         {canonical_type_sql('event_type')} AS etype
  FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM behavior_events)
)"""

# Game records, one copy each, with the checked fields.
GAME_CHECKED_SQL = r"""
game_raw AS (
  SELECT kafka_partition, kafka_offset, kafka_ts::TIMESTAMP AS kafka_ts, payload,
         string_split(payload, ',') AS f
  FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM game_records)
),
game_fields AS (
  SELECT *, trim(f[1], ' \t\n\r') AS f1, trim(f[2], ' \t\n\r') AS f2,
         trim(f[3], ' \t\n\r') AS f3, trim(f[4], ' \t\n\r') AS f4
  FROM game_raw
),
game_checked AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         CASE WHEN payload IS NULL THEN 'null'
              WHEN len(f) <> 4 THEN 'field_count'
              WHEN NOT regexp_full_match(f1, '-?[0-9]+') OR coalesce(TRY_CAST(f1 AS BIGINT) NOT BETWEEN -62135596800000 AND 253402300799999, true) THEN 'bad_ts'
              WHEN f2 = '' OR f3 = '' THEN 'empty_id'
              WHEN NOT regexp_full_match(f4, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_money' END AS reason,
         payload IS NOT NULL AND len(f) = 4 AND regexp_full_match(f1, '-?[0-9]+') AND TRY_CAST(f1 AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
           AND regexp_full_match(f4, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS decoded,
         TRY_CAST(f1 AS BIGINT) AS ts_ms0, f2 AS game_id0, f3 AS zone_id0, TRY_CAST(f4 AS DOUBLE) AS money0
  FROM game_fields
),
game AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, ts_ms0 AS ts_ms, epoch_ms(ts_ms0) AS ts,
         game_id0 AS game_id, zone_id0 AS zone_id, money0 AS money
  FROM game_checked WHERE decoded
)"""

# Well-formed orders, one copy each.  Scalars are taken as JSON text and converted.
ORDERS_SQL = r"""
order_raw AS (
  SELECT kafka_partition, kafka_offset, kafka_ts::TIMESTAMP AS kafka_ts, payload,
         TRY_CAST(payload AS JSON) AS j
  FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM order_records)
),
orders AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         j->>'oid' AS oid,
         CASE WHEN regexp_full_match(j->>'uid', '-?[0-9]+') THEN TRY_CAST(j->>'uid' AS BIGINT) END AS uid,
         CASE WHEN regexp_full_match(j->>'cid', '-?[0-9]+') THEN TRY_CAST(j->>'cid' AS BIGINT) END AS cid,
         CASE WHEN regexp_full_match(j->>'money', '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(j->>'money' AS DOUBLE) END AS money,
         CASE WHEN regexp_full_match(j->>'ts', '-?[0-9]+') THEN TRY_CAST(j->>'ts' AS BIGINT) END AS ts_ms,
         j->'addr'->>'province' AS province, j->'addr'->>'city' AS city,
         coalesce(json_array_length(j->'items'), 0)::INTEGER AS n_items
  FROM order_raw
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j->'oid') = 'VARCHAR'
)"""

PAYMENTS_SQL = """
pay AS (
  SELECT * EXCLUDE (pay_time), pay_time::TIMESTAMP AS pay_time
  FROM (SELECT DISTINCT ON (payment_id) * FROM payments)
)"""

WORDS_SQL = """
words AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts::TIMESTAMP AS kafka_ts, line
  FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM word_lines)
)"""

CHANGES_SQL = """
chg_raw AS (
  SELECT kafka_partition, kafka_offset, kafka_ts::TIMESTAMP AS kafka_ts, payload::JSON AS j
  FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM product_changes)
  WHERE payload IS NOT NULL
),
chg AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, j->>'op' AS op,
         coalesce((j->'after'->>'id')::BIGINT, (j->'before'->>'id')::BIGINT) AS id,
         j->'before'->>'name' AS before_name, j->'after'->>'name' AS after_name,
         (j->'before'->>'price')::DOUBLE AS before_price, (j->'after'->>'price')::DOUBLE AS after_price,
         (j->'after'->>'category_id')::BIGINT AS after_category_id, j->'after'->>'brand' AS after_brand,
         (j->'after'->>'updated_at')::BIGINT AS after_updated_at,
         j->'source'->>'file' AS binlog_file, (j->'source'->>'pos')::BIGINT AS binlog_pos,
         epoch_ms((j->'source'->>'ts_ms')::BIGINT) AS change_ts
  FROM chg_raw
  WHERE (j->'source'->>'db') = 'shop' AND (j->'source'->>'table') = 'product'
)"""

RANGES_SQL = """
ranges AS (
  SELECT DISTINCT s[3]::BIGINT AS start_num, s[4]::BIGINT AS end_num, s[7] AS province, s[8] AS city
  FROM (SELECT string_split(line, '|') AS s, line FROM ip_ranges)
  WHERE line IS NOT NULL AND NOT starts_with(line, '#') AND len(s) >= 8
    AND regexp_full_match(s[3], '[0-9]+') AND regexp_full_match(s[4], '[0-9]+')
)"""

# Dotted IPv4 text to its number, NULL unless four parts 0 to 255.
IP_NUMBER_SQL = """
CASE WHEN regexp_full_match({c}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
      AND list_max(list_transform(string_split({c}, '.'), lambda x: x::INTEGER)) <= 255
THEN (string_split({c}, '.')[1]::BIGINT << 24) + (string_split({c}, '.')[2]::BIGINT << 16)
   + (string_split({c}, '.')[3]::BIGINT << 8) + string_split({c}, '.')[4]::BIGINT END"""


def with_sql(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)
