"""Game top-up payloads: ``ts_ms,game_id,zone_id,money`` text to typed rows.

There is no quoting.  Fields are trimmed of white space.  A record either
parses completely or carries the first reason it failed, so a job can drop
bad records, quarantine them, or count them without failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import strip, to_number
from tidemark.functions.time import event_time, fits_timestamp
from tidemark.sources.records import with_made_once

# Reasons in the order they are checked.
REASONS = ("null", "field_count", "bad_ts", "empty_id", "bad_money")

_INTEGER = r"^-?[0-9]+$"


def with_game_fields(df: DataFrame, payload: str = "payload", need_ids: bool = True) -> DataFrame:
    """Add ``valid``, ``reason`` and typed ``ts_ms, ts, game_id, zone_id, money`` (NULL when invalid).

    An empty game or zone id fails the record only with ``need_ids``.
    """
    names = ["_ts", "_game", "_zone", "_money"]
    split = with_made_once(df, F.split(F.col(payload), ",", -1).alias("_parts"))
    split = with_made_once(split, *[strip(F.get(F.col("_parts"), i)).alias(name) for i, name in enumerate(names)])
    f_ts, f_game, f_zone, f_money = [F.col(name) for name in names]
    ts_ms = F.when(f_ts.rlike(_INTEGER), f_ts.try_cast("bigint"))
    ts_ms = F.when(fits_timestamp(ts_ms), ts_ms)
    money = to_number(f_money)
    reason = (
        F.when(F.col(payload).isNull(), F.lit("null"))
        .when(F.size("_parts") != 4, F.lit("field_count"))
        .when(ts_ms.isNull(), F.lit("bad_ts"))
        .when(F.lit(need_ids) & ((f_game == "") | (f_zone == "")), F.lit("empty_id"))
        .when(money.isNull(), F.lit("bad_money"))
    )
    valid = reason.isNull()
    return (
        split.withColumn("reason", reason)
        .withColumn("valid", valid)
        .withColumn("ts_ms", F.when(valid, ts_ms))
        .withColumn("ts", F.when(valid, event_time(ts_ms)))
        .withColumn("game_id", F.when(valid, f_game))
        .withColumn("zone_id", F.when(valid, f_zone))
        .withColumn("money", F.when(valid, money))
        .drop("_parts", *names)
    )


def parse_game_records(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Typed top-ups only; payloads without four fields, an integer time and a numeric money are dropped."""
    return with_game_fields(df, payload, need_ids=False).where(F.col("valid")).drop("valid", "reason")
