"""Order payloads: JSON objects to typed rows.

Payloads are read as variants, so that members of unexpected types do no harm.
Scalars are taken as text and converted here, so that a quoted number
(``"money": "3.51"``) and a plain one both parse and a wrong type nulls one
field instead of the record.  A payload that is not one complete JSON object
with a string ``oid`` is malformed and dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import to_number
from tidemark.functions.time import event_time, fits_timestamp
from tidemark.sources.records import with_made_once

_INTEGRAL = r"^-?[0-9]+$"


def _integral(col: Column) -> Column:
    return F.when(col.rlike(_INTEGRAL), col.try_cast("bigint"))


def parse_orders(df: DataFrame, payload: str = "payload", keep_malformed: bool = False) -> DataFrame:
    """Add typed order columns; drop malformed payloads unless ``keep_malformed``.

    Added: oid, uid, cid, money, ts_ms, ts, longitude, latitude, province,
    city, n_items, ``is_object`` (one complete JSON object) and ``well_formed``
    (its ``oid`` is a string too).
    """
    text = F.col(payload)
    # The payload stands between two members of an outer object.  Unless it is exactly one JSON
    # value, the outer text does not parse or the second member, unlike any payload, is missing.
    mark = F.xxhash64(text)
    order = F.try_parse_json(F.concat(F.lit('{"order":'), text, F.lit(',"mark":'), mark.cast("string"), F.lit("}")))
    o = F.col("_order")

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(o, path, "variant"))

    def member(path: str) -> Column:
        return F.try_variant_get(o, f"$.order.{path}", "string")

    is_object = F.coalesce((F.try_variant_get(o, "$.mark", "bigint") == mark) & kind("$.order").startswith("OBJECT"), F.lit(False))
    texts = {name: F.col(f"_{name}") for name in ("uid", "cid", "money", "ts", "longitude", "latitude")}
    out = with_made_once(
        with_made_once(df, order.alias("_order")),
        is_object.alias("is_object"),
        F.coalesce(kind("$.order.oid") == "STRING", F.lit(False)).alias("_has_oid"),
        member("oid").alias("oid"),
        *[member(name).alias(f"_{name}") for name in texts],
        member("addr.province").alias("province"),
        member("addr.city").alias("city"),
        F.coalesce(F.size(F.try_variant_get(o, "$.order.items", "array<variant>")), F.lit(0)).alias("_items"),
    )
    ts_ms = _integral(texts["ts"])
    out = out.select(
        *df.columns,
        "is_object",
        (F.col("is_object") & F.col("_has_oid")).alias("well_formed"),
        "oid",
        _integral(texts["uid"]).alias("uid"),
        _integral(texts["cid"]).alias("cid"),
        to_number(texts["money"]).alias("money"),
        F.when(fits_timestamp(ts_ms), ts_ms).alias("ts_ms"),
        to_number(texts["longitude"]).alias("longitude"),
        to_number(texts["latitude"]).alias("latitude"),
        "province",
        "city",
        event_time(F.when(fits_timestamp(ts_ms), ts_ms)).alias("ts"),
        F.greatest(F.col("_items"), F.lit(0)).cast("int").alias("n_items"),
    )
    if not keep_malformed:
        out = out.where(F.col("well_formed")).drop("well_formed", "is_object")
    return out


def order_items(payload: Column) -> Column:
    """(pid, qty) of each element of a well-formed payload's ``items``; what is no JSON integer is NULL."""

    def integer(item: Column, name: str) -> Column:
        is_integer = F.schema_of_variant(F.try_variant_get(item, f"$.{name}", "variant")) == "BIGINT"
        return F.when(is_integer, F.try_variant_get(item, f"$.{name}", "bigint")).alias(name)

    items = F.try_variant_get(F.try_parse_json(payload), "$.items", "array<variant>")
    return F.transform(items, lambda i: F.struct(integer(i, "pid"), integer(i, "qty")))
