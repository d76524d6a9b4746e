"""Stream-style joins expressed as DataFrame joins.

* ``window_join``: pairs that share a key and an epoch-aligned window.
* ``interval_join``: pairs whose times lie within bounds of each other; a time
  bucket joins the key so a hot key is split and each row meets only
  partners of neighbouring buckets.
* ``latest_as_of``: each fact takes the latest change of its key that arrived
  at or before it (a changing dimension read at arrival).  Both inputs are
  merged and a running scan carries the latest change forward.
* ``range_lookup``: each value takes the row of the sorted, disjoint range
  holding it.  Ranges are cut at fixed bucket boundaries so the lookup is an
  equi-join on the bucket plus a bounds check, never a nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import checked_broadcast, running


def window_start_col(ts: Column, size_us: int) -> Column:
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    left_ts: str,
    right_ts: str,
    size_us: int,
    how: str = "inner",
) -> DataFrame:
    """Join rows with equal keys in the same tumbling window of ``size_us``.

    Adds ``_lw`` (left window start) and ``_rw`` (right window start); the
    join condition is key equality plus equal window starts.
    """
    lw = left.withColumn("_lw", window_start_col(F.col(left_ts), size_us))
    rw = right.withColumn("_rw", window_start_col(F.col(right_ts), size_us))
    cond = [lw[a] == rw[b] for a, b in keys] + [lw["_lw"] == rw["_rw"]]
    return lw.join(rw, on=cond, how=how)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    left_us: str,
    right_us: str,
    lower_us: int,
    upper_us: int,
    bucket_us: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join on keys and ``left + lower <= right < left + upper`` (times in microseconds).

    ``how`` is ``inner`` or ``left``: a left row has one bucket, so it meets
    each right row at most once and unmatched left rows are kept once.

    Left rows get bucket ``floor(left / bucket)``; each right row is repeated
    for every left bucket it can match (a handful), so the equi-join on
    (keys, bucket) is exact and a hot key is spread over its time range.
    """
    bucket_us = bucket_us or max(1, upper_us - lower_us)
    lb = left.withColumn("_b", F.floor(F.col(left_us) / F.lit(bucket_us)).cast("long"))
    # left in (right - upper, right - lower]
    lo_b = F.floor((F.col(right_us) - F.lit(upper_us)) / F.lit(bucket_us)).cast("long")
    hi_b = F.floor((F.col(right_us) - F.lit(lower_us)) / F.lit(bucket_us)).cast("long")
    rb = right.withColumn("_rb", F.explode(F.sequence(lo_b, hi_b)))
    cond = [lb[a] == rb[b] for a, b in keys] + [
        lb["_b"] == rb["_rb"],
        rb[right_us] >= lb[left_us] + F.lit(lower_us),
        rb[right_us] < lb[left_us] + F.lit(upper_us),
    ]
    return lb.join(rb, on=cond, how=how).drop("_b", "_rb")


def latest_as_of(
    facts: DataFrame,
    changes: DataFrame,
    key: str,
    order: Sequence[str],
    change_value: Column,
    name: str,
    change_first_on_tie: bool = True,
    rows_per_segment: int | None = None,
) -> DataFrame:
    """Give each fact the latest change of its ``key`` at or before it along ``order``.

    ``changes`` holds ``key``, the ``order`` columns and ``change_value``, a
    struct that is NULL for a delete (so a delete hides earlier values).
    ``order[0]`` must be a timestamp.  Changes sort before facts at an equal
    first order value when ``change_first_on_tie``.  The fact keeps its own
    columns plus ``name`` (the struct, or NULL when no change arrived yet or
    the latest was a delete).
    """
    kw = {} if rows_per_segment is None else {"rows_per_segment": rows_per_segment}
    fact_cols = facts.columns
    tag_fact = 1 if change_first_on_tie else 0
    f = facts.select(
        *[F.col(c) for c in fact_cols],
        F.lit(tag_fact).alias("_is_fact"),
        F.lit(None).cast(change_value_type(changes, change_value)).alias("_chg"),
    )
    c = changes.select(
        *[(F.col(col) if col in (key, *order) else F.lit(None).cast(facts.schema[col].dataType)).alias(col) for col in fact_cols],
        F.lit(1 - tag_fact).alias("_is_fact"),
        change_value.alias("_chg"),
    )
    merged = f.unionByName(c)
    ord_cols = [F.col(order[0]), F.col("_is_fact")] + [F.col(x) for x in order[1:]]
    # Position of each change, so that the struct max picks the latest; facts carry NULL.
    pos = F.struct(*[F.unix_micros(F.col(order[0])).alias("t"), F.col("_is_fact").alias("f")], *[F.col(x) for x in order[1:]])
    stamped = F.when(F.col("_is_fact") == F.lit(tag_fact), F.lit(None)).otherwise(
        F.struct(pos.alias("p"), F.col("_chg").alias("v"))
    )
    scanned = running(
        merged, [key], [o.asc() for o in ord_cols], {"_latest": ("max", stamped)}, F.unix_micros(F.col(order[0])), **kw
    )
    return scanned.where(F.col("_is_fact") == F.lit(tag_fact)).select(
        *[F.col(c) for c in fact_cols], F.col("_latest.v").alias(name)
    )


def change_value_type(changes: DataFrame, value: Column):
    return changes.select(value.alias("_x")).schema["_x"].dataType


def range_lookup(
    facts: DataFrame,
    value: str,
    ranges: DataFrame,
    start: str,
    end: str,
    payload: Sequence[str],
    bucket_bits: int = 16,
    max_broadcast_rows: int = 1 << 22,
) -> DataFrame:
    """Left join each fact to the range with ``start <= value <= end``; facts are never dropped.

    Each range is cut into the ``2**bucket_bits``-wide buckets it covers.  For
    32-bit addresses and 16-bit buckets the bucket table has at most 65,536
    rows more than there are ranges, a bound that does not grow with the
    facts; it is broadcast after its size is checked.
    """
    cut = ranges.withColumn(
        "_bk",
        F.explode(F.sequence(F.shiftright(F.col(start), bucket_bits), F.shiftright(F.col(end), bucket_bits))),
    ).select("_bk", F.col(start).alias("_rs"), F.col(end).alias("_re"), *payload)
    table, _ = checked_broadcast(cut, max_broadcast_rows)
    fb = facts.withColumn("_fbk", F.shiftright(F.col(value), bucket_bits))
    cond = (fb["_fbk"] == table["_bk"]) & (fb[value] >= table["_rs"]) & (fb[value] <= table["_re"])
    return fb.join(table, on=cond, how="left").drop("_fbk", "_bk", "_rs", "_re")
