"""Running (prefix) aggregates over an ordered key, safe against hot keys.

Per-record jobs emit, after every record, an aggregate over the key's records
so far: a running total, the best row so far, the latest change of a
dimension, the event-time watermark, a record's rank.  In batch form that is
a window frame from the partition start to the current row.  A plain
``Window.partitionBy(key)`` sends every row of a key to one task, so a key
holding a large share of the input (a crawler account, a best-selling
product, or the whole input for a global order) becomes one huge task.

``running`` splits such keys.  ``find_cuts`` counts the rows per key and, for
keys with more than ``rows_per_segment``, takes quantiles of a column that
grows with the order, so that segments hold about equally many rows however
unevenly that column is spread.  Each (key, segment) is scanned by its own
task, the per-segment totals are scanned over the (small) segment table, and
each row adds the total of the segments before its own.  This is exact for
associative aggregates (sum, max, min).  Keys that are not hot keep one
segment and the plan is the plain window.  Several scans can share one
``Cuts``; then hot keys are searched once and rows stay where they are.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_SEGMENT = 1 << 20
# Most segments of one key; a key with more rows gets longer segments.
MAX_SEGMENTS = 1 << 14
# Largest hot-key table that is broadcast; beyond it the join shuffles.
BROADCAST_ROWS = 1 << 20

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(op: str, before: Column, local: Column) -> Column:
    if op == "sum":
        return F.when(before.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    if op == "max":
        return F.greatest(before, local)
    return F.least(before, local)


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Broadcast ``small`` only when its row count is within ``max_rows``.

    Returns the (possibly hinted) frame and its row count.  The frame is
    cached, so the count and the later join do not compute it twice.
    """
    small = small.cache()
    n = small.count()
    return (F.broadcast(small) if n <= max_rows else small), n


def _left_join(df: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with the other columns of ``small``, whose keys are unique; NULL keys match each other."""
    right = small.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return df.join(right, same, "left").drop(*[f"_r_{k}" for k in keys])


def _grouped(bounds: Column) -> Column:
    """Ascending bounds as a list of about as many lists as each holds, to search in two short steps."""
    width = F.ceil(F.sqrt(F.size(bounds))).cast("int")
    starts = F.filter(F.sequence(F.lit(0), width), lambda i: i * width < F.size(bounds))
    return F.transform(starts, lambda i: F.slice(bounds, i * width + 1, width))


@dataclass(frozen=True)
class Cuts:
    """Where the rows of hot keys are cut into segments.

    ``table`` lists the hot keys with their bounds; without ``keys``, ``bounds`` holds them for all rows.
    If neither is set, no key is hot.
    """

    keys: tuple[str, ...] = ()
    table: DataFrame | None = None
    bounds: Column | None = None

    @property
    def any(self) -> bool:
        return self.table is not None or self.bounds is not None

    def segment(self, split: Column) -> Column:
        """Segment of a row with column ``_cuts`` whose order column is ``split``."""
        cuts, split = F.col("_cuts"), split.cast("double")
        group = F.size(F.filter(cuts, lambda g: F.get(g, F.lit(0)) < split))
        inside = F.size(F.filter(F.get(cuts, group - 1), lambda b: b < split))
        return F.when(group > 0, (group - 1) * F.size(F.get(cuts, F.lit(0))) + inside).otherwise(0).cast("long")

    def bounded(self, df: DataFrame) -> DataFrame:
        """``df`` with each row's bounds in ``_cuts``, NULL for keys that are not hot."""
        if self.bounds is not None:
            return df.withColumn("_cuts", self.bounds)
        return _left_join(df, self.table, self.keys)

    def attach(self, df: DataFrame, split: Column) -> DataFrame:
        """``df`` with each row's segment in ``_seg`` and whether its key is hot in ``_hot``."""
        if not self.any:
            return df.withColumn("_seg", F.lit(0).cast("long")).withColumn("_hot", F.lit(False))
        return self.bounded(df).withColumn("_seg", self.segment(split)).withColumn("_hot", F.col("_cuts").isNotNull()).drop("_cuts")


def find_cuts(df: DataFrame, keys: Sequence[str], split: Column, rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT) -> Cuts:
    """Cut the keys with more than ``rows_per_segment`` rows at quantiles of ``split``.

    Rows with equal ``split`` stay together, so it should be fine-grained (a time in microseconds).
    """
    keys = tuple(keys)
    rows = df.select(*keys, split.cast("double").alias("_split"))
    if not keys:
        n = rows.count()
        if n <= rows_per_segment:
            return Cuts()
        parts = min(MAX_SEGMENTS, math.ceil(n / rows_per_segment))
        found = rows.agg(_quantiles(parts).alias("b")).select(_grouped(F.array_distinct("b")).alias("b")).first().b
        if found is None:
            return Cuts()
        text = "|".join(",".join(map(repr, group)) for group in found)
        return Cuts(bounds=F.transform(F.split(F.lit(text), "[|]"), lambda g: F.split(g, ",").cast("array<double>")))
    hot, count = checked_broadcast(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_segment))
    if not count:
        hot.unpersist()
        return Cuts(keys)
    parts = min(MAX_SEGMENTS, math.ceil(hot.agg(F.max("_n")).first()[0] / rows_per_segment))
    found = _left_join(rows, hot, keys).where("_n IS NOT NULL").groupBy(*keys).agg(_quantiles(parts).alias("_b"), F.first("_n").alias("_n"))
    # A key with fewer rows than the largest needs only every few of the quantiles.
    own = F.least(F.lit(parts), F.ceil(F.col("_n") / F.lit(rows_per_segment))).cast("int")
    picked = F.transform(F.sequence(F.lit(1), own - 1), lambda i: F.get(F.col("_b"), F.floor(i * F.lit(parts) / own).cast("int") - 1))
    table, _ = checked_broadcast(found.where("_b IS NOT NULL").select(*keys, _grouped(F.array_distinct(picked)).alias("_cuts")))
    hot.unpersist()
    return Cuts(keys, table)


def _quantiles(parts: int) -> Column:
    """The values that cut ``_split`` into ``parts`` parts of about equal size, each at most a tenth too long."""
    return F.percentile_approx("_split", [i / parts for i in range(1, parts)], 10 * parts)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Mapping[str, tuple[str, Column]],
    split: Column,
    *,
    exclusive: bool = False,
    backwards: bool = False,
    rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT,
    cuts: Cuts | None = None,
) -> DataFrame:
    """Add one running aggregate column per entry of ``values``.

    ``values`` maps an output name to ``(op, expression)`` with op ``sum``,
    ``max``, ``min`` or ``money``: a sum of doubles of any size, exact in its ordinary amounts,
    in and out in two parts as ``aggregates.money_parts`` gives them.  ``order`` must be a total order within each key.
    ``split`` is a numeric column that never decreases along ``order`` within
    a key (usually the order's leading time column, in microseconds), or never
    increases with ``backwards``.  With ``exclusive`` the current row is left out of its own aggregate.

    ``cuts`` come from ``find_cuts`` for these keys or some of them.  The segments are then kept
    in the result, and further scans with the same ``cuts`` use them.
    """
    keys = list(keys)
    parts = {}
    for name, (op, value) in values.items():
        if op == "money":
            parts |= {f"{name}.exact": ("sum", value["exact"]), f"{name}.rest": ("sum", value["rest"])}
        else:
            parts[name] = (op, value)
    ops = {f"_{i}": op for i, (op, _) in enumerate(parts.values())}
    base = df.withColumns({f"_v{i}": value for i, (_, value) in zip(ops, parts.values())})
    found = cuts or find_cuts(base, keys, split, rows_per_segment)
    segmented = base if "_seg" in df.columns else found.attach(base, split)

    part = keys + ["_seg"]
    frame_end = -1 if exclusive else Window.currentRow
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    out = segmented.withColumns({f"_l{i}": _AGG[op](f"_v{i}").over(w) for i, op in ops.items()})
    if found.any:
        summary = segmented.where("_hot").groupBy(*part).agg(*[_AGG[op](f"_v{i}").alias(f"_t{i}") for i, op in ops.items()])
        along = F.col("_seg").desc() if backwards else F.col("_seg").asc()
        prior = Window.partitionBy(*keys).orderBy(along).rowsBetween(Window.unboundedPreceding, -1)
        offsets = summary.select(*part, *[_AGG[op](f"_t{i}").over(prior).alias(f"_o{i}") for i, op in ops.items()])
        if not keys:
            offsets = F.broadcast(offsets)  # at most MAX_SEGMENTS rows
        out = _left_join(out, offsets, part)
        out = out.withColumns({f"_l{i}": _combine(op, F.col(f"_o{i}"), F.col(f"_l{i}")) for i, op in ops.items()})

    at = dict(zip(parts, ops))
    results = {}
    for name, (op, _) in values.items():
        results[name] = F.col(f"_l{at[name]}") if op != "money" else F.struct(
            F.col(f"_l{at[name + '.exact']}").alias("exact"), F.col(f"_l{at[name + '.rest']}").alias("rest"))
    out = out.withColumns(results).drop(*[f"_{kind}{i}" for i in ops for kind in "vlo"])
    return out if cuts else out.drop("_seg", "_hot")
