"""Aggregates: exact money sums, grouping sets, cube, salted two-step sums and mergeable user aggregates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Money is summed as a decimal so that totals, and rankings by total, do not
# depend on the order Spark happens to add partial sums in.
MONEY_DECIMAL = "decimal(38,6)"
# Ordinary amounts in running sums: below this, with at most 18 decimals. 10**12 of them fit the decimal.
FINE_DECIMAL, ORDINARY = "decimal(38,18)", 1e8


def money_parts(col: Column) -> Column:
    """A money column as a struct: ``exact``, a decimal, for ordinary amounts and ``rest``, a double, for all others.

    Sums of the two parts take amounts of any size, and the exact part does not depend on the
    order of rows.  ``money_value`` puts them together.
    """
    exact = F.when(F.abs(col) < ORDINARY, col.cast(FINE_DECIMAL))
    fits = F.coalesce(exact.cast("double") == col, F.lit(False))
    return F.struct(F.when(fits, exact).alias("exact"), F.when(~fits, col).alias("rest"))


def negative_money(parts: Column) -> Column:
    """The parts of the opposite amount."""
    return F.struct((-parts["exact"]).cast(FINE_DECIMAL).alias("exact"), (-parts["rest"]).alias("rest"))


def money_value(parts: Column) -> Column:
    """The double nearest to a sum of ``money_parts``; NULL if nothing was summed."""
    exact = parts["exact"].cast("double")
    return F.when(exact.isNull(), parts["rest"]).when(parts["rest"].isNull(), exact).otherwise(exact + parts["rest"])


def exact_money_sum(col: Column) -> Column:
    """Sum of a money column as a double, independent of the order of rows.

    Where a value does not fit the decimal unchanged (too large, or with more digits), the
    group is summed as doubles instead.
    """
    exact = col.try_cast(MONEY_DECIMAL)
    fits = F.bool_and(F.coalesce(exact.cast("double") == col, col.isNull()))
    return F.coalesce(F.when(fits, F.try_sum(exact).cast("double")), F.sum(col))


def grouping_sets(df: DataFrame, sets: Sequence[Sequence[str]], columns: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Aggregate over the given grouping sets; adds ``_gid``, Spark's grouping id over ``columns``."""
    return df.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in columns]).agg(
        *aggs, F.grouping_id(*[F.col(c) for c in columns]).alias("_gid")
    )


def cube(df: DataFrame, columns: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Every combination of ``columns`` rolled up; adds ``_gid`` (bit set for each rolled-up column)."""
    return df.cube(*columns).agg(*aggs, F.grouping_id(*[F.col(c) for c in columns]).alias("_gid"))


def salted_sum(df: DataFrame, keys: Sequence[str], value: Column, name: str, buckets: int, slice_col: Column | None = None) -> DataFrame:
    """Two-step sum for skewed keys: per (keys, salt[, slice]) first, then per keys.

    The salt is a hash of the record position, so it is the same on every
    retry of a task (a random salt could move rows between groups when a lost
    task is recomputed).  Spark's map-side partial aggregation already
    combines a hot key inside each task; the salt additionally spreads the
    hot key's reduce work over ``buckets`` tasks.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in ("kafka_partition", "kafka_offset")]), F.lit(buckets))
    extra = [] if slice_col is None else [slice_col.alias("_slice")]
    first = df.groupBy(*keys, salt.alias("_salt"), *extra).agg(F.sum(value).alias("_part"))
    return first.groupBy(*keys).agg(F.sum("_part").alias(name))


@dataclass(frozen=True)
class MergeableAggregate:
    """A user aggregate defined by its accumulator and a result step.

    ``add`` maps accumulator field names to built-in aggregate columns (how a
    row is added and how partial accumulators merge: Spark's partial and
    final aggregation); ``result`` maps output names to expressions over the
    fields.  Because the accumulator is made of built-ins, the aggregate runs
    in generated code with map-side combining.  Without ``pre_group`` it is
    one aggregation and also runs as a streaming aggregate; with
    ``pre_group`` it is two chained aggregations, which an update-mode stream
    cannot run (keep the first level in a keyed table and finish on read).
    """

    add: Mapping[str, Callable[[], Column]]
    result: Mapping[str, Callable[[], Column]]
    pre_group: Sequence[str] = ()
    pre_add: Mapping[str, Callable[[], Column]] | None = None

    def apply(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        src = df
        if self.pre_group:
            src = df.groupBy(*keys, *self.pre_group).agg(*[f().alias(n) for n, f in (self.pre_add or {}).items()])
        acc = src.groupBy(*keys).agg(*[f().alias(n) for n, f in self.add.items()])
        return acc.select(*keys, *[f().alias(n) for n, f in self.result.items()])


# Average of non-NULL values: accumulator (sum, count), result sum / count.
MY_AVG = MergeableAggregate(
    add={"_sum": lambda: F.sum(F.col("_x").cast("double")), "_cnt": lambda: F.count(F.col("_x"))},
    result={"avg": lambda: F.when(F.col("_cnt") > 0, F.col("_sum") / F.col("_cnt"))},
)

# Window average of top-ups with the busiest zone: accumulator (count, sum, zone -> count).
# The zone map is kept as one pre-grouping level so partial accumulators merge exactly.
ZONE_AVERAGE = MergeableAggregate(
    pre_group=("zone_id",),
    pre_add={"_zn": lambda: F.count(F.lit(1)), "_zs": lambda: F.sum("money")},
    add={
        "records": lambda: F.sum("_zn"),
        "_sum": lambda: F.sum("_zs"),
        "top_zone": lambda: F.min_by("zone_id", F.struct((-F.col("_zn")).alias("n"), F.col("zone_id").alias("z"))),
    },
    result={
        "avg_money": lambda: F.col("_sum") / F.col("records"),
        "top_zone": lambda: F.col("top_zone"),
        "records": lambda: F.col("records").cast("long"),
    },
)
