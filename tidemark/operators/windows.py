"""Time, session and count windows.

Time windows are half-open ``[start, end)`` and aligned to the epoch.  The
tumbling and sliding forms use Spark's ``window`` so they run unchanged on a
stream with a watermark.  Cumulating, session and count windows have batch
forms built from aggregates and running scans that stay distributed when one
key (or the whole input, for the keyless forms) is very large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import DEFAULT_ROWS_PER_SEGMENT, Cuts, find_cuts, running


def with_window(df: DataFrame, ts: str, size: str, slide: str | None = None, prefix: str = "window") -> DataFrame:
    """Add ``{prefix}_start`` and ``{prefix}_end``; a sliding window repeats the row once per window."""
    w = F.window(F.col(ts), size) if slide is None else F.window(F.col(ts), size, slide)
    return (
        df.withColumn("_w", w)
        .withColumn(f"{prefix}_start", F.col("_w.start"))
        .withColumn(f"{prefix}_end", F.col("_w.end"))
        .drop("_w")
    )


def window_aggregate(
    df: DataFrame, keys: Sequence[str], ts: str, size: str, aggs: Sequence[Column], slide: str | None = None
) -> DataFrame:
    """Aggregate per (window, keys); rows appear only for windows holding rows."""
    w = F.window(F.col(ts), size) if slide is None else F.window(F.col(ts), size, slide)
    out = df.groupBy(w.alias("_w"), *keys).agg(*aggs)
    return out.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *[c for c in out.columns if c != "_w"]
    )


def sliding_sums(df: DataFrame, keys: Sequence[str], ts: str, size_us: int, slide_us: int, sums: dict[str, Column]) -> DataFrame:
    """Sums and counts per (sliding window, keys).

    ``sums`` maps names to sum or count aggregates.  Rows are aggregated per slide step first,
    and each step's result is then added to the windows that hold it, so no raw row is copied.
    """
    if size_us % slide_us:
        raise ValueError("the size must be a whole number of slides")
    us = F.unix_micros(F.col(ts))
    steps = df.groupBy((us - F.pmod(us, F.lit(slide_us))).alias("_step"), *keys).agg(*[c.alias(n) for n, c in sums.items()])
    starts = F.sequence(F.col("_step") - F.lit(size_us - slide_us), F.col("_step"), F.lit(slide_us))
    out = steps.withColumn("_w", F.explode(starts)).groupBy("_w", *keys).agg(*[F.sum(n).alias(n) for n in sums])
    return out.select(F.timestamp_micros("_w").alias("window_start"), F.timestamp_micros(F.col("_w") + size_us).alias("window_end"), *keys, *sums)


def cumulate(
    df: DataFrame, keys: Sequence[str], ts: str, step_us: int, period_us: int, value: Column, name: str = "money"
) -> DataFrame:
    """Cumulating windows: within each period, the sum up to every step end.

    For each period and key with rows, one row per step end from the first
    step holding a row to the period end; steps without rows repeat the total
    so far.  Rows are summed per step first, then each step total is spread to
    the later step ends of its period (at most period/step rows each) and
    summed again, so no raw row is copied.
    """
    if period_us % step_us:
        raise ValueError("the period must be a whole number of steps")
    steps = period_us // step_us
    us = F.unix_micros(F.col(ts))
    period_start = us - F.pmod(us, F.lit(period_us))
    step_no = F.floor((us - period_start) / F.lit(step_us)).cast("int")
    per_step = (
        df.withColumn("_p", period_start)
        .withColumn("_k", step_no)
        .withColumn("_val", value)
        .groupBy("_p", *keys, "_k")
        .agg(F.sum("_val").alias("_s"))
    )
    spread = per_step.withColumn("_e", F.explode(F.sequence(F.col("_k") + 1, F.lit(steps))))
    out = spread.groupBy("_p", "_e", *keys).agg(F.sum("_s").alias(name))
    return out.select(
        F.timestamp_micros(F.col("_p")).alias("window_start"),
        F.timestamp_micros(F.col("_p") + F.col("_e").cast("long") * F.lit(step_us)).alias("window_end"),
        *keys,
        name,
    )


def session_starts(df: DataFrame, keys: Sequence[str], order: Sequence[Column], split: Column, gap_us: int, cuts: Cuts, name: str) -> DataFrame:
    """Add ``name``: the time ``split`` (microseconds) at which the row's session began.

    A row opens a session when it follows the key's previous row by more than ``gap_us``.
    Two running scans over the segments of ``cuts`` find each row's previous time and
    its session's start, so a long session of a hot key is spread over many tasks.
    """
    r = running(df, keys, order, {"_prev_us": ("max", split)}, split, exclusive=True, cuts=cuts)
    opens = F.when(F.col("_prev_us").isNull() | (split - F.col("_prev_us") > F.lit(gap_us)), split)
    return running(r, keys, order, {name: ("max", opens)}, split, cuts=cuts).drop("_prev_us")


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_us: int,
    aggs: Sequence[Column],
    tiebreak: Sequence[str] = (),
    rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT,
) -> DataFrame:
    """Gap-based sessions per key (or over everything when ``keys`` is empty).

    A row opens a session when it follows the key's previous row (in ``ts``
    order) by more than ``gap_us``; a gap of exactly ``gap_us`` stays in the
    session.  Output: keys, ``session_start`` (first ts), ``session_end``
    (last ts plus the gap) and ``aggs``.
    """
    order = [F.col(ts).asc()] + [F.col(c).asc() for c in tiebreak]
    split = F.unix_micros(F.col(ts))
    with_start = session_starts(df, keys, order, split, gap_us, find_cuts(df, keys, split, rows_per_segment), "_session_us")
    out = with_start.groupBy(*keys, "_session_us").agg(F.max(split).alias("_last_us"), *aggs)
    return out.select(
        *keys,
        F.timestamp_micros(F.col("_session_us")).alias("session_start"),
        F.timestamp_micros(F.col("_last_us") + F.lit(gap_us)).alias("session_end"),
        *[c for c in out.columns if c not in set(keys) | {"_session_us", "_last_us"}],
    )


def count_window_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], split: Column, size: int, **kw
) -> DataFrame:
    """Number rows into consecutive groups of ``size`` along ``order``: adds ``window_no`` (from 1) and ``pos_in_window``."""
    ranked = running(df, keys, order, {"_rank": ("sum", F.lit(1).cast("long"))}, split, **kw)
    return (
        ranked.withColumn("window_no", F.floor((F.col("_rank") - 1) / F.lit(size)).cast("long") + 1)
        .withColumn("pos_in_window", ((F.col("_rank") - 1) % F.lit(size)).cast("int") + 1)
        .drop("_rank")
    )


def full_count_windows(numbered: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Keep only rows of groups that reached ``size`` rows; a partial last group never fires."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys, "window_no")
    return numbered.withColumn("_fill", F.count(F.lit(1)).over(w)).where(F.col("_fill") == size).drop("_fill")
