"""Event time: watermarks beside rows, late-row detection and per-partition watermarks.

A watermark at a row is the largest event time among rows that arrived
strictly before it, minus the allowed delay.  Over a batch table that is an
exclusive running maximum along arrival order across the whole input, which
the segmented scan computes without sending everything to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.aggregates import money_parts, money_value
from tidemark.operators.scan import checked_broadcast, running
from tidemark.sources.records import ARRIVAL_ORDER


def watermark_column(df: DataFrame, event_ts: str, delay_us: int, name: str = "watermark", rows_per_segment: int | None = None,
                     start_us: int | None = None) -> DataFrame:
    """Add the watermark current when each row arrived (NULL before any event time arrived).

    ``start_us`` is the largest event time (epoch microseconds) seen before
    ``df`` begins, for a stream's micro-batch that continues earlier ones.
    """
    kw = {} if rows_per_segment is None else {"rows_per_segment": rows_per_segment}
    order = [F.col(c).asc() for c in ARRIVAL_ORDER]
    out = running(
        df, [], order, {"_wm_us": ("max", F.unix_micros(F.col(event_ts)))}, F.unix_micros(F.col("kafka_ts")), exclusive=True, **kw
    )
    mark = F.col("_wm_us") if start_us is None else F.greatest(F.col("_wm_us"), F.lit(int(start_us)))
    return out.withColumn(name, F.timestamp_micros(mark - F.lit(delay_us))).drop("_wm_us")


def mark_late(df: DataFrame, event_ts: str, delay_us: int, window_end: str, rows_per_segment: int | None = None,
              start_us: int | None = None) -> DataFrame:
    """Add ``watermark`` and ``is_late`` (window end at or before the watermark when the row arrived)."""
    out = watermark_column(df, event_ts, delay_us, rows_per_segment=rows_per_segment, start_us=start_us)
    return out.withColumn("is_late", F.coalesce(F.col(window_end) <= F.col("watermark"), F.lit(False)))


def partition_watermarks(df: DataFrame, partition: str, event_ts: str, delay_us: int) -> DataFrame:
    """Per input partition: its watermark, lag behind the most advanced one, and which holds time back.

    One aggregate row per partition; the final ranking runs over that small table.
    """
    per = df.where(F.col(event_ts).isNotNull()).groupBy(partition).agg(
        (F.max(F.unix_micros(F.col(event_ts))) - F.lit(delay_us)).alias("_wm")
    )
    everything = Window.partitionBy(F.lit(0))
    slowest = Window.partitionBy(F.lit(0)).orderBy(F.col("_wm").asc(), F.col(partition).asc())
    return per.select(
        F.col(partition),
        F.timestamp_micros(F.col("_wm")).alias("partition_watermark"),
        F.floor((F.col("_wm") - F.max("_wm").over(everything)) / F.lit(1000)).cast("long").alias("lag_ms"),
        (F.row_number().over(slowest) == 1).alias("is_slowest"),
    )


def _floor_to(ms: Column, size_ms: int) -> Column:
    return ms - F.pmod(ms, F.lit(size_ms))


def arrival_marks(df: DataFrame, partition: str, ms: str, delay_ms: int, size_ms: int) -> DataFrame:
    """How far each input partition has come, in steps of one window: ``partition``, ``window_ms``, ``reached_ms``, ``arrival``.

    ``arrival`` is the position of the first record of the window that moves its partition's mark, the
    largest event time less the delay, to ``reached_ms`` or past it.  The table has at most two rows
    per partition and window; those of several batches can be put together.
    """
    time = F.col(ms)
    return df.groupBy(partition, _floor_to(time, size_ms).alias("window_ms"), _floor_to(time - delay_ms, size_ms).alias("reached_ms")).agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival")
    )


def window_closings(marks: DataFrame, partition: str, size_ms: int) -> DataFrame:
    """(window_ms, closing) for the windows in ``marks``: the position at which all partitions have passed the window's end, or NULL.

    A partition passes the ends between two of its steps at one position, and these positions
    only grow.  So a window closes at the latest position among all steps that start before its
    end, one running maximum for all partitions together.
    """
    steps = marks.groupBy(partition, "reached_ms").agg(F.min("arrival").alias("arrival"))
    along = Window.partitionBy(partition).orderBy("reached_ms")
    passed = F.struct(F.lit(False).alias("never"), F.min("arrival").over(along.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("at"))
    before = F.coalesce(F.lag("reached_ms").over(along), F.lit(-(2**63)))
    last = F.lead("reached_ms").over(along).isNull()
    steps = steps.select("reached_ms", before.alias("before"), passed.alias("passed"), last.alias("last"))
    never = F.struct(F.lit(True).alias("never"), F.lit(None).cast(marks.schema["arrival"].dataType).alias("at"))
    ongoing = steps.select(F.col("before").alias("t"), F.col("passed").alias("step")).union(steps.where("last").select("reached_ms", never))
    ends = marks.select("window_ms", (F.col("window_ms") + size_ms).alias("t")).distinct()
    # At equal times the window comes first: a step counts for the ends after its start.
    order = [F.col("t").asc(), F.col("window_ms").asc_nulls_last()]
    found = running(ends.unionByName(ongoing, allowMissingColumns=True), [], order, {"latest": ("max", F.col("step"))}, F.col("t"))
    return found.where("window_ms IS NOT NULL").select("window_ms", F.col("latest.at").alias("closing"))


def timely_counts(df: DataFrame, closings: DataFrame, ms: str, money: str, size_ms: int) -> DataFrame:
    """Per window, the records before and after its closing position, and the money of those before in two exact parts."""
    small, _ = checked_broadcast(closings)
    timely = F.col("closing").isNull() | (F.struct(*ARRIVAL_ORDER) < F.col("closing"))
    parts = money_parts(F.when(F.col("_timely"), F.col(money)))
    rows = df.withColumn("window_ms", _floor_to(F.col(ms), size_ms)).join(small, "window_ms").withColumn("_timely", timely)
    return rows.groupBy("window_ms").agg(
        F.count_if("_timely").alias("on_time"), F.count_if(~F.col("_timely")).alias("late"), F.sum(parts["exact"]).alias("exact"), F.sum(parts["rest"]).alias("rest")
    )


def completeness(counts: DataFrame, closings: DataFrame, size_ms: int) -> DataFrame:
    """One row per window from its counts, of one or more batches, and its closing position."""
    totals = counts.groupBy("window_ms").agg(*[F.sum(c).alias(c) for c in ("on_time", "late", "exact", "rest")])
    return totals.join(closings, "window_ms").select(
        F.timestamp_millis("window_ms").alias("window_start"), F.timestamp_millis(F.col("window_ms") + size_ms).alias("window_end"),
        F.col("closing.kafka_ts").alias("closed_at"), "on_time", "late",
        F.coalesce(money_value(F.struct("exact", "rest")), F.lit(0.0)).alias("money"),
    )
