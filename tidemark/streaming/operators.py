"""Structured Streaming forms of the windowed, stateful and join operators.

The batch jobs compute per-record streaming results over whole tables.  The
functions here are the same operators as streaming queries, for inputs that
keep arriving: a watermark bounds the state Spark keeps, copies of a record
are dropped, and the query's checkpoint makes a restart
continue exactly where it stopped.

* ``windowed_totals``: event-time window aggregates with a watermark; rows
  older than the watermark are dropped, as late data is.
* ``cumulating_totals``: cumulative sums at every step of a period, each
  row spread to the step ends it counts toward.
* ``running_sum``, ``running_max``, ``count_windows`` and ``running_changelog``: folds of each key's
  rows in arrival order (``streaming.keyed``), with the fold's state kept between triggers.
* ``latest_as_of``: facts joined to the latest change of a dimension that
  arrived before them, the dimension value kept per key.
* ``interval_join`` and ``window_join``: stream-stream joins, inner or outer, of rows
  whose times lie within bounds of each other or in the same window; the watermarks let
  Spark emit rows without a partner and drop state that can no longer match.
* ``LateRowSplitter``: a ``foreachBatch`` writer that marks each row late
  or on time by the watermark current at its own arrival, carrying the
  high-water mark from batch to batch, and writes the two parts apart.
* ``GlobalCountWindows``: full groups of N consecutive rows over the whole
  stream, numbered across micro-batches by a carried row count.
* ``run_available``: run a query over everything available now, then stop.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.eventtime import arrival_marks, completeness, timely_counts, window_closings
from tidemark.streaming.keyed import fold_keys

STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# How a query keeps its state: each micro-batch saves what it changed instead of whole files, writes keys without
# reading them first to count rows, and a join has one store per task instead of four.
STATE_SETTINGS = {
    STORE: ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def windowed_totals(
    stream: DataFrame, event_ts: str, size: str, keys: Sequence[str], aggs: Sequence[Column], slide: str | None = None
) -> DataFrame:
    """Aggregates per key and event-time window (tumbling, or sliding when ``slide`` is given).

    In update mode each trigger emits the windows it changed, and without a
    watermark every late row still counts.  In append mode, which needs one, a
    window is emitted once, when the watermark passes its end.
    """
    w = F.window(event_ts, size, slide) if slide else F.window(event_ts, size)
    out = stream.groupBy(w.alias("w"), *keys).agg(*aggs)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys,
                      *[c for c in out.columns if c not in ("w", *keys)])


def cumulating_totals(stream: DataFrame, event_ts: str, step_us: int, period_us: int, keys: Sequence[str],
                      value: Column, name: str) -> DataFrame:
    """Within each period, the sum of ``value`` up to every step end, per key.

    Each row adds to the windows from its own step end to the period end (at
    most period/step of them), so a plain update-mode aggregate keeps every
    cumulative window current.  Grouping by the period window on the
    watermarked ``event_ts`` lets Spark drop periods the watermark has passed.
    """
    if period_us % step_us:
        raise ValueError("the period must be a whole number of steps")
    steps = period_us // step_us
    us = F.unix_micros(F.col(event_ts))
    step_no = F.floor(F.pmod(us, F.lit(period_us)) / F.lit(step_us)).cast("int")
    spread = stream.withColumn("_e", F.explode(F.sequence(step_no + 1, F.lit(steps)))).withColumn("_v", value)
    period = F.window(event_ts, f"{period_us // 1_000_000} seconds")
    out = spread.groupBy(period.alias("_w"), "_e", *keys).agg(F.sum("_v").alias(name))
    return out.select(
        F.col("_w.start").alias("window_start"),
        F.timestamp_micros(F.unix_micros(F.col("_w.start")) + F.col("_e").cast("long") * F.lit(step_us)).alias("window_end"),
        *keys, name,
    )


class Rows:
    """One key's rows of one trigger, as numpy columns sorted along ``order``.

    pandas per-call costs (sorting a frame, converting timestamps, copying)
    dominate small groups, so the rows are sorted once with ``np.lexsort``
    and read column by column.
    """

    def __init__(self, pdfs, order: Sequence[str]):
        import numpy as np
        import pandas as pd

        chunks = list(pdfs)
        self.pdf = chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)
        self.n = len(self.pdf)
        self.idx = None
        if self.n > 1:
            self.idx = np.lexsort([self._raw(c) for c in reversed(list(order))])

    def _raw(self, name: str):
        import pandas as pd

        s = self.pdf[name]
        if pd.api.types.is_datetime64_any_dtype(s.dtype):
            if getattr(s.dtype, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            return s.to_numpy(dtype="datetime64[us]").astype("int64")
        return s.to_numpy()

    def col(self, name: str):
        a = self.pdf[name].to_numpy()
        return a if self.idx is None else a[self.idx]

    def micros(self, name: str):
        a = self._raw(name)
        return a if self.idx is None else a[self.idx]

    def frame(self, cols: Sequence[str], **extra):
        import pandas as pd

        data = {c: self.col(c) for c in cols}
        data.update(extra)
        return pd.DataFrame(data)


def running_sum(stream: DataFrame, key: str, value: str, order: Sequence[str], carry: Sequence[str] = (),
                out_col: str = "running_total") -> DataFrame:
    """After every row with a value, the key's total so far (summed in decimal, returned as double)."""

    def fold(kept, values):
        total, found = Decimal(kept or 0), []
        for v in values:
            total += Decimal(repr(float(v)))
            found.append((float(total),))
        return str(total), None, found

    return fold_keys(stream.where(F.col(value).isNotNull()), key, order, [value], fold, [*carry, key, value], f"{out_col} DOUBLE")


def running_max(stream: DataFrame, key: str, value: str, holder: str, order: Sequence[str], carry: Sequence[str] = (),
                out_col: str = "max_value", holder_col: str = "max_holder") -> DataFrame:
    """After every row with a value, the key's largest value so far and the first row's ``holder`` that reached it."""

    def fold(kept, values, holders):
        best, who = kept or (None, None)
        found = []
        for v, h in zip(values, holders):
            if best is None or float(v) > best:
                best, who = float(v), h
            found.append((best, who))
        return (best, who), None, found

    added = [T.StructField(out_col, T.DoubleType()), T.StructField(holder_col, stream.schema[holder].dataType)]
    return fold_keys(stream.where(F.col(value).isNotNull()), key, order, [value, holder], fold, [*carry, key], added)


def latest_as_of(stream: DataFrame, key: str, is_change: str, value: str, order: Sequence[str],
                 carry: Sequence[str] = (), out_col: str = "latest") -> DataFrame:
    """For each fact row, the ``value`` of the latest change row of its key that came before it.

    ``stream`` mixes changes (``is_change`` true) and facts of a dimension
    keyed by ``key``, in ``order``; a change with a NULL ``value`` (a delete)
    hides older values.  The key's state is its current value; only facts are
    emitted, with ``carry`` columns and ``out_col``.
    """

    def fold(current, changes, values):
        places, found = [], []
        for i, (change, v) in enumerate(zip(changes, values)):
            if change:
                current = None if v is None or v != v else v
            else:
                places.append(i)
                found.append((current,))
        return current, places, found

    return fold_keys(stream, key, order, [is_change, value], fold, [*carry, key], [T.StructField(out_col, stream.schema[value].dataType)])


def count_windows(stream: DataFrame, key: str, value: str, order: Sequence[str], size: int,
                  last_cols: Sequence[str] = ()) -> DataFrame:
    """Sum of ``value`` over each full group of ``size`` consecutive rows of a key; a partial group waits.

    Emits the key, the group number (from 1), the sum and the ``last_cols``
    of the group's last row (prefixed ``last_``).  The state is the open
    group: its number, row count and running sum.
    """

    def fold(kept, values):
        window_no, count, total = kept or (1, 0, 0.0)
        places, found = [], []
        for i, v in enumerate(values):
            count, total = count + 1, total + float(v)
            if count == size:
                places.append(i)
                found.append((window_no, total))
                window_no, count, total = window_no + 1, 0, 0.0
        return (window_no, count, total), places, found

    rows = stream.where(F.col(value).isNotNull())
    out = fold_keys(rows, key, order, [value], fold, [key, *last_cols], "window_no LONG, window_sum DOUBLE")
    return out.select(key, "window_no", F.col("window_sum").alias(value), *[F.col(c).alias(f"last_{c}") for c in last_cols])


def running_changelog(stream: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """The changelog of a key's running total: ``+I`` for its first row, then ``-U`` old and ``+U`` new."""

    def fold(kept, values):
        n, total = kept or (0, "0")
        total, places, found = Decimal(total), [], []
        for i, v in enumerate(values):
            n += 1
            before, total = total, total + Decimal(repr(float(v)))
            found += [(n, "+I", float(total))] if n == 1 else [(n, "-U", float(before)), (n, "+U", float(total))]
            places += [i] * (1 if n == 1 else 2)
        return (n, str(total)), places, found

    return fold_keys(stream.where(F.col(value).isNotNull()), key, order, [value], fold, [key], "n LONG, op STRING, total DOUBLE")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    left_ts: str,
    right_ts: str,
    lower: str,
    upper: str,
    how: str = "inner",
) -> DataFrame:
    """Join on keys and ``left_ts + lower <= right_ts < left_ts + upper``.

    Both sides must carry watermarks on their time columns; ``lower`` and
    ``upper`` are interval literals such as ``-10 minutes``.  With ``how`` left_outer, right_outer
    or full_outer, a row without a partner appears once the watermarks rule one out.
    """
    cond = [left[a] == right[b] for a, b in keys]
    cond.append(right[right_ts] >= left[left_ts] + F.expr(f"INTERVAL {lower}"))
    cond.append(right[right_ts] < left[left_ts] + F.expr(f"INTERVAL {upper}"))
    return left.join(right, on=cond, how=how)


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]], left_ts: str, right_ts: str, size: str,
                how: str = "inner") -> DataFrame:
    """Join rows with equal keys whose times lie in the same tumbling window; adds ``left_window`` and ``right_window``.

    Both sides must carry watermarks on their time columns.  With an outer ``how``, rows without a partner
    appear once the watermarks pass the end of their window; then the window's state is gone.
    """

    def windowed(side: DataFrame, ts: str, name: str) -> DataFrame:
        # The window carries the watermark on; a second column with one is not allowed.
        return side.withColumn(name, F.window(ts, size)).withColumn(ts, F.timestamp_micros(F.unix_micros(ts)))

    left, right = windowed(left, left_ts, "left_window"), windowed(right, right_ts, "right_window")
    cond = [left[a] == right[b] for a, b in keys] + [left["left_window"] == right["right_window"]]
    return left.join(right, on=cond, how=how)


def _largest_before(spark, folder: str, column: str, batch_id: int) -> int | None:
    """The largest value that batches before ``batch_id`` left in ``folder``, on any storage; None before the first."""
    try:
        marks = spark.read.schema(f"{column} LONG, batch LONG").parquet(folder)
        return marks.where(F.col("batch") < batch_id).agg(F.max(column)).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class LateRowSplitter:
    """Split micro-batches into on-time and late rows by the watermark at each row's arrival.

    The watermark at a row is the largest event time among rows that arrived
    before it, in this micro-batch or earlier ones, minus ``delay_us``; a row
    is late when ``window_end`` is at or before it.  Within a batch this is the
    running maximum of the batch table (``operators.eventtime``); between
    batches the high-water mark is stored per batch id under ``folder``, so a
    replayed batch sees the same mark and splits the same way.  Spark's own
    watermark moves only between micro-batches and drops late rows silently;
    this keeps them, per row.
    """

    def __init__(self, folder: str, event_ts: str, delay_us: int, window_end: str, on_time, late):
        self.folder = folder.rstrip("/")
        self.event_ts, self.delay_us, self.window_end = event_ts, delay_us, window_end
        self.on_time, self.late = on_time, late

    def _mark_before(self, spark, batch_id: int) -> int | None:
        return _largest_before(spark, self.folder, "mark_us", batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from tidemark.operators.eventtime import mark_late

        spark = batch.sparkSession
        before = self._mark_before(spark, batch_id)
        marked = mark_late(batch, self.event_ts, self.delay_us, self.window_end, start_us=before).persist()
        try:
            self.late(marked.where(F.col("is_late")), batch_id)
            self.on_time(marked.where(~F.col("is_late")), batch_id)
            top = marked.agg(F.max(F.unix_micros(F.col(self.event_ts)))).first()[0]
            mark = max(x for x in (before, top) if x is not None) if (before, top) != (None, None) else None
            spark.createDataFrame([(mark,)], "mark_us LONG").write.mode("overwrite").parquet(
                f"{self.folder}/batch={int(batch_id):012d}")
        finally:
            marked.unpersist()


class GlobalCountWindows:
    """Full groups of ``size`` consecutive rows over a whole stream, without routing it through one key.

    A stateful fold over a constant key would send every row of the stream
    to one task.  Instead each micro-batch numbers its rows along ``order``
    with the skew-safe running scan, offset by the number of rows of earlier
    batches (stored per batch id under ``folder``, so a replayed batch is
    numbered the same), and writes partial aggregates per group number.  A
    group cut by a batch boundary has two partials; ``read`` merges them and
    keeps groups that reached ``size`` rows.

    ``partials`` maps output names to ``(kind, column)`` with kind ``sum``,
    ``min`` or ``max``.
    """

    def __init__(self, folder: str, size: int, order: Sequence[str], split: Column, partials: dict):
        self.folder = folder.rstrip("/")
        self.size, self.order, self.split, self.partials = size, list(order), split, dict(partials)

    def _rows_before(self, spark, batch_id: int) -> int:
        return _largest_before(spark, f"{self.folder}/counts", "rows", batch_id) or 0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from tidemark.operators.scan import running

        spark = batch.sparkSession
        before = self._rows_before(spark, batch_id)
        ranked = running(batch, [], [F.col(c).asc() for c in self.order], {"_rank": ("sum", F.lit(1).cast("long"))},
                         self.split).persist()
        try:
            numbered = ranked.withColumn("window_no", F.floor((F.lit(before) + F.col("_rank") - 1) / self.size).cast("long") + 1)
            agg = {"sum": F.sum, "min": F.min, "max": F.max}
            parts = numbered.groupBy("window_no").agg(
                *[agg[kind](col).alias(name) for name, (kind, col) in self.partials.items()],
                F.count(F.lit(1)).alias("_rows"))
            parts.write.mode("overwrite").parquet(f"{self.folder}/partials/batch={int(batch_id):012d}")
            total = before + ranked.count()
            spark.createDataFrame([(total,)], "rows LONG").write.mode("overwrite").parquet(
                f"{self.folder}/counts/batch={int(batch_id):012d}")
        finally:
            ranked.unpersist()

    def read(self, spark) -> DataFrame:
        agg = {"sum": F.sum, "min": F.min, "max": F.max}
        parts = spark.read.parquet(f"{self.folder}/partials")
        merged = parts.groupBy("window_no").agg(
            *[agg[kind](F.col(name)).alias(name) for name, (kind, _) in self.partials.items()],
            F.sum("_rows").alias("_rows"))
        return merged.where(F.col("_rows") == self.size).drop("_rows")


class WindowCompleteness:
    """Windows that close once every input partition has passed their end, and the records on either side of that moment.

    For micro-batches in arrival order that hold each record once.  Each batch adds its partitions'
    marks and its counts under its own id in ``folder``: a restarted stream goes on from the marks
    of all earlier batches, and a replayed batch replaces what it wrote.
    """

    def __init__(self, folder: str, partition: str, ms: str, money: str, size_ms: int, delay_ms: int):
        self.folder, self.partition, self.ms, self.money = folder.rstrip("/"), partition, ms, money
        self.size_ms, self.delay_ms = size_ms, delay_ms

    def _closings(self, spark, up_to: int | None = None) -> DataFrame:
        marks = spark.read.parquet(f"{self.folder}/marks")
        return window_closings(marks if up_to is None else marks.where(F.col("batch") <= up_to), self.partition, self.size_ms)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            marks = arrival_marks(batch, self.partition, self.ms, self.delay_ms, self.size_ms)
            marks.write.mode("overwrite").parquet(f"{self.folder}/marks/batch={batch_id}")
            counts = timely_counts(batch, self._closings(batch.sparkSession, batch_id), self.ms, self.money, self.size_ms)
            counts.write.mode("overwrite").parquet(f"{self.folder}/counts/batch={batch_id}")
        finally:
            batch.unpersist()

    def read(self, spark) -> DataFrame:
        """The windows so far, with when each closed."""
        return completeness(spark.read.parquet(f"{self.folder}/counts"), self._closings(spark), self.size_ms)


def run_available(df: DataFrame, checkpoint: str, output_mode: str = "append", path: str | None = None,
                  batch_writer=None, timeout_s: int | None = None) -> None:
    """Process everything available now, then stop; a later call with the same checkpoint continues.

    It takes as long as it needs unless ``timeout_s`` is given.  State is kept in RocksDB, on each executor's disk and in the checkpoint.
    Writes append-mode output to a parquet table at ``path``, or hands each
    micro-batch to ``batch_writer(df, batch_id)`` (for update-mode output).
    """
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).trigger(availableNow=True)
    conf = df.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():  # a query keeps the settings it starts with
        conf.set(name, value)
    try:
        q = w.foreachBatch(batch_writer).start() if batch_writer else w.format("parquet").start(path)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    try:
        if timeout_s is None:
            q.awaitTermination()
        elif not q.awaitTermination(timeout_s):
            raise TimeoutError(f"stream did not finish within {timeout_s} s")
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
