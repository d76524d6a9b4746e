"""Trailing lists: the last N values of a key, or its values of a recent time span, after every row.

These are window frames that end at the current row.  For ordinary keys the
last N values are a plain window function.  A hot key is cut into segments like the running
scan does, and each segment also receives a copy of the rows it needs from
before its start (a halo): the previous N-1 rows, or the rows of the last
time span.  Every segment is then computed by its own task and halo rows are
dropped from the output, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.scan import DEFAULT_ROWS_PER_SEGMENT, find_cuts, running
from tidemark.session import ship_package

#: A row of a busy key brings a long list, so lists over a time span are shared out in smaller segments.
LISTED_ROWS_PER_SEGMENT = 1 << 14
#: Most list entries handed on at once, unless a single list is longer.
MOST_VALUES = 500_000
#: Stands for a missing time, before all others.
NO_TIME = -(1 << 62)


def last_n(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    split: Column,
    value: Column,
    n: int,
    name: str,
    rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT,
) -> DataFrame:
    """Add ``name``: the key's last ``n`` values up to and including this row, oldest first."""
    keys = list(keys)
    cols = df.columns
    cuts = find_cuts(df, keys, split, rows_per_segment)
    if not cuts.any:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-(n - 1), Window.currentRow)
        return df.withColumn(name, F.collect_list(value).over(w))
    ranked = running(df, keys, order, {"_tr_rank": ("sum", F.lit(1).cast("long"))}, split, cuts=cuts)
    r0 = F.col("_tr_rank") - 1
    own = F.when(F.col("_hot"), F.floor(r0 / F.lit(rows_per_segment))).otherwise(F.lit(0)).cast("long")
    # The last n-1 rows of a hot segment are also needed at the start of the next one.
    tail = F.col("_hot") & (F.pmod(r0, F.lit(rows_per_segment)) >= F.lit(rows_per_segment - (n - 1)))
    targets = F.when(tail, F.array(own, own + 1)).otherwise(F.array(own))
    spread = ranked.withColumn("_tr_own", own).withColumn("_tr_seg", F.explode(targets))
    w = Window.partitionBy(*keys, "_tr_seg").orderBy(*order).rowsBetween(-(n - 1), Window.currentRow)
    out = spread.withColumn(name, F.collect_list(value).over(w))
    return out.where(F.col("_tr_seg") == F.col("_tr_own")).select(*cols, name)


def _recent(keys: Sequence[str], cols: Sequence[str], span_us: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists of recent values for rows that come key by key and in order; the rows still needed are kept from batch to batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            before = 0 if kept is None else kept.num_rows
            rows = batch if kept is None else pa.concat_batches([kept, batch])
            codes = [rows.column(k).dictionary_encode("encode").indices.to_numpy() for k in keys]
            changed = np.logical_or.reduce([np.diff(c) != 0 for c in codes])
            starts = [0, *(np.flatnonzero(changed) + 1).tolist(), rows.num_rows]
            times = rows.column("_tw_t").to_numpy()
            first = np.empty(rows.num_rows, np.int64)
            for a, b in zip(starts, starts[1:]):
                first[a:b] = a + np.searchsorted(times[a:b], times[a:b] - span_us, "right")
            own = np.flatnonzero(rows.column("_tw_mine").to_numpy(zero_copy_only=False)[before:]) + before
            sizes = own + 1 - first[own]
            ends = np.cumsum(sizes)
            values = rows.column("_tw_v")
            at = 0
            while at < len(own):
                done = int(ends[at - 1]) if at else 0
                to = max(at + 1, int(np.searchsorted(ends, done + MOST_VALUES, "right")))
                offsets = np.append(0, ends[at:to] - done)
                places = np.arange(offsets[-1]) + np.repeat(first[own[at:to]] - offsets[:-1], sizes[at:to])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.take(pa.array(places)))
                picked = pa.array(own[at:to])
                yield pa.RecordBatch.from_arrays([*[rows.column(c).take(picked) for c in cols], lists], [*cols, "_tw_l"])
                at = to
            kept = rows.slice(int(first[-1]))

    return run


def within_time(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    split_us: Column,
    value: Column,
    span_us: int,
    name: str,
    rows_per_segment: int = LISTED_ROWS_PER_SEGMENT,
) -> DataFrame:
    """Add ``name``: the key's values of rows with time later than this row's time minus ``span_us``,
    up to and including this row along the ascending ``order`` columns, oldest first.

    ``order`` is total within a key, and ``split_us`` is its leading column's time in microseconds.
    The lists of a busy key grow with the square of its rows.  They are cut from one array of its
    values and handed on as they are made, so a task holds one time span of rows and a few lists.
    All columns of ``df`` pass through Python; leave out those not needed.
    """
    keys = list(keys)
    cols = df.columns
    base = df.withColumns({"_tw_t": F.coalesce(split_us.cast("long"), F.lit(NO_TIME)), "_tw_v": value})
    cuts = find_cuts(base, keys, F.col("_tw_t"), rows_per_segment)
    if cuts.any:
        own, last = cuts.segment(F.col("_tw_t")), cuts.segment(F.col("_tw_t") + F.lit(span_us - 1))
        spread = cuts.bounded(base).withColumn("_tw_own", own).withColumn("_tw_seg", F.explode(F.sequence(own, last)))
        spread = spread.withColumn("_tw_mine", F.col("_tw_seg") == F.col("_tw_own")).drop("_cuts", "_tw_own")
    else:
        spread = base.withColumns({"_tw_seg": F.lit(0).cast("long"), "_tw_mine": F.lit(True)})
    part = [*keys, "_tw_seg"]
    ship_package(df.sparkSession)
    listed = T.StructField("_tw_l", T.ArrayType(base.schema["_tw_v"].dataType))
    # A set number of partitions: their lists are far larger than the rows that Spark would size them by.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = spread.repartition(partitions, *part).sortWithinPartitions(*part, "_tw_t", *order)
    return ordered.mapInArrow(_recent(part, cols, span_us), T.StructType([*df.schema.fields, listed])).withColumnRenamed("_tw_l", name)
