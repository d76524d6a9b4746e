"""Dropping the copies of topic records with a state that does not grow with the stream.

Offsets rise within a partition, so the records seen are ranges of offsets, one range
while none is missing.  A late record fills its gap and still counts; no watermark is involved.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from tidemark.streaming.state import load, save

# Offsets of one partition are dealt to lanes in blocks, so that a busy partition is not one task's work.
LANES, BLOCK = 8, 4096


class SeenRanges:
    """Whole numbers seen so far, as disjoint ranges ``[start, end)`` that do not touch."""

    def __init__(self, ranges: dict[int, tuple[int]]):
        self.starts = np.array(sorted(ranges), np.int64)
        self.ends = np.array([ranges[s][0] for s in self.starts.tolist()], np.int64)

    def add(self, numbers: np.ndarray) -> np.ndarray:
        """Add ``numbers``; returns the positions of those not seen before, each number once."""
        at = np.searchsorted(self.starts, numbers, "right") - 1
        new = np.flatnonzero((at < 0) | (numbers >= np.append(self.ends, 0)[at]))
        values, first = np.unique(numbers[new], return_index=True)
        if len(values):
            starts = np.concatenate([self.starts, values])
            ends = np.concatenate([self.ends, values + 1])
            order = starts.argsort()
            starts, ends = starts[order], ends[order]
            apart = np.append(True, starts[1:] > ends[:-1])
            self.starts, self.ends = starts[apart], ends[np.append(apart[1:], True)]
        return np.sort(new[first])

    def ranges(self) -> dict[int, tuple[int]]:
        return {s: (e,) for s, e in zip(self.starts.tolist(), self.ends.tolist())}


class _FirstCopies(StatefulProcessor):
    def __init__(self, position: str, width: int):
        self._position, self._width = position, width

    def init(self, handle) -> None:
        self._ranges = handle.getMapState("ranges", "start LONG", "end LONG")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        before = load(self._ranges)
        seen = SeenRanges(before)
        for frame in rows:
            new = seen.add(frame[self._position].to_numpy(np.int64))
            yield frame.iloc[:, : self._width] if len(new) == len(frame) else frame.iloc[new, : self._width]
        save(self._ranges, before, seen.ranges())

    def close(self) -> None:
        pass


def _is_packed(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.LongType, T.TimestampType))


def _packed(field: T.StructField) -> list[Column]:
    """Longs and timestamps as longs beside a mark for NULL: pandas would turn longs beside NULLs into floats and has no distant years."""
    column = F.col(field.name)
    if not _is_packed(field):
        return [column]
    number = F.unix_micros(column) if isinstance(field.dataType, T.TimestampType) else column
    return [F.coalesce(number, F.lit(0)).alias(field.name), column.isNull().alias(f"{field.name}_missing")]


def _unpacked(field: T.StructField) -> Column:
    column = F.col(field.name)
    if _is_packed(field):
        value = F.timestamp_micros(column) if isinstance(field.dataType, T.TimestampType) else column
        column = F.when(~F.col(f"{field.name}_missing"), value)
    return column.alias(field.name)


def first_copies(stream: DataFrame, partition: Sequence[str] = ("kafka_partition",), offset: str = "kafka_offset") -> DataFrame:
    """One copy of every record of ``stream``, however late it comes.

    ``partition`` names the columns within which offsets count.

    Give it the records as they were delivered: whatever a filter took out before leaves a gap, and each
    gap is an entry of the state.  Records without a position cannot be told apart and are
    dropped.  Columns hold simple types.  Set watermarks after this step.
    """
    fields = stream.schema.fields
    at = F.col(offset)
    block = F.floor(at / BLOCK)
    placed = stream.dropna(subset=[*partition, offset]).select(
        *[c for f in fields for c in _packed(f)],
        F.pmod(block, F.lit(LANES)).alias("copies_lane"),
        # A lane's blocks follow each other without a gap.
        (F.floor(block / LANES) * BLOCK + F.pmod(at, F.lit(BLOCK))).alias("copies_place"),
    )
    schema = T.StructType(placed.schema.fields[:-2])
    once = placed.groupBy(*partition, "copies_lane").transformWithStateInPandas(_FirstCopies("copies_place", len(schema)), schema, "Append", "None")
    return once.select(*[_unpacked(f) for f in fields])
