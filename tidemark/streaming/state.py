"""Keyed state for results that follow each key from record to record.

Most of these fold all keys of a shard together (``streaming.keyed``).  ``running_two_level`` has few keys
with many entries each: its ``KeyedProcessor`` reads and writes a map state entry by entry, so that a record
rewrites the entries it changes and not the key's whole state.

No watermark is involved, except for the timers: a record counts however late it comes.  State that expires does
so by the records' own clock, as the results demand.  With ``idle_ms``, what was not written for that much of the
cluster's clock is dropped too, which frees the state of silent keys.  For ``running_two_level`` Spark then runs
micro-batches without end, so leave it out there where a query shall stop by itself.

* ``running_total_with_expiry``: a total that restarts after a silence.
* ``trailing_values``: the last N values, or those of a recent time span.
* ``gap_sessions`` and ``event_time_sessions``: sessions closed by silence, the
  second with late rows that extend or merge them.
* ``running_two_level``: totals of a key and of the inner keys below it, which may expire.
* ``delay_timers``: an output at a set time after each record, without further input.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from tidemark.streaming.keyed import ShardRows, ShardState, fold_keys, shard_of
from tidemark.streaming.operators import Rows


def load(state) -> dict:
    """A key's map state as a dictionary of tuples by the entry's name."""
    return {name[0]: tuple(value) for name, value in state.iterator()}


def save(state, before: dict, after: dict) -> None:
    """Write what changed between two dictionaries of a map state's entries."""
    for name in before.keys() - after.keys():
        state.removeKey((name,))
    for name, value in after.items():
        if before.get(name) != value:
            state.updateValue((name,), value)


class KeyedProcessor(StatefulProcessor):
    """Base of processors that take a key's rows of a micro-batch together, sorted along ``order``.

    A subclass opens its states in ``init(handle)`` and returns the output rows from ``take(key, rows)``.
    """

    def __init__(self, order: Sequence[str], idle_ms: int | None = None):
        self.order, self.idle_ms = list(order), idle_ms

    def take(self, key: tuple, rows: Rows) -> pd.DataFrame:
        raise NotImplementedError

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        yield self.take(key, Rows(rows, self.order))

    def close(self) -> None:
        pass


def process(stream: DataFrame, keys: Sequence[str], processor: KeyedProcessor, columns: Sequence[str], added: str,
            mode: str = "append", clock: str | None = None) -> DataFrame:
    """Run ``processor`` on each key of ``stream``; it returns ``columns`` of the stream and those that ``added`` declares."""
    fields = [stream.schema[c] for c in columns] + T._parse_datatype_string(added).fields
    clock = clock or ("ProcessingTime" if processor.idle_ms else "None")
    return stream.groupBy(*keys).transformWithStateInPandas(processor, T.StructType(fields), mode, clock)


def _exact(value: float) -> Decimal:
    return Decimal(repr(float(value)))


def running_total_with_expiry(stream: DataFrame, key: str, value: str, clock: str, order: Sequence[str], ttl_us: int,
                              carry: Sequence[str] = (), name: str = "running", idle_ms: int | None = None) -> DataFrame:
    """After every row with a value, the key's total since its state last expired.

    A row at least ``ttl_us`` of ``clock`` after the key's previous one starts from zero.
    """

    def fold(kept, values, times):
        total, written = kept or ("0", None)
        total, found = Decimal(total), []
        for v, now in zip(values, times):
            if written is None or now - written >= ttl_us:
                total = Decimal(0)
            total, written = total + _exact(v), now
            found.append((float(total),))
        return (str(total), written), None, found

    rows = stream.where(F.col(value).isNotNull())
    return fold_keys(rows, key, order, [value, clock], fold, [key, *carry], f"{name} DOUBLE", idle_ms=idle_ms)


def trailing_values(stream: DataFrame, key: str, value: str, clock: str, order: Sequence[str], last_n: int | None = None,
                    span_us: int | None = None, carry: Sequence[str] = (), name: str = "values", idle_ms: int | None = None) -> DataFrame:
    """After every row with a value, the key's recent values, oldest first, as text.

    These are the last ``last_n``, or those less than ``span_us`` of ``clock`` before the row.
    """
    if (last_n is None) == (span_us is None):
        raise ValueError("give exactly one of last_n and span_us")

    def fold(kept, values, times):
        before, texts = kept or ([], [])
        times, texts = before + times, texts + [str(v) for v in values]
        first, found = 0, []
        for i in range(len(before), len(times)):
            if last_n:
                first = max(first, i + 1 - last_n)
            else:
                while times[first] <= times[i] - span_us:
                    first += 1
            found.append((texts[first : i + 1],))
        return (times[first:], texts[first:]), None, found

    rows = stream.where(F.col(value).isNotNull())
    return fold_keys(rows, key, order, [value, clock], fold, [key, *carry], f"{name} ARRAY<STRING>", idle_ms=idle_ms, piece=256)


def _sessions(stream: DataFrame, key: str, order: Sequence[str], inputs: Sequence[str], fold, idle_ms: int | None, *sums: str) -> DataFrame:
    """Fold rows into sessions, whose start and end the fold gives in microseconds."""
    added = ", ".join(["session_start LONG", "session_end LONG", "events LONG", *[f"session_{c} DOUBLE" for c in sums]])
    found = fold_keys(stream, key, order, inputs, fold, [key], added, "update", idle_ms)
    times = [F.timestamp_micros(c).alias(c) for c in ("session_start", "session_end")]
    return found.select(key, *times, "events", *[F.col(f"session_{c}").alias(c) for c in sums])


def gap_sessions(stream: DataFrame, key: str, clock: str, gap_us: int, order: Sequence[str], idle_ms: int | None = None) -> DataFrame:
    """Per key, sessions on a clock that only moves forward (such as arrival), closed by more than ``gap_us`` of silence.

    Each micro-batch emits the sessions it closed and the open one as it is now, so a table keyed by
    (key, session_start) ends with the final sessions.
    """

    def fold(kept, times):
        start, last, events = kept or (None, None, 0)
        found = []
        for now in times:
            if last is not None and now - last > gap_us:
                found.append((start, last + gap_us, events))
                start, events = None, 0
            start, last, events = now if start is None else start, now, events + 1
        found.append((start, last + gap_us, events))
        return (start, last, events), [0] * len(found), found

    return _sessions(stream, key, order, [clock], fold, idle_ms)


def event_time_sessions(stream: DataFrame, key: str, ts: str, value: str, gap_us: int, idle_ms: int | None = None) -> DataFrame:
    """Per key, event-time sessions closed by more than ``gap_us`` of silence, with rows and sum of ``value``.

    A late row extends a session, merges two or begins one of its own.  Each micro-batch emits the sessions
    it changed; one that became part of an earlier session is emitted with NULL ``events``.  A table
    keyed by (key, session_start) without those rows holds the current sessions.
    """

    def fold(kept, times, values):
        before = {start: tuple(session) for start, *session in kept or ()}
        parts = [(start, *session) for start, session in before.items()]
        parts += [(now, now, 1, "0" if v is None or v != v else repr(float(v))) for now, v in zip(times, values)]
        after, start = {}, None
        for first, last, events, total in sorted(parts):
            if start is not None and first - after[start][0] <= gap_us:
                end, count, amount = after[start]
                after[start] = (max(end, last), count + events, str(Decimal(amount) + Decimal(total)))
            else:
                start, after[first] = first, (last, events, total)
        found = [(s, last + gap_us, n, float(total)) for s, (last, n, total) in after.items() if before.get(s) != (last, n, total)]
        found += [(s, None, None, None) for s in before.keys() - after.keys()]
        return [(s, *session) for s, session in after.items()], [0] * len(found), found

    return _sessions(stream.where(F.col(ts).isNotNull()), key, [ts], [ts, value], fold, idle_ms, value)


class _TwoLevels(KeyedProcessor):
    def __init__(self, outer, inner, value, clock, ttl_us, columns, order, idle_ms):
        super().__init__(order, idle_ms)
        self.outer, self.inner, self.value, self.clock, self.ttl_us, self.columns = outer, inner, value, clock, ttl_us, columns

    def init(self, handle) -> None:
        lasting = None if self.ttl_us is None else self.idle_ms
        self.entries = handle.getMapState("entries", "name STRING", "total STRING, written LONG", lasting)
        self.total = handle.getValueState("total", "total STRING", lasting)

    def take(self, key, rows):
        names = rows.col(self.inner).tolist()
        if self.ttl_us is None:  # only the entries these rows touch
            before = {n: tuple(self.entries.getValue((n,))) for n in set(names) if self.entries.containsKey((n,))}
        else:
            before = load(self.entries)
        live = {n: (Decimal(total), written) for n, (total, written) in before.items()}
        ends = [(written + self.ttl_us, n, written) for n, (_, written) in live.items()] if self.ttl_us else []
        heapq.heapify(ends)
        total = Decimal(self.total.get()[0]) if self.total.exists() else Decimal(0)
        inner_totals, outer_totals = [], []
        for name, value, now in zip(names, rows.col(self.value).tolist(), rows.micros(self.clock).tolist()):
            while ends and ends[0][0] <= now:
                _, ended, written = heapq.heappop(ends)
                if ended in live and live[ended][1] == written:
                    total -= live.pop(ended)[0]
            entry = (live[name][0] if name in live else Decimal(0)) + _exact(value)
            live[name], total = (entry, now), total + _exact(value)
            if self.ttl_us:
                heapq.heappush(ends, (now + self.ttl_us, name, now))
            inner_totals.append(float(entry))
            outer_totals.append(float(total))
        save(self.entries, before, {n: (str(amount), written) for n, (amount, written) in live.items()})
        self.total.update((str(total),))
        return rows.frame(self.columns, **{f"{self.inner}_total": inner_totals, f"{self.outer}_total": outer_totals})


def running_two_level(stream: DataFrame, outer: str, inner: str, value: str, clock: str, order: Sequence[str], ttl_us: int | None = None,
                      carry: Sequence[str] = (), idle_ms: int | None = None) -> DataFrame:
    """After every row, the running total of its (outer, inner) key and of its outer key; rows without a part are skipped.

    With ``ttl_us``, an inner entry expires that much of ``clock`` after its last write: it
    restarts from zero, and its total leaves the outer total when the clock passes its end.
    """
    columns = [*carry, outer, inner]
    rows = stream.where(F.col(outer).isNotNull() & F.col(inner).isNotNull() & F.col(value).isNotNull())
    processor = _TwoLevels(outer, inner, value, clock, ttl_us, columns, order, idle_ms)
    return process(rows, [outer], processor, columns, f"{inner}_total DOUBLE, {outer}_total DOUBLE")


class _DelayTimers(StatefulProcessor):
    """Holds the times that are due per key; a shard has one timer, for the earliest of them."""

    def __init__(self, key, clock, delay_us):
        self.key, self.clock, self.delay_us = key, clock, delay_us

    def init(self, handle) -> None:
        self.handle, self.state = handle, ShardState(handle)
        self.timer = handle.getValueState("timer", "at LONG")

    def _wake_at(self, earliest_us: int) -> None:
        at = -(-earliest_us // 1000)  # timers count milliseconds, records microseconds
        if self.timer.exists():
            if self.timer.get()[0] <= at:
                return
            self.handle.deleteTimer(self.timer.get()[0])
        self.handle.registerTimer(at)
        self.timer.update((at,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        due, rows = self.state.load(), ShardRows(rows, self.key, [self.clock])
        times = [t + self.delay_us for t in rows.column(self.clock)]
        for name, start, end in zip(rows.keys, rows.starts, rows.ends):
            due.setdefault(name, []).extend(times[start:end])
        self.state.save(due)
        self._wake_at(min(times))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs() * 1000
        self.timer.clear()
        fired, waiting = [], {}
        for name, times in self.state.load().items():
            fired += [(name, at, n) for at, n in Counter(t for t in times if t <= now).items()]
            if later := [t for t in times if t > now]:
                waiting[name] = later
        self.state.save(waiting)
        if waiting:
            self._wake_at(min(map(min, waiting.values())))
        yield pd.DataFrame(fired, columns=[self.key, "fire_at", "registrations"])

    def close(self) -> None:
        pass


def delay_timers(stream: DataFrame, key: str, clock: str, delay_us: int) -> DataFrame:
    """One row per key and time ``delay_us`` after a record of the key, with the number of records that set it.

    ``stream`` needs a watermark on ``clock``.  A timer fires when the watermark passes it, also if its key has no
    further input, and once per time.
    """
    rows = stream.where(F.col(clock).isNotNull()).select(key, clock)
    schema = T.StructType([stream.schema[key], T.StructField("fire_at", T.LongType()), T.StructField("registrations", T.LongType())])
    fired = rows.select(shard_of(key), key, clock).groupBy("shard").transformWithStateInPandas(_DelayTimers(key, clock, delay_us), schema, "append", "EventTime")
    return fired.withColumn("fire_at", F.timestamp_micros("fire_at"))
