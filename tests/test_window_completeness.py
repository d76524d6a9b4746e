"""Windows that wait for the slowest input partition, against a plain loop over the records in arrival order."""

import datetime as dt
import random

import pytest

from tidemark.operators import eventtime
from tidemark.session import scratch_path
from tidemark.streaming.operators import WindowCompleteness

SIZE, DELAY = 100, 20
START = dt.datetime(2024, 6, 1)


def records(seed: int, lags: list[int], orderly: bool):
    """(partition, offset, arrival, time, money) of partitions that run ``lags`` behind, in time order or not."""
    rng, rows = random.Random(seed), []
    for i in range(400):
        p = rng.randrange(len(lags))
        time = 5 * i - lags[p] - (0 if orderly else rng.choice([0, 0, 0, 30, 400]))
        rows.append((p, i, START + dt.timedelta(milliseconds=i // 2), time, rng.choice([None, 0.5, 2.0])))
    return sorted(rows, key=lambda r: (r[2], r[0], r[1]))


def expected(rows):
    marks, partitions, closed, out = {}, {r[0] for r in rows}, {}, {}
    ends = {r[3] // SIZE for r in rows}
    for p, _, arrival, time, money in rows:
        marks[p] = max(marks.get(p, time - DELAY), time - DELAY)
        window = out.setdefault(time // SIZE, [0, 0, 0.0])
        window[1 if time // SIZE in closed else 0] += 1
        window[2] += 0 if time // SIZE in closed else money or 0
        if len(marks) == len(partitions):
            for w in ends - closed.keys():
                if min(marks.values()) >= (w + 1) * SIZE:
                    closed[w] = arrival
    return {w: (closed.get(w), *counts) for w, counts in out.items()}


def as_dict(found):
    epoch = dt.datetime(1970, 1, 1)
    return {(r.window_start - epoch) // dt.timedelta(milliseconds=SIZE): (r.closed_at, r.on_time, r.late, r.money) for r in found.collect()}


def frame(spark, rows):
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, ts_ms long, money double")


@pytest.mark.parametrize("seed,lags,orderly", [(1, [0], False), (2, [0, 50, 700], False), (3, [0, 900], True)])
def test_batch_and_stream_equal_a_plain_loop(spark, seed, lags, orderly):
    rows = records(seed, lags, orderly)
    want = expected(rows)
    df = frame(spark, rows)
    closings = eventtime.window_closings(eventtime.arrival_marks(df, "kafka_partition", "ts_ms", DELAY, SIZE), "kafka_partition", SIZE)
    counts = eventtime.timely_counts(df, closings, "ts_ms", "money", SIZE)
    assert as_dict(eventtime.completeness(counts, closings, SIZE)) == want
    assert any(w[2] for w in want.values()) != orderly

    folder = scratch_path(spark, "completeness")
    for batch, part in enumerate([rows[:150], rows[150:160], rows[160:160], rows[160:]]):
        for _ in range(1 + batch % 2):  # every second batch comes again, to a new object as after a restart
            table = WindowCompleteness(folder, "kafka_partition", "ts_ms", "money", SIZE, DELAY)
            table(frame(spark, part), batch)
    assert as_dict(table.read(spark)) == want
