"""Streaming operators on small hand-made streams: late rows, windows closing, and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.streaming import operators as S
from tidemark.streaming import state

SCHEMA = "k STRING, v DOUBLE, t TIMESTAMP, seq LONG"


def _drop_file(spark, folder, i, rows):
    """Write one input file of the stream; its modification time sets its place in the stream."""
    path = f"{folder}/in-{i:03d}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (1_700_000_000 + i, 1_700_000_000 + i))
    return path


def _t(minute, second=0):
    return dt.datetime(2024, 6, 1, 10, 0) + dt.timedelta(minutes=minute, seconds=second)


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_windows_close_with_the_watermark_and_late_rows_are_dropped(spark, tmp_path):
    src = str(tmp_path / "src")
    _drop_file(spark, src, 0, [("a", 1.0, _t(1), 1), ("a", 2.0, _t(6), 2), ("b", 4.0, _t(9), 3)])
    _drop_file(spark, src, 1, [("a", 8.0, _t(20), 4)])
    # Row 5 is 17 minutes behind the newest event time, beyond the 2-minute delay: dropped.
    _drop_file(spark, src, 2, [("a", 16.0, _t(3), 5), ("a", 32.0, _t(19), 6)])
    s = _stream(spark, src).withWatermark("t", "2 minutes")
    out = S.windowed_totals(s, "t", "5 minutes", ["k"], [F.sum("v").alias("v"), F.count(F.lit(1)).alias("n")])
    S.run_available(out, str(tmp_path / "ckpt"), "append", path=str(tmp_path / "out"))
    got = sorted((r.window_start.minute, r.k, r.v, r.n) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    # Windows ending at or before the final watermark (10:18) are emitted; 10:15 and 10:20 stay open.
    assert got == [(0, "a", 1.0, 1), (5, "a", 2.0, 1), (5, "b", 4.0, 1)]


def test_running_total_with_expiry_survives_a_restart(spark, tmp_path):
    ttl_us = 30 * 60 * 1_000_000
    files = [
        [("a", 1.0, _t(0), 1), ("b", 5.0, _t(0, 1), 2), ("a", 2.0, _t(10), 3), ("a", None, _t(11), 4)],
        [("a", 4.0, _t(39, 59), 5), ("b", 1.0, _t(31), 6)],
        [("a", 8.0, _t(70), 7), ("a", 16.0, _t(75), 8)],
    ]
    # Expected: a's state expires between 10:10 and 10:40 (just under 30 min: kept) and before 11:10.
    want = sorted([(1, "a", 1.0), (2, "b", 5.0), (3, "a", 3.0), (5, "a", 7.0), (6, "b", 1.0), (7, "a", 8.0), (8, "a", 24.0)])

    def run(src, ckpt, out):
        s = _stream(spark, src)
        q = state.running_total_with_expiry(s, "k", "v", "t", ["t", "seq"], ttl_us, carry=["seq"])
        S.run_available(q, ckpt, "append", path=out)

    one = tmp_path / "one"
    for i, rows in enumerate(files):
        _drop_file(spark, str(one / "src"), i, rows)
    run(str(one / "src"), str(one / "ckpt"), str(one / "out"))
    got = sorted((r.seq, r.k, r.running) for r in spark.read.parquet(str(one / "out")).collect())
    assert got == want

    two = tmp_path / "two"
    for i, rows in enumerate(files):
        _drop_file(spark, str(two / "src"), i, rows)
        run(str(two / "src"), str(two / "ckpt"), str(two / "out"))
    got = sorted((r.seq, r.k, r.running) for r in spark.read.parquet(str(two / "out")).collect())
    assert got == want


def test_late_rows_are_split_per_row_across_micro_batches(spark, tmp_path):
    from tidemark.operators.windows import with_window

    src = str(tmp_path / "src")
    # Arrival (kafka_ts) moves forward; event time t jumps ahead, then an old row arrives.
    schema = "kafka_ts TIMESTAMP, kafka_partition INT, kafka_offset LONG, t TIMESTAMP"
    batches = [
        [(_t(0), 0, 1, _t(1)), (_t(1), 0, 2, _t(25))],
        # Watermark is now 10:23: the 10:05 row's window (ends 10:10) is closed, the 10:21 row's is not.
        [(_t(2), 0, 3, _t(5)), (_t(3), 0, 4, _t(21))],
        # Row 5 arrives before 10:40 moves the mark, so it is on time; then the watermark is 10:38
        # and row 7's window (10:20 to 10:30) is closed.
        [(_t(4), 0, 5, _t(22)), (_t(5), 0, 6, _t(40)), (_t(6), 0, 7, _t(28))],
    ]
    for i, rows in enumerate(batches):
        path = f"{src}/in-{i:03d}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_700_000_000 + i, 1_700_000_000 + i))
    s = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    s = with_window(s, "t", "10 minutes")
    got = {"late": [], "on": []}

    def keep(kind):
        return lambda df, bid: got[kind].extend(r.kafka_offset for r in df.collect())

    splitter = S.LateRowSplitter(str(tmp_path / "marks"), "t", 2 * 60 * 1_000_000, "window_end", keep("on"), keep("late"))
    S.run_available(s, str(tmp_path / "ckpt"), "append", batch_writer=splitter)
    assert sorted(got["late"]) == [3, 7]
    assert sorted(got["on"]) == [1, 2, 4, 5, 6]
    # Replaying the last batch sees the mark of the batches before it and splits it the same way.
    again = {"late": [], "on": []}
    replay = S.LateRowSplitter(str(tmp_path / "marks"), "t", 2 * 60 * 1_000_000, "window_end",
                               lambda df, b: again["on"].extend(r.kafka_offset for r in df.collect()),
                               lambda df, b: again["late"].extend(r.kafka_offset for r in df.collect()))
    last = with_window(spark.createDataFrame(batches[2], schema), "t", "10 minutes")
    replay(last, 2)
    assert sorted(again["late"]) == [7] and sorted(again["on"]) == [5, 6]


def test_gap_sessions_close_on_silence_and_keep_the_open_one(spark, tmp_path):
    from tidemark.streaming.sinks import KeyedTable

    src = str(tmp_path / "src")
    _drop_file(spark, src, 0, [("a", 0.0, _t(0), 1), ("a", 0.0, _t(5), 2), ("b", 0.0, _t(1), 3)])
    # a: 10:05 -> 10:15 is exactly the gap, so the session goes on; 10:15 -> 10:26 closes it.
    _drop_file(spark, src, 1, [("a", 0.0, _t(15), 4), ("a", 0.0, _t(26), 5)])
    _drop_file(spark, src, 2, [("a", 0.0, _t(27), 6)])
    s = _stream(spark, src)
    out = state.gap_sessions(s, "k", "t", 10 * 60 * 1_000_000, ["t", "seq"])
    table = KeyedTable(str(tmp_path / "table"), ["k", "session_start"])
    S.run_available(out, str(tmp_path / "ckpt"), "update", batch_writer=table.write_batch)
    got = sorted((r.k, r.session_start.minute, r.session_end.minute, r.events) for r in table.read(spark).collect())
    assert got == [("a", 0, 25, 3), ("a", 26, 37, 2), ("b", 1, 11, 1)]


def test_keyed_table_keeps_the_newest_version_and_replays_harmlessly(spark, tmp_path):
    from tidemark.streaming.sinks import KeyedTable

    schema = "id LONG, name STRING, pos LONG"
    table = KeyedTable(str(tmp_path / "t"), ["id"], version=["pos"])
    table.write_batch(spark.createDataFrame([(1, "a", 10), (2, "b", 5)], schema), 0)
    # Batch 1 brings an older position of id 1 (arrived late) and a newer one of id 2.
    table.write_batch(spark.createDataFrame([(1, "old", 7), (2, "b2", 9)], schema), 1)
    # Replaying batch 1 rewrites the same folder.
    table.write_batch(spark.createDataFrame([(1, "old", 7), (2, "b2", 9)], schema), 1)
    got = sorted((r.id, r.name, r.pos) for r in table.read(spark).collect())
    assert got == [(1, "a", 10), (2, "b2", 9)]
    latest = KeyedTable(str(tmp_path / "t"), ["id"])
    assert sorted((r.id, r.name) for r in latest.read(spark).collect()) == [(1, "old"), (2, "b2")]


def test_a_micro_batch_saves_only_the_state_it_changed(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/in")
    counts = spark.readStream.schema("id LONG").parquet(f"{tmp_path}/in").groupBy("id").count()
    S.run_available(counts, f"{tmp_path}/checkpoint", "update", batch_writer=lambda df, batch_id: df.count())
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
