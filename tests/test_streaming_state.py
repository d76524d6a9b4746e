"""Streams with keyed state, timers and outer joins, on small files made for the test."""

import datetime as dt
import os
import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.streaming import operators as S
from tidemark.streaming import state
from tidemark.streaming.offsets import SeenRanges, first_copies
from tidemark.streaming.sinks import KeyedTable


def at(minute):
    return dt.datetime(2024, 6, 1, 10, 0) + dt.timedelta(minutes=minute)


def add_file(spark, folder, number, rows, schema):
    path = f"{folder}/in-{number:03d}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (1_700_000_000 + number, 1_700_000_000 + number))


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(str(folder))


def test_seen_ranges_equal_a_set():
    rng = random.Random(1)
    known, ranges = set(), SeenRanges({})
    for _ in range(60):
        numbers = [rng.randint(0, 300) for _ in range(rng.randint(0, 30))]
        first = [i for i, n in enumerate(numbers) if n not in known and n not in numbers[:i]]
        assert ranges.add(np.array(numbers, np.int64)).tolist() == first
        known |= set(numbers)
        ranges = SeenRanges(ranges.ranges())
        assert {n for s, (e,) in ranges.ranges().items() for n in range(s, e)} == known
        assert all(n - 1 not in known for n in ranges.ranges())


def test_copies_are_dropped_with_constant_state_and_late_records_count(spark, tmp_path):
    schema = "kafka_partition int, kafka_offset long, at timestamp, n long, name string"
    late = (0, 70, at(-100_000), 2**60 + 1, None)
    files = [[(p, o, at(o), None if o % 3 else 2**60 + o, f"r{o}") for p in (0, 1) for o in range(i * 50, i * 50 + 60) if (p, o) != (0, 70)] for i in range(4)]
    for i, rows in enumerate([*files, [late, late, *files[0]]]):
        add_file(spark, tmp_path / "in", i, rows, schema)
    entries = []
    for end in (3, 5):  # stopped after three files and resumed
        folder = tmp_path / f"upto{end}"
        folder.mkdir()
        source = stream(spark, tmp_path / "in", schema)
        spark.conf.set(S.STORE, S.ROCKSDB)
        query = first_copies(source).writeStream.option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).format("parquet").start(str(tmp_path / "out"))
        query.awaitTermination()
        spark.conf.unset(S.STORE)
        entries += [p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.numInputRows]
    got = [tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert sorted(got, key=repr) == sorted({r for rows in files for r in rows} | {late}, key=repr)
    assert max(entries) <= 3 and entries[-1] == 2


def test_an_unpaid_order_appears_after_its_hour_and_leaves_the_state(spark, tmp_path):
    orders = [[("a", at(0)), ("b", at(1)), ("c", at(2))], [("d", at(90))], [("e", at(300))], [("f", at(600))]]
    payments = [[("a", 5.0, at(3))], [("x", 1.0, at(90))], [("y", 1.0, at(300))], [("z", 1.0, at(600))]]
    for i in range(4):
        add_file(spark, tmp_path / "o", i, orders[i], "oid string, ts timestamp")
        add_file(spark, tmp_path / "p", i, payments[i], "order_id string, amount double, pay_time timestamp")
    left = stream(spark, tmp_path / "o", "oid string, ts timestamp").withWatermark("ts", "10 minutes")
    right = stream(spark, tmp_path / "p", "order_id string, amount double, pay_time timestamp").withWatermark("pay_time", "10 minutes")
    joined = S.interval_join(left, right, [("oid", "order_id")], "ts", "pay_time", "-5 seconds", "1 hour", "left_outer")
    query = joined.writeStream.option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).format("parquet").start(str(tmp_path / "out"))
    query.awaitTermination()
    assert {(r.oid, r.amount) for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {("a", 5.0), ("b", None), ("c", None), ("d", None), ("e", None)}
    rows = [p.stateOperators[0].numRowsTotal for p in query.recentProgress]
    assert max(rows) >= 4 and rows[-1] <= 2


def test_windows_join_in_full_once_they_close(spark, tmp_path):
    add_file(spark, tmp_path / "o", 0, [("a", at(1)), ("b", at(1)), ("c", at(4))], "oid string, ts timestamp")
    add_file(spark, tmp_path / "p", 0, [("a", at(4)), ("c", at(6)), ("n", at(2))], "order_id string, pay_time timestamp")
    add_file(spark, tmp_path / "o", 1, [("end", at(500))], "oid string, ts timestamp")
    add_file(spark, tmp_path / "p", 1, [("late end", at(500))], "order_id string, pay_time timestamp")
    left = stream(spark, tmp_path / "o", "oid string, ts timestamp").withWatermark("ts", "1 minute")
    right = stream(spark, tmp_path / "p", "order_id string, pay_time timestamp").withWatermark("pay_time", "1 minute")
    S.run_available(S.window_join(left, right, [("oid", "order_id")], "ts", "pay_time", "5 minutes", "full_outer"), str(tmp_path / "c"), path=str(tmp_path / "out"))
    got = {(r.oid, r.order_id) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {("a", "a"), ("b", None), ("c", None), (None, "c"), (None, "n")}


def test_two_kinds_of_state_resume_after_a_stop(spark, tmp_path):
    """Totals per province are one value, those of its cities a map with an entry each."""
    schema = "province string, city string, money double, t timestamp, n long"
    parts = [[("P", "a", 1.0, at(0), 1), ("P", "b", 2.0, at(1), 2)], [("P", "a", 4.0, at(20), 3), ("Q", "a", 9.0, at(20), 4)], [("P", "b", 8.0, at(45), 5)]]
    want = {None: {3: (5.0, 7.0), 4: (9.0, 9.0), 5: (10.0, 15.0)}, 30: {3: (5.0, 7.0), 4: (9.0, 9.0), 5: (8.0, 13.0)}}
    for ttl, totals in want.items():
        for i, rows in enumerate(parts):
            add_file(spark, tmp_path / f"in{ttl}", i, rows, schema)
            source = stream(spark, tmp_path / f"in{ttl}", schema)
            out = state.running_two_level(source, "province", "city", "money", "t", ["t", "n"], ttl and ttl * 60_000_000, carry=["n"])
            S.run_available(out, str(tmp_path / f"c{ttl}"), path=str(tmp_path / f"out{ttl}"))
        got = {r.n: (r.city_total, r.province_total) for r in spark.read.parquet(str(tmp_path / f"out{ttl}")).collect()}
        assert got == {1: (1.0, 1.0), 2: (2.0, 3.0)} | totals


def test_a_late_row_merges_sessions(spark, tmp_path):
    for i, rows in enumerate([[("u", 1.0, at(0)), ("u", 2.0, at(50)), ("v", None, at(0))], [("u", 4.0, at(25))]]):
        add_file(spark, tmp_path / "in", i, rows, "k string, v double, t timestamp")
    out = state.event_time_sessions(stream(spark, tmp_path / "in", "k string, v double, t timestamp"), "k", "t", "v", 30 * 60_000_000)
    table = KeyedTable(str(tmp_path / "table"), ["k", "session_start"])
    S.run_available(out, str(tmp_path / "c"), "update", batch_writer=table.write_batch)
    got = {(r.k, r.session_start, r.session_end, r.events, r.v) for r in table.read(spark).where("events IS NOT NULL").collect()}
    assert got == {("u", at(0), at(80), 3, 7.0), ("v", at(0), at(30), 1, 0.0)}


def test_a_timer_fires_once_without_further_input(spark, tmp_path):
    schema = "k string, t timestamp"
    for i, rows in enumerate([[("a", at(0)), ("a", at(0)), ("b", at(1))], [("a", at(0)), ("b", at(3))], [("end", at(60))], [("end", at(61))]]):
        add_file(spark, tmp_path / "in", i, rows, schema)
    out = state.delay_timers(stream(spark, tmp_path / "in", schema).withWatermark("t", "10 minutes"), "k", "t", 5 * 60_000_000)
    S.run_available(out, str(tmp_path / "c"), path=str(tmp_path / "out"))
    got = sorted((r.k, r.fire_at, r.registrations) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == [("a", at(5), 3), ("b", at(6), 1), ("b", at(8), 1)]
