"""Decoders on payloads written by hand for the test, each with the result it must have."""

from pyspark.sql import functions as F

from tidemark.functions.time import event_time
from tidemark.operators.aggregates import exact_money_sum
from tidemark.operators.udfs import register_concat_null
from tidemark.sources.game_csv import parse_game_records, with_game_fields
from tidemark.sources.ip_ranges import parse_ranges
from tidemark.sources.order_json import parse_orders
from tidemark.streaming.offsets import first_copies
from tidemark.streaming.operators import GlobalCountWindows, run_available


def test_game_payloads(spark):
    rows = {"1,g,z,5d": "bad_money", "1,g,z,NaN": "bad_money", "1,g,z,1e40": None, "1,g,z,1e400": "bad_money", "9223372036854775807,g,z,5": "bad_ts", "-99999999999999999999,g,z,5": "bad_ts", "1, ,z,2": "empty_id", "1,g,z": "field_count", "x,g,z,1": "bad_ts", " 1 ,g,z, .5 ": None}
    frame = spark.createDataFrame([(p,) for p in rows], "payload string")
    assert {r.payload: r.reason for r in with_game_fields(frame).collect()} == rows
    assert {r.payload for r in parse_game_records(frame).collect()} == {p for p, reason in rows.items() if reason in (None, "empty_id")}


def test_order_payloads(spark):
    kept = {
        '{"oid":"o1","money":"5d"}': None, ' {"oid":"o2","items":7,"addr":"x","money":3.5} ': 3.5, '{"oid":"o3","money":"2.25"}': 2.25, '{"oid":"","items":[1,2]}': None,
    }
    dropped = [
        None, "", "7", "[]", '{"oid":"o1"} x', '{"oid":"o1"}{"oid":"o2"}', '{"oid":"o1"},{"oid":"o2"}', '{"oid":1,"a":{"oid":"o1"}}', '{"oid":null}', '{"money":1}', '{"oid":"o1"',
        '{"oid":"o1"},"mark":1} x',
    ]
    kept |= {'{"oid":"late","ts":9223372036854775807,"money":1e400}': None, '{"oid":"early","ts":"-9223372036854775808","money":"1e400"}': None}
    frame = spark.createDataFrame([(p,) for p in [*kept, *dropped]], "payload string")
    assert {r.payload: r.money for r in parse_orders(frame).collect()} == kept


def test_repeated_ranges_count_once(spark):
    line = "1.0.0.0|1.0.0.9|16777216|16777225|a|b|P|C|d"
    assert parse_ranges(spark.createDataFrame([(line,), (line,), ("#",)], "line string")).count() == 1


def test_range_bounds_beyond_addresses_are_dropped(spark):
    bounds = [("1", "99999999999999999999"), ("99999999999999999999", "2"), ("5", "4294967296"), ("9", "8"), ("7", "7"), ("0", "4294967295")]
    frame = spark.createDataFrame([(f"a|b|{lo}|{hi}|x|y|P|C|d",) for lo, hi in bounds], "line string")
    assert {(r.start_num, r.end_num) for r in parse_ranges(frame).collect()} == {(7, 7), (0, 4294967295)}


def test_times_no_timestamp_can_hold_are_null(spark):
    frame = spark.createDataFrame([(1717200000000,), (2**63 - 1,), (-(2**63),), (None,), (253402300800000,)], "ms long")
    assert [r[0] is None for r in frame.select(event_time("ms")).collect()] == [False, True, True, True, True]


def test_text_function_takes_any_number_of_arguments(spark):
    register_concat_null(spark, "joined_text")
    row = spark.sql("SELECT joined_text('a') a, joined_text('a', NULL) b, joined_text('a', 'b', 'c', 'd') c").first()
    assert tuple(row) == ("a", "anull", "abcd")


def test_a_lagging_partition_and_late_rows_count(spark, tmp_path):
    """Records an hour behind the other partition, and one 20 hours late, count once each."""
    batches = [[(0, 0, "2024-06-02 12:00:00")], [(1, 0, "2024-06-02 11:00:00"), (0, 0, "2024-06-02 12:00:00")], [(1, 1, "2024-06-01 16:00:00")]]
    for i, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, ts string").withColumn("ts", F.col("ts").cast("timestamp"))
        frame.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("kafka_partition int, kafka_offset long, ts timestamp").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    run_available(first_copies(stream), str(tmp_path / "check"), path=str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_carried_counts_on_a_uri(spark, tmp_path):
    for folder in (str(tmp_path / "plain"), f"file:{tmp_path / 'uri'}"):
        windows = GlobalCountWindows(folder, 2, ["n"], F.col("n"), {"total": ("sum", F.col("n"))})
        windows(spark.createDataFrame([(1,), (2,), (3,)], "n long"), 0)
        windows(spark.createDataFrame([(4,)], "n long"), 1)
        assert sorted(r.total for r in windows.read(spark).collect()) == [3, 7]


def test_money_of_any_size_is_summed(spark):
    frame = spark.sql("SELECT * FROM VALUES (1, 1e40D), (1, 1D), (2, 1e-7D), (2, 1e-7D), (3, 0.1D), (3, 0.2D), (4, NULL) AS t(k, money)")
    got = {r.k: r.s for r in frame.groupBy("k").agg(exact_money_sum(F.col("money")).alias("s")).collect()}
    assert got == {1: 1e40, 2: 2e-7, 3: 0.3, 4: None}


def test_a_payload_is_parsed_once_whatever_is_filtered(spark):
    orders = parse_orders(spark.range(1).select(F.concat(F.lit('{"oid":"'), "id", F.lit('","money":1}')).alias("payload")))
    plan = orders.where("money IS NOT NULL AND ts IS NULL").select("oid")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_a_game_record_is_split_once_whatever_is_filtered(spark):
    games = parse_game_records(spark.range(1).select(F.concat("id", F.lit(",g,z,1")).alias("payload")))
    plan = games.where("money > 0").select("game_id")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
