"""Small hand-made inputs with known results, including odd rows (NULLs, bad payloads, ties)."""

from pyspark.sql import functions as F

from tidemark.functions.network import ipv4_to_number
from tidemark.functions.text import canonical_event_type, concat_null_as_text, split_on_literal, split_on_whitespace_runs
from tidemark.sources.game_csv import with_game_fields
from tidemark.sources.order_json import parse_orders
from tidemark.sources.ip_ranges import parse_ranges
from tidemark.operators import joins, windows


def test_game_payload_reasons(spark):
    rows = [
        ("1717200000000,g1,z1,5",), (" 1717200000000 , g2 ,z3 , 6.5",), (None,), ("1,2,3",),
        ("abc,g1,z1,5",), ("1717200000000,,z1,5",), ("1717200000000,g1,z1,abc",), ("1717200000000,g1,z1,5,9",), ("",),
    ]
    out = with_game_fields(spark.createDataFrame(rows, "payload string")).select("reason", "game_id", "zone_id", "money").collect()
    assert [r.reason for r in out] == [None, None, "null", "field_count", "bad_ts", "empty_id", "bad_money", "field_count", "field_count"]
    assert (out[1].game_id, out[1].zone_id, out[1].money) == ("g2", "z3", 6.5)


def test_order_payloads(spark):
    rows = [
        ('{"oid":"o1","uid":7,"cid":3,"money":"3.51","ts":1717200000000,"addr":{"province":"P","city":"C"},"items":[{"pid":1}]}',),
        ('{"oid":"o2","uid":8,"money":2,"ts":1717200000000,"addr":null,"extra":1}',),
        ('{"oid":"o3","uid":9,',),
        ("not json",),
        (None,),
        ('{"oid":42,"money":1}',),
    ]
    out = parse_orders(spark.createDataFrame(rows, "payload string")).orderBy("oid").collect()
    assert [r.oid for r in out] == ["o1", "o2"]
    assert out[0].money == 3.51 and out[0].cid == 3 and out[0].n_items == 1 and out[0].province == "P"
    assert out[1].cid is None and out[1].province is None and out[1].n_items == 0


def test_event_type_spelling(spark):
    df = spark.createDataFrame([(" view",), ("PAY",), ("addcart ",), ("Click",), ("buy",), (None,)], "t string")
    assert [r[0] for r in df.select(canonical_event_type(F.col("t"))).collect()] == ["view", "pay", "addCart", "click", None, None]


def test_addresses_as_numbers(spark):
    df = spark.createDataFrame([("106.121.4.252",), ("42.57.88.186",), ("999.12.1.4",), ("unknown",), ("",), ("2001:db8::17",), (None,)], "ip string")
    assert [r[0] for r in df.select(ipv4_to_number(F.col("ip"))).collect()] == [1786316028, 708401338, None, None, None, None, None]


def test_range_lookup_with_gaps(spark):
    lines = ["# header", "a|b|10|20|x|y|P1|C1", "a|b|30|65600|x|y|P2|C2", "short|line", "", "a|b|zz|40|x|y|P3|C3"]
    ranges = parse_ranges(spark.createDataFrame([(x,) for x in lines], "line string"))
    facts = spark.createDataFrame([(1, 10), (2, 20), (3, 25), (4, 65599), (5, None)], "id int, v long")
    out = joins.range_lookup(facts, "v", ranges, "start_num", "end_num", ["province"]).orderBy("id").collect()
    assert [r.province for r in out] == ["P1", "P1", None, "P2", None]


def test_tokenisers(spark):
    df = spark.createDataFrame([("  a\tb  c, d ",), ("",), (None,)], "line string")
    ws = [r[0] for r in df.select(split_on_whitespace_runs(F.col("line"))).collect()]
    lit = [r[0] for r in df.select(split_on_literal(F.col("line"), " ")).collect()]
    assert ws[0] == ["a", "b", "c,", "d"] and ws[1] == [] and ws[2] is None
    assert lit[0] == ["a\tb", "c,", "d"]


def test_concat_null_as_text(spark):
    df = spark.createDataFrame([(7, "view", None)], "u long, t string, b string")
    assert df.select(concat_null_as_text(F.col("u").cast("string"), F.col("t"), F.col("b"))).first()[0] == "7viewnull"


def test_sql_functions_registered(spark):
    from tidemark.operators.udfs import register_concat_null, register_split

    register_concat_null(spark)
    register_split(spark, " ")
    assert spark.sql("SELECT myconcat('7', 'view', NULL)").first()[0] == "7viewnull"
    rows = spark.sql("SELECT t.line, s.pos, s.word FROM VALUES ('a  b c') AS t(line), LATERAL split_line(t.line) s").collect()
    assert [(r.pos, r.word) for r in rows] == [(1, "a"), (2, "b"), (3, "c")]


def test_countdown_examples(spark):
    df = spark.createDataFrame([(10,), (3,), (0,), (1,)], "v0 long")
    steps = F.greatest(F.lit(1).cast("long"), F.ceil(F.col("v0") / F.lit(3)).cast("long"))
    got = {r.v0: (r.steps, r.v0 - 3 * r.steps) for r in df.select("v0", steps.alias("steps")).collect()}
    assert got == {10: (4, -2), 3: (1, 0), 0: (1, -3), 1: (1, -2)}


def test_session_gap_edges(spark):
    # Rows exactly one gap apart share a session; one microsecond more starts a new one.
    df = spark.createDataFrame([(1, 0), (1, 5), (1, 11), (2, 3)], "k long, t long").withColumn("ts", F.timestamp_micros("t"))
    out = windows.sessions(df, ["k"], "ts", 5, [F.count(F.lit(1)).alias("n")]).orderBy("k", "session_start").collect()
    assert [(r.k, r.n) for r in out] == [(1, 2), (1, 1), (2, 1)]


def test_cumulate_repeats_total_for_empty_steps(spark):
    df = spark.createDataFrame([("a", 0, 1.0), ("a", 25, 2.0)], "g string, t long, v double").withColumn("ts", F.timestamp_micros("t"))
    out = windows.cumulate(df, ["g"], "ts", 10, 60, F.col("v"), "s").orderBy("window_end").collect()
    assert [(F_us(r.window_end), r.s) for r in out] == [(10, 1.0), (20, 1.0), (30, 3.0), (40, 3.0), (50, 3.0), (60, 3.0)]


def F_us(ts):
    import datetime

    return int((ts - datetime.datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def test_interval_join_bounds(spark):
    left = spark.createDataFrame([(1, 100)], "k long, l long")
    right = spark.createDataFrame([(1, 90), (1, 89), (1, 109), (1, 110), (2, 100)], "rk long, r long")
    out = joins.interval_join(left, right, [("k", "rk")], "l", "r", -10, 10, bucket_us=7)
    assert sorted(r.r for r in out.collect()) == [90, 109]


def test_latest_as_of_with_delete(spark):
    facts = spark.createDataFrame([(1, 5, 0, 1), (1, 15, 0, 2), (1, 25, 0, 3), (2, 30, 0, 4)], "k long, t long, p int, o long")
    facts = facts.withColumn("ts", F.timestamp_micros("t")).drop("t")
    changes = spark.createDataFrame([(1, 10, 1, 1, "a"), (1, 15, 1, 2, "b"), (1, 20, 1, 3, None)], "k long, t long, p int, o long, name string")
    changes = changes.withColumn("ts", F.timestamp_micros("t")).drop("t")
    val = F.when(F.col("name").isNotNull(), F.struct(F.col("name").alias("name")))
    out = joins.latest_as_of(facts.select("k", "ts", "p", "o"), changes, "k", ["ts", "p", "o"], val, "c").orderBy("o").collect()
    assert [r.c.name if r.c else None for r in out] == [None, "b", None, None]


def test_kafka_records_map_to_the_table_layout_and_back(spark):
    import datetime as dt

    from tidemark.sources.kafka import from_kafka_records, to_kafka_records

    # Made-up broker records in Kafka's own column layout.
    ts = dt.datetime(2024, 6, 1, 0, 0, 1)
    rows = [(None, b"error disk full", "app-log", 0, 7, ts, 0), (b"k", b"hello world", "web-log", 2, 9, ts, 0),
            (None, None, "web-log", 1, 3, ts, 0)]
    raw = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    t = from_kafka_records(raw)
    assert t.columns == ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "payload"]
    got = sorted(tuple(r) for r in t.collect())
    assert got[0] == ("app-log", 0, 7, ts, "error disk full") and got[1][4] is None
    relay = t.withColumnRenamed("payload", "line").where(~F.col("line").startswith("error"))
    out = to_kafka_records(relay, ["topic", "kafka_partition", "kafka_offset"], "line").collect()
    assert [(r.key, r.value) for r in out] == [("web-log:2:9", "hello world")]
