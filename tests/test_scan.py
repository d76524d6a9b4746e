"""The segmented running scan, sessions and trailing lists give the same rows however hot keys are split."""

import sys

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import trailing, windows
from tidemark.operators.aggregates import money_parts, money_value
from tidemark.operators.scan import find_cuts, running
from tidemark.plans import game, orders, shop
from tidemark.testing import compare_frames, duckdb_result


def _frame(spark, rows):
    pdf = pd.DataFrame(rows, columns=["k", "t", "seq", "v"])
    df = spark.createDataFrame(pdf, "k long, t long, seq long, v double")
    return df.withColumn("ts", F.timestamp_micros(F.col("t")))


def _plain(df, exclusive):
    w = Window.partitionBy("k").orderBy("t", "seq").rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    return df.withColumn("s", F.sum("v").over(w)).withColumn("m", F.max("v").over(w))


rows_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 50), st.integers(0, 10**6), st.floats(-100, 100, allow_nan=False).map(lambda x: round(x, 2))),
    min_size=1, max_size=60, unique_by=lambda r: r[2],
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, exclusive=st.booleans(), seg=st.integers(1, 7))
def test_keyed_scan_matches_plain_window(spark, rows, exclusive, seg):
    df = _frame(spark, rows)
    order = [F.col("t").asc(), F.col("seq").asc()]
    got = running(df, ["k"], order, {"s": ("sum", F.col("v")), "m": ("max", F.col("v"))}, F.col("t"),
                  exclusive=exclusive, rows_per_segment=seg)
    want = _plain(df, exclusive)
    cols = ["k", "t", "seq", "s", "m"]
    assert not compare_frames(got.select(cols).toPandas(), want.select(cols).toPandas(), rel=1e-9, abs_tol=1e-6)


@settings(max_examples=10, deadline=None)
@given(rows=rows_strategy, seg=st.integers(1, 7))
def test_global_scan_matches_plain_window(spark, rows, seg):
    df = _frame(spark, rows)
    order = [F.col("t").asc(), F.col("seq").asc()]
    got = running(df, [], order, {"r": ("sum", F.lit(1).cast("long"))}, F.col("t"), rows_per_segment=seg)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy("t", "seq")).cast("long"))
    cols = ["k", "t", "seq", "r"]
    assert not compare_frames(got.select(cols).toPandas(), want.select(cols).toPandas())


@settings(max_examples=10, deadline=None)
@given(rows=rows_strategy, seg=st.integers(1, 5))
def test_sessions_do_not_depend_on_split(spark, rows, seg):
    df = _frame(spark, rows)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("v").alias("v")]
    split = windows.sessions(df, ["k"], "ts", 5, aggs, tiebreak=["seq"], rows_per_segment=seg)
    whole = windows.sessions(df, ["k"], "ts", 5, aggs, tiebreak=["seq"])
    assert not compare_frames(split.toPandas(), whole.toPandas(), abs_tol=1e-6)


@settings(max_examples=10, deadline=None)
@given(rows=rows_strategy, seg=st.integers(3, 6))
def test_last_n_halo(spark, rows, seg):
    df = _frame(spark, rows)
    order = [F.col("t").asc(), F.col("seq").asc()]
    got = trailing.last_n(df, ["k"], order, F.col("t"), F.col("seq"), 3, "last", rows_per_segment=seg)
    w = Window.partitionBy("k").orderBy("t", "seq").rowsBetween(-2, 0)
    want = df.withColumn("last", F.collect_list("seq").over(w))
    cols = ["k", "seq", "last"]
    assert not compare_frames(got.select(cols).toPandas(), want.select(cols).toPandas())


@settings(max_examples=10, deadline=None)
@given(rows=rows_strategy, seg=st.integers(1, 5))
def test_within_time_halo(spark, rows, seg):
    df = _frame(spark, rows)
    got = trailing.within_time(df, ["k"], ["t", "seq"], F.col("t"), F.col("seq"), 7, "recent", rows_per_segment=seg)
    whole = trailing.within_time(df, ["k"], ["t", "seq"], F.col("t"), F.col("seq"), 7, "recent")
    pdf = df.toPandas()
    expect = []
    for r in pdf.itertuples():
        mine = pdf[(pdf.k == r.k) & (pdf.t > r.t - 7) & ((pdf.t < r.t) | ((pdf.t == r.t) & (pdf.seq <= r.seq)))]
        expect.append((r.k, r.seq, tuple(mine.sort_values(["t", "seq"]).seq.tolist())))
    e = pd.DataFrame(expect, columns=["k", "seq", "recent"])
    cols = ["k", "seq", "recent"]
    assert not compare_frames(got.select(cols).toPandas(), e)
    assert not compare_frames(whole.select(cols).toPandas(), e)


def test_within_time_shares_out_a_busy_key(spark):
    """The lists of one key with many rows come from several tasks."""
    df = spark.range(50_000).select(F.lit(1).alias("k"), "id")
    got = trailing.within_time(df, ["k"], ["id"], F.col("id"), F.col("id"), 3, "recent").withColumn("part", F.spark_partition_id())
    found = got.agg(F.count_distinct("part"), F.count("id"), F.count_if(F.col("recent") == F.sequence(F.greatest(F.col("id") - 2, F.lit(0)), "id"))).first()
    assert found[0] > 1 and found[1] == found[2] == 50_000


def test_hot_user_running_spend_split(spark, small):
    """A tiny segment size forces the hot-key path on real tables; the result is unchanged."""
    from tidemark.plans import common as C

    ev = C.behavior(spark, small).where(F.col("money").isNotNull())
    order = [F.col(c).asc() for c in ("kafka_ts", "kafka_partition", "kafka_offset")]
    split = F.unix_micros("kafka_ts")
    a = running(ev, ["user_id"], order, {"s": ("money", money_parts(F.col("money")))}, split, rows_per_segment=3)
    b = running(ev, ["user_id"], order, {"s": ("money", money_parts(F.col("money")))}, split)
    cols = ["kafka_partition", "kafka_offset", money_value(F.col("s")).alias("s")]
    assert not compare_frames(a.select(cols).toPandas(), b.select(cols).toPandas())


@pytest.mark.parametrize("seg", [2, 50])
def test_global_count_windows_split(spark, small, seg):
    from tidemark.plans import game

    a = game.global_count_window_sum(spark, small, rows_per_segment=seg).toPandas()
    b = game.global_count_window_sum(spark, small).toPandas()
    assert not compare_frames(a, b)


def test_one_outlying_time_leaves_the_segments_even(spark):
    rows = spark.range(6000).select((F.col("id") % 2).alias("k"), F.when(F.col("id") < 2, 10**15).otherwise(F.col("id")).alias("t"))
    for keys in ([], ["k"]):
        cuts = find_cuts(rows, keys, F.col("t"), rows_per_segment=100)
        sizes = [r["count"] for r in cuts.attach(rows, F.col("t")).groupBy(*keys, "_seg").count().collect()]
        assert len(sizes) >= 50 and max(sizes) <= 130


def test_scans_share_the_search_for_hot_keys(spark, monkeypatch):
    """NULL keys are split too, and a scan by a finer key can use the cuts of a coarser one."""
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("k"), (F.col("id") % 7).alias("j"), F.col("id").alias("t"))
    cuts = find_cuts(rows, ["k"], F.col("t"), rows_per_segment=90)
    monkeypatch.setattr("tidemark.operators.scan.find_cuts", None)
    one, order = ("sum", F.lit(1).cast("long")), [F.col("t").asc()]
    r = running(rows, ["k", "j"], order, {"fine": one}, F.col("t"), cuts=cuts)
    r = running(r, ["k"], order, {"coarse": one}, F.col("t"), cuts=cuts)
    r = running(r, ["k"], [F.col("t").desc()], {"left": one}, F.col("t"), exclusive=True, backwards=True, cuts=cuts).toPandas()
    want = r.sort_values("t")
    for name, by in (("fine", ["k", "j"]), ("coarse", ["k"])):
        assert (want.groupby(by, dropna=False).cumcount() + 1 == want[name]).all()
    assert (want.left.fillna(0) + want.coarse == want.groupby("k", dropna=False).t.transform("size")).all()
    assert r._seg.nunique() > 9


def test_running_money_takes_amounts_of_any_size(spark):
    amounts = [0.1, 0.2, 0.0000004, 1e40, -1e40, None, 5.5, 123456789.25, 1e-30, -0.1]
    rows = spark.createDataFrame([(1, i, a) for i, a in enumerate(amounts)] + [(2, 0, 0.0000004), (3, 0, 1e40), (4, 0, None)], "k long, t long, money double")
    for seg in (2, 100):
        got = running(rows, ["k"], [F.col("t").asc()], {"s": ("money", money_parts(F.col("money")))}, F.col("t"), rows_per_segment=seg)
        got = {(r.k, r.t): r.v for r in got.select("k", "t", money_value(F.col("s")).alias("v")).collect()}
        assert [got[1, i] for i in range(5)] == [0.1, 0.3, 0.3000004, 1e40, 0.3000004]
        assert got[1, 6] == 5.8000004 and got[1, 9] == 123456794.9500004
        assert (got[2, 0], got[3, 0], got[4, 0]) == (0.0000004, 1e40, None)


@pytest.mark.parametrize("job", [
    shop.user_spend_ttl, shop.product_running_reach, shop.user_last_actions, shop.user_recent_actions_ttl, shop.user_sessions, shop.event_watermark_column,
    shop.events_with_product_names, orders.city_province_running, orders.city_province_ttl, orders.order_member_enrich, game.game_money_changelog,
    game.late_window_drop, game.global_game_sessions,
], ids=lambda job: job.__name__)
def test_jobs_do_not_depend_on_where_keys_are_cut(spark, odd, job, monkeypatch):
    monkeypatch.setattr(find_cuts, "__defaults__", (25,))
    monkeypatch.setattr(running, "__kwdefaults__", running.__kwdefaults__ | {"rows_per_segment": 25})
    monkeypatch.setattr(windows.sessions, "__defaults__", ((), 25))
    monkeypatch.setattr(trailing.last_n, "__defaults__", (25,))
    monkeypatch.setattr(trailing.within_time, "__defaults__", (25,))
    sql = getattr(sys.modules[job.__module__], f"{job.__name__.upper()}_SQL")
    assert not compare_frames(job(spark, odd).toPandas(), duckdb_result(sql, odd))
