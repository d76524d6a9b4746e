"""JDBC sinks against an in-memory embedded Derby database (in the Spark JVM, no server)."""

import uuid

import pytest

from tidemark.streaming import sinks

DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


@pytest.fixture()
def url(spark):
    u = f"jdbc:derby:memory:tm{uuid.uuid4().hex[:10]};create=true"
    yield u


def _rows(spark, url, sql):
    return sorted(tuple(r) for r in spark.read.format("jdbc").options(url=url, driver=DRIVER, query=sql).load().collect())


def test_append_writes_every_row(spark, url):
    sinks.jdbc_execute(spark, url, ["CREATE TABLE EV (ID BIGINT, KIND VARCHAR(20))"], DRIVER)
    df = spark.createDataFrame([(1, "view"), (2, "click"), (2, "click")], "ID long, KIND string").repartition(3)
    sinks.jdbc_append(df, url, "EV", DRIVER, batch_size=2)
    assert _rows(spark, url, "SELECT ID, KIND FROM EV") == [(1, "view"), (2, "click"), (2, "click")]


def test_upsert_keeps_the_latest_value_per_key_and_replays_harmlessly(spark, url):
    sinks.jdbc_execute(spark, url, ["CREATE TABLE WC (WORD VARCHAR(50) PRIMARY KEY, CNT BIGINT)"], DRIVER)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "WORD string, CNT long")
    second = spark.createDataFrame([("b", 5), ("c", 1)], "WORD string, CNT long")
    sinks.jdbc_upsert(first, url, "WC", ["WORD"], DRIVER)
    sinks.jdbc_upsert(second, url, "WC", ["WORD"], DRIVER)
    sinks.jdbc_upsert(second, url, "WC", ["WORD"], DRIVER)
    assert _rows(spark, url, "SELECT WORD, CNT FROM WC") == [("a", 1), ("b", 5), ("c", 1)]


def test_exactly_once_skips_a_replayed_batch(spark, url):
    sinks.jdbc_execute(spark, url, ["CREATE TABLE PAY (PAYMENT_ID BIGINT, AMOUNT DOUBLE)"], DRIVER)
    sinks.ensure_ledger(spark, url, "PAY", DRIVER)
    b0 = spark.createDataFrame([(1, 2.5), (2, 3.0)], "PAYMENT_ID long, AMOUNT double")
    b1 = spark.createDataFrame([(3, 1.0)], "PAYMENT_ID long, AMOUNT double")
    assert sinks.jdbc_exactly_once(b0, url, "PAY", "q1", 0, DRIVER)
    assert not sinks.jdbc_exactly_once(b0, url, "PAY", "q1", 0, DRIVER)
    assert sinks.jdbc_exactly_once(b1, url, "PAY", "q1", 1, DRIVER)
    assert _rows(spark, url, "SELECT PAYMENT_ID, AMOUNT FROM PAY") == [(1, 2.5), (2, 3.0), (3, 1.0)]
    assert _rows(spark, url, "SELECT BATCH_ID FROM PAY_LEDGER") == [(0,), (1,)]
