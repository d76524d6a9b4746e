"""Service lookups: one call per distinct key, bounded concurrency, timeouts and errors kept as rows."""

import sys
import threading
import time

from pyspark.sql import types as T

from tidemark.operators.service_lookup import NO_KEY, NOT_FOUND, TIMEOUT, _lookup_batch, enrich_from_service


class FakeService:
    """A made-up service for the tests: key 'slow' sleeps, 'boom' raises, 'none' is unknown."""

    def __init__(self, delay=0.0):
        self.calls = []
        self.active = 0
        self.peak = 0
        self.delay = delay
        self.lock = threading.Lock()

    def lookup(self, key, n):
        with self.lock:
            self.calls.append((key, n))
            self.active += 1
            self.peak = max(self.peak, self.active)
        try:
            time.sleep(self.delay)
            if key == "slow":
                time.sleep(2.0)
            if key == "boom":
                raise RuntimeError("service said 500")
            if key == "none":
                return None
            return {"answer": f"{key}-{n}"}
        finally:
            with self.lock:
                self.active -= 1


def test_each_key_is_asked_once_and_concurrency_is_bounded():
    svc = FakeService(delay=0.02)
    keys = [(f"k{i}", i) for i in range(40)]
    out = _lookup_batch(svc, keys, max_in_flight=4, timeout_s=5.0)
    assert sorted(svc.calls) == sorted(keys)
    assert svc.peak <= 4
    assert out[("k7", 7)] == ({"answer": "k7-7"}, None)


def test_timeouts_errors_and_unknown_keys():
    svc = FakeService()
    keys = [("slow", 1), ("boom", 2), ("none", 3), ("ok", 4)]
    t = time.monotonic()
    out = _lookup_batch(svc, keys, max_in_flight=4, timeout_s=0.3)
    assert time.monotonic() - t < 1.5
    assert out[("slow", 1)] == (None, TIMEOUT)
    assert out[("boom", 2)][0] is None and "service said 500" in out[("boom", 2)][1]
    assert out[("none", 3)] == (None, NOT_FOUND)
    assert out[("ok", 4)] == ({"answer": "ok-4"}, None)


def test_enrich_keeps_every_row_in_order(spark):
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = [(i, k, n) for i, (k, n) in enumerate(
        [("a", 1), ("a", 1), (None, 2), ("boom", 3), ("b", None), ("none", 4), ("a", 1), ("c", 5)])]
    df = spark.createDataFrame(rows, "id INT, key STRING, n INT").coalesce(1)
    schema = T.StructType([T.StructField("answer", T.StringType())])
    out = enrich_from_service(df, ["key", "n"], FakeService, schema, max_in_flight=3, timeout_s=2.0).collect()
    assert [r.id for r in out] == list(range(8))
    assert [r.answer for r in out] == ["a-1", "a-1", None, None, None, None, "a-1", "c-5"]
    errors = [r.lookup_error for r in out]
    assert errors[0] is None and errors[2] == NO_KEY and errors[4] == NO_KEY and errors[5] == NOT_FOUND
    assert "RuntimeError" in errors[3]


def test_a_hung_call_delays_no_other():
    class OneHangs:
        def lookup(self, key):
            if key == 0:
                time.sleep(2)
            return {"value": key}

    answers = _lookup_batch(OneHangs(), [(0,), (1,), (2,)], max_in_flight=1, timeout_s=0.2)
    assert answers == {(0,): (None, "timeout"), (1,): ({"value": 1}, None), (2,): ({"value": 2}, None)}
