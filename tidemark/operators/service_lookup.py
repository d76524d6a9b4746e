"""Enrich rows by asking an external service, many requests in flight per task.

Each task builds one client and starts a thread per call.  Per Arrow batch the
distinct keys are looked up once each, so a key repeated in a batch (a hot
key) costs one request, and the answers are mapped back onto every row.  A
call that fails, times out or finds nothing leaves the result fields NULL
and says why in an error column; the row itself is always kept.

Rows keep their partition and their order within it, and no shuffle is
added.  The load on the service is at most ``tasks x max_in_flight``
concurrent requests beside abandoned ones; size ``max_in_flight`` to what the service allows.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, Future, wait
from threading import Thread

from pyspark.sql import DataFrame
from pyspark.sql import types as T

NO_KEY = "no_key"
NOT_FOUND = "not_found"
TIMEOUT = "timeout"


def _call(lookup: Callable, key: tuple) -> Future:
    """The answer to come of a lookup that starts at once, in a thread of its own, so that a hung call delays no other."""
    answer: Future = Future()

    def run() -> None:
        try:
            answer.set_result(lookup(*key))
        except Exception as exc:
            answer.set_exception(exc)

    Thread(target=run, daemon=True).start()
    return answer


def _lookup_batch(client, keys: list[tuple], max_in_flight: int, timeout_s: float) -> dict[tuple, tuple]:
    """Answers for distinct keys: key -> (result dict or None, error text or None).

    At most ``max_in_flight`` calls run at once; each one gets ``timeout_s``
    from the moment it starts, not from the moment it was queued.
    """
    out: dict[tuple, tuple] = {}
    pending = iter(keys)
    running: dict = {}

    def start(k):
        running[_call(client.lookup, k)] = (k, time.monotonic())

    for k in pending:
        start(k)
        if len(running) >= max_in_flight:
            break
    while running:
        oldest = min(t for _, t in running.values())
        done, _ = wait(list(running), timeout=max(0.0, oldest + timeout_s - time.monotonic()),
                       return_when=FIRST_COMPLETED)
        now = time.monotonic()
        for fut in list(running):
            k, started = running[fut]
            if fut in done:
                try:
                    answer = fut.result()
                    out[k] = (answer, None) if answer is not None else (None, NOT_FOUND)
                except Exception as exc:
                    out[k] = (None, f"{type(exc).__name__}: {exc}")
            elif now - started >= timeout_s:
                out[k] = (None, TIMEOUT)
            else:
                continue
            del running[fut]
            nxt = next(pending, None)
            if nxt is not None:
                start(nxt)
    return out


def enrich_from_service(
    df: DataFrame,
    key_cols: list[str],
    client_factory: Callable[[], object],
    result_schema: T.StructType,
    max_in_flight: int = 20,
    timeout_s: float = 3.0,
    error_col: str = "lookup_error",
) -> DataFrame:
    """Append the service's answer for each row's key, plus ``error_col``.

    ``client_factory()`` runs once per task and returns an object with
    ``lookup(*key) -> dict | None``: a dict of the ``result_schema`` fields,
    or None when the service knows nothing of the key.  Rows with a NULL key
    part are not sent and get the error ``no_key``.  Timed-out calls are
    abandoned (their threads finish in the background) and give ``timeout``.
    """
    fields = [f.name for f in result_schema.fields]
    # pandas holds an integer column with NULLs as floats; send the service ints.
    integral = [isinstance(df.schema[c].dataType, T.IntegralType) for c in key_cols]

    def key_tuples(frame):
        for values in frame.itertuples(index=False, name=None):
            yield tuple(int(v) if i and v == v and v is not None else v for v, i in zip(values, integral))
    out_schema = T.StructType(
        list(df.schema.fields) + list(result_schema.fields) + [T.StructField(error_col, T.StringType())]
    )

    def run(batches):
        import pandas as pd

        client = client_factory()
        try:
            for pdf in batches:
                key_frame = pdf[key_cols]
                has_key = key_frame.notna().all(axis=1)
                keys = list(dict.fromkeys(key_tuples(key_frame[has_key])))
                answers = _lookup_batch(client, keys, max_in_flight, timeout_s)
                rows = [answers[k] if ok else (None, NO_KEY)
                        for k, ok in zip(key_tuples(key_frame), has_key)]
                res = pd.DataFrame({f: [a.get(f) if a else None for a, _ in rows] for f in fields}, index=pdf.index)
                res[error_col] = [e for _, e in rows]
                yield pd.concat([pdf, res], axis=1)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    from tidemark.session import ship_package

    ship_package(df.sparkSession)
    return df.mapInPandas(run, out_schema)
