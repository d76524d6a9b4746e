"""Dropping repeated lines, against plain Python."""

import hashlib
import random

from tidemark.llm.line_runs import LineRuns, document_lines, drop_repeated_lines


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def slow(rows, least_chars=40, least_docs=5):
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least_chars and doc is not None:
                holders.setdefault(key(line), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        shared = [holders.get(key(line), ()) for line in lines]
        kept = [line for line, h in zip(lines, shared) if doc is None or len(h) < least_docs or max(h) == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def text_rows():
    """Made-up documents that draw lines from a small stock, with odd white space, letters and lengths."""
    rng = random.Random(3)
    stock = [f"line {i} " + "ab Éß " * (i % 9) + "x" * (i % 7) for i in range(60)]
    rows = []
    for doc in range(80):
        lines = [rng.choice(stock) for _ in range(rng.randint(0, 12))]
        lines = [rng.choice(["", " ", "\t\r", " "]) + (x.upper() if rng.random() < 0.2 else x) + rng.choice(["", "\r", "\x0b "]) for x in lines]
        rows.append((doc % 70, "\n".join(lines)))
    common = "the same line in every document, long enough to count as one"
    rows += [(100 + i, f"{common}\n{common}\nown {i}") for i in range(30)]
    return rows + [(7, None), (8, ""), (None, common), (None, None), (200, "\n\n"), (201, "word " * 50_000), rows[3], rows[3]]


def test_lines_of_many_documents_stay_only_in_the_last(spark):
    rows = text_rows()
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "doc_id long, text string, n_lines int, line string")
    for batches in (1, 3, 7):
        got = [tuple(r) for r in drop_repeated_lines(docs, batches=batches).collect()]
        assert sorted(got, key=repr) == sorted(slow(rows), key=repr)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_runs_hold_each_line_once_however_the_batches_fall(spark):
    rng = random.Random(5)
    docs, latest, runs = {}, {}, LineRuns(spark, fanout=2)
    for batch in range(5):
        rows = [(f"{i}".encode(), rng.randint(1, 3), rng.randint(0, 99)) for i in rng.sample(range(40), 25)]
        runs.add(spark.createDataFrame(rows, "line binary, docs long, latest long"))
        for line, n, last in rows:
            docs[line], latest[line] = docs.get(line, 0) + n, max(last, latest.get(line, 0))
    assert [len(level) for level in runs._levels] == [1, 0, 1]
    held = [bytes(r.line) for level in runs._levels for run in level for r in run.collect()]
    assert sorted(held) == sorted(docs)
    assert {(bytes(r.line), r.latest) for r in runs.lines(5).collect()} == {(k, latest[k]) for k, n in docs.items() if n >= 5}
    runs.close()


def test_on_the_tables(spark, small, odd):
    for folder in (small, odd):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        want = [(d, n, gone, hashlib.sha256(text.encode()).hexdigest()) for d, text, n, gone in slow(rows)]
        assert sorted(tuple(r) for r in document_lines(spark, folder).collect()) == sorted(want)
