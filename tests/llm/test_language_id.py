"""The sum over all cuts against enumeration, and accuracy on documents kept from training."""

import numpy as np
import pyarrow as pa

from tidemark.llm import language_id as li


def slow_sum(word, weight):
    if not word:
        return 1.0
    rest = li.UNKNOWN * slow_sum(word[1:], weight)
    return rest + sum(w * slow_sum(word[len(p) :], weight) for p, w in weight.items() if word.startswith(p))


def test_forward_sums_every_cut():
    pieces = ["a", "b", "ab", "ba", "aba", "é"]
    weights = np.random.default_rng(1).random((len(pieces), 2))
    texts = ["abab ba", "é", None, "bbé aba", "xa"]
    lattice, row, first = li._lattice(pa.array(texts), li.Vocabulary(pieces))
    totals = lattice.totals(lattice.forward(weights))[row]
    for i, text in enumerate(texts):
        for n, word in enumerate((text or "").split()):
            for j in range(2):
                slow = slow_sum(word.encode(), {p.encode(): w for p, w in zip(pieces, weights[:, j])})
                assert np.isclose(totals[first[i] + n, j], slow)


def test_expected_counts_are_the_gradient():
    pieces, weights = ["a", "b", "ab"], np.array([[0.3], [0.2], [0.5]])
    lattice, row, _ = li._lattice(pa.array(["abab", "b"]), li.Vocabulary(pieces))
    counts = np.array([[2.0], [3.0]])[np.argsort(row)]
    used = lattice.expected(weights, counts)

    def likelihood(w):
        return float((counts * np.log(lattice.totals(lattice.forward(w)))).sum())

    for i in range(3):
        step = np.zeros((3, 1))
        step[i] = 1e-6
        assert np.isclose(used[i, 0], weights[i, 0] * (likelihood(weights + step) - likelihood(weights - step)) / 2e-6, rtol=1e-4)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in li.document_languages(spark, folder).collect()]
    assert len(rows) == len(langs)
    held = [r for r in rows if r.held_out and langs[r.doc_id]]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) >= 0.97 * len(held)


def test_odd_rows(spark):
    model = li.Model(["en", "fr"], ["t", "h", "e", "the", "le"], np.array([[0.1, 0.1], [0.1, 0.1], [0.1, 0.1], [0.5, 0.1], [0.1, 0.5]]))
    docs = spark.createDataFrame([(1, None, "a"), (2, "12 — 🙂", "a"), (3, "The THE", "a"), (3, "le", None), (4, "é" * 3000, "b")], "doc_id long, text string, score string")
    got = li.identify(docs, model)
    assert got.columns == ["doc_id", "text", "lang_pred", "score"]
    assert [(r.doc_id, r.lang_pred) for r in got.collect()][:4] == [(1, "und"), (2, "und"), (3, "en"), (3, "fr")]
    assert li.identify(docs.limit(0), model).count() == 0
    empty = li.train(docs.selectExpr("text", "score AS lang").limit(0), ["a"])
    assert {r.lang_pred for r in li.identify(docs, empty).collect()} == {"und"}
