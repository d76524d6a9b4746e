"""Clustering and whitening of embeddings, against plain numpy."""

import hashlib
import itertools
import math

import numpy as np
import pytest

from tidemark.llm import centroids
from tidemark.llm.centroids import candidates, embedding_clusters, hilbert
from tidemark.llm.vectors import exact_dots, whole_vectors
from tidemark.llm.whitening import scatter, whiten, whitened_embeddings

ODD = [None, [], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1.0, -math.inf]]


@pytest.mark.parametrize("width, bits", [(2, 1), (2, 4), (3, 3), (5, 2)])
def test_the_curve_visits_every_cell_in_single_steps(width, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=width)))
    place = hilbert(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[place.argsort()], axis=0)).sum(1) == 1).all()


def test_candidates_hold_every_nearest_centroid():
    rng = np.random.default_rng(1)
    ruled_out = 0
    for _ in range(200):
        points = rng.integers(-200, 200, 5) + rng.integers(-40, 40, (100, 5))
        many = rng.integers(-300, 300, (30, 5))
        far = ((points[:, None] - many) ** 2).sum(2)
        near = candidates(points.min(0), points.max(0), many)
        assert set(np.flatnonzero((far == far.min(1, keepdims=True)).any(0))) <= set(near)
        ruled_out += 30 - len(near)
    assert ruled_out > 3000


def test_products_are_exact():
    rng = np.random.default_rng(2)
    for high, rows in ((1, 5), (300, 1000), (1 << 24, 130)):
        x = rng.integers(-high, high, (rows, 7), endpoint=True)
        exact = x.astype(object).T @ x.astype(object)
        assert (scatter(x) == exact).all() and (exact_dots(x.T, x.T) == exact).all()


def slow_clusters(rows, clusters, seed=2, rounds=5):
    x = np.array([v for _, v in rows])
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, hashlib.sha256(f"{seed}:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    center = x[order[:clusters]].copy()
    for turn in range(rounds + 1):
        far = ((x[:, None] - center) ** 2).sum(2)
        at, least = far.argmin(1), far.min(1)
        for k in set(at) if turn < rounds else ():
            center[k] = x[at == k].sum(0) // (at == k).sum()
    name = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in center.tolist()]
    return sorted([(r[0], k, d, least[at == k].sum(), least.sum(), name[k]) for r, k, d in zip(rows, at, least)], key=repr)


def written(spark, folder, rows):
    frame = spark.createDataFrame([(*r, "a") for r in rows], "vec_id long, embedding array<float>, x string")
    frame.write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def whole(rows, size):
    return [(i, [math.floor(256 * np.float32(c)) for c in v]) for i, v in rows if v and len(v) == size and all(c is not None and math.isfinite(c) for c in v)]


def test_clusters_equal_plain_k_means(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK", 16)
    rng = np.random.default_rng(3)
    middles = rng.normal(0, 3, (6, 8))
    rows = [(i, (middles[i % 6] + rng.normal(0, 0.1, 8)).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[5][1]) for i in range(300)] + [rows[7]] * 3 + [(None, rows[8][1]), (3, [0.5] * 7)] + [(9000 + i, v) for i, v in enumerate(ODD)]
    for size, clusters in ((8, 12), (7, 12)):
        folder = written(spark, tmp_path / str(size), rows)
        got = sorted([tuple(r) for r in embedding_clusters(spark, folder, clusters, size).collect()], key=repr)
        assert repr(got) == repr([tuple(v if v is None or isinstance(v, str) else int(v) for v in r) for r in slow_clusters(whole(rows, size), clusters)])
    assert embedding_clusters(spark, folder, size=99).count() == 0


def test_clusters_on_the_tables(spark, small, odd):
    for folder in (small, odd):
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        got = sorted([tuple(r) for r in embedding_clusters(spark, folder).collect()], key=repr)
        assert repr(got) == repr([tuple(v if isinstance(v, str) else int(v) for v in r) for r in slow_clusters(whole(rows, 64), 40)])


def check_whitening(rows, got, width):
    x = np.array([v for _, v in rows])
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, axes = np.linalg.eigh((fitted - sums / n).T @ (fitted - sums / n) / n)
    by_id = {i: v for i, v in rows}
    assert len(got) == len(rows) * min(width, 4) and {r.n for r in got} == {n}
    for k in range(min(width, 4)):
        mine = sorted((r for r in got if r.component == k + 1), key=lambda r: r.vec_id)
        at = np.array([by_id[r.vec_id] for r in mine])
        assert [int(r.deviation) for r in mine] == ((n * at - sums) ** 2).sum(1).tolist()
        want = (at - sums / n) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        have = np.array([r.whitened for r in mine])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-8
        assert all(abs(r.explained - values[-1 - k] / values.sum()) < 1e-9 and r.identity_error < 1e-9 for r in mine)


def test_whitening_on_the_tables(spark, small, odd):
    for folder in (small, odd):
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        check_whitening(whole(rows, 64), whitened_embeddings(spark, folder).collect(), 64)


def test_whitening_of_odd_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(0, 1, 3) * [1, 5, 0.3] + 40).tolist()) for i in range(200)] + [(300 + i, [1.0, 2.0, 3.0]) for i in range(150)]
    frame = spark.createDataFrame(rows + [(900 + i, v) for i, v in enumerate(ODD)] + [(990, [1.0, 2.0])], "vec_id long, embedding array<double>")
    whole_rows = [(i, [math.floor(256 * c) for c in v]) for i, v in rows]
    check_whitening(whole_rows, whiten(whole_vectors(frame)).collect(), 3)
    assert whiten(whole_vectors(frame.limit(0))).count() == 0
    flat = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 4.0])], "vec_id long, embedding array<double>")
    got = {(r.vec_id, r.component): r for r in whiten(whole_vectors(flat)).collect()}
    assert len(got) == 6 and abs(abs(got[1, 1].whitened) - 1) < 1e-9 and got[1, 2].whitened is None and got[None, 1].explained == 1
    alone = whiten(whole_vectors(flat.limit(1))).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in alone] == [(1, 0, None, None)] * 2
