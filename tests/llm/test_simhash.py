"""SimHash groups against brute force over all pairs."""

import random

import pytest
from xxhash import xxh64_intdigest

from tidemark.llm import simhash


def slow_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, distance=4):
    """{node: least node reachable} over all pairs of values within the distance."""
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {p: find(p) for p in prints}


TEXTS = [None, "", " \t\x0b\n", "One", "one", "a b c", "A  b\x0cc d É", "a b c d É", "a b\x1cc d e", "x " * 3000, "naïve Ünï ß x y z w"]


def test_fingerprint_is_the_majority_of_each_bit():
    for text in TEXTS:
        assert simhash.fingerprint(text and text.encode()) & (1 << 64) - 1 == slow_fingerprint(text)


@pytest.mark.parametrize("large", [2, 64])
@pytest.mark.parametrize("distance", [1, 3, 4])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, large, distance):
    monkeypatch.setattr(simhash, "LARGE_BUCKET", large)
    rng = random.Random(7)
    values = set()
    for _ in range(12):  # chains of values a few bits apart, some of them just out of reach
        at = rng.getrandbits(64)
        for _ in range(12):
            values.add(at - (1 << 64) if at >> 63 else at)
            for bit in rng.sample(range(64), rng.randint(1, distance + 1)):
                at ^= 1 << bit
    frame = spark.createDataFrame([(v,) for v in values], "fp long")
    links = [(r.a, r.b) for r in simhash.link_fingerprints(frame, distance).collect()]
    unsigned = ((1 << 64) - 1).__and__
    assert all((unsigned(a) ^ unsigned(b)).bit_count() <= distance for a, b in links)
    found = {r.node: r.root for r in simhash.connected_components(spark.createDataFrame(links or [(0, 0)], "a long, b long")).collect()}
    groups = {}
    for v, least in slow_components([unsigned(v) for v in values], distance).items():
        groups.setdefault(least, set()).add(v)
    got = {}
    for v in values:
        got.setdefault(found.get(v, v), set()).add(unsigned(v))
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, groups.values()))


def test_no_list_of_fingerprints_passes_through_the_driver(spark, monkeypatch):
    plans, saved = [], simhash.saved

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved(df)

    monkeypatch.setattr(simhash, "saved", noted)
    links = simhash.link_fingerprints(spark.range(200).withColumnRenamed("id", "fp"))
    plans.append(links._jdf.queryExecution().executedPlan().toString())
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)


def test_every_row_gets_the_least_id_of_its_group(spark):
    long = " ".join(f"w{i % 97}x{i}" for i in range(400))
    rows = [(9, long), (4, long), (7, long + " end"), (1, None), (3, ""), (2, "alone in the world today"), (2, "alone in the world today")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, fingerprint string, component_id int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {k: v.component_id for k, v in got.items()} == {9: 4, 4: 4, 7: 4, 1: 1, 3: 1, 2: 2}
    assert got[1].fingerprint == "0" * 16
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 2, 4]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_on_the_tables(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").collect()
    prints = {r.doc_id: slow_fingerprint(r.text) for r in docs}
    root = slow_components(sorted(set(prints.values())))
    least = {}
    for doc, p in prints.items():
        least[root[p]] = min(doc, least.get(root[p], doc))
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.document_near_duplicates(spark, small).collect()}
    assert got == {(d, f"{p:016x}", least[root[p]]) for d, p in prints.items()}
