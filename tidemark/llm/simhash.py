"""Near-duplicate documents by SimHash fingerprints, matched with a pigeonring filter."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.components import connected_components
from tidemark.llm.tables import by_shuffle, read, saved, with_workers

BITS = 64
SEED = 42
#: Buckets with more fingerprints than this are linked through shared neighbours instead of pair by pair.
LARGE_BUCKET = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, size: int = 4) -> int:
    """SimHash of a UTF-8 text: a bit is 1 if it is set in over half of the shingles' XXH64 values.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  Shingles are ``size``
    words joined by spaces, repeats included; a shorter text is one shingle, no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashes = [xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts, ends[min(size, len(ends)) - 1 :])]
    octets = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py(), size) for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return with_workers(docs).select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _ring(distance: int) -> list[int]:
    """Masks of the ``distance`` + 1 segments into which the 64 bits are cut, in ring order."""
    cuts = [BITS * i // (distance + 1) for i in range(distance + 2)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]


def _differ(a: str, b: str, mask: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)).bitwiseAND(F.lit(_signed(mask))))


def _chain_holds(a: str, b: str, ring: list[int], start: int) -> Column:
    """From segment ``start`` on, every run of n segments differs in at most n - 1 bits.

    That is the proportional budget, n * distance / segments rounded down.  Two fingerprints
    within the distance always have such a start, so the filter loses none.
    """
    spans = accumulate((ring[(start + i) % len(ring)] for i in range(len(ring))), int.__or__)
    return reduce(Column.__and__, [_differ(a, b, mask) <= n for n, mask in enumerate(spans)])


def _keys(ring: list[int]) -> list[tuple[int, int]]:
    """(start, mask) pairs: any chain from ``start`` makes both fingerprints equal under one of its masks.

    The first segment is equal.  The next two differ in at most two bits, so of their four
    halves two are equal.
    """
    keys = []
    for i, first in enumerate(ring):
        follow = [ring[(i + n) % len(ring)] for n in range(1, min(3, len(ring)))]
        halves = []
        for mask in follow:
            low = (mask & -mask).bit_length() - 1
            middle = (low + mask.bit_length()) // 2
            halves += [mask & ((1 << middle) - 1), mask & ~((1 << middle) - 1)]
        keys += [(i, reduce(int.__or__, part, first)) for part in combinations(halves, len(follow))]
    return keys


def _flips(count: int) -> list[int]:
    """Masks that flip up to ``count`` of the 64 bits, the fewest first."""
    return [_signed(sum(1 << i for i in bits)) for n in range(count + 1) for bits in combinations(range(BITS), n)]


def _links_by_neighbour(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect the same fingerprints as all pairs within ``distance`` would, at a fixed cost for each.

    Every value that lies half the distance from two fingerprints proves them linked.  So each
    fingerprint is listed at all values around it, and those that meet at a value are linked to
    the least of them.  At most as many meet there as a ball holds, however large the group.
    """
    near = distance // 2
    around = F.array(*[F.lit(m) for m in _flips(distance - near)])
    at = (
        prints.repartition(F.col("fp"))
        .select("fp", F.explode(around).alias("flip"))
        .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"), (F.bit_count("flip") <= near).alias("near"))
    )
    least = F.expr("min(CASE WHEN near THEN fp END) OVER (PARTITION BY value)")
    return at.select(F.col("fp").alias("a"), least.alias("b")).filter("a <> b").distinct()


def link_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of fingerprints (column ``fp``) within ``distance`` bits.

    Candidates agree under one of the ring's masks and pass the chain filter before the full
    Hamming check.  Where very many fingerprints agree, pairs would grow with the square of
    the group, so those fingerprints are linked by ``_links_by_neighbour``.
    """
    prints = prints.select("fp").distinct()
    ring = _ring(distance)
    keys = _keys(ring)
    listed = F.array(*[F.struct(F.lit(n).alias("k"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("v")) for n, (_, m) in enumerate(keys)])
    keyed = prints.select("fp", F.inline(listed))
    shared = keyed.groupBy("k", "v").agg(F.count("*").alias("n")).filter("n > 1")
    members = saved(keyed.join(by_shuffle(shared), ["k", "v"]))
    few = members.filter(F.col("n") <= LARGE_BUCKET)
    pairs = few.withColumnRenamed("fp", "a").join(by_shuffle(few.select("k", "v", F.col("fp").alias("b"))), ["k", "v"]).filter("a < b")
    starts = F.expr("CASE " + " ".join(f"WHEN k = {n} THEN {i}" for n, (i, _) in enumerate(keys)) + " END")
    holds = reduce(lambda rest, i: F.when(starts == i, _chain_holds("a", "b", ring, i)).otherwise(rest), range(len(ring)), F.lit(False))
    close = pairs.filter(holds).filter(_differ("a", "b", (1 << BITS) - 1) <= distance).select("a", "b").distinct()
    return close.union(_links_by_neighbour(members.filter(F.col("n") > LARGE_BUCKET).select("fp").distinct(), distance))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``fingerprint`` is 16 hex digits.  ``component_id`` is the smallest id reachable over
    fingerprints that differ in at most ``distance`` bits, the row's own included.  Null and
    empty texts have fingerprint zero and link like any other.  Repeated rows give repeated
    results; a null id never names a component with other ids.  No other column is read.
    """
    prints = saved(fingerprints(docs, id_col, text_col, size))
    classes = saved(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("least")))
    roots = connected_components(link_fingerprints(classes, distance))
    rooted = classes.join(by_shuffle(roots.withColumnRenamed("node", "fp")), "fp")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = saved(rooted.join(by_shuffle(least), "root").select(F.col("fp").alias("fingerprint"), "component_id"))
    whole = classes.join(by_shuffle(named), classes.fp == named.fingerprint, "left").select(
        F.col("fp").alias("fingerprint"), F.coalesce("component_id", "least").alias("component_id")
    )
    return prints.join(by_shuffle(whole), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with only the smallest id of each group of near-duplicates; all columns stay.

    Rows that repeat an id share its fate, and rows without an id stay.
    """
    found = near_duplicates(docs, id_col, text_col, size, distance)
    rest = found.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(rest, id_col, "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, folder, "documents"))
