"""Benchmark items that occur inside documents, found by MinHash sketches and verified shingle by shingle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import let, read, saved, small_enough


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+", -1), lambda w: w != "")


def _runs(words: Column, size: int) -> Column:
    """The first place of every run of ``size`` words; none if there are fewer words."""
    return F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))


def _hashes(words: Column, size: int) -> Column:
    return F.transform(_runs(words, size), lambda i: F.xxhash64(*[F.get(words, i + n) for n in range(size)]))


def _shingles(words: Column, size: int) -> Column:
    return F.array_distinct(F.transform(_runs(words, size), lambda i: F.concat_ws(" ", *[F.get(words, i + n) for n in range(size)])))


def sketches(items: DataFrame, size: int = 5, least: float = 0.8) -> DataFrame:
    """(item_id, span, hash): the smallest shingle hashes of each item, ``span`` words each.

    Items are partitioned by their number of distinct shingles, doubling from one partition to
    the next.  A partition's sketch has one hash more than its largest item may miss and still
    be contained to ``least``, so a document that contains the item has at least one of them.
    An item of fewer than ``size`` words is one shingle.
    """
    words = items.select("item_id", _words(F.col("text")).alias("w")).filter("size(w) > 0")
    spans = F.least(F.size("w"), F.lit(size))
    hashes = F.coalesce(*[F.when(spans == n, F.array_distinct(let(F.col("w"), lambda w: _hashes(w, n)))) for n in range(1, size + 1)])
    listed = words.select("item_id", spans.alias("span"), hashes.alias("h"))
    partition = F.pow(F.lit(2), F.ceil(F.log2(F.size("h"))))
    kept = F.floor(F.round(partition * (1 - least), 6)).cast("int") + 1
    return listed.select("item_id", "span", F.explode(F.slice(F.sort_array("h"), F.lit(1), kept)).alias("hash"))


def contained_items(docs: DataFrame, items: DataFrame, size: int = 5, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, containment): every document and item with at least ``least`` of the item's shingles in the document.

    ``items`` has columns item_id and text.  Words are compared in lower case without punctuation.
    Whole documents are searched; each shingle that a sketch holds makes the pair a candidate, and
    the share of the item's distinct shingles is then counted exactly.  Null and empty texts
    contain nothing, and rows without an id are not searched.  Of rows that repeat an id, the
    fullest counts.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id IS NOT NULL")
    items = items.select("item_id", "text")
    sketch = saved(sketches(items, size, least))
    spans = [r.span for r in sketch.select("span").distinct().collect()]  # at most ``size`` values
    if not spans:
        return docs.limit(0).crossJoin(items.limit(0)).select("doc_id", "item_id", F.lit(1.0).alias("containment"))
    hashes = let(_words(F.col("text")), lambda w: F.concat(*[_hashes(w, n) for n in spans]))
    probes = docs.select("doc_id", F.explode(hashes).alias("hash"))
    pairs = saved(probes.join(small_enough(sketch.select("item_id", "hash")), "hash").select("doc_id", "item_id").distinct())
    texts = docs.join(small_enough(pairs), "doc_id")
    texts = texts.join(small_enough(items.select("item_id", F.col("text").alias("item"))), "item_id")

    def share(w: Column, of: Column, n: int) -> Column:
        return let(_shingles(w, n), lambda s: F.size(F.array_intersect(s, _shingles(of, n))) / F.size(s))

    item = F.col("w")
    exact = F.coalesce(*[F.when(F.least(F.size("w"), F.lit(size)) == n, let(_words(F.col("text")), lambda d: share(item, d, n))) for n in spans])
    scored = texts.withColumn("w", _words(F.col("item"))).select("doc_id", "item_id", exact.alias("containment"))
    return scored.filter(F.col("containment") >= least).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 5, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that contain an item; all columns stay."""
    found = saved(contained_items(docs, items, size, least, id_col, text_col).select(F.col("doc_id").alias(id_col)).distinct())
    return docs.join(small_enough(found), id_col, "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
