"""Lines that repeat across documents, found with levelled sorted runs of line hashes and dropped."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidemark.llm.tables import read, saved, small_enough, with_workers
from tidemark.llm.words import slices
from tidemark.session import scratch_path

_BLANK = b" \t\n\x0b\x0c\r"


def _key(line: bytes, least_chars: int) -> bytes | None:
    """128-bit hash of a UTF-8 line without outer white space and with A-Z in lower case; None if it is too short."""
    line = line.strip(_BLANK)
    if len(line) < least_chars or (not line.isascii() and len(line.decode()) < least_chars):
        return None
    return xxh3_128_digest(line.lower())


def line_keys(docs: DataFrame, id_col: str, text_col: str, least_chars: int) -> DataFrame:
    """(line, doc) once for every document and every line of ``least_chars`` characters or more in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, lines = [], []
            for row, text in enumerate(batch.column(1).cast(pa.large_binary())):
                found = {_key(line, least_chars) for line in (text.as_py() or b"").split(b"\n")} - {None}
                lines += found
                rows += [row] * len(found)
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), ids], ["line", "doc"])

    kind = docs.schema[id_col].dataType.simpleString()
    named = with_workers(docs).select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).filter("doc IS NOT NULL")
    return named.mapInArrow(run, f"line binary, doc {kind}").distinct()


class LineRuns:
    """An index of lines as sorted runs, tables bucketed and sorted by line hash, in levels.

    A batch holds (line, docs, latest): how many documents have the line, and the largest of their
    ids.  ``add`` merges it with the runs by an anti-join; lines that no run has become a run of their
    own, so that all runs together list a line once.  The counts of the other lines are kept
    beside them.  When a level has ``fanout`` runs, they are compacted into one run of the next,
    so a batch meets only as many runs as the logarithm of the batches so far.
    Batches must not share documents.
    """

    def __init__(self, spark: SparkSession, fanout: int = 2):
        self._spark, self._fanout = spark, fanout
        self._folder, self._name, self._tables = scratch_path(spark, "line-runs"), f"line_runs_{uuid4().hex}", []
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[list[DataFrame]] = []
        self._again: list[DataFrame] = []

    def _sorted_run(self, rows: DataFrame) -> DataFrame:
        name = f"{self._name}_{len(self._tables)}"
        self._tables.append(name)
        writer = rows.repartition(self._buckets, "line").write.format("parquet").option("path", f"{self._folder}/{name}")
        writer.bucketBy(self._buckets, "line").sortBy("line").saveAsTable(name)
        return self._spark.table(name)

    def add(self, batch: DataFrame) -> None:
        runs = [run for level in self._levels for run in level]
        batch = self._sorted_run(batch) if runs else batch
        new = reduce(lambda rest, run: rest.join(run.hint("merge"), "line", "left_anti"), runs, batch)
        run = self._sorted_run(new)
        if runs:
            self._again.append(batch.join(run.hint("merge"), "line", "left_anti"))
        self._place(run, 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self._levels):
            self._levels.append([])
        self._levels[level].append(run)
        if len(self._levels[level]) == self._fanout:
            merged = self._sorted_run(reduce(DataFrame.union, self._levels[level]))
            self._levels[level] = []
            self._place(merged, level + 1)

    def lines(self, least_docs: int) -> DataFrame:
        """(line, latest) of the lines that ``least_docs`` documents or more have, saved apart from the runs."""
        runs = reduce(DataFrame.union, [run for level in self._levels for run in level])
        if self._again:
            more = reduce(DataFrame.union, self._again).groupBy("line").agg(F.sum("docs").alias("more"), F.max("latest").alias("later"))
            runs = runs.join(more.hint("merge"), "line", "left").select(
                "line", (F.col("docs") + F.coalesce("more", F.lit(0))).alias("docs"), F.greatest("latest", "later").alias("latest")
            )
        return saved(runs.filter(F.col("docs") >= least_docs).select("line", "latest"))

    def close(self) -> None:
        """Take the runs' tables out of the catalog."""
        for name in self._tables:
            self._spark.sql(f"DROP TABLE {name}")


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 40, least_docs: int = 5, batches: int = 4
) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped): every row's text without the lines that many documents share.

    Lines are compared without outer white space and without regard to the case of A-Z.  One of at
    least ``least_chars`` characters that ``least_docs`` documents have stays only in the document
    with the largest id, there as often as it occurs.  ``n_lines`` counts the lines before.

    Null and empty texts are one empty line.  Rows that repeat an id are one document.  A row
    without an id is no document: it counts for no line and loses none.  No other column is read.
    """
    found = saved(line_keys(docs, id_col, text_col, least_chars))
    runs = LineRuns(docs.sparkSession)
    for n in range(batches):
        part = found.filter(F.pmod(F.xxhash64("doc"), F.lit(batches)) == n)
        runs.add(part.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc").alias("latest")))
    shared = runs.lines(least_docs)
    runs.close()
    extra = found.join(small_enough(shared), "line").filter("doc <> latest").groupBy("doc").agg(F.collect_list("line").alias("extra"))

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "text"):
            texts, before, dropped = [], [], []
            for text, extra in zip(batch.column(1).cast(pa.large_binary()), batch.column(2)):
                lines = (text.as_py() or b"").split(b"\n")
                before.append(len(lines))
                if extra.is_valid:
                    gone = set(extra.as_py())
                    lines = [line for line in lines if _key(line, least_chars) not in gone]
                dropped.append(before[-1] - len(lines))
                texts.append(b"\n".join(lines))
            columns = [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(extra, "doc", "left")
    return rows.select("doc", "text", "extra").mapInArrow(run, f"doc_id {kind}, text string, n_lines long, n_dropped long")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and the SHA-256 of what is left."""
    kept = drop_repeated_lines(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
