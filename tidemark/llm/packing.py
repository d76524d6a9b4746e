"""Packing tokenized documents into fixed-length sequences by best-two-fit."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read, saved, tokenizer_file, with_workers
from tidemark.llm.token_ids import token_ids

SEPARATOR = bytes(4)
#: Pieces of one length are numbered in groups of about this many.
NUMBERED_TOGETHER = 50_000


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every text's ids and a closing 0, cut only where longer than ``size``."""
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer).encode
        for batch in batches:
            rows, of = [], []
            for row, text in enumerate(batch.column(1).cast(pa.large_binary())):
                ids = encode(text.as_py() or b"") + SEPARATOR
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((piece, at // 4, len(part) // 4, crc32(part)))
                    of.append(row)
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))], names
            )

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return with_workers(docs).select(id_col, text_col).mapInArrow(run, schema)


def _best_pair(free: np.ndarray, room: int) -> tuple[int, int] | None:
    """The two free lengths with the largest sum up to ``room``."""
    at = np.arange(room + 1)
    below = np.maximum.accumulate(np.where(free[: room + 1] > 0, at, 0))
    a = np.flatnonzero(free[: room // 2 + 1])
    b = below[room - a]
    b = np.where((b == a) & (free[a] < 2), below[np.maximum(a - 1, 0)], b)
    a, b = a[b > 0], b[b > 0]
    if not len(a):
        return None
    best = int(np.argmax(a + b))
    return int(a[best]), int(b[best])


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, dict[int, int]]]:
    """[(times, {length: copies})]: sequences that together hold ``counts`` pieces of each length.

    Each sequence is filled greedily, largest first.  If a gap stays, its smallest piece makes
    way for the two free pieces that fill the wider gap best, provided they fill more.  A
    sequence is repeated as long as its pieces last, so the work depends on ``size`` alone.
    """
    free = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        free[length] = n
    plan = []
    while free.any():
        left, gap, held = free.copy(), size, Counter()
        while gap and (fits := np.flatnonzero(left[: gap + 1])).size:
            length = int(fits[-1])
            copies = int(min(left[length], gap // length))
            held[length] += copies
            left[length] -= copies
            gap -= copies * length
        smallest = min(held)
        if gap and held.total() > 1 and (pair := _best_pair(left, gap + smallest)) and sum(pair) > smallest:
            held[smallest] -= 1
            held.update(pair)
        held = +held
        times = min(int(free[length]) // copies for length, copies in held.items())
        for length, copies in held.items():
            free[length] -= times * copies
        plan.append((times, dict(held)))
    return plan


def place_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` added.

    Only the count of each length, at most ``size`` numbers, is gathered to plan the sequences.
    The plan says which sequence takes the n-th piece of a length; the pieces are numbered
    per length in many groups at once, since one length may be most of the table.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs, sequences, taken = [], 0, Counter()
    for times, held in plan_sequences(counts, size):
        offset = 0
        for length, copies in sorted(held.items(), reverse=True):
            runs.append((length, taken[length], copies, sequences, offset))
            taken[length] += times * copies
            offset += length * copies
        sequences += times
    runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
    first = (runs[:, 0] << 48) + runs[:, 1]
    names = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, length = batch.column("number").to_numpy(), batch.column("length").to_numpy()
            _, begin, copies, sequence, offset = runs[np.searchsorted(first, (length << 48) + number, "right") - 1].T
            turn, place = np.divmod(number - begin, np.maximum(copies, 1))
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence + turn), pa.array(offset + place * length)], [*names, "sequence_id", "offset"]
            )

    groups = 1 + sum(counts.values()) // NUMBERED_TOGETHER
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = grouped.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    numbered = grouped.withColumn("number", within - 1).join(offsets, ["length", "part"])
    numbered = numbered.select(*names, (F.col("number") + F.col("before")).alias("number"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every document goes when all are packed into as few sequences of ``size`` tokens as best-two-fit finds.

    One row per piece: doc_id, piece, start and length in the document's ids, ids_crc32,
    sequence_id and the gapless offset there.  Null and empty texts are one closing token.
    Repeated rows are packed as often as they come.  No other column is read.
    """
    return place_pieces(saved(token_pieces(docs, tokenizer, size, id_col, text_col)), size)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
