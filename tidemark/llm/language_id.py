"""Language identification by unigram pieces, summed over every way to cut a word into them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read, saved, tokenizer_file, with_workers
from tidemark.llm.words import RangeHash, find_words, slices, text_bytes

UNDETERMINED = "und"
#: Longer runs of letters are scored in parts of so many bytes.
LONGEST_RUN = 48
LONGEST_PIECE = 12
#: Probability of a byte that no piece covers.
UNKNOWN = 1e-6
_BREAKS = ~np.isin(np.arange(256), [*range(ord("a"), ord("z") + 1), *range(128, 256)])
_SLOTS = 20


@dataclass
class Model:
    """``weights[i, j]`` is the probability of piece i in language j."""

    languages: list[str]
    pieces: list[str]
    weights: np.ndarray


class Vocabulary:
    """Finds which byte ranges of a buffer are pieces."""

    def __init__(self, pieces: list[str]):
        data, at = text_bytes(pa.array(pieces, pa.large_string()))
        hashes = RangeHash(data)(at[:-1], at[1:])
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._taken = np.zeros(1 << _SLOTS, bool)
        self._taken[self._slot(hashes)] = True
        self.lengths = sorted(set(np.diff(at).tolist()))

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _SLOTS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions in ``hashes``, piece numbers) of those that are pieces."""
        at = np.flatnonzero(self._taken[self._slot(hashes)])
        place = np.minimum(np.searchsorted(self._sorted, hashes[at]), len(self._sorted) - 1)
        same = self._sorted[place] == hashes[at]
        return at[same], self._order[place[same]]


class Lattice:
    """All cuts of many words into pieces; words are byte ranges, the longest first."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray, hashes: RangeHash, vocabulary: Vocabulary):
        self.sizes = [int(np.searchsorted(-lengths, -t, "right")) for t in range(int(lengths[0]) + 1 if len(lengths) else 1)]
        self.lengths, self.arcs = lengths, []
        for t, k in enumerate(self.sizes):
            ends = starts[:k] + t
            self.arcs.append([(n, *vocabulary.find(hashes(ends - n, ends))) for n in vocabulary.lengths if n <= t])

    def forward(self, weights: np.ndarray) -> list[np.ndarray]:
        """Per prefix length t, the probability of the first t bytes of each word that has them (rows) in each language."""
        reached = [np.ones((self.sizes[0], weights.shape[1]))]
        for t in range(1, len(self.sizes)):
            now = reached[t - 1][: self.sizes[t]] * UNKNOWN
            for n, rows, pieces in self.arcs[t]:
                now[rows] += reached[t - n][rows] * weights[pieces]
            reached.append(now)
        return reached

    def totals(self, reached: list[np.ndarray]) -> np.ndarray:
        """The probability of each whole word."""
        whole = np.empty_like(reached[0])
        for t, values in enumerate(reached):
            at = self.sizes[t + 1] if t + 1 < len(self.sizes) else 0
            whole[at : self.sizes[t]] = values[at:]
        return whole

    def expected(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``counts`` times in each language."""
        reached = self.forward(weights)
        rest = [np.zeros_like(values) for values in reached]
        share = counts / self.totals(reached)
        used = np.zeros_like(weights)
        for t in range(len(self.sizes) - 1, 0, -1):
            at = self.sizes[t + 1] if t + 1 < len(self.sizes) else 0
            rest[t][at:] += 1
            rest[t - 1][: self.sizes[t]] += rest[t] * UNKNOWN
            for n, rows, pieces in self.arcs[t]:
                after = rest[t][rows] * weights[pieces]
                np.add.at(used, pieces, reached[t - n][rows] * after * share[rows])
                rest[t - n][rows] += after
        return used


def _lattice(column: pa.Array, vocabulary: Vocabulary) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """The lattice of a lower-case column's distinct words, each word's row there, and each text's first word."""
    words = find_words(column, _BREAKS)
    parts = -(-(words.ends - words.starts) // LONGEST_RUN)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(words.starts, parts) + nth * LONGEST_RUN
    lengths = np.minimum(np.repeat(words.ends, parts) - starts, LONGEST_RUN)
    hashes = RangeHash(words.data)
    _, one, row = np.unique(hashes(starts, starts + lengths), return_index=True, return_inverse=True)
    order = np.argsort(-lengths[one], kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    first = np.concatenate([[0], np.cumsum(parts)])[words.first]
    return Lattice(starts[one][order], lengths[one][order], hashes, vocabulary), place[row], first


def read_pieces(path: str) -> list[str]:
    """The distinct lower-case letter pieces of a SentencePiece vocabulary, and every ASCII letter."""
    source = sentencepiece.SentencePieceProcessor(model_file=path)
    found = (source.id_to_piece(i).lstrip("▁").lower() for i in range(source.get_piece_size()))
    letters = {p for p in found if p.isalpha() and len(p.encode()) <= LONGEST_PIECE}
    return sorted(letters | set(map(chr, range(ord("a"), ord("z") + 1))))


def train(docs: DataFrame, pieces: list[str], sample: int = 2000, passes: int = 3, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Piece probabilities per language, by expectation-maximisation over all cuts.

    The fit reads about ``sample`` documents of each language, chosen by the text's hash.  Rows
    without text or language are no part of it.  What comes back to the driver is one number
    per piece and language.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    found = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(found)
    if not languages:
        return Model([], pieces, np.zeros((len(pieces), 0)))
    share = F.create_map(*[F.lit(x) for lang, n in found.items() for x in (lang, min(1.0, sample / n))])
    chosen = known.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))
    words = chosen.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).filter("word <> ''")
    counts = saved(words.groupBy("word").agg(*[F.count(F.when(F.col("lang") == lang, 1)).alias(f"n{i}") for i, lang in enumerate(languages)]))
    weights = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(passes):
        used = np.full_like(weights, 0.01)
        for r in with_workers(counts).mapInArrow(_expect(pieces, weights), "piece int, used array<double>").groupBy("piece").agg(
            F.array(*[F.sum(F.get("used", F.lit(i))) for i in range(len(languages))]).alias("used")
        ).collect():
            used[r.piece] += r.used
        weights = used / used.sum(axis=0)
    return Model(languages, pieces, weights)


def _expect(pieces: list[str], weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, used = Vocabulary(pieces), np.zeros_like(weights)
        for batch in slices(batches, "word"):
            lattice, row, first = _lattice(batch.column("word"), vocabulary)
            per_word = np.column_stack([c.to_numpy() for c in batch.columns[1:]]).astype(float)
            counts = np.zeros((lattice.sizes[0], weights.shape[1]))
            np.add.at(counts, row, np.repeat(per_word, np.diff(first), axis=0))
            used += lattice.expected(weights, counts)
        at = np.flatnonzero(used.sum(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(list(used[at]), pa.list_(pa.float64()))], ["piece", "used"])

    return run


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability among the model's languages.

    The whole text counts: a word's probability in a language sums all its cuts into pieces.
    A null text, or one without any letter, is ``und`` with score 0, as is every text if the
    model knows no language.  Columns of those two names are replaced; all others stay.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    names = [*model.languages, UNDETERMINED]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model.pieces)
        for batch in slices(batches, text_col):
            lattice, row, first = _lattice(pc.utf8_lower(batch.column(text_col)), vocabulary)
            each = np.log(lattice.totals(lattice.forward(model.weights)))[row]
            sums = np.vstack([np.zeros(each.shape[1]), np.cumsum(each, axis=0)])
            sums = sums[first[1:]] - sums[first[:-1]]
            odds = np.exp(sums - sums.max(axis=1, keepdims=True))
            letters = pc.fill_null(pc.match_substring_regex(batch.column(text_col), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best = np.where(letters, sums.argmax(axis=1), len(names) - 1)
            score = np.where(letters, 1 / odds.sum(axis=1), 0.0)
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names).take(pa.array(best)), pa.array(score)], [*kept, "lang_pred", "score"])

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    fields = docs.select(kept).schema.add("lang_pred", "string").add("score", "double")
    return with_workers(docs).select(kept).mapInArrow(run, fields)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training, one in four by its id's checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_documents(docs: DataFrame) -> Model:
    """The model of the documents that are not held out."""
    return train(docs.filter(~held_out()), read_pieces(tokenizer_file("piece_bpe_32k.model")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read(spark, folder, "documents")
    found = identify(docs.select("doc_id", held_out().alias("held_out"), "text"), fit_documents(docs))
    return found.select("doc_id", "held_out", "lang_pred", "score")
