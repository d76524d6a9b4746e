"""Word finding, token ids and packing against plain Python."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm.packing import pack, plan_sequences
from tidemark.llm.token_ids import TokenIds
from tidemark.llm.words import RangeHash, find_words, slices

TEXTS = [None, "", "a", "b", " a\tb\x0b", "\x1c\x85 é ß ", "touching", "texts", "\n\n", "It's l'SECOND 'tis don't!! 12,5 x²", "ﬁn — “q” İstanbul Σας", "<|endoftext|>", "a<|startoftext|>b é ́x", "文字 한글 🙂🙂", "x" * 5000]


def test_words_are_runs_without_ascii_white_space():
    column = pa.array(TEXTS + ["whole"])[1:-1]  # an offset into the buffers
    words = find_words(column)
    hashes = RangeHash(words.data)(words.starts, words.ends)
    for i, text in enumerate(TEXTS[1:]):
        part = slice(words.first[i], words.first[i + 1])
        found = [words.data[a:b].tobytes() for a, b in zip(words.starts[part], words.ends[part])]
        assert found == (text or "").encode().split()
    by_word = {}
    for a, b, h in zip(words.starts, words.ends, hashes):
        assert by_word.setdefault(words.data[a:b].tobytes(), h) == h
    assert len(set(by_word.values())) == len(by_word)


def test_slices_keep_all_rows():
    batch = pa.RecordBatch.from_pydict({"text": TEXTS, "n": range(len(TEXTS))})
    parts = list(slices([batch], "text", limit=10))
    assert len(parts) > 3 and [n for p in parts for n in p.column("n").to_pylist()] == list(range(len(TEXTS)))


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_tokenizers_own(tokenizer, small, spark):
    plain, ids = Tokenizer.from_file(tokenizer), TokenIds(tokenizer)
    texts = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    for text in [t or "" for t in TEXTS] + texts:
        assert np.frombuffer(ids.encode(text.encode()), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def first_fit(counts, size):
    """Sequences that first-fit decreasing needs."""
    gaps = []
    for length in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
        at = next((i for i, gap in enumerate(gaps) if gap >= length), None)
        if at is None:
            gaps.append(size - length)
        else:
            gaps[at] -= length
    return len(gaps)


def test_planned_sequences_hold_every_piece():
    rng = random.Random(3)
    for _ in range(60):
        counts = {rng.randint(1, 100): rng.choice([1, 2, 7, 90]) for _ in range(rng.randint(1, 40))}
        held = {}
        plan = plan_sequences(counts, 100)
        for times, bin_ in plan:
            assert sum(length * n for length, n in bin_.items()) <= 100
            for length, n in bin_.items():
                held[length] = held.get(length, 0) + times * n
        assert held == counts
        assert sum(times for times, _ in plan) <= 1.03 * first_fit(counts, 100) + 1


def test_the_smallest_makes_way_for_two_that_fit_better():
    assert (1, {60: 1, 22: 1, 18: 1}) in plan_sequences({60: 1, 30: 1, 22: 1, 18: 1}, 100)


def test_packing_places_each_token_once(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS + ["one two three"] * 30)], "doc_id long, text string, length string")
    rows = pack(docs, tokenizer, size=16).collect()
    plain = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(r.text for r in docs.collect()):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in own] == [
            (n, at, len(ids[at : at + 16]), zlib.crc32(np.array(ids[at : at + 16], "<u4").tobytes())) for n, at in enumerate(range(0, len(ids), 16))
        ]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 16
    assert pack(docs.limit(0), tokenizer).count() == 0
