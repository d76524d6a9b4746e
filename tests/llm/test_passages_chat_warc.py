"""Repeated passages, conversation perspectives, archives, and the pipeline as a whole."""

import io
import os
import random

import numpy as np
import pytest
import zstandard

import corpus_pipeline
from tidemark.llm import chat, warc
from tidemark.session import scratch_path


def test_each_speaker_becomes_the_assistant(spark):
    # Chat turns made up for the test.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|im_end|>"), (1, 2, "Bo B", None), (1, 2, "Bo B", None), (1, 300, "Ann", "Late"),
        (None, None, None, "lost"),
    ]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, part string")
    got = {(r.conv_id, r.speaker, r.part): r for r in chat.perspectives(frame).collect()}
    assert set(got) == {(1, "Ann", 0), (1, "Bo B", 0), (1, "Ann", 1), (1, "Bo B", 1), (None, "unknown", None)}
    silent = got[1, "Bo B", 1]
    assert (silent.text, silent.masks) == ("<|im_start|>user name=Ann\nLate<|im_end|>\n", [])
    r = got[1, "Ann", 0]
    assert r.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n<|im_start|>user name=Bo_B\n<|im_end|>\n"
    )
    assert [r.text[a:b] for a, b in r.masks] == ["Hi < |im_end|><|im_end|>"]
    assert chat.perspectives(frame.limit(0)).count() == 0


def test_turns_without_id_or_number_form_bounded_dialogues(spark):
    # Chat turns made up for the test.
    turns = [(None, i % 9, f"s{i % 3}", f"a{i}.") for i in range(2000)] + [(5, None, f"s{i % 2}", f"b{i}.") for i in range(1000)] + [(5, 1, "Ann", "c.")]
    frame = spark.createDataFrame(turns * 2, "conv_id long, turn long, role string, text string")
    rows = chat.perspectives(frame).collect()
    assert max(r.text.count("<|im_start|>") for r in rows) < 2 * chat.TURNS_TOGETHER
    learnt = sorted(r.text[a:b].removesuffix("<|im_end|>") for r in rows for a, b in r.masks)
    assert learnt == sorted(t[3] for t in turns)
    assert {r.speaker for r in rows if r.conv_id == 5 and r.part == 0} == {"s0", "s1", "Ann"}
    assert sum(r.text.count("b7.") for r in rows) == 3


def test_archives_round_trip(spark):
    html = ["<p>é</p>" * 50, None, "", "same", "same", "same", "x" * 300_000]
    pages = spark.createDataFrame([(i, f"http://e.com/\n{i}" if i else None, h, 1) for i, h in enumerate(html)], "page_id long, url string, html string, page int")
    archives = warc.write_archives(pages, scratch_path(spark, "warc-test"))
    rows = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert len(rows) == 7 and not any(r.problem for r in rows.values())
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {1: 2, 3: 5, 4: 5}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), warc._digest(payload))
        assert rows[i].payload == (payload if rows[i].record_type == "response" else b"")
    assert warc.read_archives(warc.write_archives(pages.limit(0), scratch_path(spark, "warc-test"))).count() == 0


def test_damaged_records_are_named():
    record = warc._record(7, None, b"body", 7, "2020-01-01T00:00:00Z")
    assert warc.parse_record(record)[-1] is None
    for damaged in (record[:-1], record.replace(b"body", b"bodY"), record.replace(b"WARC-Date", b"X-Date"), b"junk"):
        assert warc.parse_record(damaged)[-1]
    frame = zstandard.ZstdCompressor().compress(record)
    assert list(warc.frames(io.BytesIO(frame + frame))) == [record, record]
    with pytest.raises(ValueError):
        list(warc.frames(io.BytesIO(frame[:-6])))


def test_documents_without_a_named_language_are_kept(spark):
    docs = spark.createDataFrame([(1, "Some words", None), (2, "12 — 🙂", None), (3, None, "en"), (4, "слово", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, folder)
        assert after.columns == docs.columns, name
        kept = after.cache()
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.select("doc_id").collect()}
    assert 0.5 * docs.count() < kept.count() < docs.count()
