"""Web archives: WARC records in Zstandard frames, with a shared dictionary at the head of each file."""

from __future__ import annotations

import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read, saved, with_workers
from tidemark.session import scratch_path

#: Skippable frame that holds the dictionary of a ``.warc.zst`` file.
DICTIONARY_FRAME = 0x184D2A5D
ARCHIVE_BYTES = 1 << 28
_CHUNK = 1 << 18
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RESULT = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, problem string"


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _record(page: int, url: str | None, payload: bytes, response: int, date: str) -> bytes:
    """One WARC record; ``response`` is the page whose record holds the payload, this page itself or another."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if response == page else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or f"urn:page:{page}")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if response == page else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        *([] if response == page else [f"WARC-Refers-To: <urn:page:{response}>", f"WARC-Profile: {_REVISIT}"]),
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", "",
    ]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame, html_col: str = "html", sample: int = 500, size: int = 1 << 15) -> bytes:
    """A compression dictionary from the first 8,192 characters of up to ``sample`` pages.

    It only affects how small the archives are.  Where there is too little to train on, it is
    the sample itself behind a typical record head.
    """
    rows = pages.select(F.substring(html_col, 1, 8192).alias("html")).filter("html <> ''").limit(sample).collect()
    records = [_record(0, "https://example.com/", r.html.encode(), 0, "2000-01-01T00:00:00Z") for r in rows]
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:
        return (_record(0, None, b"", 0, "2000-01-01T00:00:00Z") + b"".join(records))[:size]


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least: int = 0) -> DataFrame:
    """Write each page as a record into ``.warc.zst`` files in ``folder``; returns (path, records) per file.

    Of pages with equal payloads of at least ``least`` bytes, the one with the largest id is the
    response and the others revisit it.  ``folder`` must be shared by all executors.  A task
    that runs again writes new files, and only those of the run that counted are listed.
    """
    dictionary = train_dictionary(pages, html_col)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("sum"))
    rows = rows.join(rows.groupBy("sum").agg(F.max("page").alias("latest")), "sum")
    rows = rows.select("page", "url", "payload", F.when(F.octet_length("payload") >= least, F.col("latest")).otherwise(F.col("page")).alias("response"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        out, name, count, paths, counts = None, "", 0, [], []
        for batch in batches:
            for page, url, body, response in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.zst", 0
                    out = store.open_output_stream(f"{base}/{name}")
                    out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary)
                out.write(compressor.compress(_record(page, url, body, response, date)))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    paths.append(f"{folder}/{name}")
                    counts.append(count)
        if out is not None:
            out.close()
            paths.append(f"{folder}/{name}")
            counts.append(count)
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(counts, pa.int64())], ["path", "records"])

    return saved(with_workers(rows).mapInArrow(run, "path string, records long"))


def frames(source: BinaryIO) -> Iterator[bytes]:
    """The decoded frames of a ``.warc.zst`` stream, one at a time, after loading its leading dictionary."""
    head = source.read(8)
    data = head
    dictionary = None
    if int.from_bytes(head[:4], "little") == DICTIONARY_FRAME:
        raw = source.read(int.from_bytes(head[4:], "little"))
        if raw[:4] == zstandard.FRAME_HEADER:
            raw = zstandard.ZstdDecompressor().decompress(raw)
        dictionary, data = zstandard.ZstdCompressionDict(raw), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while data := data or source.read(_CHUNK):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends within a frame")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(_CHUNK)
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple:
    """(page, url, type, refers_to, payload bytes, digest, payload, problem) of one record; problem is null if it is sound."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = int(fields["content-length"]) if fields.get("content-length", "").isdigit() else -1
    http, _, payload = rest[: max(0, length)].partition(b"\r\n\r\n")
    stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    stated = int(stated[1]) if stated else None
    page, refers = (re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(k, "")) for k in ("warc-record-id", "warc-refers-to"))
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    problem = None
    if not re.fullmatch(r"WARC/1\.[01]", version):
        problem = "not a WARC record"
    elif missing := [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(k)]:
        problem = f"no {missing[0]}"
    elif len(rest) != length + 4 or rest[-4:] != b"\r\n\r\n":
        problem = "the block's length is not the stated one"
    elif kind == "revisit" and not refers:
        problem = "a revisit of no record"
    elif kind == "response" and (stated != len(payload) or digest != _digest(payload)):
        problem = "the payload is not the stated one"
    return (page and int(page[1]), fields.get("warc-target-uri"), kind, refers and int(refers[1]), stated, digest, payload, problem)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the ``.warc.zst`` files named in column ``path``, read frame by frame.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, for revisits too, whose
    ``payload`` is empty.  ``problem`` says what is wrong with a record whose headers or lengths
    do not hold.  Without ``payloads`` that column is null.
    """
    schema = pa.schema([(n, k) for n, k in zip(
        [f.split()[0] for f in _RESULT.split(", ")],
        [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string()],
    )])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(name) as source:
                for record in frames(source):
                    row = parse_record(record)
                    rows.append(row if payloads else (*row[:6], None, row[7]))
                    held += len(record) if payloads else 100
                    if held > 1 << 23:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return with_workers(archives).select("path").mapInArrow(run, _RESULT)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages say of each page, after writing and reading them back."""
    archives = write_archives(read(spark, folder, "pages"), scratch_path(spark, "warc"))
    return read_archives(archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
