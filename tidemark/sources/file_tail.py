"""A streaming source that tails a folder of growing UTF-8 text files in parallel.

The offset is a map from file name to the byte position just after its last
complete line, so a restarted query resumes exactly where its checkpoint
says.  Each micro-batch reads, per file, the bytes between the previous and
the new position; long ranges are cut into chunks read by separate tasks,
each chunk owning the lines that start inside it (the usual rule for
splitting line files).  A final line without a newline is left for later.

Rows: ``file`` (the number in the file name, e.g. 3 for ``3.txt``),
``offset`` (byte position of the line start) and ``line`` (without the
newline).  Line numbers are a running count per file over ``offset``,
computed by the consumer (see ``number_lines``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "file INT, offset BIGINT, line STRING"
_TAIL_PROBE = 1 << 16


@dataclass
class ByteRange(InputPartition):
    path: str
    file: int
    start: int
    end: int


def _complete_end(path: str, size: int) -> int:
    """Byte position just after the last newline of the file (0 if it has none)."""
    if size == 0:
        return 0
    with open(path, "rb") as fh:
        pos = size
        while pos > 0:
            step = min(_TAIL_PROBE, pos)
            fh.seek(pos - step)
            chunk = fh.read(step)
            idx = chunk.rfind(b"\n")
            if idx >= 0:
                return pos - step + idx + 1
            pos -= step
    return 0


def _file_number(name: str) -> int | None:
    stem = name.split(".", 1)[0]
    return int(stem) if stem.isdigit() else None


class FileTailStreamReader(DataSourceStreamReader):
    def __init__(self, folder: str, chunk_bytes: int):
        self.folder = folder
        self.chunk_bytes = chunk_bytes

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        out = {}
        for name in sorted(os.listdir(self.folder)):
            if _file_number(name) is None:
                continue
            path = os.path.join(self.folder, name)
            out[name] = _complete_end(path, os.path.getsize(path))
        return out

    def partitions(self, start: dict, end: dict):
        parts = []
        for name, stop in sorted(end.items()):
            begin = int(start.get(name, 0))
            stop = int(stop)
            path = os.path.join(self.folder, name)
            pos = begin
            while pos < stop:
                nxt = min(stop, pos + self.chunk_bytes)
                parts.append(ByteRange(path, _file_number(name), pos, nxt))
                pos = nxt
        return parts

    def read(self, partition: ByteRange):
        with open(partition.path, "rb") as fh:
            pos = partition.start
            if pos > 0:
                fh.seek(pos - 1)
                if fh.read(1) != b"\n":
                    fh.readline()
                    pos = fh.tell()
            else:
                fh.seek(0)
            while pos < partition.end:
                raw = fh.readline()
                if not raw.endswith(b"\n"):
                    break
                yield (partition.file, pos, raw[:-1].decode("utf-8"))
                pos += len(raw)

    def commit(self, end: dict) -> None:
        pass


class FileTailDataSource(DataSource):
    """``spark.readStream.format("file_tail").option("path", folder)``; option ``chunkBytes`` sets the split size."""

    @classmethod
    def name(cls) -> str:
        return "file_tail"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return FileTailStreamReader(self.options["path"], int(self.options.get("chunkBytes", 64 << 20)))


def register(spark: SparkSession) -> None:
    """Register the source.  Its classes are shipped by value, since the planner
    process that runs ``latestOffset`` may not have this package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FileTailDataSource)


def tail_stream(spark: SparkSession, folder: str, chunk_bytes: int | None = None) -> DataFrame:
    register(spark)
    reader = spark.readStream.format("file_tail").option("path", folder)
    if chunk_bytes:
        reader = reader.option("chunkBytes", str(chunk_bytes))
    return reader.load()


def number_lines(lines: DataFrame) -> DataFrame:
    """Line number per file (from 1) by byte offset; a running count, split for very large files."""
    from tidemark.operators.scan import running

    numbered = running(lines, ["file"], [F.col("offset").asc()], {"line_no": ("sum", F.lit(1).cast("long"))}, F.col("offset"))
    return numbered.select("file", "line_no", "line")
