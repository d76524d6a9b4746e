"""Streaming jobs over files: a watched folder of new text files, and growing files tailed by byte offset.

``folder_lines_to_table`` and ``tail_files_to_table`` run until the input available now is processed, then
stop; ``watch_folder`` runs until it is stopped.  Started
again with the same checkpoint they continue where they left off, and the
file sink's own log keeps its output exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources import file_tail


def _run(df: DataFrame, checkpoint: str, table: str) -> None:
    q = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append").start(table)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    q.awaitTermination()


def folder_lines_to_table(spark: SparkSession, folder: str, checkpoint: str, table: str, max_files_per_trigger: int = 1) -> None:
    """Read files newly dropped into ``folder`` (one row per line) and append them to a parquet table.

    The checkpoint records which files were read, so each file is read once.
    """
    lines = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(folder).withColumnRenamed("value", "line")
    _run(lines, checkpoint, table)


def watch_folder(spark: SparkSession, folder: str, checkpoint: str, table: str, interval: str = "1 second") -> StreamingQuery:
    """Look into ``folder`` at every ``interval`` and append the lines of all files new since then to a parquet table.

    The files that came in between are read together, so many small files do not each cost a micro-batch.
    """
    lines = spark.readStream.text(folder).withColumnRenamed("value", "line")
    writer = lines.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(processingTime=interval).start(table)


def tail_files_to_table(spark: SparkSession, folder: str, checkpoint: str, table: str, chunk_bytes: int | None = None) -> None:
    """Tail the numbered files of ``folder`` and append every complete new line to a parquet table."""
    _run(file_tail.tail_stream(spark, folder, chunk_bytes), checkpoint, table)


def tailed_lines(spark: SparkSession, table: str) -> DataFrame:
    """The tailed table as ``file, line_no, line``."""
    return file_tail.number_lines(spark.read.parquet(table))
