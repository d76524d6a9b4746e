"""From raw documents to packed training sequences, one written table per stage.

Usage: ``run(spark, folder)`` reads ``documents`` and ``benchmark`` in ``folder`` and returns
where each piece of each kept document is packed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import drop_contaminated
from tidemark.llm.language_id import UNDETERMINED, fit_documents, identify
from tidemark.llm.packing import pack
from tidemark.llm.secrets import find_secrets, redact
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.llm.tables import read, tokenizer_file
from tidemark.session import scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, folder: str, languages: Collection[str] = (), least_score: float = 0.5
) -> DataFrame:
    """Keep documents in one of ``languages``, by default any that the model knows, told with ``least_score`` or more.

    The language found fills ``lang`` where that is null.  If no document names its language, only
    those without a letter go.
    """
    model = fit_documents(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    wanted = F.col("lang_pred").isin(*languages) if languages else F.col("lang_pred") != UNDETERMINED
    kept = identify(docs, model).filter(wanted & (F.col("score") >= least_score))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return drop_contaminated(docs, read(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with a mark in place of each secret in its text."""
    found = find_secrets(docs)
    text = F.when(F.col("text").isNotNull(), redact(F.col("text"), F.col("secrets")))
    changed = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return changed.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark items", drop_benchmark_items),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, each written as Parquet to the shared checkpoint folder and read again."""
    docs = read(spark, folder, "documents")
    out = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
