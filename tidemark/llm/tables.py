"""Reading the text tables, cutting lineage in the shared checkpoint folder, and other steps the operators share."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir, ship_package


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the text tables (``documents``, ``pages``, ``benchmark``, ``conversations``) in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder all executors share, so that a lost executor costs no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def with_workers(df: DataFrame) -> DataFrame:
    """``df``, after making this package importable in the Python workers that will process it."""
    ship_package(df.sparkSession)
    return df


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def small_enough(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df``, marked for broadcast only if it has at most ``rows`` rows; give it narrow, saved rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df``, marked so that a join with it meets row by row on the executors and sends neither side through the driver.

    Spark takes a frame with exploded rows for as small as it was before, and would broadcast it.
    """
    return df.hint("merge")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
