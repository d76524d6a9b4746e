"""Embeddings as whole-number vectors, and exact products of such vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components beyond this many steps of 1/256 count as this many, so that a batch's products fit 64 bits.
LARGEST = 1 << 24


def whole_vectors(df: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """(vec_id, x) of every vector without null or non-finite components; x has floor(256 * component) as longs."""
    number = F.col(vec_col).cast("array<double>")
    sound = F.forall(number, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(number, lambda c: F.floor(F.least(F.greatest(c * 256, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))).cast("long"))
    return df.filter(F.col(vec_col).isNotNull() & sound).select(F.col(id_col).alias("vec_id"), steps.alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose rows have equal lengths, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T of long matrices; floats do it, faster, where no sum can pass the whole numbers they hold."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if bound < 2**53 else a @ b.T
