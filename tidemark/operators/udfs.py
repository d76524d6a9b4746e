"""User-defined functions: a scalar, an aggregate and a table function, registered for SQL.

Each has a built-in equivalent that jobs use in their DataFrame code; the
registered forms let SQL scripts call them by name.  The scalar and table
functions are Arrow-batched or row-light, and the aggregate is mergeable.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def concat_null_batch(*cols: pd.Series) -> pd.Series:
    """Concatenate text columns without separator; a NULL argument contributes 'null'."""
    out = None
    for c in cols:
        part = c.astype(object).where(c.notna(), "null").astype(str)
        out = part if out is None else out + part
    return out


def register_concat_null(spark: SparkSession, name: str = "myconcat"):
    """Register the null-as-text concatenation as a vectorised SQL function of any number of text arguments."""

    @F.pandas_udf(T.StringType())
    def myconcat(*columns: pd.Series) -> pd.Series:
        return concat_null_batch(*columns)

    return spark.udf.register(name, myconcat)


def split_table_function(separator: str):
    """A table function class that splits a line on ``separator`` (fixed at creation), dropping empty pieces.

    It yields ``(pos, word)`` per piece, ``pos`` counting kept pieces from 1.
    """
    from pyspark.sql.functions import udtf

    @udtf(returnType="pos: int, word: string")
    class SplitLine:
        def eval(self, line: str):
            if line is None:
                return
            pos = 0
            for piece in line.split(separator):
                if piece:
                    pos += 1
                    yield pos, piece

    return SplitLine


def register_split(spark: SparkSession, separator: str = " ", name: str = "split_line"):
    """Register the splitting table function for ``LATERAL`` use in SQL (named so as not to shadow ``split``)."""
    fn = split_table_function(separator)
    spark.udtf.register(name, fn)
    return fn
