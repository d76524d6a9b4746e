"""Operators for preparing language-model training data: language ID, duplicates, quality, secrets, packing, archives.

Each module holds one operator on plain DataFrames and a job ``name(spark, folder)``
that applies it to the whole parquet table it is meant for.  Nothing else in the
library depends on this package.
"""
