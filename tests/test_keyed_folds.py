"""Folds per key with the state of many keys in one entry, and a folder that one query watches."""

import os

import pandas as pd
from pyspark.sql import types as T

from tidemark.streaming import files


class Value:
    """Stands in for a value in the state store."""

    kept = None

    def exists(self):
        return self.kept is not None

    def get(self):
        return self.kept

    def update(self, value):
        self.kept = value

    def getValueState(self, name, schema):
        return self


def test_files_that_came_together_are_read_together(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    for n in range(30):
        (folder / f"{n}.txt").write_text(f"line {n}\n\n")
    query = files.watch_folder(spark, str(folder), str(tmp_path / "c"), str(tmp_path / "out"))
    try:
        query.processAllAvailable()
        (folder / "late.txt").write_text("late\n")
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(r.line for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == sorted([f"line {n}" for n in range(30)] + [""] * 30 + ["late"])
    assert len([f for f in os.listdir(tmp_path / "c" / "commits") if f.isdigit()]) <= 3
