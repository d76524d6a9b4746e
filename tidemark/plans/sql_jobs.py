"""Jobs written as Spark SQL scripts: configured sources, views, and inserts into sinks.

A script is a file of Spark SQL statements ending in ``;``.  Sources are
DataFrames the caller registers under view names; the statements define
views over them (``CREATE TEMPORARY VIEW ...``) and name their outputs with
``INSERT INTO <sink> <query>``.  Each insert's query becomes a lazy
DataFrame, so Spark plans every output as one job over the whole script,
with filters and column pruning reaching the sources.  Sinks are writers
given by the caller, or the DataFrames are used directly.

Only the statement boundaries and the ``INSERT INTO <name>`` head are read
here; everything else is left to ``spark.sql``.

Run a script from the command line::

    python -m tidemark.plans.sql_jobs job.sql --source game_records=/data/game_records \\
        --sink window_revenue=/out/window_revenue
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import common as C

SCRIPT_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "scripts")
_INSERT = re.compile(r"^\s*INSERT\s+INTO\s+([A-Za-z_][A-Za-z0-9_]*)\s+(.*)$", re.IGNORECASE | re.DOTALL)


def split_statements(text: str) -> list[str]:
    """Statements of a script, split at ``;`` outside quotes, backticks and comments; comments removed."""
    out, cur, i, n = [], [], 0, len(text)
    while i < n:
        ch = text[i]
        if ch in "'\"`":
            j = i + 1
            while j < n and text[j] != ch:
                j += 2 if text[j] == "\\" and ch != "`" else 1
            cur.append(text[i:j + 1])
            i = j + 1
        elif text.startswith("--", i):
            j = text.find("\n", i)
            i = n if j < 0 else j
        elif text.startswith("/*", i):
            j = text.find("*/", i + 2)
            i = n if j < 0 else j + 2
            cur.append(" ")
        elif ch == ";":
            out.append("".join(cur))
            cur = []
            i += 1
        else:
            cur.append(ch)
            i += 1
    out.append("".join(cur))
    return [s.strip() for s in out if s.strip()]


@dataclass
class SqlScriptJob:
    statements: list[str]

    @classmethod
    def from_file(cls, path: str) -> SqlScriptJob:
        with open(path, encoding="utf-8") as f:
            return cls(split_statements(f.read()))

    def plan(self, spark: SparkSession, sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Register the sources, run the view statements, and return each sink's DataFrame."""
        for name, df in sources.items():
            df.createOrReplaceTempView(name)
        outputs: dict[str, DataFrame] = {}
        for stmt in self.statements:
            m = _INSERT.match(stmt)
            if m:
                sink, query = m.group(1), m.group(2)
                part = spark.sql(query)
                outputs[sink] = outputs[sink].unionByName(part) if sink in outputs else part
            else:
                spark.sql(stmt)
        return outputs

    def run(self, spark: SparkSession, sources: dict[str, DataFrame],
            sinks: dict[str, Callable[[DataFrame], None]]) -> None:
        """Plan the script and hand each output to its sink writer; a missing writer is an error."""
        outputs = self.plan(spark, sources)
        missing = sorted(set(outputs) - set(sinks))
        if missing:
            raise KeyError(f"no sink configured for {missing}")
        for name, df in outputs.items():
            sinks[name](df)


def window_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Game top-up money and shop pay revenue per 10-minute event-time window, from a SQL script."""
    job = SqlScriptJob.from_file(os.path.join(SCRIPT_DIR, "window_revenue.sql"))
    sources = {"game_records": C.game_records(spark, base), "behavior_events": C.behavior(spark, base)}
    return job.plan(spark, sources)["window_revenue"]


WINDOW_REVENUE_SQL = C.with_sql(C.GAME_CHECKED_SQL, C.BEHAVIOR_SQL) + """,
gw AS (
  SELECT epoch_ms(ts_ms // 600000 * 600000) AS window_start, count(*) AS game_topups, sum(money) AS game_money
  FROM game GROUP BY 1
),
sw AS (
  SELECT epoch_ms(ts_ms // 600000 * 600000) AS window_start, count(*) AS shop_pays, sum(money) AS shop_money
  FROM behavior WHERE etype = 'pay' AND ts_ms IS NOT NULL GROUP BY 1
)
SELECT coalesce(gw.window_start, sw.window_start) AS window_start,
       coalesce(gw.window_start, sw.window_start) + INTERVAL 10 MINUTE AS window_end,
       coalesce(game_topups, 0) AS game_topups, game_money,
       coalesce(shop_pays, 0) AS shop_pays, shop_money
FROM gw FULL OUTER JOIN sw ON gw.window_start = sw.window_start"""


def _main(argv: list[str] | None = None) -> None:
    import argparse

    from tidemark.session import build_session

    p = argparse.ArgumentParser(description="Run a Spark SQL script job over parquet sources into parquet sinks.")
    p.add_argument("script")
    p.add_argument("--source", action="append", default=[], help="view=path of a parquet table")
    p.add_argument("--sink", action="append", default=[], help="sink=path to write parquet to")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    sources = {k: spark.read.parquet(v) for k, v in (s.split("=", 1) for s in args.source)}
    sinks = {k: (lambda df, path=v: df.write.mode("overwrite").parquet(path)) for k, v in (s.split("=", 1) for s in args.sink)}
    SqlScriptJob.from_file(args.script).run(spark, sources, sinks)


if __name__ == "__main__":
    _main()
