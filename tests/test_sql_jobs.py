"""SQL script jobs: statement splitting, sinks, and the window revenue script on the whole tables."""

import os

import pytest

from tidemark.plans import sql_jobs
from tidemark.plans.sql_jobs import SqlScriptJob, split_statements
from tidemark.testing import compare_frames, duckdb_result


def test_split_keeps_semicolons_inside_quotes_and_drops_comments():
    text = """-- header; with a semicolon
    SELECT 'a;b' AS x, "c;d" AS `e;f`;  /* block; comment */
    SELECT 'it\\'s;' AS y
    ;;
    INSERT INTO out SELECT 1 -- trailing; comment
    """
    assert split_statements(text) == [
        "SELECT 'a;b' AS x, \"c;d\" AS `e;f`",
        "SELECT 'it\\'s;' AS y",
        "INSERT INTO out SELECT 1",
    ]


def test_plan_returns_each_sink_and_unions_repeated_inserts(spark):
    job = SqlScriptJob(split_statements("""
        CREATE OR REPLACE TEMPORARY VIEW evens AS SELECT id FROM numbers WHERE id % 2 = 0;
        INSERT INTO picked SELECT id FROM evens WHERE id < 4;
        INSERT INTO picked SELECT id FROM numbers WHERE id = 7;
        insert into total SELECT sum(id) AS s FROM numbers;
    """))
    out = job.plan(spark, {"numbers": spark.range(10)})
    assert sorted(r.id for r in out["picked"].collect()) == [0, 2, 7]
    assert out["total"].collect()[0].s == 45


def test_run_needs_a_writer_for_every_sink(spark):
    job = SqlScriptJob(["INSERT INTO a SELECT 1 AS x", "INSERT INTO b SELECT 2 AS x"])
    got = {}
    with pytest.raises(KeyError):
        job.run(spark, {}, {"a": lambda df: got.setdefault("a", df.collect())})
    job.run(spark, {}, {"a": lambda df: got.setdefault("a", df.collect()),
                        "b": lambda df: got.setdefault("b", df.collect())})
    assert got["a"][0].x == 1 and got["b"][0].x == 2


def test_script_file_reads_only_needed_columns(spark, small):
    plan = sql_jobs.window_revenue(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,payload:string>" in plan
    assert "client_ip" not in plan
