"""Estimated reach: close to the exact count, with sketches that are no larger than their users need."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.plans.shop import daily_reach_aggs


def test_reach_is_close_and_small_groups_stay_small(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") < 30_000, 0).otherwise(F.col("id")).alias("product_id"), (F.col("id") % 20_000).alias("user_id"))
    got = rows.groupBy("product_id").agg(*daily_reach_aggs())
    found = {r.product_id: (r.users_est, r.events) for r in got.collect()}
    assert abs(found.pop(0)[0] - 20_000) <= 1_000 and set(found.values()) == {(1, 1)} and len(found) == 10_000
    # A plain hash aggregate would reserve a whole sketch, some 13 KB, for each of these products.
    assert "ObjectHashAggregate" in got._jdf.queryExecution().toString()
