"""Rows without a partner are left out before a join."""

from pyspark.sql import functions as F

from lumen.operators.key_filter import likely_in


def test_filter_keeps_all_partners_and_few_others(spark):
    rows = spark.range(20000).select("id", F.xxhash64("id").alias("key"))
    wanted = rows.where("id % 100 = 7").select("key")
    near = likely_in(rows, "key", wanted)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    found = {r.id for r in near.select("id").collect()}
    assert found >= set(range(7, 20000, 100)) and len(found) < 220


def test_filter_of_no_keys_keeps_nothing(spark):
    rows = spark.range(50).select(F.xxhash64("id").alias("key"))
    assert likely_in(rows, "key", rows.where("key is null")).isEmpty()
