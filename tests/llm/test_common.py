"""Helpers that keep joins small or even."""

from __future__ import annotations

from gridspark.llm.common import mostly_among, with_group_facts


def test_filter_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(40_000).selectExpr("IF(id % 1000 = 1, NULL, id) AS id", "'x' AS bitmap")
    wanted = rows.where("id IS NULL OR id % 7 = 0").select("id")
    found = [r.id for r in mostly_among(rows, wanted, ["id"]).collect()]
    expected = {r.id for r in wanted.collect()}
    assert expected <= set(found) and len(found) < wanted.count() + 50
    assert mostly_among(rows, wanted.limit(0), ["id"]).count() == 0


def test_facts_of_hot_small_and_missing_groups(spark):
    rows = spark.createDataFrame([(i, "hot") for i in range(3000)] + [(i, None) for i in range(3)] + [(7, "a"), (8, "none")], "n long, k string")
    groups = spark.createDataFrame([("hot", 3000, "H"), (None, 3, "N"), ("a", 1, "A")], "k string, size long, fact string")
    found = {(r.k, r.fact): r["count"] for r in with_group_facts(rows, groups, "k", "size", 3005).groupBy("k", "fact").count().collect()}
    assert found == {("hot", "H"): 3000, (None, "N"): 3, ("a", "A"): 1, ("none", None): 1}
