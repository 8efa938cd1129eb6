"""Stratified split and folds, and the exact AUC aggregation."""

from __future__ import annotations

import itertools

import pytest

from riskframe.operators.metrics import auc_value, roc_auc
from riskframe.operators.sampling import hash_order, largest_remainder_quotas, stratified_folds, stratified_split


def test_quotas_hand_case():
    assert largest_remainder_quotas({0: 92, 1: 8}, 0.2) == {0: 18, 1: 2}
    q = largest_remainder_quotas({0: 1457, 1: 144}, 0.2)
    assert sum(q.values()) == 321 and q == {0: 292, 1: 29}


def test_split_sizes_and_partition_independence(spark):
    rows = [(i * 7919 % 10007, 1 if i < 8 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, y int")
    a = {r.id: r.is_val for r in stratified_split(df, "y", "id").collect()}
    b = {r.id: r.is_val for r in stratified_split(df.repartition(7), "y", "id").collect()}
    assert a == b
    val = [i for i, v in a.items() if v]
    assert len(val) == 20
    assert sum(1 for i, y in rows if a[i] and y == 1) == 2
    c = {r.id: r.is_val for r in stratified_split(df, "y", "id", seed=43).collect()}
    assert c != a


@pytest.mark.parametrize("ids", [range(100), [i // 30 for i in range(100)], [None if i % 3 else i for i in range(100)]])
def test_split_fills_its_quotas_with_the_first_rows(spark, ids):
    df = spark.createDataFrame([(k, int(i % 10 == 0), f"row {i}") for i, k in enumerate(ids)], "id long, y int, name string")
    rows = stratified_split(df, "y", "id").collect()
    assert sorted(r.name for r in rows) == sorted(f"row {i}" for i in range(100))
    assert [sum(r.is_val for r in rows if r.y == y) for y in (0, 1)] == [18, 2]
    order = {r.id: (r.h is not None, r.h, r.id) for r in df.select("id", hash_order("id", 42).alias("h")).collect()}
    for y in (0, 1):
        assert max(order[r.id] for r in rows if r.y == y and r.is_val) <= min(order[r.id] for r in rows if r.y == y and not r.is_val)


def test_split_moves_only_labels_and_keys(spark):
    df = spark.range(100).selectExpr("id", "CAST(id % 2 AS int) AS y", "repeat('x', 50) AS text")
    plan = stratified_split(df, "y", "id")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_folds_balanced(spark):
    rows = [(i, 1 if i % 9 == 0 else 0) for i in range(203)]
    df = spark.createDataFrame(rows, "id long, y int")
    folds = stratified_folds(df, "y", "id", k=5).collect()
    for y in (0, 1):
        sizes = [sum(1 for r in folds if r.y == y and r.fold == f) for f in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1


def test_auc_hand_case_and_negation(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    assert auc_value(df, "y", "s") == pytest.approx(0.875)
    neg = df.selectExpr("y", "-s AS s")
    assert auc_value(neg, "y", "s") == pytest.approx(0.125)


def test_auc_against_pairs(spark):
    rows = [(i % 3 == 0, float((i * 37) % 11)) for i in range(120)]
    df = spark.createDataFrame([(int(y), s) for y, s in rows], "y int, s double")
    pos = [s for y, s in rows if y]
    neg = [s for y, s in rows if not y]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (
        len(pos) * len(neg))
    assert auc_value(df, "y", "s") == pytest.approx(want)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.2)], "y int, s double")
    r = roc_auc(df, "y", "s").first()
    assert r.auc is None and r.n == 2


def test_auc_by_group_sums_stretches_without_writing_the_scores(spark, monkeypatch):
    rows = [(("a", "b", None)[i % 3], i % 4 // 3, float(i * 37 % 101)) for i in range(900)] + [("one class", 0, 0.5)]
    monkeypatch.setattr("riskframe.operators.ordering.written", lambda *args: pytest.fail("wrote every score"))
    for name, value in (("spark.sql.execution.arrow.maxRecordsPerBatch", "16"), ("spark.sql.adaptive.coalescePartitions.enabled", "false")):
        spark.conf.set(name, value)
    try:
        got = {r["g"]: r for r in roc_auc(spark.createDataFrame(rows, "g string, y int, s double"), "y", "s", by=["g"]).collect()}
    finally:
        for name in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.adaptive.coalescePartitions.enabled"):
            spark.conf.unset(name)
    assert got["one class"]["auc"] is None and got["one class"]["n"] == 1
    for group in ("a", "b", None):
        pos = [s for g, y, s in rows if g == group and y]
        neg = [s for g, y, s in rows if g == group and not y]
        pairs = [1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)]
        assert got[group]["auc"] == pytest.approx(sum(pairs) / len(pairs), abs=1e-12)
        assert (got[group]["positives"], got[group]["negatives"]) == (len(pos), len(neg))
