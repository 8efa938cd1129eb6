"""Invariants of the model jobs built around the default model (sf0.01)."""

from __future__ import annotations

import pytest

from riskframe.plans import modeling


def test_feature_matrix_is_numeric_and_complete(spark, sf001):
    df = modeling.feature_matrix(spark, sf001)
    slots = [c for c in df.columns if c not in ("SK_ID_CURR", "is_train", "TARGET")]
    assert all(dict(df.dtypes)[c] == "double" for c in slots)
    rows = df.collect()
    n_train = spark.read.parquet(f"{sf001}/application_train.parquet").count()
    n_test = spark.read.parquet(f"{sf001}/application_test.parquet").count()
    assert len(rows) == n_train + n_test
    assert all(r[c] is not None for r in rows for c in slots)


def test_ensemble_is_the_mean_of_its_members(spark, sf001):
    scored = modeling.averaging_ensemble(spark, sf001)
    # The loan history is summarised once, not by every member.
    assert not any("previous_application" in name for name in scored.inputFiles())
    rows = scored.collect()
    n_test = spark.read.parquet(f"{sf001}/application_test.parquet").count()
    assert len(rows) == n_test
    members = [c for c in rows[0].asDict() if c.startswith("pd_")]
    assert len(members) == len(modeling.ENSEMBLE_MEMBERS)
    for r in rows:
        assert r.pd == pytest.approx(sum(r[c] for c in members) / len(members))
        assert 0.0 <= r.pd <= 1.0


def test_pruning_drops_low_importance_columns(spark, sf001):
    rows = modeling.feature_pruning(spark, sf001, threshold=0.02).collect()
    assert any(not r.kept for r in rows) and any(r.kept for r in rows)
    assert all(r.kept == (r.importance >= 0.02) for r in rows)
    assert 0.0 <= rows[0].val_auc_pruned <= 1.0


def test_search_ranks_by_mean_auc(spark, sf001):
    rows = modeling.hyperparameter_search(spark, sf001, n_candidates=2, k=2, rounds=5).collect()
    assert sorted(r.rank for r in rows) == [1, 2]
    best = min(rows, key=lambda r: r.rank)
    assert all(best.mean_auc >= r.mean_auc for r in rows)
    assert all(r.min_auc <= r.mean_auc for r in rows)
