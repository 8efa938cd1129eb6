"""Invariants of the default model and the jobs built on it (sf0.01; AUC law at sf0.1)."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskframe.models import boosting
from riskframe.operators.metrics import auc_value, roc_auc
from riskframe.plans import modeling, rescoring


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return modeling.train_model(spark, sf001)


def test_split_sizes(spark, sf001, trained):
    n = trained.n_train + trained.n_val
    assert trained.n_val == -(-n * 2 // 10)
    r = modeling.train_default_model(spark, sf001).first()
    assert (r.n_train, r.n_val, r.val_auc) == (trained.n_train, trained.n_val, trained.val_auc)


def test_validation_predictions_give_the_auc(spark, sf001, trained):
    pred = modeling.predict_validation(spark, sf001)
    rows = pred.collect()
    assert len(rows) == trained.n_val
    assert all(0.0 <= r.pd <= 1.0 for r in rows)
    assert auc_value(pred, "TARGET", "pd") == pytest.approx(trained.val_auc, abs=1e-12)


def test_curve_ends_at_model_auc(spark, sf001, trained):
    val = modeling.model_input(spark, sf001).where(F.col("is_val"))
    long = boosting.staged_margins(trained.model, val, ["SK_ID_CURR", "TARGET"])
    last = roc_auc(long.where(F.col("round") == 100), "TARGET", "margin").first().auc
    assert last == pytest.approx(trained.val_auc, abs=1e-6)
    curve = modeling.validation_curve(spark, sf001).collect()
    assert [r["round"] for r in curve] == list(range(1, 101))
    assert curve[-1].val_auc == trained.val_auc


def test_importances(spark, sf001):
    rows = modeling.feature_importance(spark, sf001).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert all(r.importance >= 0 for r in rows)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    names = {r.feature for r in rows}
    assert {"n_prev_refusals", "avg_annuity_prev", "ORGANIZATION_TYPE"} <= names
    assert "SK_ID_CURR" not in names and "TARGET" not in names


def test_scores_one_per_test_row(spark, sf001):
    scored = modeling.score_applicants(spark, sf001).collect()
    ids = [r.SK_ID_CURR for r in scored]
    test_ids = [r.SK_ID_CURR for r in spark.read.parquet(f"{sf001}/application_test.parquet").collect()]
    assert sorted(ids) == sorted(test_ids)
    assert all(r.TARGET is not None and 0.0 <= r.TARGET <= 1.0 for r in scored)
    ranked = {r.SK_ID_CURR: r for r in modeling.rank_scored_applicants(spark, sf001).collect()}
    top = max(ranked.values(), key=lambda r: r.pd)
    assert top.risk_rank == 1


def test_save_load_and_unseen_categories(spark, sf001, trained, tmp_path):
    path = str(tmp_path / "model")
    trained.model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    test = modeling.applicant_features(spark, sf001, "application_test")
    a = {r.SK_ID_CURR: r.pd for r in boosting.predict(trained.model, test, ["SK_ID_CURR"]).collect()}
    b = {r.SK_ID_CURR: r.pd for r in boosting.predict(loaded, test, ["SK_ID_CURR"]).collect()}
    assert a == b
    # A made-up row: unseen and missing categories and missing numbers still score.
    odd = test.limit(1).withColumn("ORGANIZATION_TYPE", F.lit("NEVER SEEN")).withColumn(
        "OCCUPATION_TYPE", F.lit(None).cast("string")).withColumn("EXT_SOURCE_2", F.lit(None).cast("double"))
    r = boosting.predict(loaded, odd, ["SK_ID_CURR"]).first()
    assert 0.0 <= r.pd <= 1.0


def test_score_is_independent_of_other_rows(spark, sf001, trained):
    test = modeling.applicant_features(spark, sf001, "application_test")
    full = {r.SK_ID_CURR: r.pd for r in boosting.predict(trained.model, test, ["SK_ID_CURR"]).collect()}
    few = test.orderBy("SK_ID_CURR").limit(5)
    for r in boosting.predict(trained.model, few, ["SK_ID_CURR"]).collect():
        assert full[r.SK_ID_CURR] == r.pd


def test_default_model_auc_law_at_scale(spark, data_root):
    r = modeling.train_default_model(spark, f"{data_root}/sf0.1").first()
    assert r.val_auc >= 0.70


def test_cross_validation_folds(spark, sf001, trained):
    rows = modeling.cross_validation(spark, sf001).collect()
    assert [r.fold for r in rows] == [1, 2, 3, 4, 5]
    sizes = [r.n_val for r in rows]
    assert sum(sizes) == trained.n_train + trained.n_val
    assert max(sizes) - min(sizes) <= 2
    assert all(0.0 <= r.val_auc <= 1.0 for r in rows)


def test_the_same_seed_gives_the_same_auc(spark, sf001):
    params = modeling.DEFAULT.with_(rounds=8)
    first = modeling.train_model(spark, sf001, params).val_auc
    for key in [k for k in modeling._MODELS if params in k]:
        del modeling._MODELS[key]
    again = modeling.train_model(spark, sf001, params)
    assert again.val_auc == first


def test_explanations_add_up_to_every_score(spark, sf001, trained):
    scores = {r.SK_ID_CURR: r.TARGET for r in modeling.score_applicants(spark, sf001).collect()}
    found = modeling.explain_scores(spark, sf001).groupBy("SK_ID_CURR").agg(
        F.sum("contribution").alias("sum"), F.count("*").alias("n"), F.min("base").alias("base"), F.max("base").alias("most")).collect()
    assert {r.SK_ID_CURR for r in found} == set(scores)
    for r in found:
        assert r.n == len(trained.spec.sources()) and r.base == r.most
        pd = scores[r.SK_ID_CURR]
        assert r["sum"] + r.base == pytest.approx(math.log(pd / (1 - pd)), abs=1e-9)


def test_updated_scores_equal_a_full_rescore(spark, sf001, trained, tmp_path):
    store = str(tmp_path / "scores")
    changes = rescoring.rescore_changed_applicants(spark, sf001, store).collect()
    scores = {r.SK_ID_CURR: r.TARGET for r in modeling.score_applicants(spark, sf001).collect()}
    assert 0 < len(changes) < len(scores)
    for r in changes:
        assert r.pd_after == scores[r.SK_ID_CURR]
        assert (r.n_prev_refusals_before, r.avg_annuity_prev_before) != (r.n_prev_refusals_after, r.avg_annuity_prev_after)
    stored = {r.SK_ID_CURR: r.pd for r in rescoring.current_scores(spark, store).collect()}
    assert stored == scores
    rescoring.update_scores(spark, sf001, store, 2)
    assert {r.SK_ID_CURR: r.pd for r in rescoring.current_scores(spark, store).collect()} == stored
    assert rescoring.update_scores(spark, sf001, store, 3).count() == 0


def test_feature_sets_share_rows_and_the_default_model(spark, sf001):
    params = modeling.DEFAULT.with_(rounds=3, depth=3)
    rows = modeling.compare_feature_sets(spark, sf001, params).collect()
    assert [r.feature_set for r in rows] == ["application", "history", "bureau", "instalments"]
    added = [b.n_inputs - a.n_inputs for a, b in zip(rows, rows[1:])]
    assert added == [2, 6, 4] and len({r.n_val for r in rows}) == 1
    assert rows[1].val_auc == modeling.train_model(spark, sf001, params).val_auc
