"""The whole scoring run: stopped, resumed, repeated and refused; and retraining with later labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskframe.models import boosting
from riskframe.plans import modeling, retraining, workflow
from riskframe.plans.applicants import InvalidApplications
from riskframe.sources import csv
from riskframe.sources.files import listed

SMALL = modeling.DEFAULT.with_(rounds=3, depth=3)


def stopped(*args, **kwargs):
    raise RuntimeError("stopped")


def test_old_scores_stay_until_new_ones_are_complete(spark, tables, tmp_path, monkeypatch):
    def applicants(n):
        # Made-up applicants with just enough columns to learn from.
        return {"application_train": [{"SK_ID_CURR": i, "TARGET": int(i % 3 == 0), "AMT_CREDIT": float(i % 3), "CODE_GENDER": "F"} for i in range(60)],
                "application_test": [{"SK_ID_CURR": 100 + i, "AMT_CREDIT": float(i), "CODE_GENDER": "M"} for i in range(n)]}

    root, before, after = str(tmp_path / "root"), tables(**applicants(2)), tables(**applicants(3))
    workflow.run_scoring_workflow(spark, before, root, SMALL)
    with monkeypatch.context() as m:
        m.setattr(csv, "write_csv", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            workflow.run_scoring_workflow(spark, after, root, SMALL)
    assert workflow.latest_scores(spark, root).count() == 2
    workflow.run_scoring_workflow(spark, after, root, SMALL)
    assert workflow.latest_scores(spark, root).count() == 3


def test_no_model_is_trained_on_invalid_applications(spark, tables, tmp_path):
    data = tables(application_train=[{"SK_ID_CURR": 1, "TARGET": 0}, {"SK_ID_CURR": 2, "TARGET": 1}], application_test=[{"SK_ID_CURR": 2}])
    for _ in range(2):
        with pytest.raises(InvalidApplications):
            workflow.run_scoring_workflow(spark, data, str(tmp_path), SMALL)
    assert not listed(spark, f"{tmp_path}/*/model")


def test_retraining_keeps_the_model_that_ranks_later_applicants_better(spark, sf001, tmp_path):
    rows = {r.model: r for r in retraining.retrain_with_outcomes(spark, sf001, str(tmp_path), params=SMALL).collect()}
    landed = spark.read.parquet(f"{sf001}/loan_outcomes.parquet")
    later = landed.where(F.col("LOAD_TS") >= "2026-05-01")
    assert rows["current"].n_train == modeling.train_model(spark, sf001, SMALL).n_train
    assert rows["retrained"].n_train == rows["current"].n_train + landed.count() - later.count()
    assert {r.n_judged for r in rows.values()} == {later.count()}
    assert rows["retrained"].is_kept == (rows["retrained"].auc > rows["current"].auc) != rows["current"].is_kept

    model = PipelineModel.load(f"{tmp_path}/models/default_model")
    test = modeling.applicant_features(spark, sf001, "application_test").join(later.select("SK_ID_CURR", "TARGET"), "SK_ID_CURR")
    scored = boosting.predict(model, test, ["TARGET"]).collect()
    pairs = [(a.pd > b.pd) + (a.pd == b.pd) / 2 for a in scored if a.TARGET for b in scored if not b.TARGET]
    assert next(r.auc for r in rows.values() if r.is_kept) == pytest.approx(sum(pairs) / len(pairs))


def test_without_later_labels_the_present_model_stays(spark, sf001, tmp_path):
    rows = {r.model: r for r in retraining.retrain_with_outcomes(spark, sf001, str(tmp_path), dt.datetime(2027, 1, 1), SMALL).collect()}
    assert [(rows[m].n_judged, rows[m].auc, rows[m].is_kept) for m in ("current", "retrained")] == [(0, None, True), (0, None, False)]
