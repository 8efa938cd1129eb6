"""Held-out accuracy of the model variants at scale 0.1 (validation AUC >= 0.70)."""

from __future__ import annotations

from riskframe.plans import modeling


def test_weighted_model_auc(spark, data_root):
    assert modeling.weighted_default_model(spark, f"{data_root}/sf0.1").first().val_auc >= 0.70


def test_categorical_split_model_auc(spark, data_root):
    assert modeling.categorical_split_model(spark, f"{data_root}/sf0.1").first().val_auc >= 0.70


def test_early_stopping_model(spark, data_root, tmp_path):
    r = modeling.early_stopping_model(spark, f"{data_root}/sf0.1", root=str(tmp_path)).first()
    assert r.val_auc >= 0.70
    assert r.n_rounds_run == min(r.best_round + 50, 1000)
    assert (tmp_path / "models" / "early_stopped_model").exists()


def test_cross_validation_fold_aucs(spark, data_root):
    rows = modeling.cross_validation(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) == 5 and all(r.val_auc >= 0.65 for r in rows)


def test_external_score_among_top_importances(spark, data_root):
    rows = modeling.feature_importance(spark, f"{data_root}/sf0.1").collect()
    top5 = {r.feature for r in rows if r.rank <= 5}
    assert any(f.startswith("EXT_SOURCE") for f in top5)
