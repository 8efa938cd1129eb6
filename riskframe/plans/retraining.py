"""Retraining the default model once labels of scored applicants have arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models import boosting
from riskframe.models.boosting import BoostingParams
from riskframe.operators.metrics import auc_value
from riskframe.plans.applicants import require_scoring_columns
from riskframe.plans.modeling import DEFAULT, KEY, LABEL, applicant_features, fit_and_validate, model_input, train_model
from riskframe.session import run_folder, written
from riskframe.sources.tables import Tables, table_path


def retrain_with_outcomes(spark: SparkSession, data_dir: str, root: str | None = None, judged_from: dt.datetime = dt.datetime(2026, 5, 1),
                          params: BoostingParams = DEFAULT) -> DataFrame:
    """Retrain with the labels landed before ``judged_from`` and keep the model that ranks later ones better.

    Both models are judged on the applicants whose label landed at ``judged_from`` or
    later, which neither has seen. The present model stays unless the retrained
    one has the higher ROC AUC, so also when the later labels are all alike. The kept
    one is saved to ``<root>/models/default_model``, category vocabularies included.
    """
    require_scoring_columns(*[spark.read.parquet(table_path(data_dir, name)).schema for name in ("application_train", "application_test")])
    current = train_model(spark, data_dir, params)
    learnt = model_input(spark, data_dir).where(~F.col("is_val"))
    is_late = F.col("LOAD_TS") >= F.lit(judged_from).cast("timestamp_ntz")
    outcomes = Tables(spark, data_dir).outcomes.select(KEY, LABEL, is_late.alias("is_val"))
    labelled = applicant_features(spark, data_dir, "application_test").drop(LABEL, "is_val").join(outcomes, KEY)
    rows = written(learnt.unionByName(labelled.select(*learnt.columns)), "retraining")

    retrained = fit_and_validate(rows, params)
    current_auc = auc_value(boosting.predict(current.model, rows.where("is_val"), [KEY, LABEL]), LABEL, "pd")
    better = None not in (current_auc, retrained.val_auc) and retrained.val_auc > current_auc
    kept = retrained if better else current
    kept.model.write().overwrite().save(f"{root or run_folder(spark, 'models')}/models/default_model")
    return spark.createDataFrame(
        [("current", current.n_train, retrained.n_val, current_auc, not better), ("retrained", retrained.n_train, retrained.n_val, retrained.val_auc, better)],
        "model string, n_train bigint, n_judged bigint, auc double, is_kept boolean")
