"""Keeping stored scores current as loan history lands.

Scores are stored as one Parquet partition per update that holds only the
applicants scored in it, with the features used. An applicant's current score is
that of its latest update. Repeating an update replaces its partition, so a
stopped or repeated run leaves the same scores as one undisturbed run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models import boosting
from riskframe.operators import features
from riskframe.plans.client_features import _clean_features
from riskframe.plans.modeling import train_model
from riskframe.session import run_folder, written
from riskframe.sources.tables import Tables

KEY = "SK_ID_CURR"
FEATURES = ("n_prev_refusals", "avg_annuity_prev")
_STORED = "SK_ID_CURR bigint, n_prev_refusals bigint, avg_annuity_prev double, pd double, score_update int"


def current_scores(spark: SparkSession, store: str, upto: int | None = None) -> DataFrame:
    """The latest features and score of every applicant, of all updates or those up to ``upto``."""
    stored = spark.read.schema(_STORED).parquet(store)
    if upto is not None:
        stored = stored.where(F.col("score_update") <= upto)
    latest = stored.groupBy(KEY).agg(F.max_by(F.struct(*FEATURES, "pd"), "score_update").alias("latest"))
    return latest.select(KEY, "latest.*")


def _same_mean(a: Column, b: Column) -> Column:
    """Equal but for the order in which the values were added up; NULL equals NULL."""
    return F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), a.isNull() & b.isNull())


def update_scores(spark: SparkSession, data_dir: str, store: str, update: int, landed_before: dt.datetime | None = None) -> DataFrame:
    """Score the applicants whose features changed since the update before, and store only these.

    Updates count from 1; the first scores everyone. ``landed_before`` leaves out
    history that had not landed by then. The cleaning cap moves with the history, so
    features are computed anew for all applicants, which takes one aggregation, and
    then compared. Returns the stored rows of this update.
    """
    t = Tables(spark, data_dir)
    history = t.prev if landed_before is None else t.prev.where(F.col("LOAD_TS") < F.lit(landed_before).cast("timestamp_ntz"))
    wanted = features.attach(t.test.select(KEY), _clean_features(t, history), {"n_prev_refusals": 0})
    if update > 1:
        before = current_scores(spark, store, update - 1).select(KEY, *[F.col(c).alias(f"old_{c}") for c in FEATURES], F.lit(True).alias("known"))
        same = F.col("known") & (F.col("n_prev_refusals") == F.col("old_n_prev_refusals")) & _same_mean(F.col("avg_annuity_prev"), F.col("old_avg_annuity_prev"))
        wanted = wanted.join(before, KEY, "left").where(~F.coalesce(same, F.lit(False))).select(KEY, *FEATURES)
    changed = written(wanted, "changed-applicants")
    scored = boosting.predict(train_model(spark, data_dir).model, t.test.join(changed, KEY), [KEY, *FEATURES])
    path = f"{store}/score_update={update}"
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rescore_changed_applicants(spark: SparkSession, data_dir: str, store: str | None = None,
                               first_until: dt.datetime = dt.datetime(2026, 5, 1)) -> DataFrame:
    """Score everyone on the history landed before ``first_until``, then update the scores with all of it.

    One row per applicant whose features changed: both features and the score
    before and after.
    """
    store = store or run_folder(spark, "scores-by-update")
    update_scores(spark, data_dir, store, 1, first_until)
    after = update_scores(spark, data_dir, store, 2)
    before = current_scores(spark, store, 1)
    names = [*FEATURES, "pd"]
    return before.select(KEY, *[F.col(c).alias(f"{c}_before") for c in names]).join(after.select(KEY, *[F.col(c).alias(f"{c}_after") for c in names]), KEY).select(
        KEY, *[f"{c}_{when}" for c in names for when in ("before", "after")])
