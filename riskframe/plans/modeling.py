"""Model jobs: split, train, validate, score, rank and tune the default model.

Inputs: every ``application_train`` column except the id and the label, plus
the two cleaned-history features. The labelled table with its split flag is
written once per data folder under the session's checkpoint folder and read
back, so training, evaluation and scoring start from a short lineage; the
fitted default model is kept for the session, so the jobs that reuse it
(validation curve, importances, scoring, ranking) do not refit it.
"""

from __future__ import annotations

import os
import random
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models import boosting, explanations
from riskframe.models.boosting import BoostingParams, FeatureSpec
from riskframe.operators import features
from riskframe.operators.metrics import auc_value, roc_auc
from riskframe.operators.ordering import rank_desc
from riskframe.operators.sampling import stratified_folds, stratified_split
from riskframe.plans.applicants import require_scoring_columns, with_class_weight
from riskframe.plans.client_features import _clean_features
from riskframe.session import run_folder, written
from riskframe.sources import csv, layers
from riskframe.sources.files import table_state
from riskframe.sources.tables import Tables, table_path

KEY, LABEL = "SK_ID_CURR", "TARGET"
NOT_INPUTS = (KEY, LABEL, "is_val", "fold", "weight")
DEFAULT = BoostingParams()

_INPUTS: dict = {}
_MODELS: dict = {}


@dataclass
class Trained:
    model: PipelineModel
    spec: FeatureSpec
    n_train: int
    n_val: int
    val_auc: float | None


def _session_key(spark: SparkSession, data_dir: str) -> tuple:
    """Identifies what a model is fitted on; changed input files lead to a new fit."""
    inputs = tuple(table_state(spark, table_path(data_dir, t)) for t in ("application_train", "previous_application"))
    return (spark.sparkContext.applicationId, os.path.abspath(data_dir) if "://" not in data_dir else data_dir, inputs)


def applicant_features(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """All columns of an application table plus n_prev_refusals and avg_annuity_prev."""
    t = Tables(spark, data_dir)
    apps = t.train if table == "application_train" else t.test
    return features.attach(apps, _clean_features(t), {"n_prev_refusals": 0})


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training applicants with features and the stratified ``is_val`` flag.

    Written once per data folder and session under the checkpoint folder.
    """
    key = _session_key(spark, data_dir)
    if key not in _INPUTS:
        t = Tables(spark, data_dir)
        split = stratified_split(t.train, LABEL, KEY, fraction=0.2, seed=42)
        feats = features.attach(split, _clean_features(t), {"n_prev_refusals": 0})
        path = layers.write_layer(feats, run_folder(spark, "model-input"), "features", "model_input")
        _INPUTS[key] = path
    return spark.read.parquet(_INPUTS[key])


def train_model(spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT,
                weighted: bool = False, exclude: tuple = (), at_once: int = 1) -> Trained:
    """Fit on the training part, evaluate ROC AUC on the validation part (cached per session)."""
    key = _session_key(spark, data_dir) + (params, weighted, tuple(exclude))
    if key in _MODELS:
        return _MODELS[key]
    trained = fit_and_validate(model_input(spark, data_dir), params, weighted, tuple(exclude), at_once)
    _MODELS[key] = trained
    return trained


def fit_and_validate(data: DataFrame, params: BoostingParams = DEFAULT, weighted: bool = False, exclude: tuple = (),
                     at_once: int = 1) -> Trained:
    """Fit on the rows of ``data`` without ``is_val`` and evaluate on those with it."""
    train = data.where(~F.col("is_val"))
    val = data.where(F.col("is_val"))
    spec = boosting.infer_spec(train, NOT_INPUTS + exclude)
    weight = None
    if weighted:
        train = with_class_weight(train, LABEL)
        weight = "weight"
    model = boosting.fit(train, spec, params, LABEL, weight, at_once)
    pred = boosting.predict(model, val, [KEY, LABEL])
    auc = auc_value(pred, LABEL, "pd")
    sizes = {r["is_val"]: r["n"] for r in data.groupBy("is_val").agg(F.count(F.lit(1)).alias("n")).collect()}
    return Trained(model, spec, sizes.get(False, 0), sizes.get(True, 0), auc)


def summary(spark: SparkSession, tr: Trained) -> DataFrame:
    """One row: the sizes of both parts and the validation AUC."""
    return spark.createDataFrame([(tr.n_train, tr.n_val, tr.val_auc)], "n_train bigint, n_val bigint, val_auc double")


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applicants split 80/20 (seed 42) keeping the default ratio."""
    train = Tables(spark, data_dir).train.select(KEY, LABEL)
    return stratified_split(train, LABEL, KEY, 0.2, 42).select(KEY, LABEL, "is_val")


def train_default_model(spark: SparkSession, data_dir: str, root: str | None = None,
                        params: BoostingParams = DEFAULT) -> DataFrame:
    """Boosted trees (100 rounds, rate 0.1, depth 6, seed 42): sizes and validation AUC.

    Saves the fitted pipeline, category vocabularies included, to
    ``<root>/models/default_model``.
    """
    tr = train_model(spark, data_dir, params)
    root = root or run_folder(spark, "models")
    tr.model.write().overwrite().save(f"{root}/models/default_model")
    return summary(spark, tr)


def weighted_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default model with defaults weighted N0 / N1 (counted on the training part)."""
    return summary(spark, train_model(spark, data_dir, DEFAULT, weighted=True))


def categorical_split_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default model with categories as unordered sets (NULL and unseen one more category)."""
    return summary(spark, train_model(spark, data_dir, DEFAULT.with_(nominal=True)))


def predict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of default of each validation applicant from the default model."""
    tr = train_model(spark, data_dir)
    val = model_input(spark, data_dir).where(F.col("is_val"))
    return boosting.predict(tr.model, val, [KEY, LABEL])


def validation_curve(spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT) -> DataFrame:
    """Validation ROC AUC of the first r trees, r = 1..rounds."""
    tr = train_model(spark, data_dir, params)
    return _curve(spark, tr, model_input(spark, data_dir).where(F.col("is_val")))


def _curve(spark: SparkSession, tr: Trained, val: DataFrame) -> DataFrame:
    # As in the model itself, a margin m becomes the probability 1 / (1 + exp(-2m)), so ties are the same.
    long = boosting.staged_margins(tr.model, val, [KEY, LABEL]).withColumn("pd", 1 / (1 + F.exp(-2 * F.col("margin"))))
    return roc_auc(long, LABEL, "pd", by=["round"]).select("round", F.col("auc").alias("val_auc")).orderBy("round")


def first_stall(curve: Sequence[float | None], patience: int) -> tuple[int, bool]:
    """(best round, whether training stops there): the first round not improved on for ``patience`` rounds.

    ``curve`` holds the validation AUC of rounds 1, 2, ...; a missing value never improves.
    """
    best, best_round = float("-inf"), 1
    for number, auc in enumerate(curve, 1):
        if auc is not None and auc > best:
            best, best_round = auc, number
        elif number - best_round >= patience:
            return best_round, True
    return best_round, False


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input columns of the default model ranked by importance (slots summed per column)."""
    tr = train_model(spark, data_dir)
    imp = boosting.slot_importances(tr.model, tr.spec)
    ordered = sorted(imp.items(), key=lambda kv: (-kv[1], kv[0]))
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(ordered)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric model inputs of every applicant: category codes and missingness slots.

    Coded with the default model's fitted stages (vocabularies from the
    training part); one double column per slot.
    """
    tr = train_model(spark, data_dir)
    slots = [s for s, _ in tr.spec.slots()]
    parts = []
    for table, is_train in (("application_train", True), ("application_test", False)):
        df = applicant_features(spark, data_dir, table)
        if LABEL not in df.columns:
            df = df.withColumn(LABEL, F.lit(None).cast("int"))
        prep = boosting.prepared(tr.model, df)
        parts.append(prep.select(KEY, F.lit(is_train).alias("is_train"), LABEL, *slots))
    return parts[0].unionByName(parts[1])


def score_applicants(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Probability of default of every unlabelled applicant, written as headed CSV.

    Fails when the test table lacks a training input column. The CSV folder
    ``<root>/scores/application_test`` holds part files, each headed
    ``SK_ID_CURR,TARGET``; the result is read back from it.
    """
    require_scoring_columns(spark.read.parquet(table_path(data_dir, "application_train")).schema,
                            spark.read.parquet(table_path(data_dir, "application_test")).schema)
    tr = train_model(spark, data_dir)
    test = applicant_features(spark, data_dir, "application_test")
    scored = boosting.predict(tr.model, test, [KEY], out=LABEL)
    root = root or run_folder(spark, "scores")
    path = csv.write_csv(scored, f"{root}/scores/application_test")
    return csv.read_csv(spark, path, SCORE_SCHEMA)


SCORE_SCHEMA = "SK_ID_CURR bigint, TARGET double"


def rank_scored_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled applicants ranked by model PD, riskiest first (ties share a rank)."""
    scored = score_applicants(spark, data_dir).select(KEY, F.col(LABEL).alias("pd"))
    return rank_desc(scored, "pd", out="risk_rank")


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every input added to or took away from each unlabelled applicant's log-odds of default."""
    tr = train_model(spark, data_dir)
    train = model_input(spark, data_dir).where(~F.col("is_val"))
    return explanations.explain(tr.model, tr.spec, train, applicant_features(spark, data_dir, "application_test"), KEY)


def early_stopping_model(spark: SparkSession, data_dir: str, root: str | None = None, rate: float = 0.05,
                         max_rounds: int = 1000, patience: int = 50, first_budget: int = 100) -> DataFrame:
    """Boosted trees at a slower rate, stopped once validation AUC stalls for ``patience`` rounds.

    MLlib cannot resume training, so the round budget doubles until the curve,
    walked in order, stalls for ``patience`` rounds (or the cap is reached). The
    first ``best_round`` trees of the last model are then saved.
    """
    budget = min(first_budget, max_rounds)
    val = model_input(spark, data_dir).where(F.col("is_val"))
    while True:
        tr = train_model(spark, data_dir, DEFAULT.with_(rounds=budget, rate=rate))
        best_round, stalled = first_stall([r["val_auc"] for r in _curve(spark, tr, val).collect()], patience)
        if stalled or budget >= max_rounds:
            break
        budget = min(budget * 2, max_rounds)
    n_run = min(best_round + patience, max_rounds)
    final = boosting.first_trees(tr.model, best_round)
    val_auc = auc_value(boosting.predict(final, val, [KEY, LABEL]), LABEL, "pd")
    root = root or run_folder(spark, "models")
    final.write().overwrite().save(f"{root}/models/early_stopped_model")
    return spark.createDataFrame([(best_round, n_run, val_auc)],
                                 "best_round int, n_rounds_run int, val_auc double")


def cross_validation(spark: SparkSession, data_dir: str, k: int = 5, params: BoostingParams = DEFAULT) -> DataFrame:
    """Stratified k-fold validation AUC; the whole pipeline is refitted per fold."""
    return _cv(spark, data_dir, k, params).select("fold", "n_val", "val_auc")


def fold_input(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    """Labelled training applicants with features and a stratified ``fold`` in 1..k.

    Written once per data folder, k and session under the checkpoint folder.
    """
    key = _session_key(spark, data_dir) + ("folds", k)
    if key not in _INPUTS:
        feats = applicant_features(spark, data_dir, "application_train")
        folded = stratified_folds(feats, LABEL, KEY, k=k, seed=42)
        _INPUTS[key] = layers.write_layer(folded, run_folder(spark, "cv-input"), "features", "folds")
    return spark.read.parquet(_INPUTS[key])


def _cv(spark: SparkSession, data_dir: str, k: int, params: BoostingParams, parallelism: int = 5, searches: int = 1) -> DataFrame:
    data = fold_input(spark, data_dir, k)

    def one_fold(f: int):
        train = data.where(F.col("fold") != f)
        val = data.where(F.col("fold") == f)
        spec = boosting.infer_spec(train, NOT_INPUTS)
        model = boosting.fit(train, spec, params, LABEL, at_once=searches * min(k, parallelism))
        pred = boosting.predict(model, val, [KEY, LABEL])
        res = roc_auc(pred, LABEL, "pd").collect()
        return (f, res[0]["n"] if res else 0, res[0]["auc"] if res else None)

    rows = in_parallel(one_fold, range(1, k + 1), parallelism)
    return spark.createDataFrame(rows, "fold int, n_val bigint, val_auc double")


def in_parallel(fn, items, parallelism: int) -> list:
    """``[fn(x) for x in items]`` with up to ``parallelism`` fits submitted as
    concurrent Spark jobs (each fit is a chain of small jobs, so independent
    fits share the cluster instead of queueing)."""
    items = list(items)
    if parallelism <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(fn, items))


def hyperparameter_search(spark: SparkSession, data_dir: str, n_candidates: int = 4, k: int = 5,
                          rounds: int = DEFAULT.rounds, seed: int = 7) -> DataFrame:
    """Random search over tree depth, row subsampling and column subsampling by k-fold AUC.

    Candidates have as many rounds as the default model and as many folds as its
    cross-validation, so their AUCs can be compared with its own.
    One row per candidate: its settings, mean and minimum fold AUC, and its
    rank (1 = best mean AUC).
    """
    rng = random.Random(seed)
    candidates = [
        DEFAULT.with_(
            rounds=rounds,
            depth=rng.choice([3, 4, 5, 6, 7, 8]),
            subsample=round(rng.uniform(0.5, 1.0), 2),
            feature_subset=rng.choice(["all", "sqrt", "0.5", "0.8"]),
        )
        for _ in range(n_candidates)
    ]
    fold_input(spark, data_dir, k)

    def evaluate(item):
        i, p = item
        folds = _cv(spark, data_dir, k, p, searches=n_candidates).collect()
        aucs = [r["val_auc"] for r in folds if r["val_auc"] is not None]
        mean = sum(aucs) / len(aucs) if aucs else None
        return (i + 1, p.depth, p.subsample, p.feature_subset, p.rounds, mean, min(aucs) if aucs else None)

    rows = in_parallel(evaluate, list(enumerate(candidates)), n_candidates)
    ranked = sorted(rows, key=lambda r: (-(r[5] if r[5] is not None else -1.0), r[0]))
    out = [r + (pos + 1,) for pos, r in enumerate(ranked)]
    return spark.createDataFrame(out, "candidate int, max_depth int, subsampling_rate double, "
                                      "feature_subset string, rounds int, mean_auc double, min_auc double, rank int")


ENSEMBLE_MEMBERS = (
    BoostingParams(),
    BoostingParams(depth=4, seed=7, subsample=0.8),
    BoostingParams(depth=8, rate=0.05, seed=11, subsample=0.8, feature_subset="0.8"),
)


def averaging_ensemble(spark: SparkSession, data_dir: str, members=ENSEMBLE_MEMBERS) -> DataFrame:
    """Test applicants scored with the mean probability of several differently trained models.

    Columns: SK_ID_CURR, pd (the mean) and one probability per member.
    """
    # Written once, or every member would summarise the loan history again.
    test = written(applicant_features(spark, data_dir, "application_test"), "ensemble-applicants")
    model_input(spark, data_dir)
    fitted = in_parallel(lambda p: train_model(spark, data_dir, p, at_once=len(members)), members, len(members))
    scored = None
    names = []
    for i, tr in enumerate(fitted):
        name = f"pd_{i + 1}"
        names.append(name)
        s = boosting.predict(tr.model, test, [KEY], out=name)
        scored = s if scored is None else scored.join(s, KEY)
    mean = sum((F.col(n) for n in names), F.lit(0.0)) / F.lit(float(len(names)))
    return scored.select(KEY, mean.alias("pd"), *names)


def feature_pruning(spark: SparkSession, data_dir: str, threshold: float = 0.001) -> DataFrame:
    """Drop input columns whose importance is below ``threshold`` and refit the default model.

    One row per input column of the full model: its importance, whether it
    was kept, and both models' validation AUC.
    """
    full = train_model(spark, data_dir)
    imp = boosting.slot_importances(full.model, full.spec)
    dropped = tuple(sorted(c for c, v in imp.items() if v < threshold))
    pruned = train_model(spark, data_dir, DEFAULT, exclude=dropped) if dropped else full
    rows = [(c, v, c not in dropped, full.val_auc, pruned.val_auc) for c, v in sorted(imp.items())]
    return spark.createDataFrame(rows, "feature string, importance double, kept boolean, "
                                       "val_auc_full double, val_auc_pruned double")


# Columns that each feature set adds to the columns of the application itself.
FEATURE_SETS = {
    "application": (),
    "history": ("n_prev_refusals", "avg_annuity_prev"),
    "bureau": ("n_credits", "n_active", "total_credit", "total_debt", "n_overdue_90", "max_days_overdue"),
    "instalments": ("n_instalments", "late_share", "mean_days_late", "total_shortfall"),
}


def compare_feature_sets(spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT) -> DataFrame:
    """Validation AUC of the default model as loan history, external credits and repayments are added in turn.

    All sets share the rows, the split and the seed of the default model.
    """
    t = Tables(spark, data_dir)
    data = model_input(spark, data_dir)
    wide = features.attach(data, features.bureau_summary(t.bureau), {"n_credits": 0, "n_active": 0})
    wide = features.attach(wide, features.overdue_summary(t.bureau), {"n_overdue_90": 0})
    wide = written(features.attach(wide, features.lateness_summary(t.instalments), {"n_instalments": 0}), "feature-sets")
    names = list(FEATURE_SETS)

    def fitted(name: str) -> Trained:
        later = tuple(c for n in names[names.index(name) + 1 :] for c in FEATURE_SETS[n])
        if name == "history":
            return train_model(spark, data_dir, params, at_once=len(names))
        return fit_and_validate(wide, params, exclude=later, at_once=len(names))

    found = in_parallel(fitted, names, len(names))
    rows = [(name, len(tr.spec.sources()), tr.n_val, tr.val_auc) for name, tr in zip(names, found, strict=True)]
    return spark.createDataFrame(rows, "feature_set string, n_inputs bigint, n_val bigint, val_auc double")
