"""From the raw tables to the file of default probabilities in one run.

Every run writes to ``<root>/<version>``, where the version stands for the state of
the raw tables. Each stage reads what earlier ones wrote. Spark puts a ``_SUCCESS``
file beside every complete output, so a run that was stopped and starts again keeps
what is complete and writes the rest anew; a run on unchanged tables writes nothing.
Changed tables get a new version, and :func:`latest_scores` stays with the scores of
the one before until the new ones are complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models import boosting
from riskframe.models.boosting import BoostingParams
from riskframe.operators import features
from riskframe.operators.sampling import stratified_split
from riskframe.plans.applicants import InvalidApplications, application_violations, require_scoring_columns
from riskframe.plans.history import cleaned_history
from riskframe.plans.modeling import DEFAULT, KEY, LABEL, SCORE_SCHEMA, fit_and_validate, summary
from riskframe.session import run_folder, written
from riskframe.sources import csv, layers
from riskframe.sources.files import exists, listed, table_state
from riskframe.sources.schemas import RAW_TABLES
from riskframe.sources.tables import read_table, table_path


def tables_version(spark: SparkSession, data_dir: str) -> str:
    """A name for the present state of the raw tables; it changes when one of their files does."""
    state = [table_state(spark, table_path(data_dir, name)) for name in RAW_TABLES]
    return hashlib.sha256(repr(state).encode()).hexdigest()[:16]


def latest_scores(spark: SparkSession, root: str) -> DataFrame | None:
    """The scores completed last under ``root``, or None before the first."""
    complete = listed(spark, f"{root}/*/scores/application_test/_SUCCESS")
    if not complete:
        return None
    newest = max(complete, key=lambda file: file[2])[0]
    return csv.read_csv(spark, newest.removesuffix("/_SUCCESS"), SCORE_SCHEMA)


def run_scoring_workflow(spark: SparkSession, data_dir: str, root: str | None = None, params: BoostingParams = DEFAULT) -> DataFrame:
    """Land, check and clean the tables, attach features, train the default model and score all unlabelled applicants.

    Stops before training with :class:`InvalidApplications` if application rows
    break the key or label rules. Returns one row per output: layer, name and
    rows (for the model, those it was trained on). Give the same ``root`` again to
    go on with a stopped run.
    """
    run = f"{root or run_folder(spark, 'workflow')}/{tables_version(spark, data_dir)}"

    def output(layer: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table as written, by this run or one before it."""
        path = layers.layer_path(run, layer, name)
        if not exists(spark, f"{path}/_SUCCESS"):
            layers.write_layer(build(), run, layer, name)
        return spark.read.parquet(path)

    # The raw layer is a data folder like the one it comes from.
    raw = f"{run}/raw"
    outputs = {("raw", name): output("raw", f"{name}.parquet", lambda: read_table(spark, data_dir, name)) for name in RAW_TABLES}
    train, test = outputs["raw", "application_train"], outputs["raw", "application_test"]
    if not output("quality", "application_violations", lambda: application_violations(spark, raw)).isEmpty():
        raise InvalidApplications(f"application rows break the key or label rules; see {run}/quality/application_violations")
    require_scoring_columns(train.schema, test.schema)

    history = output("processed", "previous_application", lambda: cleaned_history(spark, raw)[2])
    clients = output("features", "client_history_features", lambda: features.history_features(history))
    with_features = {name: output("features", name, lambda: features.attach(apps, clients, {"n_prev_refusals": 0}))
                     for name, apps in (("application_train", train), ("application_test", test))}

    model_path = layers.layer_path(run, "model", "default_model")

    def fitted() -> DataFrame:
        rows = written(stratified_split(with_features["application_train"], LABEL, KEY, 0.2, 42), "model-input")
        trained = fit_and_validate(rows, params)
        trained.model.write().overwrite().save(model_path)
        return summary(spark, trained)

    # A saved model has many files; its summary is written once all of them are.
    quality = output("model", "default_model_summary", fitted)

    scores_path = layers.layer_path(run, "scores", "application_test")
    if not exists(spark, f"{scores_path}/_SUCCESS"):
        csv.write_csv(boosting.predict(PipelineModel.load(model_path), with_features["application_test"], [KEY], out=LABEL), scores_path)

    outputs["processed", "previous_application"] = history
    outputs |= {("features", name): table for name, table in with_features.items()}
    outputs["scores", "application_test"] = csv.read_csv(spark, scores_path, SCORE_SCHEMA)
    report = quality.select(F.lit("model").alias("layer"), F.lit("default_model").alias("name"), F.col("n_train").alias("n_rows"))
    for (layer, name), table in outputs.items():
        report = report.unionByName(table.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(layer).alias("layer"), F.lit(name).alias("name"), "n_rows"))
    return report
