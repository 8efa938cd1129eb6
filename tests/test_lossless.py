"""Nothing is lost: restarts, damaged intervals, further columns, empty scores."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from riskframe import session
from riskframe.plans import applicants
from riskframe.plans.modeling import first_stall
from riskframe.sources.tables import Tables, read_raw
from riskframe.streaming import incremental
from conftest import hand_history_rows


def landed(client, status, day, annuity=10.0):
    return {"SK_ID_PREV": 1, "SK_ID_CURR": client, "AMT_ANNUITY": annuity, "NAME_CONTRACT_STATUS": status,
            "DAYS_DECISION": -1, "NAME_CONTRACT_TYPE": "Cash loans", "LOAD_TS": dt.datetime(2026, 1, day)}


def features(spark, store):
    return {r[0]: tuple(r)[1:] for r in incremental.current_features(spark, store).collect()}


def test_restart_between_rows_of_one_landing_time(spark, tables, tmp_path):
    first = [landed(1, "Refused", 5), landed(1, "Refused", 7), landed(2, "Approved", 7)]
    later = [*first, landed(1, "Refused", 7), landed(3, "Refused", 7, None), landed(2, "Refused", 20, 30.0)]
    store, whole = str(tmp_path / "state"), str(tmp_path / "whole")
    for rows in (first, first, later, later):
        incremental.add_landed(spark, Tables(spark, tables(previous_application=rows)).prev, store, 1)
    incremental.add_landed(spark, Tables(spark, tables(previous_application=later)).prev, whole, 1)
    assert features(spark, store) == features(spark, whole)
    assert features(spark, store)[1][:2] == (3, 10.0)
    assert features(spark, store)[2][:2] == (1, 20.0)


def test_a_damaged_latest_interval_is_replaced(spark, tables, tmp_path):
    rows = [landed(c, "Refused", d) for c in range(6) for d in (5, 9, 13, 17)]
    prev, store = Tables(spark, tables(previous_application=rows)).prev, str(tmp_path / "state")
    last = incremental.add_landed(spark, prev, store, 1)[-1]
    want = features(spark, store)
    # Made up for the test: part files of the latest interval are gone.
    folder = f"{store}/landed={last}"
    for name in os.listdir(folder):
        os.remove(f"{folder}/{name}")
    assert features(spark, store) != want
    assert incremental.add_landed(spark, prev, store, 1) == [last]
    assert features(spark, store) == want


def test_further_columns_are_kept(spark, tables):
    data = tables(previous_application=hand_history_rows())
    path = f"{data}/previous_application.parquet"
    wide = spark.read.parquet(path).withColumn("NEW_COLUMN", F.lit("x"))
    os.makedirs(f"{data}/wide")
    wide.write.parquet(f"{data}/wide/previous_application.parquet")
    assert read_raw(spark, f"{data}/wide", "previous_application").columns == wide.columns


def test_a_score_without_values_has_a_row(spark, tables):
    data = tables(application_train=[{"SK_ID_CURR": i, "TARGET": i % 2, "EXT_SOURCE_2": i / 4} for i in range(4)])
    found = {r["score_name"]: (r["n"], r["auc"]) for r in applicants.roc_auc(spark, data).collect()}
    assert found == {"EXT_SOURCE_1": (0, None), "EXT_SOURCE_2": (4, 0.25), "EXT_SOURCE_3": (0, None)}


def test_training_stops_at_the_first_stall():
    curve = [0.5 + min(r, 12) / 100 for r in range(1, 80)] + [0.9] * 60
    assert first_stall(curve, 50) == (12, True)
    assert first_stall(curve[:40], 50) == (12, False)
    assert first_stall([None, None], 1) == (1, True)


def test_checkpoint_folder_is_left_alone(spark):
    root = session.checkpoint_root(spark)
    before = spark.sparkContext.getCheckpointDir()
    assert session.checkpoint_root(spark) == root
    assert spark.sparkContext.getCheckpointDir() == before
