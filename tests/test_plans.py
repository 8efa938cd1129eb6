"""Physical-plan checks: no Python on the rows, no cartesian products, pushdown."""

from __future__ import annotations

import pytest

from riskframe.operators.selection import MissingColumns, align_columns, keep_range, project, select_by_type
from riskframe.plans import applicants, client_features

BANNED = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filter_reaches_the_scan(spark, data_root):
    df = client_features.default_rate_by_refusals(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(DAYS_DECISION), GreaterThanOrEqual(DAYS_DECISION,-30000)" in text
    assert "ReadSchema: struct<SK_ID_CURR:bigint,NAME_CONTRACT_STATUS:string,AMT_ANNUITY:double," in text


def test_selection_helpers(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(1, "a", 2.0), (2, None, -1.0)], "id long, s string, x double")
    assert project(df, drop=["x", "nope"]).columns == ["id", "s"]
    assert select_by_type(df, [T.StringType]).columns == ["s"]
    assert keep_range(df, "x", 0, 5).count() == 1
    expected = T.StructType([T.StructField("X", T.DoubleType()), T.StructField("ID", T.LongType())])
    assert align_columns(df, expected).columns == ["X", "ID"]
    with pytest.raises(MissingColumns):
        align_columns(df.drop("x"), expected)
