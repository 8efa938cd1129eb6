"""Queries without an exact SQL statement: approximate answers within their stated
error, drift against a pandas brute force, schema checks and written layers."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskframe.plans import applicants, client_features, raw_layer


def exact_quantile(vals, q):
    vals = np.sort(np.asarray(vals, dtype=float))
    p = (len(vals) - 1) * q
    lo, hi = math.floor(p), math.ceil(p)
    return vals[lo] + (p - lo) * (vals[hi] - vals[lo])


def annuities(folder):
    a = pq.read_table(f"{folder}/previous_application.parquet", columns=["AMT_ANNUITY"]).column(0).to_numpy(
        zero_copy_only=False)
    return a[~np.isnan(a.astype(float))].astype(float)


def test_approx_deciles_within_rank_error(spark, sf001):
    exact = {r.SK_ID_CURR: r.avg_annuity_prev for r in client_features.annuity_deciles(spark, sf001).collect()}
    vals = [v for v in exact.values() if v is not None]
    rows = client_features.approx_annuity_deciles(spark, sf001).collect()
    edges = sorted({r.lo for r in rows if r.lo is not None} | {r.hi for r in rows if r.hi is not None})
    for e in edges:
        k = min(range(11), key=lambda i: abs(exact_quantile(vals, i / 10) - e))
        lo = exact_quantile(vals, max(0.0, k / 10 - 0.005))
        hi = exact_quantile(vals, min(1.0, k / 10 + 0.005))
        assert lo <= e <= hi
    by_value = sorted((r.avg_annuity_prev, r.bin) for r in rows if r.avg_annuity_prev is not None)
    assert [b for _, b in by_value] == sorted(b for _, b in by_value)
    assert all(r.bin is None for r in rows if r.avg_annuity_prev is None)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {(r.table_name, r.column_name): r.n_distinct for r in raw_layer.distinct_counts(spark, sf001).collect()}
    approx = {(r.table_name, r.column_name): r.n_distinct
              for r in raw_layer.approx_distinct_counts(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, k


def test_population_stability_matches_pandas(spark, sf001):
    import pandas as pd

    got = {r.feature: r.psi for r in applicants.population_stability(spark, sf001).collect()}
    train = pd.read_parquet(f"{sf001}/application_train.parquet")
    test = pd.read_parquet(f"{sf001}/application_test.parquet")
    for f in applicants.SCALED_FEATURES:
        tv = train[f].astype(float).to_numpy()
        edges = sorted({exact_quantile(tv[~np.isnan(tv)], i / 10) for i in range(11)})
        n_bins = max(1, len(edges) - 1)

        def shares(v):
            counts = np.zeros(n_bins + 1)
            for x in v:
                if np.isnan(x):
                    counts[n_bins] += 1
                else:
                    b = sum(1 for e in edges if e < x) - 1
                    counts[min(max(b, 0), n_bins - 1)] += 1
            return np.maximum(counts / len(v), 0.0001)

        p, q = shares(tv), shares(test[f].astype(float).to_numpy())
        assert got[f] == pytest.approx(float(np.sum((q - p) * np.log(q / p))), rel=1e-9, abs=1e-12)


def test_scoring_columns_report(spark, tables):
    from conftest import hand_history_rows

    d = tables(previous_application=hand_history_rows(), application_train=[{"SK_ID_CURR": 1, "TARGET": 0}])
    assert applicants.check_scoring_columns(spark, d).count() == 0
    # A made-up scoring table that lost a column and changed another's type.
    test = spark.read.parquet(f"{d}/application_test.parquet").drop("EXT_SOURCE_3").withColumn(
        "DAYS_BIRTH", F.lit("x"))
    problems = dict(applicants.scoring_column_problems(
        spark.read.parquet(f"{d}/application_train.parquet").schema, test.schema))
    assert problems == {"EXT_SOURCE_3": "missing", "DAYS_BIRTH": "type_mismatch"}
    with pytest.raises(applicants.ScoringColumnsMissing):
        applicants.require_scoring_columns(spark.read.parquet(f"{d}/application_train.parquet").schema,
                                           test.schema)


def test_raw_layer_keeps_rows_and_nulls_nan(spark, sf001, tmp_path):
    root = str(tmp_path / "layers")
    report = {r.table_name: r for r in raw_layer.land_raw_layer(spark, sf001, root=root).collect()}
    for name, r in report.items():
        src = pq.read_table(f"{sf001}/{name}.parquet")
        written = spark.read.parquet(f"{root}/raw/{name}")
        assert written.count() == src.num_rows == r.n_rows
        assert written.columns == src.column_names and r.n_cols == len(src.column_names)
        doubles = [f.name for f in written.schema.fields if f.dataType.simpleString() == "double"]
        if doubles:
            assert written.where(" OR ".join(f"isnan({c})" for c in doubles)).count() == 0
            nan_src = sum(int(np.isnan(src.column(c).to_numpy(zero_copy_only=False).astype(float)).sum())
                          - src.column(c).null_count for c in doubles)
            assert nan_src == r.n_nan_cells
    # A rerun replaces the layer instead of appending.
    raw_layer.land_raw_layer(spark, sf001, root=root).collect()
    assert spark.read.parquet(f"{root}/raw/bureau").count() == report["bureau"].n_rows
