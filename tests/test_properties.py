"""Property tests on random small inputs (hypothesis): exact ranks, quantiles and
AUC agree with brute force whatever the values, ties and groups."""

from __future__ import annotations

import itertools
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskframe.operators import ordering as O
from riskframe.operators.metrics import auc_value

ROWS = st.lists(
    st.tuples(st.sampled_from(["x", "y", None]), st.integers(min_value=-5, max_value=5).map(float)),
    min_size=1, max_size=40,
)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=ROWS)
def test_rank_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], "g string, v double, id long")
    got = {r.id: r.rank for r in O.rank_desc(df, "v", by=["g"], out="rank").collect()}
    for i, (g, v) in enumerate(rows):
        want = 1 if g is None else 1 + sum(1 for g2, v2 in rows if g2 == g and v2 > v)
        assert got[i] == want


@SETTINGS
@given(rows=ROWS, q=st.sampled_from([0.0, 0.25, 0.5, 0.9, 0.999, 1.0]))
def test_quantile_matches_brute_force(spark, rows, q):
    df = spark.createDataFrame([(g, v) for g, v in rows], "g string, v double")
    got = {r.g: (r.n, r.value) for r in O.exact_quantiles(df, "v", [q], by=["g"]).collect()}
    for g in {g for g, _ in rows}:
        vals = sorted(v for g2, v in rows if g2 == g)
        p = (len(vals) - 1) * q
        lo, hi = math.floor(p), math.ceil(p)
        want = vals[lo] + (p - lo) * (vals[hi] - vals[lo])
        assert got[g][0] == len(vals)
        assert math.isclose(got[g][1], want, abs_tol=1e-9)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 1), st.integers(-3, 3).map(float)), min_size=2, max_size=40))
def test_auc_matches_pair_count(spark, rows):
    df = spark.createDataFrame(rows, "y int, s double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    got = auc_value(df, "y", "s")
    if not pos or not neg:
        assert got is None
        return
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (
        len(pos) * len(neg))
    assert math.isclose(got, want, abs_tol=1e-12)
