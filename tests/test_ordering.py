"""Prefix sums, ranks and quantiles over ranges of rows against brute force.

Small inputs are usually merged into one range; the ``spread`` session setting
keeps as many ranges as there are shuffle partitions.
"""

from __future__ import annotations

import math
import random

import pytest

from riskframe.operators import ordering as O


@pytest.fixture(params=["false", "true"], ids=["spread", "merged"])
def ranges(spark, request):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


@pytest.fixture(scope="module")
def data(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), float(rnd.choice(range(40))), i) for i in range(1500)]
    # A hot value: a third of one group holds the same number.
    rows += [("a", 17.0, 10_000 + i) for i in range(500)]
    return rows, spark.createDataFrame(rows, "g string, v double, id long")


def brute_quantile(vals, q):
    vals = sorted(vals)
    p = (len(vals) - 1) * q
    lo, hi = math.floor(p), math.ceil(p)
    return vals[lo] + (p - lo) * (vals[hi] - vals[lo])


def test_rank_desc_by_group(data, ranges):
    rows, df = data
    got = {r.id: r.rank for r in O.rank_desc(df, "v", by=["g"], out="rank").collect()}
    for g, v, i in rows:
        want = 1 if g is None else 1 + sum(1 for g2, v2, _ in rows if g2 == g and v2 > v)
        assert got[i] == want


def test_positions_are_a_permutation_in_order(data, ranges):
    rows, df = data
    got = O.row_positions(df, "v", by=["g"], tiebreak=["id"], out="pos").collect()
    for g in ("a", "b", None):
        grp = sorted((r.v, r.id, r.pos) for r in got if r.g == g)
        assert [p for _, _, p in grp] == list(range(len(grp)))


@pytest.mark.parametrize("by", [[], ["g"]])
def test_exact_quantiles(data, ranges, by):
    rows, df = data
    qs = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    for r in O.exact_quantiles(df, "v", qs, by=by).collect():
        vals = [v for g, v, _ in rows if not by or g == r.g]
        assert r.n == len(vals)
        assert r.value == pytest.approx(brute_quantile(vals, r.q), abs=1e-9)


def test_count_less(spark):
    df = spark.createDataFrame([(x,) for x in [None, -1.0, 0.0, 1.0, 1.5, 2.0, 9.0]], "x double")
    import pyspark.sql.functions as F
    edges = [0.0, 1.0, 1.0, 2.0]
    got = [r.c for r in O.with_count_less(df, F.col("x"), F.lit(edges), "c", len(edges)).collect()]
    assert got == [None, 0, 0, 1, 3, 3, 4]


def test_empty_input(spark):
    df = spark.createDataFrame([], "g string, v double")
    assert O.exact_quantiles(df, "v", [0.5]).collect() == []
    assert O.rank_desc(df, "v", out="r").collect() == []


def test_hot_group_spreads_over_ranges(spark, ranges):
    """600k rows, one group holding 80% of them and a third of it on one value:
    that group spreads over several ranges, and the ranks equal a plain per-group window's."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    n = 600_000
    df = spark.range(n).select(
        F.when(F.col("id") % 5 == 0, F.lit("cold")).otherwise(F.lit("hot")).alias("g"),
        F.when(F.col("id") % 3 == 0, F.lit(7.0)).otherwise((F.col("id") * 7919 % 100_003).cast("double")).alias("v"),
        F.col("id"),
    )
    ranked = O.rank_desc(df, "v", by=["g"], out="r")
    plain = df.withColumn("r2", F.rank().over(Window.partitionBy("g").orderBy(F.desc("v"))))
    bad = ranked.join(plain, "id").where(F.col("r") != F.col("r2")).count()
    assert bad == 0
    positions = O.row_positions(df, "v", by=["g"], tiebreak=["id"], out="p")
    check = positions.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("p").alias("d"),
                                       F.max("p").alias("m")).collect()
    for r in check:
        assert r.n == r.d == r.m + 1


def test_many_groups_one_hot(spark, ranges):
    rows = [(i % 5000, float(i % 7), i) for i in range(10_000)] + [(1, float(i * 31 % 997), 10_000 + i) for i in range(5000)]
    got = {r.id: r.r for r in O.rank_desc(spark.createDataFrame(rows, "g int, v double, id long"), "v", by=["g"], out="r").collect()}
    groups: dict[int, list[float]] = {}
    for g, v, _ in rows:
        groups.setdefault(g, []).append(v)
    assert all(got[i] == 1 + sum(other > v for other in groups[g]) for g, v, i in rows)


@pytest.mark.parametrize("q", [0.0, 0.3, 0.5, 0.999, 1.0])
def test_one_quantile_orders_only_values_near_it(spark, ranges, monkeypatch, q):
    values = [float(v * 7919 % 20_011) for v in range(20_000)] + [17.0] * 3_000 + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    ordered, inner = [], O.prefix_sums

    def counted(rows, *args, **kw):
        ordered.append(rows.count())
        return inner(rows, *args, **kw)

    monkeypatch.setattr(O, "prefix_sums", counted)
    assert O.quantile_value(df, "v", q) == (23_000, brute_quantile([v for v in values if v is not None], q))
    assert sum(ordered) < 200


def test_one_quantile_of_odd_columns(spark):
    df = spark.createDataFrame([(None,), (4.0,)], "v double")
    assert O.quantile_value(df, "v", 0.999) == (1, 4.0)
    assert O.quantile_value(df.where("v IS NULL"), "v", 0.5) == (0, None)
    assert O.quantile_value(df.selectExpr("CAST(v AS decimal(9, 2)) AS v"), "v", 0.5) == (1, 4.0)


def test_one_quantile_holds_when_the_sketch_misses(spark, monkeypatch):
    monkeypatch.setattr(O.F, "percentile_approx", lambda *args: O.F.array(O.F.min("__rf_v"), O.F.min("__rf_v")))
    df = spark.range(101).selectExpr("CAST(id AS double) AS v")
    assert O.quantile_value(df, "v", 0.5) == (101, 50.0)
