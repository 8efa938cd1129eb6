"""Exact order statistics that stay parallel when a group is huge.

A window ``partitionBy(g).orderBy(v)`` sends every row of a group to one task.
Ranking history rows within a contract status, positioning applicants within a
class, or accumulating negatives for an AUC would then run on a handful of
tasks, one of them holding a third of the data. The helpers here order all
groups together instead:

1. the rows are range-partitioned by group and sort value and written once, so
   every row keeps its range however often later stages are repeated;
2. range totals (a small table) are accumulated into offsets per group;
3. the running sum runs within ``(group, range)`` and is shifted by the offset.

Ranges hold about equally many rows whatever the sizes of the groups; their
number is ``spark.sql.shuffle.partitions``, less what adaptive execution merges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import written

_K, _W, _B, _OFF = "__rf_key", "__rf_weight", "__rf_range", "__rf_offset"


def _as_list(cols) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; keeps one copy of each key."""
    keys = list(keys)
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right.select(*[F.col(c).alias(f"__rf_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"__rf_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__rf_r_{k}" for k in keys])


def with_count_less(df: DataFrame, value: Column, edges: Column, out: str, max_len: int) -> DataFrame:
    """Add ``out`` = number of elements of the ascending array ``edges`` below ``value``.

    A binary search unrolled into ``ceil(log2(max_len))`` steps of ``element_at``
    comparisons, each its own projection so the expression does not grow.
    NULL ``value`` gives NULL.
    """
    df = df.withColumn(out, F.when(value.isNull(), F.lit(None)).otherwise(F.lit(0)))
    step = 1
    while step * 2 <= max_len:
        step *= 2
    while step >= 1:
        nxt = F.col(out) + F.lit(step)
        hit = F.try_element_at(edges, nxt) < value
        df = df.withColumn(out, F.col(out) + F.when(hit, F.lit(step)).otherwise(F.lit(0)))
        step //= 2
    return df


def prefix_sums(
    df: DataFrame,
    order: str,
    by=(),
    weight: str | None = None,
    out: str = "cum_before",
    descending: bool = False,
    tiebreak=(),
) -> DataFrame:
    """Add ``out`` = sum of ``weight`` (1 per row by default) over the rows of the
    same ``by`` group that precede the row in ``order`` (then ``tiebreak``) order.

    Rows should be distinct on ``by + [order] + tiebreak``; then "precede" means
    "has a strictly smaller key" (strictly larger when ``descending``). ``order``
    must be numeric and not NULL. ``by`` groups compare NULL equal to NULL.
    """
    by, tiebreak = _as_list(by), _as_list(tiebreak)
    key = -F.col(order) if descending else F.col(order)
    base = df.withColumn(_K, key).withColumn(_W, F.col(weight) if weight else F.lit(1).cast("long"))
    ordering = [_K, *tiebreak]
    ranged = written(base.repartitionByRange(*by, *ordering).withColumn(_B, F.spark_partition_id()), "ordered")
    totals = ranged.groupBy(*by, _B).agg(F.sum(_W).alias("__rf_total"))
    earlier = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, _B, F.coalesce(F.sum("__rf_total").over(earlier), F.lit(0)).alias(_OFF))
    within = Window.partitionBy(*by, _B).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, -1)
    summed = null_safe_join(ranged, offsets, [*by, _B]).withColumn(
        out, F.col(_OFF) + F.coalesce(F.sum(_W).over(within), F.lit(0)))
    return summed.drop(_K, _W, _B, _OFF)


def rank_desc(df: DataFrame, value: str, by=(), out: str = "rank", null_group_first: bool = True) -> DataFrame:
    """Add ``out`` = 1 + number of rows of the same group with a strictly larger
    ``value`` (ties share a rank and leave gaps), as a bigint.

    Rows are first collapsed to distinct ``(group, value)`` with counts, so a
    value repeated a billion times is one row in the ordered pass; the ranks are
    then joined back. With ``null_group_first`` a row whose group key is NULL is
    compared with nothing and gets rank 1 (SQL equality never holds for NULL).
    """
    by = _as_list(by)
    distinct = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__rf_cnt"))
    if null_group_first and by:
        has_null = None
        for c in by:
            has_null = F.col(c).isNull() if has_null is None else (has_null | F.col(c).isNull())
        distinct = distinct.where(~has_null)
    ranked = prefix_sums(distinct, value, by=by, weight="__rf_cnt", out="__rf_before", descending=True)
    ranked = ranked.select(*by, value, (F.col("__rf_before") + 1).cast("long").alias(out))
    res = null_safe_join(df, ranked, by + [value], "left")
    return res.withColumn(out, F.coalesce(F.col(out), F.lit(1).cast("long")))


def row_positions(df: DataFrame, order: str, by=(), tiebreak=(), out: str = "position") -> DataFrame:
    """Add ``out`` = 0-based position of the row in its group ordered by
    ``order`` then ``tiebreak`` (which should make the order total)."""
    res = prefix_sums(df, order, by=by, tiebreak=tiebreak, out=out)
    return res.withColumn(out, F.col(out).cast("long"))


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], by=()) -> DataFrame:
    """Exact, linearly interpolated quantiles of the non-NULL ``value`` per group.

    For n values sorted ascending as x0..x(n-1) and p = (n-1)q, the quantile is
    x(floor p) + (p - floor p) * (x(ceil p) - x(floor p)). Returns one row per
    group and q: ``by..., q, n, value``. Groups without values are absent.

    Values are collapsed to distinct values with counts, their cumulative
    counts come from :func:`prefix_sums`, and the two order statistics around
    each target position are picked out by a join against the small table of
    target positions; no task ever holds a whole group.
    """
    by = _as_list(by)
    return quantiles_of_counts(written(value_counts(df, value, by), "value-counts"), qs, by)


def value_counts(df: DataFrame, value: str, by=()) -> DataFrame:
    """Distinct non-NULL values (as ``__rf_v``) with their counts (``__rf_c``) per group."""
    by = _as_list(by)
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("__rf_v"))
    return vals.groupBy(*by, "__rf_v").agg(F.count(F.lit(1)).alias("__rf_c"))


def quantiles_of_counts(counts: DataFrame, qs: Sequence[float], by: list[str]) -> DataFrame:
    """As :func:`exact_quantiles`, from the result of :func:`value_counts`."""
    cum = prefix_sums(counts, "__rf_v", by=by, weight="__rf_c", out="__rf_lo")
    sizes = counts.groupBy(*by).agg(F.sum("__rf_c").alias("__rf_n"))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    targets = (
        sizes.select(*by, "__rf_n", F.explode(q_arr).alias("q"))
        .withColumn("__rf_p", (F.col("__rf_n") - 1) * F.col("q"))
        .withColumn("__rf_i0", F.floor("__rf_p").cast("long"))
        .withColumn("__rf_i1", F.ceil("__rf_p").cast("long"))
    )
    positions = targets.select(*by, F.explode(F.array("__rf_i0", "__rf_i1")).alias("__rf_pos")).distinct()
    # One row per (group, target position); at most 2 * len(qs) per group.
    cond = [
        F.col("__rf_pos") >= F.col("__rf_lo"),
        F.col("__rf_pos") < F.col("__rf_lo") + F.col("__rf_c"),
    ]
    picked = _range_pick(cum, positions, by, cond).select(*by, "__rf_pos", F.col("__rf_v").alias("__rf_x"))
    lo = picked.select(*by, F.col("__rf_pos").alias("__rf_i0"), F.col("__rf_x").alias("__rf_x0"))
    hi = picked.select(*by, F.col("__rf_pos").alias("__rf_i1"), F.col("__rf_x").alias("__rf_x1"))
    res = null_safe_join(targets, lo, by + ["__rf_i0"])
    res = null_safe_join(res, hi, by + ["__rf_i1"])
    frac = F.col("__rf_p") - F.col("__rf_i0")
    return res.select(
        *by,
        F.col("q"),
        F.col("__rf_n").alias("n"),
        (F.col("__rf_x0") + frac * (F.col("__rf_x1") - F.col("__rf_x0"))).alias("value"),
    )


def _range_pick(cum: DataFrame, positions: DataFrame, by: list[str], cond: list[Column]) -> DataFrame:
    """Pair each target position with the distinct value covering it.

    Without groups the positions (at most 2 * len(qs)) become literals and
    each value row lists the positions it covers. With groups, ``positions``
    (at most 2 * len(qs) rows per group) is joined on the group keys.
    """
    if not by:
        # Without groups there are at most 2 * len(qs) positions: filter by them.
        wanted = sorted({r["__rf_pos"] for r in positions.collect()})
        if not wanted:
            return cum.where(F.lit(False)).withColumn("__rf_pos", F.lit(None).cast("long"))
        covered = F.array_compact(F.array(*[
            F.when((F.lit(p) >= F.col("__rf_lo")) & (F.lit(p) < F.col("__rf_lo") + F.col("__rf_c")), F.lit(p))
            for p in wanted]))
        # A value may cover several wanted positions: one row per position.
        return cum.select("*", F.explode(covered).alias("__rf_pos"))
    renamed = positions.select(*[F.col(k).alias(f"__rf_r_{k}") for k in by], "__rf_pos")
    c = None
    for k in by:
        e = cum[k].eqNullSafe(renamed[f"__rf_r_{k}"])
        c = e if c is None else c & e
    for extra in cond:
        c = c & extra
    return cum.join(renamed, c, "inner").drop(*[f"__rf_r_{k}" for k in by])


#: Ranks that the sketch behind :func:`quantile_value` tells apart.
SKETCH_RANKS = 10_000


def quantile_value(df: DataFrame, value: str, q: float) -> tuple[int, float | None]:
    """Driver-side scalar: (n, exact q-quantile) of the non-NULL values of ``value``.

    A sketch of fixed size gives a value on either side of the quantile. Smaller
    values are then only counted, larger ones left out, and the few between them
    ordered, so the column itself is not moved. Should the sketch have missed, all
    values are ordered.
    """
    values = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("__rf_v"))
    margin = 2 / SKETCH_RANKS
    around = [max(0.0, q - margin), min(1.0, q + margin)]
    n, ends = values.agg(F.count(F.lit(1)), F.percentile_approx("__rf_v", around, SKETCH_RANKS)).first()
    if not n:
        return 0, None
    if ends is not None:
        low, high = [F.lit(float(end)) for end in ends]
        # The group without a value holds all smaller ones.
        near = written(values.where(F.col("__rf_v") <= high).select(F.when(F.col("__rf_v") >= low, F.col("__rf_v")).alias("__rf_v"))
                       .groupBy("__rf_v").agg(F.count(F.lit(1)).alias("__rf_c")), "near-quantile")
        below = near.where(F.col("__rf_v").isNull()).agg(F.sum("__rf_c")).first()[0] or 0
        position = (n - 1) * q
        first, last = math.floor(position), math.ceil(position)
        start = F.col("__rf_lo") + F.lit(below)
        ordered = prefix_sums(near.where(F.col("__rf_v").isNotNull()), "__rf_v", weight="__rf_c", out="__rf_lo")
        found = ordered.where((start <= last) & (start + F.col("__rf_c") > first)).select("__rf_v", start.alias("start"), "__rf_c").collect()
        x0, x1 = [[v for v, at, count in found if at <= wanted < at + count] for wanted in (first, last)]
        if x0 and x1:
            return n, x0[0] + (position - first) * (x1[0] - x0[0])
    rows = exact_quantiles(df, value, [q]).collect()
    return (rows[0]["n"], rows[0]["value"]) if rows else (0, None)
