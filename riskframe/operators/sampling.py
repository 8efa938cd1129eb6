"""Seeded stratified split and stratified folds that do not depend on partitioning.

Each row gets a 60-bit hash of ``seed:key`` (md5, a JVM built-in); within its
class, rows are ordered by (hash, key) and numbered by the parallel prefix sum
of :mod:`riskframe.operators.ordering`, so a class holding most rows is still
numbered by many tasks. The first ``quota`` rows of a class are validation.
A split numbers only labels and keys; whole rows are then compared with the last
validation row of their class, so they are not moved.
Quotas follow the largest-remainder rule, computed exactly with fractions.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ordering import row_positions


def hash_order(key: str | Column, seed: int) -> Column:
    """A 60-bit non-negative integer from md5(seed:key)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), (F.col(key) if isinstance(key, str) else key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def largest_remainder_quotas(class_sizes: dict, fraction: float) -> dict:
    """Validation rows per class: floor(fraction * size), plus one each for the
    classes with the largest fractional parts until ceil(fraction * n) rows.
    Ties in the fractional part go to the larger class, then the smaller label."""
    f = Fraction(str(fraction))
    n = sum(class_sizes.values())
    total = math.ceil(f * n)
    exact = {c: f * s for c, s in class_sizes.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    order = sorted(class_sizes, key=lambda c: (-(exact[c] - quota[c]), -class_sizes[c], str(c)))
    for c in order[:left]:
        quota[c] += 1
    return quota


def _positions(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    h = df.withColumn("__rf_h", hash_order(key, seed))
    return row_positions(h, "__rf_h", by=[label], tiebreak=[key], out="__rf_pos").drop("__rf_h")


def stratified_split(df: DataFrame, label: str, key: str, fraction: float = 0.2, seed: int = 42,
                     out: str = "is_val") -> DataFrame:
    """Add ``out``: True for the validation rows of a seeded stratified split.

    Rows with a NULL label are left out of the result.
    """
    labelled = df.where(F.col(label).isNotNull())
    sizes = {r[label]: r["n"] for r in labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = largest_remainder_quotas(sizes, fraction)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    pos = _positions(labelled.select(label, key), label, key, seed)
    # Per class, the key of the last validation row and how many of the rows with this key are validation.
    last = pos.where(F.col("__rf_pos") == quota - 1).select(F.col(label).alias("__rf_l"), F.col(key).alias("__rf_k"))
    same = (F.col(label) == F.col("__rf_l")) & F.col(key).eqNullSafe(F.col("__rf_k"))
    cuts = pos.join(F.broadcast(last), same).groupBy(label, key).agg(
        F.count_if(F.col("__rf_pos") < quota).alias("taken"), F.count(F.lit(1)).alias("n")).collect()

    def place(k: Column) -> Column:
        return F.struct(hash_order(k, seed).alias("h"), k.alias("k"))

    is_last, is_val = F.lit(False), F.lit(False)
    for cut in cuts:
        end = place(F.lit(cut[key]).cast(df.schema[key].dataType))
        in_class = F.col(label) == F.lit(cut[label])
        is_last = is_last | (in_class & (place(F.col(key)) == end))
        is_val = F.when(in_class, place(F.col(key)) <= end).otherwise(is_val)
    if all(cut["taken"] == cut["n"] for cut in cuts):
        return labelled.withColumn(out, is_val)
    # A repeated key lies across the end of the quota: only its rows are numbered.
    taken = F.lit(0)
    for cut in cuts:
        taken = F.when(F.col(label) == F.lit(cut[label]), F.lit(cut["taken"])).otherwise(taken)
    repeated = _positions(labelled.where(is_last), label, key, seed).withColumn(out, F.col("__rf_pos") < taken).drop("__rf_pos")
    return labelled.where(~is_last).withColumn(out, is_val).unionByName(repeated)


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42,
                     out: str = "fold") -> DataFrame:
    """Add ``out`` in 1..k: within each class, fold sizes differ by at most one."""
    labelled = df.where(F.col(label).isNotNull())
    pos = _positions(labelled, label, key, seed)
    return pos.withColumn(out, (F.col("__rf_pos") % k + 1).cast("int")).drop("__rf_pos")
