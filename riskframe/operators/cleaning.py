"""Cleaning the loan history: outlier cap, day range and valid statuses.

The cap is the exact 99.9th percentile of every non-missing annuity, taken
before any filter (zeros, negatives, repeats and invalid rows included). A row
is kept iff ``0 < AMT_ANNUITY <= cap``, ``-30000 <= DAYS_DECISION <= 0`` and its
status is exactly one of the four valid ones. A missing annuity fails the first
test, so a refusal without an annuity is dropped.

The cap is one scalar computed by a distributed exact selection and then
inlined as a literal, so the filter is a plain predicate that Spark pushes
into the Parquet scan where it can.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ordering import quantile_value

# The contract statuses a cleaned history row may carry, compared exactly.
VALID_STATUSES = ("Approved", "Refused", "Canceled", "Unused offer")


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the history cleaning; defaults are the credit workflow's."""

    quantile: float = 0.999
    day_lo: int = -30000
    day_hi: int = 0
    statuses: tuple = field(default=VALID_STATUSES)
    annuity: str = "AMT_ANNUITY"
    days: str = "DAYS_DECISION"
    status: str = "NAME_CONTRACT_STATUS"


DEFAULT_RULES = CleaningRules()


def annuity_cap(prev: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> tuple[int, float | None]:
    """(number of non-missing annuities, exact cap). The cap is None without annuities."""
    return quantile_value(prev.select(rules.annuity), rules.annuity, rules.quantile)


def keep_condition(cap: float | None, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """The row-keeping predicate for a given cap (a false literal when cap is None)."""
    if cap is None:
        return F.lit(False)
    a, d, s = F.col(rules.annuity), F.col(rules.days), F.col(rules.status)
    return (
        (a > 0) & (a <= F.lit(float(cap)))
        & d.between(rules.day_lo, rules.day_hi)
        & s.isin(*rules.statuses)
    )


def clean_history(prev: DataFrame, rules: CleaningRules = DEFAULT_RULES, cap: float | None = None) -> DataFrame:
    """The kept rows of ``prev`` (all columns). Computes the cap unless given."""
    if cap is None:
        _, cap = annuity_cap(prev, rules)
    return prev.where(keep_condition(cap, rules))


def failure_reason(cap: float | None, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """The first failing rule of a row, NULL when the row is kept.

    Order: missing_annuity, not_positive, above_cap, days_out_of_range,
    invalid_status (a NULL status is invalid).
    """
    a, d, s = F.col(rules.annuity), F.col(rules.days), F.col(rules.status)
    cap_col = F.lit(cap).cast("double")
    return (
        F.when(a.isNull(), F.lit("missing_annuity"))
        .when(a <= 0, F.lit("not_positive"))
        .when(cap_col.isNull() | (a > cap_col), F.lit("above_cap"))
        .when(~F.coalesce(d.between(rules.day_lo, rules.day_hi), F.lit(False)), F.lit("days_out_of_range"))
        .when(~F.coalesce(s.isin(*rules.statuses), F.lit(False)), F.lit("invalid_status"))
    )


def audit(prev: DataFrame, cap: float | None, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One row: n_before (all rows), n_after (kept rows), cap."""
    return prev.agg(
        F.count(F.lit(1)).alias("n_before"),
        F.count_if(keep_condition(cap, rules)).cast("long").alias("n_after"),
    ).select("n_before", "n_after", F.lit(cap).cast("double").alias("cap"))


def cap_values(prev: DataFrame, cap: float | None, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clip the annuity at the cap and keep every row; adds ``was_capped``."""
    a = F.col(rules.annuity)
    capped = F.coalesce(a > F.lit(cap).cast("double"), F.lit(False))
    return prev.withColumn("was_capped", capped).withColumn(
        rules.annuity, F.when(F.col("was_capped"), F.lit(cap).cast("double")).otherwise(a)
    )
