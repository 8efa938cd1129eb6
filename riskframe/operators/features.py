"""Per-client features rolled up from history tables.

Each feature table is one hash aggregation keyed by ``SK_ID_CURR``. Partial
(map-side) aggregation collapses a client's rows inside every input partition
before the shuffle, so a client holding a tenth of all history rows sends one
row per partition, not its rows. The aggregates are then left-joined to the
applicants; after aggregation no key repeats, so that join is skew-free.
Several features are computed by one conditional aggregation instead of one
pass each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import count_where, safe_ratio

KEY = "SK_ID_CURR"


def attach(applicants: DataFrame, features: DataFrame, fill: dict | None = None, key: str = KEY) -> DataFrame:
    """Left-join per-client ``features`` to ``applicants``; fill absent clients."""
    out = applicants.join(features, key, "left")
    for c, v in (fill or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(out.schema[c].dataType)))
    return out


def refusal_counts(history: DataFrame, status: str = "NAME_CONTRACT_STATUS", value: str = "Refused") -> DataFrame:
    """Clients with at least one row of status ``value``, with their count."""
    return (
        history.where(F.col(status) == value)
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n_prev_refusals"))
    )


def mean_positive_annuity(history: DataFrame, annuity: str = "AMT_ANNUITY") -> DataFrame:
    """Clients with a positive annuity, with the mean of those annuities."""
    return (
        history.where(F.col(annuity) > 0)
        .groupBy(KEY)
        .agg(F.avg(annuity).alias("avg_annuity_prev"))
    )


def history_features(clean: DataFrame) -> DataFrame:
    """From cleaned history, in one pass: refusal count and mean annuity per client."""
    return clean.groupBy(KEY).agg(
        count_where(F.col("NAME_CONTRACT_STATUS") == "Refused").alias("n_prev_refusals"),
        F.avg("AMT_ANNUITY").alias("avg_annuity_prev"),
    )


def client_features(applicants: DataFrame, clean: DataFrame) -> DataFrame:
    """Every applicant with n_prev_refusals (0 without) and avg_annuity_prev (NULL without)."""
    feats = history_features(clean)
    return attach(applicants, feats, {"n_prev_refusals": 0})


def bureau_summary(bureau: DataFrame) -> DataFrame:
    """Per client: credits, active credits, total credit and total debt."""
    return bureau.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_credits"),
        count_where(F.col("CREDIT_ACTIVE") == "Active").alias("n_active"),
        F.sum("AMT_CREDIT_SUM").alias("total_credit"),
        F.sum("AMT_CREDIT_SUM_DEBT").alias("total_debt"),
    )


def bureau_features(applicants: DataFrame, bureau: DataFrame) -> DataFrame:
    return attach(applicants, bureau_summary(bureau), {"n_credits": 0, "n_active": 0})


def overdue_summary(bureau: DataFrame, overdue_days: int = 90) -> DataFrame:
    """Per client: credits overdue at least ``overdue_days`` and the worst days overdue."""
    return bureau.groupBy(KEY).agg(
        count_where(F.col("CREDIT_DAY_OVERDUE") >= overdue_days).alias("n_overdue_90"),
        F.max("CREDIT_DAY_OVERDUE").cast("long").alias("max_days_overdue"),
    )


def default_signals(applicants: DataFrame, bureau: DataFrame, overdue_days: int = 90) -> DataFrame:
    out = attach(applicants, overdue_summary(bureau, overdue_days), {"n_overdue_90": 0})
    return out.withColumn("has_overdue_90", F.col("n_overdue_90") > 0)


def history_length(applicants: DataFrame, prev: DataFrame, bureau: DataFrame,
                   lo: int = -30000, hi: int = 0) -> DataFrame:
    """Days since the earliest in-range record: bureau DAYS_CREDIT or history DAYS_DECISION."""
    days = (
        bureau.select(KEY, F.col("DAYS_CREDIT").cast("long").alias("d"))
        .unionByName(prev.select(KEY, F.col("DAYS_DECISION").cast("long").alias("d")))
        .where(F.col("d").between(lo, hi))
    )
    first = days.groupBy(KEY).agg((-F.min("d")).cast("long").alias("history_days"))
    return attach(applicants, first)


def loan_behavior_summary(prev: DataFrame, lo: int = -30000, hi: int = 0) -> DataFrame:
    """Per client over raw history: applications, approval and refusal rates, days since the latest."""
    s, d = F.col("NAME_CONTRACT_STATUS"), F.col("DAYS_DECISION")
    agg = prev.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_applications"),
        count_where(s == "Approved").alias("__n_approved"),
        count_where(s == "Refused").alias("__n_refused"),
        F.max(F.when(d.between(lo, hi), d)).alias("__last"),
    )
    return agg.select(
        KEY, "n_applications",
        (F.col("__n_approved") / F.col("n_applications")).alias("approval_rate"),
        (F.col("__n_refused") / F.col("n_applications")).alias("refusal_rate"),
        (-F.col("__last")).cast("long").alias("days_since_last"),
    )


def loan_behavior(applicants: DataFrame, prev: DataFrame) -> DataFrame:
    return attach(applicants, loan_behavior_summary(prev), {"n_applications": 0})


def trailing_window_summary(prev: DataFrame, windows=(365, 730), annuity_window: int = 365) -> DataFrame:
    """Per client, counts of applications and refusals in the trailing day windows,
    and the mean positive annuity of the ``annuity_window`` rows; one pass."""
    d, s, a = F.col("DAYS_DECISION"), F.col("NAME_CONTRACT_STATUS"), F.col("AMT_ANNUITY")
    aggs = []
    for w in windows:
        inside = d.between(-w, 0)
        aggs.append(count_where(inside).alias(f"n_apps_{w}"))
        aggs.append(count_where(inside & (s == "Refused")).alias(f"n_refused_{w}"))
    aggs.append(F.avg(F.when(d.between(-annuity_window, 0) & (a > 0), a)).alias(f"avg_annuity_{annuity_window}"))
    return prev.groupBy(KEY).agg(*aggs)


def trailing_window_features(applicants: DataFrame, prev: DataFrame, windows=(365, 730)) -> DataFrame:
    fill = {}
    for w in windows:
        fill[f"n_apps_{w}"] = 0
        fill[f"n_refused_{w}"] = 0
    return attach(applicants, trailing_window_summary(prev, windows), fill)


def ratio_features(applicants: DataFrame, bureau: DataFrame) -> DataFrame:
    """Credit, annuity and external debt relative to income; annuity relative to credit.

    ``applicants`` must carry AMT_CREDIT, AMT_ANNUITY and AMT_INCOME_TOTAL.
    """
    debt = bureau.groupBy(KEY).agg(F.sum("AMT_CREDIT_SUM_DEBT").alias("__total_debt"))
    out = attach(applicants, debt)
    return out.select(
        KEY,
        safe_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL").alias("credit_income"),
        safe_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("annuity_income"),
        safe_ratio("AMT_ANNUITY", "AMT_CREDIT").alias("annuity_credit"),
        safe_ratio("__total_debt", "AMT_INCOME_TOTAL").alias("debt_income"),
    )


def lateness_summary(instalments: DataFrame) -> DataFrame:
    """Per client: instalments, the share paid late, the mean delay of those and the total left unpaid."""
    delay = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    short = F.col("AMT_INSTALMENT") - F.coalesce(F.col("AMT_PAYMENT"), F.lit(0.0))
    return instalments.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_instalments"),
        F.avg(F.when(delay > 0, 1.0).otherwise(0.0)).alias("late_share"),
        F.avg(F.when(delay > 0, delay)).alias("mean_days_late"),
        F.sum(F.greatest(short, F.lit(0.0))).alias("total_shortfall"),
    )


def instalment_lateness(applicants: DataFrame, instalments: DataFrame) -> DataFrame:
    return attach(applicants, lateness_summary(instalments), {"n_instalments": 0})


def late_run_summary(instalments: DataFrame) -> DataFrame:
    """Per client: how often its loans fell behind and the longest unbroken run of late instalments.

    An instalment is late if it was paid after its due day, or is still unpaid
    although that day has passed. All late instalments of a loan with equally many
    punctual ones before them form a run, so each window holds one loan.
    """
    loan = [KEY, "SK_ID_PREV"]
    paid, due = F.col("DAYS_ENTRY_PAYMENT"), F.col("DAYS_INSTALMENT")
    is_late = F.coalesce(paid > due, due < 0)
    numbered = instalments.groupBy(*loan, "NUM_INSTALMENT_NUMBER").agg(F.max(is_late).alias("late"))
    before = Window.partitionBy(*loan).orderBy("NUM_INSTALMENT_NUMBER").rowsBetween(Window.unboundedPreceding, 0)
    runs = numbered.withColumn("punctual", F.count_if(~F.col("late")).over(before)).groupBy(*loan, "punctual").agg(
        F.count_if("late").alias("length"))
    return runs.groupBy(KEY).agg(F.count_if(F.col("length") > 0).alias("n_late_runs"), F.max("length").alias("longest_late_run"))


def peak_open_summary(bureau: DataFrame) -> DataFrame:
    """Per client: the most credits open on one day, the last such day, and the largest amount open at once.

    Every credit opens on one day and is gone after another. These changes are
    added up per client and day first, so the running totals of a client pass over
    days, however many credits it has.
    """
    opened, ended = F.col("DAYS_CREDIT"), F.col("DAYS_ENDDATE_FACT")
    last = F.least(F.coalesce(ended, F.when(F.col("CREDIT_ACTIVE") == "Closed", opened), F.lit(0)).cast("long"), F.lit(0).cast("long"))
    amount = F.coalesce(F.col("AMT_CREDIT_SUM"), F.lit(0.0)).cast("decimal(28,6)")
    spans = bureau.select(KEY, opened.alias("first"), last.alias("last"), amount.alias("amount")).where("first <= last")
    changes = spans.select(KEY, F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("n"), F.col("amount").alias("amount")),
        F.struct((F.col("last") + 1).alias("day"), F.lit(-1).alias("n"), (-F.col("amount")).alias("amount")))).alias("change"))
    days = changes.groupBy(KEY, "change.day").agg(F.sum("change.n").alias("n"), F.sum("change.amount").alias("amount"))
    so_far = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    following = F.lead("day").over(Window.partitionBy(KEY).orderBy("day"))
    open_ = days.select(KEY, (following - 1).alias("until"), F.sum("n").over(so_far).alias("n"), F.sum("amount").over(so_far).alias("amount")).where("n > 0")
    return open_.groupBy(KEY).agg(
        F.max("n").alias("max_open"), F.max_by("until", F.struct("n", "until")).alias("last_peak_day"),
        F.max("amount").cast("double").alias("max_open_amount"))


def known_by(applications: DataFrame, history: DataFrame, aggregates: list) -> DataFrame:
    """``applications`` with aggregates over the client's history that had landed by their LOAD_TS.

    An application is one row per client here, so the join doesn't multiply the
    history, and the hot side of a hot client can be split.
    """
    scored = applications.select(KEY, F.col("LOAD_TS").alias("known_ts")).distinct()
    known = history.join(scored, KEY).where(F.col("LOAD_TS") <= F.col("known_ts"))
    found = known.groupBy(KEY, F.col("known_ts").alias("LOAD_TS")).agg(*aggregates)
    return applications.join(found, [KEY, "LOAD_TS"], "left")
