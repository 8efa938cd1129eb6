"""Per-applicant features from the history tables, and the reports built on them.

The history is aggregated per client first (map-side partial aggregation makes
a hot client cheap), then left-joined to the applicants of both application
tables, whose keys are unique, so no join here sees a skewed key.
"""

from __future__ import annotations

import decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import count_where, safe_ratio
from riskframe.operators import cleaning, features, profiling
from riskframe.operators.ordering import exact_quantiles, with_count_less
from riskframe.plans.history import CLEAN_SQL, PREV_SQL
from riskframe.session import run_folder
from riskframe.sources import layers
from riskframe.sources.tables import Tables

KEY = "SK_ID_CURR"


def _clean_features(t: Tables, history: DataFrame | None = None) -> DataFrame:
    """Per client on cleaned history (all of it, or the given rows): n_prev_refusals and avg_annuity_prev."""
    prev = (t.prev if history is None else history).select(KEY, "AMT_ANNUITY", "DAYS_DECISION", "NAME_CONTRACT_STATUS")
    _, cap = cleaning.annuity_cap(prev)
    clean = prev.where(cleaning.keep_condition(cap))
    return features.history_features(clean)


def client_features(spark: SparkSession, data_dir: str, applicants: DataFrame | None = None) -> DataFrame:
    """Every applicant with is_train, TARGET and the two cleaned-history features."""
    t = Tables(spark, data_dir)
    apps = applicants if applicants is not None else t.applicants()
    return features.attach(apps, _clean_features(t), {"n_prev_refusals": 0})


def build_client_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Attach refusal count and mean annuity from cleaned history to every applicant.

    Writes the features layer (``features/client_history_features``, and
    ``features/application_train`` and ``features/application_test``: all
    application columns plus the two features) and returns one row per
    applicant read back from it.
    """
    t = Tables(spark, data_dir)
    root = root or run_folder(spark, "layers")
    # One pass over the history: the per-client table is written once and
    # attached to both application tables from the layer.
    feats_path = layers.write_layer(_clean_features(t), root, "features", "client_history_features")
    feats = spark.read.parquet(feats_path)
    fill = {"n_prev_refusals": 0}
    train_path = layers.write_layer(features.attach(t.train, feats, fill), root, "features", "application_train")
    test_path = layers.write_layer(features.attach(t.test, feats, fill), root, "features", "application_test")
    train = spark.read.parquet(train_path).select(KEY, F.lit(True).alias("is_train"), "TARGET",
                                                  "n_prev_refusals", "avg_annuity_prev")
    test = spark.read.parquet(test_path).select(KEY, F.lit(False).alias("is_train"),
                                                F.lit(None).cast("int").alias("TARGET"),
                                                "n_prev_refusals", "avg_annuity_prev")
    return train.unionByName(test)


APPLICANTS_SQL = """applicants AS (
  SELECT SK_ID_CURR, true AS is_train, TARGET FROM application_train
  UNION ALL SELECT SK_ID_CURR, false, CAST(NULL AS INTEGER) FROM application_test)"""

# Cleaned-history features of every applicant, stated in DuckDB SQL.
CLIENT_FEATURES_SQL = CLEAN_SQL + ",\n" + APPLICANTS_SQL + """,
f AS (SELECT SK_ID_CURR, count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS r,
             avg(AMT_ANNUITY) AS a FROM clean GROUP BY SK_ID_CURR),
features AS (
  SELECT applicants.SK_ID_CURR, is_train, TARGET, coalesce(f.r, 0) AS n_prev_refusals,
         f.a AS avg_annuity_prev
  FROM applicants LEFT JOIN f USING (SK_ID_CURR))"""

BUILD_CLIENT_FEATURES_SQL = "WITH " + CLIENT_FEATURES_SQL + "\nSELECT * FROM features"


def default_rate_by_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of training applicants per number of past refusals, zero included.

    Raw tables to report in one plan: exact cap, one filter, one per-client
    aggregation, one left join, one small aggregation.
    """
    t = Tables(spark, data_dir)
    train = t.train.select(KEY, "TARGET")
    feats = features.attach(train, _clean_features(t).select(KEY, "n_prev_refusals"), {"n_prev_refusals": 0})
    rates = profiling.event_rate(feats, "TARGET", by=["n_prev_refusals"])
    return rates.where(F.col("n") > 0).select(
        F.col("n_prev_refusals").cast("long"), F.col("n").cast("long"), "default_rate"
    ).orderBy("n_prev_refusals")


DEFAULT_RATE_BY_REFUSALS_SQL = "WITH " + CLIENT_FEATURES_SQL + """
SELECT n_prev_refusals, count(TARGET) AS n, avg(TARGET) AS default_rate
FROM features WHERE is_train GROUP BY n_prev_refusals HAVING count(TARGET) > 0 ORDER BY n_prev_refusals"""


# ---------------------------------------------------------------- deciles

def _train_annuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applicants with TARGET and both features, written once and read back.

    The decile jobs pass over this small per-applicant table several times
    (edges, positions, report); reading it from the run folder keeps the
    history aggregation behind it to a single pass.
    """
    t = Tables(spark, data_dir)
    feats = client_features(spark, data_dir, t.train.select(KEY, F.lit(True).alias("is_train"), "TARGET"))
    path = layers.write_layer(feats, run_folder(spark, "deciles"), "features", "train_annuity")
    return spark.read.parquet(path)


def decile_edges(values: DataFrame, column: str, n_bins: int = 10, approx_accuracy: int | None = None) -> list[float]:
    """Distinct, ascending quantile edges 0, 1/n_bins, ..., 1 of a column (driver-side list).

    Exact by default (distributed selection); with ``approx_accuracy``, one
    ``percentile_approx`` aggregation whose rank error is 1/approx_accuracy.
    """
    qs = [i / n_bins for i in range(n_bins + 1)]
    if approx_accuracy:
        row = values.agg(F.percentile_approx(column, qs, approx_accuracy).alias("e")).first()
        edges = [float(e) for e in (row["e"] or [])]
    else:
        edges = [r["value"] for r in exact_quantiles(values, column, qs).collect()]
    return sorted(set(edges))


def fixed_text(x: float, decimals: int = 3) -> str:
    """``x`` written with exactly ``decimals`` places, rounded half away from zero.

    The edge is first read to 15 significant digits, so a mean that stands
    for the decimal 15633.8465 rounds the same way whichever last bit the
    summation order left in it.
    """
    with decimal.localcontext() as ctx:
        ctx.prec = 80
        d = decimal.Decimal(f"{x:.15g}").quantize(decimal.Decimal(1).scaleb(-decimals),
                                                   rounding=decimal.ROUND_HALF_UP)
    return f"{d:f}"


def interval_label(lo: float, hi: float, decimals: int = 3) -> str:
    """``(lo, hi]`` with both edges written with ``decimals`` places."""
    return f"({fixed_text(lo, decimals)}, {fixed_text(hi, decimals)}]"


def bin_frame(spark: SparkSession, edges: list[float]) -> DataFrame:
    """One row per bin (bin, lo, hi, label) between consecutive distinct edges.

    A single distinct edge gives one bin holding just that value. The edges
    are fitted state already on the driver (at most eleven values), so the
    labels are formatted there.
    """
    if len(edges) == 1:
        rows = [(0, edges[0], edges[0])]
    else:
        rows = [(i, edges[i], edges[i + 1]) for i in range(len(edges) - 1)]
    rows = [(b, lo, hi, interval_label(lo, hi)) for b, lo, hi in rows]
    return spark.createDataFrame(rows, "bin int, lo double, hi double, label string")


def assign_bins(df: DataFrame, column: str, edges: list[float], out: str = "bin") -> DataFrame:
    """Add the (lo, hi] bin index of ``column`` for ascending distinct ``edges``.

    Values at or below the first edge go to bin 0 and values above the last to
    the last bin; NULL stays NULL.
    """
    n_bins = max(1, len(edges) - 1)
    arr = F.lit(edges).cast("array<double>") if edges else F.array().cast("array<double>")
    df = with_count_less(df, F.col(column).cast("double"), arr, "__rf_cnt", max(1, len(edges)))
    idx = F.least(F.greatest(F.col("__rf_cnt") - 1, F.lit(0)), F.lit(n_bins - 1)).cast("int")
    return df.withColumn(out, F.when(F.col(column).isNull(), F.lit(None).cast("int")).otherwise(idx)).drop("__rf_cnt")


def annuity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training applicant with the exact decile bin of its mean past annuity."""
    feats = _train_annuity(spark, data_dir).select(KEY, "avg_annuity_prev")
    edges = decile_edges(feats, "avg_annuity_prev")
    return _with_bins(spark, feats, edges, label=True)


def approx_annuity_deciles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """As annuity_deciles with approximate edges (rank error at most 1/accuracy)."""
    feats = _train_annuity(spark, data_dir).select(KEY, "avg_annuity_prev")
    edges = decile_edges(feats, "avg_annuity_prev", approx_accuracy=accuracy)
    return _with_bins(spark, feats, edges, label=False)


def _with_bins(spark: SparkSession, feats: DataFrame, edges: list[float], label: bool) -> DataFrame:
    if not edges:
        out = feats.select(KEY, "avg_annuity_prev", F.lit(None).cast("int").alias("bin"),
                           F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"))
        return out.withColumn("label", F.lit(None).cast("string")) if label else out
    binned = assign_bins(feats, "avg_annuity_prev", edges)
    # At most ten rows: the bin table is broadcast.
    cols = [KEY, "avg_annuity_prev", "bin", "lo", "hi"] + (["label"] if label else [])
    return binned.join(F.broadcast(bin_frame(spark, edges)), "bin", "left").select(*cols)


def default_rate_by_annuity_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of training applicants per exact decile of mean past annuity, empty bins kept."""
    feats = _train_annuity(spark, data_dir).select(KEY, "TARGET", "avg_annuity_prev")
    edges = decile_edges(feats, "avg_annuity_prev")
    if not edges:
        return spark.createDataFrame([], "bin int, lo double, hi double, label string, n bigint, default_rate double")
    binned = assign_bins(feats.where(F.col("avg_annuity_prev").isNotNull()), "avg_annuity_prev", edges)
    rates = profiling.event_rate(binned, "TARGET", by=["bin"])
    frame = bin_frame(spark, edges)
    return frame.join(rates, "bin", "left").select(
        "bin", "lo", "hi", "label",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "default_rate",
    ).orderBy("bin")


_DECILE_EDGES_SQL = """,
v AS (SELECT avg_annuity_prev AS x, TARGET FROM features WHERE is_train AND avg_annuity_prev IS NOT NULL),
q AS (SELECT DISTINCT unnest(quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS e FROM v),
e AS (SELECT e, row_number() OVER (ORDER BY e) - 1 AS i FROM q),
bins AS (SELECT a.i AS bin, a.e AS lo, b.e AS hi FROM e a JOIN e b ON b.i = a.i + 1
         UNION ALL SELECT 0, e, e FROM e WHERE (SELECT count(*) FROM e) = 1)"""

DEFAULT_RATE_BY_ANNUITY_DECILE_SQL = "WITH " + CLIENT_FEATURES_SQL + _DECILE_EDGES_SQL + """
SELECT bin, lo, hi, '(' || CAST(CAST(round(lo, 9) AS DECIMAL(38, 3)) AS VARCHAR) || ', '
                        || CAST(CAST(round(hi, 9) AS DECIMAL(38, 3)) AS VARCHAR) || ']' AS label,
       count(v.TARGET) AS n, avg(v.TARGET) AS default_rate
FROM bins LEFT JOIN v ON (v.x > bins.lo OR (bins.bin = 0 AND v.x = bins.lo)) AND v.x <= bins.hi
GROUP BY bin, lo, hi ORDER BY bin"""

ANNUITY_DECILES_SQL = "WITH " + CLIENT_FEATURES_SQL + _DECILE_EDGES_SQL + """
SELECT f.SK_ID_CURR, f.avg_annuity_prev, bins.bin, bins.lo, bins.hi,
       CASE WHEN bins.bin IS NOT NULL THEN
         '(' || CAST(CAST(round(bins.lo, 9) AS DECIMAL(38, 3)) AS VARCHAR) || ', '
             || CAST(CAST(round(bins.hi, 9) AS DECIMAL(38, 3)) AS VARCHAR) || ']' END AS label
FROM features f LEFT JOIN bins
  ON (f.avg_annuity_prev > bins.lo OR (bins.bin = 0 AND f.avg_annuity_prev = bins.lo))
     AND f.avg_annuity_prev <= bins.hi
WHERE f.is_train"""


def null_counts_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application table: applicants without a kept refusal, and without any kept row."""
    t = Tables(spark, data_dir)
    feats = _clean_features(t)
    parts = []
    for name, apps in (("application_train", t.train), ("application_test", t.test)):
        j = apps.select(KEY).join(feats, KEY, "left")
        parts.append(j.agg(
            count_where(F.coalesce(F.col("n_prev_refusals"), F.lit(0)) == 0).alias("n_no_refusal"),
            count_where(F.col("avg_annuity_prev").isNull()).alias("n_no_annuity"),
        ).select(F.lit(name).alias("table_name"), "n_no_refusal", "n_no_annuity"))
    return parts[0].unionByName(parts[1])


NULL_COUNTS_AFTER_JOIN_SQL = "WITH " + CLEAN_SQL + """,
f AS (SELECT SK_ID_CURR, count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS r, avg(AMT_ANNUITY) AS a
      FROM clean GROUP BY SK_ID_CURR)
SELECT 'application_train' AS table_name,
       count(*) FILTER (WHERE coalesce(f.r, 0) = 0) AS n_no_refusal,
       count(*) FILTER (WHERE f.a IS NULL) AS n_no_annuity
FROM application_train t LEFT JOIN f USING (SK_ID_CURR)
UNION ALL
SELECT 'application_test', count(*) FILTER (WHERE coalesce(f.r, 0) = 0), count(*) FILTER (WHERE f.a IS NULL)
FROM application_test t LEFT JOIN f USING (SK_ID_CURR)"""


def feature_definition_diff(spark: SparkSession, data_dir: str, rel_tol: float = 1e-9) -> DataFrame:
    """Applicants whose cleaned-history and raw-history features differ.

    Both definitions come from one aggregation over the history: the cleaning
    predicate becomes a condition inside the aggregates.
    """
    t = Tables(spark, data_dir)
    prev = t.prev.select(KEY, "AMT_ANNUITY", "DAYS_DECISION", "NAME_CONTRACT_STATUS")
    _, cap = cleaning.annuity_cap(prev)
    keep = cleaning.keep_condition(cap)
    refused = F.col("NAME_CONTRACT_STATUS") == "Refused"
    a = F.col("AMT_ANNUITY")
    both = prev.groupBy(KEY).agg(
        count_where(keep & refused).alias("refusals_clean"),
        count_where(refused).alias("refusals_raw"),
        F.avg(F.when(keep, a)).alias("avg_annuity_clean"),
        F.avg(F.when(a > 0, a)).alias("avg_annuity_raw"),
    )
    apps = t.applicants().select(KEY)
    j = features.attach(apps, both, {"refusals_clean": 0, "refusals_raw": 0})
    c, r = F.col("avg_annuity_clean"), F.col("avg_annuity_raw")
    differs = (
        (F.col("refusals_clean") != F.col("refusals_raw"))
        | (c.isNull() != r.isNull())
        | (F.abs(c - r) > F.lit(rel_tol) * F.greatest(F.abs(c), F.abs(r)))
    )
    return j.where(F.coalesce(differs, F.lit(False))).select(
        KEY, "refusals_clean", "refusals_raw", "avg_annuity_clean", "avg_annuity_raw")


FEATURE_DEFINITION_DIFF_SQL = "WITH " + CLIENT_FEATURES_SQL + """,
raw AS (SELECT SK_ID_CURR, count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS r,
               avg(AMT_ANNUITY) FILTER (WHERE AMT_ANNUITY > 0) AS a
        FROM prev GROUP BY SK_ID_CURR),
j AS (SELECT features.SK_ID_CURR, n_prev_refusals AS refusals_clean, coalesce(raw.r, 0) AS refusals_raw,
             avg_annuity_prev AS avg_annuity_clean, raw.a AS avg_annuity_raw
      FROM features LEFT JOIN raw USING (SK_ID_CURR))
SELECT * FROM j
WHERE refusals_clean <> refusals_raw
   OR (avg_annuity_clean IS NULL) <> (avg_annuity_raw IS NULL)
   OR abs(avg_annuity_clean - avg_annuity_raw) > 1e-9 * greatest(abs(avg_annuity_clean), abs(avg_annuity_raw))"""


# ---------------------------------------------------------------- bureau and behaviour

def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: external credits, active credits, total credit and total debt."""
    t = Tables(spark, data_dir)
    out = features.bureau_features(t.applicants().select(KEY), t.bureau)
    return out.select(KEY, "n_credits", "n_active", "total_credit", "total_debt")


BUREAU_FEATURES_SQL = "WITH " + APPLICANTS_SQL + """,
b AS (SELECT SK_ID_CURR, count(*) AS n, count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS a,
             sum(CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END) AS c,
             sum(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) AS d
      FROM bureau GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR, coalesce(b.n, 0) AS n_credits, coalesce(b.a, 0) AS n_active,
       b.c AS total_credit, b.d AS total_debt
FROM applicants LEFT JOIN b USING (SK_ID_CURR)"""


def credit_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: days since the earliest in-range bureau credit or past decision."""
    t = Tables(spark, data_dir)
    return features.history_length(t.applicants().select(KEY), t.prev, t.bureau).select(KEY, "history_days")


CREDIT_HISTORY_LENGTH_SQL = "WITH " + APPLICANTS_SQL + """,
d AS (SELECT SK_ID_CURR, DAYS_CREDIT AS d FROM bureau UNION ALL
      SELECT SK_ID_CURR, DAYS_DECISION FROM previous_application),
m AS (SELECT SK_ID_CURR, -min(d) AS h FROM d WHERE d BETWEEN -30000 AND 0 GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR, CAST(m.h AS BIGINT) AS history_days FROM applicants LEFT JOIN m USING (SK_ID_CURR)"""


def prior_default_signals(spark: SparkSession, data_dir: str, overdue_days: int = 90) -> DataFrame:
    """Per applicant: external credits overdue at least 90 days, a flag, the worst days overdue."""
    t = Tables(spark, data_dir)
    out = features.default_signals(t.applicants().select(KEY), t.bureau, overdue_days)
    return out.select(KEY, "n_overdue_90", "has_overdue_90", "max_days_overdue")


PRIOR_DEFAULT_SIGNALS_SQL = "WITH " + APPLICANTS_SQL + """,
b AS (SELECT SK_ID_CURR, count(*) FILTER (WHERE CREDIT_DAY_OVERDUE >= 90) AS n,
             max(CREDIT_DAY_OVERDUE) AS m FROM bureau GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR, coalesce(b.n, 0) AS n_overdue_90, coalesce(b.n, 0) > 0 AS has_overdue_90,
       CAST(b.m AS BIGINT) AS max_days_overdue
FROM applicants LEFT JOIN b USING (SK_ID_CURR)"""


def loan_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant over raw history: applications, approval and refusal rates, days since the latest."""
    t = Tables(spark, data_dir)
    out = features.loan_behavior(t.applicants().select(KEY), t.prev)
    return out.select(KEY, "n_applications", "approval_rate", "refusal_rate", "days_since_last")


LOAN_BEHAVIOR_SQL = "WITH " + APPLICANTS_SQL + """,
p AS (SELECT SK_ID_CURR, count(*) AS n,
             count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS a,
             count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS r,
             max(DAYS_DECISION) FILTER (WHERE DAYS_DECISION BETWEEN -30000 AND 0) AS last
      FROM previous_application GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR, coalesce(p.n, 0) AS n_applications, p.a / p.n AS approval_rate,
       p.r / p.n AS refusal_rate, CAST(-p.last AS BIGINT) AS days_since_last
FROM applicants LEFT JOIN p USING (SK_ID_CURR)"""


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: credit, annuity and external debt relative to income; annuity to credit."""
    t = Tables(spark, data_dir)
    cols = [KEY, "AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL"]
    apps = t.train.select(*cols).unionByName(t.test.select(*cols))
    return features.ratio_features(apps, t.bureau)


_APP_AMOUNTS_SQL = """apps AS (
  SELECT SK_ID_CURR, AMT_CREDIT, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
         AMT_INCOME_TOTAL FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, AMT_CREDIT, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END, AMT_INCOME_TOTAL
  FROM application_test)"""

RATIO_FEATURES_SQL = "WITH " + _APP_AMOUNTS_SQL + """,
b AS (SELECT SK_ID_CURR, sum(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) AS d
      FROM bureau GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR, AMT_CREDIT / nullif(AMT_INCOME_TOTAL, 0) AS credit_income,
       AMT_ANNUITY / nullif(AMT_INCOME_TOTAL, 0) AS annuity_income,
       AMT_ANNUITY / nullif(AMT_CREDIT, 0) AS annuity_credit,
       b.d / nullif(AMT_INCOME_TOTAL, 0) AS debt_income
FROM apps LEFT JOIN b USING (SK_ID_CURR)"""


def trailing_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: applications and refusals in the last 365 and 730 days, and the
    mean positive annuity of the last 365 days; one aggregation for all windows."""
    t = Tables(spark, data_dir)
    out = features.trailing_window_features(t.applicants().select(KEY), t.prev)
    return out.select(KEY, "n_apps_365", "n_refused_365", "n_apps_730", "n_refused_730", "avg_annuity_365")


TRAILING_WINDOW_FEATURES_SQL = "WITH " + PREV_SQL + ",\n" + APPLICANTS_SQL + """,
p AS (SELECT SK_ID_CURR,
        count(*) FILTER (WHERE DAYS_DECISION BETWEEN -365 AND 0) AS a365,
        count(*) FILTER (WHERE DAYS_DECISION BETWEEN -365 AND 0 AND NAME_CONTRACT_STATUS = 'Refused') AS r365,
        count(*) FILTER (WHERE DAYS_DECISION BETWEEN -730 AND 0) AS a730,
        count(*) FILTER (WHERE DAYS_DECISION BETWEEN -730 AND 0 AND NAME_CONTRACT_STATUS = 'Refused') AS r730,
        avg(AMT_ANNUITY) FILTER (WHERE DAYS_DECISION BETWEEN -365 AND 0 AND AMT_ANNUITY > 0) AS m365
      FROM prev GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR, coalesce(a365, 0) AS n_apps_365, coalesce(r365, 0) AS n_refused_365,
       coalesce(a730, 0) AS n_apps_730, coalesce(r730, 0) AS n_refused_730, m365 AS avg_annuity_365
FROM applicants LEFT JOIN p USING (SK_ID_CURR)"""


def full_client_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One model-ready row per applicant with history, bureau and ratio features.

    Two aggregations (one over each history table, every feature a conditional
    aggregate of the same pass) and two left joins onto the applicants. Writes
    ``features/client_features`` under the layer root and returns it read back.
    """
    t = Tables(spark, data_dir)
    prev = t.prev.select(KEY, "AMT_ANNUITY", "DAYS_DECISION", "NAME_CONTRACT_STATUS")
    _, cap = cleaning.annuity_cap(prev)
    keep = cleaning.keep_condition(cap)
    s, d, a = F.col("NAME_CONTRACT_STATUS"), F.col("DAYS_DECISION"), F.col("AMT_ANNUITY")
    in_range = d.between(-30000, 0)
    p = prev.groupBy(KEY).agg(
        count_where(keep & (s == "Refused")).alias("n_prev_refusals"),
        F.avg(F.when(keep, a)).alias("avg_annuity_prev"),
        F.count(F.lit(1)).alias("n_applications"),
        count_where(s == "Refused").alias("__refused"),
        F.max(F.when(in_range, d)).alias("__last"),
        F.min(F.when(in_range, d)).alias("__first_prev"),
    )
    bd = F.col("DAYS_CREDIT")
    b = t.bureau.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_credits"),
        count_where(F.col("CREDIT_ACTIVE") == "Active").alias("n_active"),
        F.sum("AMT_CREDIT_SUM").alias("total_credit"),
        F.sum("AMT_CREDIT_SUM_DEBT").alias("total_debt"),
        count_where(F.col("CREDIT_DAY_OVERDUE") >= 90).alias("n_overdue_90"),
        F.max("CREDIT_DAY_OVERDUE").cast("long").alias("max_days_overdue"),
        F.min(F.when(bd.between(-30000, 0), bd)).alias("__first_bureau"),
    )
    cols = [KEY, "AMT_CREDIT", "AMT_INCOME_TOTAL"]
    apps = (t.train.select(*cols, F.lit(True).alias("is_train"))
            .unionByName(t.test.select(*cols, F.lit(False).alias("is_train"))))
    j = apps.join(p, KEY, "left").join(b, KEY, "left")
    first = F.least(F.col("__first_prev"), F.col("__first_bureau"))
    out = j.select(
        KEY, "is_train",
        F.coalesce(F.col("n_prev_refusals"), F.lit(0)).cast("long").alias("n_prev_refusals"),
        "avg_annuity_prev",
        F.coalesce(F.col("n_credits"), F.lit(0)).cast("long").alias("n_credits"),
        F.coalesce(F.col("n_active"), F.lit(0)).cast("long").alias("n_active"),
        "total_credit", "total_debt",
        (-first).cast("long").alias("history_days"),
        F.coalesce(F.col("n_overdue_90"), F.lit(0)).cast("long").alias("n_overdue_90"),
        "max_days_overdue",
        F.coalesce(F.col("n_applications"), F.lit(0)).cast("long").alias("n_applications"),
        (F.col("__refused") / F.col("n_applications")).alias("refusal_rate"),
        (-F.col("__last")).cast("long").alias("days_since_last"),
        safe_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL").alias("credit_income"),
        safe_ratio("total_debt", "AMT_INCOME_TOTAL").alias("debt_income"),
    )
    root = root or run_folder(spark, "layers")
    path = layers.write_layer(out, root, "features", "client_features")
    return spark.read.parquet(path)


def default_rate_by_bureau_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of training applicants by external overdue group."""
    t = Tables(spark, data_dir)
    j = t.train.select(KEY, "TARGET").join(features.overdue_summary(t.bureau), KEY, "left")
    group = (F.when(F.col("n_overdue_90").isNull(), F.lit("no_bureau"))
             .when(F.col("n_overdue_90") > 0, F.lit("overdue_90")).otherwise(F.lit("not_overdue")))
    return profiling.event_rate(j.withColumn("overdue_group", group), "TARGET", by=["overdue_group"])


DEFAULT_RATE_BY_BUREAU_OVERDUE_SQL = """
WITH b AS (SELECT SK_ID_CURR, count(*) FILTER (WHERE CREDIT_DAY_OVERDUE >= 90) AS n FROM bureau GROUP BY SK_ID_CURR)
SELECT CASE WHEN b.n IS NULL THEN 'no_bureau' WHEN b.n > 0 THEN 'overdue_90' ELSE 'not_overdue' END AS overdue_group,
       count(TARGET) AS n, avg(TARGET) AS default_rate
FROM application_train LEFT JOIN b USING (SK_ID_CURR) GROUP BY 1"""


def bureau_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of external credits per credit state."""
    return profiling.distribution(Tables(spark, data_dir).bureau, "CREDIT_ACTIVE", "credit_count")


BUREAU_STATUS_DISTRIBUTION_SQL = """
SELECT CREDIT_ACTIVE, count(*) AS credit_count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percentage
FROM bureau GROUP BY CREDIT_ACTIVE"""


def orphan_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows (and clients) whose client is in neither application table.

    Rows are first counted per client (partial aggregation absorbs hot
    clients), so the anti-join compares unique keys on both sides.
    """
    t = Tables(spark, data_dir)
    apps = t.applicants().select(KEY)
    parts = []
    for name, hist in (("previous_application", t.prev), ("bureau", t.bureau)):
        per_client = hist.groupBy(KEY).agg(F.count(F.lit(1)).alias("__n"))
        orphans = per_client.join(apps, KEY, "left_anti")
        parts.append(orphans.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_clients"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_clients"))
    return parts[0].unionByName(parts[1])


ORPHAN_HISTORY_ROWS_SQL = "WITH " + APPLICANTS_SQL + """
SELECT 'previous_application' AS table_name, count(*) AS n_rows, count(DISTINCT SK_ID_CURR) AS n_clients
FROM previous_application WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applicants)
UNION ALL
SELECT 'bureau', count(*), count(DISTINCT SK_ID_CURR)
FROM bureau WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applicants)"""


FULL_CLIENT_FEATURES_SQL = "WITH " + CLEAN_SQL + """,
apps AS (SELECT SK_ID_CURR, true AS is_train, AMT_CREDIT, AMT_INCOME_TOTAL FROM application_train
         UNION ALL SELECT SK_ID_CURR, false, AMT_CREDIT, AMT_INCOME_TOTAL FROM application_test),
f AS (SELECT SK_ID_CURR, count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS r, avg(AMT_ANNUITY) AS a
      FROM clean GROUP BY SK_ID_CURR),
p AS (SELECT SK_ID_CURR, count(*) AS n, count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS r,
             max(DAYS_DECISION) FILTER (WHERE DAYS_DECISION BETWEEN -30000 AND 0) AS last
      FROM previous_application GROUP BY SK_ID_CURR),
b AS (SELECT SK_ID_CURR, count(*) AS n, count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS a,
             sum(CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END) AS c,
             sum(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) AS d,
             count(*) FILTER (WHERE CREDIT_DAY_OVERDUE >= 90) AS o, max(CREDIT_DAY_OVERDUE) AS m
      FROM bureau GROUP BY SK_ID_CURR),
d AS (SELECT SK_ID_CURR, DAYS_CREDIT AS d FROM bureau UNION ALL
      SELECT SK_ID_CURR, DAYS_DECISION FROM previous_application),
h AS (SELECT SK_ID_CURR, -min(d) AS h FROM d WHERE d BETWEEN -30000 AND 0 GROUP BY SK_ID_CURR)
SELECT apps.SK_ID_CURR, is_train, coalesce(f.r, 0) AS n_prev_refusals, f.a AS avg_annuity_prev,
       coalesce(b.n, 0) AS n_credits, coalesce(b.a, 0) AS n_active, b.c AS total_credit, b.d AS total_debt,
       CAST(h.h AS BIGINT) AS history_days, coalesce(b.o, 0) AS n_overdue_90, CAST(b.m AS BIGINT) AS max_days_overdue,
       coalesce(p.n, 0) AS n_applications, p.r / p.n AS refusal_rate, CAST(-p.last AS BIGINT) AS days_since_last,
       AMT_CREDIT / nullif(AMT_INCOME_TOTAL, 0) AS credit_income, b.d / nullif(AMT_INCOME_TOTAL, 0) AS debt_income
FROM apps LEFT JOIN f USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR)
     LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN h USING (SK_ID_CURR)"""


# ---------------------------------------------------------------- repayments and open credits

def instalment_lateness_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: instalments, share paid late, mean days late and total left unpaid."""
    t = Tables(spark, data_dir)
    return features.instalment_lateness(t.applicants().select(KEY), t.instalments)


INSTALMENT_LATENESS_SQL = "WITH " + APPLICANTS_SQL + """,
i AS (SELECT *, DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS delay,
             AMT_INSTALMENT - CASE WHEN AMT_PAYMENT IS NULL OR isnan(AMT_PAYMENT) THEN 0 ELSE AMT_PAYMENT END AS short
      FROM installments_payments)
SELECT SK_ID_CURR, count(i.SK_ID_PREV) AS n_instalments,
       count(*) FILTER (WHERE delay > 0) / nullif(count(i.SK_ID_PREV), 0) AS late_share,
       avg(delay) FILTER (WHERE delay > 0) AS mean_days_late,
       CASE WHEN count(i.SK_ID_PREV) > 0 THEN coalesce(sum(short) FILTER (WHERE short > 0), 0) END AS total_shortfall
FROM applicants LEFT JOIN i USING (SK_ID_CURR) GROUP BY SK_ID_CURR"""


def late_payment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: how often past loans fell behind and the longest run of late instalments."""
    t = Tables(spark, data_dir)
    return features.attach(t.applicants().select(KEY), features.late_run_summary(t.instalments))


LATE_PAYMENT_RUNS_SQL = "WITH " + APPLICANTS_SQL + """,
i AS (SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER AS no,
             bool_or(coalesce(DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT, DAYS_INSTALMENT < 0)) AS late
      FROM installments_payments GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR, SK_ID_PREV ORDER BY no)
                     - row_number() OVER (PARTITION BY SK_ID_CURR, SK_ID_PREV, late ORDER BY no) AS island FROM i),
runs AS (SELECT SK_ID_CURR, count(*) FILTER (WHERE late) AS length FROM numbered GROUP BY SK_ID_CURR, SK_ID_PREV, late, island),
f AS (SELECT SK_ID_CURR, count(*) FILTER (WHERE length > 0) AS n_late_runs, max(length) AS longest_late_run FROM runs GROUP BY SK_ID_CURR)
SELECT applicants.SK_ID_CURR, n_late_runs, longest_late_run FROM applicants LEFT JOIN f USING (SK_ID_CURR)"""


def peak_open_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: the most external credits open at once, the last such day and the largest amount open at once."""
    t = Tables(spark, data_dir)
    return features.attach(t.applicants().select(KEY), features.peak_open_summary(t.bureau), {"max_open": 0})


# Stated day by day: every applicant's credits that are open on each day on which one of them opens or ends.
PEAK_OPEN_CREDITS_SQL = "WITH " + APPLICANTS_SQL + """,
b AS (SELECT SK_ID_CURR, DAYS_CREDIT AS lo,
             least(0, CASE WHEN DAYS_ENDDATE_FACT IS NULL OR isnan(DAYS_ENDDATE_FACT)
                           THEN CASE WHEN CREDIT_ACTIVE = 'Closed' THEN DAYS_CREDIT ELSE 0 END
                           ELSE CAST(DAYS_ENDDATE_FACT AS BIGINT) END) AS hi,
             CASE WHEN AMT_CREDIT_SUM IS NULL OR isnan(AMT_CREDIT_SUM) THEN 0 ELSE AMT_CREDIT_SUM END AS amount
      FROM bureau WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM applicants)),
days AS (SELECT SK_ID_CURR, lo AS day FROM b WHERE lo <= hi UNION SELECT SK_ID_CURR, hi FROM b WHERE lo <= hi),
counted AS (SELECT SK_ID_CURR, day, count(*) AS n, sum(amount) AS amount
            FROM days JOIN b USING (SK_ID_CURR) WHERE day BETWEEN lo AND hi GROUP BY ALL),
f AS (SELECT SK_ID_CURR, max(n) AS max_open, max(amount) AS max_open_amount FROM counted GROUP BY SK_ID_CURR),
p AS (SELECT SK_ID_CURR, max(day) AS last_peak_day FROM counted JOIN f USING (SK_ID_CURR) WHERE n = max_open GROUP BY SK_ID_CURR)
SELECT applicants.SK_ID_CURR, coalesce(max_open, 0) AS max_open, last_peak_day, max_open_amount
FROM applicants LEFT JOIN f USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR)"""
