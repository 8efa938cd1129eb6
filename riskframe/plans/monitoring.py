"""Monitoring month by month: the landing history, and the scored applicants with the model's inputs.

For each landing month (of ``LOAD_TS``) the share of refusals, the share of
missing annuities, and the population stability index of the annuity
distribution against the whole history: bins are the exact decile bins of all
non-missing annuities ((lo, hi] between distinct edges, the first holding the
minimum) plus one bin for a missing annuity; shares are floored at 0.0001 and
psi = sum((q - p) * ln(q / p)). A month whose annuities drift from the rest
of the book shows a large psi before any model sees the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import count_where
from riskframe.operators.metrics import roc_auc
from riskframe.plans.applicants import decile_edges_by_feature, with_decile_bin
from riskframe.plans.client_features import assign_bins, decile_edges
from riskframe.plans.modeling import NOT_INPUTS, applicant_features
from riskframe.session import written
from riskframe.sources.tables import Tables

MISSING_BIN = -1


def history_drift_by_month(spark: SparkSession, data_dir: str, floor: float = 0.0001) -> DataFrame:
    """Per landing month: rows, refusal share, missing-annuity share and annuity psi."""
    prev = Tables(spark, data_dir).prev.select(
        F.to_date(F.date_trunc("month", F.col("LOAD_TS").cast("timestamp"))).alias("load_month"),
        "AMT_ANNUITY", "NAME_CONTRACT_STATUS")
    edges = decile_edges(prev, "AMT_ANNUITY")
    n_bins = max(1, len(edges) - 1) if edges else 0
    bins = [MISSING_BIN] + list(range(n_bins))
    binned = (assign_bins(prev, "AMT_ANNUITY", edges) if edges else prev.withColumn("bin", F.lit(None).cast("int")))
    binned = binned.withColumn("bin", F.coalesce(F.col("bin"), F.lit(MISSING_BIN)))
    # Baseline shares over the whole history: one small aggregation, at most 12 numbers.
    totals = binned.agg(F.count(F.lit(1)).alias("n"),
                        *[count_where(F.col("bin") == b).alias(f"b{i}") for i, b in enumerate(bins)]).first()
    n_all = totals["n"]
    ref = [max(totals[f"b{i}"] / n_all, floor) if n_all else floor for i in range(len(bins))]
    monthly = binned.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_where(F.col("NAME_CONTRACT_STATUS") == "Refused").alias("__ref"),
        *[count_where(F.col("bin") == b).alias(f"__b{i}") for i, b in enumerate(bins)],
    )
    terms = []
    for i, p in enumerate(ref):
        q = F.greatest(F.col(f"__b{i}") / F.col("n_rows"), F.lit(floor))
        terms.append((q - F.lit(p)) * F.log(q / F.lit(p)))
    psi = terms[0]
    for t in terms[1:]:
        psi = psi + t
    return monthly.select(
        "load_month", "n_rows",
        (F.col("__ref") / F.col("n_rows")).alias("refusal_share"),
        (F.col(f"__b{bins.index(MISSING_BIN)}") / F.col("n_rows")).alias("missing_annuity_share"),
        psi.alias("annuity_psi"),
    ).orderBy("load_month")


HISTORY_DRIFT_BY_MONTH_SQL = """
WITH p AS (SELECT CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS a, NAME_CONTRACT_STATUS AS s,
                  CAST(date_trunc('month', LOAD_TS) AS DATE) AS m FROM previous_application),
q AS (SELECT DISTINCT unnest(quantile_cont(a, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS e
      FROM p WHERE a IS NOT NULL),
e AS (SELECT list(e ORDER BY e) AS edges FROM q),
b AS (SELECT m, s, CASE WHEN a IS NULL THEN -1
                        ELSE greatest(least(len(list_filter(edges, lambda x: x < a)) - 1,
                                            greatest(len(edges) - 2, 0)), 0) END AS bin FROM p, e),
allbins AS (SELECT unnest(range(-1, greatest(len(edges) - 1, 1))) AS bin FROM e),
tot AS (SELECT bin, count(*) / (SELECT count(*) FROM b) AS share FROM b GROUP BY bin),
months AS (SELECT m, count(*) AS n, count(*) FILTER (WHERE s = 'Refused') AS r,
                  count(*) FILTER (WHERE bin = -1) AS miss FROM b GROUP BY m),
mc AS (SELECT m, bin, count(*) AS c FROM b GROUP BY m, bin),
grid AS (SELECT months.m, allbins.bin FROM months, allbins),
psi AS (SELECT grid.m,
               sum((greatest(coalesce(mc.c, 0) / months.n, 0.0001) - greatest(coalesce(tot.share, 0), 0.0001))
                   * ln(greatest(coalesce(mc.c, 0) / months.n, 0.0001) / greatest(coalesce(tot.share, 0), 0.0001)))
                 AS psi
        FROM grid JOIN months USING (m) LEFT JOIN mc USING (m, bin) LEFT JOIN tot USING (bin) GROUP BY grid.m)
SELECT months.m AS load_month, months.n AS n_rows, months.r / months.n AS refusal_share,
       months.miss / months.n AS missing_annuity_share, psi.psi AS annuity_psi
FROM months JOIN psi USING (m) ORDER BY load_month"""


def _drift(p, q):
    """One bin's part of the population stability index."""
    return (q - p) * F.log(q / p)


def monthly_model_monitoring(spark: SparkSession, data_dir: str, floor: float = 0.0001) -> DataFrame:
    """Per landing month of scored applicants and model input: its drift from training, and how well the scores ranked.

    Numbers are binned by the deciles of the training values. Every training
    value of a category is a bin, all new values share one, and missing values are
    a bin of their own. ``auc`` follows once the month's labels arrive.
    """
    t = Tables(spark, data_dir)
    train = written(applicant_features(spark, data_dir, "application_train"), "monitored-training")
    scored = t.scored.select("SK_ID_CURR", "PD", F.trunc(F.to_date("LOAD_TS"), "month").alias("load_month"))
    test = written(applicant_features(spark, data_dir, "application_test").join(scored, "SK_ID_CURR"), "monitored-applicants")
    texts = [c for c, kind in train.dtypes if c not in NOT_INPUTS and kind == "string"]
    numbers = [c for c, _ in train.dtypes if c not in NOT_INPUTS and c not in texts]

    def long(rows: DataFrame, by: list[str], columns: list[str], kind: str) -> DataFrame:
        return rows.select(*by, *[F.col(c).cast(kind) for c in columns]).unpivot(by, columns, "feature", "value")

    edges = decile_edges_by_feature(long(train, [], numbers, "double"), numbers)

    def counted(rows: DataFrame, by: list[str]) -> DataFrame:
        binned = with_decile_bin(long(rows, by, numbers, "double"), edges).select(*by, "feature", F.nullif(F.col("bin"), F.lit(-1)).cast("string").alias("bin"))
        return binned.unionByName(long(rows, by, texts, "string").withColumnRenamed("value", "bin")).groupBy(*by, "feature", "bin").agg(F.count(F.lit(1)).alias("n"))

    n_train = F.lit(max(1, train.count()))
    known = written(counted(train, []).select("feature", "bin", F.greatest(F.col("n") / n_train, F.lit(floor)).alias("p")), "training-shares")
    # A bin without applicants in a month has the least share, so its part is the same in every month.
    absent = known.groupBy("feature").agg(F.sum(_drift(F.col("p"), F.lit(floor))).alias("absent"))

    sizes = test.groupBy("load_month").agg(F.count(F.lit(1)).alias("n_scored"))
    monthly = counted(test, ["load_month"]).alias("m").join(
        known.alias("k"), (F.col("m.feature") == F.col("k.feature")) & F.col("m.bin").eqNullSafe(F.col("k.bin")), "left")
    # Without a match the value is new; a missing value that training never lacked stays apart from those.
    monthly = monthly.groupBy("load_month", "m.feature", "k.p", F.when(F.col("k.p").isNotNull(), F.col("m.bin")).alias("bin"),
                              F.col("m.bin").isNull().alias("missing")).agg(F.sum("n").alias("n")).join(sizes, "load_month")
    share, p = F.greatest(F.col("n") / F.col("n_scored"), F.lit(floor)), F.coalesce("p", F.lit(floor))
    psi = monthly.groupBy("load_month", "feature", "n_scored").agg(F.sum(_drift(p, share) - _drift(p, F.lit(floor))).alias("present"))
    labelled = test.select("SK_ID_CURR", "PD", "load_month").join(t.outcomes.select("SK_ID_CURR", "TARGET"), "SK_ID_CURR")
    ranked = roc_auc(labelled, "TARGET", "PD", by=["load_month"]).select("load_month", F.col("n").alias("n_labelled"), "auc")
    return psi.join(absent, "feature").join(ranked, "load_month", "left").select(
        "load_month", "feature", "n_scored", (F.col("present") + F.col("absent")).alias("psi"),
        F.coalesce("n_labelled", F.lit(0)).cast("long").alias("n_labelled"), "auc")
