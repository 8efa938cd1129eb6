"""Jobs over served scores and the outcomes that follow them: what was known, how right the scores were.

Served scores lie in ``scored_applications``, one row per applicant; labels land
months later in ``loan_outcomes``.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import count_where
from riskframe.operators import features
from riskframe.operators.ordering import prefix_sums
from riskframe.session import written
from riskframe.sources.tables import Tables

KEY = "SK_ID_CURR"


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored applicant with the loan history and external credits that had landed when it was scored."""
    t = Tables(spark, data_dir)
    annuity = F.col("AMT_ANNUITY")
    past = [count_where(F.col("NAME_CONTRACT_STATUS") == "Refused").alias("n_prev_refusals"),
            F.avg(F.when(annuity > 0, annuity)).alias("avg_annuity_prev")]
    credits = [F.count(F.lit(1)).alias("n_credits"), count_where(F.col("CREDIT_ACTIVE") == "Active").alias("n_active"),
               F.sum("AMT_CREDIT_SUM_DEBT").alias("total_debt")]
    known = features.known_by(t.scored.select(KEY, "LOAD_TS"), t.prev, past)
    return features.known_by(known, t.bureau, credits).fillna(0, ["n_prev_refusals", "n_credits", "n_active"]).select(
        KEY, "LOAD_TS", "n_prev_refusals", "avg_annuity_prev", "n_credits", "n_active", "total_debt")


POINT_IN_TIME_FEATURES_SQL = """
SELECT s.SK_ID_CURR, s.LOAD_TS,
       (SELECT count(*) FROM previous_application p
        WHERE p.SK_ID_CURR = s.SK_ID_CURR AND p.LOAD_TS <= s.LOAD_TS AND NAME_CONTRACT_STATUS = 'Refused') AS n_prev_refusals,
       (SELECT avg(AMT_ANNUITY) FROM previous_application p
        WHERE p.SK_ID_CURR = s.SK_ID_CURR AND p.LOAD_TS <= s.LOAD_TS AND AMT_ANNUITY > 0 AND NOT isnan(AMT_ANNUITY)) AS avg_annuity_prev,
       (SELECT count(*) FROM bureau b WHERE b.SK_ID_CURR = s.SK_ID_CURR AND b.LOAD_TS <= s.LOAD_TS) AS n_credits,
       (SELECT count(*) FROM bureau b
        WHERE b.SK_ID_CURR = s.SK_ID_CURR AND b.LOAD_TS <= s.LOAD_TS AND CREDIT_ACTIVE = 'Active') AS n_active,
       (SELECT sum(AMT_CREDIT_SUM_DEBT) FROM bureau b
        WHERE b.SK_ID_CURR = s.SK_ID_CURR AND b.LOAD_TS <= s.LOAD_TS AND NOT isnan(AMT_CREDIT_SUM_DEBT)) AS total_debt
FROM scored_applications s"""


def labelled_scores(t: Tables) -> DataFrame:
    """PD and TARGET of every applicant with a served score and an outcome."""
    return t.scored.where(F.col("PD").isNotNull()).select(KEY, "PD").join(t.outcomes.select(KEY, "TARGET"), KEY)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served scores with the default rate observed at that score, never falling as scores rise.

    Isotonic regression: neighbouring scores whose default rates would fall are
    pooled until none does. Labels are added up per distinct score, pooled within
    ranges of scores in parallel, and only the pooled blocks are merged. Between
    two observed scores the correction is linear, beyond them constant. It is NULL
    for missing scores and as long as nobody has an outcome.
    """
    t = Tables(spark, data_dir)
    per_score = written(labelled_scores(t).groupBy("PD").agg(
        F.avg("TARGET").alias("rate"), F.count(F.lit(1)).cast("double").alias("n")), "labelled-scores")
    scored = t.scored.select(KEY, "PD")
    if per_score.isEmpty():
        return scored.withColumn("calibrated_pd", F.lit(None).cast("double"))
    correction = IsotonicRegression(featuresCol="PD", labelCol="rate", weightCol="n", predictionCol="calibrated_pd").fit(per_score)
    known = correction.transform(scored.where(F.col("PD").isNotNull()))
    return known.unionByName(scored.where(F.col("PD").isNull()).withColumn("calibrated_pd", F.lit(None).cast("double")))


def approval_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every served score as a cut-off: whom it would have approved, and how many of those defaulted."""
    per_score = labelled_scores(Tables(spark, data_dir)).groupBy(F.col("PD").alias("cutoff")).agg(
        F.count(F.lit(1)).alias("n"), count_where(F.col("TARGET") == 1).alias("bad"))
    per_score = written(per_score, "scores-with-outcomes")
    below = prefix_sums(per_score, "cutoff", weight="n", out="n_below")
    below = prefix_sums(below, "cutoff", weight="bad", out="bad_below")
    approved = below.withColumn("n_approved", F.col("n_below") + F.col("n")).withColumn("bad_approved", F.col("bad_below") + F.col("bad"))
    everyone, bad = per_score.agg(F.sum("n")).scalar(), per_score.agg(F.sum("bad")).scalar()
    good = everyone - bad
    return approved.select(
        "cutoff", "n_approved", (F.col("n_approved") / everyone).alias("approval_rate"),
        (F.col("bad_approved") / F.col("n_approved")).alias("default_rate"),
        F.try_divide(bad - F.col("bad_approved"), bad).alias("refused_defaulters"),
        F.try_divide(good - (F.col("n_approved") - F.col("bad_approved")), good).alias("refused_others"))


APPROVAL_CUTOFFS_SQL = """
WITH labelled AS (
  SELECT PD, TARGET = 1 AS bad FROM scored_applications JOIN loan_outcomes USING (SK_ID_CURR) WHERE PD IS NOT NULL AND NOT isnan(PD)),
totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE bad) AS n_bad FROM labelled),
cuts AS (SELECT DISTINCT PD AS cutoff FROM labelled)
SELECT cutoff, count(*) AS n_approved, count(*) / any_value(n) AS approval_rate, count(*) FILTER (WHERE bad) / count(*) AS default_rate,
       (any_value(n_bad) - count(*) FILTER (WHERE bad)) / nullif(any_value(n_bad), 0) AS refused_defaulters,
       (any_value(n - n_bad) - count(*) FILTER (WHERE NOT bad)) / nullif(any_value(n - n_bad), 0) AS refused_others
FROM cuts JOIN labelled ON PD <= cutoff, totals GROUP BY cutoff"""
