"""Risk reports over a probability of default (PD): ranking, top-k, bands, tiers.

The functions take any frame with an id and a PD column. The registered jobs
apply them to a model-free stand-in score built from the training table, so
the reports can be checked exactly; :mod:`riskframe.plans.modeling` applies
the same ranking to model scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import standin_pd
from riskframe.operators.ordering import rank_desc
from riskframe.sources.tables import Tables

KEY = "SK_ID_CURR"

# The stand-in PD in DuckDB SQL.
STANDIN_SQL = """scored AS (
  SELECT SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE,
         floor((1 - coalesce(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END, 0.5)) * 200) / 500 AS pd
  FROM application_train)"""


def standin_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applicants with the stand-in PD (see :func:`standin_pd`)."""
    train = Tables(spark, data_dir).train
    return train.select(KEY, "TARGET", "NAME_CONTRACT_TYPE", standin_pd().alias("pd"))


def rank_by_risk(scored: DataFrame, pd: str = "pd", out: str = "risk_rank") -> DataFrame:
    """Add ``out`` = 1 + rows with a strictly larger PD (ties share a rank)."""
    return rank_desc(scored, pd, out=out)


def top_k_by_risk(scored: DataFrame, k: int = 100, pd: str = "pd", out: str = "risk_rank") -> DataFrame:
    """Rows whose risk rank is at most ``k``, ties at the cut included.

    The k-th largest PD comes from a bounded top-k (``orderBy().limit(k)``:
    k rows per partition, then k rows in total); every row at or above it is
    in the answer. Their ranks only need the distinct PDs among them, at most
    k values, so that table is small by construction and broadcast.
    """
    top = scored.select(pd).orderBy(F.desc(pd)).limit(k)
    cut = top.agg(F.min(pd)).scalar()
    kept = scored.where(F.col(pd) >= cut)
    counts = kept.groupBy(pd).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy(F.desc(pd)).rowsBetween(Window.unboundedPreceding, -1)
    # At most k distinct values.
    ranks = counts.select(pd, (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("long").alias(out))
    return kept.join(F.broadcast(ranks), pd)


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training applicant with its stand-in PD and risk rank, riskiest first."""
    ranked = rank_by_risk(standin_scores(spark, data_dir).select(KEY, "pd"))
    return ranked.select(KEY, "pd", "risk_rank")


RISK_RANKING_SQL = "WITH " + STANDIN_SQL + """
SELECT a.SK_ID_CURR, a.pd, CAST(1 + (SELECT count(*) FROM scored b WHERE b.pd > a.pd) AS BIGINT) AS risk_rank
FROM scored a"""


def top_risk_applicants(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` riskiest training applicants by stand-in PD, ties at the cut included."""
    top = top_k_by_risk(standin_scores(spark, data_dir).select(KEY, "pd"), k)
    return top.select(KEY, "pd", "risk_rank").orderBy("risk_rank", KEY)


TOP_RISK_APPLICANTS_SQL = "WITH " + STANDIN_SQL + """
SELECT SK_ID_CURR, pd, CAST(rank() OVER (ORDER BY pd DESC) AS BIGINT) AS risk_rank FROM scored
QUALIFY risk_rank <= 100 ORDER BY risk_rank, SK_ID_CURR"""


def pd_bands(scored: DataFrame, pd: str = "pd", bands: int = 10) -> DataFrame:
    """Applicants per equal PD band over [0, 1]; the last band includes 1; empty bands kept."""
    spark = scored.sparkSession
    b = F.least(F.floor(F.col(pd) * bands), F.lit(bands - 1)).cast("int")
    counts = scored.where(F.col(pd).isNotNull()).groupBy(b.alias("band")).agg(F.count(F.lit(1)).alias("n"))
    frame = spark.range(bands).select(
        F.col("id").cast("int").alias("band"),
        (F.col("id") / bands).alias("lo"), ((F.col("id") + 1) / bands).alias("hi"))
    return frame.join(counts, "band", "left").select(
        "band", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")).orderBy("band")


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applicants per band of stand-in PD."""
    return pd_bands(standin_scores(spark, data_dir))


RISK_DISTRIBUTION_SQL = "WITH " + STANDIN_SQL + """,
c AS (SELECT CAST(least(floor(pd * 10), 9) AS INTEGER) AS band, count(*) AS n FROM scored GROUP BY 1)
SELECT CAST(i AS INTEGER) AS band, i / 10 AS lo, (i + 1) / 10 AS hi, coalesce(c.n, 0) AS n
FROM range(10) t(i) LEFT JOIN c ON c.band = t.i ORDER BY band"""


def risk_tier(pd: str = "pd"):
    p = F.col(pd)
    return F.when(p < 0.1, F.lit("low")).when(p < 0.2, F.lit("medium")).otherwise(F.lit("high"))


def segments(scored: DataFrame, by: str = "NAME_CONTRACT_TYPE", pd: str = "pd", label: str = "TARGET") -> DataFrame:
    """Size, mean PD and observed default rate per risk tier and attribute."""
    return scored.groupBy(risk_tier(pd).alias("tier"), by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(pd).alias("mean_pd"),
        F.avg(F.col(label).cast("double")).alias("default_rate"),
    )


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stand-in risk tier and contract type: size, mean PD and default rate."""
    return segments(standin_scores(spark, data_dir))


RISK_SEGMENTS_SQL = "WITH " + STANDIN_SQL + """
SELECT CASE WHEN pd < 0.1 THEN 'low' WHEN pd < 0.2 THEN 'medium' ELSE 'high' END AS tier,
       NAME_CONTRACT_TYPE, count(*) AS n, avg(pd) AS mean_pd, avg(TARGET) AS default_rate
FROM scored GROUP BY ALL"""
