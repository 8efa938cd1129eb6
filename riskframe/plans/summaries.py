"""Small stored summaries of the loan history that answer questions about any period.

Each landing month has one row: how many annuities landed, a sketch of their
distribution and a sketch of the clients. Both sketches have a bounded size
and can be merged, so a period needs its months' rows and no history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import run_folder
from riskframe.sources.files import exists
from riskframe.sources.tables import Tables

#: Size of the annuity sketch: ranks are off by about 0.02 % of the rows. Size of the client sketch: counts are off by about 0.8 %.
RANK_SIZE, CLIENT_SIZE = 32_768, 14
QUANTILES = {"median_annuity": 0.5, "high_annuity": 0.999}
STORED = "n_rows bigint, n_annuities bigint, annuities binary, clients binary, load_month date"


def stored_summaries(spark: SparkSession, store: str) -> DataFrame:
    """One row per summarised landing month."""
    return spark.read.schema(STORED).parquet(store) if exists(spark, f"{store}/load_month=*") else spark.createDataFrame([], STORED)


def renew_summaries(history: DataFrame, store: str) -> list:
    """Summarise the landing months that are new or have had further rows; returns these months."""
    spark = history.sparkSession
    rows = history.select("SK_ID_CURR", "AMT_ANNUITY", F.trunc(F.to_date("LOAD_TS"), "month").alias("load_month"))
    known = {r["load_month"]: r["n_rows"] for r in stored_summaries(spark, store).select("load_month", "n_rows").collect()}
    months = [r["load_month"] for r in rows.groupBy("load_month").count().collect() if known.get(r["load_month"]) != r["count"]]
    if months:
        rows.where(F.col("load_month").isin(months)).groupBy("load_month").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count("AMT_ANNUITY").alias("n_annuities"),
            F.kll_sketch_agg_double("AMT_ANNUITY", RANK_SIZE).alias("annuities"), F.hll_sketch_agg("SK_ID_CURR", CLIENT_SIZE).alias("clients"),
        ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_month").parquet(store)
    return sorted(months)


def summarise_periods(summaries: DataFrame) -> DataFrame:
    """Annuity count and quantiles and client count of every period of whole months, from the summaries alone."""
    months = sorted(r["load_month"] for r in summaries.select("load_month").collect())
    first = F.explode(F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<date>"))
    last = F.explode(F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<date>"))
    # Each month's summary goes to the periods that contain it.
    placed = summaries.withColumn("from_month", first).where("from_month <= load_month").withColumn("to_month", last).where("to_month >= load_month")
    merged = placed.groupBy("from_month", "to_month").agg(
        F.sum("n_annuities").alias("n_annuities"), F.kll_merge_agg_double("annuities").alias("annuities"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("n_clients"))
    quantiles = [F.when(F.col("n_annuities") > 0, F.kll_sketch_get_quantile_double("annuities", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    return merged.select("from_month", "to_month", "n_annuities", *quantiles, "n_clients")


def stored_column_sketches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the monthly summaries of the loan history up to date and answer every period from them."""
    store = f"{root or run_folder(spark, 'summaries')}/history_by_month"
    renew_summaries(Tables(spark, data_dir).prev, store)
    return summarise_periods(stored_summaries(spark, store))
