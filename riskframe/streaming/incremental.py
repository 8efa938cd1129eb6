"""Per-client history features kept current as history lands.

Landing times are cut into intervals of equal length. Each interval is one
Parquet partition with its sums per client: refusals, positive annuities and the
latest landing time. A run adds the intervals that are not stored yet and
renews the latest one, as more rows may have landed in it; all of them come from
one aggregation. The features of all clients are then the sums over all
intervals. Repeating or resuming a run replaces partitions and never adds to
them, so no row is skipped or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import count_where
from riskframe.session import run_folder
from riskframe.sources.files import listed
from riskframe.sources.tables import Tables

KEY = "SK_ID_CURR"
SUMS = "SK_ID_CURR bigint, n_refusals bigint, sum_annuity double, n_annuities bigint, last_load_ts timestamp_ntz, landed int"


def interval_of(ts: Column, days: int) -> Column:
    """Number of the interval of ``days`` days that a landing time falls into."""
    return F.floor(F.unix_date(F.to_date(ts)) / days).cast("int")


def stored_intervals(spark: SparkSession, store: str) -> list[int]:
    """The intervals with sums, in order. A partition appears as a whole or not at all."""
    return sorted(int(path.rsplit("=", 1)[1]) for path, _, _ in listed(spark, f"{store}/landed=*"))


def add_landed(spark: SparkSession, history: DataFrame, store: str, days: int = 30) -> list[int]:
    """Store the sums of all new intervals and renew the latest one; returns the intervals written."""
    rows = history.select(KEY, "NAME_CONTRACT_STATUS", "AMT_ANNUITY", "LOAD_TS", interval_of(F.col("LOAD_TS"), days).alias("landed"))
    stored = stored_intervals(spark, store)
    found = [r["landed"] for r in rows.select("landed").distinct().collect()]
    new = sorted(set(found).difference(stored[:-1]))
    if not new:
        return new
    first_day = dt.date(1970, 1, 1) + dt.timedelta(days=new[0] * days)
    annuity = F.col("AMT_ANNUITY")
    # The bound on the landing time reaches the scan, the list of intervals doesn't.
    sums = rows.where((F.col("LOAD_TS") >= F.lit(str(first_day)).cast("timestamp_ntz")) & F.col("landed").isin(new)).groupBy("landed", KEY).agg(
        count_where(F.col("NAME_CONTRACT_STATUS") == "Refused").alias("n_refusals"),
        F.sum(F.when(annuity > 0, annuity)).alias("sum_annuity"),
        count_where(annuity > 0).alias("n_annuities"),
        F.max("LOAD_TS").alias("last_load_ts"))
    sums.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("landed").parquet(store)
    return new


def current_features(spark: SparkSession, store: str) -> DataFrame:
    """Refusals, mean positive annuity and latest landing time of every client, over all intervals."""
    if not stored_intervals(spark, store):
        sums = spark.createDataFrame([], SUMS)
    else:
        sums = spark.read.schema(SUMS).parquet(store)
    return sums.groupBy(KEY).agg(
        F.sum("n_refusals").alias("n_prev_refusals"),
        F.try_divide(F.sum("sum_annuity"), F.sum("n_annuities")).alias("avg_annuity_prev"),
        F.max("last_load_ts").alias("last_load_ts"))


def incremental_feature_upsert(spark: SparkSession, data_dir: str, root: str | None = None, days: int = 30) -> DataFrame:
    """Per-client refusal count, mean positive annuity and latest landing time, brought up to date with what has landed."""
    store = f"{root or run_folder(spark, 'incremental')}/client_sums_of_{days}_days"
    add_landed(spark, Tables(spark, data_dir).prev, store, days)
    return current_features(spark, store)


# The final stored table, stated in DuckDB SQL over the whole history.
INCREMENTAL_FEATURE_UPSERT_SQL = """
SELECT SK_ID_CURR, count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS n_prev_refusals,
       avg(AMT_ANNUITY) FILTER (WHERE AMT_ANNUITY > 0 AND NOT isnan(AMT_ANNUITY)) AS avg_annuity_prev,
       max(LOAD_TS) AS last_load_ts
FROM previous_application GROUP BY SK_ID_CURR"""
