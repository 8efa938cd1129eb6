"""Structured Streaming jobs over the loan history as it lands.

The history is read with ``readStream`` (Parquet files appearing in a folder,
or one file). Every micro-batch is reduced to counts and sums per key, which
become one Parquet partition, ``batch=<id>``; a result is the total over all
partitions. Spark's checkpoint keeps the progress: a restarted query goes on
after the last finished micro-batch, and one that is processed again replaces its
own partition, so nothing is counted twice.

``availableNow`` runs process everything present and stop; the same queries
run unchanged with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import count_where, percent
from riskframe.operators import cleaning, features
from riskframe.operators.ordering import quantiles_of_counts
from riskframe.session import run_folder
from riskframe.sources.files import exists
from riskframe.sources.schemas import PREVIOUS_APPLICATION
from riskframe.sources.tables import Tables, nan_to_null, table_path

KEY = "SK_ID_CURR"


def stream_source(path: str) -> str:
    """A file-stream source path for a table stored as one file or as a folder.

    The file source watches folders; a one-character glob class on the last
    letter matches exactly the given file (or folder) and nothing else.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def history_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The history as a stream of Parquet files with the declared schema (NaN untouched)."""
    reader = spark.readStream.schema(PREVIOUS_APPLICATION)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def store_batches(stream: DataFrame, root: str, sums: dict[str, Callable[[DataFrame], DataFrame]], name: str) -> None:
    """Process what has landed since the last run: one partition of each table in ``sums`` per micro-batch."""

    def store(batch: DataFrame, batch_id: int) -> None:
        for table, reduced in sums.items():
            reduced(batch).write.mode("overwrite").parquet(f"{root}/{table}/batch={batch_id}")

    query = (stream.writeStream
             .option("checkpointLocation", f"{root}/checkpoint/{name}")
             .foreachBatch(store).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def collect_sums(spark: SparkSession, source: str, root: str, sums: dict[str, Callable[[DataFrame], DataFrame]],
                 name: str, files_per_batch: int | None = None) -> None:
    """As :func:`store_batches`, for the loan history."""
    store_batches(history_stream(spark, source, files_per_batch), root, sums, name)


def stored_sums(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """The sums of all micro-batches so far."""
    path = f"{root}/{table}"
    return spark.read.schema(schema).parquet(path).drop("batch") if exists(spark, f"{path}/batch=*") else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- refusal counts

def refusal_counts(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Refusals (status exactly Refused) per client, after taking in what has landed."""
    collect_sums(spark, source, root, {"refusals": features.refusal_counts}, "refusals", files_per_batch)
    stored = stored_sums(spark, root, "refusals", "SK_ID_CURR bigint, n_prev_refusals bigint")
    return stored.groupBy(KEY).agg(F.sum("n_prev_refusals").alias("n_prev_refusals"))


def stream_refusal_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refusals per client counted continuously over the history read as a stream."""
    return refusal_counts(spark, stream_source(table_path(data_dir, "previous_application")), root or run_folder(spark, "stream"))


# ---------------------------------------------------------------- status distribution

def stream_status_distribution(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Contract-status counts and percentages of the history maintained as rows stream in."""
    root = root or run_folder(spark, "stream")

    def counted(batch: DataFrame) -> DataFrame:
        return batch.groupBy("NAME_CONTRACT_STATUS").agg(F.count(F.lit(1)).alias("application_count"))

    collect_sums(spark, stream_source(table_path(data_dir, "previous_application")), root, {"statuses": counted}, "statuses")
    stored = stored_sums(spark, root, "statuses", "NAME_CONTRACT_STATUS string, application_count bigint")
    counts = stored.groupBy("NAME_CONTRACT_STATUS").agg(F.sum("application_count").alias("application_count"))
    total = counts.agg(F.sum("application_count")).scalar()
    return counts.select("NAME_CONTRACT_STATUS", "application_count", percent("application_count", total).alias("percentage"))


# ---------------------------------------------------------------- landing monitor

def stream_landing_monitor(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Landed history rows per landing day (UTC), with refusals and missing annuities.

    A row counts in the day it landed, however late it arrives.
    """
    root = root or run_folder(spark, "stream")
    a = F.col("AMT_ANNUITY")

    def daily(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.to_date("LOAD_TS").alias("load_date")).agg(
            F.count(F.lit(1)).alias("n_rows"), count_where(F.col("NAME_CONTRACT_STATUS") == "Refused").alias("n_refused"),
            count_where(a.isNull() | F.isnan(a)).alias("n_missing_annuity"))

    collect_sums(spark, stream_source(table_path(data_dir, "previous_application")), root, {"landing_days": daily}, "landing_days")
    stored = stored_sums(spark, root, "landing_days", "load_date date, n_rows bigint, n_refused bigint, n_missing_annuity bigint")
    return stored.groupBy("load_date").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_refused", "n_missing_annuity")])


# ---------------------------------------------------------------- client features

def clean_features(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None,
                   rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES) -> DataFrame:
    """Cleaned-history features of every client, after taking in what has landed.

    The cleaning cap is the exact 99.9th percentile of all annuities so far and
    moves with every row. So a micro-batch leaves what no cap can change: how often
    each annuity occurs, and per client and annuity the rows that pass all other
    rules. The cap and the features follow from these sums and are stored
    as ``client_features``; a micro-batch reads nothing but its own rows.
    """
    def rows(batch: DataFrame) -> DataFrame:
        return batch.select(KEY, nan_to_null(F.col(rules.annuity)).alias("annuity"), F.col(rules.days).alias("day"),
                            F.col(rules.status).alias("status")).where("annuity IS NOT NULL")

    def values(batch: DataFrame) -> DataFrame:
        return rows(batch).groupBy("annuity").agg(F.count(F.lit(1)).alias("n"))

    def eligible(batch: DataFrame) -> DataFrame:
        passes = (F.col("annuity") > 0) & F.col("day").between(rules.day_lo, rules.day_hi) & F.col("status").isin(*rules.statuses)
        return rows(batch).where(passes).groupBy(KEY, "annuity").agg(
            F.count(F.lit(1)).alias("n"), count_where(F.col("status") == "Refused").alias("n_refused"))

    collect_sums(spark, source, root, {"annuities": values, "eligible": eligible}, "client_features", files_per_batch)
    counts = stored_sums(spark, root, "annuities", "annuity double, n bigint").groupBy(F.col("annuity").alias("__rf_v")).agg(F.sum("n").alias("__rf_c"))
    cap = quantiles_of_counts(counts, [rules.quantile], []).first()
    kept = stored_sums(spark, root, "eligible", "SK_ID_CURR bigint, annuity double, n bigint, n_refused bigint")
    kept = kept.where(F.col("annuity") <= (cap["value"] if cap else 0.0))
    path = f"{root}/client_features"
    kept.groupBy(KEY).agg(F.sum("n_refused").alias("n_prev_refusals"), (F.sum(F.col("annuity") * F.col("n")) / F.sum("n")).alias("avg_annuity_prev")
                          ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_client_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Both cleaned-history features of every applicant, kept current as the history streams in."""
    found = clean_features(spark, stream_source(table_path(data_dir, "previous_application")), root or run_folder(spark, "stream"))
    return features.attach(Tables(spark, data_dir).applicants(), found, {"n_prev_refusals": 0})


# The final results of the streaming jobs, stated in DuckDB SQL over the whole table.
STREAM_REFUSAL_COUNTS_SQL = """
SELECT SK_ID_CURR, count(*) AS n_prev_refusals FROM previous_application
WHERE NAME_CONTRACT_STATUS = 'Refused' GROUP BY SK_ID_CURR"""

STREAM_STATUS_DISTRIBUTION_SQL = """
SELECT NAME_CONTRACT_STATUS, count(*) AS application_count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percentage
FROM previous_application GROUP BY NAME_CONTRACT_STATUS"""

STREAM_LANDING_MONITOR_SQL = """
SELECT CAST(LOAD_TS AS DATE) AS load_date, count(*) AS n_rows,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS n_refused,
       count(*) FILTER (WHERE AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY)) AS n_missing_annuity
FROM previous_application GROUP BY 1"""
