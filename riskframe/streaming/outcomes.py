"""Pairing served scores with the labels that land months later, both read as streams.

Each stream arrives in the order of landing. Spark keeps scores and labels as
state until the watermark, which follows the slower stream, shows that no partner
can come any more. Pairs are stored per micro-batch; a row that is delivered
again gives the same pair again, which counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import run_folder
from riskframe.sources.schemas import LOAN_OUTCOMES, SCORED_APPLICATIONS
from riskframe.sources.tables import nan_to_null, table_path
from riskframe.streaming.history_stream import store_batches, stored_sums, stream_source

PAIRS = "SK_ID_CURR bigint, PD double, TARGET int, scored_ts timestamp_ntz, labelled_ts timestamp_ntz"


def pair_outcomes(spark: SparkSession, scores: str, outcomes: str, root: str, days: int = 120, files_per_batch: int | None = None) -> DataFrame:
    """Every score with the label that landed at most ``days`` days after it, after taking in what has landed.

    ``scores`` and ``outcomes`` are file-stream sources. Rows may land up to an
    hour out of order.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    # Watermarks need points in time; landing times are UTC without a zone.
    instant = F.to_timestamp(F.concat(F.col("LOAD_TS").cast("string"), F.lit("Z")))
    scored = spark.readStream.schema(SCORED_APPLICATIONS).options(**options).parquet(scores).select(
        "SK_ID_CURR", nan_to_null(F.col("PD")).alias("PD"), F.col("LOAD_TS").alias("scored_ts"), instant.alias("scored")).withWatermark("scored", "1 hour")
    labelled = spark.readStream.schema(LOAN_OUTCOMES).options(**options).parquet(outcomes).select(
        F.col("SK_ID_CURR").alias("labelled_id"), "TARGET", F.col("LOAD_TS").alias("labelled_ts"), instant.alias("labelled")).withWatermark("labelled", "1 hour")
    in_time = (F.col("labelled") >= F.col("scored")) & (F.col("labelled") <= F.col("scored") + F.expr(f"INTERVAL {24 * days} HOURS"))
    pairs = scored.join(labelled, (F.col("SK_ID_CURR") == F.col("labelled_id")) & in_time).drop("labelled_id", "scored", "labelled")
    store_batches(pairs, root, {"pairs": lambda batch: batch}, "outcomes")
    return stored_sums(spark, root, "pairs", PAIRS).distinct()


def stream_scored_outcomes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Served scores and the labels that followed within 120 days, paired from two streams."""
    sources = [stream_source(table_path(data_dir, name)) for name in ("scored_applications", "loan_outcomes")]
    return pair_outcomes(spark, *sources, root or run_folder(spark, "stream"))


STREAM_SCORED_OUTCOMES_SQL = """
SELECT SK_ID_CURR, CASE WHEN isnan(PD) THEN NULL ELSE PD END AS PD, TARGET, s.LOAD_TS AS scored_ts, o.LOAD_TS AS labelled_ts
FROM scored_applications s JOIN loan_outcomes o USING (SK_ID_CURR)
WHERE o.LOAD_TS BETWEEN s.LOAD_TS AND s.LOAD_TS + INTERVAL 2880 HOURS"""
