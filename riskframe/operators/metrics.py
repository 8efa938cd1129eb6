"""Exact ROC AUC as a distributed aggregation.

Rows are grouped by (segment, score) into positive and negative counts, which
are then ordered in ranges, so a large segment is spread over many tasks. Then

    AUC = sum(pos * (negatives below + neg / 2)) / (P * N),

which counts tied (positive, negative) pairs as one half. NULL when a segment
lacks either class. Every stretch of ordered scores is summed up where it lies;
only its sums are needed to add the negatives of earlier stretches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _stretches(per_score: DataFrame, by: list[str]) -> DataFrame:
    """Sums over stretches of neighbouring scores of a group: ``by``, __s (the lowest score), __pos, __neg and __u.

    ``__u`` is the sum of pos * (negatives below + neg / 2) within the stretch.
    """
    schema = T.StructType([*per_score.select(*by, "__s", "__pos", "__neg").schema, T.StructField("__u", T.DoubleType())])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.zeros(batch.num_rows, bool)
            new[0] = True
            for name in by:
                group = batch.column(name).dictionary_encode(null_encoding="encode").indices.to_numpy()
                new[1:] |= group[1:] != group[:-1]
            starts = np.flatnonzero(new)
            pos, neg = batch.column("__pos").to_numpy(), batch.column("__neg").to_numpy()
            below = np.cumsum(neg) - neg
            below -= np.repeat(below[starts], np.diff(starts, append=len(neg)))
            sums = [np.add.reduceat(x, starts) for x in (pos, neg, pos * (below + neg / 2.0))]
            firsts = batch.select([*by, "__s"]).take(pa.array(starts))
            yield pa.RecordBatch.from_arrays([*firsts.columns, *map(pa.array, sums)], names=schema.names)

    order = [*by, "__s"]
    return per_score.select(*order, "__pos", "__neg").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(summed, schema)


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: n (rows used), positives, negatives and auc.

    Rows with a NULL label or score are left out; the label is 1 for positive
    and 0 for negative.
    """
    by = list(by)
    use = df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    lab = F.col(label)
    per_score = use.groupBy(*by, F.col(score).cast("double").alias("__s")).agg(
        F.count_if(lab == 1).cast("long").alias("__pos"),
        F.count_if(lab == 0).cast("long").alias("__neg"),
    )
    earlier = Window.partitionBy(*by).orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    cum = _stretches(per_score, by).withColumn("__neg_below", F.coalesce(F.sum("__neg").over(earlier), F.lit(0)))
    agg = cum.groupBy(*by).agg(
        F.sum(F.col("__u") + F.col("__pos") * F.col("__neg_below")).alias("__u"),
        F.sum("__pos").alias("positives"),
        F.sum("__neg").alias("negatives"),
    )
    p, n = F.col("positives"), F.col("negatives")
    return agg.select(
        *by,
        (p + n).cast("long").alias("n"),
        p.cast("long").alias("positives"),
        n.cast("long").alias("negatives"),
        F.when((p > 0) & (n > 0), F.col("__u") / (p.cast("double") * n.cast("double"))).alias("auc"),
    )


def auc_value(df: DataFrame, label: str, score: str) -> float | None:
    """Driver-side scalar AUC over the whole frame."""
    rows = roc_auc(df, label, score).collect()
    return rows[0]["auc"] if rows else None
