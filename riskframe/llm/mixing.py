"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources equal) and 1 (as they come), then normalised. The exponent is
bisected until no source repeats more often than allowed, or until the mix has
a wanted entropy. The mix is as long as it must be for every source to appear
in full at least once, so nothing is lost and small sources repeat.

Each source is laid out as a stream: its documents in hashed order, epoch after
epoch, cut off where its token budget ends. The streams are dealt into blocks
of equal token budget, in which every source has its weight, and ``draw``
shuffles a block. Everything is DataFrame operations. A source's order is cut
into buckets with known offsets, so a source that holds most of the rows is
summed and sorted by many tasks.

Defined cases: a missing source is a source of its own. A missing or empty text
counts as one token. Repeated rows are separate documents. An empty table
gives no rows. All other columns pass through; ``epoch``, ``block`` and
``draw`` replace columns of the same name.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskframe.llm.work import WORD, text_or_empty, written

#: Documents per bucket of a source's order, on average.
BUCKET = 500
#: Exponents tried at once, and how often the interval between two of them is searched again.
TRIED, SEARCHES = 31, 4


def word_tokens(text_column: str = "text") -> Column:
    """Words of a text, at least one."""
    return F.greatest(F.regexp_count(text_or_empty(text_column), F.lit(WORD)), F.lit(1)).cast("long")


def temperature_exponent(totals: DataFrame, max_epochs: float | None = 2.0, entropy: float | None = None) -> float:
    """The exponent for per-source token totals (column ``tokens``).

    The largest repetition and the entropy both fall as the exponent rises, so
    the smallest one that keeps to the limit, or the largest one that still has
    the wanted entropy (in nats), is found by bisection. Every pass over the
    sources evaluates several exponents, which halves the interval five times.
    """
    everything = totals.agg(F.sum("tokens").alias("all")).first()["all"]
    if not everything:
        return 1.0
    share = F.col("tokens") / F.lit(float(everything))
    low, high = 0.0, 1.0
    for _ in range(SEARCHES):
        tries = [low + (high - low) * i / (TRIED + 1) for i in range(1, TRIED + 1)]
        found = totals.agg(*[m for a in tries for m in (
            F.sum(share**a), F.sum(share**a * F.log(share**a)), F.max(share ** (a - 1)), F.min(share ** (a - 1)))]).first()
        for i, a in enumerate(tries):
            total, logs, most, least = found[4 * i : 4 * i + 4]
            flat = most / least > max_epochs if entropy is None else _entropy(total, logs) >= entropy
            low, high = (max(low, a), high) if flat else (low, min(high, a))
    return high if entropy is None else low


def _entropy(total: float, logs: float) -> float:
    """Entropy of weights x / total from the sums of x and of x log x."""
    return math.log(total) - logs / total


def mix_sources(docs: DataFrame, max_epochs: float | None = 2.0, entropy: float | None = None, block_tokens: int = 1 << 22,
                seed: int = 7, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The documents as often as the mix holds them, with epoch (from 0), block and draw (order in the block)."""
    buckets = max(1, docs.count() // BUCKET)
    source = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    order = F.xxhash64(F.col(id_column), F.lit(seed))
    keyed = docs.select(
        source.alias("source"), F.pmod(order, F.lit(buckets)).alias("bucket"), order.alias("order"),
        word_tokens(text_column).alias("tokens"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    sums = written(keyed.groupBy("source", "bucket").agg(F.sum("tokens").alias("tokens")), "source-buckets")
    totals = sums.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    exponent = temperature_exponent(totals, max_epochs, entropy)
    size = totals.agg(F.sum("tokens").alias("all"), F.sum(F.col("tokens").cast("double") ** exponent).alias("scale"),
                      F.min(F.col("tokens").cast("double") ** (exponent - 1)).alias("least")).first()
    # The scarcest repetition is exactly one epoch.
    plan = totals.select("source", F.col("tokens").alias("source_tokens"),
                         (F.col("tokens").cast("double") ** (exponent - 1) / F.lit(size["least"] or 1.0)).alias("epochs"),
                         (F.col("tokens").cast("double") ** exponent / F.lit(size["scale"] or 1.0)).alias("weight"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source", "bucket", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before")).join(plan, "source")
    within = Window.partitionBy("source", "bucket").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.join(offsets, ["source", "bucket"]).withColumn("at", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
    copies = placed.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("epochs").cast("int")))).withColumn(
        "at", F.col("at") + F.col("epoch") * F.col("source_tokens")).filter(
        (F.col("epoch") == 0) | (F.col("at") + F.col("tokens") <= F.col("epochs") * F.col("source_tokens")))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("epoch", "block", "draw")]
    return copies.select(*kept, "epoch", F.floor(F.col("at") / (F.col("weight") * block_tokens)).alias("block"),
                         F.xxhash64("order", "epoch", F.lit(seed)).alias("draw"))
