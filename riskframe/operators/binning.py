"""Supervised bins: the few value ranges that best separate defaults, with a default rate that only rises or only falls.

Values are counted first. Neighbouring values whose default rates break the
order are pooled, within ranges of values in parallel and then across them; what
remains are blocks of strictly ordered rates. The best bins never cut through
such a block, so dynamic programming over the blocks finds them exactly, once for
rising and once for falling rates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import written

BLOCKS = "feature string, rising boolean, lo double, hi double, n long, events long"
BINS = "feature string, bin int, lo double, hi double, n long, default_rate double, squared_error double"


def pool(blocks: pd.DataFrame, rising: bool) -> pd.DataFrame:
    """Merge neighbouring blocks (lo, hi, n, events; ordered by value) until the event rate strictly rises, or falls."""
    sign, out = 1 if rising else -1, []
    for lo, hi, n, events in blocks[["lo", "hi", "n", "events"]].itertuples(index=False):
        # Rates are compared as fractions, in whole numbers.
        while out and sign * (events * out[-1][2] - out[-1][3] * n) <= 0:
            lo, _, before, earlier = out.pop()
            n, events = n + before, events + earlier
        out.append((lo, hi, n, events))
    return pd.DataFrame(out, columns=["lo", "hi", "n", "events"])


def best_cuts(n: np.ndarray, events: np.ndarray, most: int) -> tuple[float, list[int]]:
    """Least squared error of at most ``most`` groups of neighbouring blocks, and where the groups start."""
    size, hits = np.r_[0, np.cumsum(n)].astype(float), np.r_[0, np.cumsum(events)].astype(float)

    def error(first: np.ndarray | int, last: int) -> np.ndarray:
        """Of the blocks from ``first`` up to but without ``last``."""
        k = hits[last] - hits[first]
        return k - k * k / (size[last] - size[first])

    count = len(n)
    costs = np.array([0.0, *(error(0, last) for last in range(1, count + 1))])
    best, starts, choices = (costs[count], [0]), [], costs
    for groups in range(2, min(most, count) + 1):
        found, start = np.full(count + 1, np.inf), np.zeros(count + 1, np.int64)
        for last in range(groups, count + 1):
            first = np.arange(groups - 1, last)
            options = choices[first] + error(first, last)
            at = int(options.argmin())
            found[last], start[last] = options[at], first[at]
        starts.append(start)
        choices = found
        if found[count] < best[0]:
            cuts, last = [], count
            for s in reversed(starts):
                last = int(s[last])
                cuts.append(last)
            best = (found[count], [0, *reversed(cuts)])
    return best


def supervised_bins(values: DataFrame, most: int = 5) -> DataFrame:
    """The best bins of every feature: feature, bin, lo, hi, n, default_rate and squared_error.

    ``values`` has feature, value and event (0 or 1). Missing values form bin -1,
    which the squared error leaves out.
    """
    counts = written(values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("event").cast("long").alias("events")), "value-counts")
    known = counts.where("value IS NOT NULL")

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for feature, rows in batch.groupby("feature", sort=False):
                rows = rows.rename(columns={"value": "lo"}).assign(hi=rows["value"])
                for rising in (True, False):
                    yield pool(rows, rising).assign(feature=feature, rising=rising)[["feature", "rising", "lo", "hi", "n", "events"]]

    blocks = known.repartitionByRange("feature", "value").sortWithinPartitions("feature", "value").mapInPandas(pooled, BLOCKS)

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        """One feature's bins; what is left of its values are blocks, far fewer than rows."""
        options = []
        for rising, part in rows.sort_values("lo").groupby("rising"):
            part = pool(part, bool(rising))
            options.append((*best_cuts(part["n"].to_numpy(), part["events"].to_numpy(), most), part))
        error, starts, part = min(options, key=lambda o: o[0])
        group = np.searchsorted(starts, np.arange(len(part)), side="right") - 1
        bins = part.groupby(group).agg(lo=("lo", "first"), hi=("hi", "last"), n=("n", "sum"), events=("events", "sum"))
        return pd.DataFrame({"feature": rows["feature"].iloc[0], "bin": bins.index, "lo": bins["lo"], "hi": bins["hi"], "n": bins["n"],
                             "default_rate": bins["events"] / bins["n"], "squared_error": error})

    bins = written(blocks.groupBy("feature").applyInPandas(cut, BINS), "supervised-bins")
    errors = bins.groupBy("feature").agg(F.first("squared_error").alias("squared_error"))
    missing = counts.where("value IS NULL").join(errors, "feature", "left").select(
        "feature", F.lit(-1).alias("bin"), F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), "n",
        (F.col("events") / F.col("n")).alias("default_rate"), F.coalesce("squared_error", F.lit(0.0)).alias("squared_error"))
    return bins.unionByName(missing)
