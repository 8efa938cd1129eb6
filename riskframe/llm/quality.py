"""Text quality by regularised quadratic discriminant analysis over document statistics.

Every whole text becomes a short vector of transformed statistics: how it is
spelt (capitals, digits, symbols, marks), how long its words and lines are and
how much it repeats itself. Each class gets a mean and a covariance shrunk
towards the pooled covariance and its diagonal. A text's score is the logistic
of the difference of both Gaussian log-densities; the Mahalanobis distances
come from Cholesky factors computed once and shipped with the tasks.

All labelled texts count towards the fit: Spark sums the moments, and the
driver receives one row per class.

Defined cases: a missing text is an empty one, and an empty text has defined
statistics, so it gets a score. If a class has no labelled text, every score is
the share of label 1 (0.5 without any label). A missing label is no label.
Repeated rows are scored alike. The id and the text are the only columns read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = ("letters", "capitals", "digits", "marks", "symbols", "blanks", "word_length", "line_length",
              "distinct_words", "distinct_pairs", "symbol_ends", "length")
#: Texts whose statistics are computed at a time.
SLICE = 256
#: Characters (or words) of usual text added to every text's counts, so that very short texts look usual.
PRIOR = 60.0
#: Weight of the pooled covariance, of the diagonal, and the smallest variance of a statistic.
POOL, DIAGONAL, LEAST_VARIANCE = 0.1, 0.05, 1e-3
#: Log-density differences are divided by this, so that scores stay off 0 and 1.
SOFTEN = 4.0

_LOWER, _UPPER, _DIGIT, _MARK, _SYMBOL, _BLANK, _LINE = range(7)


def _kinds() -> np.ndarray:
    """The kind of every code point of the first plane; others count as symbols."""
    kinds = np.full(1 << 16, _SYMBOL, np.uint8)
    for code in range(1 << 16):
        c = chr(code)
        if c.isalpha():
            kinds[code] = _UPPER if c.isupper() else _LOWER
        elif c.isdigit():
            kinds[code] = _DIGIT
        elif c.isspace():
            kinds[code] = _LINE if c == "\n" else _BLANK
        elif c in ".,;:!?'\"()-":
            kinds[code] = _MARK
    return kinds


KINDS = _kinds()


def statistics(texts: list[str]) -> np.ndarray:
    """One row of STATISTICS per text: log-odds of shares and logarithms of sizes."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = KINDS[np.minimum(codes, 0xFFFF)]
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    counts = np.empty((7, len(texts)))
    for kind in range(7):
        running = np.r_[0, np.cumsum(kinds == kind, dtype=np.int64)]
        counts[kind] = running[ends] - running[ends - sizes]
    words = [t.split() for t in texts]
    n = np.array([len(w) for w in words], float)
    distinct = np.array([len(set(w)) for w in words], float)
    pairs = np.array([len(set(zip(w, w[1:], strict=False))) for w in words], float)
    symbol_ends = np.array([sum(not w[-1].isalnum() and w[-1] not in ".,;:" for w in ws) for ws in words], float)

    def share(part: np.ndarray, whole: np.ndarray, usual: float) -> np.ndarray:
        return np.log((part + PRIOR * usual) / (np.maximum(whole - part, 0) + PRIOR * (1 - usual)))

    letters = counts[_LOWER] + counts[_UPPER]
    seen = sizes - counts[_BLANK] - counts[_LINE]
    return np.stack([
        share(letters, seen, 0.95), share(counts[_UPPER], letters, 0.03), share(counts[_DIGIT], seen, 0.01),
        share(counts[_MARK], seen, 0.03), share(counts[_SYMBOL], seen, 0.01), share(counts[_BLANK], sizes, 0.15),
        np.log1p((seen + PRIOR) / (n + PRIOR / 5)), np.log1p((sizes + 100) / (counts[_LINE] + 1)),
        (distinct + PRIOR) / (n + PRIOR), (pairs + PRIOR) / (np.maximum(n - 1, 0) + PRIOR),
        share(symbol_ends, n, 0.01), np.log1p(n + PRIOR),
    ], 1)


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and x, the statistics of its whole text, for every row."""

    @F.pandas_udf("array<double>")
    def measured(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([row for at in range(0, len(texts), SLICE)
                             for row in statistics([t or "" for t in texts.iloc[at : at + SLICE]])], dtype=object)

    return docs.select(F.col(id_column).alias("doc_id"), measured(F.col(text_column)).alias("x"))


@dataclass(frozen=True)
class Discriminant:
    """Class means, inverse Cholesky factors, log-determinants and log-priors (label 0, label 1)."""

    means: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray
    prior: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log-density of label 1 less that of label 0, priors included."""
        density = [np.log(self.prior[k]) - self.log_det[k] - 0.5 * (((x - self.means[k]) @ self.whiten[k].T) ** 2).sum(1) for k in (0, 1)]
        return density[1] - density[0]


def fit(measured: DataFrame, label_column: str = "label") -> Discriminant | float:
    """The discriminant of all labelled rows, or the share of label 1 if a class is absent."""
    d = len(STATISTICS)
    x = [F.col("x")[i] for i in range(d)]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]
    rows = {int(r[0]): np.array(r[1:], float) for r in
            measured.filter(F.col(label_column).isin(0, 1)).groupBy(label_column).agg(F.count("*"), *sums).collect()}
    if len(rows) < 2:
        return float(next(iter(rows), 0.5))
    n = np.array([rows[k][0] for k in (0, 1)])
    means = np.stack([rows[k][1 : d + 1] / n[k] for k in (0, 1)])
    spreads = np.zeros((2, d, d))
    upper = np.triu_indices(d)
    for k in (0, 1):
        spreads[k][upper] = rows[k][d + 1 :] / n[k]
        spreads[k] = spreads[k] + np.triu(spreads[k], 1).T - np.outer(means[k], means[k])
    pooled = np.tensordot(n / n.sum(), spreads, 1)
    whiten, log_det = [], []
    for k in (0, 1):
        shrunk = (1 - POOL) * spreads[k] + POOL * pooled
        shrunk = (1 - DIAGONAL) * shrunk + DIAGONAL * np.diag(np.diag(shrunk)) + LEAST_VARIANCE * np.eye(d)
        factor = np.linalg.cholesky(shrunk)
        whiten.append(np.linalg.inv(factor))
        log_det.append(np.log(np.diag(factor)).sum())
    return Discriminant(means, np.stack(whiten), np.array(log_det), n / n.sum())


def score(measured: DataFrame, model: Discriminant | float, name: str = "score") -> DataFrame:
    """``measured`` with the probability of label 1."""
    if not isinstance(model, Discriminant):
        return measured.withColumn(name, F.lit(model))

    @F.pandas_udf("double")
    def probability(x: pd.Series) -> pd.Series:
        if not len(x):
            return pd.Series(dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(model.log_odds(np.stack(x.to_numpy())) / SOFTEN, -35, 35))))

    return measured.withColumn(name, probability("x"))
