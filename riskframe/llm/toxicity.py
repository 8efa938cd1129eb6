"""Toxicity scores: FTRL-proximal logistic regression over hashed word features.

A text's features are the distinct hashes of its lower-case words, pairs of
neighbouring words and pairs with one word between them (skip-grams). Longer
words also count by their beginnings, as insults are inflected and compounded
in most languages. FTRL
gives each weight its own learning rate and an L1 penalty that keeps most
weights at exactly zero, so the model that travels to the executors is a short
list of (feature, weight).

The model is fitted on at most ``TRAINING_TEXTS`` labelled texts, chosen by a
hash of their id; beyond that more labels change it little. All texts are
scored whole.

Defined cases: a missing or empty text has no features and gets the model's
base probability. Without any labelled text every score is 0.5. A label that is
missing is no label. Repeated rows are scored alike. Further columns pass
through; the score column replaces one of the same name.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bound of the training sample.
TRAINING_TEXTS = 12_000
#: Features are hashed to this many bits.
BITS = 20
#: Beginnings of longer words that are features too, in characters.
BEGINNINGS = (4, 6)
#: FTRL-proximal: learning rate, smoothing, L1 and L2 penalties, passes over the sample.
ALPHA, BETA, L1, L2, EPOCHS = 3.0, 1.0, 5.0, 0.1, 6
#: Texts whose features are held at a time.
SLICE = 256

_words = re.compile(r"\w+").findall


def _hashes(words: Iterable[str]) -> np.ndarray:
    return np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in words), np.uint64)


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of all texts in a row, and the text each belongs to; repeats included."""
    words = [_words(t.lower()) for t in texts]
    place = {w: i for i, w in enumerate(set(chain.from_iterable(words)))}
    at = np.fromiter(map(place.__getitem__, chain.from_iterable(words)), np.int64)
    flat = _hashes(place)[at]
    text = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    found, owner = [flat], [text]
    for length in BEGINNINGS:
        longer = np.fromiter((len(w) > length for w in place), bool, len(place))[at]
        found.append(_hashes(f"{w[:length]}-" for w in place)[at[longer]])
        owner.append(text[longer])
    for gap, salt in ((1, 0x9E3779B1), (2, 0x85EBCA77)):
        same = text[gap:] == text[:-gap]
        found.append((flat[:-gap][same] * np.uint64(salt) + flat[gap:][same] * np.uint64(0xC2B2AE3D) + np.uint64(gap)))
        owner.append(text[gap:][same])
    mixed = np.concatenate(found) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owner)


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights of all features after EPOCHS passes over rows of distinct features; the last is the base."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        zs = z[at]
        w = -(zs - np.sign(zs) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(np.abs(zs) <= L1, 0.0, w)

    for _ in range(EPOCHS):
        for row, label in zip(rows, labels, strict=True):
            at = np.append(row, size - 1)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    return weights(np.arange(size))


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "label", id_column: str = "doc_id") -> list[tuple[int, float]]:
    """The non-zero weights learnt from a bounded sample of labelled texts, in one task."""
    sample = labelled.filter(F.col(label_column).isNotNull()).select(
        F.xxhash64(id_column).alias("draw"), F.col(text_column).alias("text"), F.col(label_column).cast("double").alias("label"))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.iloc[at : at + SLICE]
                found, owner = features([t or "" for t in part["text"]])
                pairs = np.unique(owner << BITS | found)
                cuts = np.searchsorted(pairs >> BITS, np.arange(1, len(part)))
                yield pd.DataFrame({"draw": part["draw"], "label": part["label"],
                                    "features": [(p & ((1 << BITS) - 1)).astype("<u4").tobytes() for p in np.split(pairs, cuts)]})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat(list(batches) or [pd.DataFrame({"draw": [], "label": [], "features": []})]).sort_values(["draw", "features"])
        if len(sample):
            w = fit_ftrl([np.frombuffer(f, "<u4") for f in sample["features"]], sample["label"].to_numpy())
            at = np.flatnonzero(w)
            yield pd.DataFrame({"feature": at, "weight": w[at]})

    encoded = sample.mapInPandas(rows, "draw long, label double, features binary")
    model = encoded.repartition(1).mapInPandas(learn, "feature long, weight double")
    return [(r["feature"], r["weight"]) for r in model.collect()]


def training_sample(labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """At most TRAINING_TEXTS labelled ids, chosen by hash: small enough to broadcast by construction."""
    return labels.orderBy(F.xxhash64(id_column), id_column).limit(TRAINING_TEXTS)


def score(docs: DataFrame, model: list[tuple[int, float]], text_column: str = "text", name: str = "score") -> DataFrame:
    """All columns of ``docs`` and the probability that the text is toxic."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros((1 << BITS) + 1)
        for feature, weight in shipped.value:
            table[feature] = weight
        for texts in parts:
            out = []
            for at in range(0, len(texts), SLICE):
                part = [t or "" for t in texts.iloc[at : at + SLICE]]
                found, owner = features(part)
                hit = table[found] != 0
                pairs = np.unique(owner[hit] << BITS | found[hit])
                total = np.bincount(pairs >> BITS, table[pairs & ((1 << BITS) - 1)], len(part)) + table[-1]
                out.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            yield pd.Series(np.concatenate(out) if out else np.empty(0))

    return docs.withColumn(name, probability(F.col(text_column)))
