"""Spelling variants: frequent words one letter apart, grouped under the form most often used.

Words are arranged in a trie by their letter counts: the first level branches
by how many letters of the first group a word has, the second by the second
group, and so on. One inserted, deleted or replaced letter changes these counts
by one too many, one too few or one of each, so a depth-first search with a
budget of one surplus and one deficit letter reaches every near word. The words
found at the end of a path are compared letter by letter.

The trie is cut below its first ``TOP`` levels. Every subtree is searched by
its own task, and a word visits only the subtrees that its budget allows, each
pair of neighbouring subtrees in one direction. Subtrees of more than ``PAGE``
words are cut into parts that are searched one by one.

Defined cases: a missing text has no words. Repeated rows count each time. A
word without near words, or whose near words are too rare, has no form and is
its own root. An empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.work import written

#: Letters of each trie level, frequent ones first; all others make up the last level.
GROUPS = ("e", "n", "i", "t", "a", "r", "s", "o", "h", "l", "d", "u", "c", "mw", "gb", "pfvk")
#: Levels above the subtrees that tasks search.
TOP = 4
#: Words in one part of a subtree.
PAGE = 1 << 19
#: Pairs of words that are compared at once; below it a search stops descending.
PAIRS = 1 << 12
#: Words up to this length are compared as arrays, longer ones one by one.
WIDTH = 40
#: Distinct words counted in a task before it passes their counts on.
HELD = 400_000

_runs = re.compile("[a-zÀ-ÿ]+").findall


def word_counts(docs: DataFrame, least_letters: int = 6, text_column: str = "text") -> DataFrame:
    """word and n: how often every word of at least ``least_letters`` letters occurs in all texts.

    A word is an unbroken run of Latin letters, accented ones included; A to Z
    count as lower case.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[str] = Counter()

        def held() -> pa.RecordBatch:
            words = [w for w in totals if len(w) >= least_letters]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([totals[w] for w in words], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                # Bytes are lowered in ASCII only.
                totals.update(_runs((text.as_py() or "").encode("utf-8", "replace").lower().decode()))
                if len(totals) > HELD:
                    yield held()
                    totals.clear()
        yield held()

    texts = docs.select(F.col(text_column).alias("text"))
    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> np.ndarray:
    """One row of letters per word, filled up with zeros; longer words are cut."""
    flat = b"".join(w[:WIDTH].encode("latin-1").ljust(WIDTH + 1, b"\0") for w in words)
    return np.frombuffer(flat, np.uint8).reshape(len(words), WIDTH + 1)


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word: how many letters of each group it has, all others last."""
    level = np.full(256, len(GROUPS))
    for i, group in enumerate(GROUPS):
        level[[ord(c) for c in group]] = i
    level[0] = -1
    levels = level[_letters(words)]
    counts = np.stack([(levels == i).sum(axis=1) for i in range(len(GROUPS) + 1)], axis=1)
    for i in [i for i, w in enumerate(words) if len(w) > WIDTH]:
        counts[i] = np.bincount(level[np.frombuffer(words[i].encode("latin-1"), np.uint8)], minlength=len(GROUPS) + 1)
    return counts


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


class CountTrie:
    """Words by their letter counts, searched with a budget of one surplus and one deficit letter."""

    def __init__(self, words: list[str]):
        counts = letter_counts(words)
        order = np.lexsort(counts.T[::-1])
        self.counts = counts[order]
        self.words = [words[i] for i in order]
        self.order = order
        self.letters, self.lengths = _letters(self.words), np.fromiter(map(len, self.words), np.int64, len(words))

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (index in ``words``, index of the trie's word) of words that are one edit apart."""
        counts, letters = letter_counts(words), _letters(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def compare(first: int, last: int, asked: np.ndarray) -> None:
            step = max(1, PAIRS // (last - first))
            for at in range(0, len(asked), step):
                part = asked[at : at + step]
                q, w = np.repeat(part, last - first), np.tile(np.arange(first, last), len(part))
                close = np.abs(lengths[q] - self.lengths[w]) <= 1
                q, w = q[close], w[close]
                long = np.maximum(lengths[q], self.lengths[w]) > WIDTH
                hit = np.zeros(len(q), bool)
                hit[~long] = _near_rows(letters[q[~long]], self.letters[w[~long]], lengths[q[~long]] - self.lengths[w[~long]])
                for i in np.flatnonzero(long):
                    hit[i] = one_edit_apart(words[q[i]], self.words[w[i]])
                found.append((q[hit], self.order[w[hit]]))

        def descend(first: int, last: int, level: int, asked: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> None:
            if not len(asked):
                return
            if level == counts.shape[1] or (last - first) * len(asked) <= PAIRS:
                compare(first, last, asked)
                return
            column = self.counts[first:last, level]
            cuts = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), last - first]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                more = counts[asked, level] - column[a]
                s, d = surplus - np.maximum(more, 0), deficit - np.maximum(-more, 0)
                left = (s >= 0) & (d >= 0)
                descend(first + a, first + b, level + 1, asked[left], s[left], d[left])

        everyone = np.arange(len(words))
        if self.words:
            descend(0, len(self.words), 0, everyone, np.ones(len(words), np.int64), np.ones(len(words), np.int64))
        pairs = found or [(everyone[:0], everyone[:0])]
        return np.concatenate([q for q, _ in pairs]), np.concatenate([w for _, w in pairs])


def _near_rows(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Row by row, whether two padded words are one edit apart; ``longer`` is the difference of their lengths."""
    different = a != b
    near = (longer == 0) & (different.sum(axis=1) == 1)
    for sign, x, y in ((1, a, b), (-1, b, a)):
        rows = np.flatnonzero(longer == sign)
        # Without x's letter at the first difference, everything after it must match.
        start = different[rows].argmax(axis=1)
        moved = x[rows, 1:] != y[rows, :-1]
        near[rows] = ~(moved & (np.arange(moved.shape[1]) >= start[:, None])).any(axis=1)
    return near


def _top_counts(word: Column) -> Column:
    """The word's place below the first TOP levels: two digits a level, never 0 or 99."""
    key = F.lit(0).cast("long")
    for letters in GROUPS[:TOP]:
        n = F.length(word) - F.length(F.translate(word, letters, ""))
        key = key * 100 + F.least(n, F.lit(97)) + 1
    return key


def _neighbours() -> list[int]:
    """What to add to a place for itself and the later places that one surplus and one deficit letter lead to."""
    steps = [s for s in product((-1, 0, 1), repeat=TOP) if s.count(1) <= 1 and s.count(-1) <= 1]
    return sorted(d for s in steps if (d := sum(v * 100 ** (TOP - 1 - i) for i, v in enumerate(s))) >= 0)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Slices of equal (subtree, part) from sorted batches."""
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("subtree", "part")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield (int(keys[0, a]), int(keys[1, a])), batch.slice(a, b - a)


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """word, near and near_n of every pair, from rows sorted by subtree and part, the trie's own words first."""

    def pairs(trie: CountTrie, own: pa.RecordBatch, asked: pa.RecordBatch) -> pa.RecordBatch:
        q, w = trie.near(asked.column("word").to_pylist())
        back = np.flatnonzero(~asked.column("native").to_numpy(zero_copy_only=False)[q])
        q_words, q_n = asked.column("word").take(pa.array(q)), asked.column("n").take(pa.array(q))
        w_words, w_n = own.column("word").take(pa.array(w)), own.column("n").take(pa.array(w))
        # Words from other subtrees are not searched for from here, so their pairs count both ways.
        return pa.RecordBatch.from_arrays([
            pa.concat_arrays([q_words, w_words.take(pa.array(back))]), pa.concat_arrays([w_words, q_words.take(pa.array(back))]),
            pa.concat_arrays([w_n, q_n.take(pa.array(back))])], names=["word", "near", "near_n"])

    for _, slices in groupby(_subtrees(batches), key=lambda s: s[0]):
        held, trie, own = [], None, None
        for _, piece in chain(slices, [(None, None)]):
            count = 0 if piece is None else int(np.count_nonzero(piece.column("held").to_numpy(zero_copy_only=False)))
            if count:
                held.append(piece.slice(0, count))
            if trie is None and (piece is None or count < piece.num_rows):
                own = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                trie = CountTrie(own.column("word").to_pylist())
                yield pairs(trie, own, own)
            if piece is not None and count < piece.num_rows:
                yield pairs(trie, own, piece.slice(count))


def near_pairs(words: DataFrame) -> DataFrame:
    """word, near and near_n for every ordered pair of words that are one edit apart."""
    placed = words.select("word", "n", _top_counts(F.col("word")).alias("home"))
    parts = written(placed.groupBy("home").agg(F.ceil(F.count("*") / PAGE).cast("int").alias("parts")), "word-subtrees")
    visits = placed.select("*", F.explode(F.array(*[F.col("home") + F.lit(d) for d in _neighbours()])).alias("subtree"))
    visits = visits.join(parts.withColumnRenamed("home", "subtree"), "subtree")
    visits = visits.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    native = F.col("subtree") == F.col("home")
    held = native & (F.pmod(F.xxhash64("word"), F.col("parts")) == F.col("part"))
    rows = visits.select("subtree", "part", "word", "n", native.alias("native"), held.alias("held"))
    dealt = rows.repartition("subtree", "part").sortWithinPartitions("subtree", "part", F.desc("held"))
    return dealt.mapInArrow(_searched, "word string, near string, near_n long")


def _roots(forms: DataFrame, most: int, times: int) -> DataFrame:
    """word and root for every word with a form: the last one when forms are followed.

    Each form is at least ``times`` as frequent as its word, so chains are
    short; their length doubles with every join.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    reach, longest = 1, 1
    while times**longest <= most:
        longest += 1
    while reach < longest:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
        reach *= 2
    return roots


def spelling_variants(counts: DataFrame, least_n: int = 5, times: int = 5) -> DataFrame:
    """Every word with at least ``least_n`` occurrences, its form and its root.

    ``counts`` has word and n. A word's form is its most frequent near word, if
    that is at least ``times`` as frequent. Columns: word, form, root, n, n_near
    and form_n.
    """
    words = written(counts.filter(F.col("n") >= least_n).select("word", "n"), "frequent-words")
    best = near_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best"))
    joined = words.join(best, "word", "left")
    chosen = -F.col("best.less") >= times * F.col("n")
    named = written(joined.select(
        "word", F.when(chosen, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(chosen, -F.col("best.less")).alias("form_n")), "word-forms")
    most = named.agg(F.max("n")).first()[0] or 0
    roots = _roots(named.filter("form IS NOT NULL"), most, times)
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
