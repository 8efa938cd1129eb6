"""Phrase collocations: runs of words that occur together far more often than their parts suggest.

Phrases are counted in a trie of word ids whose branches end in hash
containers; a container that fills up bursts into a node with one container per
next word. When a task holds too many phrases, its largest subtrees leave as
sorted runs. All runs of a prefix, the first two words, are merged in one
partition, so a frequent first word spreads over many.

A phrase can only be frequent if its parts are. So words are counted first,
then pairs of frequent words, then longer phrases made of frequent pairs. What is
frequent travels to the tasks as a bitmap of fixed size; words that share a bit
with a frequent one cost time and never change a count.

Defined cases: a missing text is empty, a missing language is ``und``. Repeated
rows count each time. An empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.work import written

#: Bits that mark frequent words or pairs.
BITS = 1 << 26
#: Phrases in a container before it bursts.
CONTAINER = 4_096
#: Phrases or words that a task holds before it passes some on.
HELD = 1_000_000
#: Characters of text handled at a time.
CHARACTERS = 4_000_000

#: Stands for the marks that end a piece; no UTF-8 text holds this byte.
_BREAK = b"\xff"
_PREPARED = bytes(b"\xff"[0] if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def tokens(texts: list[str]) -> list[bytes]:
    """Lower-case words of all texts in a row, with a break wherever a piece or text ends."""
    joined = _BREAK.join(t.encode("utf-8", "replace").translate(_PREPARED) for t in texts)
    return joined.replace(_BREAK, b" \xff ").split()


class _Node(dict):
    """A burst container: subtrees by the next word."""


class PhraseTrie:
    """Counts phrases given as word ids of four bytes each."""

    def __init__(self) -> None:
        self.root, self.size = _Node(), 0

    def add(self, phrases: Iterable[bytes], counts: Iterable[int]) -> None:
        new = 0
        for phrase, n in zip(phrases, counts, strict=False):
            node, at = self.root, 4
            held = node.get(phrase[:4])
            while type(held) is _Node:
                node, at = held, at + 4
                held = node.get(phrase[at - 4 : at])
            rest = phrase[at:]
            if held is None:
                node[phrase[at - 4 : at]] = {rest: n}
                new += 1
            elif rest in held:
                held[rest] += n
            else:
                held[rest] = n
                new += 1
                if len(held) > CONTAINER:
                    burst = node[phrase[at - 4 : at]] = _Node()
                    for key, m in held.items():
                        burst.setdefault(key[:4], {})[key[4:]] = m
        self.size += new

    def _phrases(self, prefix: bytes, held: dict) -> Iterator[tuple[bytes, int]]:
        if type(held) is _Node:
            for key, below in held.items():
                yield from self._phrases(prefix + key, below)
        else:
            for rest, n in held.items():
                yield prefix + rest, n

    def spill(self, keep: int) -> list[tuple[bytes, int]]:
        """Take out whole subtrees, the largest first, until at most ``keep`` phrases are left."""
        out: list[tuple[bytes, int]] = []
        subtrees = {first: list(self._phrases(first, held)) for first, held in self.root.items()}
        for first in sorted(subtrees, key=lambda k: -len(subtrees[k])):
            if self.size <= keep:
                break
            out += subtrees[first]
            self.size -= len(subtrees[first])
            del self.root[first]
        return out


class _Words(dict):
    """Ids of a language's frequent words, -1 for all others."""

    def __init__(self, language: str, names: list[bytes], checks: list[int], frequent: np.ndarray):
        self.names, self.checks, self.frequent = names, checks, frequent
        self.start = zlib.crc32(language.encode() + b"\0")
        self[_BREAK] = -1

    def __missing__(self, word: bytes) -> int:
        check = zlib.crc32(word, self.start)
        self[word] = at = len(self.names) if is_marked(self.frequent, check) else -1
        if at >= 0:
            self.names.append(word)
            self.checks.append(check)
        return at


def is_marked(bits: np.ndarray, check: int) -> bool:
    place = check % BITS
    return bool(bits[place >> 3] >> (place & 7) & 1)


def marked(counts: DataFrame) -> np.ndarray:
    """A bitmap of BITS bits with one set for every (lang, phrase)."""
    place = F.crc32(F.concat(F.col("lang"), F.lit("\0"), F.col("phrase")).cast("binary")) % BITS + 1
    blocks = counts.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(BITS // 8, np.uint8)
    for block, part in blocks.collect():
        bits[(block - 1) * len(part) : block * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    for batch in batches:
        held, size = defaultdict(list), 0
        for language, text in zip(batch.column("lang"), batch.column("text"), strict=True):
            text = text.as_py()
            held[language.as_py()].append(text)
            size += len(text)
            if size > CHARACTERS:
                yield from held.items()
                held, size = defaultdict(list), 0
        yield from held.items()


def _sorted_run(languages: list[str], phrases: pa.Array, counts: list[int]) -> pa.RecordBatch:
    run = pa.table({"lang": pa.array(languages, pa.string()), "phrase": phrases.cast(pa.string()), "n": pa.array(counts, pa.int64())})
    return run.sort_by([("lang", "ascending"), ("phrase", "ascending")]).combine_chunks()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, Counter[bytes]] = defaultdict(Counter)

    def runs() -> Iterator[pa.RecordBatch]:
        for language, words in held.items():
            words.pop(_BREAK, None)
            yield from _sorted_run([language] * len(words), pa.array(list(words), pa.binary()), list(words.values())).to_batches()
        held.clear()

    for language, texts in _texts_by_language(batches):
        held[language].update(tokens(texts))
        if sum(map(len, held.values())) > HELD:
            yield from runs()
    yield from runs()


def frequent_pairs(ids: np.ndarray, names: list[bytes], checks: list[int], pairs: np.ndarray) -> np.ndarray:
    """For every id but the last, whether it and the next one form a frequent pair."""
    both = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
    codes, at = np.unique(ids[both].astype(np.int64) << 32 | ids[both + 1], return_inverse=True)
    known = [is_marked(pairs, zlib.crc32(b" " + names[c & 0xFFFFFFFF], checks[c >> 32])) for c in codes.tolist()]
    out = np.zeros(max(0, len(ids) - 1), bool)
    out[both] = np.array(known, bool)[at]
    return out


def _phrase_runs(docs: DataFrame, sizes: range, words: np.ndarray, pairs: np.ndarray | None) -> DataFrame:
    """Sorted runs of lang, phrase and n for all phrases of these sizes that consist of frequent words, or pairs if given."""
    shipped = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words, frequent = shipped.value
        trie, names, checks, spoken, known = PhraseTrie(), [], [], [], {}

        def run(keep: int) -> Iterator[pa.RecordBatch]:
            spilled, words = trie.spill(keep), pa.array(names, pa.binary())
            for size in sizes:
                same = [(p, n) for p, n in spilled if len(p) == 4 * size]
                ids = np.frombuffer(b"".join(p for p, _ in same), np.int32).reshape(-1, size)
                phrase = pc.binary_join_element_wise(*[words.take(pa.array(ids[:, i])) for i in range(size)], b" ")
                yield from _sorted_run([spoken[i] for i in ids[:, 0]], phrase, [n for _, n in same]).to_batches()

        for language, texts in _texts_by_language(batches):
            if language not in known:
                known[language] = _Words(language, names, checks, frequent_words)
            words = tokens(texts)
            ids = np.fromiter(map(known[language].__getitem__, words), np.int32, len(words))
            spoken += [language] * (len(names) - len(spoken))
            joined = (ids[:-1] >= 0) & (ids[1:] >= 0) if frequent is None else frequent_pairs(ids, names, checks, frequent)
            for size in sizes:
                if len(ids) < size:
                    break
                # A phrase holds if every pair of its neighbours does.
                whole = np.lib.stride_tricks.sliding_window_view(joined, size - 1).all(axis=1)
                found, counts = np.lib.stride_tricks.sliding_window_view(ids, size)[whole], repeat(1)
                if size == 2:
                    found, counts = np.unique(found.view(np.int64), return_counts=True)
                    counts = counts.tolist()
                data, step = found.tobytes(), 4 * size
                trie.add((data[i : i + step] for i in range(0, len(data), step)), counts)
            if trie.size > HELD:
                yield from run(HELD // 2)
            if sum(map(len, known.values())) > 2 * HELD:
                yield from run(0)
                names.clear(), checks.clear(), spoken.clear(), known.clear()
        yield from run(0)

    return docs.mapInArrow(counted, "lang string, phrase string, n long")


def _merged(runs: DataFrame, least: int) -> DataFrame:
    """Phrases of all runs with at least ``least`` occurrences, each prefix merged in one partition."""
    prefix = F.substring_index("phrase", " ", 2)
    merged = runs.repartition("lang", prefix).groupBy("lang", prefix.alias("prefix"), "phrase").agg(F.sum("n").alias("n"))
    return merged.filter(F.col("n") >= least).drop("prefix")


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100, text_column: str = "text", language_column: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with at least ``least`` occurrences, and the words of each language.

    The first table has lang, phrase and n; the second lang and total.
    """
    texts = docs.select(F.coalesce(language_column, F.lit("und")).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"))
    runs = written(texts.mapInArrow(_count_words, "lang string, phrase string, n long"), "word-runs")
    totals = written(runs.groupBy("lang").agg(F.sum("n").alias("total")), "word-totals")
    words = written(_merged(runs, least), "frequent-words")
    common = marked(words)
    pairs = written(_merged(_phrase_runs(texts, range(2, 3), common, None), least), "frequent-pairs")
    longer = written(_merged(_phrase_runs(texts, range(3, longest + 1), common, marked(pairs)), least), "frequent-phrases")
    return words.unionByName(pairs).unionByName(longer), totals


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, percent: int = 100,
                 text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much their parts attract each other.

    A phrase with a occurrences is cut in two parts with l and r occurrences
    where 1000 * a * n / (l * r) is lowest; n is the number of words. Phrases
    that lie inside a longer one at least ``percent`` hundredths as frequent are
    left out. Columns: lang, rank, phrase, a, l, r, n and score.
    """
    counts, totals = frequent_phrases(docs, longest, least, text_column, language_column)
    words = F.split("phrase", " ")
    phrases = counts.withColumn("words", words).filter(F.size("words") > 1).withColumnRenamed("n", "a")

    def joined(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.size("words")).alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(totals, "lang")
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "total", "l", "r")}
    scored = cuts.withColumn("above", (wide["a"] * 1000).cast("decimal(19,0)") * wide["total"]).withColumn("below", wide["l"] * wide["r"])
    lowest = scored.groupBy("lang", "phrase").agg(
        F.min(F.struct(F.expr("above div below").alias("score"), "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut"))

    # A longer phrase that holds this one holds one with a single word more that is at least as frequent.
    longer = phrases.filter(F.size("words") > 2).select("lang", "a", F.explode(F.array(
        joined(F.lit(1), F.size("words") - 1), joined(F.lit(2), F.size("words")))).alias("phrase"))
    around = longer.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = lowest.join(around, ["lang", "phrase"], "left").filter(F.col("around").isNull() | (100 * F.col("around") < percent * F.col("cut.a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
