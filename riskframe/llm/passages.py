"""Passages that documents repeat from one another, changed words included, by collinear chaining.

1. Seeds: every five-word sequence, so texts that share five words in a row share
   a seed. Where a sequence recurs within 20 words, it counts once.
2. Seeds of one document only are dropped. Every occurrence of the others is
   matched with one chosen occurrence, its source, so matches grow with the
   occurrences and not with their pairs.
3. The matches of a document with a source are chained: a Fenwick tree finds for
   each match the best earlier one in both texts, less a cost for the gap.
4. Chains are aligned word by word, 50 words beyond both ends. A matching word
   scores 1 and another one -4, and the stretches of maximal score are the
   passages, so at least 80 % of each passage's words match.

The parts of one repeated passage can have different sources. A passage is
therefore kept if it and those that overlap it by five words cover at least 50
words of the document; a shorter one inside another isn't reported, nor one of
equal words that starts less than five words before another and ends no later. Passages
that only touch stay apart, or a short line that a document repeats would count
as a long passage. Where pieces touch and together reach 50 words, every 50-word
sequence there is therefore looked up among all such places, as the seeds were,
which finds the documents that share the whole. Only a passage with changed words
is still missed where all its seeds have sources that hold less than 50 words of
it and meet without an overlap.

Words are runs of anything but white space, compared without regard to the case
of A-Z. Of a passage that many documents share, all but the source name the
source; two documents are linked through it.

Defined cases: missing and empty texts, and texts of fewer than 50 words, repeat
nothing. Rows equal in id and text are one document; rows that share just the id
are documents of their own, and so are rows without an id. What a document
repeats from itself isn't reported. An empty table gives no rows. Other columns
are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskframe.llm.work import written

#: Words of a seed, and of the stretches in which a recurring seed counts once.
SEED, AGAIN = 5, 20
#: Words of the shortest passage. Chains are aligned as far beyond their ends, and cut at gaps of twice as many words.
PASSAGE = 50
#: Cost of a gap, per word in either text, while chaining.
GAP_COST = 0.05
#: Score of a word without a match.
MISMATCH = -4
#: Texts handled at a time, seeds dealt out at a time, and matches returned at a time.
SLICE, HELD, ROWS = 256, 1 << 20, 1 << 16
#: Characters of text whose seeds one task matches.
TASK_CHARS = 1 << 25
#: Chains that are aligned with one copy of their source's words.
CHAINS = 1 << 10
#: Bytes of text whose words are hashed at a time; only a longer word makes it more.
HASHED = 1 << 20

#: Lower-case letters for capitals, and a space for any white space.
_PLAIN = bytes(32 if b in b" \t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: A random number for every byte; a word's hash is the sum of them, each times a power of _BASE for its place.
_NUMBERS = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """The first powers of a number, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """A 64-bit hash for every word of every text."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    joined = b" ".join([*encoded, b""]).translate(_PLAIN)
    ups, downs = _powers(_BASE, min(len(joined), HASHED)), _powers(_BACK, min(len(joined), HASHED))
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(joined):
        end = len(joined) if len(joined) - at <= HASHED else joined.rfind(b" ", at, at + HASHED) + 1 or joined.index(b" ", at + HASHED) + 1
        part = np.frombuffer(joined, np.uint8, end - at, at)
        if len(part) > len(ups):
            ups, downs = _powers(_BASE, len(part)), _powers(_BACK, len(part))
        blanks = np.flatnonzero(part == 32)
        first = np.insert(blanks[:-1] + 1, 0, 0)
        filled = blanks > first
        first, last = first[filled], blanks[filled] - 1
        terms = _NUMBERS[part] * ups[: len(part)]
        sums = np.add.accumulate(terms)
        mixed = (sums[last] - sums[first] + terms[first]) * downs[first]
        for _ in range(2):
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        starts.append(first + at)
        hashes.append(mixed ^ mixed >> np.uint64(32))
        at = end
    ends = np.cumsum([len(t) + 1 for t in encoded])
    return np.split(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends))[:-1]


def seeds(words: np.ndarray, length: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all sequences of so many words."""
    if len(words) < PASSAGE:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    mixed = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        mixed = (mixed ^ words[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    # One word or phrase over and over: once in every so many words will do.
    order = mixed.argsort(kind="stable")
    again = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    kept = np.ones(len(mixed), bool)
    kept[order[again + 1][order[again + 1] // AGAIN == order[again] // AGAIN]] = False
    at = np.flatnonzero(kept)
    return at, mixed[at]


def chains(x: list[int], y: list[int]) -> list[list[int]]:
    """Split matches at (x, y), ascending in x, into chains that ascend in both; each is a list of indices."""
    places = {v: i + 1 for i, v in enumerate(sorted(set(y)))}
    tree = [(0.0, -1)] * (len(places) + 1)
    scores, before = [], []
    for j, (a, b) in enumerate(zip(x, y, strict=True)):
        at, best = places[b] - 1, (0.0, -1)
        while at:
            best = max(best, tree[at])
            at &= at - 1
        # Stored scores include the cost of the way up to their match, so the difference is that of the gap.
        gain = best[0] - GAP_COST * (a + b)
        scores.append(SEED + max(gain, 0.0))
        before.append(best[1] if gain > 0 else -1)
        at, entry = places[b], (scores[j] + GAP_COST * (a + b), j)
        while at < len(tree):
            tree[at] = max(tree[at], entry)
            at += at & -at
    found, used = [], [False] * len(x)
    for j in sorted(range(len(x)), key=scores.__getitem__, reverse=True):
        path = []
        while j >= 0 and not used[j]:
            used[j] = True
            if path and max(x[path[-1]] - x[j], y[path[-1]] - y[j]) > 2 * PASSAGE:
                found.append(path[::-1])
                path = []
            path.append(j)
            j = before[j]
        if path:
            found.append(path[::-1])
    return found


def common_words(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Positions of a longest common subsequence, found with one bit per word of ``b``."""
    masks: dict[int, int] = {}
    for j, word in enumerate(b):
        masks[word] = masks.get(word, 0) | 1 << j
    full = (1 << len(b)) - 1
    # A clear bit j in row i: the first i words of a share one word more with b[:j + 1] than with b[:j].
    rows = [full]
    for word in a:
        row = rows[-1]
        shared = row & masks.get(word, 0)
        rows.append((row + shared | row - shared) & full)
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        elif not rows[i - 1] >> j - 1 & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs


def may_lengthen(a: list[int], b: list[int]) -> bool:
    """Whether matches of ``a`` in ``b`` can lengthen a stretch right before ``a`` or make one: a new run needs five words."""
    known, run = set(b), 0
    if a and a[0] in known:
        return True
    for word in a:
        run = run + 1 if word in known else 0
        if run > -MISMATCH:
            return True
    return False


def common_start(a: list[int], b: list[int]) -> int:
    """How many words two equally long sequences share before the first that differs."""
    if a == b:
        return len(a)
    return next(i for i, (p, q) in enumerate(zip(a, b, strict=True)) if p != q)


def align(a: np.ndarray, b: np.ndarray, x: list[int], y: list[int]) -> np.ndarray:
    """For every word of ``a`` the position of its match in ``b``, or -1, along a chain of seeds at (x, y)."""
    a, b = a.tolist(), b.tolist()  # most steps take a few words, for which lists are faster
    match = [-1] * len(a)
    i = j = 0
    for s, t in [*zip(x, y, strict=True), (len(a), len(b))]:
        skip = max(i - s, j - t, 0)  # a seed can overlap the one before
        s, t = s + skip, t + skip
        if s > i and t > j:
            n = min(s - i, t - j)
            head = common_start(a[i : i + n], b[j : j + n])
            match[i : i + head] = range(j, j + head)
            i, j, n = i + head, j + head, n - head
            tail = common_start(a[s - n : s][::-1], b[t - n : t][::-1])
            match[s - tail : s] = range(t - tail, t)
            here, there = a[i : s - tail], b[j : t - tail]
            inner = 0 < i and s < len(a)
            if inner or may_lengthen(here if i else here[::-1], there):
                for p, q in common_words(here, there):
                    match[i + p] = j + q
        rest = max(SEED - skip, 0)
        if s < len(a):
            for k in range(rest):
                if a[s + k] == b[t + k]:  # two seeds can have one hash
                    match[s + k] = t + k
            i, j = s + rest, t + rest
    return np.array(match, np.int64)


def stretches(match: np.ndarray) -> list[tuple[int, int]]:
    """All stretches of maximal positive score, as (first word, word after the last)."""
    hit = match >= 0
    cuts = [0, *(np.flatnonzero(hit[1:] != hit[:-1]) + 1).tolist(), len(hit)]
    found: list[tuple[int, int, int, int]] = []
    total = 0
    for first, end in zip(cuts[:-1], cuts[1:], strict=True):
        if not hit[first]:
            total += MISMATCH * (end - first)
            continue
        low, total = total, total + end - first
        # Join with the nearest earlier stretch that starts lower, if that makes a better one.
        at = len(found) - 1
        while at >= 0:
            if found[at][0] >= low:
                at -= 1
            elif found[at][1] >= total:
                break
            else:
                low, first = found[at][0], found[at][2]
                del found[at:]
                at = len(found) - 1
        found.append((low, total, first, end))
    return [(first, end) for _, _, first, end in found]


def by_byte(values: np.ndarray) -> bytes:
    """All first bytes of the numbers, then all second ones, and so on: the zeros of small numbers lie together and compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_bytes(data: bytes, kind: str) -> np.ndarray:
    """The numbers that ``by_byte`` wrote."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _seed_rows(buckets: int, length: int):
    """The seeds of many texts at a time, one row for each bucket of hashes."""

    def dealt(held: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, at, hashes = zip(*held, strict=True)
        text, place, seed = np.repeat(np.arange(len(keys)), [len(p) for p in at]), np.concatenate(at).astype(np.int32), np.concatenate(hashes)
        bucket = ((seed >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
        order = bucket.argsort(kind="stable")
        bucket, text, place, seed = bucket[order], text[order], place[order], seed[order].astype(np.uint32)
        cuts = np.array([0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1), len(bucket)])
        # Every key is sent once per bucket, with the number of its seeds there.
        runs = np.flatnonzero(np.insert((bucket[1:] != bucket[:-1]) | (text[1:] != text[:-1]), 0, True))
        key, times = np.array(keys, np.int64)[text[runs]], np.diff(runs, append=len(text)).astype(np.int32)

        def packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
            return pa.array([by_byte(values[first:end]) for first, end in zip(ends[:-1], ends[1:], strict=True)], pa.binary())

        of_runs = np.searchsorted(runs, cuts)
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[cuts[:-1]]), packed(seed, cuts), packed(key, of_runs), packed(times, of_runs), packed(place, cuts)],
            names=["bucket", "seed", "key", "times", "at"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                texts = word_hashes(part.column("text").to_pylist())
                for key, words, parts in zip(part.column("key").to_pylist(), texts, part.column("parts").to_pylist(), strict=True):
                    for span in parts:
                        at, hashes = seeds(words[span["first"] : span["end"]], length)
                        if len(at):
                            held.append((key, at + span["first"], hashes))
                            n += len(at)
                if n >= HELD:
                    yield dealt(held)
                    held, n = [], 0
        if held:
            yield dealt(held)

    return rows


def _match_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every occurrence of a seed that several documents share, with the place of its source."""
    parts = []
    for batch in batches:
        if not batch.num_rows:
            continue
        seed, key, times, at = (np.concatenate([from_bytes(v, t) for v in batch.column(c).to_pylist()])
                                for c, t in (("seed", "<u4"), ("key", "<i8"), ("times", "<i4"), ("at", "<i4")))
        key = np.repeat(key, times)
        bucket = np.repeat(batch.column("bucket").to_numpy().astype(np.uint64), pc.binary_length(batch.column("seed")).to_numpy() // 4)
        parts.append((bucket << np.uint64(32) | seed, key, at))
    if not parts:
        return
    seed, key, at = map(np.concatenate, zip(*parts, strict=True))
    del parts
    order = seed.argsort()
    same = seed[order[1:]] == seed[order[:-1]]
    order = order[np.append(same, False) | np.insert(same, 0, False)]
    seed, key, at = seed[order], key[order], at[order]
    order = np.lexsort((at, key, seed))
    seed, key, at = seed[order], key[order], at[order]
    once = np.ones(len(seed), bool)  # equal rows are one document
    once[1:] = (seed[1:] != seed[:-1]) | (key[1:] != key[:-1]) | (at[1:] != at[:-1])
    seed, key, at = seed[once], key[once], at[once]
    first = np.flatnonzero(np.insert(seed[1:] != seed[:-1], 0, True)) if len(seed) else np.empty(0, np.int64)
    source = np.repeat(first, np.diff(np.append(first, len(seed))))
    other = np.flatnonzero(key != key[source])
    for start in range(0, len(other), ROWS):
        here = other[start : start + ROWS]
        there = source[here]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (key[here], key[there], at[here], at[there])], names=["key", "source", "at", "source_at"])


def thinned(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Of matches in a row, each a word after the one before, every fifth and the last: they cover the same words."""
    follows = np.zeros(len(x) + 1, bool)
    follows[1:-1] = (x[1:] - x[:-1] == 1) & (y[1:] - y[:-1] == 1)
    nth = np.arange(len(x))
    nth -= np.maximum.accumulate(np.where(follows[:-1], 0, nth))
    return np.flatnonzero((nth % SEED == 0) | ~follows[1:])


def _chain_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains from matches sorted by document, source and place."""
    names = ["key", "source", "x", "y"]
    types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]

    def chained(pair: tuple[int, int], x: list[int], y: list[int]) -> list[tuple]:
        if len(x) == 1:
            return [(*pair, x, y)]
        if x[-1] - x[0] == len(x) - 1 and y == list(range(y[0], y[0] + len(y))):  # one run, thinned like the others
            rest = [-1] if (len(x) - 1) % SEED else []
            return [(*pair, x[::SEED] + [x[i] for i in rest], y[::SEED] + [y[i] for i in rest])]
        here, there = np.array(x), np.array(y)
        kept = thinned(here, there)
        x, y = here[kept].tolist(), there[kept].tolist()
        return [(*pair, [x[i] for i in path], [y[i] for i in path]) for path in chains(x, y)]

    pair, x, y = None, [], []
    for batch in batches:
        out = []
        keys, sources = batch.column("key").to_numpy(), batch.column("source").to_numpy()
        here, there = batch.column("at").to_pylist(), batch.column("source_at").to_pylist()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]) | (sources[1:] != sources[:-1])) + 1).tolist(), len(keys)]
        for first, end in zip(cuts[:-1], cuts[1:], strict=True):
            if first == end:
                continue
            now = int(keys[first]), int(sources[first])
            if now != pair:
                if pair:
                    out += chained(pair, x, y)
                pair, x, y = now, [], []
            x += here[first:end]
            y += there[first:end]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)
    if pair:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chained(pair, x, y), strict=True), types, strict=True)], names=names)


def _cut_rows(id_type: pa.DataType):
    """Cut the wanted words out of the texts, as 32-bit hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                texts = word_hashes(part.column("text").to_pylist())
                wanted = part.column("wanted")
                rows = np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy())
                pieces = wanted.flatten()
                first, end = (np.maximum(pieces.field(f).to_numpy(), 0) for f in ("first", "end"))
                words = [texts[r][f:e].astype("<u4").tobytes() for r, f, e in zip(rows, first, end, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)).cast(id_type), part.column("key").take(pa.array(rows)),
                     *[pieces.field(f) for f in ("source", "bucket", "x", "y")], pa.array(first, pa.int32()), pa.array(words, pa.binary())],
                    names=["doc_id", "key", "source", "bucket", "x", "y", "first", "words"])

    return cut


def _passage_rows(id_type: pa.DataType):
    """Align the chains of each source with the source's words, which come first."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = source_id = source_words = None
        source_first = 0
        for batch in batches:
            out = []
            for doc_id, key, of, bucket, x, y, first, words in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                words = np.frombuffer(words, "<u4")
                if x is None:
                    source, source_id, source_first, source_words = (of, bucket), doc_id, first, words
                    continue
                if source != (of, bucket):
                    raise ValueError("a chain without the words of its source")
                low = max(y[0] - PASSAGE - source_first, 0)
                there = source_words[low : y[-1] + SEED + PASSAGE - source_first]
                low += source_first
                match = align(words, there, [v - first for v in x], [v - low for v in y])
                for begin, end in stretches(match):
                    if end - begin >= SEED:
                        out.append((doc_id, key, first + begin, first + end, source_id, low + int(match[begin]),
                                    low + int(match[end - 1]) + 1, int((match[begin:end] >= 0).sum())))
            if out:
                types = [id_type, pa.int64(), pa.int32(), pa.int32(), id_type, pa.int32(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)],
                    names=["doc_id", "key", "start", "end", "source_id", "source_start", "source_end", "matching"])

    return aligned


def _matches(texts: DataFrame, length: int = SEED) -> DataFrame:
    """Matches of all sequences of so many words in the wanted parts of the texts."""
    conf = texts.sparkSession.conf
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    tasks = max(int(conf.get("spark.sql.shuffle.partitions")), size // TASK_CHARS + 1)
    rows = texts.select("key", "text", "parts").mapInArrow(_seed_rows(tasks, length), "bucket int, seed binary, key binary, times binary, at binary")
    return rows.repartitionById(tasks, "bucket").mapInArrow(_match_rows, "key long, source long, at int, source_at int")


def _passages(texts: DataFrame, length: int = SEED) -> DataFrame:
    """Aligned passages of any length around the sequences of so many words that the texts' parts share."""
    linked = written(_matches(texts, length).repartition("key").sortWithinPartitions("key", "source", "at").mapInArrow(
        _chain_rows, "key long, source long, x array<int>, y array<int>"), "chains")

    # A source that very many documents share goes to several buckets, each with its own copy of the words.
    shared = linked.groupBy("source").agg(F.ceil(F.count("*") / CHAINS).cast("int").alias("buckets")).filter("buckets > 1")
    linked = linked.join(F.broadcast(shared), "source", "left").withColumn("bucket", F.pmod(F.hash("key"), F.coalesce("buckets", F.lit(1))))
    reach = [F.col(v)[0] - PASSAGE for v in "xy"], [F.element_at(v, -1) + SEED + PASSAGE for v in "xy"]
    pieces = linked.select("key", F.struct("source", "bucket", "x", "y", reach[0][0].alias("first"), reach[1][0].alias("end")).alias("piece"))
    none = F.lit(None).cast("array<int>")
    sources = linked.groupBy("source", "bucket").agg(F.min(reach[0][1]).alias("first"), F.max(reach[1][1]).alias("end")).select(
        F.col("source").alias("key"), F.struct("source", "bucket", none.alias("x"), none.alias("y"), "first", "end").alias("piece"))
    wanted = pieces.unionByName(sources).groupBy("key").agg(F.collect_list("piece").alias("wanted"))

    id_type = texts.schema["doc_id"].dataType.simpleString()
    arrow_type = to_arrow_type(texts.schema["doc_id"].dataType)
    cut = texts.join(wanted, "key").select("doc_id", "key", "text", "wanted").mapInArrow(
        _cut_rows(arrow_type), f"doc_id {id_type}, key long, source long, bucket int, x array<int>, y array<int>, first int, words binary")
    return cut.repartition("source", "bucket").sortWithinPartitions("source", "bucket", F.col("x").isNotNull()).mapInArrow(
        _passage_rows(arrow_type),
        f"doc_id {id_type}, key long, start int, end int, source_id {id_type}, source_start int, source_end int, matching int")


def _patchwork(pieces: DataFrame) -> DataFrame:
    """Where pieces of less than a passage touch or overlap and together reach one: key and parts."""
    by_start = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    stretch = F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    parts = pieces.withColumn("opens", opens).withColumn("stretch", stretch).groupBy("key", "stretch").agg(
        F.min("start").alias("first"), F.max("end").alias("end"), F.max(F.col("end") - F.col("start")).alias("longest"))
    parts = parts.filter((F.col("end") - F.col("first") >= PASSAGE) & (F.col("longest") < F.col("end") - F.col("first")))
    return parts.groupBy("key").agg(F.collect_list(F.struct("first", "end")).alias("parts"))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every passage that a document shares with its source.

    Columns: doc_id, start and end (words of the document, the end not
    included), source_id, source_start, source_end, and matching, the number
    of words that are equal.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    texts = texts.filter(F.length("text") >= 2 * PASSAGE - 1).withColumn("key", F.xxhash64("doc_id", "text"))
    whole = F.array(F.struct(F.lit(0).alias("first"), F.lit(2**31 - 1).alias("end")))
    pieces = written(_passages(texts.withColumn("parts", whole)), "pieces")
    patched = written(_patchwork(pieces), "patchwork")
    passages = pieces.unionByName(_passages(texts.join(patched, "key"), PASSAGE))

    by_start = Window.partitionBy("key").orderBy("start", F.desc("end"), "source_id", "source_start")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    covered = Window.partitionBy("key", "stretch")
    # A chance word before a passage can bring in a source of its own; the passage without that word says as much.
    soon = Window.partitionBy("key").orderBy("start").rangeBetween(1, SEED - 1)
    exact = (F.col("matching") == F.col("end") - F.col("start")) & (F.col("matching") >= PASSAGE + SEED - 1)
    return (
        passages.repartition("key").distinct()
        .withColumn("reached", F.coalesce(reached, F.lit(-1)))
        .withColumn("opens", (F.col("start") > F.col("reached") - SEED).cast("int"))
        .withColumn("stretch", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("covered", F.max("end").over(covered) - F.min("start").over(covered))
        .filter((F.col("covered") >= PASSAGE) & ((F.col("end") > F.col("reached")) | (F.col("end") - F.col("start") >= PASSAGE)))
        .withColumn("fringe", exact & F.coalesce(F.max("end").over(soon) >= F.col("end"), F.lit(False)))
        .withColumn("said", F.coalesce(F.max(F.when(~F.col("fringe"), F.col("end"))).over(soon) >= F.col("end"), F.lit(False)))
        .filter(~(F.col("fringe") & F.col("said")))
        .drop("key", "reached", "opens", "stretch", "covered", "fringe", "said")
    )
