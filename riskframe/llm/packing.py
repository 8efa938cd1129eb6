"""Best-fit packing of documents into fixed-length training sequences.

A configuration is a multiset of lengths that fits one sequence. The linear
program asks for the cheapest mix of configurations that covers the length
histogram. It is solved by multiplicative weights: every length has a price,
a knapsack dynamic program finds the most valuable configuration at those
prices, and the lengths it covers become cheaper. The fractional uses of each
configuration add up over all rounds. They are scaled and rounded down once, at
the end, and what the rounding leaves is placed best-fit, longest first.

With widely spread lengths, taking whole configurations at once often gives the
fewest sequences possible. This is tried first, and the program is solved where
it needs more than the lower bound. The packing with fewer sequences is used.

The driver sees only the histogram, at most one number per token length, so
its work does not depend on the number of documents. Tokenising, ranking and
placing run on the executors.

Defined cases: a missing text is an empty one, and an empty text is a document
of just the end id. Repeated rows are packed as often as they occur. Rows
without an id are packed like any other. An empty table gives no rows.
Columns of the input other than the id and the text are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskframe.llm.tokens import TextEncoder
from riskframe.llm.work import written

#: Documents encoded at a time within a task.
SLICE = 256
#: Strength of one price update: a length whose whole supply is taken loses this share of its price.
STEP = 0.2
#: The same while the linear program is solved: smaller steps come closer to its optimum.
PRICE_STEP = 0.05
#: Share of the scarcest length's supply that one configuration takes.
TAKE = 0.5


def best_configuration(prices: np.ndarray, capacity: int) -> np.ndarray:
    """Lengths of the most valuable configuration: an unbounded knapsack over token lengths.

    ``prices[l]`` is the value of one piece of length l; 0 means none is left.
    """
    lengths = np.flatnonzero(prices)
    value = prices[lengths]
    best = np.zeros(capacity + 1)
    pick = np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        n = np.searchsorted(lengths, room, side="right")
        best[room] = best[room - 1]
        if n:
            got = value[:n] + best[room - lengths[:n]]
            k = int(got.argmax())
            if got[k] > best[room]:
                best[room], pick[room] = got[k], lengths[k]
    out, room = [], capacity
    while room > 0:
        if pick[room]:
            out.append(pick[room])
            room -= pick[room]
        else:
            room -= 1
    return np.array(out, dtype=np.int64)


def _pack_at_once(counts: np.ndarray, capacity: int, rounds: int = 150) -> list[tuple[list[int], int]]:
    """Use up half of the scarcest supply of each round's configuration at once."""
    left = np.asarray(counts, dtype=np.int64).copy()
    plan: list[tuple[list[int], int]] = []
    if left[capacity]:
        plan.append(([capacity], int(left[capacity])))
        left[capacity] = 0
    demand = np.maximum(left, 1)
    # Slightly more for each token of a long piece, so that long pieces are placed while short ones can still fill up.
    weight = (np.arange(capacity + 1, dtype=float) / capacity) ** 1.05
    for _ in range(rounds):
        have = left > 0
        if not have.any():
            break
        chosen = best_configuration(np.where(have, weight, 0.0), capacity)
        lengths, each = np.unique(chosen, return_counts=True)
        each = np.minimum(each, left[lengths])
        times = max(1, int(TAKE * (left[lengths] // each).min()))
        left[lengths] -= each * times
        plan.append((np.repeat(lengths, each)[::-1].tolist(), times))
        weight[lengths] *= np.exp(-STEP * each * times / demand[lengths])
    return _fill_best_fit(plan, left, capacity)


def solve_program(counts: np.ndarray, capacity: int, rounds: int = 600) -> tuple[dict[tuple[int, ...], float], float]:
    """Fractional uses of configurations that cover the histogram, and a lower bound on their sum."""
    price = np.where(counts > 0, np.arange(capacity + 1) / capacity, 0.0)
    uses: dict[tuple[int, ...], float] = {}
    bound = 0.0
    for _ in range(rounds):
        chosen = best_configuration(price, capacity)
        bound = max(bound, float(price @ counts / price[chosen].sum()))
        lengths, each = np.unique(chosen, return_counts=True)
        use = float((counts[lengths] / each).min())
        config = tuple(sorted(chosen.tolist(), reverse=True))
        uses[config] = uses.get(config, 0.0) + use
        price[lengths] *= np.exp(-PRICE_STEP * each * use / counts[lengths])
    scale = bound / sum(uses.values())
    return {config: use * scale for config, use in uses.items()}, bound


def _pack_by_program(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Round the solution of the linear program down and place the rest best-fit."""
    left, plan = counts.copy(), []
    uses, _ = solve_program(counts, capacity)
    for config, use in sorted(uses.items(), key=lambda u: -u[1]):
        lengths, each = np.unique(config, return_counts=True)
        times = min(int(use), int((left[lengths] // each).min()))
        if times:
            left[lengths] -= each * times
            plan.append((list(config), times))
    return _fill_best_fit(plan, left, capacity)


def pack_histogram(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Configurations and how often each is used; together they hold every piece exactly once.

    ``counts[l]`` is the number of pieces of length l, for l up to ``capacity``.
    """
    counts = np.asarray(counts, dtype=np.int64)
    plan = _pack_at_once(counts, capacity)
    if sum(times for _, times in plan) <= fewest_possible(counts, capacity):
        return plan
    return min(plan, _pack_by_program(counts, capacity), key=lambda p: sum(times for _, times in p))


def _fill_best_fit(plan: list[tuple[list[int], int]], left: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Place the remaining pieces, longest first, where the least room is left over.

    Equal sequences are handled as one group, so the work depends on the number
    of different lengths and configurations, not on the number of pieces.
    """
    groups: dict[int, list[tuple[list[int], int]]] = {}
    for lengths, times in plan:
        groups.setdefault(capacity - sum(lengths), []).append((lengths, times))
    for length in np.flatnonzero(left)[::-1].tolist():
        need = int(left[length])
        while need:
            room = min((r for r in groups if r >= length), default=None)
            if room is None:
                per = min(capacity // length, need)
                times = need // per
                groups.setdefault(capacity - per * length, []).append(([length] * per, times))
                need -= per * times
                continue
            lengths, times = groups[room].pop()
            used = min(times, need)
            if times > used:
                groups[room].append((lengths, times - used))
            if not groups[room]:
                del groups[room]
            groups.setdefault(room - length, []).append(([*lengths, length], used))
            need -= used
    return [g for room in sorted(groups) for g in groups[room]]


def encode_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every document and its end id, cut into pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes the remainder, so
    every further piece fills a sequence. ``task`` and ``nth`` number the pieces
    of equal length within each task.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_column].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("task", T.IntegerType()), T.StructField("nth", T.LongType()),
    ])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = TextEncoder.of(shipped.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                rows: list[tuple] = []
                encoded = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                for row, ids in enumerate(encoded):
                    ids += end
                    n, start, piece = len(ids) // 4, 0, 0
                    length = n % capacity or capacity
                    while start < n:
                        rows.append((row, piece, start, length, ids[4 * start : 4 * (start + length)], seen[length]))
                        seen[length] += 1
                        start, piece, length = start + length, piece + 1, capacity
                row, piece, start, length, ids, nth = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
                    pa.array([task] * len(rows), pa.int32()), pa.array(nth, pa.int64()),
                ], names=schema.names)

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(pieces, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every piece of every document with its ids and its place: doc_id, piece, start, length, ids,
    sequence_id, offset.

    A piece's rank among the pieces of its length decides which sequence takes
    it. Ranks are the count of earlier tasks plus the number within the task,
    so no length, however common, is ordered in one place.
    """
    pieces = written(encode_pieces(docs, tokenizer, end_id, capacity, id_column, text_column), "packing-pieces")
    per_task = written(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "packing-counts")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r["length"]] = r["n"]
    places = _places(pack_histogram(counts, capacity), capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs, sequence, offset = places
        key = length.to_numpy(np.int64) * RANKS + rank.to_numpy(np.int64)
        at = np.searchsorted(runs, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + key - runs[at], "offset": offset[at]})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    placed = pieces.join(earlier, ["length", "task"]).withColumn("place", place("length", F.col("earlier") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


#: Ranks within a length stay below this, so (length, rank) is one sortable integer.
RANKS = 1 << 50


def _places(plan: list[tuple[list[int], int]], capacity: int) -> tuple[np.ndarray, ...]:
    """For each run of ranks of a length, in order: its first key, first sequence and offset."""
    used = [0] * (capacity + 1)
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length * RANKS + used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
    return tuple(table.T)


def fewest_possible(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the number of sequences: by volume, and by pieces over half a sequence."""
    lengths = np.arange(capacity + 1)
    return max(math.ceil((counts * lengths).sum() / capacity), int(counts[lengths > capacity // 2].sum()))
