"""Token ids as compressed shard files with random access.

Documents are laid down in ascending id order: Spark range-partitions and
sorts them, and every task writes its part as blocks of whole documents. A
block holds a Re-Pair grammar: frequent pairs of neighbouring ids are replaced
by new symbols (nonterminals), again and again. The two halves of every rule
and the number of ids it expands to are stored with the block, so a reader can
find any position by summing expansion lengths and expand only what it needs.

The files are Parquet: one row per block, with the columns

* ``shard``, ``block``: place in the order; ``block_start``: ids before the block in its shard
* ``doc_ids``, ``lengths``: the documents of the block and their id counts
* ``base``: symbols from here on are rules; ``rules``: pairs of 32-bit symbols;
  ``rule_lengths``: 32-bit expansion lengths
* ``width``, ``symbols``: bytes per symbol, and the compressed ids, all little-endian

Defined cases: a missing or empty text is a document of just the end id. Rows
without an id come first; rows that share an id are ordered by their text. An
empty table gives an empty file. Other columns of the input are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskframe.llm.tokens import TextEncoder

#: Ids from which on a block is closed at the next end of a document.
BLOCK_IDS = 1 << 20
#: Passes over a block, new symbols per pass at most, and occurrences that make a pair worth a rule.
PASSES, RULES_A_PASS, LEAST = 4, 4000, 8
#: Slots of the table that finds a pair's rule.
SLOTS = 1 << 16
#: Documents encoded or decoded at a time.
SLICE = 256


def _slot(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def compress(ids: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over unsigned 32-bit ids below ``base``: symbols, rules (n x 2) and expansion lengths.

    Each pass counts all neighbouring pairs and gives the most frequent ones a
    rule. Where occurrences overlap, the leftmost of a run is replaced first.
    """
    symbols = ids.astype(np.uint32)
    rules = [np.empty((0, 2), np.uint32)]
    lengths = np.ones(base, np.uint32)
    for _ in range(PASSES):
        if symbols.size < 2:
            break
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1], True])
        counts, distinct = np.diff(edges), ordered[edges[:-1]]
        frequent = np.flatnonzero(counts >= LEAST)
        frequent = frequent[np.lexsort((distinct[frequent], -counts[frequent]))][:RULES_A_PASS]
        if not frequent.size:
            break
        chosen = distinct[frequent]
        # Of pairs that share a slot only the most frequent gets a rule in this pass.
        chosen = chosen[np.sort(np.unique(_slot(chosen), return_index=True)[1])]
        held, rule = np.full(SLOTS, np.iinfo(np.uint64).max), np.zeros(SLOTS, np.uint32)
        held[_slot(chosen)] = chosen
        rule[_slot(chosen)] = len(lengths) + np.arange(len(chosen))
        slots = _slot(pairs)
        at = np.flatnonzero(held[slots] == pairs)
        first = np.r_[True, np.diff(at) != 1]
        begin = np.maximum.accumulate(np.where(first, at, 0))
        at = at[(at - begin) % 2 == 0]
        symbols[at] = rule[slots[at]]
        keep = np.ones(symbols.size, bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        halves = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        rules.append(halves)
        lengths = np.r_[lengths, lengths[halves].sum(1, dtype=np.uint32)]
    return symbols, np.concatenate(rules), lengths[base:]


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that symbols stand for: all rules are replaced by their halves until none is left."""
    while (deep := symbols >= base).any():
        at = np.cumsum(deep) - deep + np.arange(symbols.size)
        out = np.empty(symbols.size + int(deep.sum()), np.uint32)
        halves = rules[symbols[deep] - base]
        out[at[~deep]] = symbols[~deep]
        out[at[deep]], out[at[deep] + 1] = halves[:, 0], halves[:, 1]
        symbols = out
    return symbols


def decode_range(block: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, expanding only the symbols that cover them."""
    base, symbols, rules = _grammar(block)
    widths = np.r_[np.ones(base, np.int64), np.frombuffer(block["rule_lengths"], "<u4").astype(np.int64)]
    ends = np.cumsum(widths[symbols])
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    skipped = int(ends[first - 1]) if first else 0
    return expand(symbols[first:last], rules, base)[start - skipped : stop - skipped]


def _grammar(block: dict) -> tuple[int, np.ndarray, np.ndarray]:
    symbols = np.frombuffer(block["symbols"], f"<u{block['width']}").astype(np.uint32)
    return block["base"], symbols, np.frombuffer(block["rules"], "<u4").reshape(-1, 2)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, vocabulary: int,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode whole texts, append ``end_id`` to each and write the shard files to the new folder ``path``."""
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema[id_column].dataType
    schema = T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("block", T.IntegerType()),
        T.StructField("block_start", T.LongType()), T.StructField("doc_ids", T.ArrayType(id_type)),
        T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("base", T.IntegerType()),
        T.StructField("rules", T.BinaryType()), T.StructField("rule_lengths", T.BinaryType()),
        T.StructField("width", T.IntegerType()), T.StructField("symbols", T.BinaryType()),
    ])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = TextEncoder.of(shipped.value), TaskContext.get().partitionId()
        names, texts, size, block, start = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            symbols, rules, lengths = compress(ids, vocabulary)
            width = 2 if vocabulary + len(rules) <= 1 << 16 else 4
            row = {"shard": shard, "block": block, "block_start": start, "doc_ids": names,
                   "lengths": [len(t) // 4 for t in texts], "base": vocabulary,
                   "rules": rules.astype("<u4").tobytes(), "rule_lengths": lengths.astype("<u4").tobytes(),
                   "width": width, "symbols": symbols.astype(f"<u{width}").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            arrow = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("block_start", pa.int64()),
                               ("doc_ids", pa.list_(batch.schema.field(0).type)), ("lengths", pa.list_(pa.int64())),
                               ("base", pa.int32()), ("rules", pa.binary()), ("rule_lengths", pa.binary()),
                               ("width", pa.int32()), ("symbols", pa.binary())])
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                for name, ids in zip(part.column(0).to_pylist(), encoder.encode([t or "" for t in part.column(1).to_pylist()]), strict=True):
                    names.append(name)
                    texts.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_IDS:
                        yield close()
                        names, texts, size, block, start = [], [], 0, block + 1, start + size
        if names:
            yield close()

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(blocks, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens and ids."""
    files = spark.read.parquet(path)
    id_type = files.schema["doc_ids"].dataType.elementType
    totals = files.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    # One row per shard: the sum over earlier shards is over a table as long as the list of files.
    before = totals.select("shard", F.coalesce(F.sum("n").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("shard_start"))
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1).to_pylist()[0]
                base, symbols, rules = _grammar(block)
                ids = expand(symbols, rules, base).astype("<u4")
                lengths = np.array(block["lengths"], np.int64)
                starts = np.cumsum(lengths) - lengths
                names = pa.array(block["doc_ids"], batch.schema.field("doc_ids").type.value_type)
                for k in range(0, len(lengths), SLICE):
                    s, n = starts[k : k + SLICE], lengths[k : k + SLICE]
                    yield pa.RecordBatch.from_arrays([
                        names.slice(k, SLICE), pa.array(s + block["block_start"] + block["shard_start"]), pa.array(n),
                        pa.array([ids[a : a + b].tobytes() for a, b in zip(s, n, strict=True)], pa.binary())], names=schema.names)

    return files.join(F.broadcast(before), "shard").mapInArrow(texts, schema)
