"""Exact duplicates by sorting contents.

Texts are normalised (every run of white space becomes one blank), range
partitioned by sampled splitters and sorted inside each partition, which
Spark does externally, so equal texts become neighbours. Neighbours are then
compared in full. The sort key is a short prefix of the text, the text's
digest and the document's id: splitters stay small however long texts are,
and a text with very many copies spreads over several partitions by id. Runs
that meet at a partition's border are joined through their digest.

Defined cases: a missing text equals the empty one. Of equal texts the row
with the smallest id is kept; if several rows share that id, exactly one of
them is kept. Rows without an id sort first, so one of them is kept and
``keep_id`` is then missing. An empty table gives no rows. Further columns of
the input are carried along unread, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.work import BLANKS, text_or_empty, written

#: Characters of a text that take part in the splitters.
PREFIX = 32


def _runs(docs: DataFrame, id_column: str, text_column: str, carry: list[str], leaders_only: bool) -> DataFrame:
    """Every row, or every leading row, with the run of equal texts it stands in, numbered within its task.

    Columns: row (the carried columns), id, digest, task, run and leads (the
    first row of the run, which has the run's smallest id).
    """
    text = F.regexp_replace(text_or_empty(text_column), BLANKS, " ")
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry or [id_column]]).alias("row"), F.col(id_column).alias("id"), text.alias("text"),
    ).withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    order = [F.substring("text", 1, PREFIX), F.col("digest"), F.col("id")]
    schema = T.StructType([keyed.schema["row"], keyed.schema["id"], keyed.schema["digest"],
                           T.StructField("task", T.IntegerType()), T.StructField("run", T.LongType()),
                           T.StructField("leads", T.BooleanType())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, run, last = TaskContext.get().partitionId(), -1, None
        for batch in batches:
            if not batch.num_rows:
                continue
            runs, leads = [], []
            for text in batch.column("text"):
                text = text.as_buffer()
                new = last is None or not text.equals(last)
                run += new
                last = text
                runs.append(run)
                leads.append(new)
            out = pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), batch.column("digest"),
                 pa.array([task] * batch.num_rows, pa.int32()), pa.array(runs, pa.int64()), pa.array(leads)],
                names=schema.names)
            yield out.filter(pa.array(leads)) if leaders_only else out

    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, schema)


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept and text_sha256 of its group of equal texts."""
    rows = written(_runs(docs, id_column, text_column, [], False).drop("row"), "content-runs")
    runs = rows.groupBy("task", "run", "digest").agg(F.count("*").alias("n"), F.min(F.struct(F.col("id").isNotNull(), "id")).alias("first"))
    # One row per task at most for each text, so a text with very many copies is no hot key here.
    whole = runs.groupBy("digest").agg(
        F.sum("n").alias("group_size"), F.min(F.struct("first", "task", "run")).alias("first"))
    placed = runs.select("task", "run", "digest").join(whole, "digest").select(
        "task", "run", F.col("first.first.id").alias("keep_id"), "group_size",
        ((F.col("first.task") == F.col("task")) & (F.col("first.run") == F.col("run"))).alias("holds"))
    return rows.join(placed, ["task", "run"]).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("holds") & F.col("leads")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without exact copies: of equal texts the smallest id stays.

    Only the leading row of each run is written. A run can continue over a
    partition's border, so later leaders of the same text are dropped; they are
    fewer than the sort's partitions, which bounds the broadcast.
    """
    leaders = written(_runs(docs, id_column, text_column, docs.columns, True).drop("leads", "id"), "content-leaders")
    later = leaders.groupBy("digest").agg(F.count("*").alias("n"), F.min("task").alias("task")).filter("n > 1")
    return leaders.join(F.broadcast(later.withColumnRenamed("task", "first")), "digest", "left").filter(
        F.col("first").isNull() | (F.col("task") == F.col("first"))).select("row.*")
