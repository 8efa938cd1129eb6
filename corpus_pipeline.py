"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on all its predecessor kept and
returns a DataFrame; ``run`` writes every result as Parquet under the session's
checkpoint directory and hands the reread table to the next stage:

* toxicity: texts scored as toxic go
* exact copies: of equal texts the smallest id stays
* near copies: of every group of similar texts the smallest id stays
* mixing: small sources repeat, by temperature; every document stays at least once
* packing: the ids of all documents in sequences of 2048 tokens

All but the last return the columns of the documents, whatever further ones they
have. Rows without an id or source are treated like any other. An empty table
gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import exact_dedup, jaccard_join, mixing, packing, queries, toxicity
from riskframe.llm.tokens import tokenizer_json
from riskframe.llm.work import documents, written


def whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns, and each whole row beside them, where no added column can clash with its own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, by a model learnt from their labels."""
    model = queries.toxicity_model(spark, data_dir, docs)
    return toxicity.score(whole_rows(docs, "text"), model).filter(F.col("score") < queries.TOXIC_FROM).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that share at least 80 % of their five-word shingles."""
    # Ids can be missing or shared by several texts, so rows are told apart by a hash as well.
    keyed = whole_rows(docs, "doc_id", "text").withColumn("row_hash", F.xxhash64("doc_id", "text")).withColumn("row_key", F.struct("doc_id", "row_hash"))
    groups = jaccard_join.similar_groups(keyed, id_column="row_key")
    copies = groups.filter(F.col("doc_id.row_hash") != F.col("component_id.row_hash")).select("doc_id.row_hash")
    return keyed.join(copies, "row_hash", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document once, and those of small sources up to twice, in the order of the mix."""
    mixed = mixing.mix_sources(whole_rows(docs, "doc_id", "source", "text"), max_epochs=2.0)
    return mixed.orderBy("block", "draw").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece and its place in the training sequences."""
    return packing.pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), end_id=0, capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
