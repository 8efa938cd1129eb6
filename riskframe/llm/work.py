"""Small helpers shared by the corpus operators, written intermediates among them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import written

__all__ = ["BLANKS", "WORD", "documents", "held_out", "text_or_empty", "written"]

#: White space of the word-based operators: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]+"
#: A word of the word-based operators: a maximal run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """The text, or the empty string where it is missing."""
    return F.coalesce(F.col(column), F.lit(""))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def held_out(id_column: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """Whether a document belongs to the held-out fold: crc32 of its id as text, modulo the folds."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))
