"""Column selection and row predicates used by the jobs, as reusable one-liners."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Keep the named columns (all by default), then drop any of ``drop`` present."""
    out = df.select(*keep) if keep is not None else df
    present = [c for c in drop if c in out.columns]
    return out.drop(*present) if present else out


def select_by_type(df: DataFrame, types: Sequence[type]) -> DataFrame:
    """Keep the columns whose Spark type is one of ``types`` (e.g. ``[T.StringType]``)."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, tuple(types))])


def keep_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose value is exactly one of ``values``; NULL never matches."""
    return df.where(F.col(column).isin(*values))


def keep_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows with a value above zero; NULL fails."""
    return df.where(F.col(column) > 0)


def keep_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with lo <= value <= hi; NULL fails."""
    return df.where(F.col(column).between(lo, hi))


class MissingColumns(ValueError):
    """A frame lacks expected columns or holds them with other types."""


def align_columns(df: DataFrame, expected: T.StructType) -> DataFrame:
    """``df`` restricted to the expected columns in their order; raises when one is
    missing or has another type (names compare case-insensitively)."""
    have = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        got = have.get(f.name.lower())
        if got is None:
            problems.append(f"{f.name}: missing")
        elif got.dataType != f.dataType:
            problems.append(f"{f.name}: {got.dataType.simpleString()} instead of {f.dataType.simpleString()}")
    if problems:
        raise MissingColumns("; ".join(problems))
    return df.select(*[F.col(have[f.name.lower()].name).alias(f.name) for f in expected.fields])
