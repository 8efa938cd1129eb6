"""Reading the raw tables: declared schemas, NaN turned into NULL.

Missing values are NULL everywhere in riskframe. A NaN in a double column would
otherwise make ``avg`` NaN, pass ``> 0`` and sort above every number, so the
loaders replace it by NULL right at the scan, where Spark keeps it inside the
same code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.sources.schemas import ALL_TABLES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise unless every declared column is present with its declared type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"{f.name} is missing")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def nan_to_null(c: Column) -> Column:
    """NULL where the double is NaN, else the value."""
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column, keeping column order."""
    return df.select(*[
        nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ])


def read_raw(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one raw table, NaN left as it is: the declared columns first, then all others as stored."""
    declared = ALL_TABLES[name]
    path = table_path(data_dir, name)
    stored = spark.read.parquet(path).schema
    if check:
        check_schema(stored, declared, name)
    others = [f for f in stored.fields if f.name not in declared.names]
    return spark.read.schema(T.StructType(declared.fields + others)).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one raw table with its declared schema and NaN as NULL."""
    return nan_as_null(read_raw(spark, data_dir, name, check))


class Tables:
    """Lazy accessors for the credit tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    @property
    def train(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "application_train")

    @property
    def test(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "application_test")

    @property
    def prev(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "previous_application")

    @property
    def bureau(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "bureau")

    @property
    def instalments(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "installments_payments")

    @property
    def scored(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "scored_applications")

    @property
    def outcomes(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "loan_outcomes")

    def applicants(self) -> DataFrame:
        """Every applicant of both tables: SK_ID_CURR, is_train, TARGET (NULL for test)."""
        train = self.train.select("SK_ID_CURR", F.lit(True).alias("is_train"), F.col("TARGET"))
        test = self.test.select("SK_ID_CURR", F.lit(False).alias("is_train"),
                                F.lit(None).cast("int").alias("TARGET"))
        return train.unionByName(test)
