"""Jobs over the four raw tables as landed: shapes, types, distinct values,
the raw layer and the CSV round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import count_where
from riskframe.operators import profiling
from riskframe.session import run_folder
from riskframe.sources import csv, layers
from riskframe.sources.schemas import RAW_TABLES
from riskframe.sources.tables import nan_as_null, read_raw

TABLE_NAMES = list(RAW_TABLES)


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four raw tables read with their declared schemas, values untouched."""
    return {name: read_raw(spark, data_dir, name) for name in TABLE_NAMES}


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each raw table."""
    return profiling.table_shape(raw_tables(spark, data_dir), spark)


TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
    f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS n_cols FROM {t}"
    for t in RAW_TABLES
)


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of each SQL type in each raw table."""
    return profiling.type_counts(raw_tables(spark, data_dir), spark)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-NULL values of every string column of every raw table."""
    return profiling.distinct_counts(raw_tables(spark, data_dir))


DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(DISTINCT {f.name}) AS n_distinct FROM {t}"
    for t, s in RAW_TABLES.items() for f in s.fields if isinstance(f.dataType, T.StringType)
)


def approx_distinct_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL values per string column (relative sd ``rsd``)."""
    return profiling.distinct_counts(raw_tables(spark, data_dir), approx_rsd=rsd)


def land_raw_layer(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Read the raw tables with declared schemas, count NaN cells, write the raw layer.

    Reading fails when a declared column is absent or has another type. The
    layer (``raw/<table>``) stores NaN as NULL and keeps every row and every
    other value unchanged; a rerun replaces it.
    """
    root = root or run_folder(spark, "layers")
    parts = []
    for name, df in raw_tables(spark, data_dir).items():
        doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
        nan_cells = sum((count_where(F.isnan(F.col(c))) for c in doubles), F.lit(0).cast("long"))
        stats = df.agg(F.count(F.lit(1)).alias("n_rows"), nan_cells.alias("n_nan_cells"))
        layers.write_layer(nan_as_null(df), root, "raw", name)
        parts.append(stats.select(F.lit(name).alias("table_name"), "n_rows",
                                  F.lit(len(df.columns)).cast("int").alias("n_cols"), "n_nan_cells"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def csv_roundtrip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export each raw table as headed CSV and read it back with its declared schema.

    One CSV folder per table under ``<root>/csv``. ``n_mismatched`` counts
    source rows (NaN as NULL) without an identical row read back, copies
    counted as often as they occur.
    """
    root = root or run_folder(spark, "csv")
    parts = []
    for name, df in raw_tables(spark, data_dir).items():
        path = csv.write_csv(df, f"{root}/{name}")
        back = csv.read_csv(spark, path, df.schema)
        src = nan_as_null(df)
        n_rows = back.agg(F.count(F.lit(1))).scalar()
        missing = src.exceptAll(back).agg(F.count(F.lit(1))).scalar()
        parts.append(spark.range(1).select(F.lit(name).alias("table_name"), n_rows.alias("n_rows"),
                                           missing.alias("n_mismatched")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_csv_files(spark: SparkSession, paths: dict[str, str], root: str | None = None) -> DataFrame:
    """Land tables that come as headed CSV without a declared schema.

    ``paths`` has the file or folder of every table. Missing values are
    recognised, every column gets the type that its fields fit, and the table
    replaces ``<root>/landed/<name>``. One row per table and column: its type, the
    landed rows and the missing values among them.
    """
    root = root or run_folder(spark, "layers")
    found = []
    for name, path in paths.items():
        table, columns = csv.settle_columns(csv.read_fields(spark, path))
        layers.write_layer(table, root, "landed", name)
        found += [(name, c.name, c.data_type, c.n_rows, c.n_missing) for c in columns]
    return spark.createDataFrame(found, "table_name string, column_name string, data_type string, n_rows bigint, n_missing bigint")


TYPE_COUNTS_SQL = """
SELECT table_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' ELSE 'timestamp' END AS data_type,
       count(*) AS n_columns
FROM information_schema.columns
WHERE table_name IN ('application_train', 'application_test', 'previous_application', 'bureau')
GROUP BY ALL"""

LAND_RAW_LAYER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, CAST({len(s.fields)} AS INTEGER) AS n_cols, "
    + "CAST(" + " + ".join(
        f"count(*) FILTER (WHERE isnan({f.name}))" for f in s.fields if isinstance(f.dataType, T.DoubleType))
    + f" AS BIGINT) AS n_nan_cells FROM {t}"
    for t, s in RAW_TABLES.items()
)

CSV_ROUNDTRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, CAST(0 AS BIGINT) AS n_mismatched FROM {t}"
    for t in RAW_TABLES
)
