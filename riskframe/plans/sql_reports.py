"""Reports written as Spark SQL text over registered table views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.schemas import RAW_TABLES
from riskframe.sources.tables import read_table


def register_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the raw tables (declared types, NaN as NULL) as temporary views under their names."""
    for name in RAW_TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return list(RAW_TABLES)


# Rows and clients of every raw table, and how many of its clients are labelled applicants.
CLIENT_COVERAGE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, sum(n) AS n_rows, count(*) AS n_clients, count(t.SK_ID_CURR) AS n_labelled
FROM (SELECT SK_ID_CURR, count(*) AS n FROM {name} GROUP BY SK_ID_CURR) c
LEFT JOIN application_train t ON t.SK_ID_CURR = c.SK_ID_CURR""" for name in RAW_TABLES)


def client_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows and clients each raw table holds, and how many of the clients are labelled."""
    register_tables(spark, data_dir)
    return spark.sql(CLIENT_COVERAGE_SQL)
