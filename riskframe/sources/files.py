"""Looking at files through Spark's own file systems, so any store that Spark reads works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    return bool(listed(spark, path))


def listed(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of everything that a path or glob pattern matches, in order."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in found)


def table_state(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of a table's files; it changes when the table does."""
    return tuple(listed(spark, path) + listed(spark, f"{path}/*"))
