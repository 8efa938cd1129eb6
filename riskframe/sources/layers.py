"""Writing and reading the raw / processed / features / quarantine layers.

A layer is a folder of Parquet tables, ``<root>/<layer>/<name>``. Writes
replace the table (never append), so rerunning a job after a failure leaves
exactly one copy of its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_layer(df: DataFrame, root: str, layer: str, name: str, coalesce_to_one: bool = False,
                partition_by: list[str] | None = None) -> str:
    """Replace ``<root>/<layer>/<name>`` with ``df`` as Parquet and return its path.

    ``coalesce_to_one`` is for one-row audit tables only.
    """
    path = layer_path(root, layer, name)
    out = df.coalesce(1) if coalesce_to_one else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_layer(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    return spark.read.parquet(layer_path(root, layer, name))
