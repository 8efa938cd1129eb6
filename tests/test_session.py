"""Written tables leave no shuffle files behind and take little room."""

import re
import time
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from riskframe.session import SHUFFLE_CLEANUP, written


def shuffles(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().toString()
    return set(re.findall(r"shuffle_\d+_\d+", files))


def test_written_frees_its_shuffle_files(spark):
    before, setting = shuffles(spark), spark.conf.get(SHUFFLE_CLEANUP, "false")
    table = written(spark.range(10_000).repartition(3, "id"), "numbers")
    for _ in range(50):
        if not shuffles(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffles(spark) - before
    assert table.count() == 10_000
    assert spark.conf.get(SHUFFLE_CLEANUP, "false") == setting


def test_written_tables_are_compressed_with_zstd(spark):
    table = written(spark.range(1000).selectExpr("id", "CAST(id AS string) AS text"), "texts")
    used = {pq.ParquetFile(Path(urlparse(f).path)).metadata.row_group(0).column(1).compression for f in table.inputFiles()}
    assert used == {"ZSTD"}
    assert table.count() == 1000
