"""Shared fixtures: a local Spark session, the scale folders, and small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[*]")
        .appName("riskframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="riskframe-test-ckpt-"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


def _arrow_type(t):
    name = t.simpleString()
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
            "timestamp_ntz": pa.timestamp("us"), "timestamp": pa.timestamp("us", tz="UTC")}[name]


def write_tables(folder: str, **tables: list[dict]) -> str:
    """Write small raw tables (missing columns NULL) in their declared schemas.

    Tables not given are written empty, so every job can read all it needs.
    """
    from riskframe.sources.schemas import ALL_TABLES

    os.makedirs(folder, exist_ok=True)
    for name, schema in ALL_TABLES.items():
        rows = tables.get(name, [])
        arrays = []
        fields = []
        for f in schema.fields:
            at = _arrow_type(f.dataType)
            vals = [r.get(f.name) for r in rows]
            if f.name == "LOAD_TS":
                vals = [v if v is not None else dt.datetime(2026, 1, 5) for v in vals]
            arrays.append(pa.array(vals, type=at))
            fields.append(pa.field(f.name, at))
        pq.write_table(pa.Table.from_arrays(arrays, schema=pa.schema(fields)), f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def tables(tmp_path):
    """Factory writing a data folder of small tables; returns its path."""
    counter = {"n": 0}

    def make(**kw):
        counter["n"] += 1
        return write_tables(str(tmp_path / f"data{counter['n']}"), **kw)

    return make


# The hand-worked history rows: (client, annuity, status, days).
HAND_HISTORY = [
    (1, 100.0, "Approved", -10),
    (1, 200.0, "Refused", -20),
    (1, None, "Refused", -30),
    (2, 200.0, "Refused", 0),
    (2, 150.0, "Refused", -30000),
    (2, 0.0, "Canceled", -5),
    (3, 300.0, "Approved", -30001),
    (3, 50.0, "Other", -7),
    (4, 10000.0, "Approved", -1),
    (4, 80.0, None, -2),
]


def hand_history_rows():
    return [
        {"SK_ID_PREV": i + 1, "SK_ID_CURR": c, "AMT_ANNUITY": a, "NAME_CONTRACT_STATUS": s,
         "DAYS_DECISION": d, "NAME_CONTRACT_TYPE": "Cash loans",
         "LOAD_TS": dt.datetime(2026, 1, 5) + dt.timedelta(days=3 * i)}
        for i, (c, a, s, d) in enumerate(HAND_HISTORY)
    ]
