"""CSV export and re-import keep every value, including awkward strings."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import types as T

from riskframe.sources import csv


def test_roundtrip_awkward_values(spark, tmp_path):
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("s", T.StringType()),
        T.StructField("x", T.DoubleType()), T.StructField("ts", T.TimestampNTZType()),
    ])
    # Made-up values chosen to break naive CSV: separators, quotes, line breaks,
    # blanks, empty versus missing, NaN, non-ASCII and microseconds.
    rows = [
        (1, 'a, "quoted" value', 1.0000000000000002, dt.datetime(2026, 1, 5, 0, 16, 32, 72794)),
        (2, "line\nbreak", float("nan"), None),
        (3, "  padded  ", -0.1, dt.datetime(2026, 6, 30, 23, 59, 59, 999999)),
        (4, "", None, dt.datetime(2026, 2, 1)),
        (5, None, 1e308, dt.datetime(2026, 3, 1, 12)),
        (6, "Organización, tipo \"B\"", 5e-324, dt.datetime(2026, 3, 1, 12)),
    ]
    df = spark.createDataFrame(rows, schema)
    path = csv.write_csv(df, str(tmp_path / "out"))
    back = {r.id: r for r in csv.read_csv(spark, path, schema).collect()}
    assert len(back) == len(rows)
    for i, s, x, ts in rows:
        r = back[i]
        assert r.s == s
        assert r.ts == ts
        if x is None or (isinstance(x, float) and math.isnan(x)):
            assert r.x is None
        else:
            assert r.x == x


def test_missing_tokens_do_not_change_settled_types(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id,n,s\n1,1,a\n2,NA,NA\n3,,b\n4,3,c\n")
    for multi_line in (True, False, None):
        df = csv.read_csv(spark, str(tmp_path / "in.csv"), multi_line=multi_line)
        assert dict(df.dtypes)["n"] == "bigint"
        assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, 1, "a"), (2, None, None), (3, None, "b"), (4, 3, "c")]


def test_every_missing_token_counts_quoted_or_not(spark, tmp_path):
    tokens = [*csv.MISSING, ""]
    lines = [f'{i},{t},"{t}",{i}.5,x' for i, t in enumerate(tokens)]
    (tmp_path / "in.csv").write_text("\n".join(["id,plain,quoted,d,s", *lines, "90,XNA,na, NA,Na ", "91,1,1,1e3,"]) + "\n")
    fields = csv.read_fields(spark, str(tmp_path / "in.csv"))
    table, columns = csv.settle_columns(fields)
    assert [(c.name, c.data_type, c.n_rows, c.n_missing) for c in columns] == [
        ("id", "bigint", 21, 0), ("plain", "string", 21, 19), ("quoted", "string", 21, 19), ("d", "string", 21, 0), ("s", "string", 21, 1)]
    assert [tuple(r) for r in table.filter("id >= 90").orderBy("id").collect()] == [(90, "XNA", "na", " NA", "Na "), (91, "1", "1", "1e3", None)]


def test_types_fit_all_values(spark, tmp_path):
    rows = ["a,b,c,d,e,f.g", "1,1,9223372036854775807,NA,1d,+7", "-2,2.0,9223372036854775808,,2,-0", "007,1e5,3,null,3,5"]
    (tmp_path / "in.csv").write_text("\n".join(rows) + "\n")
    df = csv.read_csv(spark, str(tmp_path / "in.csv"))
    assert df.dtypes == [("a", "bigint"), ("b", "double"), ("c", "double"), ("d", "double"), ("e", "string"), ("f.g", "bigint")]
    assert [r["a"] for r in df.collect()] == [1, -2, 7]


def test_files_are_split_unless_fields_hold_line_breaks(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("id,s\n" + "".join(f'{i},"a ""b"", c"\n' for i in range(20_000)))
    (tmp_path / "broken.csv").write_text("id,s\n" + "".join(f'{i},"a ""b""\nc"\n' for i in range(1000)))
    assert not csv.spans_lines(spark, str(tmp_path / "plain.csv")) and csv.spans_lines(spark, str(tmp_path / "broken.csv"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        plain, broken = (csv.read_csv(spark, str(tmp_path / f"{name}.csv")) for name in ("plain", "broken"))
        assert plain.select("s").distinct().collect()[0][0] == 'a "b", c' and plain.count() == 20_000
        assert broken.select("s").distinct().collect()[0][0] == 'a "b"\nc' and broken.count() == 1000
        assert plain.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
