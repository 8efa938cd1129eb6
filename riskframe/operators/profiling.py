"""Profiling and report aggregates: counts, shares, distributions, histograms.

Every report is one or two aggregations whose output is a handful of rows;
scalar totals are computed in the same aggregation pass or as a one-row
aggregate joined back (a one-row side is the only thing these plans broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import count_where, percent, round_half_away
from riskframe.operators import ordering
from riskframe.session import written


def value_counts(df: DataFrame, column: str, keep_null: bool = False, out: str = "n") -> DataFrame:
    """Rows per distinct value of ``column``; NULL is a group only with ``keep_null``."""
    src = df if keep_null else df.where(F.col(column).isNotNull())
    return src.groupBy(column).agg(F.count(F.lit(1)).alias(out))


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Share (0 to 1) of the non-NULL rows per value of ``column``."""
    counts = value_counts(df, column, out="__n")
    total = counts.agg(F.sum("__n")).scalar()
    return counts.select(column, (F.col("__n") / total).alias("share"))


def distribution(df: DataFrame, column: str, count_name: str, scale: int = 2) -> DataFrame:
    """Count and percentage (0 to 100, rounded) of all rows per value; NULL is a group."""
    counts = value_counts(df, column, keep_null=True, out=count_name)
    total = counts.agg(F.sum(count_name)).scalar()
    return counts.select(
        column, F.col(count_name).cast("long").alias(count_name),
        percent(count_name, total, scale).alias("percentage"),
    )


def summary_by(df: DataFrame, by: str, value: str, scale: int = 2) -> DataFrame:
    """Per group of positive ``value``: count and rounded mean, min and max."""
    v = F.col(value)
    return (
        df.where(v > 0)
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("total_applications"),
            round_half_away(F.avg(v), scale).alias("avg_annuity"),
            round_half_away(F.min(v), scale).alias("min_annuity"),
            round_half_away(F.max(v), scale).alias("max_annuity"),
        )
    )


def event_rate(df: DataFrame, label: str, by: Sequence[str] = (), rate: str = "default_rate") -> DataFrame:
    """Labelled rows (n) and mean label per group; rows with a NULL label are not counted."""
    lab = F.col(label)
    aggs = [F.count(lab).alias("n"), F.avg(lab.cast("double")).alias(rate)]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def equal_width_histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over [min, max] of the non-NULL values, empty bins included.

    Bin b spans [min + b*w, min + (b+1)*w) with w = (max - min) / bins, the
    maximum in the last bin. With min = max there is one bin holding all values.
    """
    spark = df.sparkSession
    v = F.col(column).cast("double")
    vals = df.where(F.col(column).isNotNull()).select(v.alias("__v"))
    # Scalar subqueries: Catalyst merges them into one aggregation, run once.
    lo_all, hi_all = vals.agg(F.min("__v")).scalar(), vals.agg(F.max("__v")).scalar()
    width = (hi_all - lo_all) / bins
    binned = vals.select(
        F.when(hi_all == lo_all, F.lit(0))
        .otherwise(F.least(F.floor((F.col("__v") - lo_all) / width), F.lit(bins - 1)))
        .cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    frame = frame.where(lo_all.isNotNull() & ((hi_all != lo_all) | (F.col("bin") == 0)))
    out = frame.join(counts, "bin", "left")
    lo = lo_all + F.col("bin") * width
    hi = F.when(hi_all == lo_all, lo_all).otherwise(lo_all + (F.col("bin") + 1) * width)
    return out.select(
        "bin", lo.alias("lo"), hi.alias("hi"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def box_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """Box-plot numbers per non-NULL group: quartiles, whiskers and outliers.

    Whiskers are the most extreme values within 1.5 IQR of the quartiles. The
    rows are read once, to count every distinct value of each group.
    """
    counts = written(ordering.value_counts(df.where(F.col(by).isNotNull()), value, by), "value-counts")
    q = ordering.quantiles_of_counts(counts, [0.25, 0.5, 0.75], [by])
    quart = q.groupBy(by).agg(
        F.first("n").alias("n"),
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        by, "n", "q1", "median", "q3",
        (F.col("q1") - 1.5 * iqr).alias("__lo"), (F.col("q3") + 1.5 * iqr).alias("__hi"),
    )
    fences = written(fences, "fences")
    joined = counts.join(fences.select(by, "__lo", "__hi"), by)
    inside = F.col("__rf_v").between(F.col("__lo"), F.col("__hi"))
    whiskers = joined.groupBy(by).agg(
        F.min(F.when(inside, F.col("__rf_v"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("__rf_v"))).alias("whisker_hi"),
        F.sum(F.when(inside, 0).otherwise(F.col("__rf_c"))).alias("n_outliers"),
    )
    return fences.drop("__lo", "__hi").join(whiskers, by).select(
        by, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"
    )


def table_shape(tables: dict[str, DataFrame], spark: SparkSession, n_cols_type: str = "long") -> DataFrame:
    """One row per table: n_rows, n_cols."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast(n_cols_type).alias("n_cols")
        )
        for name, df in tables.items()
    ]
    return _union_all(parts)


def type_counts(tables: dict[str, DataFrame], spark: SparkSession) -> DataFrame:
    """One row per table and column type: the SQL type name and the number of columns."""
    rows = []
    for name, df in tables.items():
        counts: dict[str, int] = {}
        for f in df.schema.fields:
            t = sql_type_name(f.dataType)
            counts[t] = counts.get(t, 0) + 1
        rows += [(name, t, n) for t, n in counts.items()]
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("data_type", T.StringType()),
        T.StructField("n_columns", T.LongType()),
    ])
    return spark.createDataFrame(rows, schema)


def sql_type_name(t: T.DataType) -> str:
    """The lower-case SQL name of a type; both timestamp flavours are ``timestamp``."""
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return t.simpleString()


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def distinct_counts(tables: dict[str, DataFrame], approx_rsd: float | None = None) -> DataFrame:
    """One row per string column of each table: distinct non-NULL values.

    The string columns are unpivoted to (column_name, value) pairs. Exact
    counts de-duplicate the pairs with one shuffle (partial aggregation first),
    so no single task holds a column's distinct set. With ``approx_rsd`` each
    column gets one HyperLogLog++ sketch (relative standard deviation
    ``approx_rsd``) merged across partitions: only sketches move, never values.
    """
    parts = []
    for name, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue
        long = df.select(*cols).unpivot([], cols, "column_name", "value")
        if approx_rsd is not None:
            counted = long.groupBy("column_name").agg(F.approx_count_distinct("value", approx_rsd).alias("n_distinct"))
        else:
            pairs = long.where(F.col("value").isNotNull()).distinct()
            counted = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
        names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
        full = names.join(counted, "column_name", "left")
        parts.append(full.select(F.lit(name).alias("table_name"), "column_name",
                                 F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct")))
    return _union_all(parts)


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: rows where the value is NULL (or NaN for doubles)."""
    def missing(c):
        f = df.schema[c]
        cond = F.col(c).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(F.col(c))
        return count_where(cond).alias(c)

    agg = df.agg(*[missing(c) for c in cols])
    return agg.unpivot([], list(cols), "column_name", "n_missing")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
