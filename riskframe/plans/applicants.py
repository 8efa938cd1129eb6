"""Jobs over the application tables: label reports, category coding, checks,
standardisation, external-score AUCs and drift between train and test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import safe_ratio
from riskframe.operators import binning, profiling
from riskframe.operators.metrics import roc_auc as auc_by
from riskframe.operators.ordering import exact_quantiles, with_count_less
from riskframe.session import run_folder
from riskframe.sources import layers
from riskframe.sources.schemas import CATEGORICAL_COLUMNS
from riskframe.sources.tables import Tables

KEY = "SK_ID_CURR"
SCALED_FEATURES = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]


def target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applicants per non-NULL label value."""
    return profiling.value_counts(Tables(spark, data_dir).train, "TARGET").select(
        "TARGET", F.col("n").cast("long"))


TARGET_COUNTS_SQL = "SELECT TARGET, count(*) AS n FROM application_train WHERE TARGET IS NOT NULL GROUP BY TARGET"


def default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training applicants and their mean label."""
    return profiling.event_rate(Tables(spark, data_dir).train, "TARGET").select(
        F.col("n").cast("long"), "default_rate")


DEFAULT_RATE_SQL = "SELECT count(TARGET) AS n, avg(TARGET) AS default_rate FROM application_train"


def target_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of the training label, empty bins included."""
    return profiling.equal_width_histogram(Tables(spark, data_dir).train, "TARGET", bins)


TARGET_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(TARGET AS DOUBLE) AS x FROM application_train WHERE TARGET IS NOT NULL),
m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN m.hi = m.lo THEN 0 ELSE least(floor((x - m.lo) / ((m.hi - m.lo) / 10)), 9) END AS bin
      FROM v, m),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
r AS (SELECT CAST(i AS INTEGER) AS bin FROM range(10) t(i), m WHERE m.hi <> m.lo OR i = 0)
SELECT r.bin, m.lo + r.bin * (m.hi - m.lo) / 10 AS lo,
       CASE WHEN m.hi = m.lo THEN m.lo ELSE m.lo + (r.bin + 1) * (m.hi - m.lo) / 10 END AS hi,
       coalesce(c.n, 0) AS n
FROM r CROSS JOIN m LEFT JOIN c ON c.bin = r.bin"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled training row: N0 / N1 for defaults and 1.0 for repayments."""
    train = Tables(spark, data_dir).train.where(F.col("TARGET").isNotNull()).select(KEY, "TARGET")
    return with_class_weight(train, "TARGET").select(KEY, "TARGET", "weight")


def with_class_weight(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Add ``out`` so that both classes weigh the same in total (1.0 if no positives)."""
    n0 = df.agg(F.count_if(F.col(label) == 0)).scalar()
    n1 = df.agg(F.count_if(F.col(label) == 1)).scalar()
    w = F.when((F.col(label) == 1) & (n1 > 0), n0 / n1).otherwise(F.lit(1.0))
    return df.withColumn(out, w.cast("double"))


CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE TARGET = 0) AS n0, count(*) FILTER (WHERE TARGET = 1) AS n1
           FROM application_train)
SELECT SK_ID_CURR, TARGET, CASE WHEN TARGET = 1 AND n1 > 0 THEN n0 / n1 ELSE 1.0 END AS weight
FROM application_train, c WHERE TARGET IS NOT NULL"""


def fill_categories(spark: SparkSession, data_dir: str, token: str = "MISSING") -> DataFrame:
    """Every applicant's categorical columns with NULL replaced by ``token``."""
    t = Tables(spark, data_dir)
    cols = [KEY] + CATEGORICAL_COLUMNS
    apps = t.train.select(*cols).unionByName(t.test.select(*cols))
    return apps.fillna(token, subset=CATEGORICAL_COLUMNS)


FILL_CATEGORIES_SQL = (
    "SELECT SK_ID_CURR, " + ", ".join(f"coalesce({c}, 'MISSING') AS {c}" for c in CATEGORICAL_COLUMNS)
    + " FROM (SELECT SK_ID_CURR, " + ", ".join(CATEGORICAL_COLUMNS) + " FROM application_train"
    + " UNION ALL SELECT SK_ID_CURR, " + ", ".join(CATEGORICAL_COLUMNS) + " FROM application_test)"
)


def scale_features(spark: SparkSession, data_dir: str, cols=tuple(SCALED_FEATURES)) -> DataFrame:
    """z-scores of applicant amounts and external scores with training-set mean and sd."""
    t = Tables(spark, data_dir)
    cols = list(cols)
    train = t.train
    # Scalar subqueries over the training table, merged by Catalyst into one aggregation.
    mean = {c: train.agg(F.avg(c)).scalar() for c in cols}
    sd = {c: train.agg(F.stddev_samp(c)).scalar() for c in cols}
    apps = t.train.select(KEY, *cols).unionByName(t.test.select(KEY, *cols))
    z = [
        F.struct(F.lit(c).alias("feature"), F.when(sd[c] > 0, (F.col(c) - mean[c]) / sd[c]).alias("z"))
        for c in cols
    ]
    return apps.select(KEY, F.explode(F.array(*z)).alias("__f")).select(KEY, "__f.feature", "__f.z")


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


SCALE_FEATURES_SQL = (
    "WITH tr AS (SELECT " + ", ".join(f"{_nan_null(c)} AS {c}" for c in SCALED_FEATURES) + " FROM application_train),\n"
    "s AS (SELECT " + ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in SCALED_FEATURES)
    + " FROM tr),\n"
    "apps AS (SELECT SK_ID_CURR, " + ", ".join(f"{_nan_null(c)} AS {c}" for c in SCALED_FEATURES)
    + " FROM application_train UNION ALL SELECT SK_ID_CURR, "
    + ", ".join(f"{_nan_null(c)}" for c in SCALED_FEATURES) + " FROM application_test)\n"
    + "\nUNION ALL\n".join(
        f"SELECT SK_ID_CURR, '{c}' AS feature, CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} END AS z FROM apps, s"
        for c in SCALED_FEATURES)
)


def _categories_long(df: DataFrame, cols=CATEGORICAL_COLUMNS) -> DataFrame:
    return df.select(KEY, *cols).unpivot([KEY], list(cols), "column_name", "value")


def fit_category_vocabulary(train: DataFrame, cols=CATEGORICAL_COLUMNS) -> DataFrame:
    """(column_name, value, code): distinct non-NULL training values per column,
    coded by their position in UTF-8 byte order (Spark's string order)."""
    pairs = _categories_long(train, cols).where(F.col("value").isNotNull()).select("column_name", "value").distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return pairs.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_category_codes(df: DataFrame, vocab: DataFrame, cols=CATEGORICAL_COLUMNS) -> DataFrame:
    """(SK_ID_CURR, column_name, code); NULL and unseen values get -1.

    All NULLs of a column would share one join key. They are spread by a second
    one, which is 0 for every value and never 0 for a NULL.
    """
    value, spread = F.coalesce("value", F.lit("")), F.when(F.col("value").isNull(), 1 + F.pmod(F.xxhash64(KEY), F.lit(1 << 20))).otherwise(0)
    long = _categories_long(df, cols).select(KEY, "column_name", value.alias("value"), spread.alias("spread"))
    coded = long.join(vocab.withColumn("spread", F.lit(0).cast("long")), ["column_name", "value", "spread"], "left")
    return coded.select(KEY, "column_name", F.coalesce("code", F.lit(-1)).alias("code"))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes of every applicant, fitted on training applicants."""
    t = Tables(spark, data_dir)
    vocab = fit_category_vocabulary(t.train)
    cols = [KEY] + CATEGORICAL_COLUMNS
    apps = t.train.select(*cols).unionByName(t.test.select(*cols))
    return apply_category_codes(apps, vocab)


CATEGORY_CODES_SQL = (
    "WITH apps AS (SELECT SK_ID_CURR, " + ", ".join(CATEGORICAL_COLUMNS) + " FROM application_train"
    " UNION ALL SELECT SK_ID_CURR, " + ", ".join(CATEGORICAL_COLUMNS) + " FROM application_test),\n"
    "long AS (UNPIVOT apps ON " + ", ".join(CATEGORICAL_COLUMNS) + " INTO NAME column_name VALUE value),\n"
    "tr AS (UNPIVOT (SELECT " + ", ".join(CATEGORICAL_COLUMNS) + " FROM application_train) ON "
    + ", ".join(CATEGORICAL_COLUMNS) + " INTO NAME column_name VALUE value),\n"
    "vocab AS (SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name "
    "ORDER BY value) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT column_name, value FROM tr))\n"
    "SELECT a.SK_ID_CURR, c.column_name, coalesce(v.code, -1) AS code\n"
    "FROM apps a CROSS JOIN (SELECT unnest(['" + "', '".join(CATEGORICAL_COLUMNS) + "']) AS column_name) c\n"
    "LEFT JOIN long l ON l.SK_ID_CURR = a.SK_ID_CURR AND l.column_name = c.column_name\n"
    "LEFT JOIN vocab v ON v.column_name = c.column_name AND v.value = l.value"
)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical values of test applicants never seen among training applicants."""
    t = Tables(spark, data_dir)
    test = _categories_long(t.test).where(F.col("value").isNotNull())
    counts = test.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_test"))
    seen = _categories_long(t.train).where(F.col("value").isNotNull()).select("column_name", "value").distinct()
    return counts.join(seen, ["column_name", "value"], "left_anti")


UNSEEN_CATEGORIES_SQL = (
    "WITH te AS (UNPIVOT (SELECT " + ", ".join(CATEGORICAL_COLUMNS) + " FROM application_test) ON "
    + ", ".join(CATEGORICAL_COLUMNS) + " INTO NAME column_name VALUE value),\n"
    "tr AS (UNPIVOT (SELECT " + ", ".join(CATEGORICAL_COLUMNS) + " FROM application_train) ON "
    + ", ".join(CATEGORICAL_COLUMNS) + " INTO NAME column_name VALUE value)\n"
    "SELECT column_name, value, count(*) AS n_test FROM te\n"
    "WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr.column_name = te.column_name AND tr.value = te.value)\n"
    "GROUP BY column_name, value"
)


class ScoringColumnsMissing(ValueError):
    """The scoring table lacks a training input column or holds it with another type."""


def scoring_column_problems(train_schema: T.StructType, test_schema: T.StructType,
                            label: str = "TARGET") -> list[tuple[str, str]]:
    """(column_name, problem) for each expected column the scoring table lacks or retypes."""
    have = {f.name.lower(): f.dataType for f in test_schema.fields}
    problems = []
    for f in train_schema.fields:
        if f.name == label:
            continue
        t = have.get(f.name.lower())
        if t is None:
            problems.append((f.name, "missing"))
        elif t != f.dataType:
            problems.append((f.name, "type_mismatch"))
    return problems


def check_scoring_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training input columns that the scoring table lacks or holds with another type."""
    from riskframe.sources.tables import table_path
    train = spark.read.parquet(table_path(data_dir, "application_train"))
    test = spark.read.parquet(table_path(data_dir, "application_test"))
    rows = scoring_column_problems(train.schema, test.schema)
    return spark.createDataFrame(rows, "column_name string, problem string")


def require_scoring_columns(train_schema: T.StructType, test_schema: T.StructType, label: str = "TARGET") -> None:
    """Stop scoring when the scoring table does not have every training input column."""
    problems = scoring_column_problems(train_schema, test_schema, label)
    if problems:
        raise ScoringColumnsMissing(", ".join(f"{c}: {p}" for c, p in problems))


class InvalidApplications(ValueError):
    """Application rows break the key or label rules."""


def application_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application rows that repeat an id across both tables or carry a bad label."""
    t = Tables(spark, data_dir)
    apps = (t.train.select(F.lit("application_train").alias("table_name"), KEY, "TARGET")
            .unionByName(t.test.select(F.lit("application_test").alias("table_name"), KEY,
                                       F.lit(None).cast("int").alias("TARGET"))))
    repeated = apps.groupBy(KEY).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(KEY)
    dup_rows = apps.join(repeated, KEY, "left_semi").select("table_name", KEY, F.lit("id_repeated").alias("rule"))
    bad = apps.where((F.col("table_name") == "application_train")
                     & (F.col("TARGET").isNull() | ~F.col("TARGET").isin(0, 1)))
    return dup_rows.unionByName(bad.select("table_name", KEY, F.lit("bad_target").alias("rule")))


def validate_applications(spark: SparkSession, data_dir: str, root: str | None = None,
                          fail: bool = True) -> DataFrame:
    """Check the key and label rules of the application tables.

    The report is written to ``<root>/quality/application_violations`` and
    returned read back. With ``fail`` (the default) the run stops with
    :class:`InvalidApplications` when the report has any row; the written
    report then tells which rows broke which rule.
    """
    root = root or run_folder(spark, "layers")
    path = layers.write_layer(application_violations(spark, data_dir), root, "quality", "application_violations")
    report = spark.read.parquet(path)
    if fail and report.limit(1).count() > 0:
        raise InvalidApplications(f"application rows break the key or label rules; see {path}")
    return report


VALIDATE_APPLICATIONS_SQL = """
WITH apps AS (SELECT 'application_train' AS table_name, SK_ID_CURR, TARGET FROM application_train
              UNION ALL SELECT 'application_test', SK_ID_CURR, NULL FROM application_test),
rep AS (SELECT SK_ID_CURR FROM apps GROUP BY SK_ID_CURR HAVING count(*) > 1)
SELECT table_name, SK_ID_CURR, 'id_repeated' AS rule FROM apps WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM rep)
UNION ALL
SELECT table_name, SK_ID_CURR, 'bad_target' FROM apps
WHERE table_name = 'application_train' AND (TARGET IS NULL OR TARGET NOT IN (0, 1))"""


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of training applicants for every value of every categorical column."""
    train = Tables(spark, data_dir).train
    long = train.select("TARGET", *CATEGORICAL_COLUMNS).unpivot(["TARGET"], CATEGORICAL_COLUMNS,
                                                               "column_name", "value")
    return profiling.event_rate(long, "TARGET", by=["column_name", "value"])


DEFAULT_RATE_BY_CATEGORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(TARGET) AS n, avg(TARGET) AS default_rate "
    f"FROM application_train GROUP BY {c}"
    for c in CATEGORICAL_COLUMNS
)

EXT_SOURCES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of each external score (negated: a low score means risk) against the label."""
    train = Tables(spark, data_dir).train
    long = train.select("TARGET", *[(-F.col(c)).alias(c) for c in EXT_SOURCES]).unpivot(
        ["TARGET"], EXT_SOURCES, "score_name", "score")
    found = auc_by(long, "TARGET", "score", by=["score_name"])
    # A score without values still gets its row.
    names = spark.createDataFrame([(c,) for c in EXT_SOURCES], "score_name string")
    return names.join(found, "score_name", "left").select("score_name", F.coalesce("n", F.lit(0)).alias("n"), "auc")


def _pair_auc_sql(select_score: str, group: str) -> str:
    """AUC by explicit pair counting (a different statement of the same number)."""
    return f"""
WITH s AS ({select_score}),
c AS (SELECT {group} AS g, score, count(*) FILTER (WHERE TARGET = 1) AS pos, count(*) FILTER (WHERE TARGET = 0) AS neg
      FROM s GROUP BY ALL),
t AS (SELECT g, sum(pos) AS p, sum(neg) AS n FROM c GROUP BY g),
pairs AS (SELECT a.g, sum(a.pos * b.neg * CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS u
          FROM c a JOIN c b ON a.g IS NOT DISTINCT FROM b.g GROUP BY a.g)"""


ROC_AUC_SQL = _pair_auc_sql(
    " UNION ALL ".join(
        f"SELECT '{c}' AS score_name, TARGET, -{c} AS score FROM application_train "
        f"WHERE TARGET IS NOT NULL AND {c} IS NOT NULL AND NOT isnan({c})"
        for c in EXT_SOURCES),
    "score_name") + """
SELECT t.g AS score_name, CAST(t.p + t.n AS BIGINT) AS n, CASE WHEN t.p > 0 AND t.n > 0 THEN u / (t.p * t.n) END AS auc
FROM t JOIN pairs USING (g)"""


def roc_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the second external score per income type (NULL a group of its own)."""
    train = Tables(spark, data_dir).train
    s = train.select("NAME_INCOME_TYPE", "TARGET", (-F.col("EXT_SOURCE_2")).alias("score"))
    return auc_by(s, "TARGET", "score", by=["NAME_INCOME_TYPE"]).select(
        "NAME_INCOME_TYPE", "n", "positives", "auc")


ROC_AUC_BY_SEGMENT_SQL = _pair_auc_sql(
    "SELECT NAME_INCOME_TYPE, TARGET, -EXT_SOURCE_2 AS score FROM application_train "
    "WHERE TARGET IS NOT NULL AND EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)",
    "NAME_INCOME_TYPE") + """
SELECT t.g AS NAME_INCOME_TYPE, CAST(t.p + t.n AS BIGINT) AS n, CAST(t.p AS BIGINT) AS positives,
       CASE WHEN t.p > 0 AND t.n > 0 THEN u / (t.p * t.n) END AS auc
FROM t JOIN pairs ON t.g IS NOT DISTINCT FROM pairs.g"""


def decile_edges_by_feature(values: DataFrame, features: list[str]) -> DataFrame:
    """feature and edges: the distinct exact decile edges of the (feature, value) rows, one row per feature."""
    edges: dict[str, set] = {f: set() for f in features}
    for r in exact_quantiles(values, "value", [i / 10 for i in range(11)], by=["feature"]).collect():
        edges[r["feature"]].add(r["value"])
    return values.sparkSession.createDataFrame([(f, sorted(e)) for f, e in edges.items()], "feature string, edges array<double>")


def with_decile_bin(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``bin``: 0, 1, ... for (lo, hi] between the edges, the end bins open, and -1 for a missing value."""
    # One row per feature: a fixed, short list.
    joined = with_count_less(values.join(F.broadcast(edges), "feature"), F.col("value"), F.col("edges"), "__c", 11)
    last = F.greatest(F.size("edges") - 2, F.lit(0))
    found = F.when(F.col("value").isNull(), F.lit(-1)).otherwise(F.least(F.greatest(F.col("__c") - 1, F.lit(0)), last))
    return joined.withColumn("bin", found.cast("int")).drop("__c", "edges")


def population_stability(spark: SparkSession, data_dir: str, cols=tuple(SCALED_FEATURES),
                         floor: float = 0.0001) -> DataFrame:
    """Population stability index of each feature between train and test.

    Bins are the exact decile bins of the training values (distinct edges,
    (lo, hi] intervals, the first holding the minimum); test values outside the
    training range go to the end bins and NULL is a bin of its own. Shares are
    floored at ``floor``; psi = sum((q - p) * ln(q / p)).
    """
    t = Tables(spark, data_dir)
    cols = list(cols)
    train = t.train.select(*cols).unpivot([], cols, "feature", "value")
    test = t.test.select(*cols).unpivot([], cols, "feature", "value")
    edges = decile_edges_by_feature(train, cols)
    n_bins = {r["feature"]: max(1, len(r["edges"]) - 1) for r in edges.collect()}
    p = with_decile_bin(train, edges).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("np"))
    q = with_decile_bin(test, edges).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("nq"))
    frame_rows = [(f, b) for f in cols for b in [-1] + list(range(n_bins[f]))]
    frame = spark.createDataFrame(frame_rows, "feature string, bin int")
    j = frame.join(p, ["feature", "bin"], "left").join(q, ["feature", "bin"], "left").fillna(0, ["np", "nq"])
    w = Window.partitionBy("feature")
    share_p = F.greatest(safe_ratio(F.col("np"), F.sum("np").over(w)), F.lit(floor))
    share_q = F.greatest(safe_ratio(F.col("nq"), F.sum("nq").over(w)), F.lit(floor))
    j = j.select("feature", share_p.alias("p"), share_q.alias("q"))
    return j.groupBy("feature").agg(F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"))


def supervised_bins(spark: SparkSession, data_dir: str, most: int = 5) -> DataFrame:
    """Every numeric applicant column cut into the value ranges that best separate defaults."""
    train = Tables(spark, data_dir).train
    columns = [f.name for f in train.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in (KEY, "TARGET")]
    values = train.select(F.col("TARGET").alias("event"), *[F.col(c).cast("double") for c in columns]).unpivot("event", columns, "feature", "value")
    return binning.supervised_bins(values, most)
