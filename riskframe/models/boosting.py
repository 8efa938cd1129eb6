"""Gradient-boosted trees for the default label, as one MLlib pipeline.

Stages, all saved with the fitted model:

1. ``StringIndexer`` codes every categorical column by the byte order of the
   training values; NULL and unseen values get one extra code.
2. ``SQLTransformer`` turns codes and numbers into double slots. A numeric
   column that is missing in training gets two slots, filled with -1e30 and
   +1e30, so a split can send missing values either way (missingness stays a
   signal instead of being imputed). Codes are ordered numbers unless the
   model is asked to treat categories as unordered sets.
3. ``VectorAssembler`` and ``GBTClassifier``.

MLlib trains each tree level with one distributed aggregation of binned
statistics; only the trees reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark import SparkContext, StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING_LOW, MISSING_HIGH = -1e30, 1e30


@dataclass(frozen=True)
class BoostingParams:
    """Training settings; the defaults are the credit workflow's."""

    rounds: int = 100
    rate: float = 0.1
    depth: int = 6
    seed: int = 42
    max_bins: int = 256
    subsample: float = 1.0
    feature_subset: str = "all"
    nominal: bool = False

    def with_(self, **kw) -> "BoostingParams":
        return replace(self, **kw)


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns feed the model and how."""

    categorical: tuple
    numeric: tuple
    nullable: tuple  # numeric columns that get a second (high) slot

    def slots(self) -> list[tuple[str, str]]:
        """(slot column, source column) in assembler order."""
        out = [(f"{c}__code", c) for c in self.categorical]
        for c in self.numeric:
            out.append((f"{c}__lo", c))
            if c in self.nullable:
                out.append((f"{c}__hi", c))
        return out

    def sources(self) -> list[str]:
        return list(self.categorical) + list(self.numeric)


def infer_spec(train: DataFrame, exclude: Sequence[str]) -> FeatureSpec:
    """Every column except ``exclude``: strings are categorical, numbers numeric.

    Numeric columns with a NULL in ``train`` get two slots (one aggregation).
    """
    cats, nums = [], []
    for f in train.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.StringType):
            cats.append(f.name)
        elif isinstance(f.dataType, (T.NumericType, T.BooleanType)):
            nums.append(f.name)
    if nums:
        row = train.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nums]).first()
        nullable = tuple(c for c in nums if row[c] > 0)
    else:
        nullable = ()
    return FeatureSpec(tuple(cats), tuple(nums), nullable)


def _prep_statement(spec: FeatureSpec, nominal: bool) -> str:
    parts = ["*"]
    for c in spec.categorical:
        src = f"`{c}__idx`" if nominal else f"CAST(`{c}__idx` AS DOUBLE)"
        parts.append(f"{src} AS `{c}__code`")
    for c in spec.numeric:
        parts.append(f"coalesce(CAST(`{c}` AS DOUBLE), {MISSING_LOW}) AS `{c}__lo`")
        if c in spec.nullable:
            parts.append(f"coalesce(CAST(`{c}` AS DOUBLE), {MISSING_HIGH}) AS `{c}__hi`")
    return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def build_pipeline(spec: FeatureSpec, params: BoostingParams, label: str = "TARGET",
                   weight_col: str | None = None) -> Pipeline:
    stages = []
    if spec.categorical:
        stages.append(StringIndexer(
            inputCols=list(spec.categorical), outputCols=[f"{c}__idx" for c in spec.categorical],
            stringOrderType="alphabetAsc", handleInvalid="keep"))
    stages.append(SQLTransformer(statement=_prep_statement(spec, params.nominal)))
    stages.append(VectorAssembler(inputCols=[s for s, _ in spec.slots()], outputCol="features",
                                  handleInvalid="keep"))
    gbt = GBTClassifier(
        labelCol=label, featuresCol="features", maxIter=params.rounds, stepSize=params.rate,
        maxDepth=params.depth, seed=params.seed, maxBins=params.max_bins,
        subsamplingRate=params.subsample, featureSubsetStrategy=params.feature_subset,
        checkpointInterval=10,
    )
    if weight_col:
        gbt.setWeightCol(weight_col)
    stages.append(gbt)
    return Pipeline(stages=stages)


def fit(train: DataFrame, spec: FeatureSpec, params: BoostingParams, label: str = "TARGET",
        weight_col: str | None = None, at_once: int = 1) -> PipelineModel:
    """Fit the pipeline on labelled rows.

    Every tree level waits for the largest partition, and every partition sends
    its binned statistics whatever its number of rows. So the rows are dealt
    evenly, to no more partitions than there are cores, shared between the
    ``at_once`` fits that run at the same time. They are read a few times before
    the booster keeps its own binned copy in memory, so they stay on disk.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    src = train.withColumn(label, F.col(label).cast("double")).repartition(-(-cores // at_once)).persist(StorageLevel.DISK_ONLY)
    try:
        return build_pipeline(spec, params, label, weight_col).fit(src)
    finally:
        src.unpersist()


def booster(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def first_trees(model: PipelineModel, rounds: int) -> PipelineModel:
    """The model as it was after ``rounds`` rounds: later trees never change earlier ones."""
    *preparation, gbt = model.stages
    java = gbt._java_obj
    build = SparkContext.getOrCreate()._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    shorter = GBTClassificationModel(build(gbt.uid, java.trees()[:rounds], java.treeWeights()[:rounds], gbt.numFeatures, gbt.numClasses))
    return PipelineModel([*preparation, gbt._copyValues(shorter)])


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str], out: str = "pd") -> DataFrame:
    """``keep`` columns plus ``out`` = probability of class 1, in [0, 1]."""
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array("probability")[1].alias(out))


def prepared(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` passed through every stage except the booster (adds ``features``)."""
    out = df
    for stage in model.stages[:-1]:
        out = stage.transform(out)
    return out


def staged_margins(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per input row and round r: ``keep``, ``round`` and the margin of the first r trees.

    Each tree is applied as its own (JVM) prediction column. The margins are summed
    up inside the row before it becomes one row per round, so nothing is shuffled.
    """
    gbt = booster(model)
    trees, weights = gbt.trees, gbt.treeWeights
    out = prepared(model, df).select(*keep, "features")
    names = []
    for i, tree in enumerate(trees):
        name = f"__t{i}"
        tree = tree.copy()
        tree.setPredictionCol(name)
        out = tree.transform(out)
        names.append(name)
    terms = F.array(*[F.col(n) * F.lit(float(w)) for n, w in zip(names, weights)])
    margins = F.aggregate(terms, F.array().cast("array<double>"), lambda sums, term: F.concat(
        sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0.0)) + term)))
    return out.select(*keep, F.posexplode(margins).alias("__r", "margin")).select(*keep, (F.col("__r") + 1).alias("round"), "margin")


def slot_importances(model: PipelineModel, spec: FeatureSpec) -> dict[str, float]:
    """Importance per source column: the booster's slot importances summed."""
    imp = booster(model).featureImportances.toArray()
    out = {c: 0.0 for c in spec.sources()}
    for (slot, src), v in zip(spec.slots(), imp):
        out[src] += float(v)
    return out
