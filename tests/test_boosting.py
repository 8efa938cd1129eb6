"""Training is dealt to no more tasks than there are cores, however many partitions the rows come in."""

import pytest
from pyspark.ml import PipelineModel

from riskframe.models import boosting


@pytest.mark.parametrize("at_once", [1, 2, 1000])
def test_fit_trains_in_no_more_partitions_than_cores(spark, monkeypatch, at_once):
    seen = []

    class Recorder:
        def fit(self, rows):
            seen.append((rows.rdd.getNumPartitions(), rows.count()))

    monkeypatch.setattr(boosting, "build_pipeline", lambda *args: Recorder())
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(1000).selectExpr("id", "id % 2 AS TARGET").repartition(5 * cores)
    boosting.fit(rows, boosting.FeatureSpec((), ("id",), ()), boosting.BoostingParams(), at_once=at_once)
    assert seen == [(-(-cores // at_once), 1000)]


def test_fit_deals_rows_evenly(spark, monkeypatch):
    seen = []

    class Recorder:
        def fit(self, rows):
            seen.extend(rows.rdd.glom().map(len).collect())

    monkeypatch.setattr(boosting, "build_pipeline", lambda *args: Recorder())
    cores = spark.sparkContext.defaultParallelism
    # All rows are in one of many partitions.
    rows = spark.range(1000 * cores, numPartitions=1).selectExpr("id", "id % 2 AS TARGET").union(spark.range(0).selectExpr("id", "id AS TARGET"))
    boosting.fit(rows, boosting.FeatureSpec((), ("id",), ()), boosting.BoostingParams())
    assert len(seen) == cores and max(seen) <= 1.1 * min(seen)


def test_first_trees_equal_a_shorter_training(spark, tmp_path):
    rows = spark.range(400).selectExpr("id % 37 AS a", "IF(id % 5 = 0, NULL, id % 11) AS b", "CAST(id % 3 AS string) AS c", "CAST((id * id) % 7 < 3 AS int) AS TARGET", "id")
    spec = boosting.infer_spec(rows, ["TARGET", "id"])
    params = boosting.BoostingParams(rounds=6, depth=3)
    longer, shorter = (boosting.fit(rows, spec, params.with_(rounds=n)) for n in (6, 2))
    boosting.first_trees(longer, 2).write().save(str(tmp_path / "model"))
    cut = PipelineModel.load(str(tmp_path / "model"))

    def scores(model):
        return {r.id: r.pd for r in boosting.predict(model, rows, ["id"]).collect()}

    assert boosting.booster(cut).getNumTrees == 2
    assert scores(cut) == pytest.approx(scores(shorter), abs=1e-12)
    assert scores(cut) != pytest.approx(scores(longer), abs=1e-6)
