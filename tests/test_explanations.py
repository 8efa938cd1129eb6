"""Contributions of model inputs against a walk through every tree, row by row."""

from __future__ import annotations

import math
import random

import pytest

from riskframe.models import boosting, explanations
from riskframe.models.boosting import BoostingParams


@pytest.mark.parametrize("nominal", [False, True])
def test_contributions_add_up_to_the_log_odds(spark, nominal):
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "b", "c", None]), draw.random(), draw.choice([None, draw.random()]), 5.0) for i in range(600)]
    labelled = [(*r, int(draw.random() < (0.7 if r[1] == "a" else 0.2) * (r[2] + (r[3] or 1)) / 1.5)) for r in rows]
    train = spark.createDataFrame(labelled, "id long, kind string, x double, y double, flat double, label int").cache()
    spec = boosting.infer_spec(train, ("id", "label"))
    model = boosting.fit(train, spec, BoostingParams(rounds=4, depth=3, nominal=nominal), "label")
    asked = train.limit(50)
    found = {}
    explained = explanations.explain(model, spec, train, asked, "id")
    # Leaves are added up inside the row, not joined with their credits one by one.
    assert "Join" not in explained._jdf.queryExecution().optimizedPlan().toString()
    for r in explained.collect():
        found.setdefault(r["id"], {})[r["feature"]] = (r["contribution"], r["base"])
    for r in boosting.predict(model, asked, ["id"]).collect():
        parts = found[r["id"]]
        assert set(parts) == {"kind", "x", "y", "flat"} and parts["flat"][0] == 0
        assert sum(c for c, _ in parts.values()) + parts["x"][1] == pytest.approx(math.log(r["pd"] / (1 - r["pd"])), abs=1e-9)

    # Node values from the rows themselves: the base is the mean margin of the training rows.
    margins = [math.log(r["pd"] / (1 - r["pd"])) for r in boosting.predict(model, train, ["id"]).collect()]
    assert parts["x"][1] == pytest.approx(sum(margins) / len(margins), abs=1e-9)


def test_credits_follow_the_path():
    text = """GBTClassificationModel: uid = x
  Tree 0 (weight 1.0):
    If (feature 2 <= 0.5)
     If (feature 0 in {1.0,2.0})
      Predict: -1.0
     Else (feature 0 not in {1.0,2.0})
      Predict: 3.0
    Else (feature 2 > 0.5)
     Predict: 5.0
  Tree 1 (weight 0.1):
    Predict: 0.25
"""
    tree, stump = explanations.read_trees(text)
    tree.fill([6, 2, 8])
    assert tree.output == 2.5 and tree.left.output == 0.0
    assert tree.credits() == [{0: -1.0, 2: -2.5}, {0: 3.0, 2: -2.5}, {2: 2.5}]
    assert stump.credits() == [{}] and stump.output == 0.25
