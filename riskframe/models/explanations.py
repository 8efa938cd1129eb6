"""What each input adds to a boosted model's score.

The value of a tree's node is the mean output of the tree over the training
rows that reach the node. Walking from the root to a leaf, each split credits the
input that it tests with the change of that value. A leaf therefore has a fixed
list of credits, and explaining a row means adding up those of the leaves that
it falls into, one per tree. The credits are a small table of trees and leaves.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.models.boosting import FeatureSpec, booster, prepared

_SPLIT = re.compile(r"If \(feature (\d+)")


@dataclass
class Node:
    """A split on an input slot with two branches, or a leaf with its output."""

    slot: int | None = None
    left: Node | None = None
    right: Node | None = None
    output: float = 0.0
    rows: int = 0

    def fill(self, rows: Sequence[int]) -> None:
        """Set the rows and mean output of every node from the rows of the leaves, left to right."""
        counts = iter(rows)

        def visit(node: Node) -> None:
            if node.slot is None:
                node.rows = next(counts)
                return
            visit(node.left)
            visit(node.right)
            node.rows = node.left.rows + node.right.rows
            # Without training rows both branches count alike.
            a, b = (node.left.rows, node.right.rows) if node.rows else (1, 1)
            node.output = (a * node.left.output + b * node.right.output) / (a + b)

        visit(self)

    def leaves(self) -> list[Node]:
        return [self] if self.slot is None else self.left.leaves() + self.right.leaves()

    def credits(self) -> list[dict[int, float]]:
        """Per leaf, left to right: what the splits above it credit to each slot."""
        if self.slot is None:
            return [{}]
        out = []
        for child in (self.left, self.right):
            for below in child.credits():
                out.append(below | {self.slot: below.get(self.slot, 0.0) + child.output - self.output})
        return out


def read_trees(description: str) -> list[Node]:
    """The trees of a model from its printed form."""
    trees = []
    for part in re.split(r"^  Tree \d+ .*$", description, flags=re.M)[1:]:
        lines = iter(line.strip() for line in part.strip().splitlines())

        def read() -> Node:
            line = next(lines)
            if line.startswith("Predict:"):
                return Node(output=float(line.split()[1]))
            slot, left = int(_SPLIT.match(line)[1]), read()
            next(lines)  # Else
            return Node(slot, left, read())

        trees.append(read())
    return trees


def _leaves(model: PipelineModel, df: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and leaves: where every row ends in each tree; leaves count from left to right."""
    found = booster(model).copy().setLeafCol("leaves").transform(prepared(model, df))
    return found.select(*keep, vector_to_array("leaves").alias("leaves"))


def explain(model: PipelineModel, spec: FeatureSpec, train: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """One row per row of ``df`` and input column: key, feature, contribution and base.

    ``base`` plus all contributions is the log-odds of the model's probability;
    ``train`` holds the rows that the model was trained on. Inputs that no split
    on a row's path tests have the contribution 0.
    """
    trees, weights = read_trees(booster(model).toDebugString), booster(model).treeWeights
    reached = {(r["tree"], r["leaf"]): r["count"] for r in _leaves(model, train).select(
        F.posexplode("leaves").alias("tree", "leaf")).groupBy("tree", "leaf").count().collect()}
    sources = spec.sources()
    inputs = [sources.index(source) for _, source in spec.slots()]
    tables, base = [], 0.0
    for number, (tree, weight) in enumerate(zip(trees, weights, strict=True)):
        tree.fill([reached.get((number, leaf), 0) for leaf in range(len(tree.leaves()))])
        # A margin m stands for the probability 1 / (1 + exp(-2m)), so its log-odds are 2m.
        scale = 2.0 * weight
        base += scale * tree.output
        table = np.zeros((len(tree.leaves()), len(sources)))
        for leaf, credits in enumerate(tree.credits()):
            for slot, credit in credits.items():
                table[leaf, inputs[slot]] += scale * credit
        tables.append(table)
    # One table of leaves by inputs for each tree, whatever the data.
    shipped = df.sparkSession.sparkContext.broadcast(tables)

    @F.pandas_udf("array<double>")
    def added_up(leaves: pd.Series) -> pd.Series:
        if leaves.empty:
            return pd.Series([], dtype=object)
        found = np.stack(leaves.to_numpy()).astype(int)
        return pd.Series(list(sum(table[found[:, number]] for number, table in enumerate(shipped.value))))

    parts = _leaves(model, df, key).select(key, added_up("leaves").alias("parts"))
    # Every row is added up before it becomes one row per input.
    sums = parts.groupBy(key).agg(*[F.sum(F.col("parts")[i]).alias(f"__part{i}") for i in range(len(sources))])
    each = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(f"__part{i}").alias("contribution")) for i, name in enumerate(sources)])
    return sums.select(key, F.inline(each)).withColumn("base", F.lit(base))
