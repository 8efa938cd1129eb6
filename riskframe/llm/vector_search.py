"""Exact top-k inner-product search with M-trees.

Inner products become distances by one more coordinate: with R the greatest
norm, v gets sqrt(R^2 - |v|^2) and a query q gets 0, so the squared distance is
|q|^2 + R^2 - 2 q.v and the nearest vector has the highest score. That distance
is a metric, so an M-tree applies: nodes are balls around a routing vector
with a covering radius, and every entry stores its distance to the routing
vector above it. A query opens the most promising ball first and skips an
entry without computing its distance when the stored distance and the triangle
inequality already rule it out. Scores that decide are computed in integers.

The vectors are range-partitioned by their nearest pivot and their id, so near
vectors share a tree and a vector with very many copies spreads over several.
Trees hold at most ``TREE`` vectors. Blocks of queries meet every tree once.

Defined cases: vectors that are missing, or hold a missing or non-finite
component, take no part, nor do rows without an id. Shorter vectors are
continued with zeros. Equal scores go to the smaller id. A query never finds
rows of its own id. Empty tables give no rows. Other columns are not read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskframe.llm.work import written

#: Vectors per tree, entries per inner node, vectors per leaf page, queries per block, and pivots that order the vectors.
TREE, FAN, PAGE, BLOCK, PIVOTS = 16_384, 16, 128, 256, 64
#: Rounding room for distances, as a share of the greatest norm.
ROOM = 3e-8


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component, or NULL if one is missing or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine & (F.size(vector) > 0), whole)


def _matrix(vectors: pd.Series, width: int, kind: type = float) -> np.ndarray:
    out = np.zeros((len(vectors), width), kind)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def build_tree(vectors: np.ndarray, reach: float) -> dict[str, np.ndarray]:
    """An M-tree over integer vectors with norms up to ``reach``.

    ``order`` lists the vectors page by page. Node i has a routing ``centre``,
    a covering ``radius``, its distance ``to_parent``, and either children
    ``first`` to ``last`` or, for a leaf, that slice of ``order``;
    ``entry`` is each vector's distance to its leaf's centre.
    """
    lifted = np.c_[vectors, np.sqrt(np.maximum(reach**2 - (vectors**2).sum(1), 0))]
    nodes: list[list] = []
    order: list[np.ndarray] = []
    entry: list[np.ndarray] = []
    filled = 0
    waiting = [(np.arange(len(vectors)), -1)]
    children: dict[int, list[int]] = {}
    while waiting:
        rows, parent = waiting.pop()
        centre = lifted[rows].mean(0)
        away = np.sqrt(((lifted[rows] - centre) ** 2).sum(1))
        up = 0.0 if parent < 0 else float(np.sqrt(((centre - nodes[parent][0]) ** 2).sum()))
        node = len(nodes)
        nodes.append([centre, float(away.max()), up, -1, -1, len(rows) <= PAGE])
        if parent >= 0:
            children[parent].append(node)
        if len(rows) <= PAGE:
            nodes[node][3:5] = filled, filled + len(rows)
            filled += len(rows)
            order.append(rows)
            entry.append(away)
            continue
        children[node] = []
        routing = lifted[rows[np.linspace(0, len(rows) - 1, FAN).astype(int)]]
        cell = ((routing**2).sum(1) - 2 * lifted[rows] @ routing.T).argmin(1)
        if np.bincount(cell, minlength=FAN).max() > 0.9 * len(rows):
            cell = np.arange(len(rows)) * FAN // len(rows)
        waiting += [(part, node) for k in range(FAN) if len(part := rows[cell == k])]
    kids = [children.get(i, []) for i in range(len(nodes))]
    starts = np.cumsum([0, *map(len, kids)])
    return {"order": np.concatenate(order), "entry": np.concatenate(entry), "centre": np.stack([n[0] for n in nodes]),
            "radius": np.array([n[1] for n in nodes]), "to_parent": np.array([n[2] for n in nodes]),
            "leaf": np.array([n[5] for n in nodes]), "kids": np.array(sum(kids, []), np.int64),
            "first": np.array([n[3] if n[5] else starts[i] for i, n in enumerate(nodes)]),
            "last": np.array([n[4] if n[5] else starts[i + 1] for i, n in enumerate(nodes)])}


def search_tree(tree: dict[str, np.ndarray], vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int,
                k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The k best (score, id) of one tree for one query, best first.

    ``vectors`` and ``ids`` are in the tree's page order. Scores are computed in
    the type of ``vectors`` and ``query``.
    """
    square = float(query @ query) + reach**2
    lifted, room = np.append(query, 0.0), ROOM * (1 + reach)
    scores, names, limit = np.empty(0, vectors.dtype), np.empty(0, np.int64), np.inf
    heap = [(0.0, 0, float(np.sqrt(((lifted - tree["centre"][0]) ** 2).sum())))]
    while heap:
        nearest, node, away = heapq.heappop(heap)
        if nearest > limit:
            break
        first, last = tree["first"][node], tree["last"][node]
        if tree["leaf"][node]:
            at = first + np.flatnonzero(np.abs(tree["entry"][first:last] - away) <= limit)
            at = at[ids[at] != own]
            scores, names = np.r_[scores, vectors[at] @ query], np.r_[names, ids[at]]
            best = np.lexsort((names, -scores))[:k]
            scores, names = scores[best], names[best]
            if len(scores) == k:
                limit = np.sqrt(max(square - 2 * scores[-1], 0.0)) + room
            continue
        kids = tree["kids"][first:last]
        kids = kids[np.abs(tree["to_parent"][kids] - away) - tree["radius"][kids] <= limit]
        apart = np.sqrt(((tree["centre"][kids] - lifted) ** 2).sum(1))
        for kid, d, low in zip(kids.tolist(), apart.tolist(), np.maximum(apart - tree["radius"][kids] - room, 0).tolist(), strict=True):
            if low <= limit:
                heapq.heappush(heap, (low, kid, d))
    return scores, names


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
          id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For every row that ``is_query`` names, the k rows of highest integer inner product.

    Columns: query_id, rank (from 1), vec_id and score.
    """
    rows = written(vectors.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), quantised(F.col(vector_column), scale).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks")).filter(F.col("v").isNotNull()), "vectors")
    size = rows.agg(F.max(F.size("v")).alias("width"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)).alias("norm")).first()
    width, reach = size["width"] or 1, float(np.sqrt(size["norm"] or 0.0))
    pivots = [r["v"] for r in rows.orderBy(F.xxhash64("id")).limit(PIVOTS).collect()]
    if not pivots:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("score"))
    routing = _matrix(pd.Series(pivots), width)

    @F.pandas_udf("int")
    def region(v: pd.Series) -> pd.Series:
        return pd.Series(((routing**2).sum(1) - 2 * _matrix(v, width) @ routing.T).argmin(1)) if len(v) else pd.Series(dtype="int32")

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def grown(part: pd.DataFrame) -> pd.DataFrame:
            matrix = _matrix(part["v"], width)
            tree = build_tree(matrix, reach)
            order = tree.pop("order")
            packed = {n: [np.ascontiguousarray(a, "<f8" if a.dtype.kind == "f" else "<i8").tobytes()] for n, a in tree.items()}
            return pd.DataFrame(packed | {"ids": [part["id"].to_numpy("<i8")[order].tobytes()], "vectors": [_matrix(part["v"], width, np.int64)[order].tobytes()]})

        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= TREE:
                whole = pd.concat(held)
                yield grown(whole.iloc[:TREE])
                held = [whole.iloc[TREE:]]
        if sum(map(len, held)):
            yield grown(pd.concat(held))

    parts = ("entry", "centre", "radius", "to_parent", "leaf", "kids", "first", "last", "ids", "vectors")
    forest = written(
        rows.select("id", "v", region("v").alias("region")).repartitionByRange("region", "id").mapInPandas(trees, ", ".join(f"{p} binary" for p in parts))
        .select("*", F.monotonically_increasing_id().alias("tree")), "vector-trees")
    asked = written(rows.filter("asks").select("id", "v", F.pmod(F.xxhash64("id"), F.lit(max(1, -(-rows.filter("asks").count() // BLOCK)))).alias("block")), "queries")
    blocks = asked.groupBy("block").agg(F.collect_list(F.struct("id", "v")).alias("queries"))
    # Each block of queries meets each tree once: both lists of numbers are short, their rows are not repeated here.
    pairs = blocks.select("block", "queries", F.explode(F.lit([r["tree"] for r in forest.select("tree").collect()])).alias("tree"))

    # Doubles hold scores up to 2^53 exactly and multiply faster than integers.
    exact = float if reach**2 < 2**52 else np.int64

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tree = {p: np.frombuffer(getattr(row, p), "<f8" if p in ("entry", "centre", "radius", "to_parent") else "<i8") for p in parts[:-2]}
                tree["centre"] = tree["centre"].reshape(-1, width + 1)
                ids, held = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.vectors, "<i8").reshape(-1, width).astype(exact)
                for query in row.queries:
                    scores, names = search_tree(tree, held, ids, _matrix(pd.Series([query["v"]]), width, exact)[0], query["id"], k, reach)
                    yield pd.DataFrame({"query_id": query["id"], "vec_id": names, "score": scores.astype(np.int64)})

    found = pairs.join(forest, "tree").mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
