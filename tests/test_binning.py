"""Supervised bins against every possible cut."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from riskframe.operators.binning import supervised_bins


def best_error(values):
    """Least squared error of up to three bins with strictly rising or falling rates, by trying all cuts."""
    distinct = sorted({v for v, _ in values})
    best = float("inf")
    for size in range(3):
        for cuts in combinations(distinct[1:], size):
            bins = [[y for v, y in values if a <= v < b] for a, b in zip([distinct[0], *cuts], [*cuts, float("inf")], strict=True)]
            rates = [sum(b) / len(b) for b in bins]
            steps = [b - a for a, b in zip(rates, rates[1:], strict=False)]
            if all(s > 0 for s in steps) or all(s < 0 for s in steps):
                best = min(best, sum((y - r) ** 2 for b, r in zip(bins, rates, strict=True) for y in b))
    return best


def test_bins_equal_the_best_of_all_cuts(spark):
    draw = random.Random(9)
    rows = []
    for f in range(24):
        slope = draw.choice([-0.08, 0.0, 0.08])
        for _ in range(draw.choice([1, 7, 60])):
            v = draw.randrange(12)
            rows.append((f"f{f}", draw.choice([None, *[float(v)] * 9]), int(draw.random() < 0.5 + slope * (v - 6))))
    rows += [("empty", None, 1), ("empty", None, 0)]
    found = {}
    for r in supervised_bins(spark.createDataFrame(rows, "feature string, value double, event int"), most=3).collect():
        found.setdefault(r["feature"], []).append(r)
    for name in {r[0] for r in rows}:
        values = [(v, y) for f, v, y in rows if f == name and v is not None]
        missing = [y for f, v, y in rows if f == name and v is None]
        bins = sorted(found[name], key=lambda r: r["bin"])
        error = best_error(values) if values else 0.0
        assert all(r["squared_error"] == pytest.approx(error, abs=1e-9) for r in bins)
        if missing:
            gone = bins.pop(0)
            assert (gone["bin"], gone["lo"], gone["hi"], gone["n"]) == (-1, None, None, len(missing))
            assert gone["default_rate"] == pytest.approx(sum(missing) / len(missing))
        assert [r["bin"] for r in bins] == list(range(len(bins)))
        total = 0.0
        for r in bins:
            inside = [y for v, y in values if r["lo"] <= v <= r["hi"]]
            assert r["n"] == len(inside) and r["default_rate"] == pytest.approx(sum(inside) / len(inside))
            total += sum((y - r["default_rate"]) ** 2 for y in inside)
        assert total == pytest.approx(error, abs=1e-9) and sum(r["n"] for r in bins) == len(values)
        rates = [r["default_rate"] for r in bins]
        assert rates in (sorted(set(rates)), sorted(set(rates), reverse=True))
