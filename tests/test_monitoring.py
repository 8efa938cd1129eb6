"""Monthly drift of the model inputs and ranking quality against a plain recomputation."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskframe.plans import modeling, monitoring
from riskframe.sources.tables import Tables

FLOOR = 0.0001


def bins(train, values):
    """The bin of every value: deciles for numbers, exact values for text, missing apart."""
    known = [v for v in train if v is not None]
    if known and isinstance(known[0], str):
        return [v if v in set(known) or v is None else ("new",) for v in values]
    edges = sorted(set(np.quantile(np.array(known, float), [i / 10 for i in range(11)]).tolist()))
    return [None if v is None else min(max(sum(e < v for e in edges) - 1, 0), max(len(edges) - 2, 0)) for v in values]


def stability(train, values):
    p, q = Counter(bins(train, train)), Counter(bins(train, values))
    total = 0.0
    for b in p.keys() | q.keys():
        x, y = max(p[b] / len(train), FLOOR), max(q[b] / len(values), FLOOR)
        total += (y - x) * math.log(y / x)
    return total


def test_monthly_monitoring_equals_plain_recomputation(spark, sf001):
    t = Tables(spark, sf001)
    train = modeling.applicant_features(spark, sf001, "application_train").collect()
    test = {r.SK_ID_CURR: r for r in modeling.applicant_features(spark, sf001, "application_test").collect()}
    labels = {r.SK_ID_CURR: r.TARGET for r in t.outcomes.collect()}
    months = defaultdict(list)
    for r in t.scored.collect():
        if r.SK_ID_CURR in test:
            months[r.LOAD_TS.date().replace(day=1)].append(r)
    found = {(r.load_month, r.feature): r for r in monitoring.monthly_model_monitoring(spark, sf001).collect()}
    inputs = [c for c in train[0].asDict() if c not in ("SK_ID_CURR", "TARGET")]
    assert set(found) == {(m, c) for m in months for c in inputs}
    for month, rows in months.items():
        judged = [(r.PD, labels[r.SK_ID_CURR]) for r in rows if r.PD is not None and r.SK_ID_CURR in labels]
        good, bad = [p for p, y in judged if not y], [p for p, y in judged if y]
        auc = sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good)) if bad and good else None
        for c in inputs:
            r = found[month, c]
            assert (r.n_scored, r.n_labelled) == (len(rows), len(judged))
            assert r.auc == (None if auc is None else pytest.approx(auc, abs=1e-12))
            assert r.psi == pytest.approx(stability([x[c] for x in train], [test[x.SK_ID_CURR][c] for x in rows]), abs=1e-9), c
