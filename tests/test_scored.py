"""Served scores and outcomes: calibration against plain pooling, and hand-worked histories."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from riskframe.plans import client_features, scored


def pooled(points):
    """Least-squares non-decreasing rates by pooling adjacent violators; points are (pd, target) sorted by pd."""
    blocks = []
    for pd in sorted({p for p, _ in points}):
        labels = [t for p, t in points if p == pd]
        blocks.append([sum(labels), len(labels), [pd]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            s, n, pds = blocks.pop()
            blocks[-1] = [blocks[-1][0] + s, blocks[-1][1] + n, blocks[-1][2] + pds]
    return {pd: s / n for s, n, pds in blocks for pd in pds}


def test_calibration_equals_plain_pooling(spark, tables):
    draw = random.Random(4)
    people = [(i, round(draw.betavariate(2, 6), 2)) for i in range(400)] + [(900, None), (901, float("nan")), (902, 0.0), (903, 1.0), (904, 0.123456)]
    labels = [(i, int(draw.random() < pd * 0.6)) for i, pd in people[:300]]
    folder = tables(scored_applications=[{"SK_ID_CURR": i, "PD": pd} for i, pd in people],
                    loan_outcomes=[{"SK_ID_CURR": i, "TARGET": t} for i, t in labels] + [{"SK_ID_CURR": 900, "TARGET": 1}, {"SK_ID_CURR": 12345, "TARGET": 1}])
    got = {r["SK_ID_CURR"]: r["calibrated_pd"] for r in scored.calibrate_scores(spark, folder).collect()}
    assert len(got) == len(people) and got[900] is None and got[901] is None
    target = dict(labels)
    want = pooled([(pd, target[i]) for i, pd in people if i in target])
    known = sorted(want)
    for i, pd in people:
        if pd is None or pd != pd:
            continue
        low, high = max((p for p in known if p <= pd), default=known[0]), min((p for p in known if p >= pd), default=known[-1])
        share = 0 if low == high or pd < low or pd > high else (pd - low) / (high - low)
        assert got[i] == pytest.approx(want[low] + share * (want[high] - want[low]), abs=1e-12)
    assert sum(got[i] for i in target) == pytest.approx(sum(target.values()), abs=1e-9)


def test_calibration_without_outcomes_is_missing(spark, tables):
    folder = tables(scored_applications=[{"SK_ID_CURR": 1, "PD": 0.5}, {"SK_ID_CURR": 2, "PD": None}])
    assert sorted(map(tuple, scored.calibrate_scores(spark, folder).collect()), key=lambda r: r[0]) == [(1, 0.5, None), (2, None, None)]
    assert scored.approval_cutoffs(spark, folder).count() == 0


def test_history_that_lands_later_is_not_known_yet(spark, tables):
    day = dt.datetime(2026, 3, 1)
    hour = dt.timedelta(hours=1)

    def past(client, ts, status, annuity):
        return {"SK_ID_PREV": 1, "SK_ID_CURR": client, "LOAD_TS": ts, "NAME_CONTRACT_STATUS": status, "AMT_ANNUITY": annuity}

    history = [past(1, day, "Refused", 10.0), past(1, day, "Refused", 10.0), past(1, day - hour, "Approved", 40.0), past(1, day - hour, "Refused", -5.0),
               past(1, day + hour, "Refused", 900.0), past(2, day + hour, "Refused", 7.0)]
    folder = tables(scored_applications=[{"SK_ID_CURR": i, "PD": 0.1, "LOAD_TS": day} for i in (1, 2)], previous_application=history,
                    bureau=[{"SK_ID_CURR": 1, "LOAD_TS": day, "CREDIT_ACTIVE": "Active", "AMT_CREDIT_SUM_DEBT": -3.0},
                            {"SK_ID_CURR": 1, "LOAD_TS": day + hour, "CREDIT_ACTIVE": "Active", "AMT_CREDIT_SUM_DEBT": 5.0}])
    got = sorted(map(tuple, scored.point_in_time_features(spark, folder).collect()))
    assert got == [(1, day, 3, 20.0, 1, 1, -3.0), (2, day, 0, None, 0, 0, None)]


def test_instalments_by_hand(spark, tables):
    # (client, loan, number, due day, day paid, amount due, amount paid): late, unpaid, unpaid but not due, short, overpaid, and one number twice.
    rows = [(1, 1, 1, -90, -80, 10.0, 10.0), (1, 1, 2, -60, None, 10.0, None), (1, 1, 5, -30, -29, 10.0, 4.0), (1, 1, 6, -20, -25, 10.0, 99.0),
            (1, 1, 7, -10, -5, 10.0, 10.0), (1, 2, 1, -90, -91, 5.0, 5.0), (1, 2, 1, -90, -60, 5.0, 5.0), (1, 2, 2, 0, None, 5.0, None),
            (2, 3, 1, -50, -50, 7.0, 7.0)]
    names = ("SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT")
    folder = tables(application_train=[{"SK_ID_CURR": 1, "TARGET": 0}, {"SK_ID_CURR": 3, "TARGET": 0}], application_test=[{"SK_ID_CURR": 2}],
                    installments_payments=[dict(zip(names, r, strict=True)) for r in rows])
    runs = sorted(map(tuple, client_features.late_payment_runs(spark, folder).collect()))
    assert runs == [(1, 3, 3), (2, 0, 0), (3, None, None)]
    late = sorted(map(tuple, client_features.instalment_lateness_features(spark, folder).collect()))
    assert late == [(1, 8, 0.5, (10 + 1 + 5 + 30) / 4, 21.0), (2, 1, 0.0, None, 0.0), (3, 0, None, None, None)]
