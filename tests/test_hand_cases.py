"""Small hand-worked cases: ten history rows covering every cleaning rule.

The rows below are made up for the test. Expected values were worked out by
hand from the cleaning rule (cap = 99.9th percentile of the nine annuities
present, 9922.4).
"""

from __future__ import annotations

import pytest

from riskframe.plans import client_features

from conftest import hand_history_rows

APPLICANTS = [{"SK_ID_CURR": i, "TARGET": t} for i, t in [(1, 0), (2, 1), (3, 0), (4, 0), (5, 1)]]


@pytest.fixture
def hand(tables):
    return tables(previous_application=hand_history_rows(), application_train=APPLICANTS)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_client_features_fill(spark, hand):
    got = rows(client_features.build_client_features(spark, hand), "SK_ID_CURR", "n_prev_refusals", "avg_annuity_prev")
    assert got == [(1, 1, 150.0), (2, 2, 175.0), (3, 0, None), (4, 0, None), (5, 0, None)]


def test_deciles_with_ties_and_constant(spark, tables):
    # Mean annuities 1, 1, 1, 2, ..., 7, 7 (one client each; the top value twice so
    # that the cleaning cap keeps it) and a client without history.
    values = [1, 1, 1, 2, 3, 4, 5, 6, 7, 7]
    prev = [{"SK_ID_PREV": i, "SK_ID_CURR": i, "AMT_ANNUITY": float(v), "NAME_CONTRACT_STATUS": "Approved",
             "DAYS_DECISION": -1} for i, v in enumerate(values)]
    train = [{"SK_ID_CURR": i, "TARGET": i % 2} for i in range(len(values) + 1)]
    d = tables(previous_application=prev, application_train=train)
    got = {r.SK_ID_CURR: r for r in client_features.annuity_deciles(spark, d).collect()}
    assert got[len(values)].bin is None
    bins = [got[i].bin for i in range(len(values))]
    assert bins[:3] == [0, 0, 0]
    assert bins == sorted(bins)
    report = client_features.default_rate_by_annuity_decile(spark, d).collect()
    assert sum(r.n for r in report) == len(values)
    assert report[0].label.startswith("(1.000, ")

    const = tables(previous_application=[dict(p, AMT_ANNUITY=5.0) for p in prev], application_train=train)
    report = client_features.default_rate_by_annuity_decile(spark, const).collect()
    assert [(r.bin, r.lo, r.hi, r.n) for r in report] == [(0, 5.0, 5.0, len(values))]


def test_validate_applications_fails_on_violations(spark, tables):
    from riskframe.plans import applicants

    clean = tables(application_train=APPLICANTS, application_test=[{"SK_ID_CURR": 6}])
    assert applicants.validate_applications(spark, clean).count() == 0
    # Made-up violations: an id in both tables and a label of 2.
    bad = tables(application_train=APPLICANTS + [{"SK_ID_CURR": 7, "TARGET": 2}],
                 application_test=[{"SK_ID_CURR": 1}])
    got = sorted((r.table_name, r.SK_ID_CURR, r.rule)
                 for r in applicants.application_violations(spark, bad).collect())
    assert got == [("application_test", 1, "id_repeated"), ("application_train", 1, "id_repeated"),
                   ("application_train", 7, "bad_target")]
    with pytest.raises(applicants.InvalidApplications):
        applicants.validate_applications(spark, bad)
