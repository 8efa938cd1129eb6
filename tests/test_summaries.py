"""Monthly summaries of the loan history against exact values, and their renewal."""

from __future__ import annotations

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from riskframe.plans import summaries
from riskframe.sources.tables import Tables


def test_periods_are_answered_within_the_stated_errors(spark, data_root):
    folder = f"{data_root}/sf0.1"
    months = defaultdict(lambda: ([], set()))
    for r in Tables(spark, folder).prev.select("AMT_ANNUITY", "SK_ID_CURR", F.to_date("LOAD_TS").alias("day")).toLocalIterator():
        annuities, clients = months[r.day.replace(day=1)]
        clients.add(r.SK_ID_CURR)
        if r.AMT_ANNUITY is not None:
            annuities.append(r.AMT_ANNUITY)
    found = summaries.stored_column_sketches(spark, folder).collect()
    assert {(r.from_month, r.to_month) for r in found} == {(a, b) for a in months for b in months if a <= b}
    for r in found:
        inside = [v for m, v in months.items() if r.from_month <= m <= r.to_month]
        values = sorted(a for annuities, _ in inside for a in annuities)
        clients = len(set().union(*[c for _, c in inside]))
        assert r.n_annuities == len(values) and abs(r.n_clients - clients) <= 0.05 * clients
        for q, v in ((0.5, r.median_annuity), (0.999, r.high_annuity)):
            below, upto = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert upto > below and upto >= (q - 0.001) * len(values) and len(values) - below >= (0.999 - q) * len(values)


def test_only_months_with_further_rows_are_renewed(spark, sf001, tmp_path):
    prev, store = Tables(spark, sf001).prev, str(tmp_path / "months")
    first = summaries.renew_summaries(prev.where("LOAD_TS < TIMESTAMP_NTZ'2026-03-10 00:00:00'"), store)
    second = summaries.renew_summaries(prev, store)
    assert len(first) == 3 and second[0] == first[-1] and len(second) > 1
    assert summaries.renew_summaries(prev, store) == []
    assert summaries.stored_summaries(spark, store).agg(F.sum("n_rows")).first()[0] == prev.count()


def test_no_history_gives_no_periods(spark, tables):
    assert summaries.stored_column_sketches(spark, tables()).count() == 0
