"""Reports as SQL text run over the registered tables."""

from __future__ import annotations

from riskframe.plans import sql_reports


def test_client_coverage_counts_rows_clients_and_labels(spark, tables):
    data = tables(application_train=[{"SK_ID_CURR": 1, "TARGET": 0}, {"SK_ID_CURR": 2, "TARGET": 1}],
                  bureau=[{"SK_ID_CURR": 1}, {"SK_ID_CURR": 1}, {"SK_ID_CURR": 9}])
    found = {r["table_name"]: tuple(r)[1:] for r in sql_reports.client_coverage(spark, data).collect()}
    assert found["application_train"] == (2, 2, 2)
    assert found["bureau"] == (3, 2, 1)
