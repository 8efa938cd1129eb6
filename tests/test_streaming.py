"""Streaming and incremental jobs: equal to the batch jobs whatever the arrival
order and batch sizes, and restartable without recounting."""

from __future__ import annotations

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from riskframe.sources.tables import Tables
from riskframe.streaming import history_stream as S
from riskframe.streaming import incremental as I
from riskframe.streaming import outcomes


def as_map(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def close(a, b):
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None) == (y is None)
                if x is not None:
                    assert x == pytest.approx(y, rel=1e-9)
            else:
                assert x == y, k


@pytest.fixture(scope="module")
def landing(tmp_path_factory, data_root):
    """A data folder whose history is a folder of parts in shuffled landing order,
    plus the parts themselves for staged arrival."""
    src = f"{data_root}/sf0.01"
    folder = tmp_path_factory.mktemp("landing")
    for t in ("application_train", "application_test", "bureau"):
        shutil.copy(f"{src}/{t}.parquet", folder / f"{t}.parquet")
    table = pq.read_table(f"{src}/previous_application.parquet")
    order = list(range(table.num_rows))
    random.Random(5).shuffle(order)
    parts = [table.take(order[i::4]) for i in range(4)]
    staged = folder / "staged"
    staged.mkdir()
    for i, p in enumerate(parts):
        pq.write_table(p, staged / f"part-{i}.parquet")
    hist = folder / "previous_application.parquet"
    hist.mkdir()
    return str(folder), str(staged), str(hist)


def arrive(staged, hist, names):
    for n in names:
        shutil.copy(os.path.join(staged, n), os.path.join(hist, n))


COLUMNS = ("SK_ID_CURR", "n_prev_refusals", "avg_annuity_prev", "last_load_ts")


def test_incremental_restart_adds_only_what_landed(spark, sf001, tmp_path):
    prev = Tables(spark, sf001).prev
    store = str(tmp_path / "r")
    cut = prev.agg(F.percentile_approx("LOAD_TS", 0.5)).first()[0]
    earlier = prev.where(F.col("LOAD_TS") < F.lit(cut).cast("timestamp_ntz"))
    first = I.add_landed(spark, earlier, store, 7)
    second = I.add_landed(spark, prev, store, 7)
    assert second[0] == first[-1] and len(second) > 2
    assert I.add_landed(spark, prev, store, 7) == second[-1:]
    I.add_landed(spark, prev, str(tmp_path / "f"), 7)
    close(as_map(I.current_features(spark, store), *COLUMNS), as_map(I.current_features(spark, str(tmp_path / "f")), *COLUMNS))


def test_incremental_redo_fills_the_gaps_of_a_stopped_run(spark, sf001, tmp_path):
    prev = Tables(spark, sf001).prev
    whole, stopped = tmp_path / "whole", tmp_path / "stopped"
    stored = I.add_landed(spark, prev, str(whole), 30)
    # A copy of the store whose run stopped before two of its partitions appeared.
    lost = {f"landed={stored[1]}", f"landed={stored[-1]}"}
    shutil.copytree(whole, stopped, ignore=lambda folder, names: [n for n in names if n in lost])
    os.makedirs(stopped / "_temporary", exist_ok=True)
    assert set(I.add_landed(spark, prev, str(stopped), 30)) >= {stored[1], stored[-1]}
    close(as_map(I.current_features(spark, str(stopped)), *COLUMNS), as_map(I.current_features(spark, str(whole)), *COLUMNS))


def test_nothing_landed_yet(spark, tables, tmp_path):
    folder = tables()
    assert I.incremental_feature_upsert(spark, folder, str(tmp_path / "i")).count() == 0
    assert S.stream_refusal_counts(spark, folder, str(tmp_path / "s")).count() == 0
    assert S.stream_client_features(spark, folder, str(tmp_path / "c")).count() == 0


def test_outcomes_pair_whichever_stream_is_ahead(spark, sf001, tmp_path):
    """Both tables arrive in parts by landing time, one part delivered twice; labels first run ahead of the scores, then behind."""
    parts = {}
    for name in ("scored_applications", "loan_outcomes"):
        table = pq.read_table(f"{sf001}/{name}.parquet").sort_by("LOAD_TS")
        size = -(-table.num_rows // 3)
        parts[name] = [table.slice(i * size, size) for i in range(3)]
        (tmp_path / name).mkdir()

    def land(name, i, copy=""):
        pq.write_table(parts[name][i], tmp_path / name / f"part-{i}{copy}.parquet")

    def run():
        return outcomes.pair_outcomes(spark, *[S.stream_source(str(tmp_path / n)) for n in parts], str(tmp_path / "state"), files_per_batch=1)

    land("loan_outcomes", 0), land("loan_outcomes", 1), land("scored_applications", 0)
    run()
    land("scored_applications", 0, "again"), land("scored_applications", 1)
    run()
    land("scored_applications", 2)
    run()
    land("loan_outcomes", 2)
    got = sorted(map(tuple, run().collect()))
    whole = outcomes.stream_scored_outcomes(spark, sf001, str(tmp_path / "whole"))
    assert got == sorted(map(tuple, whole.collect())) and len(got) > 10
