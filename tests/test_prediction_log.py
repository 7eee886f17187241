"""Scoring runs that log at the same time, and runs that break off."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from farebox.schemas import PREDICTION_LOG_SCHEMA
from farebox.sources import prediction_log
from farebox.sources.prediction_log import append_predictions, read_appended
from farebox.sources.tables import publish

RUNS = 6


def _predictions(spark, first, last):
    """Made-up predictions for the requests ``first``..``last``."""
    return spark.range(first, last, 1, 3).select(F.col("id").alias("request_id"), *(
        F.lit(1).cast(f.dataType).alias(f.name) for f in PREDICTION_LOG_SCHEMA if f.name not in ("id", "created_at")),
        F.current_timestamp().alias("created_at"))


@pytest.fixture
def older(spark):
    return _predictions(spark, 0, 1).select(F.lit(500).cast("long").alias("id"), *PREDICTION_LOG_SCHEMA.names[1:])


def test_one_of_many_writers_gets_a_name(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda k: publish(spark, str(tmp_path / "x" / "one"), f"writer {k}"), range(24)))
    assert sum(won) == 1 and (tmp_path / "x" / "one").read_text() == f"writer {won.index(True)}"
    assert [p.name for p in (tmp_path / "x").iterdir()] == ["one"]


def test_runs_at_the_same_time_log_each_request_once(spark, older, tmp_path):
    root = str(tmp_path)

    def run(k):  # each run shares half of its requests with the next
        return append_predictions(_predictions(spark, 20 * k, 20 * k + 40), older, root, f"run{k}")

    with ThreadPoolExecutor(RUNS) as pool:
        assert all(pool.map(run, range(RUNS)))
    logged = read_appended(spark, root).select("request_id", "id").collect()
    assert sorted(r.request_id for r in logged) == list(range(20 * RUNS + 20))
    assert len({r.id for r in logged}) == len(logged) and min(r.id for r in logged) > 500


def test_run_that_breaks_off_loses_and_doubles_nothing(spark, older, tmp_path, monkeypatch):
    root = str(tmp_path)

    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as broken:
        broken.setattr(prediction_log, "numbered", fail)  # after the claim, before anything is logged
        with pytest.raises(OSError):
            append_predictions(_predictions(spark, 0, 30), older, root, "first")
    assert append_predictions(_predictions(spark, 10, 50), older, root, "second") is True
    assert sorted(r.request_id for r in read_appended(spark, root).collect()) == list(range(30, 50))
    assert append_predictions(_predictions(spark, 0, 30), older, root, "first") is True
    logged = read_appended(spark, root).select("request_id", "id").collect()
    assert sorted(r.request_id for r in logged) == list(range(50)) and len({r.id for r in logged}) == 50
