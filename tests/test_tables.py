"""Versioned tables and write-once outputs: nothing is deleted, nothing is doubled."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from farebox.operators import requests as rq
from farebox.plans.silver import read_table, replace_table
from farebox.schemas import PREDICTION_LOG_SCHEMA
from farebox.sources.prediction_log import append_predictions, read_appended
from farebox.sources.tables import is_committed, latest_version, write_once

from conftest import rows


def test_replace_keeps_old_versions_and_reads_the_newest(spark, tmp_path):
    root = str(tmp_path / "table")
    assert read_table(spark, root) is None and latest_version(spark, root) is None
    first = replace_table(spark, spark.range(5), root)
    second = replace_table(spark, spark.range(3), root)
    assert first.count() == 5 and second.count() == 3
    assert read_table(spark, root).count() == 3
    assert len([d for d in os.listdir(root) if d.startswith("version=")]) == 2


def test_write_once_skips_a_committed_folder(spark, tmp_path):
    path = str(tmp_path / "out" / "batch=7")
    assert not is_committed(spark, path)
    assert write_once(spark.range(4), path) is True
    assert write_once(spark.range(4), path) is False
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


def test_prediction_log_ids_continue_and_reruns_add_nothing(spark, tmp_path):
    existing = spark.createDataFrame(
        [(10, 1, 2.0, 1, 9.0, 0.0, 0.0, 0.0, 5.0, 8, 5.0, "v0", 7, datetime(2025, 1, 1))],
        PREDICTION_LOG_SCHEMA)
    old = str(tmp_path / "old")
    existing.write.parquet(old)
    scored = spark.createDataFrame(
        [(i, 7, 1, 2.0, 1, 9.0, 0.0, 0.0, 0.0, 8, 5.0 + i) for i in range(3)],
        "request_id long, user_id long, passenger_count int, trip_distance double, "
        "RatecodeID int, fare_amount double, tip_amount double, tolls_amount double, "
        "Airport_fee double, pickup_hour int, prediction double")
    predictions = rq.prediction_rows(scored, "v1.0", F.lit(datetime(2025, 4, 1)).cast("timestamp"))
    log = str(tmp_path / "log")
    assert read_appended(spark, log).count() == 0
    assert append_predictions(predictions, existing, log, "1") is True
    assert append_predictions(predictions, existing, log, "1") is False
    ids = sorted(r[0] for r in rows(read_appended(spark, log).select("id")))
    assert ids == [11, 12, 13]
    more = predictions.withColumn("request_id", F.col("request_id") + 2)  # one request is logged already
    assert append_predictions(more, existing, log, "2") is True
    both = existing.unionByName(read_appended(spark, log), allowMissingColumns=True)
    assert both.count() == 6 and both.select("id").distinct().count() == 6
    assert read_appended(spark, log).select("request_id").distinct().count() == 5
