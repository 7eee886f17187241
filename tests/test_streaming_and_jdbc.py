"""Streams over files the test writes, and the JDBC round trip on an embedded database.

Request bodies and accounts below are made up for the test.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from farebox.ml import models
from farebox.operators.reports import hourly_duration_report, payment_report
from farebox.plans import request_jobs
from farebox.plans.cleaning_jobs import exact_silver
from farebox.schemas import REQUEST_SCHEMA
from farebox.sources.jdbc import overwrite_jdbc_table, read_jdbc_query, read_jdbc_table
from farebox.streaming.reports import (
    current_report, start_live_hourly_duration, start_live_payment_report)
from farebox.streaming.requests import start_request_scoring, start_request_validation

from conftest import rows

GOOD = ('{"passenger_count": 1, "trip_distance": 2.0, "RatecodeID": 1, '
        '"fare_amount": 12.0, "pickup_hour": 9}')


def _requests(spark):
    t = datetime(2025, 4, 1, 8)
    waves = []
    for wave in range(3):
        batch = []
        for i in range(20):
            rid = wave * 20 + i
            body = GOOD if i % 4 else '{"passenger_count": 9}'
            at = t + timedelta(minutes=wave * 10, seconds=i)
            batch.append((rid, 5, at, at, body))
        if wave > 0:  # a retry of the previous wave's last request, 10 s later
            prev = waves[-1][-1]
            batch.append((prev[0], 5, prev[2], prev[3] + timedelta(seconds=10), prev[4]))
        waves.append(batch)
    return [spark.createDataFrame(w, REQUEST_SCHEMA) for w in waves]


def test_validation_stream_equals_batch_across_restarts(spark, tmp_path):
    waves = _requests(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "q"), str(tmp_path / "ck")
    for wave in waves:
        wave.coalesce(1).write.mode("append").parquet(src)
        start_request_validation(spark, src, out, ckpt).awaitTermination()
    streamed = Counter((r[0], tuple(r[2])) for r in rows(spark.read.parquet(out).select(
        "request_id", "user_id", "reasons")))
    whole = waves[0].unionByName(waves[1]).unionByName(waves[2])
    batch = Counter((r[0], tuple(r[2])) for r in rows(
        request_jobs.judged_requests(whole).where(F.size("reasons") > 0)
        .select("request_id", "user_id", "reasons")))
    assert streamed == batch and len(streamed) == 15


def test_no_request_is_lost_when_a_time_slice_has_many_files(spark, tmp_path):
    waves = _requests(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "q"), str(tmp_path / "ck")
    for wave in reversed(waves):  # later deliveries first: order of arrival must not matter
        wave.repartition(16).write.mode("append").parquet(src)
        start_request_validation(spark, src, out, ckpt, files_per_batch=5).awaitTermination()
    got = [r[0] for r in rows(spark.read.parquet(out).select("request_id"))]
    assert len(got) == len(set(got)) == 15


def test_seen_requests_are_state_of_the_query(spark, tmp_path):
    waves = _requests(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "q"), str(tmp_path / "ck")
    for wave in waves:
        wave.coalesce(1).write.mode("append").parquet(src)
        query = start_request_validation(spark, src, out, ckpt)
        query.awaitTermination()
        assert all(len(p["sources"]) == 1 for p in query.recentProgress)  # both uses of the files share one reader
    assert sum(p["numRowsUpdated"] for p in query.recentProgress[0]["stateOperators"]) == 20  # the retry added nothing
    assert {p.name for p in tmp_path.iterdir()} == {"src", "q", "ck"}


def test_request_returns_after_its_retry_window(spark, tmp_path):
    wave = _requests(spark)[0]
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "q"), str(tmp_path / "ck")
    for _ in range(3):  # the watermark, and with it expiry, moves one batch behind
        wave.coalesce(1).write.mode("append").parquet(src)
        start_request_validation(spark, src, out, ckpt, retry_window="0 seconds").awaitTermination()
    assert spark.read.parquet(out).count() > 5


def test_scoring_stream_logs_each_request_once(spark, tmp_path, small_dir):
    silver = exact_silver(spark, small_dir)
    model_path = str(tmp_path / "model")
    model, _ = models.fit_pipeline(silver, models.elastic_net())
    models.save_model(model, model_path)
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ck")
    for wave in _requests(spark):
        wave.coalesce(1).write.mode("append").parquet(src)
        start_request_scoring(spark, src, model_path, str(tmp_path / "log"),
                              str(tmp_path / "q"), ckpt).awaitTermination()
    log = spark.read.parquet(str(tmp_path / "log"))
    ids = [r[0] for r in rows(log.select("request_id"))]
    assert len(ids) == len(set(ids)) == 45
    assert sorted(r[0] for r in rows(log.select("id"))) == list(range(1, 46))
    assert rows(log.where(F.col("trip_duration") != F.round("predicted_duration", 2))) == []


def test_live_reports_equal_batch_reports(spark, tmp_path, small_dir):
    silver = exact_silver(spark, small_dir).cache()
    parts = silver.randomSplit([0.3, 0.3, 0.4], seed=7)
    src = str(tmp_path / "silver")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(src)
        start_live_hourly_duration(spark, src, silver.schema, str(tmp_path / "h"),
                                   str(tmp_path / "hc")).awaitTermination()
        start_live_payment_report(spark, src, silver.schema, str(tmp_path / "p"),
                                  str(tmp_path / "pc")).awaitTermination()
    assert sorted(rows(current_report(spark, str(tmp_path / "h")))) == \
        sorted(rows(hourly_duration_report(silver)))
    assert sorted(rows(current_report(spark, str(tmp_path / "p"))), key=str) == \
        sorted(rows(payment_report(silver)), key=str)


def test_jdbc_round_trip_keeps_nulls_times_and_text(spark):
    url = "jdbc:derby:memory:farebox_test;create=true"
    df = spark.createDataFrame(
        [(1, datetime(2025, 3, 9, 2, 30), None, "N"), (2, None, 1.5, ""),
         (None, datetime(1969, 12, 31, 23, 59, 59), 2.5, " ")],
        "day int, at timestamp_ntz, amount double, flag string")
    overwrite_jdbc_table(df, url, "round_trip", partitions=3, batchsize=2)
    back = read_jdbc_table(spark, url, "round_trip", partition_column="day", num_partitions=2)
    assert dict(back.dtypes)["at"] == "timestamp_ntz"
    assert Counter(rows(back)) == Counter(rows(df))
    top = read_jdbc_query(spark, url, 'SELECT MAX("amount") AS "top" FROM round_trip')
    assert rows(top) == [(2.5,)]


def test_validation_stream_reads_json_lines(spark, tmp_path):
    waves = _requests(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "q"), str(tmp_path / "ck")
    for wave in waves:
        wave.coalesce(1).write.mode("append").json(src)
    start_request_validation(spark, src, out, ckpt, file_format="json").awaitTermination()
    got = {r[0] for r in rows(spark.read.parquet(out).select("request_id"))}
    assert len(got) == 15


def test_jdbc_round_trip_keeps_nan_and_infinities(spark):
    url = "jdbc:derby:memory:farebox_specials;create=true"
    df = spark.createDataFrame(
        [(1, float("nan"), 2.5), (2, float("inf"), None), (3, float("-inf"), -0.0), (4, 1.25, 3.0)],
        "day int, a double, b double")
    overwrite_jdbc_table(df, url, "specials", partitions=2)
    back = read_jdbc_table(spark, url, "specials", partition_column="day", num_partitions=2)
    assert back.columns == df.columns

    def key(row):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in row)
    assert Counter(key(r) for r in rows(back)) == Counter(key(r) for r in rows(df))
