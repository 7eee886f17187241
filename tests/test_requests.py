"""Request parsing and validation rules, on bodies written for the test.

All request bodies, ids and accounts below are made up for the test.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest

from farebox.operators import requests as rq
from farebox.plans import request_jobs
from farebox.schemas import REQUEST_SCHEMA

from conftest import duck, rows

BASE = ('"passenger_count": 2, "trip_distance": 5.2, "RatecodeID": 1, '
        '"fare_amount": 15.5, "pickup_hour": 14')


def _judge(spark, bodies):
    t = datetime(2025, 4, 1, 12)
    raw = spark.createDataFrame(
        [(i + 1, 7, t, t + timedelta(seconds=i), b) for i, b in enumerate(bodies)], REQUEST_SCHEMA)
    judged = request_jobs.judged_requests(raw)
    return {r["request_id"]: r for r in judged.collect()}


@pytest.mark.parametrize("body", [
    "{" + BASE + "}",
    "{" + BASE.replace("5.2", "200") + "}",
    "{" + BASE.replace("15.5", "0") + "}",
    "{" + BASE.replace('"passenger_count": 2', '"passenger_count": 2.0') + "}",
    "{" + BASE.replace("15.5", '"15.5"') + "}",
    "{" + BASE + ', "tip_amount": 3.0, "client": "app-1.0"}',
    "{" + BASE + ', "airport_fee": -5}',
])
def test_accepted(spark, body):
    got = _judge(spark, [body])[1]
    assert got["reasons"] == [] and got["tip_amount"] >= 0 and got["Airport_fee"] == 0.0


@pytest.mark.parametrize("body,reasons", [
    ("{" + BASE.replace('"passenger_count": 2', '"passenger_count": 7') + "}", ["passenger_count"]),
    ("{" + BASE.replace('"passenger_count": 2', '"passenger_count": 2.5') + "}", ["passenger_count"]),
    ("{" + BASE.replace("5.2", "0") + "}", ["trip_distance"]),
    ("{" + BASE.replace('"RatecodeID": 1', '"RatecodeID": 99') + "}", ["RatecodeID"]),
    ("{" + BASE.replace('"pickup_hour": 14', '"pickup_hour": 24') + "}", ["pickup_hour"]),
    ("{" + BASE.replace('"fare_amount": 15.5, ', "") + "}", ["fare_amount"]),
    ("{" + BASE + ', "tip_amount": null}', ["tip_amount"]),
    ("{" + BASE + ', "Airport_fee": -1, "tolls_amount": "x"}', ["tolls_amount", "Airport_fee"]),
    ("{" + BASE.replace('"passenger_count": 2', '"passenger_count": null') + "}", ["passenger_count"]),
    ("{}", ["passenger_count", "trip_distance", "RatecodeID", "fare_amount", "pickup_hour"]),
    ("", ["not_object"]), ("{", ["not_object"]), ("null", ["not_object"]), ("[]", ["not_object"]),
    ('{"passenger_count": 1} trailing', ["not_object"]), ('{"a": 1}{}', ["not_object"]),
    ('{"a": 1}]', ["not_object"]), ('{"a": 1}}', ["not_object"]), ("{'passenger_count': 1}", ["not_object"]),
    ("hello", ["not_object"]), ('{"passenger_count": 1, "trip', ["not_object"]),
])
def test_rejected_with_reasons(spark, body, reasons):
    assert _judge(spark, [body])[1]["reasons"] == reasons


def test_first_delivery_wins(spark):
    t = datetime(2025, 4, 1, 12)
    body = "{" + BASE + "}"
    raw = spark.createDataFrame(
        [(1, 7, t, t + timedelta(seconds=20), body), (1, 7, t, t + timedelta(seconds=1), body),
         (1, 7, t, t + timedelta(seconds=1), body)], REQUEST_SCHEMA)
    got = rows(request_jobs.judged_requests(raw).select("request_id", "received_at"))
    assert got == [(1, t + timedelta(seconds=1))]


@pytest.mark.parametrize("name,job,sql", [
    ("typed", request_jobs.typed_requests, request_jobs.TYPED_REQUESTS_SQL),
    ("accepted", request_jobs.accepted_requests, request_jobs.ACCEPTED_REQUESTS_SQL),
    ("rejected", request_jobs.request_rejections, request_jobs.REQUEST_REJECTIONS_SQL),
    ("log", request_jobs.prediction_log_hourly, request_jobs.PREDICTION_LOG_HOURLY_SQL),
])
def test_request_tables_match_sql(spark, medium_dir, name, job, sql):
    def norm(row):
        return tuple(tuple(v) if isinstance(v, list) else
                     v.replace(tzinfo=None) if isinstance(v, datetime) and v.tzinfo else
                     round(v, 9) if isinstance(v, float) else v for v in row)
    got = Counter(norm(r) for r in rows(job(spark, medium_dir)))
    want = Counter(norm(r) for r in duck(medium_dir).sql(sql).fetchall())
    assert got == want


def test_every_request_is_accepted_or_rejected_once(spark, medium_dir):
    acc = {r[0] for r in rows(request_jobs.accepted_requests(spark, medium_dir).select("request_id"))}
    rej = {r[0] for r in rows(request_jobs.request_rejections(spark, medium_dir).select("request_id"))}
    ids = {r[0] for r in rows(request_jobs.requests_table(spark, medium_dir).select("request_id").distinct())}
    assert not acc & rej and acc | rej == ids


def test_caller_response_format(spark):
    scored = spark.createDataFrame(
        [(1, 12.345, datetime(2025, 4, 2, 10, 15, 30, 123456), "v1.0")],
        "request_id long, trip_duration double, created_at timestamp, model_version string")
    got = rows(rq.caller_response(scored))
    assert got == [(1, 12.345, "2025-04-02T10:15:30.123456", "v1.0")]
