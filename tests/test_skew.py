"""Results stay exact when one key holds a third of all rows.

The rows are built by the test; they include nulls, copies and odd values.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from farebox.functions.trip import with_calendar_features, with_trip_duration
from farebox.operators import profiling, reports
from farebox.operators import requests as rq
from farebox.plans.request_jobs import judged_requests
from farebox.schemas import BRONZE_SCHEMA, CATEGORICAL_COLUMNS, REQUEST_SCHEMA

from conftest import rows


def _skewed_trips(spark, n=3000):
    start = datetime(2025, 1, 6, 0, 0, 0)
    out = []
    for i in range(n):
        values = {f.name: None for f in BRONZE_SCHEMA.fields}
        zone = 237 if i % 3 == 0 else (None if i % 97 == 0 else 1 + i % 50)
        pickup = start + timedelta(minutes=7 * i)
        values.update(
            tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup + timedelta(seconds=300 + i % 900),
            PULocationID=zone, VendorID=2, passenger_count=1 + i % 3, trip_distance=1.0 + (i % 40) / 10,
            fare_amount=float("nan") if i == 5 else 10.0 + i % 7, total_amount=15.0,
            payment_type=1 if i % 3 else 2, store_and_fwd_flag=["N", "", " ", None][i % 4])
        out.append(tuple(values[f.name] for f in BRONZE_SCHEMA.fields))
    out += out[:10]  # exact copies
    return with_calendar_features(with_trip_duration(
        spark.createDataFrame(out, BRONZE_SCHEMA).repartition(6)))


def test_value_counts_exact_under_skew(spark):
    trips = _skewed_trips(spark)
    got = {(r[0], r[1]): r[2] for r in rows(profiling.value_counts(trips, CATEGORICAL_COLUMNS))}
    local = trips.select(*CATEGORICAL_COLUMNS).collect()
    for i, column in enumerate(CATEGORICAL_COLUMNS):
        want = Counter(None if r[i] is None else str(r[i]) for r in local)
        assert {v: c for (col, v), c in got.items() if col == column} == dict(want)
    assert got[("PULocationID", "237")] == 1000 + 4


def test_zone_report_exact_under_skew(spark):
    trips = _skewed_trips(spark)
    got = {r[0]: r for r in rows(reports.zone_duration_report(trips))}
    hot = [r for r in trips.select("PULocationID", "trip_duration").collect() if r[0] == 237]
    assert got[237][1] == len(hot)
    cents = sum(round(r[1] * 100) for r in hot)
    assert got[237][2] == (2 * cents + len(hot)) // (2 * len(hot)) / 100


def test_request_dedup_under_a_hot_account(spark):
    t = datetime(2025, 4, 1, 12)
    body = ('{"passenger_count": 1, "trip_distance": 2.0, "RatecodeID": 1, '
            '"fare_amount": 9.0, "pickup_hour": 12}')
    raw = [(i, 42 if i % 3 == 0 else i % 11, t, t + timedelta(seconds=i), body) for i in range(600)]
    raw += [(i, 42, t, t + timedelta(seconds=i + 20), body) for i in range(0, 600, 3)]  # retries
    df = spark.createDataFrame(raw, REQUEST_SCHEMA).repartition(5)
    judged = judged_requests(df)
    assert judged.count() == 600
    assert judged.where(F.col("user_id") == 42).count() == 200
    assert rows(rq.rejected(judged)) == []
