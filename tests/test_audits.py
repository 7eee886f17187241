"""Audit jobs and the daily summary against their DuckDB statements."""

from __future__ import annotations

import math

import pytest

from farebox.operators.distributions import peak_rate, running_counts
from farebox.operators.reports import request_outcomes
from farebox.operators.requests import parse_requests
from farebox.operators.traffic import with_recent_pace
from farebox.plans import audit_jobs, report_jobs, request_jobs

from conftest import duck, rows


def _sorted(found: list[tuple]) -> list[tuple]:
    plain = [tuple(v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v for v in r) for r in found]
    return sorted(plain, key=lambda r: [(v is None, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in r])


@pytest.mark.parametrize("job,sql", [
    (audit_jobs.fare_per_mile_outliers, audit_jobs.FARE_PER_MILE_OUTLIERS_SQL),
    (audit_jobs.route_durations, audit_jobs.ROUTE_DURATIONS_SQL),
    (audit_jobs.request_input_drift, audit_jobs.REQUEST_INPUT_DRIFT_SQL),
    (audit_jobs.account_peak_rate, audit_jobs.ACCOUNT_PEAK_RATE_SQL),
    (report_jobs.daily_trip_summary, report_jobs.DAILY_TRIP_SUMMARY_SQL),
    (audit_jobs.recent_traffic_features, audit_jobs.RECENT_TRAFFIC_FEATURES_SQL),
    (request_jobs.request_outcomes, request_jobs.REQUEST_OUTCOMES_SQL),
], ids=["fares", "routes", "drift", "peaks", "summary", "traffic", "outcomes"])
def test_matches_sql(spark, medium_dir, job, sql):
    got, want = _sorted(rows(job(spark, medium_dir))), _sorted(duck(medium_dir).sql(sql).fetchall())
    assert got and len(got) == len(want)
    for a, b in zip(got, want):
        assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) if isinstance(x, float) else x == y
                   for x, y in zip(a, b)), (a, b)


def test_running_counts_keep_the_null_group(spark):
    counts = spark.createDataFrame([(None, 1.0, 2), (None, 3.0, 1), (1, 2.0, 5)], "g int, v double, n long")
    assert sorted(rows(running_counts(counts, "g", "v", ["n"])), key=str) == [
        (1, 2.0, 5, 5, 5), (None, 1.0, 2, 3, 2), (None, 3.0, 1, 3, 3)]


def test_span_crosses_slices_and_excludes_its_end(spark):
    sent = spark.sql("""SELECT user_id, timestamp_seconds(at) AS received_at FROM VALUES
        (1, 3590), (1, 3610), (1, 3649), (1, 3650), (2, 0), (2, 60) AS t(user_id, at)""")
    assert rows(peak_rate(sent).selectExpr("user_id", "deliveries", "peak", "unix_seconds(peak_start)")
                .orderBy("user_id")) == [(1, 4, 3, 3590), (2, 2, 1, 0)]


def test_recent_pace_counts_rides_that_ended_in_the_hour_before(spark):
    trips = spark.sql("""SELECT zone AS PULocationID, CAST(began AS timestamp_ntz) AS tpep_pickup_datetime,
        CAST(ended AS timestamp_ntz) AS tpep_dropoff_datetime, minutes AS trip_duration, miles AS trip_distance FROM VALUES
        (1, '2025-01-01 09:00:00', '2025-01-01 09:30:00', 30D, 10D),
        (1, '2025-01-01 09:10:00', '2025-01-01 09:30:00.5', 20D, 5D),
        (1, '2025-01-01 10:30:00', '2025-01-01 10:40:00', 10D, 1D),
        (1, '2025-01-01 10:30:00.6', '2025-01-01 10:50:00', 20D, 1D),
        (1, '2025-01-01 09:30:00', '2025-01-01 11:00:00', 90D, 9D),
        (2, '2025-01-01 10:00:00', '2025-01-01 10:20:00', 20D, 2D),
        (NULL, '2025-01-01 10:30:00', '2025-01-01 10:45:00', 15D, 2D) AS t(zone, began, ended, minutes, miles)""")
    found = {(r.PULocationID, str(r.tpep_pickup_datetime)[11:21]): (r.recent_trips, r.recent_pace)
             for r in with_recent_pace(trips).collect()}
    assert found == {
        (1, "09:00:00"): (0, None), (1, "09:10:00"): (0, None), (1, "09:30:00"): (0, None),
        (1, "10:30:00"): (2, 50 / 15), (1, "10:30:00.6"): (0, None), (2, "10:00:00"): (0, None),
        (None, "10:30:00"): (0, None)}


def test_outcome_of_a_retried_a_lost_and_a_rejected_request(spark):
    # Request bodies made up for the test.
    body = '{"passenger_count": 1, "trip_distance": 2, "RatecodeID": 1, "fare_amount": 9, "pickup_hour": 8}'
    sent = spark.sql(f"""SELECT id AS request_id, account AS user_id, timestamp_seconds(sent) AS requested_at,
        timestamp_seconds(received) AS received_at, body AS payload FROM VALUES
        (1, 8, NULL, 100, '{body}'), (1, 7, 90, 100, '{body}'), (1, 6, 60, 130, '{body}'), (2, 5, 10, 20, '[]')
        AS t(id, account, sent, received, body)""")
    rides = spark.sql("""SELECT id AS request_id, timestamp_seconds(up) AS picked_up_at,
        timestamp_seconds(off) AS dropped_off_at FROM VALUES (1, 360, 960), (3, 50, NULL) AS t(id, up, off)""")
    found = request_outcomes(parse_requests(sent), rides).drop("first_received").orderBy("request_id")
    assert rows(found) == [(1, 7, 3, "accepted", True, 5.0, 10.0), (2, 5, 1, "rejected", False, None, None),
                           (3, None, 0, "lost", True, None, None)]
