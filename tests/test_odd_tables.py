"""Exact results on the odd tables, which hold nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import pytest

from farebox.plans import cleaning_jobs, profile_jobs, report_jobs, request_jobs

from conftest import duck, rows

CASES = [
    ("silver", cleaning_jobs.exact_silver, cleaning_jobs.SILVER_EXACT_SQL),
    ("fences", cleaning_jobs.exact_duration_fences, cleaning_jobs.EXACT_DURATION_FENCES_SQL),
    ("time_features", cleaning_jobs.trip_time_features, cleaning_jobs.TRIP_TIME_FEATURES_SQL),
    ("complete", cleaning_jobs.complete_trips, cleaning_jobs.COMPLETE_TRIPS_SQL),
    ("hourly", report_jobs.hourly_duration_report, report_jobs.HOURLY_DURATION_REPORT_SQL),
    ("payment", report_jobs.payment_report, report_jobs.PAYMENT_REPORT_SQL),
    ("zones", report_jobs.zone_duration_report, report_jobs.ZONE_DURATION_REPORT_SQL),
    ("nulls", profile_jobs.null_counts, profile_jobs.NULL_COUNTS_SQL),
    ("values", profile_jobs.categorical_value_counts, profile_jobs.CATEGORICAL_VALUE_COUNTS_SQL),
    ("violations", profile_jobs.rule_violation_counts, profile_jobs.RULE_VIOLATION_COUNTS_SQL),
    ("retention", profile_jobs.cleaning_retention, profile_jobs.CLEANING_RETENTION_SQL),
    ("by_category", profile_jobs.mean_duration_by_category, profile_jobs.MEAN_DURATION_BY_CATEGORY_SQL),
    ("typed", request_jobs.typed_requests, request_jobs.TYPED_REQUESTS_SQL),
    ("accepted", request_jobs.accepted_requests, request_jobs.ACCEPTED_REQUESTS_SQL),
    ("rejected", request_jobs.request_rejections, request_jobs.REQUEST_REJECTIONS_SQL),
]


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = None if math.isnan(v) else round(v, 9)
        elif isinstance(v, list):
            v = tuple(v)
        elif isinstance(v, datetime) and v.tzinfo:
            v = v.replace(tzinfo=None)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("job,sql", [c[1:] for c in CASES], ids=[c[0] for c in CASES])
def test_odd_tables_match_sql(spark, odd_dir, job, sql):
    got = Counter(_norm(r) for r in rows(job(spark, odd_dir)))
    want = Counter(_norm(r) for r in duck(odd_dir).sql(sql).fetchall())
    assert got == want
