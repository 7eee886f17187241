"""Zone, drift and delivery-delay reports against their DuckDB statements."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from farebox.plans import report_jobs, request_jobs

from conftest import duck, rows


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or abs(a - b) <= 1e-9 * max(1.0, abs(b))
    if isinstance(b, datetime) and b.tzinfo:
        b = b.replace(tzinfo=None)
    if isinstance(a, datetime) and a.tzinfo:
        a = a.replace(tzinfo=None)
    return a == b


@pytest.mark.parametrize("job,sql,key", [
    (report_jobs.zone_duration_report, report_jobs.ZONE_DURATION_REPORT_SQL, (0,)),
    (report_jobs.prediction_drift, report_jobs.PREDICTION_DRIFT_SQL, (0, 1)),
    (request_jobs.request_delivery_delay, request_jobs.REQUEST_DELIVERY_DELAY_SQL, (0,)),
    (request_jobs.request_retry_report, request_jobs.REQUEST_RETRY_REPORT_SQL, (0,)),
], ids=["zone", "drift", "delay", "retries"])
def test_matches_sql(spark, medium_dir, job, sql, key):
    got = {tuple(r[i] for i in key): r for r in rows(job(spark, medium_dir))}
    want = {}
    for r in duck(medium_dir).sql(sql).fetchall():
        k = tuple(v.replace(tzinfo=None) if isinstance(v, datetime) and v.tzinfo else v
                  for v in (r[i] for i in key))
        want[k] = r
    assert got.keys() == want.keys()
    for k, r in want.items():
        assert all(_close(a, b) for a, b in zip(got[k], r)), (k, got[k], r)


def test_zone_report_busiest_first(spark, small_dir):
    counts = [r[1] for r in rows(report_jobs.zone_duration_report(spark, small_dir))]
    assert counts == sorted(counts, reverse=True)
