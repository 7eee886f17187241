"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from farebox.operators import reports
from farebox.plans import cleaning_jobs, profile_jobs, report_jobs, request_jobs
from farebox.plans.silver import silver_trips


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def test_rules_reach_the_parquet_scan(spark, small_dir):
    plan = _plan(reports.hourly_duration_report(cleaning_jobs.exact_silver(spark, small_dir)))
    for pushed in ("GreaterThan(trip_distance,0.1)", "LessThan(trip_distance,100.0)",
                   "GreaterThanOrEqual(passenger_count,1)", "GreaterThan(fare_amount,0.0)",
                   "LessThan(total_amount,500.0)"):
        assert pushed in plan
    read = [line for line in plan.split("\n") if line.startswith("ReadSchema")][0]
    assert "payment_type" not in read and "store_and_fwd_flag" not in read


def test_reports_scan_only_the_stored_silver(spark, small_dir):
    cleaning_jobs.stored_silver(spark, small_dir)
    plan = _plan(report_jobs.hourly_duration_report(spark, small_dir))
    places = [line for line in plan.split("\n") if line.startswith("Location")]
    assert len(places) == 1 and "silver_exact" in places[0] and "trip_records" not in plan


def test_hourly_report_has_no_window_and_no_join(spark, small_dir):
    plan = _plan(report_jobs.hourly_duration_report(spark, small_dir))
    assert "Window" not in plan and "Join" not in plan


def test_hour_counts_join_a_broadcast_summary(spark, small_dir):
    plan = _plan(report_jobs.hour_trip_count_per_trip(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "Window" not in plan


def test_request_dedup_is_a_hash_aggregate(spark, small_dir):
    plan = _plan(request_jobs.accepted_requests(spark, small_dir))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_no_row_at_a_time_python(spark, small_dir):
    for job in (report_jobs.payment_report, profile_jobs.categorical_value_counts,
                profile_jobs.raw_column_summary, request_jobs.request_rejections,
                profile_jobs.mean_duration_by_category):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_profiles_of_many_columns_share_one_scan(spark, small_dir):
    plan = _plan(profile_jobs.categorical_value_counts(spark, small_dir))
    scans = [line for line in plan.split("\n") if line.startswith("(") and "Scan parquet" in line]
    assert "Expand" in plan and len(scans) == 1


def test_cleaning_stays_small_enough_to_be_compiled(spark, small_dir, capsys):
    # The JVM interprets methods of more than 8,000 bytes, which makes cleaning many times slower.
    silver_trips(cleaning_jobs.bronze(spark, small_dir), exact=False).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8_000
