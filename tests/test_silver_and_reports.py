"""Silver cleaning and the two reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from farebox.plans import cleaning_jobs, report_jobs
from farebox.schemas import SILVER_COLUMNS

from conftest import duck, rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_exact_fences_match_sql(spark, scale):
    import conftest
    d = conftest.data_dir(scale)
    assert rows(cleaning_jobs.exact_duration_fences(spark, d)) == \
        duck(d).sql(cleaning_jobs.EXACT_DURATION_FENCES_SQL).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_reports_match_sql(spark, scale):
    import conftest
    d = conftest.data_dir(scale)
    con = duck(d)
    assert rows(report_jobs.hourly_duration_report(spark, d)) == \
        con.sql(report_jobs.HOURLY_DURATION_REPORT_SQL).fetchall()
    assert rows(report_jobs.payment_report(spark, d)) == \
        con.sql(report_jobs.PAYMENT_REPORT_SQL).fetchall()


def test_silver_matches_sql_as_multiset(spark, small_dir):
    from collections import Counter
    got = Counter(rows(cleaning_jobs.silver_exact(spark, small_dir)))
    cols = ", ".join(SILVER_COLUMNS)
    want = Counter(duck(small_dir).sql(
        f"SELECT {cols} FROM ({cleaning_jobs.SILVER_EXACT_SQL})").fetchall())
    assert got == want


def test_silver_schema(spark, small_dir):
    df = cleaning_jobs.silver_exact(spark, small_dir)
    assert df.columns == SILVER_COLUMNS
    assert dict(df.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"
    assert dict(df.dtypes)["pickup_hour"] == "int"


def test_hourly_report_has_no_window(spark, small_dir):
    plan = report_jobs.hourly_duration_report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan.split("Subquery")[0]


@pytest.mark.parametrize("partitions", [1, 5])
def test_sketch_quartiles_within_rank_error(spark, medium_dir, partitions):
    import math
    from farebox.functions.trip import with_trip_duration
    from farebox.operators.cleaning import valid_trips
    from farebox.operators.quantiles import duration_fences
    values = sorted(v for (v,) in duck(medium_dir).sql(
        f"SELECT trip_duration FROM ({cleaning_jobs.RULE_PASSING_TRIPS_SQL})").fetchall())
    n = len(values)
    timed = valid_trips(with_trip_duration(cleaning_jobs.bronze(spark, medium_dir).repartition(partitions)))
    got_n, q1, q3 = duration_fences(timed, exact=False).select("n", "q1", "q3").first()
    assert got_n == n
    for q, p in ((q1, 0.25), (q3, 0.75)):
        target = math.ceil(p * n)
        first = sum(1 for v in values if v < q) + 1
        last = sum(1 for v in values if v <= q)
        assert first - 0.01 * n <= target <= last + 0.01 * n


@pytest.mark.parametrize("job,sql", [
    (cleaning_jobs.trip_time_features, cleaning_jobs.TRIP_TIME_FEATURES_SQL),
    (cleaning_jobs.lenient_clean_trips, cleaning_jobs.LENIENT_CLEAN_TRIPS_SQL),
    (cleaning_jobs.negative_duration_trips, cleaning_jobs.NEGATIVE_DURATION_TRIPS_SQL),
    (cleaning_jobs.complete_trips, cleaning_jobs.COMPLETE_TRIPS_SQL),
], ids=["time_features", "lenient", "negative", "complete"])
def test_row_level_cleaning_matches_sql(spark, small_dir, job, sql):
    import math
    from collections import Counter

    def norm(row):
        return tuple(None if isinstance(v, float) and math.isnan(v) else v for v in row)
    got = Counter(norm(r) for r in rows(job(spark, small_dir)))
    want = Counter(norm(r) for r in duck(small_dir).sql(sql).fetchall())
    assert got == want


def test_stored_silver_follows_added_trip_files(spark, small_dir, tmp_path):
    trips = cleaning_jobs.bronze(spark, small_dir).limit(2000)
    path = str(tmp_path / "trip_records.parquet")
    trips.write.parquet(path)
    once = cleaning_jobs.stored_silver(spark, str(tmp_path)).count()
    assert "silver_exact" in cleaning_jobs.stored_or_lazy_silver(spark, str(tmp_path)).inputFiles()[0]
    trips.write.mode("append").parquet(path)
    assert once > 0
    assert cleaning_jobs.stored_or_lazy_silver(spark, str(tmp_path)).count() == 2 * once
    assert cleaning_jobs.stored_silver(spark, str(tmp_path)).count() == 2 * once
