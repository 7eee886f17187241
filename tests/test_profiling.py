"""Profiles of raw and clean trips against DuckDB, and their edge cases."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.operators import profiling
from farebox.plans import profile_jobs as pj
from farebox.plans import report_jobs as rj

from conftest import duck, rows

EXACT = [
    ("null_counts", pj.null_counts, pj.NULL_COUNTS_SQL),
    ("silver_null_counts", pj.silver_null_counts, pj.SILVER_NULL_COUNTS_SQL),
    ("store_flag_blanks", pj.store_flag_blanks, pj.STORE_FLAG_BLANKS_SQL),
    ("categorical_value_counts", pj.categorical_value_counts, pj.CATEGORICAL_VALUE_COUNTS_SQL),
    ("duration_audit", pj.duration_audit, pj.DURATION_AUDIT_SQL),
    ("rule_violation_counts", pj.rule_violation_counts, pj.RULE_VIOLATION_COUNTS_SQL),
    ("cleaning_retention", pj.cleaning_retention, pj.CLEANING_RETENTION_SQL),
    ("mean_duration_by_category", pj.mean_duration_by_category, pj.MEAN_DURATION_BY_CATEGORY_SQL),
    ("mean_duration_by_time", pj.mean_duration_by_time, pj.MEAN_DURATION_BY_TIME_SQL),
    ("trips_by_time_of_day", rj.trips_by_time_of_day, rj.TRIPS_BY_TIME_OF_DAY_SQL),
    ("hour_trip_count_per_trip", rj.hour_trip_count_per_trip, rj.HOUR_TRIP_COUNT_PER_TRIP_SQL),
]


def _norm(row):
    return tuple(None if isinstance(v, float) and math.isnan(v)
                 else round(v, 9) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_profile_matches_sql(spark, small_dir, name, job, sql):
    got = Counter(_norm(r) for r in rows(job(spark, small_dir)))
    want = Counter(_norm(r) for r in duck(small_dir).sql(sql).fetchall())
    assert got == want


def test_trips_by_hour_in_order(spark, small_dir):
    assert rows(rj.trips_by_hour(spark, small_dir)) == duck(small_dir).sql(rj.TRIPS_BY_HOUR_SQL).fetchall()


def test_value_counts_largest_first(spark, small_dir):
    got = rows(pj.categorical_value_counts(spark, small_dir))
    for column in {r[0] for r in got}:
        counts = [r[2] for r in got if r[0] == column]
        assert counts == sorted(counts, reverse=True)


def test_correlations_match_sql(spark, small_dir):
    got = {(x, y): r for x, y, r in rows(pj.correlation_matrix(spark, small_dir))}
    want = {(x, y): r for x, y, r in duck(small_dir).sql(pj.CORRELATION_MATRIX_SQL).fetchall()}
    assert got.keys() == want.keys() and len(got) == 256
    for key, r in want.items():
        assert (r is None) == (got[key] is None), key
        if r is not None:
            assert abs(r - got[key]) < 1e-9, key
    assert got[("mta_tax", "mta_tax")] in (None, 1.0)


def test_target_correlations_rank(spark, small_dir):
    got = rows(pj.target_correlations(spark, small_dir))
    assert len(got) == 15 and sorted(r[2] for r in got) == list(range(1, 16))
    values = [r[1] for r in sorted(got, key=lambda r: r[2]) if r[1] is not None]
    assert values == sorted(values, reverse=True)


def test_correlation_edge_cases(spark):
    # Constant column, a NaN, a null and a column with one value.
    df = spark.createDataFrame(
        [(1.0, 5.0, 2.0, None), (2.0, 5.0, 4.5, 1.0), (3.0, 5.0, float("nan"), None),
         (4.0, 5.0, 8.0, None)], "a double, c double, b double, lone double")
    got = {(x, y): r for x, y, r in rows(profiling.correlation_matrix(df, ["a", "c", "b", "lone"]))}
    assert got[("a", "c")] is None and got[("c", "c")] is None
    assert got[("a", "a")] == 1.0 and got[("a", "lone")] is None
    import numpy as np
    want = np.corrcoef([1.0, 2.0, 4.0], [2.0, 4.5, 8.0])[0, 1]
    assert abs(got[("a", "b")] - want) < 1e-12
    assert got[("a", "b")] == got[("b", "a")]


def test_summary_edge_cases(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), None), (3.0, None)],
                               "x double, empty double")
    got = {r[0]: r for r in rows(profiling.column_summary(df, ["x", "empty"]))}
    assert got["x"][1] == 3 and math.isnan(got["x"][2]) and math.isnan(got["x"][8])
    assert got["x"][4] == 1.0
    assert got["empty"][1:] == (0, None, None, None, None, None, None, None)


def test_summary_quartiles_within_rank_error(spark, small_dir):
    raw = pj.raw_column_summary(spark, small_dir)
    got = {r[0]: r for r in rows(raw)}
    con = duck(small_dir)
    for column in ("trip_distance", "fare_amount"):
        values = sorted(v for (v,) in con.sql(
            f"SELECT CAST({column} AS DOUBLE) FROM trip_records WHERE {column} IS NOT NULL "
            f"AND NOT isnan({column})").fetchall())
        n = len(values)
        for p, idx in ((0.25, 5), (0.5, 6), (0.75, 7)):
            rank = math.ceil(p * n)
            lo = values[max(0, rank - 1 - int(0.01 * n))]
            hi = values[min(n - 1, rank - 1 + int(0.01 * n))]
            assert lo <= got[column][idx] <= hi


def test_blank_counts_do_not_trim(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("N",)], "f string")
    assert rows(profiling.blank_counts(df, "f")) == [(1, 1)]
    assert {r[0]: r[1] for r in rows(profiling.null_counts(df.withColumn("g", F.lit(1))))} == {"f": 1, "g": 0}


def test_correlation_far_from_the_mean_keeps_its_digits(spark):
    df = spark.sql("""SELECT CASE WHEN id < 500 THEN id / 1e4 ELSE 1e6 END AS a, CASE WHEN id < 500 THEN 3 * id END AS b,
                      CASE WHEN id >= 500 THEN id END AS c FROM range(1000)""")
    got = {(x, y): r for x, y, r in rows(profiling.correlation_matrix(df, ["a", "b", "c"]))}
    assert math.isclose(got["a", "b"], 1.0, rel_tol=1e-12) and got["b", "a"] == got["a", "b"]
    assert got["a", "c"] is None and got["b", "c"] is None and got["a", "a"] == 1.0


def test_correlations_merge_across_partitions(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    n = 4000
    a = rng.normal(50.0, 10.0, n)
    b = 0.5 * a + rng.normal(0.0, 3.0, n)
    c = np.full(n, 2.35)  # constant, not a binary fraction
    d = rng.normal(1e6, 1.0, n)  # large offset, small spread
    rows_in = []
    for i in range(n):
        row = [a[i], b[i], c[i], d[i] + 0.1 * a[i]]
        if i % 13 == 0:
            row[1] = None
        if i % 17 == 0:
            row[3] = float("nan")
        rows_in.append(tuple(float(v) if v is not None else None for v in row))
    df = spark.createDataFrame(rows_in, "a double, b double, c double, d double").repartition(7)
    got = {(x, y): r for x, y, r in rows(profiling.correlation_matrix(df, ["a", "b", "c", "d"]))}
    arr = np.array([[np.nan if v is None else v for v in r] for r in rows_in])
    for i, x in enumerate("abcd"):
        for j, y in enumerate("abcd"):
            ok = ~np.isnan(arr[:, i]) & ~np.isnan(arr[:, j])
            if x == "c" or y == "c":
                assert got[(x, y)] is None
                continue
            want = 1.0 if i == j else np.corrcoef(arr[ok, i], arr[ok, j])[0, 1]
            assert abs(got[(x, y)] - want) < 1e-9, (x, y)


def test_quartiles_with_many_nans_over_several_partitions(spark):
    values = [float(k) for k in range(1100)] + [float("nan")] * 900
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(4)
    row = profiling.column_summary(df, ["x"]).first()
    assert abs(row.p25 - 499) <= 20 and abs(row.p50 - 999) <= 20 and row.p75 != row.p75
