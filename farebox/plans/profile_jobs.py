"""Profiling queries over a folder of raw tables.

Each public function takes ``(spark, tables_dir)``. ``*_SQL`` constants state
exact results in DuckDB SQL over the raw tables for the tests; results with
approximate quartiles or floating-point correlations have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.functions.trip import with_trip_duration
from farebox.operators import profiling
from farebox.operators.cleaning import DAILY_RULES, complete_rows, fence_predicate, is_complete
from farebox.operators.quantiles import duration_fences
from farebox.plans.cleaning_jobs import (
    SILVER_EXACT_SQL, TIMED_TRIPS_SQL, bronze, stored_or_lazy_silver)
from farebox.schemas import (
    BRONZE_COLUMNS, CALENDAR_COLUMNS, CATEGORICAL_COLUMNS, DERIVED_CATEGORIES, LABEL,
    MEASURE_COLUMNS, NUMERIC_COLUMNS, SILVER_COLUMNS)

# Columns correlated with each other: measures, calendar parts and the label.
CORRELATED_COLUMNS = [*MEASURE_COLUMNS, *CALENDAR_COLUMNS, LABEL]
# Silver columns profiled numerically: raw numerics, label, calendar parts and flags.
SILVER_NUMERIC_COLUMNS = [*NUMERIC_COLUMNS, LABEL, *CALENDAR_COLUMNS, "is_weekend", "is_rush_hour"]


def raw_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of every numeric raw column."""
    return profiling.column_summary(bronze(spark, tables_dir), NUMERIC_COLUMNS)


def complete_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric profile over raw rows with a value in every column."""
    raw = bronze(spark, tables_dir)
    return profiling.column_summary(complete_rows(raw, BRONZE_COLUMNS), NUMERIC_COLUMNS)


def silver_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric profile of clean trips, with duration, calendar parts and flags."""
    return profiling.column_summary(stored_or_lazy_silver(spark, tables_dir), SILVER_NUMERIC_COLUMNS)


def raw_duration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of trip duration over all raw trips, before any rule."""
    return profiling.column_summary(with_trip_duration(bronze(spark, tables_dir)), [LABEL])


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count_if({c} IS NULL) AS null_count FROM trip_records"
    for c in BRONZE_COLUMNS)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in every raw column, in one pass."""
    return profiling.null_counts(bronze(spark, tables_dir))


SILVER_NULL_COUNTS_SQL = "WITH s AS (" + SILVER_EXACT_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count_if({c} IS NULL) AS null_count FROM s"
    for c in SILVER_COLUMNS)


def silver_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls left in every silver column (cleaning keeps nulls in untested columns)."""
    return profiling.null_counts(stored_or_lazy_silver(spark, tables_dir))


STORE_FLAG_BLANKS_SQL = """
SELECT count_if(store_and_fwd_flag IS NULL) AS null_count,
       count_if(store_and_fwd_flag = '') AS empty_string_count
FROM trip_records
"""


def store_flag_blanks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and empty store-and-forward flags in raw trips."""
    return profiling.blank_counts(bronze(spark, tables_dir), "store_and_fwd_flag")


CATEGORICAL_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, count(*) AS \"count\" "
    f"FROM trip_records GROUP BY {c}" for c in CATEGORICAL_COLUMNS)


def categorical_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every value of each categorical raw column, largest first."""
    return profiling.value_counts(bronze(spark, tables_dir), CATEGORICAL_COLUMNS)


DURATION_AUDIT_SQL = f"""
SELECT count_if(trip_duration <= 0) AS non_positive, count_if(trip_duration = 0) AS zero,
       count_if(trip_duration < 0) AS negative
FROM ({TIMED_TRIPS_SQL}) t
"""


def duration_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with non-positive, zero and negative duration."""
    return profiling.duration_audit(with_trip_duration(bronze(spark, tables_dir)))


RULE_VIOLATION_COUNTS_SQL = f"""
WITH t AS ({TIMED_TRIPS_SQL}), c AS (
  SELECT count(*) AS total,
    count_if(NOT coalesce(trip_duration > 1 AND trip_duration < 120, false)) AS duration,
    count_if(NOT coalesce(trip_distance > 0.1 AND trip_distance < 100, false)) AS distance,
    count_if(NOT coalesce(passenger_count >= 1, false)) AS passengers,
    count_if(NOT coalesce(fare_amount > 0, false)) AS fare,
    count_if(NOT coalesce(total_amount > 0 AND total_amount < 500, false)) AS total_rule
  FROM t)
SELECT 'duration' AS rule, duration AS failed, duration / total AS share FROM c
UNION ALL SELECT 'distance', distance, distance / total FROM c
UNION ALL SELECT 'passengers', passengers, passengers / total FROM c
UNION ALL SELECT 'fare', fare, fare / total FROM c
UNION ALL SELECT 'total', total_rule, total_rule / total FROM c
"""


def rule_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips failing each cleaning rule, and their share of all raw trips."""
    timed = with_trip_duration(bronze(spark, tables_dir))
    return profiling.rule_violations(timed, DAILY_RULES.predicates())


def cleaning_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept and dropped by the cumulative stages complete, rules and fences."""
    timed = with_trip_duration(bronze(spark, tables_dir))
    complete = is_complete(timed, BRONZE_COLUMNS)
    rules = complete
    for p in DAILY_RULES.predicates().values():
        rules = rules & p
    fenced = rules & fence_predicate(duration_fences(timed.where(rules), exact=True))
    return profiling.retention_report(
        timed, [("complete", complete), ("rules", rules), ("fences", fenced)])


CLEANING_RETENTION_SQL = f"""
WITH t AS ({TIMED_TRIPS_SQL}),
c AS (SELECT * FROM t WHERE {" AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in MEASURE_COLUMNS else "")
    for c in BRONZE_COLUMNS)}),
r AS (SELECT * FROM c WHERE trip_duration > 1 AND trip_duration < 120
      AND trip_distance > 0.1 AND trip_distance < 100 AND passenger_count >= 1
      AND fare_amount > 0 AND total_amount > 0 AND total_amount < 500),
ranked AS (SELECT trip_duration, row_number() OVER (ORDER BY trip_duration) AS rn,
                  count(*) OVER () AS n FROM r),
q AS (SELECT min(CASE WHEN rn = ceil(n * 0.25) THEN trip_duration END) AS q1,
             min(CASE WHEN rn = ceil(n * 0.75) THEN trip_duration END) AS q3 FROM ranked),
f AS (SELECT count(*) AS n FROM r, q
      WHERE trip_duration >= q1 - 1.5 * (q3 - q1) AND trip_duration <= q3 + 1.5 * (q3 - q1)),
counts AS (SELECT 'complete' AS stage, (SELECT count(*) FROM c) AS rows_after
           UNION ALL SELECT 'rules', (SELECT count(*) FROM r)
           UNION ALL SELECT 'fences', (SELECT n FROM f)),
b AS (SELECT count(*) AS rows_before FROM trip_records)
SELECT stage, rows_before, rows_after, rows_before - rows_after AS rows_dropped,
       100.0 * rows_after / rows_before AS pct_kept,
       100.0 - 100.0 * rows_after / rows_before AS pct_dropped
FROM counts, b
"""


def _pair_corr_sql(x: str, y: str) -> str:
    if x == y:
        valid = f"CASE WHEN NOT isnan(CAST({x} AS DOUBLE)) THEN {x} END"
        return (f"SELECT '{x}' AS x, '{y}' AS y, "
                f"CASE WHEN var_samp({valid}) > 0 THEN 1.0 END AS r FROM s")
    both = f"NOT isnan(CAST({x} AS DOUBLE)) AND NOT isnan(CAST({y} AS DOUBLE))"
    r = f"corr(CASE WHEN {both} THEN {x} END, CASE WHEN {both} THEN {y} END)"
    return (f"SELECT '{x}' AS x, '{y}' AS y, "
            f"CASE WHEN isnan({r}) THEN NULL ELSE greatest(-1.0, least(1.0, {r})) END AS r FROM s")


CORRELATION_MATRIX_SQL = "WITH s AS (" + SILVER_EXACT_SQL + ") " + " UNION ALL ".join(
    _pair_corr_sql(x, y) for x in CORRELATED_COLUMNS for y in CORRELATED_COLUMNS)

TARGET_CORRELATIONS_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL})
SELECT x AS feature, r AS correlation,
       CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, x) AS INTEGER) AS rank
FROM m WHERE y = '{LABEL}' AND x <> '{LABEL}'
"""


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations among measures, calendar parts and duration of clean trips."""
    return profiling.correlation_matrix(stored_or_lazy_silver(spark, tables_dir), CORRELATED_COLUMNS)


def target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and calendar parts of clean trips ranked by correlation with duration."""
    return profiling.target_correlations(correlation_matrix(spark, tables_dir))


MEAN_DURATION_BY_CATEGORY_SQL = "WITH s AS (" + SILVER_EXACT_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, avg(trip_duration) AS mean_duration, "
    f"count(*) AS trips FROM s WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in [*CATEGORICAL_COLUMNS, *DERIVED_CATEGORIES])


def mean_duration_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration per value of each categorical column of clean trips."""
    return profiling.mean_by_group(stored_or_lazy_silver(spark, tables_dir),
                                   [*CATEGORICAL_COLUMNS, *DERIVED_CATEGORIES])


MEAN_DURATION_BY_TIME_SQL = "WITH s AS (" + SILVER_EXACT_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS value, avg(trip_duration) AS mean_duration, "
    f"count(*) AS trips FROM s WHERE {c} IS NOT NULL GROUP BY {c}" for c in CALENDAR_COLUMNS)


def mean_duration_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration per pickup hour, weekday, day of month and month of clean trips."""
    return profiling.mean_by_group(stored_or_lazy_silver(spark, tables_dir), CALENDAR_COLUMNS,
                                   value_type="int")
