"""Cleaning queries over a folder of raw tables: silver, fences, rules and retention.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Constants ending in ``_SQL`` state the same result in DuckDB SQL over the raw
tables registered as views under their own names; the tests compare the two.
DuckDB numbers Sunday 0 and Spark 1, so its weekdays are shifted by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.trip import with_calendar_features, with_trip_duration
from farebox.operators.cleaning import (
    complete_rows, lenient_trips, negative_trips, valid_trips)
from farebox.operators.identity import COPY, TRIP_ID, with_trip_ids
from farebox.operators.quantiles import duration_fences
from farebox.operators.sampling import assign_split, sample_rows
from farebox.plans.silver import read_table, replace_table, silver_trips
from farebox.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_COLUMNS
from farebox.session import table_path, work_dir
from farebox.sources.landing import land_trip_files, read_landed_trips
from farebox.sources.bronze import read_bronze, read_file_schemas, schema_report, type_conflicts
from farebox.sources.tables import files_key

# Raw trips with duration (whole seconds, floored, / 60, rounded to 2 places).
TIMED_TRIPS_SQL = """
SELECT *,
       round(CAST((floor(epoch_us(tpep_dropoff_datetime) / 1e6)
                 - floor(epoch_us(tpep_pickup_datetime) / 1e6)) AS DOUBLE) / 60, 2) AS trip_duration
FROM trip_records
"""

# Raw trips passing the daily validity rules.
RULE_PASSING_TRIPS_SQL = f"""
SELECT * FROM ({TIMED_TRIPS_SQL}) t
WHERE trip_duration > 1 AND trip_duration < 120
  AND trip_distance > 0.1 AND trip_distance < 100
  AND passenger_count >= 1 AND fare_amount > 0
  AND total_amount > 0 AND total_amount < 500
"""

# Exact quartiles (ceil(n/4)-th and ceil(3n/4)-th smallest) and fences.
EXACT_DURATION_FENCES_SQL = f"""
WITH ranked AS (
  SELECT trip_duration, row_number() OVER (ORDER BY trip_duration) AS rn, count(*) OVER () AS n
  FROM ({RULE_PASSING_TRIPS_SQL}) r
), q AS (
  SELECT coalesce(max(n), 0) AS n,
         min(CASE WHEN rn = ceil(n * 0.25) THEN trip_duration END) AS q1,
         min(CASE WHEN rn = ceil(n * 0.75) THEN trip_duration END) AS q3
  FROM ranked
)
SELECT n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence
FROM q
"""

# Silver: rule-passing trips inside the exact fences, with calendar features.
SILVER_EXACT_SQL = f"""
WITH f AS ({EXACT_DURATION_FENCES_SQL}),
kept AS (
  SELECT r.* FROM ({RULE_PASSING_TRIPS_SQL}) r, f
  WHERE r.trip_duration >= f.lower_fence AND r.trip_duration <= f.upper_fence
), cal AS (
  SELECT *, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
         CAST(day(tpep_pickup_datetime) AS INTEGER) AS pickup_day,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
  FROM kept
)
SELECT *,
       CASE WHEN pickup_hour BETWEEN 6 AND 11 THEN 'Morning'
            WHEN pickup_hour BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN pickup_hour BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_of_day,
       CASE WHEN pickup_day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN pickup_hour BETWEEN 7 AND 9 OR pickup_hour BETWEEN 17 AND 19 THEN 1 ELSE 0 END
         AS is_rush_hour
FROM cal
"""


# Calendar features of every raw trip, nulls kept (a null time gives 'Night', 0, 0).
TRIP_TIME_FEATURES_SQL = f"""
WITH cal AS (
  SELECT *, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
         CAST(day(tpep_pickup_datetime) AS INTEGER) AS pickup_day,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
  FROM ({TIMED_TRIPS_SQL}) t
)
SELECT *,
       CASE WHEN pickup_hour BETWEEN 6 AND 11 THEN 'Morning'
            WHEN pickup_hour BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN pickup_hour BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_of_day,
       CASE WHEN pickup_day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN pickup_hour BETWEEN 7 AND 9 OR pickup_hour BETWEEN 17 AND 19 THEN 1 ELSE 0 END
         AS is_rush_hour
FROM cal
"""

LENIENT_CLEAN_TRIPS_SQL = f"""
SELECT * FROM ({TIMED_TRIPS_SQL}) t
WHERE trip_distance > 0 AND trip_distance <= 200 AND trip_duration > 0 AND passenger_count > 0
"""

NEGATIVE_DURATION_TRIPS_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration, trip_distance, passenger_count
FROM ({TIMED_TRIPS_SQL}) t WHERE trip_duration < 0
"""

_DOUBLE_COLUMNS = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
                   "tolls_amount", "improvement_surcharge", "total_amount",
                   "congestion_surcharge", "Airport_fee", "cbd_congestion_fee"]
_OTHER_COLUMNS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
                  "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
                  "payment_type"]
COMPLETE_TRIPS_SQL = "SELECT * FROM trip_records WHERE " + " AND ".join(
    [f"{c} IS NOT NULL" for c in _OTHER_COLUMNS]
    + [f"{c} IS NOT NULL AND NOT isnan({c})" for c in _DOUBLE_COLUMNS])


def _declared_types_sql() -> str:
    values = ", ".join(f"('{f.name}', '{f.dataType.simpleString()}', {i})"
                       for i, f in enumerate(BRONZE_SCHEMA.fields))
    return f"SELECT * FROM (VALUES {values}) AS d(name, expected_type, position)"


# The declared schema against the file's own column types (DuckDB type names
# mapped to Spark's), one row per column name in either.
BRONZE_SCHEMA_REPORT_SQL = f"""
WITH declared AS ({_declared_types_sql()}),
found AS (
  SELECT column_name AS name,
         CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
              WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
              WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
              ELSE lower(column_type) END AS found_type
  FROM (DESCRIBE SELECT * FROM trip_records))
SELECT coalesce(d.name, f.name) AS "column", d.expected_type, f.found_type,
       CASE WHEN f.name IS NULL THEN 'missing' WHEN d.name IS NULL THEN 'extra'
            WHEN d.expected_type = f.found_type THEN 'ok' ELSE 'type' END AS status
FROM declared d FULL OUTER JOIN found f ON d.name = f.name
"""


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip table of a folder, read with the declared schema."""
    return read_bronze(spark, table_path(tables_dir, "trip_records"))


def exact_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trips with exact interquartile fences, as a lazy plan: the silver every
    report and model query builds on."""
    return silver_trips(bronze(spark, tables_dir), exact=True)


def _silver_root(spark: SparkSession, tables_dir: str) -> str:
    """Where the exact silver of the present trip files is stored; changed files have another place."""
    return work_dir(spark, tables_dir, "silver_exact", f"files={files_key(spark, table_path(tables_dir, 'trip_records'))}")


def silver_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact silver written as a table (replacing the previous one), read back and
    checked by count."""
    root = _silver_root(spark, tables_dir)  # named before the trips are read, so later files never count as included
    return replace_table(spark, exact_silver(spark, tables_dir), root)


def stored_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored exact silver table of a folder, stored first if there is none of its present trip files."""
    found = read_table(spark, _silver_root(spark, tables_dir))
    return silver_exact(spark, tables_dir) if found is None else found


def stored_or_lazy_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored exact silver table where there is one of the present trip files, else the same rows as a lazy plan."""
    found = read_table(spark, _silver_root(spark, tables_dir))
    return exact_silver(spark, tables_dir) if found is None else found


def exact_duration_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duration quartiles of rule-passing trips and the fences cleaning uses."""
    timed = valid_trips(with_trip_duration(bronze(spark, tables_dir)))
    return duration_fences(timed, exact=True)


def approx_duration_fences(spark: SparkSession, tables_dir: str,
                           relative_error: float = 0.01) -> DataFrame:
    """Sketch duration quartiles (rank error <= 1%) and fences, as the daily job computes."""
    timed = valid_trips(with_trip_duration(bronze(spark, tables_dir)))
    return duration_fences(timed, exact=False, relative_error=relative_error)


def lenient_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips under the lenient rules, with duration, no fences."""
    return lenient_trips(with_trip_duration(bronze(spark, tables_dir)))


def complete_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with a value in every one of the 20 columns."""
    return complete_rows(bronze(spark, tables_dir))


def negative_duration_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips whose dropoff comes before pickup."""
    return negative_trips(with_trip_duration(bronze(spark, tables_dir)))


def trip_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw trip, unfiltered, with duration and the calendar features."""
    return with_calendar_features(with_trip_duration(bronze(spark, tables_dir))).select(*SILVER_COLUMNS)


def trip_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                seed: int = 42) -> DataFrame:
    """A Bernoulli sample of clean trips (each row kept with probability ``fraction``), drawn by trip id."""
    silver = stored_or_lazy_silver(spark, tables_dir)
    return sample_rows(with_trip_ids(silver), fraction, seed).select(*silver.columns)


def keyed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw trip with a lasting id, its number among equal trips, and its training or test part."""
    split = assign_split(with_trip_ids(bronze(spark, tables_dir)))
    return split.select(TRIP_ID, COPY, "split", *BRONZE_COLUMNS)


def bronze_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip files checked against the declared 20-column schema, column by column."""
    groups = read_file_schemas(spark, table_path(tables_dir, "trip_records"))
    return schema_report(*[schema for _, schema in groups], spark=spark)


def bronze_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip files that give a declared column another type, to send back or convert before cleaning."""
    return type_conflicts(spark, read_file_schemas(spark, table_path(tables_dir, "trip_records")))


BRONZE_LANDING_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM trip_records GROUP BY 1
"""


def bronze_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the delivered trip files, each once, and count the stored trips per pickup date."""
    root = work_dir(spark, tables_dir, "landed_trips")
    land_trip_files(spark, table_path(tables_dir, "trip_records"), root)
    return read_landed_trips(spark, root).groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))
