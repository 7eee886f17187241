"""Report queries over a folder of raw tables: durations, payments and hourly counts.

Each public function takes ``(spark, tables_dir)`` and returns a small report
DataFrame over the stored exact silver table; where none is stored, the raw
trips are cleaned on the way. ``*_SQL`` constants state the
same reports in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import reports
from farebox.plans.cleaning_jobs import SILVER_EXACT_SQL, stored_or_lazy_silver, stored_silver
from farebox.plans.silver import replace_table
from farebox.session import table_path, work_dir


def half_up_mean_sql(column: str) -> str:
    """Exact mean of a two-place column rounded half up, in DuckDB SQL (NaN or an
    infinity gives the IEEE mean)."""
    finite = f"CASE WHEN isfinite({column}) THEN {column} END"
    units = f"CAST(round({finite} * 100) AS BIGINT)"
    return (f"CASE WHEN count_if(NOT isfinite({column})) > 0 THEN avg({column}) "
            f"ELSE sign(sum({units})) * floor((2 * abs(sum({units})) + count({finite})) "
            f"/ (2 * count({finite}))) / 1e2 END")


HOURLY_DURATION_REPORT_SQL = f"""
SELECT pickup_hour, {half_up_mean_sql('trip_duration')} AS avg_duration,
       count(*) AS total_trips
FROM ({SILVER_EXACT_SQL}) s
WHERE trip_duration > 0 AND trip_duration < 120
GROUP BY pickup_hour ORDER BY pickup_hour
"""

PAYMENT_REPORT_SQL = f"""
SELECT payment_type, count(*) AS total_trips,
       {half_up_mean_sql('trip_duration')} AS avg_duration,
       {half_up_mean_sql('fare_amount')} AS avg_fare
FROM ({SILVER_EXACT_SQL}) s
WHERE trip_duration > 0
GROUP BY payment_type ORDER BY total_trips DESC, payment_type
"""


TRIPS_BY_HOUR_SQL = f"""
SELECT pickup_hour, count(*) AS "count" FROM ({SILVER_EXACT_SQL}) s
GROUP BY pickup_hour ORDER BY pickup_hour
"""

TRIPS_BY_TIME_OF_DAY_SQL = f"""
SELECT time_of_day, count(*) AS "count" FROM ({SILVER_EXACT_SQL}) s GROUP BY time_of_day
"""

HOUR_TRIP_COUNT_PER_TRIP_SQL = f"""
SELECT pickup_hour, trip_duration, count(*) OVER (PARTITION BY pickup_hour) AS trip_count
FROM ({SILVER_EXACT_SQL}) s
WHERE trip_duration > 0 AND trip_duration < 120
"""


def hourly_duration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration and trips per pickup hour of clean trips (0 < duration < 120)."""
    return reports.hourly_duration_report(stored_or_lazy_silver(spark, tables_dir))


def payment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean duration and mean fare per payment type of clean trips, busiest first."""
    return reports.payment_report(stored_or_lazy_silver(spark, tables_dir))


def trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per pickup hour."""
    return reports.trips_by_hour(stored_or_lazy_silver(spark, tables_dir))


def trips_by_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per day part."""
    return reports.trips_by_time_of_day(stored_or_lazy_silver(spark, tables_dir))


def hour_trip_count_per_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean trip with the number of clean trips sharing its pickup hour."""
    return reports.hour_trip_count_per_trip(stored_or_lazy_silver(spark, tables_dir))


ZONE_DURATION_REPORT_SQL = f"""
SELECT PULocationID AS pickup_zone, count(*) AS total_trips,
       {half_up_mean_sql('trip_duration')} AS avg_duration,
       {half_up_mean_sql('trip_distance')} AS avg_distance
FROM ({SILVER_EXACT_SQL}) s
GROUP BY PULocationID ORDER BY total_trips DESC, pickup_zone NULLS LAST
"""

PREDICTION_DRIFT_SQL = f"""
WITH p AS (SELECT model_version, pickup_hour, count(*) AS predictions,
                  avg(predicted_duration) AS avg_predicted
           FROM eta_predictions GROUP BY model_version, pickup_hour),
o AS (SELECT pickup_hour, count(*) AS trips, avg(trip_duration) AS avg_observed
      FROM ({SILVER_EXACT_SQL}) s GROUP BY pickup_hour)
SELECT p.model_version, p.pickup_hour, p.predictions, p.avg_predicted, o.trips, o.avg_observed,
       p.avg_predicted - o.avg_observed AS difference
FROM p LEFT JOIN o ON p.pickup_hour = o.pickup_hour
"""


def zone_duration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean duration and mean distance per pickup zone of clean trips, busiest first."""
    return reports.zone_duration_report(stored_or_lazy_silver(spark, tables_dir))


def prediction_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged predictions against observed clean-trip durations, per model version and hour."""
    log = spark.read.parquet(table_path(tables_dir, "eta_predictions"))
    return reports.prediction_drift(log, stored_or_lazy_silver(spark, tables_dir))


DAILY_TRIP_SUMMARY_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pickup_hour, payment_type, count(*) AS total_trips,
       sum(trip_duration) AS total_minutes, sum(fare_amount) AS total_fare
FROM ({SILVER_EXACT_SQL}) s GROUP BY ALL
"""


def daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, minutes and fares per day, hour and payment type of the stored silver table, stored as a table."""
    return replace_table(spark, reports.daily_trip_summary(stored_silver(spark, tables_dir)),
                         work_dir(spark, tables_dir, "daily_trip_summary"))
