"""Audits over a folder of raw tables: unusual fares, route times, input drift and account peaks.

Each public function takes ``(spark, tables_dir)``; ``*_SQL`` constants state the same in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import distributions as dist
from farebox.operators.traffic import with_recent_pace
from farebox.plans.cleaning_jobs import SILVER_EXACT_SQL, stored_or_lazy_silver
from farebox.plans.request_jobs import ACCEPTED_REQUESTS_SQL, accepted_requests, requests_table
from farebox.schemas import CATEGORICAL_INPUT, MODEL_INPUTS

FARE_PER_MILE_OUTLIERS_SQL = f"""
WITH s AS (SELECT {", ".join(dist.OUTLIER_COLUMNS)}, fare_amount / trip_distance AS fare_per_mile
           FROM ({SILVER_EXACT_SQL}) t WHERE NOT isnan(fare_amount)),
r AS (SELECT RatecodeID, fare_per_mile, count(*) OVER (PARTITION BY RatecodeID) AS n,
             row_number() OVER (PARTITION BY RatecodeID ORDER BY fare_per_mile) AS k FROM s),
q AS (SELECT RatecodeID AS code, max(fare_per_mile) FILTER (k = (n + 3) // 4) AS q1,
             max(fare_per_mile) FILTER (k = (3 * n + 3) // 4) AS q3 FROM r GROUP BY RatecodeID),
f AS (SELECT code, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT s.*, lower_fence, upper_fence FROM s JOIN f ON RatecodeID IS NOT DISTINCT FROM code
WHERE fare_per_mile < lower_fence OR fare_per_mile > upper_fence
"""

ROUTE_DURATIONS_SQL = f"""
WITH r AS (
  SELECT PULocationID, DOLocationID, time_of_day, trip_duration,
         count(*) OVER (PARTITION BY PULocationID, DOLocationID, time_of_day) AS n,
         row_number() OVER (PARTITION BY PULocationID, DOLocationID, time_of_day ORDER BY trip_duration) AS k
  FROM ({SILVER_EXACT_SQL}) s)
SELECT PULocationID, DOLocationID, time_of_day, count(*) AS trips,
       max(trip_duration) FILTER (k = (n + 1) // 2) AS median_duration,
       max(trip_duration) FILTER (k = (9 * n + 9) // 10) AS p90_duration
FROM r GROUP BY ALL
"""


def _drift_sql(name: str) -> str:
    values = (f"SELECT CAST({name} AS DOUBLE) AS v, 1 AS t FROM silver UNION ALL "
              f"SELECT CAST({name} AS DOUBLE), 0 FROM accepted")
    gap = "abs({0} / nullif(sum(t) OVER (), 0) - {1} / nullif(sum(r) OVER (), 0))"
    if name == CATEGORICAL_INPUT:
        distance, gap = "sum(gap) / 2", gap.format("t", "r")
    else:
        distance, gap = "max(gap)", gap.format("sum(t) OVER (ORDER BY v)", "sum(r) OVER (ORDER BY v)")
    return f"""SELECT '{name}' AS input, CAST(coalesce(sum(t), 0) AS BIGINT) AS trips,
       CAST(coalesce(sum(r), 0) AS BIGINT) AS requests, {distance} AS distance
FROM (SELECT t, r, {gap} AS gap FROM (SELECT v, sum(t) AS t, sum(1 - t) AS r FROM ({values}) u
      WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY v) c) g"""


REQUEST_INPUT_DRIFT_SQL = (
    f"WITH silver AS MATERIALIZED ({SILVER_EXACT_SQL}), accepted AS MATERIALIZED ({ACCEPTED_REQUESTS_SQL})\n"
    + "\nUNION ALL ".join(_drift_sql(c) for c in MODEL_INPUTS))

ACCOUNT_PEAK_RATE_SQL = """
WITH s AS (SELECT user_id, received_at, count(*) OVER (
             PARTITION BY user_id ORDER BY epoch_us(received_at)
             RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS held FROM trip_requests),
p AS (SELECT *, max(held) OVER (PARTITION BY user_id) AS peak FROM s)
SELECT user_id, count(*) AS deliveries, max(peak) AS peak,
       min(received_at) FILTER (held = peak) AS peak_start
FROM p GROUP BY user_id
"""


# Each start is compared with every trip of its zone.
RECENT_TRAFFIC_FEATURES_SQL = f"""
WITH s AS MATERIALIZED ({SILVER_EXACT_SQL}),
recent AS (
  SELECT zone, began, count(*) AS rides, sum(trip_duration) / sum(trip_distance) AS pace
  FROM (SELECT DISTINCT PULocationID AS zone, tpep_pickup_datetime AS began FROM s) t
  JOIN s ON PULocationID = zone AND tpep_dropoff_datetime < began
        AND tpep_dropoff_datetime >= began - INTERVAL 60 MINUTE
  GROUP BY zone, began)
SELECT s.*, coalesce(rides, 0) AS recent_trips, pace AS recent_pace
FROM s LEFT JOIN recent ON PULocationID = zone AND tpep_pickup_datetime = began
"""


def recent_traffic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with the number and pace of rides around their pickup zone in the hour before."""
    return with_recent_pace(stored_or_lazy_silver(spark, tables_dir))


def fare_per_mile_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with an unusual fare per mile for their rate code."""
    return dist.fare_per_mile_outliers(stored_or_lazy_silver(spark, tables_dir))


def route_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and slow ride times between zones in each part of the day."""
    return dist.route_durations(stored_or_lazy_silver(spark, tables_dir))


def request_input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the inputs of accepted requests have moved from those of clean trips."""
    return dist.input_drift(stored_or_lazy_silver(spark, tables_dir), accepted_requests(spark, tables_dir))


def account_peak_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest 60 seconds of every account, over all deliveries."""
    return dist.peak_rate(requests_table(spark, tables_dir))
