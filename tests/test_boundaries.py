"""Hand-made boundary rows for the trip rules, fences, duration and calendar parts."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farebox.functions.aggregates import half_up_mean
from farebox.functions.trip import trip_duration, with_calendar_features
from farebox.operators.cleaning import valid_trips, within_fences
from farebox.operators.quantiles import duration_fences, exact_quartiles
from farebox.operators.reports import hourly_duration_report, payment_report
from farebox.plans.silver import silver_trips
from farebox.schemas import BRONZE_SCHEMA

from conftest import rows


def _trip(seconds=600, distance=2.0, passengers=1, fare=10.0, total=15.0, payment=1,
          pickup=datetime(2025, 1, 6, 10, 0, 0)):
    from datetime import timedelta
    values = {f.name: None for f in BRONZE_SCHEMA.fields}
    values.update(tpep_pickup_datetime=pickup,
                  tpep_dropoff_datetime=pickup + timedelta(seconds=seconds),
                  trip_distance=distance, passenger_count=passengers, fare_amount=fare,
                  total_amount=total, payment_type=payment)
    return tuple(values[f.name] for f in BRONZE_SCHEMA.fields)


def _kept(spark, trips):
    df = spark.createDataFrame(trips, BRONZE_SCHEMA).withColumn("trip_duration", trip_duration())
    return valid_trips(df).count()


def test_duration_rule_is_strict(spark):
    assert _kept(spark, [_trip(seconds=s) for s in (-60, 0, 60, 61, 7199, 7200)]) == 2


def test_distance_rule_is_strict(spark):
    assert _kept(spark, [_trip(distance=d) for d in (0.1, 0.11, 99.99, 100.0)]) == 2


def test_total_rule_is_strict(spark):
    assert _kept(spark, [_trip(total=t) for t in (0.0, 0.01, 499.99, 500.0)]) == 2


def test_passenger_rule_is_inclusive_and_null_fails(spark):
    assert _kept(spark, [_trip(passengers=p) for p in (None, 0, 1, 9)]) == 2


def test_nan_fare_passes_the_fare_rule(spark):
    assert _kept(spark, [_trip(fare=f) for f in (None, 0.0, 0.01, float("nan"))]) == 2


def test_fractional_seconds_are_dropped_first(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 1, 1, 0, 0, 0, 900000), datetime(2025, 1, 1, 0, 1, 1, 100000))],
        "a timestamp_ntz, b timestamp_ntz")
    assert df.select(trip_duration("a", "b")).first()[0] == 1.02


def test_calendar_parts(spark):
    days = [datetime(2024, 2, 29, 12), datetime(2025, 1, 4, 12), datetime(2025, 1, 5, 12)]
    df = with_calendar_features(spark.createDataFrame([(d,) for d in days], "tpep_pickup_datetime timestamp_ntz"))
    got = rows(df.select("pickup_month", "pickup_day_of_week", "is_weekend"))
    assert got == [(2, 5, 0), (1, 7, 1), (1, 1, 1)]


@pytest.mark.parametrize("hour,part,rush", [
    (5, "Night", 0), (6, "Morning", 0), (7, "Morning", 1), (9, "Morning", 1), (10, "Morning", 0),
    (11, "Morning", 0), (12, "Afternoon", 0), (16, "Afternoon", 0), (17, "Evening", 1),
    (19, "Evening", 1), (20, "Evening", 0), (21, "Night", 0), (None, "Night", 0)])
def test_day_parts_and_rush_hours(spark, hour, part, rush):
    ts = None if hour is None else datetime(2025, 1, 6, hour)
    df = with_calendar_features(spark.createDataFrame([(ts,)], "tpep_pickup_datetime timestamp_ntz"))
    assert rows(df.select("time_of_day", "is_rush_hour")) == [(part, rush)]


def test_half_up_mean_does_not_round_values_first(spark):
    df = spark.createDataFrame([(1.004,), (1.004,), (1.014,)], "x double")
    assert df.agg(half_up_mean("x")).first()[0] == 1.01
    for huge in (5e16, 1e300):
        assert spark.createDataFrame([(huge,), (huge,)], "x double").agg(half_up_mean("x")).first()[0] == huge


def test_half_up_mean(spark):
    df = spark.createDataFrame([(1.0,), (1.01,)], "x double")
    assert df.agg(half_up_mean("x")).first()[0] == 1.01
    ties = spark.createDataFrame([(2.675,), (2.675,)], "x double")
    assert ties.agg(half_up_mean("x", 2)).first()[0] == 2.68
    nan = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    import math
    assert math.isnan(nan.agg(half_up_mean("x")).first()[0])


def test_fences_keep_values_on_the_fence(spark):
    values = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([(v,) for v in values], "trip_duration double")
    fences = duration_fences(df)
    n, q1, q3, iqr, lo, hi = fences.first()
    assert (n, q1, q3) == (5, 2.0, 4.0) and (lo, hi) == (-1.0, 7.0)
    on_fence = spark.createDataFrame([(v,) for v in (-1.0, 7.0, 7.01)], "trip_duration double")
    assert rows(within_fences(on_fence, fences)) == [(-1.0,), (7.0,)]


def test_fences_all_equal_and_empty(spark):
    same = spark.createDataFrame([(5.0,)] * 4, "trip_duration double")
    assert within_fences(same, duration_fences(same)).count() == 4
    empty = spark.createDataFrame([], "trip_duration double")
    assert rows(exact_quartiles(empty)) == [(0, None, None)]
    assert within_fences(empty, duration_fences(empty)).count() == 0


def test_reports_boundary_duration_120(spark):
    trips = [_trip(seconds=7200), _trip(seconds=600)]
    df = with_calendar_features(
        spark.createDataFrame(trips, BRONZE_SCHEMA).withColumn("trip_duration", trip_duration()))
    assert rows(hourly_duration_report(df).select("total_trips")) == [(1,)]
    assert rows(payment_report(df).select("total_trips")) == [(2,)]


def test_silver_keeps_copies_and_nulls_in_untested_columns(spark):
    trips = [_trip(seconds=600 + 60 * i) for i in range(8)]
    trips.append(trips[0])
    silver = silver_trips(spark.createDataFrame(trips, BRONZE_SCHEMA))
    assert silver.count() == 9
    assert silver.where(F.col("Airport_fee").isNull()).count() == 9


def test_results_survive_repartitioning(spark, small_dir):
    from farebox.plans.cleaning_jobs import bronze
    raw = bronze(spark, small_dir)
    one = rows(hourly_duration_report(silver_trips(raw.coalesce(1))))
    many = rows(hourly_duration_report(silver_trips(raw.repartition(7))))
    assert one == many


def test_half_up_mean_with_infinities_and_huge_values(spark):
    inf = float("inf")
    got = spark.createDataFrame([(1.0,), (inf,)], "x double").agg(half_up_mean("x")).first()[0]
    assert got == inf
    both = spark.createDataFrame([(inf,), (-inf,)], "x double").agg(half_up_mean("x")).first()[0]
    assert math.isnan(both)
    huge = spark.createDataFrame([(9e16,), (9e16,), (1.0,)], "x double").agg(half_up_mean("x")).first()[0]
    assert abs(huge - 6e16) / 6e16 < 1e-12
