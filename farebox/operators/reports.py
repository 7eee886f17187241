"""The duration, payment and zone reports, per-hour trip counts, prediction drift and request outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.aggregates import half_up_mean
from farebox.operators.requests import first_deliveries, rejection_reasons
from farebox.schemas import LABEL


def hourly_duration_report(silver: DataFrame, max_duration: float = 120.0,
                           ordered: bool = True) -> DataFrame:
    """Mean duration (exact, half up to 2 places) and trips per pickup hour, for 0 < duration < max.

    A plain grouped aggregate: partial counts and sums per partition, then a
    shuffle of at most 24 keys per partition. ``ordered=False`` leaves out the
    final sort (for streaming aggregates).
    """
    d = F.col(LABEL)
    report = (silver.where((d > 0) & (d < max_duration))
              .groupBy("pickup_hour")
              .agg(half_up_mean(d).alias("avg_duration"),
                   F.count(F.lit(1)).alias("total_trips")))
    return report.orderBy("pickup_hour") if ordered else report


def payment_report(silver: DataFrame, ordered: bool = True) -> DataFrame:
    """Trips, mean duration and mean fare per payment type for duration > 0, busiest first."""
    d = F.col(LABEL)
    report = (silver.where(d > 0)
              .groupBy("payment_type")
              .agg(F.count(F.lit(1)).alias("total_trips"),
                   half_up_mean(d).alias("avg_duration"),
                   half_up_mean("fare_amount").alias("avg_fare")))
    return (report.orderBy(F.desc("total_trips"), F.asc_nulls_last("payment_type"))
            if ordered else report)


def trips_by_hour(silver: DataFrame) -> DataFrame:
    """Trips per pickup hour, in hour order."""
    return silver.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("count")).orderBy("pickup_hour")


def trips_by_time_of_day(silver: DataFrame) -> DataFrame:
    """Trips per day part."""
    return silver.groupBy("time_of_day").agg(F.count(F.lit(1)).alias("count"))


def hour_trip_count_per_trip(silver: DataFrame, max_duration: float = 120.0) -> DataFrame:
    """Each trip with 0 < duration < max, with the number of such trips in its pickup hour.

    Rather than a window over every row (which would shuffle all rows onto 24
    keys), the hourly counts are aggregated and joined back. The count table
    has at most 24 rows (hours 0-23), so broadcasting it is bounded whatever
    the data size, and the trips themselves never move.
    """
    d = F.col(LABEL)
    trips = silver.where((d > 0) & (d < max_duration)).select("pickup_hour", LABEL)
    counts = trips.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trip_count"))
    return (trips.join(F.broadcast(counts), "pickup_hour", "inner")
            .select("pickup_hour", LABEL, "trip_count"))


def zone_duration_report(silver: DataFrame, zone: str = "PULocationID") -> DataFrame:
    """Trips, mean duration and mean distance (exact, half up to 2 places) per pickup
    zone, busiest first.

    One zone can hold a large share of all trips; the partial aggregate in each
    task folds its rows into one running total before the shuffle, so the hot
    zone costs one row per task, not one per trip.
    """
    return (silver.groupBy(F.col(zone).alias("pickup_zone"))
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 half_up_mean(LABEL).alias("avg_duration"),
                 half_up_mean("trip_distance").alias("avg_distance"))
            .orderBy(F.desc("total_trips"), F.asc_nulls_last("pickup_zone")))


def prediction_log_hourly(log: DataFrame) -> DataFrame:
    """Predictions, mean predicted duration and distinct users per model version and hour.

    The distinct count runs as a two-level aggregate, each pre-aggregated per
    partition, so a busy account's rows collapse before any shuffle.
    """
    return log.groupBy("model_version", "pickup_hour").agg(
        F.count(F.lit(1)).alias("predictions"), F.avg("predicted_duration").alias("avg_predicted"),
        F.count_distinct("username").alias("users"))


def ride_minutes() -> Column:
    """Minutes from ``picked_up_at`` to ``dropped_off_at``, measured as trip durations are."""
    return F.round((F.unix_seconds("dropped_off_at") - F.unix_seconds("picked_up_at")) / 60, 2)


def counting_rides(rides: DataFrame, max_duration: float = 120.0) -> DataFrame:
    """Rides with both times known that took between 0 and ``max_duration`` minutes: ``request_id``, ``actual``."""
    return rides.select("request_id", ride_minutes().alias("actual")).where(
        (F.col("actual") > 0) & (F.col("actual") < max_duration))


def live_accuracy(requests: DataFrame, predictions: DataFrame, rides: DataFrame,
                  max_duration: float = 120.0) -> DataFrame:
    """Per UTC date of receipt: predictions, rides that followed, and the prediction error over them.

    A ride counts when both times are known and it took between 0 and ``max_duration`` minutes.
    """
    taken = counting_rides(rides, max_duration)
    days = F.floor(F.unix_seconds("received_at") / 86_400).cast("int")
    joined = (requests.select("request_id", F.date_from_unix_date(days).alias("request_date"))
              .join(predictions.select("request_id", "predicted_duration"), "request_id")
              .join(taken, "request_id", "left")
              .withColumn("error", F.col("predicted_duration") - F.col("actual")))
    return joined.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("predictions"), F.count("actual").alias("rides"),
        F.avg("actual").alias("avg_actual"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg("error").alias("bias"))


def prediction_drift(log: DataFrame, silver: DataFrame) -> DataFrame:
    """Mean logged prediction against mean clean-trip duration, per model version and hour.

    Both sides are aggregated first (versions x 24 hours, and 24 hours), so the
    join only meets those summaries; the hourly side has at most 24 rows and is
    broadcast.
    """
    predicted = log.groupBy("model_version", "pickup_hour").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg("predicted_duration").alias("avg_predicted"))
    observed = silver.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(LABEL).alias("avg_observed"))
    joined = predicted.join(F.broadcast(observed), "pickup_hour", "left")
    return joined.select(
        "model_version", "pickup_hour", "predictions", "avg_predicted", "trips", "avg_observed",
        (F.col("avg_predicted") - F.col("avg_observed")).alias("difference"))


def daily_trip_summary(silver: DataFrame) -> DataFrame:
    """Trips, minutes and fares per pickup date (wall clock), hour and payment type."""
    return silver.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"), "pickup_hour", "payment_type").agg(
        F.count(F.lit(1)).alias("total_trips"), F.sum(LABEL).alias("total_minutes"),
        F.sum("fare_amount").alias("total_fare"))


def request_outcomes(requests: DataFrame, rides: DataFrame) -> DataFrame:
    """What became of every request: one row per id among the parsed deliveries or the rides.

    ``status`` is 'accepted' or 'rejected' by the first delivery, or 'lost'
    where only the ride is known. ``wait_minutes`` runs from the earliest known
    send time to the pickup and is negative where the ride began first.
    """
    received = F.struct(F.col("received_at").isNull(), "received_at", "user_id")
    first = first_deliveries(requests, F.count(F.lit(1)).alias("deliveries"), F.min("requested_at").alias("sent"),
                             F.min(received)["user_id"].alias("account"))
    judged = first.select(
        "request_id", F.col("account").alias("user_id"), F.col("received_at").alias("first_received"), "deliveries",
        "sent", F.when(F.size(rejection_reasons(first)) == 0, "accepted").otherwise("rejected").alias("status"))
    taken = rides.select("request_id", "picked_up_at", ride_minutes().alias("ride_minutes"), F.lit(True).alias("taken"))
    return judged.join(taken, "request_id", "full").select(
        "request_id", "user_id", "first_received", F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
        F.coalesce("status", F.lit("lost")).alias("status"), F.coalesce("taken", F.lit(False)).alias("has_ride"),
        ((F.unix_micros("picked_up_at") - F.unix_micros("sent")) / 60_000_000).alias("wait_minutes"), "ride_minutes")
