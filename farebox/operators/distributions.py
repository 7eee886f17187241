"""Exact ranks and distances between distributions, without one task per group.

Values are counted first, so equal values are one row; the counts are dealt in
ranges of (group, value) and each range is ranked on its own, starting from
the totals of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.cleaning import has_value
from farebox.schemas import CATEGORICAL_INPUT, LABEL, MODEL_INPUTS
from farebox.session import reliable_checkpoint

ROUTE = ["PULocationID", "DOLocationID", "time_of_day"]
OUTLIER_COLUMNS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
                   "RatecodeID", "payment_type", "trip_distance", LABEL, "fare_amount", "total_amount"]


def running_counts(counts: DataFrame, group: str, value: str, tallies: list[str]) -> DataFrame:
    """Adds ``<tally>_upto`` (sum over the group's values up to this one) and ``<tally>_all``.

    ``counts`` has one row per ``group`` (null is a group) and ``value``.
    """
    laid = reliable_checkpoint(
        counts.repartitionByRange(group, value).withColumn("range", F.spark_partition_id()))
    whole = Window.partitionBy("group_key")
    earlier = whole.orderBy("range_key").rowsBetween(Window.unboundedPreceding, -1)
    totals = (laid.groupBy(F.col("range").alias("range_key"), F.col(group).alias("group_key"))
              .agg(*(F.sum(t).alias(t + "_here") for t in tallies)))
    totals = totals.select("range_key", "group_key",
                           *(F.coalesce(F.sum(t + "_here").over(earlier), F.lit(0)).alias(t + "_before")
                             for t in tallies),
                           *(F.sum(t + "_here").over(whole).alias(t + "_all") for t in tallies))
    within = Window.partitionBy("range", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    joined = laid.join(totals, (F.col("range") == F.col("range_key")) & F.col(group).eqNullSafe(F.col("group_key")))
    return joined.select(*counts.columns, *(t + "_all" for t in tallies),
                         *((F.col(t + "_before") + F.sum(t).over(within)).alias(t + "_upto") for t in tallies))


def smallest_covering(value: Column | str, upto: Column, total: Column, part: int, parts: int) -> Column:
    """Aggregate: the ceil(total * part / parts)-th smallest value, in whole numbers."""
    return F.min(F.when(upto * parts >= total * part, F.col(value) if isinstance(value, str) else value))


def fare_per_mile_outliers(silver: DataFrame, k: float = 1.5) -> DataFrame:
    """Trips whose fare per mile lies outside their rate code's interquartile fences, NaN fares left out.

    The fences have one row per rate code; Spark decides by their size how to join them.
    """
    trips = silver.where(has_value(silver, "fare_amount")).select(*OUTLIER_COLUMNS).withColumn(
        "fare_per_mile", F.col("fare_amount") / F.col("trip_distance"))
    counts = trips.groupBy("RatecodeID", "fare_per_mile").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_counts(counts, "RatecodeID", "fare_per_mile", ["n"])
    quartiles = ranked.groupBy(F.col("RatecodeID").alias("code")).agg(
        *(smallest_covering("fare_per_mile", F.col("n_upto"), F.col("n_all"), q, 4).alias(f"q{q}") for q in (1, 3)))
    spread = F.col("q3") - F.col("q1")
    fences = quartiles.select("code", (F.col("q1") - k * spread).alias("lower_fence"),
                              (F.col("q3") + k * spread).alias("upper_fence"))
    return (trips.join(fences, F.col("RatecodeID").eqNullSafe(F.col("code")))
            .where("fare_per_mile < lower_fence OR fare_per_mile > upper_fence").drop("code"))


def route_durations(silver: DataFrame) -> DataFrame:
    """Trips, median and 90th-percentile duration per pickup zone, dropoff zone and part of the day.

    Durations have two places and an upper bound, so a route has at most some
    thousand distinct ones to rank, however many trips it has.
    """
    counts = silver.groupBy(*ROUTE, LABEL).agg(F.count(F.lit(1)).alias("n"))
    route = Window.partitionBy(*ROUTE)
    ranked = counts.select(
        *ROUTE, LABEL, "n", F.sum("n").over(route).alias("n_all"),
        F.sum("n").over(route.orderBy(LABEL).rowsBetween(Window.unboundedPreceding, 0)).alias("n_upto"))
    return ranked.groupBy(*ROUTE).agg(
        F.sum("n").alias("trips"),
        smallest_covering(LABEL, F.col("n_upto"), F.col("n_all"), 1, 2).alias("median_duration"),
        smallest_covering(LABEL, F.col("n_upto"), F.col("n_all"), 9, 10).alias("p90_duration"))


def input_drift(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Distance (0 to 1) between the trips' and the requests' distribution of every model input.

    Numbers: the largest gap between the two cumulative shares. The rate code, a
    code without order: half the summed differences of the shares. Nulls and NaN
    are left out; without values on a side the distance is null.
    """
    def values(rows: DataFrame, trip: int) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(c).alias("input"), F.col(c).cast("double").alias("value"))
                          for c in MODEL_INPUTS))
        return rows.select(F.inline(pairs)).where("value IS NOT NULL AND NOT isnan(value)").withColumn(
            "trip", F.lit(trip))

    counts = values(trips, 1).unionAll(values(requests, 0)).groupBy("input", "value").agg(
        F.sum("trip").alias("trips"), F.sum(1 - F.col("trip")).alias("requests"))

    def gap(suffix: str) -> Column:
        return F.abs(F.try_divide(F.col("trips" + suffix), F.col("trips_all"))
                     - F.try_divide(F.col("requests" + suffix), F.col("requests_all")))

    found = running_counts(counts, "input", "value", ["trips", "requests"]).groupBy("input").agg(
        F.sum("trips").alias("trips"), F.sum("requests").alias("requests"),
        F.when(F.col("input") == CATEGORICAL_INPUT, F.sum(gap("")) / 2).otherwise(F.max(gap("_upto"))).alias("distance"))
    names = trips.sparkSession.createDataFrame([(c,) for c in MODEL_INPUTS], "input string")
    return names.join(found, "input", "left").select(
        "input", F.coalesce("trips", F.lit(0)).alias("trips"), F.coalesce("requests", F.lit(0)).alias("requests"),
        "distance")


def peak_rate(deliveries: DataFrame, seconds: int = 60, slice_seconds: int = 3600) -> DataFrame:
    """Per account: deliveries, the most within one span of ``seconds``, and the earliest start of such a span.

    A busy account is cut into time slices, each ranked on its own; a slice also
    sees the deliveries of the span that follows it.
    """
    span, width = seconds * 1_000_000, slice_seconds * 1_000_000
    at = F.col("at")
    counts = deliveries.groupBy("user_id", F.unix_micros("received_at").alias("at")).agg(
        F.count(F.lit(1)).alias("n"))
    own = F.floor(at / width)
    seen = counts.withColumn("own", own).select(
        "user_id", "at", "n", "own", F.explode(F.array_distinct(F.array("own", F.floor((at - span) / width)))).alias("slice"))
    window = Window.partitionBy("user_id", "slice").orderBy("at").rangeBetween(0, span - 1)
    starts = seen.withColumn("held", F.sum("n").over(window)).where("slice = own")
    best = F.max(F.struct("held", (-at).alias("start")))
    return starts.groupBy("user_id").agg(F.sum("n").alias("deliveries"), best.alias("best")).select(
        "user_id", "deliveries", F.col("best.held").alias("peak"),
        F.timestamp_micros(-F.col("best.start")).alias("peak_start"))
