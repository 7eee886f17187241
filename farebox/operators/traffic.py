"""How fast traffic moved around a trip's pickup zone just before it began."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.trip import epoch_micros
from farebox.schemas import DROPOFF, LABEL, PICKUP

ZONE = "PULocationID"
SUMS = ["rides", "minutes", "miles"]


def with_recent_pace(trips: DataFrame, minutes: int = 60) -> DataFrame:
    """Adds ``recent_trips`` and ``recent_pace`` (minutes per mile) to every trip.

    They cover the trips from the same pickup zone that ended within ``minutes``
    before this one began; one that ends at that very moment is too late. No
    such trips, or no zone: 0 and null.

    Time is cut into slices as long as the span looked back on. A span then
    covers the end of one slice and the start of the next, so running sums
    within slices, one forward and one backward, give it without comparing
    trips with each other. A slice of a zone holds one row per moment at which
    a trip ended or began, so a busy zone makes no long group.
    """
    span = minutes * 60_000_000
    keyed = trips.withColumn("_began", epoch_micros(PICKUP))
    placed = keyed.where(F.col(ZONE).isNotNull())
    ended = placed.groupBy(ZONE, epoch_micros(DROPOFF).alias("at")).agg(
        F.count(F.lit(1)).alias("rides"), F.sum(LABEL).alias("minutes"), F.sum("trip_distance").alias("miles"))
    began = placed.select(ZONE, "_began").distinct()
    edges = began.select(ZONE, "_began", F.explode(F.array(F.lit(0), F.lit(span))).alias("back")).withColumn(
        "at", F.col("_began") - F.col("back"))
    moments = ended.unionByName(edges, allowMissingColumns=True).withColumns({
        "slice": F.floor(F.col("at") / span),
        # At the same moment, an edge comes before the trips that end there.
        "place": F.col("at") * 2 + F.col("rides").isNotNull().cast("long")})
    slices = Window.partitionBy(ZONE, "slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before, after = slices.orderBy("place"), slices.orderBy(F.desc("place"))
    halves = moments.select(ZONE, "_began", *[
        F.when(F.col("back") == 0, F.sum(c).over(before)).otherwise(F.sum(c).over(after)).alias(c) for c in SUMS])
    recent = halves.where(F.col("_began").isNotNull()).groupBy(ZONE, "_began").agg(*[F.sum(c).alias(c) for c in SUMS])
    return keyed.join(recent, [ZONE, "_began"], "left").select(
        *trips.columns, F.coalesce("rides", F.lit(0)).alias("recent_trips"),
        F.try_divide("minutes", "miles").alias("recent_pace"))
