"""Row filters that clean raw trips: validity rules, completeness and fences."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import DROPOFF, LABEL, PICKUP


@dataclass(frozen=True)
class TripRules:
    """Validity rules of the daily cleaning job.

    Bounds are exclusive except ``min_passengers``. A null tested value fails a
    rule; NaN compares above every number, as Spark orders it.
    """

    duration: tuple[float, float] = (1.0, 120.0)
    distance: tuple[float, float] = (0.1, 100.0)
    min_passengers: int = 1
    min_fare: float = 0.0
    total: tuple[float, float] = (0.0, 500.0)

    def predicates(self) -> dict[str, Column]:
        """Rule name to predicate; null where a tested value is null."""
        d, dist, tot = F.col(LABEL), F.col("trip_distance"), F.col("total_amount")
        return {
            "duration": (d > self.duration[0]) & (d < self.duration[1]),
            "distance": (dist > self.distance[0]) & (dist < self.distance[1]),
            "passengers": F.col("passenger_count") >= self.min_passengers,
            "fare": F.col("fare_amount") > self.min_fare,
            "total": (tot > self.total[0]) & (tot < self.total[1]),
        }


DAILY_RULES = TripRules()


def _all(predicates: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, predicates)


def valid_trips(df: DataFrame, rules: TripRules = DAILY_RULES) -> DataFrame:
    """Rows passing every rule; ``trip_duration`` must already be present.

    The rules on stored columns are plain comparisons, so Parquet scans receive
    them as pushed filters.
    """
    return df.where(_all(list(rules.predicates().values())))


def lenient_trips(df: DataFrame, max_distance: float = 200.0) -> DataFrame:
    """The documented lenient rules: 0 < distance <= 200, duration > 0, passengers > 0."""
    dist = F.col("trip_distance")
    return df.where((dist > 0) & (dist <= max_distance) & (F.col(LABEL) > 0)
                    & (F.col("passenger_count") > 0))


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def has_value(df: DataFrame, column: str) -> Column:
    """True when the column holds a value: not null and, for floating types, not NaN."""
    c = F.col(column)
    return c.isNotNull() & ~F.isnan(c) if _is_float(df.schema[column].dataType) else c.isNotNull()


def is_complete(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when every column holds a value (no null, no NaN); blank text counts as a value."""
    return _all([has_value(df, c) for c in (columns or df.columns)])


def complete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with a value in every column (no null, no NaN); blank text counts as a value."""
    return df.where(is_complete(df, columns))


def labelled_rows(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows whose label is not null."""
    return df.where(F.col(label).isNotNull())


def negative_trips(df: DataFrame) -> DataFrame:
    """Trips whose dropoff comes before pickup, with the columns needed to inspect them."""
    return (df.where(F.col(LABEL) < 0)
            .select(PICKUP, DROPOFF, LABEL, "trip_distance", "passenger_count"))


def fence_predicate(fences: DataFrame, column: str = LABEL) -> Column:
    """``lower_fence <= column <= upper_fence`` with the bounds as literals.

    ``fences`` is a one-row frame; its two bounds are computed by one small
    aggregate job, once, however often the predicate is later evaluated. With
    no bounds (no rows to take quartiles of) the predicate is false.
    """
    lower, upper = fences.select("lower_fence", "upper_fence").first()
    if lower is None or upper is None:
        return F.lit(False)
    c = F.col(column)
    return (c >= F.lit(lower)) & (c <= F.lit(upper))


def within_fences(df: DataFrame, fences: DataFrame, column: str = LABEL) -> DataFrame:
    """Rows inside the fences: a plain filter, no join, the rows never shuffled."""
    return df.where(fence_predicate(fences, column))
