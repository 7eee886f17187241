"""Column expressions for trip records: duration, calendar parts and day parts.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.schemas import DROPOFF, LABEL, PICKUP

_EPOCH = "1970-01-01 00:00:00"


def whole_epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock time, fraction dropped (floor).

    The time is taken as written (no time-zone shift), so a zone change in the
    night never shortens or lengthens a trip. ``unix_timestamp`` truncates
    toward zero, so times before 1970 with a fraction step one second down:
    23:59:59.5 on 1969-12-31 is second -1.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    second = F.extract(F.lit("SECOND"), t)
    before_epoch = t < F.lit(_EPOCH).cast("timestamp_ntz")
    has_fraction = second != F.floor(second)
    return F.unix_timestamp(t) - F.when(before_epoch & has_fraction, 1).otherwise(0)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock time, taken as written."""
    second = F.extract(F.lit("SECOND"), F.col(ts) if isinstance(ts, str) else ts)
    return whole_epoch_seconds(ts).cast("long") * 1_000_000 + ((second - F.floor(second)) * 1_000_000).cast("long")


def trip_duration(pickup: Column | str = PICKUP, dropoff: Column | str = DROPOFF) -> Column:
    """Minutes between pickup and dropoff, from whole seconds, rounded to 2 places.

    00:00:00.9 to 00:01:01.1 is 61 whole seconds, so 1.02 minutes.
    """
    seconds = whole_epoch_seconds(dropoff) - whole_epoch_seconds(pickup)
    return F.round(seconds.cast("long") / F.lit(60), 2)


def time_of_day(hour: Column | str) -> Column:
    """'Morning' 6-11, 'Afternoon' 12-16, 'Evening' 17-20, otherwise (null too) 'Night'."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return (F.when(h.between(6, 11), "Morning")
            .when(h.between(12, 16), "Afternoon")
            .when(h.between(17, 20), "Evening")
            .otherwise("Night"))


def is_weekend(day_of_week: Column | str) -> Column:
    """1 on Sunday (1) and Saturday (7), else 0; null gives 0."""
    d = F.col(day_of_week) if isinstance(day_of_week, str) else day_of_week
    return F.when(d.isin(1, 7), 1).otherwise(0)


def is_rush_hour(hour: Column | str) -> Column:
    """1 for hours 7-9 and 17-19 inclusive (weekends too), else 0; null gives 0."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.when(h.between(7, 9) | h.between(17, 19), 1).otherwise(0)


def with_trip_duration(df: DataFrame) -> DataFrame:
    """Adds ``trip_duration`` (minutes) from the pickup and dropoff times."""
    return df.withColumn(LABEL, trip_duration())


def with_calendar_features(df: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Adds hour, weekday (1 = Sunday), day, month, day part, weekend and rush-hour flags.

    Parts come from the wall-clock pickup time as written, without zone conversion.
    """
    t = F.col(ts)
    df = df.withColumns({
        "pickup_hour": F.hour(t),
        "pickup_day_of_week": F.dayofweek(t),
        "pickup_day": F.dayofmonth(t),
        "pickup_month": F.month(t),
    })
    return df.withColumns({
        "time_of_day": time_of_day("pickup_hour"),
        "is_weekend": is_weekend("pickup_day_of_week"),
        "is_rush_hour": is_rush_hour("pickup_hour"),
    })
