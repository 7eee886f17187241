"""Bronze to silver: duration, validity rules, outlier fences and calendar features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.functions.trip import with_calendar_features, with_trip_duration
from farebox.operators.cleaning import (
    DAILY_RULES, TripRules, complete_rows, valid_trips, within_fences)
from farebox.operators.quantiles import duration_fences
from farebox.schemas import BRONZE_COLUMNS, DROPOFF, FEATURE_COLUMNS, PICKUP, SILVER_COLUMNS
from farebox.sources.tables import latest_version, write_table_version


def silver_trips(bronze: DataFrame, rules: TripRules = DAILY_RULES, exact: bool = True,
                 relative_error: float = 0.01, k: float = 1.5) -> DataFrame:
    """Clean raw trips into silver rows (28 columns, copies kept).

    Duration is added, the rules keep valid rows, interquartile fences computed
    once over those rows drop duration outliers, then calendar features are
    added. ``exact=False`` uses the sketch quartiles of the daily job.
    """
    timed = valid_trips(with_trip_duration(bronze.select(*BRONZE_COLUMNS)), rules)
    fences = duration_fences(timed, exact=exact, relative_error=relative_error, k=k)
    return with_calendar_features(within_fences(timed, fences)).select(*SILVER_COLUMNS)


def complete_silver_trips(bronze: DataFrame, rules: TripRules = DAILY_RULES,
                          exact: bool = False, relative_error: float = 0.01,
                          k: float = 1.5) -> DataFrame:
    """Exploration variant: drop incomplete rows first, then clean, without the timestamps.

    Fences are computed on the survivors of this variant, so they can differ
    from those of :func:`silver_trips`.
    """
    complete = complete_rows(bronze.select(*BRONZE_COLUMNS))
    silver = silver_trips(complete, rules, exact=exact, relative_error=relative_error, k=k)
    kept = [c for c in BRONZE_COLUMNS if c not in (PICKUP, DROPOFF)] + FEATURE_COLUMNS
    return silver.select(*kept)


def verify_table(spark: SparkSession, path: str, expected_rows: int) -> DataFrame:
    """Read a written table back, failing unless its row count is the one written."""
    table = spark.read.parquet(path)
    found = table.count()
    if found != expected_rows:
        raise RuntimeError(f"table at {path} holds {found} rows, {expected_rows} were written")
    return table


def replace_table(spark: SparkSession, df: DataFrame, root: str,
                  partitions: int | None = None) -> DataFrame:
    """Replace the table at ``root`` with ``df`` (as a new version) and return it as read
    back, verified by the row count observed during the write."""
    path, written = write_table_version(df, root, partitions=partitions)
    return verify_table(spark, path, written)


def read_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The current (newest) version of the table at ``root``, or None."""
    path = latest_version(spark, root)
    return spark.read.parquet(path) if path else None
