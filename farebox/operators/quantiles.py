"""Quartiles and interquartile fences, exact or approximate.

Exact quartiles come from a value histogram: each partition pre-aggregates its
rows by value, only distinct values cross the shuffle, and the running count
over the sorted histogram finds the ranks. The histogram is as large as the
number of distinct values, which for trip durations inside the validity rules
is at most 11,899 (hundredths of a minute between 1 and 120), whatever the row
count. (Spark's ``percentile_disc`` keeps a similar value map, but merges the
map of every input partition in a single final task; here the merging is
spread over all shuffle partitions and only the small histogram is ranked.)
Approximate quartiles use Spark's mergeable quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.schemas import LABEL


def exact_quartiles(df: DataFrame, column: str = LABEL) -> DataFrame:
    """One row: ``n`` non-null values, ``q1`` and ``q3`` the ceil(n/4)-th and ceil(3n/4)-th smallest."""
    return histogram_quartiles(value_histogram(df, column))


def value_histogram(df: DataFrame, column: str = LABEL) -> DataFrame:
    """Each non-null value ``v`` with its number of rows ``c``. Histograms of parts add up to that of the whole."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("v"))
            .agg(F.count(F.lit(1)).alias("c")))


def histogram_quartiles(hist: DataFrame) -> DataFrame:
    """The exact quartiles, as ``exact_quartiles`` gives them, of a histogram with one row per value."""
    ordered = Window.orderBy("v")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = hist.select("v", F.sum("c").over(running).alias("cum"),
                         F.sum("c").over(whole).alias("n"))
    return ranked.agg(
        F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("n"),
        F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * 0.25), F.col("v"))).alias("q1"),
        F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * 0.75), F.col("v"))).alias("q3"),
    )


def approx_quartiles(df: DataFrame, column: str = LABEL,
                     relative_error: float = 0.01) -> DataFrame:
    """One row: exact ``n`` and sketch quartiles whose rank error is at most relative_error * n."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    q = F.percentile_approx(column, [0.25, 0.75], accuracy)
    return (df.agg(F.count(column).alias("n"), q.alias("q"))
            .select("n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")))


def fences_from_quartiles(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """Adds ``iqr``, ``lower_fence = q1 - k*iqr`` and ``upper_fence = q3 + k*iqr``."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(
        "n", "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"),
    )


def duration_fences(df: DataFrame, column: str = LABEL, exact: bool = True,
                    relative_error: float = 0.01, k: float = 1.5) -> DataFrame:
    """Quartiles of ``column`` and the outlier fences cleaning applies."""
    quartiles = exact_quartiles(df, column) if exact else approx_quartiles(df, column, relative_error)
    return fences_from_quartiles(quartiles, k)
