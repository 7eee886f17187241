"""Profiling aggregates: summaries, null and blank counts, value frequencies,
rule violations, retention, correlations and grouped means.

Every profile is one aggregation pass over the input (several statistics per
column are computed together) and returns a long, typed frame. Nothing is
collected to the driver; frequency and grouped-mean profiles of several
columns share one scan through grouping sets, pre-aggregated in each
partition before the shuffle, so a dominant value costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.aggregates import sample_stddev
from farebox.operators.comoments import pairwise_correlations
from farebox.schemas import LABEL

def _long(df: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn one wide row into rows: ``entries`` are same-shaped structs."""
    return df.select(F.inline(F.array(*entries)))


def column_summary(df: DataFrame, columns: list[str], accuracy: int = 1000) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max of each column, one row per column.

    ``count`` counts non-null values (NaN included); NaN sorts above every
    number and makes mean and stddev NaN. Quartiles come from Spark's quantile
    sketch with rank error at most ``1/accuracy`` of the count; the sketch cannot
    order NaN, so it sees infinity and the NaN count tells which ranks are NaN. Integer columns
    are taken as double.
    """
    aggs = []
    for i, name in enumerate(columns):
        x = F.col(name).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), sample_stddev(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
            F.percentile_approx(F.when(F.isnan(x), float("inf")).otherwise(x), [0.25, 0.5, 0.75],
                                accuracy).alias(f"q{i}"),
            F.count_if(F.isnan(x)).alias(f"nan{i}"),
        ]
    wide = df.agg(*aggs)

    def quartile(i: int, k: int) -> Column:
        numbers = F.col(f"n{i}") - F.col(f"nan{i}")
        return F.when(F.ceil(F.col(f"n{i}") * (k / 4)) > numbers, float("nan")).otherwise(F.col(f"q{i}")[k - 1])

    entries = [
        F.struct(F.lit(name).alias("column"), F.col(f"n{i}").alias("count"),
                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                 F.col(f"lo{i}").alias("min"), quartile(i, 1).alias("p25"),
                 quartile(i, 2).alias("p50"), quartile(i, 3).alias("p75"),
                 F.col(f"hi{i}").alias("max"))
        for i, name in enumerate(columns)
    ]
    return _long(wide, entries)


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Nulls per column in one pass: ``column``, ``null_count``. NaN and blank text are values."""
    columns = columns or df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    return _long(wide, [F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("null_count"))
                        for i, c in enumerate(columns)])


def blank_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows where a text column is null, and where it is exactly '' (no trimming)."""
    c = F.col(column)
    return df.agg(F.count_if(c.isNull()).alias("null_count"),
                  F.count_if(c == "").alias("empty_string_count"))


def _one_column_sets(df: DataFrame, columns: list[str], aggs: list[Column],
                     value_type: str) -> DataFrame:
    """Group by each column separately in one pass; adds ``column``, ``value`` and ``position``."""
    grouped = df.groupingSets([[c] for c in columns], *columns).agg(
        *aggs, *[F.grouping(c).alias(f"_g{i}") for i, c in enumerate(columns)])
    name = F.lit(None).cast("string")
    value = F.lit(None).cast(value_type)
    position = F.lit(None).cast("int")
    for i, c in reversed(list(enumerate(columns))):
        here = F.col(f"_g{i}") == 0
        name = F.when(here, F.lit(c)).otherwise(name)
        value = F.when(here, F.col(c).cast(value_type)).otherwise(value)
        position = F.when(here, F.lit(i)).otherwise(position)
    return grouped.select(name.alias("column"), value.alias("value"), position.alias("position"),
                          *[a for a in grouped.columns if a not in columns and not a.startswith("_g")])


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency of every value of each column (null included), larger counts first.

    Values are rendered as text: integers in decimal, strings as they are.
    """
    counted = _one_column_sets(df, columns, [F.count(F.lit(1)).alias("count")], "string")
    return (counted.orderBy("position", F.desc("count"), F.asc_nulls_first("value"))
            .select("column", "value", "count"))


def mean_by_group(df: DataFrame, dims: list[str], label: str = LABEL,
                  value_type: str = "string") -> DataFrame:
    """Unrounded mean label and row count per value of each dimension, separately.

    Rows with a null value are left out of that dimension's groups.
    """
    means = _one_column_sets(df, dims, [F.avg(label).alias("mean_duration"),
                                        F.count(F.lit(1)).alias("trips")], value_type)
    return (means.where(F.col("value").isNotNull())
            .orderBy("position", "value")
            .select(F.col("column").alias("feature"), "value", "mean_duration", "trips"))


def duration_audit(timed: DataFrame, label: str = LABEL) -> DataFrame:
    """Counts of durations <= 0, = 0 and < 0; a null duration counts in none."""
    d = F.col(label)
    return timed.agg(F.count_if(d <= 0).alias("non_positive"),
                     F.count_if(d == 0).alias("zero"),
                     F.count_if(d < 0).alias("negative"))


def rule_violations(timed: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """Rows failing each rule (a null tested value fails) and their share of all rows."""
    names = list(predicates)
    wide = timed.agg(F.count(F.lit(1)).alias("total"),
                     *[F.count_if(~F.coalesce(p, F.lit(False))).alias(f"f{i}")
                       for i, p in enumerate(predicates.values())])
    rows = _long(wide, [F.struct(F.lit(n).alias("rule"), F.col(f"f{i}").alias("failed"),
                                 F.col("total").alias("total")) for i, n in enumerate(names)])
    return rows.select("rule", "failed", F.try_divide(F.col("failed"), F.col("total")).alias("share"))


def retention_report(raw: DataFrame, stages: list[tuple[str, Column]]) -> DataFrame:
    """Rows kept and dropped by each cumulative cleaning stage, always against all raw rows.

    ``stages`` pairs a stage name with the predicate a row must meet to survive
    up to and including that stage. One pass counts every stage.
    """
    wide = raw.agg(F.count(F.lit(1)).alias("before"),
                   *[F.count_if(F.coalesce(p, F.lit(False))).alias(f"a{i}")
                     for i, (_, p) in enumerate(stages)])
    rows = _long(wide, [F.struct(F.lit(n).alias("stage"), F.col("before").alias("rows_before"),
                                 F.col(f"a{i}").alias("rows_after"))
                        for i, (n, _) in enumerate(stages)])
    kept = F.try_divide(F.col("rows_after") * 100.0, F.col("rows_before"))
    return rows.select("stage", "rows_before", "rows_after",
                       (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped"),
                       kept.alias("pct_kept"), (F.lit(100.0) - kept).alias("pct_dropped"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns, pairwise-complete, in one pass.

    r(x, x) is 1 when x varies; r is null when fewer than two complete rows
    remain or a side is constant. See :mod:`farebox.operators.comoments`.
    """
    return pairwise_correlations(df, columns)


def target_correlations(matrix: DataFrame, target: str = LABEL) -> DataFrame:
    """Correlations of every other column with ``target``, ranked by signed value, nulls last.

    The matrix holds one row per column pair, so this ranking window sees as
    many rows as there are columns.
    """
    ranked = Window.orderBy(F.desc_nulls_last("r"), F.asc("x"))
    return (matrix.where((F.col("y") == target) & (F.col("x") != target))
            .select(F.col("x").alias("feature"), F.col("r").alias("correlation"),
                    F.row_number().over(ranked).alias("rank")))
