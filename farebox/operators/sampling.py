"""Random samples and the random training/test split, drawn by row id.

Each row's draw is a hash of its id, so the same rows are chosen however the
table is cut into files and partitions, and rows that come later change nothing
for those already there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.identity import COPY, TRIP_ID, with_trip_ids
from farebox.session import reliable_checkpoint

DRAWS = 1 << 30


def is_drawn(fraction: float, seed: int = 42, key: str = TRIP_ID) -> Column:
    """True for each ``key`` with probability ``fraction``, independently."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(DRAWS)) < int(fraction * DRAWS)


def _with_ids(df: DataFrame) -> DataFrame:
    return df if TRIP_ID in df.columns else with_trip_ids(df, df.columns)


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli, no replacement).

    Rows without a ``trip_id`` are told apart by all their columns, here and in the splits below.
    """
    return _with_ids(df).where(is_drawn(fraction, seed)).select(*df.columns)


def assign_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 42,
                 column: str = "split") -> DataFrame:
    """Label each row 'train' with probability ``train_fraction``, else 'test'; copies draw separately."""
    label = F.when(is_drawn(train_fraction, seed), "train").otherwise("test")
    return _with_ids(df).withColumn(column, label).select(*df.columns, column)


def split_report(split: DataFrame, column: str = "split") -> DataFrame:
    """Rows and percent of the total in each split."""
    counts = split.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    # At most two rows reach this window, one per split.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(F.col(column).alias("split"), "rows",
                         (F.col("rows") * 100.0 / total).alias("pct")).orderBy(F.desc("split"))


def stored_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Rows with their 'train'/'test' label, as ``training_split`` draws it, stored where they are.

    For fits that do not depend on the order of rows; it saves moving them all once more.
    """
    return reliable_checkpoint(assign_split(_with_ids(df), train_fraction, seed).drop(TRIP_ID, COPY))


def training_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 42,
                   partitions: int | None = None) -> DataFrame:
    """Rows with their 'train'/'test' label, spread and written once for model fitting.

    Model fitting makes many passes over its rows, one task per partition per
    pass. Rows are dealt to ``partitions`` (default: the session's shuffle
    partitions, which are set for the size of the data, and at least one per
    core) by id and sorted by it, so that a model's own row sampling also sees
    the same rows in the same places on every run. They are stored in the
    shared checkpoint folder: every pass reads them there.
    """
    spark = df.sparkSession
    target = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    split = assign_split(_with_ids(df), train_fraction, seed)
    return reliable_checkpoint(split.repartition(target, TRIP_ID).sortWithinPartitions(TRIP_ID).drop(TRIP_ID, COPY))
