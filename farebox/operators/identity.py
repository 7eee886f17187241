"""A lasting id for every row of a table without a key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.schemas import BRONZE_COLUMNS
from farebox.session import reliable_checkpoint

TRIP_ID = "trip_id"
COPY = "copy"
WAYS = 256
MOST_REPEATED = 500_000


def _fingerprint(columns: list[str], seed: int) -> Column:
    """64 bits of the values of ``columns``; NaN equals NaN and 0 equals -0."""
    # A null leaves the hash as it was, so which columns are null is hashed as well.
    nulls = reduce(lambda a, b: a + b, (F.when(F.col(c).isNull(), 1 << k).otherwise(0).cast("long")
                                        for k, c in enumerate(columns)))
    return F.xxhash64(F.lit(seed), nulls, *columns)


def _name() -> Column:
    return F.format_string("%016x%016x-%d", "_high", "_low", COPY)


def with_trip_ids(df: DataFrame, columns: list[str] = BRONZE_COLUMNS) -> DataFrame:
    """Adds ``copy``, which numbers rows with equal ``columns`` from 1, and ``trip_id``, made of both.

    Ids depend on the values alone, not on files, order or partitions: 128 bits
    of hash and the copy number. Further columns must follow from ``columns``.
    A group of equal rows may be of any size: its rows are numbered in up to
    ``WAYS`` parts at a time, each starting where the parts before it end.
    """
    parts = ["_high", "_low", "_way"]
    keyed = df.withColumns({"_high": _fingerprint(columns, 0), "_low": _fingerprint(columns, 1),
                            "_way": F.pmod(F.spark_partition_id(), F.lit(WAYS))})
    numbered = keyed.withColumn("_within", F.row_number().over(Window.partitionBy(*parts).orderBy("_way")))
    earlier = Window.partitionBy("_high", "_low").orderBy("_way").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy(*parts).agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_before", F.sum("_rows").over(earlier)).where("_before IS NOT NULL").drop("_rows"))
    copy = F.col("_within") + F.coalesce("_before", F.lit(0))
    return (numbered.join(starts, parts, "left").withColumn(COPY, copy.cast("long")).withColumn(TRIP_ID, _name())
            .select(*df.columns, COPY, TRIP_ID))


def with_trip_ids_in_place(df: DataFrame, columns: list[str] = BRONZE_COLUMNS, most: int = MOST_REPEATED) -> DataFrame:
    """The ids of ``with_trip_ids``, without moving the rows that have no twin.

    A first pass stores the hashes that occur more than once; only rows with one
    of them are brought together and numbered. If there are more than ``most``
    such hashes, too many to send to every task, all rows are. ``df`` is read
    three times, so it should be a stored table.
    """
    hashed = df.withColumn("_high", _fingerprint(columns, 0))
    repeated = reliable_checkpoint(
        hashed.groupBy("_high").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_high"))
    if repeated.count() > most:
        return with_trip_ids(df, columns)
    single = (hashed.join(F.broadcast(repeated), "_high", "left_anti")
              .withColumns({"_low": _fingerprint(columns, 1), COPY: F.lit(1).cast("long")}).withColumn(TRIP_ID, _name()))
    twins = hashed.join(F.broadcast(repeated), "_high", "left_semi").select(*df.columns)
    return single.select(*df.columns, COPY, TRIP_ID).unionByName(with_trip_ids(twins, columns))
