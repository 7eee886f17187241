"""The silver table kept current file by file.

Every delivered file is cleaned once: its rule-passing trips are stored with
their features, arranged by whole minutes of duration, and its durations are
counted. The counts of all files add up to those of the whole table, so the
exact fences follow from them without reading any trip again. The fences are
not applied to stored rows but when the table is read, where they choose
folders: a delivery that moves them lets earlier trips in or out without
rewriting, or even reading, a single one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from farebox.functions.trip import with_calendar_features, with_trip_duration
from farebox.operators.cleaning import DAILY_RULES, valid_trips
from farebox.operators.quantiles import fences_from_quartiles, histogram_quartiles, value_histogram
from farebox.schemas import BRONZE_SCHEMA, LABEL, SILVER_COLUMNS
from farebox.sources.landing import BATCH, FILE, land_files, read_landed, read_ledger
from farebox.sources.tables import is_committed, latest_version, new_version_path, write_once

MINUTES = "whole_minutes"
FENCES_SCHEMA = "n long, q1 double, q3 double, iqr double, lower_fence double, upper_fence double"


def _clean(rows: DataFrame) -> DataFrame:
    timed = valid_trips(with_trip_duration(rows), DAILY_RULES)
    return with_calendar_features(timed).select(*SILVER_COLUMNS, FILE, F.floor(LABEL).cast("int").alias(MINUTES))


def _stored_schema(spark: SparkSession) -> StructType:
    silver = with_calendar_features(with_trip_duration(spark.createDataFrame([], BRONZE_SCHEMA))).select(*SILVER_COLUMNS)
    return StructType([*silver.schema.fields, StructField(MINUTES, IntegerType())])


def _durations(spark: SparkSession, root: str) -> DataFrame:
    """How many stored trips have each duration, from the counts stored for each batch and file."""
    ledger = read_ledger(spark, root)
    batches = [r.batch for r in ledger.select(BATCH).distinct().collect()]
    for batch in batches:
        target = f"{root}/durations/{BATCH}={batch}"
        if not is_committed(spark, target):  # the new batch, and any whose landing broke off after it was stored
            rows = spark.read.schema(f"{LABEL} double, {FILE} string").parquet(f"{root}/trips/{BATCH}={batch}")
            write_once(rows.groupBy(FILE, F.col(LABEL).alias("v")).agg(F.count(F.lit(1)).alias("c")).coalesce(1), target)
    if not batches:
        return value_histogram(spark.createDataFrame([], f"{LABEL} double"))
    counts = spark.read.schema(f"{FILE} string, v double, c long, {BATCH} string").parquet(f"{root}/durations")
    current = ledger.where("NOT replaced").select(F.col("file").alias(FILE), BATCH)
    return counts.join(current, [FILE, BATCH], "left_semi").groupBy("v").agg(F.sum("c").alias("c"))


def update_silver(spark: SparkSession, delivered: str, root: str) -> DataFrame:
    """Take the new trip files under ``delivered`` into the silver table at ``root`` and return it, checked by count.

    The table equals exact silver over all rows delivered so far, whatever the
    number, size and order of deliveries. Equal rows are copies and all count.
    """
    land_files(spark, delivered, root, _clean, LABEL, MINUTES)
    durations = _durations(spark, root)
    fences = fences_from_quartiles(histogram_quartiles(durations))
    fences.coalesce(1).write.parquet(new_version_path(f"{root}/fences"))
    silver = read_silver(spark, root)
    lower, upper = _fences(spark, root)
    expected = 0 if lower is None else durations.where(F.col("v").between(lower, upper)).agg(
        F.coalesce(F.sum("c"), F.lit(0))).first()[0]
    found = silver.count()
    if found != expected:
        raise RuntimeError(f"silver at {root} holds {found} rows, its files counted {expected}")
    return silver


def _fences(spark: SparkSession, root: str) -> tuple[float | None, float | None]:
    return spark.read.schema(FENCES_SCHEMA).parquet(latest_version(spark, f"{root}/fences")).select(
        "lower_fence", "upper_fence").first()


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """The silver table as the last delivery left it; trips outside the fences are not read, except in the
    minutes that the fences cut."""
    lower, upper = _fences(spark, root)
    rows = read_landed(spark, root, _stored_schema(spark))
    if lower is None:
        return rows.where("false").select(*SILVER_COLUMNS)
    within = F.col(LABEL).between(lower, upper) & F.col(MINUTES).between(int(lower // 1), int(upper // 1))
    return rows.where(within).select(*SILVER_COLUMNS)
