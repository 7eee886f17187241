"""Delivered trip files stored once each, in a store that only grows.

A landing writes the rows of all new files into a ``batch=`` folder and then
names these files and the folder in the ledger, in one small write. Readers see
only folders named there, so a landing that broke off leaves nothing behind and
is done again. A file is known by path, size and time: one that is delivered
again unchanged adds nothing, a changed one takes the place of its old rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from farebox.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, PICKUP
from farebox.sources.tables import data_files, new_version_path, path_exists

LEDGER_SCHEMA = "file string, size long, modified timestamp, batch string"
PICKUP_DATE = "pickup_date"
BATCH = "batch"
FILE = "delivered_file"


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The files that the store at ``root`` holds, with their batch and whether a later delivery ``replaced`` them."""
    path = f"{root}/ledger"
    ledger = (spark.read.schema(LEDGER_SCHEMA).parquet(path) if path_exists(spark, f"{path}/_SUCCESS")
              else spark.createDataFrame([], LEDGER_SCHEMA))
    newest = F.max(BATCH).over(Window.partitionBy("file"))  # batches are named by their time
    return ledger.withColumn("replaced", F.col(BATCH) < newest)


def land_files(spark: SparkSession, delivered: str, root: str, prepare: Callable[[DataFrame], DataFrame],
               order: str, partition_by: str) -> str | None:
    """Store what ``prepare`` makes of the rows of new files under ``delivered``; returns the batch, None if none is new.

    Rows are ranged by ``order``, which puts each ``partition_by`` value into few files and cuts a busy one into several.
    """
    held = read_ledger(spark, root).where("NOT replaced").select("file", "size", "modified")
    new = data_files(spark, delivered).join(held, ["file", "size", "modified"], "left_anti").collect()
    if not new:
        return None
    rows = spark.read.schema(BRONZE_SCHEMA).parquet(*(f.path for f in new)).withColumn(FILE, F.col("_metadata.file_path"))
    folder = new_version_path(f"{root}/trips", key=BATCH)
    batch = folder.rsplit("=", 1)[1]
    prepare(rows).repartitionByRange(order).write.partitionBy(partition_by).parquet(folder)
    spark.createDataFrame([(f.file, f.size, f.modified, batch) for f in new], LEDGER_SCHEMA).coalesce(
        1).write.mode("append").parquet(f"{root}/ledger")
    return batch


def read_landed(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The stored rows of all delivered files, with their ``delivered_file`` and ``batch``."""
    ledger = read_ledger(spark, root)
    batches = sorted(r.batch for r in ledger.where("NOT replaced").select(BATCH).distinct().collect())
    schema = StructType([*schema.fields, StructField(FILE, StringType()), StructField(BATCH, StringType())])
    if not batches:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{root}/trips").parquet(
        *(f"{root}/trips/{BATCH}={b}" for b in batches))
    old = ledger.where("replaced").select(F.col("file").alias(FILE), BATCH)
    return rows if old.isEmpty() else rows.join(old, [FILE, BATCH], "left_anti").select(*schema.names)


def land_trip_files(spark: SparkSession, delivered: str, root: str) -> int:
    """Land the raw trip files under ``delivered`` that ``root`` does not hold yet; returns the rows added.

    Every row is kept as it is, arranged by pickup date.
    """
    batch = land_files(spark, delivered, root, lambda rows: rows.withColumn(PICKUP_DATE, F.to_date(PICKUP)),
                       PICKUP, PICKUP_DATE)
    if batch is None:
        return 0
    stored = spark.read.parquet(f"{root}/trips/{BATCH}={batch}").count()
    files = {r.file for r in read_ledger(spark, root).where(F.col(BATCH) == batch).select("file").collect()}
    paths = [f.path for f in data_files(spark, delivered).collect() if f.file in files]
    expected = spark.read.schema(BRONZE_SCHEMA).parquet(*paths).count()
    if stored != expected:
        raise RuntimeError(f"batch {batch} holds {stored} rows, the delivered files {expected}")
    return stored


def read_landed_trips(spark: SparkSession, root: str) -> DataFrame:
    """All landed trips with their 20 columns and ``pickup_date``; a filter on it reads those days alone."""
    schema = StructType([*BRONZE_SCHEMA.fields, StructField(PICKUP_DATE, DateType())])
    return read_landed(spark, root, schema).select(*BRONZE_COLUMNS, PICKUP_DATE)
