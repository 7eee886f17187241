"""Scoring requests and the prediction log as tables."""

from __future__ import annotations

from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import PREDICTION_LOG_SCHEMA, REQUEST_SCHEMA
from farebox.sources.tables import path_exists

PART, PLACE = "_part", "_place"


def read_requests(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Raw request deliveries, read with the declared schema (Parquet or JSON lines)."""
    return spark.read.schema(REQUEST_SCHEMA).format(file_format).load(path)


def read_prediction_log(spark: SparkSession, *paths: str) -> DataFrame:
    """The prediction log, possibly spread over several folders (columns by name)."""
    frames = []
    for path in paths:
        if not path_exists(spark, path):
            continue
        try:
            frames.append(spark.read.parquet(path))
        except AnalysisException as err:  # a log folder without data files yet
            if "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
    if not frames:
        return spark.createDataFrame([], PREDICTION_LOG_SCHEMA)
    log = frames[0]
    for more in frames[1:]:
        log = log.unionByName(more, allowMissingColumns=True)
    return log


def log_rows(predictions: DataFrame, largest_id: int) -> DataFrame:
    """Predictions in the log's column order, numbered from ``largest_id + 1`` without gaps, then
    ``request_id``. ``predictions`` must read stored rows, so that both passes see the same partitions."""
    return numbered(placed(predictions), largest_id + 1)


def placed(predictions: DataFrame) -> DataFrame:
    """Adds each row's partition and its place there."""
    return predictions.withColumns({
        PART: F.spark_partition_id(), PLACE: F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})


def numbered(rows: DataFrame, first_id: int) -> DataFrame:
    """``placed`` rows in the log's column order, with ids from ``first_id`` on, then ``request_id``.

    Only the number of places in each partition passes through the driver.
    """
    sizes = sorted(rows.groupBy(PART).agg(F.max(PLACE) + 1).collect())
    starts = accumulate((size for _, size in sizes), initial=first_id)
    starts = rows.sparkSession.createDataFrame(
        [(part, start) for (part, _), start in zip(sizes, starts)], f"{PART} int, _start long")
    return (rows.join(F.broadcast(starts), PART).withColumn("id", F.col("_start") + F.col(PLACE))
            .select(*PREDICTION_LOG_SCHEMA.names, "request_id"))
