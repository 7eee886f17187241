"""Reports kept current while clean trips keep arriving.

Each report is a streaming aggregate in complete mode: running counts and
integer sums per key live in the checkpointed state store, the file source
remembers which files it has read, and every trigger writes the whole (small)
report once into a folder named by its batch id; the newest batch folder is
the current report. A restart neither counts a file twice nor loses one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.operators import reports
from farebox.sources.tables import latest_version, write_once

REPORT_KEY = "batch"


def current_report(spark: SparkSession, report_dir: str) -> DataFrame | None:
    """The newest complete report written by a live-report stream, or None."""
    path = latest_version(spark, report_dir, key=REPORT_KEY)
    return spark.read.parquet(path) if path else None


def silver_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                  files_per_batch: int = 1) -> DataFrame:
    """Silver rows from files as they arrive."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _start(aggregate: DataFrame, report_dir: str, checkpoint: str, available_now: bool,
           name: str) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{report_dir}/{REPORT_KEY}={batch_id:012d}")

    writer = (aggregate.writeStream.outputMode("complete").foreachBatch(publish)
              .queryName(name).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def start_live_hourly_duration(spark: SparkSession, source_dir: str, schema: T.StructType,
                               report_dir: str, checkpoint: str, files_per_batch: int = 1,
                               available_now: bool = True) -> StreamingQuery:
    """The hourly duration report over every silver row seen so far."""
    stream = silver_stream(spark, source_dir, schema, files_per_batch)
    aggregate = reports.hourly_duration_report(stream, ordered=False)
    return _start(aggregate, report_dir, checkpoint, available_now, "live-hourly-duration")


def start_live_payment_report(spark: SparkSession, source_dir: str, schema: T.StructType,
                              report_dir: str, checkpoint: str, files_per_batch: int = 1,
                              available_now: bool = True) -> StreamingQuery:
    """The payment-type report over every silver row seen so far."""
    stream = silver_stream(spark, source_dir, schema, files_per_batch)
    aggregate = reports.payment_report(stream, ordered=False)
    return _start(aggregate, report_dir, checkpoint, available_now, "live-payment-report")
