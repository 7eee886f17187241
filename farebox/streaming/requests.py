"""Always-on request handling with Structured Streaming.

Request files are read as they arrive, in any number per batch. Which request
ids arrived before is keyed state of the query itself: Spark keeps it in the
state store, saves it with the checkpoint and lets an id expire ``retry_window``
after it came. A batch therefore costs the same however long the query has run,
and reads nothing that earlier batches wrote. The time that counts is the time
of arrival, so no request is too late, however files are split into batches.
Each micro-batch is written once to a folder named by its batch id: a batch
replayed after a failure finds its output committed and adds nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.ml.models import score
from farebox.operators import requests as rq
from farebox.schemas import REQUEST_SCHEMA
from farebox.sources.requests import log_rows, read_prediction_log
from farebox.sources.tables import is_committed, write_once

RETRY_WINDOW = "1 day"


def delivery_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1,
                    file_format: str = "parquet", retry_window: str = RETRY_WINDOW) -> DataFrame:
    """Parsed deliveries from arriving files (Parquet or JSON lines), with ``is_new`` false, and one
    row with ``is_new`` true for each request id that did not arrive within ``retry_window`` before."""
    raw = (spark.readStream.schema(REQUEST_SCHEMA).format(file_format)
           .option("maxFilesPerTrigger", files_per_batch).load(source_dir))
    new = (raw.select("request_id", F.current_timestamp().alias("arrived"))
           .withWatermark("arrived", retry_window).dropDuplicatesWithinWatermark(["request_id"]))
    return rq.parse_requests(raw).withColumn("is_new", F.lit(False)).unionByName(
        new.select("request_id", F.lit(True).alias("is_new")), allowMissingColumns=True)


def _new_requests(batch: DataFrame) -> DataFrame:
    """The requests of a batch that came for the first time, validated, one row per id."""
    first = rq.first_deliveries(batch, F.bool_or("is_new").alias("came_first"))
    return rq.judge_requests(first.where("came_first"))


def _write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    write_once(df, f"{target}/batch={batch_id}")


def start_request_validation(spark: SparkSession, source_dir: str, quarantine_dir: str,
                             checkpoint: str, files_per_batch: int = 1,
                             available_now: bool = True, retry_window: str = RETRY_WINDOW,
                             file_format: str = "parquet") -> StreamingQuery:
    """Quarantine invalid requests as they arrive, each rejected request once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(rq.rejected(_new_requests(batch)), quarantine_dir, batch_id)

    stream = delivery_stream(spark, source_dir, files_per_batch, file_format, retry_window)
    return _start(stream, handle, checkpoint, available_now, "request-validation")


def start_request_scoring(spark: SparkSession, source_dir: str, model_path: str,
                          log_dir: str, quarantine_dir: str, checkpoint: str,
                          existing_logs: list[str] | None = None, version: str = "v1.0",
                          files_per_batch: int = 1, available_now: bool = True,
                          retry_window: str = RETRY_WINDOW,
                          file_format: str = "parquet") -> StreamingQuery:
    """Score requests as they arrive: rejects to quarantine, predictions to the log.

    The model is loaded once when the query starts. Log ids continue above the
    largest id found in the log when the query (re)starts; that maximum is kept
    on the driver between batches, so no batch rescans the log.
    """
    model = PipelineModel.load(model_path)
    logs = [*(existing_logs or []), log_dir]
    top = {"id": None}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if is_committed(spark, f"{log_dir}/batch={batch_id}"):
            return  # an earlier attempt of this batch finished
        batch = _new_requests(batch).persist()
        try:
            _write_batch(rq.rejected(batch), quarantine_dir, batch_id)
            if top["id"] is None:
                found = read_prediction_log(spark, *logs).agg(F.max("id")).first()[0]
                top["id"] = found or 0
            at = datetime.now(timezone.utc)
            scored = score(model, rq.with_rate_code_type(rq.accepted(batch)))
            predictions = rq.prediction_rows(scored, version, F.lit(at).cast("timestamp"))
            _write_batch(log_rows(predictions, top["id"]), log_dir, batch_id)
            written = read_prediction_log(spark, f"{log_dir}/batch={batch_id}").agg(F.max("id")).first()[0]
            top["id"] = max(top["id"], written or 0)
        finally:
            batch.unpersist()

    stream = delivery_stream(spark, source_dir, files_per_batch, file_format, retry_window)
    return _start(stream, handle, checkpoint, available_now, "request-scoring")


def _start(stream: DataFrame, handle, checkpoint: str, available_now: bool,
           name: str) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handle).queryName(name)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()
