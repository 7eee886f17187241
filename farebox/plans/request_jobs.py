"""Request queries over a folder of raw tables: parsing, validation, quarantine,
batch scoring with the saved model, caller responses and the log summary.

Each public function takes ``(spark, tables_dir)``. ``*_SQL`` constants state
the request rules in DuckDB SQL for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.ml.models import fit_pipeline, random_forest, regression_metrics, save_model, score
from farebox.operators import reports
from farebox.operators import requests as rq
from farebox.plans.daily_jobs import saved_model
from farebox.schemas import LABEL, OPTIONAL_FIELDS, PREDICTION_LOG_SCHEMA, REQUEST_FIELDS
from farebox.session import reliable_checkpoint, table_path, work_dir
from farebox.sources.prediction_log import append_predictions, read_appended
from farebox.sources.requests import read_prediction_log, read_requests
from farebox.sources.tables import new_version_path, write_once

MODEL_VERSION = "v1.0"
LOG = "shared_prediction_log"


def _field_sql(f: str) -> str:
    path = f"'$.\"{f}\"'"
    kind = f"json_type(body, {path})"
    text = f"json_extract_string(body, {path})"
    return (f"CASE WHEN NOT is_object THEN NULL "
            f"WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST({text} AS DOUBLE) "
            f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, "
            f"'-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST({text} AS DOUBLE) END AS {f}")


# Deliveries with their body kept only when it is a JSON object.
_OBJECT_BODIES_SQL = """
SELECT *, body IS NOT NULL AS is_object FROM (
  SELECT *, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT'
                 THEN payload END AS body
  FROM trip_requests) v
"""

TYPED_REQUESTS_SQL = f"""
WITH o AS ({_OBJECT_BODIES_SQL})
SELECT request_id, user_id, requested_at, received_at, is_object,
       {", ".join(_field_sql(f) for f in REQUEST_FIELDS)}
FROM o
"""

_RULES_SQL = {
    "passenger_count": "passenger_count = floor(passenger_count) AND passenger_count BETWEEN 1 AND 6",
    "trip_distance": "trip_distance > 0 AND trip_distance <= 200",
    "RatecodeID": "RatecodeID = floor(RatecodeID) AND RatecodeID BETWEEN 1 AND 6",
    "fare_amount": "fare_amount >= 0",
    "pickup_hour": "pickup_hour = floor(pickup_hour) AND pickup_hour BETWEEN 0 AND 23",
}


def _reason_sql(f: str) -> str:
    if f in OPTIONAL_FIELDS:
        present = f"json_exists(body, '$.\"{f}\"')"
        return f"CASE WHEN {present} AND NOT coalesce({f} >= 0, false) THEN '{f}' END"
    return f"CASE WHEN NOT coalesce({_RULES_SQL[f]}, false) THEN '{f}' END"


JUDGED_REQUESTS_SQL = f"""
WITH o AS ({_OBJECT_BODIES_SQL}),
t AS (SELECT o.*, {", ".join(_field_sql(f) for f in REQUEST_FIELDS)} FROM o),
first AS (
  SELECT * FROM t
  QUALIFY row_number() OVER (PARTITION BY request_id
                             ORDER BY received_at, requested_at NULLS LAST) = 1)
SELECT *, CASE WHEN NOT is_object THEN ['not_object']
          ELSE list_filter([{", ".join(_reason_sql(f) for f in REQUEST_FIELDS)}], lambda x: x IS NOT NULL)
          END AS reasons
FROM first
"""

ACCEPTED_REQUESTS_SQL = f"""
SELECT request_id, user_id, requested_at, received_at,
       CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
       CAST(RatecodeID AS INTEGER) AS RatecodeID, fare_amount,
       coalesce(tip_amount, 0.0) AS tip_amount, coalesce(tolls_amount, 0.0) AS tolls_amount,
       coalesce(Airport_fee, 0.0) AS Airport_fee, CAST(pickup_hour AS INTEGER) AS pickup_hour
FROM ({JUDGED_REQUESTS_SQL}) j WHERE len(reasons) = 0
"""

REQUEST_REJECTIONS_SQL = f"""
SELECT request_id, user_id, reasons FROM ({JUDGED_REQUESTS_SQL}) j WHERE len(reasons) > 0
"""

PREDICTION_LOG_HOURLY_SQL = """
SELECT model_version, pickup_hour, count(*) AS predictions, avg(predicted_duration) AS avg_predicted,
       count(DISTINCT username) AS users
FROM eta_predictions GROUP BY model_version, pickup_hour
"""


def requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw request deliveries of a folder, read with the declared schema."""
    return read_requests(spark, table_path(tables_dir, "trip_requests"))


def typed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery with its body parsed into typed fields, unjudged."""
    parsed = rq.parse_requests(requests_table(spark, tables_dir))
    return parsed.drop(*[rq.present_flag(f) for f in OPTIONAL_FIELDS])


def judged_requests(raw: DataFrame) -> DataFrame:
    """Each request's first delivery, validated: keys, reasons and typed inputs."""
    return rq.judge_requests(rq.first_deliveries(rq.parse_requests(raw)))


def accepted_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests as typed model inputs, one row per request id."""
    return rq.accepted(judged_requests(requests_table(spark, tables_dir)))


def request_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected requests, one row per request id, with every broken rule."""
    return rq.rejected(judged_requests(requests_table(spark, tables_dir)))


def run_score_requests(requests: DataFrame, model: PipelineModel, older_logs: list[str],
                       log_target: str, quarantine_target: str, version: str = MODEL_VERSION,
                       scored_at: datetime | None = None, run_id: str | None = None) -> DataFrame:
    """Score a table of requests and log every accepted prediction.

    Each request's first delivery is validated; rejects go to the quarantine
    table with their reasons; accepted requests get defaults, are scored by
    ``model`` (loaded once by the caller) and are appended to the prediction
    log at ``log_target``, which continues ``older_logs``. Both outputs of a run are
    written once, so rerunning a finished run adds nothing. Several runs with
    different ids may work at the same time: each request is logged once.
    Returns the predictions with their request ids. The judged requests are
    checkpointed once, so quarantine, log and result read the same rows
    without parsing again.
    """
    spark = requests.sparkSession
    at = scored_at or datetime.now(timezone.utc)
    run = run_id or at.strftime("%Y%m%dT%H%M%S%fZ")
    judged = reliable_checkpoint(judged_requests(requests))
    write_once(rq.rejected(judged), f"{quarantine_target}/run={run}")
    scored = score(model, rq.with_rate_code_type(rq.accepted(judged)))
    predictions = rq.prediction_rows(scored, version, F.lit(at).cast("timestamp"))
    append_predictions(predictions, read_prediction_log(spark, *older_logs), log_target, run)
    return predictions


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the request table of ``tables_dir`` with its saved model and log the results."""
    log_target = work_dir(spark, tables_dir, LOG)
    return run_score_requests(
        requests_table(spark, tables_dir), saved_model(spark, tables_dir),
        [table_path(tables_dir, "eta_predictions")], log_target,
        work_dir(spark, tables_dir, "request_quarantine"))


def prediction_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The caller-facing answer of every accepted request of a scoring run."""
    return rq.caller_response(score_requests(spark, tables_dir))


def prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole prediction log: the given table and what scoring runs appended to it."""
    given = read_prediction_log(spark, table_path(tables_dir, "eta_predictions"))
    return given.unionByName(read_appended(spark, work_dir(spark, tables_dir, LOG)), allowMissingColumns=True)


def prediction_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the requests, log those not logged yet, and return the whole log."""
    score_requests(spark, tables_dir)
    return prediction_log(spark, tables_dir).select(*PREDICTION_LOG_SCHEMA.names)


def live_prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted durations of accepted requests against the rides that followed, per day."""
    return reports.live_accuracy(
        accepted_requests(spark, tables_dir), score_requests(spark, tables_dir),
        spark.read.parquet(table_path(tables_dir, "completed_trips")))


# JUDGED_REQUESTS_SQL judges first deliveries; the account is the smallest of those received first.
REQUEST_OUTCOMES_SQL = f"""
WITH judged AS ({JUDGED_REQUESTS_SQL}),
deliveries AS (
  SELECT request_id, count(*) AS deliveries, min(received_at) AS first_received, min(requested_at) AS sent,
         min(user_id) FILTER (received_at = earliest) AS user_id
  FROM (SELECT *, min(received_at) OVER (PARTITION BY request_id) AS earliest FROM trip_requests) t
  GROUP BY request_id)
SELECT coalesce(d.request_id, c.request_id) AS request_id, d.user_id, first_received,
       coalesce(deliveries, 0) AS deliveries,
       CASE WHEN d.request_id IS NULL THEN 'lost' WHEN len(reasons) = 0 THEN 'accepted' ELSE 'rejected' END AS status,
       c.request_id IS NOT NULL AS has_ride, (epoch_us(picked_up_at) - epoch_us(sent)) / 6e7 AS wait_minutes,
       round((epoch_us(dropped_off_at) // 1000000 - epoch_us(picked_up_at) // 1000000) / 60, 2) AS ride_minutes
FROM deliveries d JOIN judged j ON d.request_id = j.request_id
FULL JOIN completed_trips c ON d.request_id = c.request_id
"""


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request traced to its outcome: lost, rejected or accepted, with or without a ride."""
    return reports.request_outcomes(rq.parse_requests(requests_table(spark, tables_dir)),
                                    spark.read.parquet(table_path(tables_dir, "completed_trips")))


def prediction_log_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given prediction log per model version and hour; ``reports.prediction_log_hourly``
    gives the same for ``prediction_log``, which includes appended predictions."""
    return reports.prediction_log_hourly(spark.read.parquet(table_path(tables_dir, "eta_predictions")))


def run_retrain_on_rides(requests: DataFrame, rides: DataFrame, current: PipelineModel, out_dir: str,
                         test_days: int = 7) -> DataFrame:
    """Fit a forest on the rides that followed ``requests`` and compare it with ``current`` on the latest ones.

    Test rides are those of the last ``test_days`` UTC dates of receipt; all
    earlier ones train. The model with the lower error, ``current`` on a tie, is
    saved whole as a new version under ``out_dir``, the proposal for scoring.
    Without any training ride there is nothing to fit, which is an error.
    """
    spark = requests.sparkSession
    day = F.floor(F.unix_seconds("received_at") / 86_400)
    taken = reliable_checkpoint(
        rq.with_rate_code_type(requests).join(reports.counting_rides(rides), "request_id")
        .withColumns({LABEL: F.col("actual"), "day": day}).repartition(spark.sparkContext.defaultParallelism, "request_id")
        .sortWithinPartitions("request_id"))
    last = taken.agg(F.max("day")).first()[0]
    train, test = taken.where(F.col("day") <= F.lit(last) - test_days), taken.where(F.col("day") > F.lit(last) - test_days)
    new, _ = fit_pipeline(train, random_forest())
    compared = {"current": (current, 0), "new": (new, train.count())}
    errors = {name: regression_metrics(score(model, test)).first() for name, (model, _) in compared.items()}
    best = "new" if errors["new"]["rmse"] < errors["current"]["rmse"] else "current"
    save_model(compared[best][0], f"{new_version_path(out_dir)}/model")
    return spark.createDataFrame(
        [(name, seen, errors[name]["rows"], errors[name]["rmse"], errors[name]["mae"], name == best)
         for name, (_, seen) in compared.items()],
        "model string, training_rides long, test_rides long, rmse double, mae double, chosen boolean")


def retrain_on_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model against one trained on real rides, and which of them to score with."""
    return run_retrain_on_rides(
        accepted_requests(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "completed_trips")),
        saved_model(spark, tables_dir), work_dir(spark, tables_dir, "proposed_models"))


REQUEST_DELIVERY_DELAY_SQL = """
WITH first AS (
  SELECT * FROM trip_requests
  QUALIFY row_number() OVER (PARTITION BY request_id
                             ORDER BY received_at, requested_at NULLS LAST) = 1),
d AS (SELECT *, (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 AS delay FROM first)
SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS requests,
       count(requested_at) AS with_send_time, count_if(coalesce(delay > 600, false)) AS late,
       avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds
FROM d GROUP BY 1 ORDER BY 1
"""


def request_delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late requests arrive after being sent, per hour of receipt (first deliveries)."""
    first = rq.first_deliveries(requests_table(spark, tables_dir).drop("payload"))
    return rq.delivery_delay(first)


REQUEST_RETRY_REPORT_SQL = """
WITH r AS (
  SELECT request_id,
         arg_min(user_id, epoch_us(received_at) * 2 + CAST(requested_at IS NULL AS BIGINT)) AS user_id,
         count(*) AS deliveries,
         (max(epoch_us(received_at)) - min(epoch_us(received_at))) / 1e6 AS gap
  FROM trip_requests GROUP BY request_id)
SELECT user_id, count(*) AS requests, sum(deliveries) AS deliveries,
       count_if(deliveries > 1) AS retried_requests,
       max(CASE WHEN deliveries > 1 THEN gap END) AS max_retry_gap_seconds
FROM r GROUP BY user_id ORDER BY deliveries DESC, user_id
"""


def request_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: requests, deliveries, retried requests and the largest retry gap."""
    return rq.retry_report(requests_table(spark, tables_dir).drop("payload"))
