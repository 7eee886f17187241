"""Trip scoring requests: parsing raw JSON bodies, validating them, picking each
request's first delivery, and shaping predictions for the log and the caller.

Parsing uses Spark's JSON functions only, so bodies are read inside generated
code without Python. Field names match exactly (``airport_fee`` is not
``Airport_fee``); numbers written as JSON strings count as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.schemas import OPTIONAL_FIELDS, REQUEST_FIELDS

# Every body field read as its JSON text: numbers keep their digits, strings
# their content, other values their JSON text.
BODY_FIELDS = ", ".join(f"`{f}`: string" for f in REQUEST_FIELDS)
# A JSON number, also accepted as the whole content of a JSON string.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
REJECT_NOT_OBJECT = "not_object"

KEYS = ["request_id", "user_id", "requested_at", "received_at"]


def present_flag(field: str) -> str:
    """Name of the column telling whether an optional field's key is in the body."""
    return f"_has_{field}"


def parse_requests(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """Typed view of every delivery: keys, ``is_object``, one double per body field,
    and for each optional field whether its key is present (absent and null differ).

    A field is null when absent, null, not a number, or when the body is not a
    JSON object. All output columns are fixed-width, so later grouping runs as
    a hash aggregate.
    """
    # Spark's JSON functions stop at the end of the first value. Text after the object
    # breaks at least one of the two wrappings. With an option given, the optimizer
    # leaves from_json whole instead of parsing once per field.
    text = F.col(payload)
    raw = raw.withColumns({
        "_bodies": F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{BODY_FIELDS}>>",
                               {"allowSingleQuotes": "false"}),
        "_names": F.when(F.json_object_keys(F.concat(F.lit('{"body":'), text, F.lit("}"))).isNotNull(),
                         F.json_object_keys(text))})
    keys = F.when(F.size("_bodies") == 1, F.col("_names"))
    fields = {}
    for f in REQUEST_FIELDS:
        text = F.get("_bodies", F.lit(0))[f]
        fields[f] = F.when(keys.isNotNull() & text.rlike(NUMBER_TEXT), text.cast("double"))
    present = [F.coalesce(F.array_contains(keys, f), F.lit(False)).alias(present_flag(f))
               for f in OPTIONAL_FIELDS]
    return raw.select(*KEYS, keys.isNotNull().alias("is_object"),
                      *[v.alias(f) for f, v in fields.items()], *present)


def _whole(x: Column) -> Column:
    return x == F.floor(x)


def _field_ok(name: str) -> Column:
    x = F.col(name)
    return {
        "passenger_count": _whole(x) & x.between(1, 6),
        "trip_distance": (x > 0) & (x <= 200),
        "RatecodeID": _whole(x) & x.between(1, 6),
        "fare_amount": x >= 0,
        "pickup_hour": _whole(x) & x.between(0, 23),
    }.get(name, x >= 0)


def rejection_reasons(parsed: DataFrame) -> Column:
    """The broken rules of a parsed delivery, in field order; empty when accepted.

    A body that is not an object breaks only 'not_object'. A required field
    breaks its rule when absent, null, not a number, out of range or, where a
    whole number is needed, fractional. An optional amount breaks its rule only
    when present and not a number at least 0 (an explicit null included).
    """
    checks = []
    for f in REQUEST_FIELDS:
        ok = F.coalesce(_field_ok(f), F.lit(False))
        if f in OPTIONAL_FIELDS:
            broken = F.col(present_flag(f)) & ~ok
        else:
            broken = ~ok
        checks.append(F.when(broken, F.lit(f)))
    return (F.when(~F.col("is_object"), F.array(F.lit(REJECT_NOT_OBJECT)))
            .otherwise(F.array_compact(F.array(*checks))))


def judge_requests(parsed: DataFrame) -> DataFrame:
    """Parsed deliveries with ``reasons`` and model inputs typed as the log stores them.

    Accepted rows get absent optional amounts as 0 and whole numbers as int.
    """
    typed = {
        "passenger_count": F.col("passenger_count").cast("int"),
        "trip_distance": F.col("trip_distance"),
        "RatecodeID": F.col("RatecodeID").cast("int"),
        "fare_amount": F.col("fare_amount"),
        **{f: F.coalesce(F.col(f), F.lit(0.0)) for f in OPTIONAL_FIELDS},
        "pickup_hour": F.col("pickup_hour").cast("int"),
    }
    reasons = rejection_reasons(parsed)
    accepted = F.size(reasons) == 0
    return parsed.select(*KEYS, reasons.alias("reasons"),
                         *[F.when(accepted, v).alias(f) for f, v in typed.items()])


def first_deliveries(parsed: DataFrame, *more: Column) -> DataFrame:
    """One row per ``request_id``: its earliest received delivery, and any further aggregates in ``more``.

    Retried copies carry equal bodies. Each column takes its value at the
    smallest ordering key: receive time in microseconds, doubled, plus one when
    ``requested_at`` is unknown, so on a tie a copy with a known send time wins.
    Every column and the key are fixed-width, so this is a hash aggregate with
    partial aggregation before one shuffle of narrow rows; request ids are
    spread evenly, so a busy account does not make a hot key.
    """
    key = F.coalesce(F.unix_micros("received_at") * 2 + F.col("requested_at").isNull().cast("long"),
                     F.lit(2**62))
    others = [c for c in parsed.columns if c != "request_id"]
    return parsed.groupBy("request_id").agg(*[F.min_by(c, key).alias(c) for c in others], *more)


def accepted(judged: DataFrame) -> DataFrame:
    """Accepted requests as model inputs."""
    return judged.where(F.size("reasons") == 0).drop("reasons")


def rejected(judged: DataFrame) -> DataFrame:
    """Rejected requests with their reasons."""
    return judged.where(F.size("reasons") > 0).select("request_id", "user_id", "reasons")


def with_rate_code_type(df: DataFrame) -> DataFrame:
    """Rate code as the 64-bit integer the model was fitted on (1 and 1.0 must not differ)."""
    return df.withColumn("RatecodeID", F.col("RatecodeID").cast("long"))


def prediction_rows(scored: DataFrame, version: str, scored_at: Column) -> DataFrame:
    """Scored requests in prediction-log shape, plus ``request_id``."""
    pred = F.col("prediction")
    return scored.select(
        "request_id", F.col("user_id").alias("username"),
        F.col("passenger_count").cast("int").alias("passenger_count"), "trip_distance",
        F.col("RatecodeID").cast("int").alias("ratecode_id"), "fare_amount", "tip_amount",
        "tolls_amount", F.col("Airport_fee").alias("airport_fee"),
        F.col("pickup_hour").cast("int").alias("pickup_hour"),
        pred.alias("predicted_duration"), F.round(pred, 2).alias("trip_duration"),
        F.lit(version).alias("model_version"), scored_at.alias("created_at"))


def caller_response(predictions: DataFrame) -> DataFrame:
    """The answer for each request: rounded duration, ISO scoring time, model version."""
    return predictions.select(
        "request_id", F.col("trip_duration").alias("estimated_duration"),
        F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        "model_version")


def delivery_delay(first: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per UTC hour of receipt: requests, how many carried a send time, how many arrived
    more than ``late_after_seconds`` after it, and the mean and largest delay (seconds).
    """
    delay = (F.unix_micros("received_at") - F.unix_micros("requested_at")) / 1e6
    # Whole UTC hours by instant arithmetic, whatever the session time zone.
    hour_micros = 3_600_000_000
    received = F.unix_micros("received_at")
    hour = F.timestamp_micros(received - F.pmod(received, F.lit(hour_micros)))
    return (first.groupBy(hour.alias("received_hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count("requested_at").alias("with_send_time"),
                 F.count_if(delay > late_after_seconds).alias("late"),
                 F.avg(delay).alias("avg_delay_seconds"),
                 F.max(delay).alias("max_delay_seconds"))
            .orderBy("received_hour"))


def retry_report(raw: DataFrame) -> DataFrame:
    """Per account: requests, deliveries, requests delivered more than once, and the
    largest gap in seconds between a request's first and last delivery.

    Two aggregates: by request id (ids spread evenly), then by account, where
    each task folds a busy account's requests into one partial row before the
    shuffle. A request belongs to the account of its first delivery.
    """
    key = F.unix_micros("received_at") * 2 + F.col("requested_at").isNull().cast("long")
    per_request = raw.groupBy("request_id").agg(
        F.min_by("user_id", key).alias("user_id"),
        F.count(F.lit(1)).alias("deliveries"),
        ((F.max(F.unix_micros("received_at")) - F.min(F.unix_micros("received_at"))) / 1e6)
        .alias("gap"))
    retried = F.col("deliveries") > 1
    return (per_request.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum("deliveries").alias("deliveries"),
                 F.count_if(retried).alias("retried_requests"),
                 F.max(F.when(retried, F.col("gap"))).alias("max_retry_gap_seconds"))
            .orderBy(F.desc("deliveries"), "user_id"))
