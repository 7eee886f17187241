"""Schemas and column groups of the trip, request and prediction-log tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 raw (bronze) trip columns, in file order, with the declared types.
BRONZE_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.LongType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("Airport_fee", T.DoubleType()),
    T.StructField("cbd_congestion_fee", T.DoubleType()),
])
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
LABEL = "trip_duration"

# The ten money columns, in file order.
MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
    "Airport_fee", "cbd_congestion_fee",
]
# Measures: distance and money.
MEASURE_COLUMNS = ["trip_distance", *MONEY_COLUMNS]
# Coded (categorical) raw columns.
CATEGORICAL_COLUMNS = [
    "VendorID", "passenger_count", "RatecodeID", "store_and_fwd_flag",
    "PULocationID", "DOLocationID", "payment_type",
]
# Every numeric raw column, in file order.
NUMERIC_COLUMNS = [
    c for c in BRONZE_COLUMNS if c not in (PICKUP, DROPOFF, "store_and_fwd_flag")
]
CALENDAR_COLUMNS = ["pickup_hour", "pickup_day_of_week", "pickup_day", "pickup_month"]
DERIVED_CATEGORIES = ["time_of_day", "is_weekend", "is_rush_hour"]
FEATURE_COLUMNS = [LABEL, *CALENDAR_COLUMNS, *DERIVED_CATEGORIES]
SILVER_COLUMNS = [*BRONZE_COLUMNS, *FEATURE_COLUMNS]

# Model inputs: seven numerics in vector order, then the rate code.
NUMERIC_INPUTS = [
    "passenger_count", "trip_distance", "fare_amount", "tip_amount",
    "tolls_amount", "Airport_fee", "pickup_hour",
]
CATEGORICAL_INPUT = "RatecodeID"
MODEL_INPUTS = [
    "passenger_count", "trip_distance", "RatecodeID", "fare_amount",
    "tip_amount", "tolls_amount", "Airport_fee", "pickup_hour",
]

# Raw scoring requests as delivered.
REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])
REQUIRED_FIELDS = ["passenger_count", "trip_distance", "RatecodeID", "fare_amount", "pickup_hour"]
OPTIONAL_FIELDS = ["tip_amount", "tolls_amount", "Airport_fee"]
# Request body fields in the order rejection reasons are reported.
REQUEST_FIELDS = [
    "passenger_count", "trip_distance", "RatecodeID", "fare_amount",
    "tip_amount", "tolls_amount", "Airport_fee", "pickup_hour",
]

# The prediction log, one row per logged prediction.
PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("passenger_count", T.IntegerType(), False),
    T.StructField("trip_distance", T.DoubleType(), False),
    T.StructField("ratecode_id", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType(), False),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
    T.StructField("trip_duration", T.DoubleType(), False),
    T.StructField("pickup_hour", T.IntegerType(), False),
    T.StructField("predicted_duration", T.DoubleType(), False),
    T.StructField("model_version", T.StringType(), False),
    T.StructField("username", T.LongType(), False),
    T.StructField("created_at", T.TimestampType()),
])
