"""Feature encoding, metrics, selection and persistence of the duration models."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from farebox.ml import features as feat
from farebox.ml import models
from farebox.ml.backtest import backtest_weeks, weeks_to_test
from farebox.plans.cleaning_jobs import exact_silver

from conftest import rows


def test_code_index_matches_indexer_order(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (10,)], "RatecodeID long")
    got = rows(feat.code_index(df).orderBy("code_index"))
    assert got == [(1, 2, 0), (10, 1, 1), (2, 1, 2)]
    indexer = feat.preprocessing_stages()[0].fit(df)
    assert indexer.labels == ["1", "10", "2"]


def test_unseen_and_null_codes_encode_to_zeros(spark):
    train = spark.createDataFrame(
        [(1, 1.0 * i, 10.0, 1.0, 0.0, 0.0, i % 24, 1) for i in range(1, 5)] +
        [(1, 2.0, 11.0, 1.0, 0.0, 0.0, 3, 10), (2, 3.0, 12.0, 0.0, 1.0, 0.0, 4, 2)],
        "passenger_count long, trip_distance double, fare_amount double, tip_amount double, "
        "tolls_amount double, Airport_fee double, pickup_hour int, RatecodeID long")
    fitted = feat.fit_features(train.withColumn("trip_duration", F.lit(1.0)))
    score = spark.createDataFrame(
        [(1, 1.0, 10.0, 1.0, 0.0, 0.0, 3, 7, 1.0), (1, 1.0, 10.0, 1.0, 0.0, 0.0, 3, None, 1.0)],
        "passenger_count long, trip_distance double, fare_amount double, tip_amount double, "
        "tolls_amount double, Airport_fee double, pickup_hour int, RatecodeID long, trip_duration double")
    for (label, vec) in rows(feat.feature_matrix(fitted, score)):
        assert len(vec) == 7 + 3 and vec[7:] == [0.0, 0.0, 0.0]


def test_metrics_equal_regression_evaluator(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.0), (3.0, 3.5), (4.0, 4.0)],
                               "trip_duration double, prediction double")
    got = models.regression_metrics(df).first()
    for metric in ("rmse", "mae", "r2"):
        want = RegressionEvaluator(labelCol="trip_duration", metricName=metric).evaluate(df)
        assert abs(got[metric] - want) < 1e-12


def test_one_pass_fit_equals_the_stages_fitted_one_by_one(spark, small_dir):
    train = feat.model_rows(exact_silver(spark, small_dir))
    together = rows(feat.feature_matrix(feat.fit_features(train), train))
    apart = rows(feat.feature_matrix(Pipeline(stages=feat.preprocessing_stages()).fit(train), train))
    assert len(together) == len(apart) > 0
    for (label, a), (other, b) in zip(together, apart):
        assert label == other and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def test_backtest_predicts_each_week_from_those_before(spark):
    weeks = {date(2025, 3, d): n for d, n in ((3, 5), (10, 60), (17, 35))}
    assert weeks_to_test(weeks) == {date(2025, 3, 17): 65}
    trips = spark.sql("""SELECT id AS trip_id, TIMESTAMP_NTZ'2025-03-03 00:00:00' + make_dt_interval(INT(id / 20)) AS
        tpep_pickup_datetime, 1L AS passenger_count, DOUBLE(id % 9 + 1) AS trip_distance, 1L AS RatecodeID,
        10D AS fare_amount, 0D AS tip_amount, 0D AS tolls_amount, 0D AS Airport_fee, 8 AS pickup_hour,
        3D * (id % 9 + 1) + IF(id >= 280, 10, 0) AS trip_duration FROM range(420)""")
    found = rows(backtest_weeks(trips, models.elastic_net()).orderBy("week_start"))
    assert [r[:3] for r in found] == [(date(2025, 3, 10), 140, 140), (date(2025, 3, 17), 280, 140)]
    # The last week's rides take ten minutes longer, which no earlier week shows.
    assert found[0][4] < 1 and math.isclose(found[1][4], 10, abs_tol=0.5)
