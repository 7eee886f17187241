"""Predictions of tree ensembles for blocks of rows."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from farebox.ml import models

from conftest import rows


def _plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def _trips(spark, n):
    return spark.range(n, numPartitions=3).selectExpr(
        "id", "1L + id % 4 AS passenger_count", "(id * 7919 % 10007) / 1e3 AS trip_distance", "nullif(id % 4, 0) AS RatecodeID",
        "DOUBLE(id % 13) AS fare_amount", "0D AS tip_amount", "DOUBLE(id % 2) AS tolls_amount", "0D AS Airport_fee",
        "INT(id % 24) AS pickup_hour", "3 * (id * 7919 % 10007) / 1e3 + 5 * (id % 4) + id % 24 AS trip_duration")


def test_blocks_of_rows_get_the_predictions_of_the_model(spark):
    trips = _trips(spark, 5_000)
    # Codes unseen in training, and a row without a distance, which has no prediction.
    new = trips.withColumn("RatecodeID", F.when(F.col("id") % 5 > 0, F.col("RatecodeID") + 1)).withColumn(
        "trip_distance", F.when(F.col("id") != 7, F.col("trip_distance")))
    for estimator in (models.random_forest(num_trees=7, max_depth=6), models.boosted_trees(rounds=3, max_depth=4), models.elastic_net()):
        model, _ = models.fit_pipeline(trips.drop("id"), estimator)
        scored = models.score(model, new)
        assert scored.columns == [*new.columns, "prediction"]
        want = dict(rows(model.transform(new).select("id", "prediction")))
        got = dict(rows(scored.select("id", "prediction")))
        assert got.keys() == want.keys() and len(got) == 4_999
        assert max(abs(got[k] - want[k]) for k in got) < 1e-9
        assert ("ArrowEvalPython" in _plan(scored)) == (estimator.__class__.__name__ != "LinearRegression")
