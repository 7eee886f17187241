"""Training rows summed up for tree models: nothing lost, and no larger than the variety of the rows."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from farebox.ml import models
from farebox.ml.features import fit_features
from farebox.operators.sampling import training_split

from conftest import rows


def _trips(spark, n):
    return spark.range(n, numPartitions=4).selectExpr(
        "1L + id % 2 AS passenger_count", "(id * 7919 % 100003) / 1e4 AS trip_distance", "nullif(id % 3, 0) AS RatecodeID",
        "IF(id = 5, DOUBLE('NaN'), 10D) AS fare_amount", "0D AS tip_amount", "0D AS tolls_amount", "0D AS Airport_fee",
        "8 AS pickup_hour", "3 * (id * 7919 % 100003) / 1e4 + id % 2 AS trip_duration")


def test_training_rows_are_dealt_to_as_many_parts_as_a_shuffle_has(spark):
    split = training_split(spark.range(2_000).selectExpr("id AS trip_id", "id AS x"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parts > spark.sparkContext.defaultParallelism
    assert split.select(F.input_file_name()).distinct().count() == parts


def test_boosting_keeps_no_earlier_trees_in_its_tasks(spark):
    made = spark.range(400).selectExpr("id % 20 x", "id % 7 y", "double(id % 20 * (id % 7)) trip_duration")
    rows = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(made).repartition(2, "x")
    every, seldom = models.boosted_trees(rounds=4, max_depth=3), models.boosted_trees(rounds=4, max_depth=3).setCheckpointInterval(10)
    assert every.getCheckpointInterval() == 1
    trees = [e.fit(rows).toDebugString.split("\n", 1)[1] for e in (every, seldom)]
    assert trees[0] == trees[1]
