"""The three trip-duration regressors, fitting, metrics, persistence and scoring."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel, GBTRegressor, LinearRegression, RandomForestRegressionModel, RandomForestRegressor)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.cleaning import complete_rows, has_value
from farebox.ml.alike import WEIGHT, for_weighted_points, learns_from_alike, sum_up_alike
from farebox.ml.ensembles import ensemble_prediction
from farebox.ml.features import FEATURES, feature_columns, fit_features
from farebox.schemas import CATEGORICAL_INPUT, LABEL, NUMERIC_INPUTS
from farebox.session import reliable_checkpoint

PREDICTION = "prediction"
PRETRIP_NUMBERS = ["trip_distance", "passenger_count", "pickup_hour", "pickup_day_of_week"]
PRETRIP_ZONES = ["PULocationID", "DOLocationID"]
PRETRIP_INPUTS = [*PRETRIP_NUMBERS, *PRETRIP_ZONES]
PRETRIP_CODES = {"PULocationID": "pickup_zone_mean", "DOLocationID": "dropoff_zone_mean", "week_hour": "week_hour_mean"}


def random_forest(label: str = LABEL, seed: int = 42, num_trees: int = 100,
                  max_depth: int = 10) -> RandomForestRegressor:
    """Forest of regression trees: depth 10, 5 rows per node, 80% rows, sqrt features.

    Node ids are cached per row: shipping 100 trees of depth 10 to executors at
    every level costs more than the cache.
    """
    return RandomForestRegressor(
        featuresCol=FEATURES, labelCol=label, predictionCol=PREDICTION, numTrees=num_trees,
        maxDepth=max_depth, minInstancesPerNode=5, subsamplingRate=0.8,
        featureSubsetStrategy="sqrt", seed=seed, cacheNodeIds=True)


def boosted_trees(label: str = LABEL, seed: int = 42, rounds: int = 100,
                  max_depth: int = 8) -> GBTRegressor:
    """Gradient-boosted trees on squared error: step 0.1, 80% rows, sqrt features.

    Trees of depth 8 are small enough to ship to executors each round, which
    is cheaper than caching node ids per row. The running predictions are
    checkpointed every round: until then each task of the later rounds carries
    the trees since the last checkpoint, and unpacking them takes longer than its work.
    """
    return GBTRegressor(
        featuresCol=FEATURES, labelCol=label, predictionCol=PREDICTION, maxIter=rounds,
        maxDepth=max_depth, stepSize=0.1, subsamplingRate=0.8, featureSubsetStrategy="sqrt",
        seed=seed, cacheNodeIds=False, checkpointInterval=1)


def elastic_net(label: str = LABEL) -> LinearRegression:
    """Least squares with elastic-net penalty 0.1 (half L1), 100 iterations, features as given."""
    return LinearRegression(
        featuresCol=FEATURES, labelCol=label, predictionCol=PREDICTION, maxIter=100,
        regParam=0.1, elasticNetParam=0.5, standardization=False)


def pretrip_rows(silver: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Labelled rows with a value in every input that is known before a ride; ``also`` names columns to carry along."""
    rows = silver.where(F.col(LABEL).isNotNull())
    for name in PRETRIP_INPUTS:
        rows = rows.where(has_value(silver, name))
    return rows.select(*PRETRIP_INPUTS, LABEL, *also)


def fit_pretrip(train: DataFrame, trees: int = 40, max_depth: int = 10, seed: int = 42) -> PipelineModel:
    """Forest over distance, passengers, hour of the week and both zones, fitted on ``pretrip_rows``.

    Zones and hours of the week are codes: each stands for the mean duration of its
    training trips, drawn towards the overall mean where they are few; an unseen
    code has the overall mean. With these numbers alike trips can be summed up, so
    the forest's passes grow with the variety of trips instead of their number.
    """
    encoding = Pipeline(stages=[
        SQLTransformer(statement="SELECT *, 24 * pickup_day_of_week + pickup_hour AS week_hour FROM __THIS__"),
        TargetEncoder(inputCols=list(PRETRIP_CODES), outputCols=list(PRETRIP_CODES.values()), labelCol=LABEL,
                      targetType="continuous", handleInvalid="keep", smoothing=10.0)]).fit(train)
    numbers = ["trip_distance", "passenger_count", *PRETRIP_CODES.values()]
    points = sum_up_alike(reliable_checkpoint(encoding.transform(train).select(*numbers, LABEL)), numbers, None)
    assembler = VectorAssembler(inputCols=numbers, outputCol=FEATURES)
    forest = RandomForestRegressor(
        featuresCol=FEATURES, labelCol=LABEL, predictionCol=PREDICTION, numTrees=trees, maxDepth=max_depth,
        minInstancesPerNode=5, featureSubsetStrategy="0.7", seed=seed, cacheNodeIds=True)
    fitted = for_weighted_points(forest, points).fit(assembler.transform(points))
    return PipelineModel(stages=[*encoding.stages, assembler, fitted])


def candidates(label: str = LABEL) -> dict[str, object]:
    """The compared models, in tie-break order."""
    return {
        "RandomForest": random_forest(label),
        "GradientBoostedTrees": boosted_trees(label),
        "LinearRegression": elastic_net(label),
    }


def fit_pipeline(train: DataFrame, estimator, numeric: list[str] = NUMERIC_INPUTS,
                 categorical: str | None = CATEGORICAL_INPUT) -> tuple[PipelineModel, float]:
    """Fit preprocessing and one regressor on ``train``; returns the model and fit seconds."""
    start = time.perf_counter()
    features = fit_features(train, numeric, categorical)
    if learns_from_alike(estimator):
        train = sum_up_alike(train, numeric, categorical, estimator.getLabelCol())
    model, _ = fit_regressor(features, train, estimator)
    return model, time.perf_counter() - start


def fit_regressor(features: PipelineModel, train: DataFrame, estimator) -> tuple[PipelineModel, float]:
    """Fit one regressor behind already fitted preprocessing; returns the whole model and fit seconds.

    ``train`` holds rows or, for forests and boosted trees, the points of ``sum_up_alike``.
    """
    start = time.perf_counter()
    if WEIGHT in train.columns:
        estimator = for_weighted_points(estimator, train)
    fitted = estimator.fit(features.transform(train))
    return PipelineModel(stages=[*features.stages, fitted]), time.perf_counter() - start


def regression_metrics(scored: DataFrame, label: str = LABEL,
                       prediction: str = PREDICTION) -> DataFrame:
    """One row: rows, RMSE, MAE and R^2 = 1 - SSE/SST, all from one aggregate."""
    err = F.col(prediction) - F.col(label)
    stats = scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse"),
                       F.avg(F.abs(err)).alias("mae"), F.sum(err * err).alias("sse"),
                       (F.var_pop(label) * F.count(label)).alias("sst"))
    return stats.select("rows", F.sqrt("mse").alias("rmse"), "mae",
                        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"))


@dataclass
class FittedModel:
    name: str
    model: PipelineModel
    rmse: float
    mae: float
    r2: float
    training_time: float


def save_model(model: PipelineModel, path: str) -> None:
    """Write a fitted pipeline (preprocessing included) to a new folder."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    """Read a fitted pipeline back for scoring."""
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds the unclamped ``prediction`` of a model of ``fit_pipeline`` to the rows with a value in every numeric input."""
    *stages, fitted = model.stages
    if not isinstance(fitted, (RandomForestRegressionModel, GBTRegressionModel)):
        return model.transform(rows).select(*rows.columns, PREDICTION)
    inputs = next(s for s in stages if isinstance(s, VectorAssembler)).getInputCols()
    return complete_rows(rows, inputs).withColumn(PREDICTION, ensemble_prediction(
        fitted, feature_columns(stages), mean=isinstance(fitted, RandomForestRegressionModel)))
