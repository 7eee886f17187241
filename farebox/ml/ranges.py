"""Ranges of minutes that hold a ride's duration in a chosen share of cases."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.ml.features import FEATURES, fit_features
from farebox.schemas import LABEL

LEAF = "leaf"


def fit_ranges(train: DataFrame, share: float = 0.8, max_depth: int = 10, rows_per_leaf: int = 100,
               label: str = LABEL, seed: int = 42) -> PipelineModel:
    """A model that adds ``lower_duration`` and ``upper_duration`` to rows with the model inputs.

    A regression tree groups alike trips; each leaf answers with the percentiles
    of its own training durations that leave out half of ``1 - share`` on either
    side. A leaf has at least ``rows_per_leaf`` trips, so its percentiles mean
    something, and ``max_depth`` bounds the number of leaves. The limits are part
    of the model, so a saved and reloaded one gives the same ranges.
    """
    features = fit_features(train)
    vectors = features.transform(train)
    tree = DecisionTreeRegressor(featuresCol=FEATURES, labelCol=label, predictionCol="typical", leafCol=LEAF,
                                 maxDepth=max_depth, maxBins=256, minInstancesPerNode=rows_per_leaf, seed=seed).fit(vectors)
    tail = (1 - share) / 2
    limits = {int(r[LEAF]): r["limits"] for r in tree.transform(vectors).groupBy(LEAF).agg(
        F.percentile_approx(label, [tail, 1 - tail], 10_000).alias("limits")).collect()}
    lower, upper = (", ".join(f"{limits[leaf][side]!r}D" for leaf in range(len(limits))) for side in (0, 1))
    answer = SQLTransformer(statement=f"""SELECT *, get(array({lower}), CAST({LEAF} AS INT)) AS lower_duration,
        get(array({upper}), CAST({LEAF} AS INT)) AS upper_duration FROM __THIS__""")
    return PipelineModel(stages=[*features.stages, tree, answer])
