"""Model inputs and the preprocessing stages shared by every duration model.

The feature vector is the seven numeric inputs, standardised with the
training mean and sample deviation, followed by a one-hot block of the rate
code indexed by descending training frequency. A null or unseen code maps to
the dropped last slot, so its block is all zeros.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.cleaning import has_value
from farebox.schemas import CATEGORICAL_INPUT, LABEL, MODEL_INPUTS, NUMERIC_INPUTS

FEATURES = "features"


def model_rows(silver: DataFrame, numeric: list[str] = NUMERIC_INPUTS,
               categorical: str | None = CATEGORICAL_INPUT, label: str = LABEL,
               also: tuple[str, ...] = ()) -> DataFrame:
    """Labelled rows with a value (no null, no NaN) in every numeric input.

    Only declared inputs present in ``silver`` are used; the rate code may be null.
    ``also`` names further columns to carry along, whatever they hold.
    """
    numeric = [c for c in numeric if c in silver.columns]
    keep = [c for c in MODEL_INPUTS if c in numeric or c == categorical] + [label, *also]
    cond = F.col(label).isNotNull()
    for c in numeric:
        cond = cond & has_value(silver, c)
    return silver.where(cond).select(*[c for c in keep if c in silver.columns])


def preprocessing_stages(numeric: list[str] = NUMERIC_INPUTS,
                         categorical: str | None = CATEGORICAL_INPUT) -> list:
    """Indexer and one-hot encoder for the code, assembler and scaler for the numerics."""
    stages = []
    blocks = ["numeric_scaled"]
    if categorical:
        stages += [
            StringIndexer(inputCol=categorical, outputCol=f"{categorical}_index",
                          handleInvalid="keep", stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCols=[f"{categorical}_index"],
                          outputCols=[f"{categorical}_onehot"], dropLast=True),
        ]
        blocks.append(f"{categorical}_onehot")
    stages += [
        VectorAssembler(inputCols=numeric, outputCol="numeric_vector", handleInvalid="skip"),
        StandardScaler(inputCol="numeric_vector", outputCol="numeric_scaled",
                       withMean=True, withStd=True),
        VectorAssembler(inputCols=blocks, outputCol=FEATURES, handleInvalid="skip"),
    ]
    return stages


def fit_features(rows: DataFrame, numeric: list[str] = NUMERIC_INPUTS,
                 categorical: str | None = CATEGORICAL_INPUT) -> PipelineModel:
    """Fit the preprocessing stages alone, from one pass over ``rows``.

    A single aggregate counts the codes of all rows and takes the mean and
    deviation of the numerics over the rows that have them all. The code index
    is built from the counts. The other stages are fitted on two rows that have
    that mean and deviation, which leaves them as a fit on all rows would.
    """
    complete = reduce(lambda a, b: a & b, (has_value(rows, c) for c in numeric))
    moments = [f(F.when(complete, F.col(c).cast("double"))).alias(f"{name}_{c}")
               for c in numeric for name, f in (("mean", F.avg), ("dev", F.stddev_samp))]
    codes = [categorical] if categorical else []
    found = rows.groupingSets([codes, []] if codes else [[]], *codes).agg(
        F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("all"), *moments)
    # One row per distinct code, as the index itself holds, and one for all rows together.
    found = found.withColumn("code", F.col(categorical).cast("string") if codes else F.lit(None)).collect()
    overall = max(found, key=lambda r: r["all"], default=None)
    if overall is None or overall[f"mean_{numeric[0]}"] is None:
        raise ValueError("no row has a value in every numeric input")
    half = [(overall[f"dev_{c}"] or 0.0) / 2 ** 0.5 for c in numeric]
    fields = [f"`{c}` double" for c in numeric] + [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in codes]
    alike = rows.sparkSession.createDataFrame(
        [tuple(overall[f"mean_{c}"] + sign * h for c, h in zip(numeric, half)) + (None,) * len(codes)
         for sign in (-1, 1)], ", ".join(fields))
    stages = preprocessing_stages(numeric, categorical)
    if codes:
        ranked = sorted((r for r in found if r is not overall and r["code"] is not None),
                        key=lambda r: (-r["rows"], r["code"]))
        stages[0] = StringIndexerModel.from_labels(
            [r["code"] for r in ranked], inputCol=categorical, outputCol=stages[0].getOutputCol(), handleInvalid="keep")
    return Pipeline(stages=stages).fit(alike)


def feature_columns(stages: list) -> list[Column]:
    """The entries of the feature vector as columns of plain numbers, from the fitted ``preprocessing_stages``."""
    *coded, numeric, scaler, _ = stages
    entries = [(F.col(c).cast("double") - float(mean)) * (1 / float(dev) if dev else 0.0)
               for c, mean, dev in zip(numeric.getInputCols(), scaler.mean, scaler.std)]
    if coded:
        code = F.col(coded[0].getInputCol()).cast("string")
        entries += [F.when(code == label, 1.0).otherwise(0.0) for label in coded[0].labels]
    return entries


def feature_matrix(features: PipelineModel, rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows as ``label`` and the feature vector unpacked into ``array<double>``."""
    return features.transform(rows).select(label, vector_to_array(FEATURES).alias(FEATURES))


def scaling_stats(rows: DataFrame, numeric: list[str] = NUMERIC_INPUTS) -> DataFrame:
    """Mean and sample deviation of each numeric input, in vector order, from one aggregate."""
    wide = rows.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(numeric)],
                    *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(numeric)])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"),
                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"))
        for i, c in enumerate(numeric)])))


def code_index(labelled: DataFrame, categorical: str = CATEGORICAL_INPUT) -> DataFrame:
    """Each non-null code with its rows and index: most frequent first, ties by code text.

    This is the order the model's indexer uses. The ranking window sees one row
    per distinct code, a short list for a coded column.
    """
    counts = (labelled.where(F.col(categorical).isNotNull())
              .groupBy(categorical).agg(F.count(F.lit(1)).alias("trips")))
    order = Window.orderBy(F.desc("trips"), F.col(categorical).cast("string"))
    return counts.select(F.col(categorical).alias("ratecode"), "trips",
                         (F.row_number().over(order) - 1).cast("int").alias("code_index"))
