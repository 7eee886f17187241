"""Correlations of many numeric columns, each pair over the rows that have both values.

A grouped aggregate per column pair (n*(n-1)/2 of them) does not fit Spark's
generated code and falls back to per-row interpretation. Instead each row
becomes one vector of its centred values, their squares and a mask of which
values are present. The products of all these entries, summed over the rows (a
Gram matrix, which Spark's linear algebra adds up task by task in the JVM),
hold the moments of every pair. What reaches the driver is that one matrix,
whose size depends on the number of columns alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Below this share of the squared distance from the column's mean, the spread of a pair is summed anew.
CANCELLED = 1e-8


def _centres(values: DataFrame) -> list[float]:
    """The mean of each column; the value itself where a column holds only one, so that nothing is left of it."""
    stats = values.agg(*[f(c).alias(f"{name}_{c}") for c in values.columns
                         for name, f in (("lo", F.min), ("hi", F.max), ("mean", F.avg))]).first()
    return [(stats[f"lo_{c}"] if stats[f"lo_{c}"] == stats[f"hi_{c}"] else stats[f"mean_{c}"]) or 0.0
            for c in values.columns]


def _gram(values: DataFrame, centres: list[float]) -> np.ndarray:
    centred = [F.coalesce(F.col(c) - F.lit(m), F.lit(0.0)) for c, m in zip(values.columns, centres)]
    present = [F.col(c).isNotNull().cast("double") for c in values.columns]
    vectors = values.select(array_to_vector(F.array(*centred, *[z * z for z in centred], *present)).alias("v"))
    width = 3 * len(centres)
    return RowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "v"), 0, width).computeGramianMatrix().toArray()


def _own_correlation(x: str, y: str) -> Column:
    """Pearson r of one pair by Spark's own moments; null where a side does not vary."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    a, b = F.when(both, F.col(x)), F.when(both, F.col(y))
    r = F.try_divide(F.covar_pop(a, b), F.sqrt(F.var_pop(a) * F.var_pop(b)))
    return F.when((F.min(a) < F.max(a)) & (F.min(b) < F.max(b)), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns``: ``x``, ``y``, ``r``.

    Null and NaN are missing values. r is null when fewer than two rows have
    both values, when either side does not vary there, or when a value is
    infinite; r(x, x) is 1 for a varying column. The rows are read twice, once
    for the means. Pairs whose common rows lie so far from a column's mean that
    digits cancel are computed on their own in one more pass.
    """
    k = len(columns)
    numbers = [F.col(c).cast("double") for c in columns]
    values = df.select(*[F.when(~F.isnan(v), v).alias(f"c{i}") for i, v in enumerate(numbers)])
    gram = _gram(values, _centres(values))
    z, squares, present = slice(0, k), slice(k, 2 * k), slice(2 * k, 3 * k)
    with np.errstate(invalid="ignore", divide="ignore"):
        n, sums, raw = gram[present, present], gram[z, present], gram[squares, present]
        spread = raw - sums * sums / n
        r = (gram[z, z] - sums * sums.T / n) / np.sqrt(spread * spread.T)
        defined = (n >= 2) & (spread > 0) & (spread.T > 0) & np.isfinite(r)
    found = {(i, j): (1.0 if i == j else float(np.clip(r[i, j], -1, 1))) if defined[i, j] else None
             for i in range(k) for j in range(k)}
    close = (n >= 2) & (spread <= CANCELLED * raw) & (raw > 0)
    again = [(i, j) for i in range(k) for j in range(i + 1, k) if close[i, j] or close[j, i]]
    if again:
        own = values.agg(*[_own_correlation(f"c{i}", f"c{j}") for i, j in again]).first()
        found |= {pair: value for (i, j), value in zip(again, own) for pair in ((i, j), (j, i))}
    return df.sparkSession.createDataFrame(
        [(columns[i], columns[j], value) for (i, j), value in found.items()], "x string, y string, r double")
