"""A quality score from a sparse ensemble of rules.

Shallow trees are grown on text statistics; every path from a root becomes a
rule, a conjunction of threshold tests. A logistic model with an L1 penalty
keeps the few rules that matter, and the score is one Spark expression over
the statistics.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.text_statistics import shares, text_statistics
from farebox.session import reliable_checkpoint

TREES = 12
DEPTH = 3
PENALTY = 0.002
TRAINING_TEXTS = 200_000

_BRANCH = re.compile(r"(If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def tree_rules(description: str, names: list[str]) -> set[tuple]:
    """Every path from the root in a tree's ``toDebugString``, as a sorted tuple of (name, sign, threshold)."""
    rules, path = set(), []
    for line in description.splitlines():
        found = _BRANCH.search(line)
        if found:
            depth = len(line) - len(line.lstrip())
            while path and path[-1][0] >= depth:
                path.pop()
            path.append((depth, (names[int(found[2])], found[3], float(found[4]))))
            rules.add(tuple(sorted(test for _, test in path)))
    return rules


def _holds(rule: tuple) -> Column:
    holds = F.lit(True)
    for name, sign, threshold in rule:
        holds = holds & (F.col(name) <= threshold if sign == "<=" else F.col(name) > threshold)
    return holds.cast("double")


def fit_score(rows: DataFrame, names: list[str], label: str) -> Column:
    """The probability that ``label`` is 1 as an expression over the columns ``names``.

    ``rows`` are the training rows; with labels of one kind only, the score is
    that label, without rows 0.5; where no tree splits, it is the mean label.
    """
    kinds = [r[0] for r in rows.select(label).distinct().collect()]
    if len(kinds) < 2:
        return F.lit(float(kinds[0]) if kinds else 0.5)
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(labelCol=label, numTrees=TREES, maxDepth=DEPTH, seed=11,
                                    maxMemoryInMB=64).fit(assembled)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString, names) for tree in forest.trees)))
    if not rules:
        return F.lit(rows.agg(F.avg(label)).first()[0])
    fired = rows.select(label, array_to_vector(F.array(*map(_holds, rules))).alias("features"))
    lasso = LogisticRegression(labelCol=label, elasticNetParam=1.0, regParam=PENALTY, standardization=False,
                               maxIter=60).fit(reliable_checkpoint(fired))
    total = F.lit(float(lasso.intercept))
    for rule, weight in zip(rules, lasso.coefficients.toArray()):
        if weight:
            total = total + _holds(rule) * float(weight)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on) of every row of ``docs``.

    The score uses statistics of the whole text only. A row is held out of
    training when crc32 of its ``doc_id``, written as text, is divisible by five.
    At most about ``TRAINING_TEXTS`` labelled rows are used, picked by hash.
    ``labels`` has ``doc_id`` and ``quality`` (1 or 0; null rows are ignored).
    Null texts count as empty, repeated rows are scored each, other columns are ignored.
    """
    stats = text_statistics(docs)
    stats = reliable_checkpoint(stats.select("doc_id", *(c.alias(name) for name, c in shares(stats).items())))
    names = [c for c in stats.columns if c != "doc_id"]
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    marked = (labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .where(~held_out))
    share = min(1.0, TRAINING_TEXTS / max(marked.count(), 1))
    marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    score = fit_score(reliable_checkpoint(stats.join(marked, "doc_id")), names, "quality")
    return stats.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
