"""Toxicity by a chain of linear classifiers over words.

Categories are predicted in order; each model sees the telling words of a text
and the probabilities of the categories before it. While training, those
probabilities come from models that did not see the text (out of fold), so a
later model learns from them as it will meet them.
"""

from __future__ import annotations

from math import log

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import checkpoint_dir, reliable_checkpoint
from farebox.sources.tables import new_version_path

FOLDS = 3
MAX_WORDS = 4096
TRAINING_TEXTS = 100_000


def with_words(docs: DataFrame) -> DataFrame:
    """Adds ``words``: the distinct runs of letters, marks and digits of the lower-cased whole text."""
    return docs.withColumn("words", F.expr(
        r"array_distinct(split(lower(coalesce(text, '')), '[^\\p{L}\\p{M}\\p{N}]+'))"))


def telling_words(rows: DataFrame, category: str, max_words: int = MAX_WORDS) -> list[str]:
    """Words held by the texts of a 0/1 ``category`` far more often than by others.

    The likelihood-ratio statistic must exceed what chance would give the best
    of all words seen, so few labelled texts give few words. At most
    ``max_words`` are taken, the most telling first.
    """
    texts, marked = rows.agg(F.count(F.lit(1)), F.sum(category)).first()
    if not marked or marked == texts:
        return []
    counts = reliable_checkpoint(rows.select(F.explode("words").alias("word"), F.col(category).alias("y"))
                                 .groupBy("word").agg(F.sum("y").alias("k"), F.count(F.lit(1)).alias("n"))
                                 .where("k > 1 AND word <> ''"))
    share = marked / texts
    p = F.col("k") / F.col("n")
    gain = 2 * (F.col("k") * F.log(p / share)
                + F.when(p < 1, (F.col("n") - F.col("k")) * F.log((1 - p) / (1 - share))).otherwise(0.0))
    least = 2 * log(max(counts.count(), 2)) + 6
    return [r.word for r in counts.where(p > share).withColumn("gain", gain).where(F.col("gain") > least)
            .orderBy(F.desc("gain"), "word").limit(max_words).select("word").collect()]


def _fit(estimator: LogisticRegression, rows: DataFrame) -> LogisticRegressionModel:
    """A fitted model, saved and read back: fresh from training it refers to the session, which no task can receive."""
    folder = new_version_path(f"{checkpoint_dir(rows.sparkSession)}/classifiers")
    estimator.fit(rows).write().save(folder)
    return LogisticRegressionModel.load(folder)


def fit_chain(rows: DataFrame, categories: list[str], max_words: int = MAX_WORDS) -> PipelineModel | None:
    """Models that add ``p_<category>`` for each 0/1 column of ``categories``, in order.

    ``rows`` has ``doc_id``, ``words`` and the categories. Each category adds at most
    ``max_words`` telling words to the inputs. None if no word tells any of them.
    """
    vocabulary = sorted({word for c in categories for word in telling_words(rows, c, max_words)})
    if not vocabulary:
        return None
    to_vector = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="told")
    rows = to_vector.transform(rows).withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)))
    rows = reliable_checkpoint(rows.drop("words", "text"))
    stages = [to_vector]
    for k, category in enumerate(categories):
        earlier = [f"p_{c}" for c in categories[:k]]
        gather = VectorAssembler(inputCols=["told", *earlier], outputCol=f"x_{category}")
        rows = gather.transform(rows)
        estimator = LogisticRegression(
            featuresCol=f"x_{category}", labelCol=category, probabilityCol=f"v_{category}",
            rawPredictionCol=f"raw_{category}", predictionCol=f"is_{category}", regParam=0.0003,
            elasticNetParam=0.5, standardization=False, maxIter=50)
        stages += [gather, _fit(estimator, rows)]
        if k + 1 < len(categories):
            parts = [_fit(estimator, rows.where(F.col("fold") != fold)).transform(rows.where(F.col("fold") == fold))
                     for fold in range(FOLDS)]
            unseen = parts[0]
            for part in parts[1:]:
                unseen = unseen.unionByName(part)
            rows = reliable_checkpoint(_with_probability(unseen, category).drop(
                f"v_{category}", f"raw_{category}", f"is_{category}", f"x_{category}"))
    return PipelineModel(stages)


def _with_probability(rows: DataFrame, category: str) -> DataFrame:
    return rows.withColumn(f"p_{category}", vector_to_array(f"v_{category}")[1])


def score_categories(docs: DataFrame, labels: DataFrame, categories: list[str], keep: tuple[str, ...] = (),
                     training_texts: int = TRAINING_TEXTS, max_words: int = MAX_WORDS) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``p_<category>`` (0 to 1) for every row of ``docs``, from whole texts.

    ``labels`` has ``doc_id`` and the 0/1 columns ``categories``; rows with a null
    are ignored, and at most about ``training_texts`` are used, picked by hash (few
    enough to send to every task). Each category is learned from at most
    ``max_words`` words. Null and empty texts are scored as texts without telling
    words, repeated rows each; other columns of ``docs`` are ignored. Without usable
    labels every probability is 0.
    """
    marked = labels.dropna(subset=["doc_id", *categories]).groupBy("doc_id").agg(
        *(F.max(c).cast("int").alias(c) for c in categories))
    share = min(1.0, training_texts / max(marked.count(), 1))
    marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", "text", *keep)
    labelled = with_words(texts.select("doc_id", "text").join(F.broadcast(marked), "doc_id")).drop("text")
    chain = fit_chain(reliable_checkpoint(labelled), categories, max_words)
    if chain is None:
        return texts.select("doc_id", *keep, *(F.lit(0.0).alias(f"p_{c}") for c in categories))
    scored = chain.stages[0].transform(with_words(texts).select("doc_id", "words", *keep)).drop("words")
    for k, category in enumerate(categories):
        gather, model = chain.stages[1 + 2 * k:3 + 2 * k]
        scored = _with_probability(model.transform(gather.transform(scored)), category)
    return scored.select("doc_id", *keep, *(f"p_{c}" for c in categories))
