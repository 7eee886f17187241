"""From a raw corpus to packed training sequences, stage by stage.

Every stage takes the documents its predecessor kept and returns the ones it
keeps, with the columns of ``documents``; the last returns packed pieces.
A ``doc_id`` names a document. Where it is null, or rows with different texts
share it, id and text together name the document, so that none is kept or
dropped for another; labels of such an id are not used, as they could mean
any of its texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.curve_packing import pack_along_curve
from farebox.llm.decision_list import judge_quality
from farebox.llm.group_join import near_duplicate_classes
from farebox.llm.queries import toxic_documents
from farebox.llm.spaced_seeds import find_benchmark, telling_items
from farebox.llm.tokens import tokenizer_path
from farebox.session import reliable_checkpoint, table_path


DOCUMENT = "_document"


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: a ``doc_id`` that is never null nor shared by different texts, ``text``, and the
    whole row as given in ``DOCUMENT``."""
    text_key = F.xxhash64("text", F.col("text").isNull())
    shared = reliable_checkpoint(
        docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(text_key).alias("a"), F.max(text_key).alias("b"))
        .where("a <> b").select(F.col("doc_id").alias("shared_id")))
    # New ids lie above 2**62, so that given ones stay the smallest.
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.col("text").isNull()), 2) + F.lit(1 << 62)
    docs = docs.select("doc_id", "text", F.struct(*docs.columns).alias(DOCUMENT))
    if shared.isEmpty():
        return docs.withColumn("doc_id", F.coalesce("doc_id", own))
    return docs.join(shared, F.col("doc_id") == F.col("shared_id"), "left").withColumn(
        "doc_id", F.when(F.col("doc_id").isNull() | F.col("shared_id").isNotNull(), own).otherwise(F.col("doc_id"))
    ).drop("shared_id")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.select("doc_id", DOCUMENT).join(rejected.select("doc_id"), "doc_id", "left_anti")


def _as_given(docs: DataFrame) -> DataFrame:
    return docs.select(f"{DOCUMENT}.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifiers do not reject."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return _as_given(toxic_documents(_with_own_ids(docs), labels, keep=(DOCUMENT,)).where("NOT toxic"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base test and every learned quality rule."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return _as_given(judge_quality(_with_own_ids(docs), labels, keep=(DOCUMENT,)).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each class of near-duplicate documents, the one with the smallest id."""
    own = _with_own_ids(docs)
    copies = near_duplicate_classes(own).where("component_id <> doc_id")
    return _as_given(_without(own, copies).dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; its shortest items are no sign of a leak."""
    items = telling_items(spark.read.parquet(table_path(tables_dir, "benchmark")))
    own = _with_own_ids(docs)
    return _as_given(_without(own, find_benchmark(own, items)))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens, with their ids."""
    return pack_along_curve(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, tables_dir))
    return docs
