"""Jobs over a folder of tables: each applies one operator of this package to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    chat_examples, classifier_chain, curve_packing, decision_list, group_join, html_tree, huffman, periodic_runs,
    phrase_mining, repeated_lines, rule_ensemble, spaced_seeds, url_trees)
from farebox.llm.tokens import tokenizer_path
from farebox.session import checkpoint_dir, table_path
from farebox.sources.tables import new_version_path


TOXIC_FROM = 0.3
URL_RULES = [
    url_trees.HostRule("allow", "org", "/"),
    url_trees.HostRule("block", "example.org", "/es/"),
    url_trees.HostRule("block", "example.org", "/en/1"),
    url_trees.HostRule("allow", "com", "/fr/"),
    url_trees.HostRule("block", "com", "/de/"),
]


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def coded_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents written in Huffman code and read back: place, count and checksum."""
    folder = new_version_path(f"{checkpoint_dir(spark)}/coded-ids")
    huffman.write_ids(_read(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), folder)
    return huffman.read_ids(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id of its near-duplicate class."""
    return group_join.near_duplicate_classes(_read(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, similar documents next to each other."""
    pieces = curve_packing.pack_along_curve(
        _read(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics, the base test and the verdict of the learned rules."""
    return decision_list.judge_quality(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page's url, by host rules and boosted trees."""
    return url_trees.judge_urls(_read(spark, tables_dir, "pages"), URL_RULES)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations written as training examples and read back: turns, trainable text and checksums."""
    spark = turns.sparkSession
    folder = new_version_path(f"{checkpoint_dir(spark)}/chat-examples")
    chat_examples.prefix_examples(turns).write.parquet(folder)
    found = chat_examples.conversations_of(spark.read.parquet(folder))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("replies", "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document from a sparse ensemble of rules."""
    return rule_ensemble.score_quality(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and the place."""
    return spaced_seeds.find_benchmark(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_tree.extract_main_text(_read(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category probabilities of every document, and whether it is toxic."""
    return toxic_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def toxic_documents(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep``, ``p_low_quality``, ``p_toxic`` and ``toxic`` per row; labels name
    these two categories."""
    marked = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scores = classifier_chain.score_categories(docs, marked, ["low_quality", "toxic"], keep)
    return scores.withColumn("toxic", F.col("p_toxic") >= TOXIC_FROM)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most firmly bound phrases of each language."""
    return phrase_mining.mine_phrases(_read(spark, tables_dir, "documents"))


def lines_kept_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's lines before, lines dropped because other documents hold them, and a digest of the rest."""
    return repeated_lines.drop_repeated_lines(_read(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Every document's number of periodic runs, the longest one, and digests of all runs and of the text without them."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    listed = F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    found = periodic_runs.periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("-1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
