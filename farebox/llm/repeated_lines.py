"""Lines that many documents share, removed by compressed keep bitmaps.

Only hashes of lines travel: they are range-partitioned and sorted by document
and place, so that each line's first occurrence, in its kept document, comes
first in the stream and marks the others as repeats. What comes back to a
document is not text but a bitmap of the lines to keep.

A line so common that it would fill a partition is found beforehand by a
sketch; its documents are counted by an aggregate that collapses in every task,
and the few results are sent to all tasks. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.text_statistics import CAPITALS, SPACE
from farebox.session import reliable_checkpoint

MIN_CHARS = 20
MIN_DOCUMENTS = 3
COMMON_LINES = 1000
BLOCK = 64
TEXT_KEY = "text_key"


def _with_text_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (tells rows of one id apart) and ``body``, the text or an empty one."""
    return docs.select("doc_id", F.hash("text").alias(TEXT_KEY), F.coalesce("text", F.lit("")).alias("body"))


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id``, ``text_key``, ``at`` (line number from 0) and a 128-bit hash (``a``, ``b``) of each line's key.

    A key is the line without white space at its ends, A-Z lower-cased; lines
    with keys below ``min_chars`` code points are left out.
    """
    lines = _with_text_key(docs.where("doc_id IS NOT NULL")).select(
        "doc_id", TEXT_KEY, F.posexplode(F.split("body", "\n")).alias("at", "line"))
    key = F.btrim("line", F.lit(SPACE))
    # ``lower`` is the fast way for plain ASCII, where it changes A-Z alone.
    folded = F.when(F.octet_length("key") == F.length("key"), F.lower("key")).otherwise(
        F.translate("key", CAPITALS, CAPITALS.lower()))
    return (lines.select("doc_id", TEXT_KEY, "at", key.alias("key")).where(F.length("key") >= min_chars)
            .select("doc_id", TEXT_KEY, "at", folded.alias("key"))
            .select("doc_id", TEXT_KEY, "at", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")))


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_dropped`` and ``keep`` for every text that loses lines.

    A line whose key stands in ``min_documents`` documents or more is kept in the
    largest ``doc_id`` that holds it, wherever it stands there, and dropped
    elsewhere. ``keep`` maps the number of a block of 64 lines to its bits, 1 for
    keep; blocks that are kept whole are not stored.
    """
    lines = reliable_checkpoint(line_hashes(docs, min_chars))
    common = F.array_distinct(F.transform(F.col("top"), lambda item: item["item"]))
    frequent = lines.agg(F.expr(f"approx_top_k(a, {COMMON_LINES}, {10 * COMMON_LINES})").alias("top")).select(
        F.explode(common).alias("a"))
    frequent = F.broadcast(reliable_checkpoint(frequent))  # at most COMMON_LINES rows

    by_key = Window.partitionBy("a", "b")
    ranked = (lines.join(frequent, "a", "left_anti").repartitionByRange("a", "b")
              .sortWithinPartitions("a", "b", F.desc("doc_id"), "at")
              .withColumn("rank", F.dense_rank().over(by_key.orderBy(F.desc("doc_id"))))
              .withColumn("documents", F.max("rank").over(by_key)))
    dropped = ranked.where((F.col("rank") > 1) & (F.col("documents") >= min_documents))

    held = lines.join(frequent, "a", "left_semi")
    keepers = held.groupBy("a", "b").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
    keepers = F.broadcast(keepers.where(F.col("documents") >= min_documents))
    dropped = dropped.select("doc_id", TEXT_KEY, "at").unionAll(
        held.join(keepers, ["a", "b"]).where("doc_id < keeper").select("doc_id", TEXT_KEY, "at"))

    bit = F.expr(f"shiftleft(1L, at % {BLOCK})")
    blocks = dropped.groupBy("doc_id", TEXT_KEY, F.expr(f"at div {BLOCK}").cast("int").alias("block")).agg(
        F.bit_or(bit).alias("bits"))
    return blocks.groupBy("doc_id", TEXT_KEY).agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("block", F.bitwise_not("bits")))).alias("keep"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``n_lines`` (before), ``n_dropped`` and ``text`` without repeated lines, per row of ``docs``.

    Texts are split at newlines; a null or empty text is one empty line. Rows
    with an equal ``doc_id`` count as one document and are returned each; rows
    without a ``doc_id`` stay whole and count for no line. Other columns are
    ignored. An empty table gives an empty result.
    """
    bitmaps = keep_bitmaps(docs, min_chars, min_documents).withColumns({
        "given": F.col("doc_id"), "given_key": F.col(TEXT_KEY)}).drop("doc_id", TEXT_KEY)
    joined = _with_text_key(docs).join(
        bitmaps, (F.col("doc_id") == F.col("given")) & (F.col(TEXT_KEY) == F.col("given_key")), "left")
    # One entry per block up to the last stored one, so that each line finds its bits at once.
    listed = joined.withColumn("keep", F.expr(
        "if(keep IS NULL, NULL, transform(sequence(0, array_max(map_keys(keep))), k -> coalesce(keep[k], -1L)))"))
    kept = F.expr(f"array_join(filter(split(body, '\\n'), (line, k) -> "
                  f"shiftright(coalesce(get(keep, int(k div {BLOCK})), -1L), k % {BLOCK}) % 2 <> 0), '\\n')")
    return listed.select(
        "doc_id", (F.length("body") - F.length(F.replace("body", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), F.col("body")).otherwise(kept).alias("text"))
