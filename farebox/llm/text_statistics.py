"""Per-text statistics as Spark expressions, for quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW_WORDS = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_distinct_words", "n_capitals", "n_bangs")


def text_statistics(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep`` and the long columns ``COUNTS`` of every row's whole ``text``; null counts as empty.

    Words are runs of characters outside space and 0x09-0x0D. ``n_dup_lines``
    are lines with a word that equal an earlier line; ``n_repeat_words`` are the
    words inside five-word windows that occur twice or more. Other columns of
    ``docs`` are ignored, repeated rows are described each, no rows give none.
    """
    def without(characters: str):
        return F.length("body") - F.length(F.translate("body", characters, ""))

    texts = docs.select("doc_id", *keep, F.coalesce("text", F.lit("")).alias("body"))
    words = texts.withColumns({
        "words": F.expr(r"filter(split(body, '[\\x20\\x09-\\x0D]+'), w -> w <> '')"),
        "lines": F.filter(F.split("body", "\n"), lambda line: F.translate(line, SPACE, "") != ""),
        "n_symbols": without(SYMBOLS), "n_capitals": without(CAPITALS), "n_bangs": without("!"),
        "word_chars": F.length(F.translate("body", SPACE, ""))})
    windows = words.select(
        "doc_id", *keep, "n_symbols", "n_capitals", "n_bangs", "word_chars", F.size("words").alias("n_words"),
        F.size("lines").alias("n_lines"), F.size(F.array_distinct("lines")).alias("n_distinct_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
        F.expr(f"transform(slice(words, 1, greatest(size(words) - {WINDOW_WORDS - 1}, 0)), (w, i) -> xxhash64(w, "
               + ", ".join(f"words[i + {k}]" for k in range(1, WINDOW_WORDS)) + "))").alias("windows"))
    placed = windows.withColumn("placed", F.expr(
        "if(size(array_distinct(windows)) < size(windows), "
        "sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i))), array())"))
    repeated = placed.withColumn("repeated", F.expr(
        "sort_array(transform(filter(placed, (p, k) -> p.h <=> get(placed, k - 1).h OR p.h <=> get(placed, k + 1).h),"
        " p -> p.i))"))
    counted = repeated.withColumns({
        "n_dup_lines": F.col("n_lines") - F.col("n_distinct_lines"),
        "n_repeat_words": F.expr(
            f"aggregate(repeated, struct(0 AS n, -{WINDOW_WORDS} AS last), "
            f"(s, i) -> struct(s.n + least({WINDOW_WORDS}, i - s.last) AS n, i AS last), s -> s.n)")})
    return counted.select("doc_id", *keep, *(F.col(c).cast("long").alias(c) for c in COUNTS))


def shares(stats: DataFrame) -> dict:
    """Size-independent measures of the counts of ``text_statistics``, by name."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    chars = F.greatest(F.col("word_chars"), F.lit(1)).cast("double")
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_words": F.col("n_repeat_words") / words,
        "duplicate_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "distinct_words": F.col("n_distinct_words") / words,
        "capitals": F.col("n_capitals") / chars,
        "bangs_per_word": F.col("n_bangs") / words,
    }
