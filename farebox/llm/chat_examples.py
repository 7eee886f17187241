r"""Training examples from conversations, one per assistant turn.

An example's text is every turn up to one reply, each written as
``### role: text</turn>`` and a line break; only that reply is trainable, and
its place is stored as ``loss_start`` and ``loss_length`` (characters). What
follows the last reply is kept as a row without a trainable part, so the
stored rows give back every conversation whole. A backslash escapes the
character after it, which keeps ``###`` and ``</turn>`` out of texts and roles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    """``text`` without control strings, undone by ``unescape``."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.regexp_replace(text, "#(?=##)", r"#\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def prefix_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn of each ``conv_id``, and one for turns after the last reply.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Rows are taken in order of ``turn`` (nulls first; equal turns by
    role, then text) and repeated rows each count. Null roles and texts are empty.
    Returns ``conv_id``, ``upto`` (turns up to and including the last in ``text``), ``text``,
    ``loss_start`` and ``loss_length`` (null without a trainable part).
    """
    said = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    )).alias("turns"))
    written = said.select("conv_id", F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"),
        F.concat(F.lit("### "), F.replace(escape(t["role"]), F.lit(":"), F.lit("\\:")), F.lit(": ")).alias("head"),
        escape(t["text"]).alias("body"))).alias("turns"))
    pieces = written.select(
        "conv_id", "turns", F.size("turns").alias("n"),
        F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))).alias("pieces"),
        F.expr("filter(transform(turns, (t, i) -> if(t.role = 'assistant', i + 1, 0)), i -> i > 0)").alias("replies"))
    examples = pieces.select("conv_id", "turns", "pieces", F.explode("replies").alias("upto")).select(
        "conv_id", "upto", F.expr("array_join(slice(pieces, 1, upto), '')").alias("text"),
        F.expr(f"length(array_join(slice(pieces, 1, upto), '')) - {len(TURN_END)}"
               " - length(turns[upto - 1].body)").alias("loss_start"),
        F.expr("length(turns[upto - 1].body)").alias("loss_length"))
    answered = F.coalesce(F.array_max("replies"), F.lit(0))
    rest = pieces.where(answered < F.col("n")).select(
        "conv_id", F.col("n").alias("upto"),
        F.array_join(F.slice("pieces", answered + 1, F.col("n") - answered), "").alias("text"),
        F.lit(None).cast("int").alias("loss_start"), F.lit(None).cast("int").alias("loss_length"))
    return examples.unionAll(rest)


def conversations_of(examples: DataFrame) -> DataFrame:
    """Back from stored examples: ``conv_id``, ``turns`` (role and text in order), ``replies``
    (the text under each trainable part, in order) and ``formatted_chars`` (of all its examples)."""
    trainable = F.col("loss_start").isNotNull()
    whole = examples.groupBy("conv_id").agg(
        F.coalesce(F.max_by("text", F.when(trainable, F.col("upto"))), F.lit("")).alias("answered"),
        F.coalesce(F.max(F.when(~trainable, F.col("text"))), F.lit("")).alias("rest"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.when(trainable, F.struct("upto", F.expr(
            "substring(text, loss_start + 1, loss_length)").alias("text"))))).alias("replies"))
    parts = F.filter(F.split(F.concat("answered", "rest"), TURN_END), lambda part: part != "")
    header = r"(?s)^### ((?:[^:\\]|\\.)*): (.*)$"
    return whole.select(
        "conv_id", F.transform(parts, lambda part: F.struct(
            unescape(F.regexp_extract(part, header, 1)).alias("role"),
            unescape(F.regexp_extract(part, header, 2)).alias("text"))).alias("turns"),
        F.transform("replies", lambda reply: unescape(reply["text"])).alias("replies"), "formatted_chars")
