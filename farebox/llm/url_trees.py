"""URL filtering by host rules, and by boosted trees where no rule fits.

The trees see lexical features only: lengths, path depth, digit share,
character entropy, parameter counts and how often urls with the same host
suffix are blocked among the labelled ones. They are trained from labelled urls.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import reliable_checkpoint

FEATURES = ("url_length", "host_length", "path_length", "depth", "host_labels", "digit_share", "entropy",
            "parameters", "hyphens", "suffix_blocked", "suffix_seen")
TRAINING_URLS = 200_000
BROADCAST_ROWS = 100_000


class HostRule(NamedTuple):
    """Judges urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> dict[str, Column]:
    """``host`` (A-Z lower-cased) and ``path``; both empty for a null url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return {"host": F.translate(F.regexp_extract(text, pattern, 1), capitals, capitals.lower()),
            "path": F.regexp_extract(text, pattern, 2)}


def longest_rule(rules: list[HostRule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct; null if none does."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host))
                & F.col("path").startswith(rule.path))
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                       F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _lexical(urls: DataFrame) -> DataFrame:
    text = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(text), F.lit(1)).cast("double")
    digits = F.length(text) - F.length(F.translate(text, "0123456789", ""))
    entropy = F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0),
        lambda total, c: total + F.when(c == "", 0.0).otherwise(
            _surprise((F.length(text) - F.length(F.replace(text, c, F.lit("")))) / length)))
    return urls.withColumns({
        "url_length": length, "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"), "digit_share": digits / length,
        "entropy": entropy, "parameters": (F.length(text) - F.length(F.translate(text, "=", ""))).cast("double"),
        "hyphens": (F.length("host") - F.length(F.translate("host", "-", ""))).cast("double"),
        "suffix": F.substring_index("host", ".", -1)})


def _surprise(share: Column) -> Column:
    return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)


def judge_urls(urls: DataFrame, rules: list[HostRule], labelled: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score`` of every row.

    The longest fitting rule decides; elsewhere the trees do (``score``: the
    probability of block). They learn from ``labelled`` (``url`` and the 0/1 column
    ``blocked``); left out, from the urls that the rules judge. At most about
    ``TRAINING_URLS`` labelled urls are used, picked by hash. With labels of one
    kind only, or none, urls without a rule are allowed with a null score.
    Other columns are ignored; repeated and null urls are judged each.
    """
    parted = urls.select("page_id", "url").withColumns(url_parts(F.col("url")))
    ruled = reliable_checkpoint(_lexical(parted.withColumn("fit", longest_rule(rules))))
    if labelled is None:
        known = ruled.where("fit IS NOT NULL").withColumn("blocked", (F.col("fit.verdict") == "block").cast("int"))
    else:
        known = _lexical(labelled.select("url", "blocked").where("blocked IS NOT NULL")
                         .withColumns(url_parts(F.col("url"))))
    total, blocked = known.agg(F.count(F.lit(1)), F.sum("blocked")).first()
    if not total or blocked in (0, total):
        return ruled.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                            F.coalesce("fit.verdict", F.lit("allow")).alias("verdict"),
                            F.lit(None).cast("double").alias("score"))
    suffixes = reliable_checkpoint(known.groupBy("suffix").agg(
        ((F.sum("blocked") + blocked / total) / (F.count(F.lit(1)) + 1)).alias("suffix_blocked"),
        F.log1p(F.count(F.lit(1))).alias("suffix_seen")))
    few = suffixes.count() <= BROADCAST_ROWS

    def described(rows: DataFrame) -> DataFrame:
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            rows.join(F.broadcast(suffixes) if few else suffixes, "suffix", "left")
            .fillna({"suffix_blocked": blocked / total, "suffix_seen": 0.0}))

    share = min(1.0, TRAINING_URLS / total)
    picked = known.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000))
    trees = GBTClassifier(labelCol="blocked", maxIter=12, maxDepth=4, stepSize=0.3, seed=7, maxMemoryInMB=64).fit(
        reliable_checkpoint(described(picked).select("blocked", "features")))
    scored = trees.transform(described(ruled)).withColumn("score", vector_to_array("probability")[1])
    return scored.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce(
        "fit.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score")
