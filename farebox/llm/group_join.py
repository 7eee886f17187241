"""Near-duplicate classes by a similarity join on a token-group matrix.

Two texts link when the Jaccard similarity of their sets of five-word shingles
is at least 0.75. Instead of comparing texts with texts, similar texts are
first partitioned into groups; the matrix stores which tokens (shingle hashes)
occur in each group. A text can only link into a group whose token union
covers enough of the text's own tokens, so only such groups are opened and
only their members are compared, on whole shingle sets.

Scale. Equal sets are one row from the start. Bounds work on sketches: the
``SKETCH`` smallest token hashes of a set. A linked pair shares at least
``MIN_SHARED`` of them unless an event of probability below 1e-12 per pair
occurs (sets of up to 48 tokens are compared exactly); each text looks up only
the tokens of its sketch that the fewest texts hold, as many as are needed so
that one shared token is among them. Passages that many texts quote are the
most frequent tokens and are therefore rarely looked up. A large family of
copies is one group: its texts are compared with a few of the family's most
typical texts, and with each other only where their rare tokens agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.graph import connected_components
from farebox.llm.words import list_array, mix, shingle_sets
from farebox.session import reliable_checkpoint

SKETCH = 64
MIN_SHARED = 21
LEADERS = 8
FILTERED_SCAN = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, sketches = [], [], []
        for tokens in shingle_sets(batch.column("text")):
            sizes.append(len(tokens))
            keys.append(np.sum(mix(tokens ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64))
            sketches.append(tokens[:SKETCH].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()),
             pa.array(np.array(keys, np.uint64).view(np.int64)), list_array(sketches, pa.int64())],
            ["doc_id", "n_shingles", "set_key", "sketch"])


def _token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [tokens.view(np.int64) for tokens in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("family"), list_array(sets, pa.int64())],
            ["id", "family", "tokens"])


@contextmanager
def _filtered_scans(spark: SparkSession) -> Iterator[None]:
    """Let Spark filter scans of any size by a Bloom filter of the join's other side.

    The filter has a fixed largest size, so it never grows with the data.
    """
    before = spark.conf.get(FILTERED_SCAN)
    spark.conf.set(FILTERED_SCAN, "0")
    try:
        yield
    finally:
        spark.conf.set(FILTERED_SCAN, before)


def _min_shared(size: Column) -> Column:
    """Sketch tokens that a text of ``size`` tokens shares with any text it links to."""
    return F.when(size * 4 <= 3 * SKETCH, F.ceil(size * 0.75)).otherwise(F.lit(MIN_SHARED))


def _linked(rows: DataFrame) -> DataFrame:
    """The ``a``, ``b`` of rows whose whole sets ``tokens``, ``tokens_b`` have a similarity of at least 0.75."""
    return (rows.select("a", "b", F.size(F.array_intersect("tokens", "tokens_b")).alias("shared"),
                        (F.size("tokens") + F.size("tokens_b")).alias("total"))
            .where("100 * shared >= 75 * (total - shared)").select("a", "b"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links. ``docs``
    needs the columns ``doc_id`` (integer) and ``text``; others are ignored. A null or
    empty text has no shingles and links with nothing; a text of one to four
    words has one. Rows with an equal ``doc_id`` are returned each; a null
    ``doc_id`` keeps a null component. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = reliable_checkpoint(docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_key long, sketch array<long>"))
    classes = reliable_checkpoint(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("n_shingles", "set_key")
        .agg(F.min("doc_id").alias("id")))
    links = _links_between(docs, signed, classes)
    merged = connected_components(links)
    classes = (classes.join(merged, F.col("id") == F.col("node"), "left")
               .select("n_shingles", "set_key", F.coalesce("component", "id").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "set_key")
            .join(classes, ["n_shingles", "set_key"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _links_between(docs: DataFrame, signed: DataFrame, classes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between different token sets, enough to connect every class."""
    sketches = signed.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    tokens = sketches.dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), F.explode("sketch").alias("token"))
    held = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    # The tokens held by one text alone are the rarest, and lead to no other text.
    ranked = (tokens.join(held, "token").groupBy("id", "size")
              .agg(F.sort_array(F.collect_list(F.struct("texts", "token"))).alias("common"))
              .withColumn("alone", F.least("size", F.lit(SKETCH)) - F.size("common"))
              .withColumn("looked_up", F.least("size", F.lit(SKETCH)) - _min_shared(F.col("size")) + 1
                          - F.col("alone")))
    # Texts without a token to look up link with none; they are stored as plain ids, for the filter below.
    ranked = ranked.withColumn("common", F.expr("if(looked_up > 0, common, null)"))
    ranked = reliable_checkpoint(ranked.select(
        "id", "size", "looked_up", F.expr("transform(common, c -> c.token)").alias("sketch"),
        F.expr("transform(slice(common, 1, int(looked_up)), c -> c.token)").alias("keys"),
        F.expr("aggregate(common, 0D, (s, c) -> s + ln(c.texts)) / least(size, %d)" % SKETCH).alias("typical")))
    ranked = ranked.where("looked_up > 0")

    # Families: a text goes with the typical text that leads most of its tokens.
    keys = ranked.select("id", "typical", F.explode("keys").alias("token"))
    leads = keys.groupBy("token").agg(F.max(F.struct("typical", "id")).alias("lead"))
    family = (keys.join(leads, "token").groupBy("id", "typical", F.col("lead.id").alias("lead"))
              .agg(F.count(F.lit(1)).alias("led")).groupBy("id", "typical")
              .agg(F.max(F.struct("led", "lead")).alias("best"))
              .select("id", "typical", F.col("best.lead").alias("family")))
    family = reliable_checkpoint(family)
    with _filtered_scans(docs.sparkSession):
        # The condition on ``looked_up`` keeps most other texts out of the shuffle.
        sets = reliable_checkpoint(
            docs.join(ranked.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
            .join(family, F.col("doc_id") == F.col("id")).select("id", "family", "text").dropDuplicates(["id"])
            .mapInArrow(_token_sets, "id long, family long, tokens array<long>"))
    # Groups: members linked to one of their family's most typical texts, or through it.
    heads = (family.groupBy("family", F.pmod(F.xxhash64("id"), F.lit(LEADERS)))
             .agg(F.max(F.struct("typical", "id")).alias("head")).select(F.col("head.id").alias("id")))
    # Stored first, so the join below shuffles two plain tables and Spark can split a large family.
    heads = reliable_checkpoint(sets.join(heads, "id", "left_semi").groupBy("family")
                                .agg(F.collect_list(F.struct("id", "tokens")).alias("heads")))
    compared = (sets.join(heads, "family").select(F.col("id").alias("a"), "tokens", F.explode("heads").alias("head"))
                .select("a", "tokens", F.col("head.id").alias("b"), F.col("head.tokens").alias("tokens_b"))
                .where("a <> b AND 4 * least(size(tokens), size(tokens_b)) >= 3 * greatest(size(tokens), size(tokens_b))"))
    led = reliable_checkpoint(_linked(compared))
    groups = connected_components(led)
    texts = reliable_checkpoint(
        ranked.join(groups, F.col("id") == F.col("node"), "left")
        .select("id", "size", "sketch", "keys", F.coalesce("component", "id").alias("group")))
    opened = reliable_checkpoint(_opened(texts, sets))
    ends = opened.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = reliable_checkpoint(sets.join(ends, "id", "left_semi").select("id", "tokens"))
    mine = needed.select(F.col("id").alias("a"), "tokens")
    theirs = needed.select(F.col("id").alias("b"), F.col("tokens").alias("tokens_b"))
    return led.unionAll(_linked(opened.join(mine, "a").join(theirs, "b")))


def _opened(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups that may link.

    Of a linked pair, the larger text (or either of equal ones) asks. It shares
    three quarters of its own tokens and six sevenths of the other's, so with
    all tokens in one order, rarest first, a shared one is among the first
    quarter of its own and the first seventh of the other's. From the first
    shared token on, both must still have as many tokens as a link needs.
    """
    def of_several_groups(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                          F.count(F.lit(1)).alias("texts")).where("low <> high"))

    sketched = texts.select("id", "group", F.explode("keys").alias("token"))
    across = sketched.join(of_several_groups(sketched).select("token"), "token", "left_semi").select("id").distinct()
    asking = reliable_checkpoint(texts.join(across, "id").select("id", "size", "group", "sketch"))
    tokens = asking.join(sets, "id").select("id", "size", "group", F.explode("tokens").alias("token"))
    ranked = (tokens.join(of_several_groups(tokens).select("token", "texts"), "token")
              .groupBy("id", "size", "group")
              .agg(F.sort_array(F.collect_list(F.struct("texts", "token"))).alias("common"))
              .withColumn("alone", F.col("size") - F.size("common")))
    first = ranked.select("id", "size", "group", "alone", F.posexplode("common").alias("at", "common")).select(
        "id", "size", "group", F.col("common.token").alias("token"), (F.col("alone") + F.col("at")).alias("at"))
    first = reliable_checkpoint(first.where("at <= size - ceil(0.75 * size)")
                                .withColumn("left", F.col("size") - F.col("at")))
    second = first.where("at <= size - ceil(6 * size / 7)").select(
        "token", F.col("group").alias("other"), F.col("id").alias("b"), F.col("size").alias("size_b"),
        F.col("left").alias("left_b"))
    matrix = second.groupBy("token", "other").agg(
        F.min("size_b").alias("least"), F.max("size_b").alias("most"), F.max("left_b").alias("others_left"))
    asked = (first.join(matrix, "token").where("group <> other AND least <= size AND 4 * most >= 3 * size")
             .where("7 * least(left, others_left) >= 3 * (size + greatest(least, 0.75 * size))")
             .select("id", "other").distinct())
    union = asking.select(F.col("group").alias("other"), F.explode("sketch").alias("token")).distinct()
    covered = (asked.join(asking.select("id", "size", F.explode("sketch").alias("token")), "id")
               .join(union, ["other", "token"])
               .groupBy("id", "size", "other").agg(F.count(F.lit(1)).alias("shared"))
               .where(F.col("shared") >= _min_shared(F.col("size"))))
    return (covered.select("id", "other").join(first, "id").join(second, ["other", "token"])
            .where("size_b <= size AND 4 * size_b >= 3 * size AND 7 * least(left, left_b) >= 3 * (size + size_b)")
            .select(F.col("id").alias("a"), "b").distinct())
