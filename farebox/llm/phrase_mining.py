"""Firmly bound phrases (collocations) of each language, counted level by level.

A phrase can only be frequent if the phrases inside it are. So each level looks
at places whose first words are a frequent phrase of the level before, and
whose last words may be one. The first is decided by a double-array trie, sent
to every task: numpy moves the states of all text positions one word further at
a time and keeps those that are accepted. The second is decided by a bitmap of
fixed size. What passes is counted in the task and summed over all tasks.

Tries hold at most ``TRIE_PHRASES`` phrases. More frequent phrases than that are
dealt to several tries by hash, each with its own pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.words import mix, window_hashes, word_hashes, word_slices
from farebox.session import reliable_checkpoint

MIN_COUNT = 30
LONGEST = 4
TOP = 2000
TRIE_PHRASES = 1 << 22
MAP_BITS = 25
UNKNOWN = "und"

_U = np.uint64
_DIGIT = 256
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*range(0x0A, 0x0E), *b".,;:!?"]] = True
_IS_WORD = ~_ENDS_PIECE
_IS_WORD[[0x20, 0x09]] = False
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


class Trie(NamedTuple):
    """A double-array trie over words written as digits of their place in ``alphabet``.

    From state ``s``, digit ``d`` leads to ``base[s] + d`` if ``owner`` there is ``s``.
    """

    alphabet: np.ndarray
    digits: int
    base: np.ndarray
    owner: np.ndarray


def build_trie(phrases: np.ndarray) -> Trie:
    """The trie of the rows of ``phrases`` (64-bit word keys, one column per word)."""
    alphabet, places = np.unique(phrases, return_inverse=True)
    digits = max(1, -(-int(len(alphabet) - 1).bit_length() // 8))
    places = places.reshape(phrases.shape)
    node, parents, symbols, nodes = np.zeros(len(phrases), np.int64), [], [], 1
    for word in range(phrases.shape[1]):
        for k in range(digits):
            edges, node = np.unique(node * _DIGIT + (places[:, word] >> 8 * k & 255), return_inverse=True)
            parents.append(edges // _DIGIT)
            symbols.append(edges % _DIGIT)
            node = node + nodes
            nodes += len(edges)
    parent, symbol = np.concatenate(parents), np.concatenate(symbols)
    base, size = _place(parent, symbol, nodes)
    state = np.concatenate([[0], base[parent] + symbol])  # edges are numbered as the nodes that they lead to, from 1
    at_state, owner = np.zeros(size, np.int32), np.full(size, -1, np.int32)
    at_state[state] = base
    owner[state[1:]] = state[parent]
    return Trie(alphabet, digits, at_state, owner)


def _place(parent: np.ndarray, symbol: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
    """A base for each node such that no two edges lead to one place, and the places needed.

    Nodes with most edges go first. All nodes of about one size try places at
    random at once; the few that find none get places of their own at the end.
    """
    base, random = np.zeros(nodes, np.int64), np.random.default_rng(0)
    begins = np.searchsorted(parent, np.arange(nodes + 1))
    counts = np.diff(begins)
    room = 4 * len(parent) + _DIGIT
    taken, claim = np.zeros(room + _DIGIT + 1, bool), np.zeros(room + _DIGIT + 1, np.int64)
    alone = []
    for least, most in ((64, _DIGIT), (16, 63), (8, 15), (4, 7), (2, 3), (1, 1)):
        left = np.flatnonzero((counts >= least) & (counts <= most))
        for _ in range(40 if least < 64 else 0):
            if not len(left):
                break
            sizes = counts[left]
            firsts = np.cumsum(sizes) - sizes
            edges = np.repeat(begins[left] - firsts, sizes) + np.arange(sizes.sum())
            tried = random.integers(1, room, len(left))
            places, whose = np.repeat(tried, sizes) + symbol[edges], np.repeat(left, sizes)
            claim[places] = whose
            fits = np.logical_and.reduceat(~taken[places] & (claim[places] == whose), firsts)
            base[left[fits]] = tried[fits]
            taken[places[np.repeat(fits, sizes)]] = True
            left = left[~fits]
        alone.append(left)
    alone = np.concatenate(alone)
    base[alone] = room + _DIGIT + 1 + _DIGIT * np.arange(len(alone))
    return base, room + 2 * _DIGIT + 1 + _DIGIT * len(alone)


def accepted(trie: Trie, keys: np.ndarray, at: np.ndarray, words: int) -> np.ndarray:
    """Those of the places ``at`` from which the next ``words`` words are a phrase of the trie."""
    if not len(trie.alphabet):
        return at[:0]
    letters = np.minimum(np.searchsorted(trie.alphabet, keys), len(trie.alphabet) - 1)
    known = trie.alphabet[letters] == keys
    state = np.zeros(len(at), np.int64)
    for word in range(words):
        live = known[at + word]
        at, state = at[live], state[live]
        for k in range(trie.digits):
            to = trie.base[state] + (letters[at + word] >> 8 * k & 255)
            live = trie.owner[to] == state
            at, state = at[live], to[live]
    return at


class Pieces(NamedTuple):
    """Word keys (language and word) in text order, how many words each has left in its piece (at most
    ``LONGEST``), the row of each word, and the words themselves."""

    keys: np.ndarray
    left: np.ndarray
    row: np.ndarray
    words: pa.Array


def read_pieces(batch: pa.RecordBatch) -> Iterator[Pieces]:
    """The words of the columns ``text`` and ``lang``, A-Z as a-z; pieces end at ``.,;:!?`` and line ends."""
    languages = batch.column("lang").dictionary_encode()
    seeds = mix(word_hashes(next(word_slices(languages.dictionary, np.ones(256, bool))), False)
                if len(languages.dictionary) else np.zeros(0, np.uint64))
    for found in word_slices(batch.column("text"), _IS_WORD):
        n = len(found.starts)
        row = np.repeat(np.arange(found.first, found.last), np.diff(found.bounds))
        ends = np.concatenate([[0], np.cumsum(_ENDS_PIECE[found.data])])
        goes_on = np.zeros(n, bool)
        goes_on[:-1] = (ends[found.starts[1:]] == ends[found.ends[:-1]]) & (row[1:] == row[:-1])
        left = np.ones(n, np.int8)
        for size in range(1, LONGEST):
            left[:n - size] += np.logical_and(left[:n - size] == size, goes_on[size - 1:n - 1])
        keys = mix(word_hashes(found, True) + seeds[languages.indices.to_numpy()[row]]) if n else np.zeros(0, np.uint64)
        offsets = np.concatenate([[0], np.cumsum(found.ends - found.starts)]).astype(np.int32)
        words = pa.StringArray.from_buffers(
            n, pa.py_buffer(offsets), pa.py_buffer(_FOLD[found.data[_IS_WORD[found.data]]]))
        yield Pieces(keys, left, row, words)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pieces in read_pieces(batch):
            keys, first, n = np.unique(pieces.keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), batch.column("lang").take(pa.array(pieces.row[first])),
                 pieces.words.take(pa.array(first)), pa.array(n)], ["w1", "lang", "word", "n"])


def _columns(size: int) -> list[str]:
    return [f"w{k + 1}" for k in range(size)]


def _phrase_map(phrases: DataFrame, size: int) -> np.ndarray:
    """A bitmap of ``2 ** MAP_BITS`` bits with those of the hashes of all ``phrases`` set."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([c.to_numpy().view(np.uint64) for c in batch.columns], 1).reshape(-1)
            hashes = window_hashes(keys, tuple(range(size)))[::size]
            yield pa.RecordBatch.from_arrays([pa.array((hashes >> _U(64 - MAP_BITS)).astype(np.int64) + 1)], ["place"])

    blocks = (phrases.select(*_columns(size)).mapInArrow(places, "place long")
              .groupBy(F.bitmap_bucket_number("place").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bits = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for row in blocks:  # 4 KB each, as many as the bitmap has room for
        bits[(row.block - 1) * 4096:row.block * 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def _longer_phrases(docs: DataFrame, shorter: DataFrame, size: int, min_count: int) -> DataFrame:
    """Phrases of ``size`` words with a count of at least ``min_count``; ``shorter`` holds those of one word less."""
    context, names = docs.sparkSession.sparkContext, _columns(size)
    bitmap = context.broadcast(_phrase_map(shorter, size - 1))
    shards = max(1, -(-shorter.count() // TRIE_PHRASES))

    def counter(trie):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits, shape = bitmap.value, tuple(range(size - 1))
            for batch in batches:
                for pieces in read_pieces(batch):
                    at = np.flatnonzero(pieces.left >= size)
                    rest = window_hashes(pieces.keys, shape)[at + 1] >> _U(64 - MAP_BITS) if len(at) else at
                    at = at[(bits[rest >> 3] >> (rest & 7).astype(np.uint8) & 1).astype(bool)]
                    at = accepted(trie.value, pieces.keys, at, size - 1)
                    whole = window_hashes(pieces.keys, tuple(range(size)))[at] if len(at) else at
                    _, first, n = np.unique(whole, return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(pieces.keys[at[first] + k].view(np.int64)) for k in range(size)), pa.array(n)],
                        [*names, "n"])
        return count

    found = []
    for shard in range(shards):
        chosen = shorter.where(F.pmod(F.xxhash64(*_columns(size - 1)), F.lit(shards)) == shard)
        keys = [c.to_numpy().view(np.uint64) for c in chosen.select(*_columns(size - 1)).toArrow().columns]
        trie = context.broadcast(build_trie(np.stack(keys, 1)))
        counted = docs.mapInArrow(counter(trie), ", ".join(f"{c} long" for c in [*names, "n"]))
        found.append(reliable_checkpoint(
            counted.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)))
        trie.unpersist()
    bitmap.unpersist()
    return reduce(DataFrame.unionAll, found)


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``.

    ``a`` counts the phrase in all texts, overlaps included, and is at least
    ``min_count``. Cut in two, its parts occur ``l`` and ``r`` times; the cut with the
    lowest ``score``, ``floor(2000000 * a / (l + r))``, counts (of equal ones the first).
    Phrases are left out where a longer frequent one holds at least 80 % of their
    occurrences. ``n`` counts the words of the language. ``docs`` has ``text`` and
    ``lang`` (null: ``und``); null and empty texts have no words, repeated rows
    count each, other columns are ignored. An empty table gives an empty result.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    words = reliable_checkpoint(docs.mapInArrow(_count_words, "w1 long, lang string, word string, n long")
                                .groupBy("w1", "lang", "word").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    levels = [words.where(F.col("n") >= min_count).select("w1", "n")]
    for size in range(2, LONGEST + 1):
        levels.append(_longer_phrases(docs, levels[-1], size, min_count))
    parts = reduce(DataFrame.unionAll, (
        level.select(F.array(*_columns(k + 1)).alias("words"), F.col("n").alias("f")) for k, level in enumerate(levels)))
    parts = reliable_checkpoint(parts)
    best = _not_covered(_scored(parts))
    named = (best.select("*", F.posexplode("words").alias("at", "w1")).join(words.drop("n"), "w1")
             .groupBy("words", "a", "l", "r", "score", "lang")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
                  .alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                              "n", "score")


def _scored(parts: DataFrame) -> DataFrame:
    """``words``, ``a``, ``l``, ``r`` and ``score`` of every phrase, by its lowest-scoring cut."""
    cuts = parts.where("size(words) > 1").select(
        "words", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    first = parts.select(F.col("words").alias("first"), F.col("f").alias("l"))
    rest = parts.select(F.col("words").alias("rest"), F.col("f").alias("r"))
    scored = (cuts.withColumns({"first": F.expr("slice(words, 1, k)"), "rest": F.expr("slice(words, k + 1, size(words) - k)")})
              .join(first, "first").join(rest, "rest")
              # Decimals, as the product may pass 64 bits.
              .withColumn("score", F.expr("CAST(a AS DECIMAL(20)) * CAST(2000000 AS DECIMAL(7)) div CAST(l + r AS DECIMAL(20))")))
    return (scored.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("words", "a", "cut.l", "cut.r", "cut.score"))


def _not_covered(scored: DataFrame) -> DataFrame:
    """Phrases without a longer one that holds at least 80 % of their occurrences."""
    inside = scored.where("size(words) > 2").select("a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> "
        "transform(sequence(1, size(words) - m + 1), k -> slice(words, k, m))))")).alias("words"))
    most = inside.groupBy("words").agg(F.max("a").alias("held"))
    return scored.join(most, "words", "left").where("held IS NULL OR 100 * held < 80 * a").drop("held")
