"""Benchmark passages in a corpus, found although some of their words were changed.

A spaced seed is a mask over a stretch of words that ignores some positions.
Every stretch of the benchmark and of the corpus is hashed under a few masks;
a common hash points to a place where the texts may overlap, and the words
around it are then compared one by one. An item counts as present where a
stretch of ``STRETCH`` words (or the whole item, if shorter) agrees in at
least 80 % of its words; words cut off by the edge of a text count as changed.
Items of fewer than ``LEAST_WORDS`` words must be there word for word.

The corpus is read once per block of benchmark texts; a block is small
enough to travel with each task, whatever the size of the benchmark. Of
several blocks, each one's matches are stored before the next is fetched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import WordSlice, window_hashes, word_hashes, word_slices
from farebox.session import reliable_checkpoint

# Word positions that count; the others may differ. Together they hit every stretch of 8 to 20 words
# that agrees in 80 % of them, wherever the changed words are.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 6, 8), (0, 1, 2, 6, 7, 8), (0, 3, 4, 5, 8, 9),
         (0, 1, 2, 5, 6, 7), (0, 1, 3, 5, 7, 8))
STRETCH = 20
LEAST_WORDS = 8
AGREEMENT = 0.8
BLOCK_ITEMS = 20_000
BLOCK_BYTES = 8 << 20
TABLE_BITS = 22
FOUND_SCHEMA = "doc_id long, item_id long, first_word long, n_words long, n_equal long"


class SeedIndex:
    """Word hashes of benchmark items, and the places of each seed hash in them."""

    def __init__(self, items: pa.Array, ids: np.ndarray):
        parts, lengths = [], []
        for words in word_slices(items):
            parts.append(word_hashes(words, fold_case=True))
            lengths.append(np.diff(words.bounds))
        self.ids = ids
        self.words = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        lengths = np.concatenate(lengths) if lengths else np.zeros(0, np.int64)
        self.ends = np.cumsum(lengths)
        self.begins = self.ends - lengths
        item = np.repeat(np.arange(len(lengths)), lengths)
        seeds, places = [], []
        for mask in MASKS:
            hashes = window_hashes(self.words, mask)
            at = np.arange(len(hashes))
            whole = (item[at] == item[at + mask[-1]]) & (lengths[item[at]] >= LEAST_WORDS)
            seeds.append(hashes[whole])
            places.append(at[whole])
        seeds, places = np.concatenate(seeds), np.concatenate(places)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.places = seeds[order], places[order]
        self.item = item
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[(self.seeds >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True
        self.short = {}
        for size in range(1, LEAST_WORDS):
            short = np.flatnonzero(lengths == size)
            if len(short):
                keys = window_hashes(self.words, tuple(range(size)))[self.begins[short]]
                order = np.argsort(keys, kind="stable")
                self.short[size] = keys[order], short[order]

    def search(self, words: WordSlice) -> dict[tuple[int, int], tuple[int, int, int]]:
        """The best agreeing stretch (equal words, first word, words) for each (row, item) found."""
        hashes = word_hashes(words, fold_case=True)
        row_of = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        diagonals = []
        for mask in MASKS:
            seeds = window_hashes(hashes, mask)
            at = np.flatnonzero(self.known[(seeds >> np.uint64(64 - TABLE_BITS)).astype(np.int64)])
            low, high = (np.searchsorted(self.seeds, seeds[at], side) for side in ("left", "right"))
            at, low, high = (x[high > low] for x in (at, low, high))
            counts = high - low
            hits = np.repeat(at, counts)
            spots = self.places[np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
            same_row = row_of[hits] == row_of[hits + mask[-1]]
            diagonals.append(np.stack([row_of[hits], self.item[spots], hits - spots], 1)[same_row])
        found = self._search_short(hashes, row_of, words.bounds)
        for row, item, shift in np.unique(np.concatenate(diagonals), axis=0).tolist():
            begin = max(self.begins[item], words.bounds[row] - shift)
            end = min(self.ends[item], words.bounds[row + 1] - shift)
            need = min(STRETCH, int(self.ends[item] - self.begins[item]))
            size = min(need, int(end - begin))
            equal = np.cumsum(np.concatenate([[0], self.words[begin:end] == hashes[begin + shift:end + shift]]))
            inside = equal[size:] - equal[:-size]
            best = int(inside.argmax())
            if inside[best] >= AGREEMENT * need:
                place = (int(inside[best]), int(begin + shift + best - words.bounds[row]), size)
                found[row, item] = max(found.get((row, item), place), place)
        return found

    def _search_short(self, hashes: np.ndarray, row_of: np.ndarray,
                      bounds: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """The first place of each item of fewer than ``LEAST_WORDS`` words in each row, as ``search`` returns it."""
        found = {}
        for size, (keys, items) in self.short.items():
            windows = window_hashes(hashes, tuple(range(size)))
            low, high = (np.searchsorted(keys, windows, side) for side in ("left", "right"))
            at = np.flatnonzero(high > low)
            at = at[row_of[at] == row_of[at + size - 1]]
            _, first = np.unique(row_of[at] * len(keys) + low[at], return_index=True)
            for k in at[first].tolist():
                row = int(row_of[k])
                for item in items[low[k]:high[k]].tolist():
                    found[row, item] = size, int(k - bounds[row]), size
        return found


def telling_items(benchmark: DataFrame) -> DataFrame:
    """Items of at least ``LEAST_WORDS`` words; shorter ones also stand in texts that never saw the benchmark."""
    return benchmark.where(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= LEAST_WORDS)


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where rows of ``docs`` hold items of ``benchmark``: one row per ``doc_id`` and ``item_id``.

    Also returns ``first_word``, ``n_words`` and ``n_equal`` of the stretch that
    agrees best, as far as it lies in the text. Words are compared in lower
    case. Items of fewer than ``LEAST_WORDS`` words are found where all their
    words follow each other; ``telling_items`` leaves them out. Null and empty
    texts hold nothing. Other columns are ignored, repeated rows are searched
    each, and an empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    items = reliable_checkpoint(benchmark.select(F.col("item_id").cast("long").alias("item_id"),
                                                 F.lower("text").alias("text"))
                                .where("text IS NOT NULL"))
    found = spark.createDataFrame([], FOUND_SCHEMA)
    count, size = items.agg(F.count("text"), F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()
    blocks = max(-(-count // BLOCK_ITEMS), -(-size // BLOCK_BYTES))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        matches = docs.mapInArrow(_searcher(rows), FOUND_SCHEMA)
        found = found.unionAll(matches if blocks == 1 else reliable_checkpoint(matches))
    return found


def _searcher(rows: pa.Table):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = rows.column("text").combine_chunks()
        index = SeedIndex(texts, rows.column("item_id").to_numpy())
        for batch in batches:
            ids = batch.column("doc_id")
            for words in word_slices(batch.column("text")):
                found = index.search(words)
                if found:
                    yield pa.RecordBatch.from_pylist(
                        [{"doc_id": ids[words.first + row].as_py(), "item_id": int(index.ids[item]),
                          "first_word": first, "n_words": size, "n_equal": equal}
                         for (row, item), (equal, first, size) in found.items()],
                        pa.schema([(n, pa.int64()) for n in ("doc_id", "item_id", "first_word", "n_words", "n_equal")]))

    return search
