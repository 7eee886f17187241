"""Packing texts into fixed-length token sequences along a space-filling curve.

Each text's hashed word counts are projected to a few dimensions; the Hilbert
index of that point orders the texts, so neighbours on the curve use similar
words. Laying the texts end to end in that order and cutting every
``length`` ids gives sequences of related texts with padding only in the last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tokens import byte_pair_encoder, ordered_ids, read_definition
from farebox.llm.words import word_hashes, word_slices

DIMENSIONS = 4
BITS = 12


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``points`` (integers below ``2**bits``).

    Works from the highest bit down: the bits of a level name a cell in Gray
    code order, and the cell's place decides how the axes below it are
    reflected and exchanged.
    """
    axes = points.astype(np.int64).T.copy()
    n = len(axes)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for k in range(n):
            high = (axes[k] >> level) & 1 == 1
            swapped = np.where(high, 0, (axes[0] ^ axes[k]) & below)
            axes[0] ^= np.where(high, below, swapped)
            axes[k] ^= swapped
    for k in range(1, n):
        axes[k] ^= axes[k - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[n - 1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flips
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for k in range(n):
            index = (index << 1) | ((axes[k] >> level) & 1)
    return index


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shifts = np.arange(DIMENSIONS, dtype=np.uint64)
    for batch in batches:
        keys = []
        for words in word_slices(batch.column("text")):
            hashes = word_hashes(words, fold_case=True)
            signs = ((hashes[:, None] >> shifts) & np.uint64(1)).astype(np.int64) * 2 - 1
            sums = np.concatenate([np.zeros((1, DIMENSIONS), np.int64), np.cumsum(signs, axis=0)])
            counts = np.maximum(np.diff(words.bounds), 1)[:, None]
            means = (sums[words.bounds[1:]] - sums[words.bounds[:-1]]) / counts
            keys.append(hilbert_index(np.minimum((means + 1) * (1 << BITS - 1), (1 << BITS) - 1)))
        key = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text"), pa.array(key, pa.int64())],
            ["doc_id", "text", "curve_key"])


def pack_along_curve(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Sequences of ``length`` ids holding every text of ``docs`` (``doc_id``, ``text``).

    A text is its ids plus ``end_id``; a null or empty text is ``end_id`` alone.
    Returns one row per piece of a text: ``doc_id``, ``start`` (the text's ids
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (the piece's place in its sequence) and ``ids`` (little-endian unsigned
    32-bit). Sequences are full except the last. Other columns are ignored;
    rows with an equal or null ``doc_id`` are packed each. No rows give none.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _with_keys, "doc_id long, text string, curve_key long")
    laid = ordered_ids(keyed, ["curve_key", "doc_id", "text"], byte_pair_encoder, read_definition(tokenizer_file), end_id)
    first, last = F.expr(f"start div {length}"), F.expr(f"(start + n_tokens - 1) div {length}")
    pieces = laid.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    begin = F.greatest("start", F.col("sequence_id") * length)
    end = F.least(F.col("start") + F.col("n_tokens"), (F.col("sequence_id") + 1) * length)
    return pieces.withColumns({"begin": begin, "size": end - begin}).select(
        "doc_id", (F.col("begin") - F.col("start")).alias("start"), F.col("size").alias("length"),
        F.col("n_tokens").alias("doc_tokens"), "sequence_id",
        (F.col("begin") - F.col("sequence_id") * length).alias("offset"),
        F.expr("substring(ids, int(4 * (begin - start) + 1), int(4 * size))").alias("ids"))
