"""Token ids in length-limited canonical Huffman code.

A folder holds two Parquet tables: ``codebook`` (the code length of every id;
canonical codes follow from the lengths) and ``blocks``. A block is the code
of some consecutive texts, decodable on its own; the bit offset of every
``CHECKPOINT``-th id is stored with it, so a reader decodes all stretches
between checkpoints side by side, one table look-up per id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tokens import id_type, ordered_ids, read_definition, word_encoder
from farebox.llm.words import list_array

MAX_BITS = 20
CHECKPOINT = 256
BLOCK_IDS = 1 << 18
BLOCK_SCHEMA = ("first_start long, doc_ids array<long>, counts array<long>, "
                "checkpoints array<long>, code binary")


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code length of each symbol (0 where the count is 0), at most ``limit`` bits.

    Package-merge: at each of ``limit`` levels, symbols and pairs from the level
    below are merged by weight; a symbol's length is the number of levels at
    which the cheapest selection holds it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes of more than {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        by_weight = np.argsort(merged, kind="stable")
        levels.append(by_weight < len(weights))
        merged = merged[by_weight]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(order) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:take].sum())
        lengths[order[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


class Codebook(NamedTuple):
    """Canonical codes from code lengths, and the table that decodes ``MAX_BITS`` bits at once."""

    lengths: np.ndarray
    codes: np.ndarray
    symbol_at: np.ndarray
    length_at: np.ndarray


def canonical_codebook(lengths: np.ndarray) -> Codebook:
    """Codes in order of length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (MAX_BITS - lengths[order])
    begins = np.cumsum(spans) - spans
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = begins >> (MAX_BITS - lengths[order])
    symbol_at, length_at = np.zeros(1 << MAX_BITS, np.uint32), np.zeros(1 << MAX_BITS, np.uint8)
    symbol_at[:spans.sum()] = np.repeat(order, spans)
    length_at[:spans.sum()] = np.repeat(lengths[order], spans)
    return Codebook(lengths, codes, symbol_at, length_at)


def encode_block(ids: np.ndarray, book: Codebook) -> tuple[np.ndarray, bytes]:
    """Bit offsets of every ``CHECKPOINT``-th id, and the code."""
    lengths = book.lengths[ids]
    ends = np.cumsum(lengths)
    begins = ends - lengths
    word, past = begins >> 6, (begins & 63) + lengths - 64
    codes = book.codes[ids]
    here = np.where(past > 0, codes >> np.maximum(past, 0).astype(np.uint64),
                    codes << np.maximum(-past, 0).astype(np.uint64))
    out = np.zeros(int(ends[-1] >> 6) + 2, np.uint64)
    heads = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[heads]] = np.bitwise_or.reduceat(here, heads)
    split = np.flatnonzero(past > 0)
    out[word[split] + 1] |= codes[split] << (64 - past[split]).astype(np.uint64)
    return begins[::CHECKPOINT], out.astype(">u8").tobytes()


def decode_block(count: int, checkpoints: np.ndarray, code: bytes, book: Codebook) -> np.ndarray:
    """The ``count`` ids of a block."""
    padded = np.frombuffer(code + bytes(CHECKPOINT * MAX_BITS // 8 + 8), np.uint8).astype(np.uint32)
    windows = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    at = checkpoints.copy()
    ids = np.empty((CHECKPOINT, len(at)), np.uint32)
    for step in range(min(CHECKPOINT, count)):
        bits = windows[at >> 3] >> (32 - MAX_BITS - (at & 7)).astype(np.uint32) & ((1 << MAX_BITS) - 1)
        ids[step] = book.symbol_at[bits]
        at += book.length_at[bits]
    return ids.T.reshape(-1)[:count]


def write_ids(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1) -> None:
    """Encode every text of ``docs`` in ascending ``doc_id`` order and write the code to ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text is
    its ids plus ``end_id``; a null or empty text is ``end_id`` alone. Rows with
    an equal ``doc_id`` follow each other by text, a null ``doc_id`` comes first.
    An empty table gives empty files. Counts cover all ids of the table.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    definition = read_definition(tokenizer_file)
    kind = id_type(definition)
    laid = ordered_ids(docs, ["doc_id", "text"], word_encoder, definition, end_id, kind)

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.column("ids"):
                found = np.bincount(np.frombuffer(row.as_buffer(), kind), minlength=len(counts))
                found[:len(counts)] += counts
                counts = found
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    found = (laid.select("ids").mapInArrow(count_ids, "id long, n long")
             .groupBy("id").agg(F.sum("n").alias("n")).collect())  # at most one row per vocabulary entry
    counts = np.zeros(max((r.id for r in found), default=-1) + 1, np.int64)
    for r in found:
        counts[r.id] = r.n
    lengths = code_lengths(counts)
    docs.sparkSession.createDataFrame(
        [(i, int(n)) for i, n in enumerate(lengths) if n], "id long, bits int").coalesce(1).write.parquet(
        f"{folder}/codebook")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = canonical_codebook(lengths)

        def block(rows: list) -> pa.RecordBatch:
            ids = np.concatenate([np.frombuffer(r["ids"].as_buffer(), kind) for r in rows])
            checkpoints, code = encode_block(ids, book)
            return pa.RecordBatch.from_arrays(
                [pa.array([rows[0]["start"].as_py()]),
                 pa.array([[r["doc_id"].as_py() for r in rows]], pa.list_(pa.int64())),
                 pa.array([[r["n_tokens"].as_py() for r in rows]], pa.list_(pa.int64())),
                 list_array([checkpoints], pa.int64()), pa.array([code])],
                ["first_start", "doc_ids", "counts", "checkpoints", "code"])

        rows, size, due = [], 0, None
        for batch in batches:
            names = batch.schema.names
            for values in zip(*batch.columns):
                row = dict(zip(names, values))
                start = row["start"].as_py()
                if rows and (start != due or size >= BLOCK_IDS):
                    yield block(rows)
                    rows, size = [], 0
                rows.append(row)
                size += row["n_tokens"].as_py()
                due = start + row["n_tokens"].as_py()
        if rows:
            yield block(rows)

    laid.select("doc_id", "start", "n_tokens", "ids").mapInArrow(encode, BLOCK_SCHEMA).write.parquet(
        f"{folder}/blocks")


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all texts before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit) of every text in a folder of ``write_ids``."""
    bits = spark.read.parquet(f"{folder}/codebook").collect()
    lengths = np.zeros(max((r.id for r in bits), default=-1) + 1, np.int64)
    for r in bits:
        lengths[r.id] = r.bits

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = canonical_codebook(lengths)
        for batch in batches:
            for first, docs, counts, checkpoints, code in zip(*batch.columns):
                counts = counts.values.to_numpy()
                ends = np.cumsum(counts)
                ids = decode_block(int(ends[-1]), checkpoints.values.to_numpy(), code.as_py(), book)
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(first.as_py() + ends - counts), pa.array(counts),
                     pa.array([raw[4 * a:4 * b] for a, b in zip(ends - counts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")
