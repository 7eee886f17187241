"""Vectorised words and word hashes of Arrow text columns.

A word is a run of bytes outside space and 0x09-0x0D. All functions work on
the raw UTF-8 buffer of a column, a bounded slice of rows at a time, so a
batch of long texts never needs more than a few arrays of that slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
SHINGLE_WORDS = 5

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit values (every input bit reaches every output bit)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    steps = np.full(n, _U(base))
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class WordSlice(NamedTuple):
    """Words of the rows ``first``..``last`` of a column: row ``first + i`` owns the
    words ``bounds[i]:bounds[i + 1]``, word ``j`` the bytes ``starts[j]:ends[j]``."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, bytes, row offsets into them) of bounded slices; a null is an empty text."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, raw[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_slices(column: pa.Array, is_word: np.ndarray = _IS_WORD) -> Iterator[WordSlice]:
    """The words of every row of a text column, slice by slice; ``is_word`` tells for each byte if it belongs to one."""
    for first, last, data, rows in text_slices(column):
        inside = is_word[data]
        before = np.concatenate([[False], inside[:-1]]) if len(data) else inside.copy()
        after = np.concatenate([inside[1:], [False]]) if len(data) else inside.copy()
        edges = rows[(rows > 0) & (rows < len(data))]
        before[edges] = False
        after[edges - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        yield WordSlice(first, last, data, starts, ends, np.searchsorted(starts, rows))


def word_hashes(words: WordSlice, fold_case: bool) -> np.ndarray:
    """A 64-bit hash of each word; ``fold_case`` treats A-Z as a-z."""
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[words.data]
    codes *= _powers(_BASE, len(codes))
    sums = np.concatenate([[_U(0)], np.cumsum(codes, dtype=np.uint64)])
    return mix((sums[words.ends] - sums[words.starts]) * _powers(_BASE_INVERSE, len(codes))[words.starts])


def window_hashes(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """For each start ``i``, one hash of the words ``i + o`` for ``o`` in ``offsets``."""
    n = len(hashes) - offsets[-1]
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, _U(len(offsets)), np.uint64)
    for k, o in enumerate(offsets):
        total = total * _U(_BASE) + hashes[o:o + n] * _U(2 * k + 1)
    return mix(total)


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its ``size``-word shingles, A-Z folded.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words (or a null) has none.
    """
    for words in word_slices(column):
        hashes = word_hashes(words, fold_case=True)
        windows = window_hashes(hashes, tuple(range(size)))
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            if b - a >= size:
                yield np.unique(windows[a:b - size + 1])
            elif b > a:
                yield window_hashes(hashes[a:b], tuple(range(b - a)))
            else:
                yield hashes[:0]


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one numpy array per row."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
