"""Stretches of text that repeat with a period, such as a looping sentence.

A run is a stretch of words that repeats with smallest period ``q`` at least
four times over and cannot be made longer. Periods of a few words are found by
comparing the text with itself at each such lag. Longer ones are found at
scales of 16, 32, 64 ... words: a scale hashes all blocks of its size and keeps
the smallest hash of every window (the minimizer). Windows a period apart
inside a run hold the same blocks, so equal neighbouring minimizers give the
period and a place to extend from. Work per scale is linear in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import mix, word_hashes, word_slices

LEAST_TURNS = 4
LEAST_WORDS = 6
SHORT_LAGS = 8
_U = np.uint64
RUN_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def sliding(best: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``size`` consecutive values, from the bests of ever longer stretches."""
    done = 1
    while done < size:
        step = min(done, size - done)
        x = best(x[:-step], x[step:])
        done += step
    return x


def minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the values that are the smallest of some ``window`` consecutive ones."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    around = np.zeros(len(hashes) + window - 1, hashes.dtype)
    around[window - 1:len(hashes)] = sliding(np.minimum, hashes, window)
    return np.flatnonzero(sliding(np.maximum, around, window) == hashes)


def _at_lag(words: np.ndarray, lag: int) -> Iterator[tuple[int, int]]:
    """Bounds of the runs that repeat after ``lag`` words."""
    equal = np.flatnonzero(words[lag:] == words[:-lag])
    if len(equal):
        cuts = np.flatnonzero(np.diff(equal) > 1)
        firsts, lasts = equal[np.concatenate([[0], cuts + 1])], equal[np.concatenate([cuts, [len(equal) - 1]])]
        long = lasts - firsts + 1 + lag >= max(LEAST_WORDS, LEAST_TURNS * lag)
        yield from zip(firsts[long].tolist(), (lasts[long] + 1 + lag).tolist())


def _extended(words: np.ndarray, begin: int, end: int, lag: int) -> tuple[int, int]:
    """The whole stretch of period ``lag`` around ``begin:end``."""
    step = lag
    while begin:
        low = max(begin - step, 0)
        differ = np.flatnonzero(words[low:begin] != words[low + lag:begin + lag])
        begin, step = (low, 2 * step) if not len(differ) else (low + int(differ[-1]) + 1, step)
        if len(differ):
            break
    step = lag
    while end < len(words):
        high = min(end + step, len(words))
        differ = np.flatnonzero(words[end:high] != words[end - lag:high - lag])
        end, step = (high, 2 * step) if not len(differ) else (end + int(differ[0]), step)
        if len(differ):
            break
    return begin, end


def _seeds(blocks: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """Begin, end and lag of stretches whose period is over half of ``scale`` and at most ``scale`` words.

    ``blocks`` are the hashes of the ``scale`` words from each place on. Blocks
    at least a period long are equal inside a run only a whole number of periods apart.
    """
    window = scale // 2
    places = minimizers(blocks, window)
    order = np.argsort(blocks[places], kind="stable")
    places, hashes = places[order], blocks[places[order]]
    lags = np.diff(places)
    pairs = np.flatnonzero((hashes[1:] == hashes[:-1]) & (lags > window) & (lags <= scale))
    order = np.lexsort((places[pairs], lags[pairs]))
    begins, lags = places[pairs][order], lags[pairs][order]
    if len(begins):
        new = np.flatnonzero((np.diff(lags) != 0) | (np.diff(begins) > scale)) + 1
        firsts, lasts = np.concatenate([[0], new]), np.concatenate([new, [len(begins)]]) - 1
        ends, lags = begins[lasts] + lags[lasts] + scale, lags[firsts]
        # A seed misses less than a window at either end of its run.
        enough = ends - begins[firsts] + 2 * window > LEAST_TURNS * lags
        yield from zip(begins[firsts][enough].tolist(), ends[enough].tolist(), lags[enough].tolist())


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """Begin, length and smallest period of every run in a sequence of word hashes, by begin and period.

    ``longest`` is the most words that a run could span, such as those of the longest text in the sequence.
    """
    found: dict[tuple[int, int], int] = {}  # the smallest lag comes first and stays
    for lag in range(1, min(SHORT_LAGS, len(words) - 1) + 1):
        for bounds in _at_lag(words, lag):
            found.setdefault(bounds, lag)
    scale, blocks = 1, words
    while LEAST_TURNS * (scale // 2 + 1) <= longest:
        if scale > SHORT_LAGS:
            for begin, end, lag in _seeds(blocks, scale):
                begin, end = _extended(words, begin, end, lag)
                if end - begin >= LEAST_TURNS * lag:
                    found.setdefault((begin, end), lag)
        if len(blocks) <= scale:
            break
        blocks = mix(blocks[:-scale] * _U(3) + blocks[scale:])
        scale *= 2
    return sorted((begin, end - begin, lag) for (begin, end), lag in found.items())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        texts = batch.column("text")
        for words in word_slices(texts):
            sizes = np.diff(words.bounds)
            # One sequence for all rows, a value of its own after each, so that no run leaves its row.
            rows = np.arange(len(sizes))
            begins = words.bounds[:-1] + rows
            sequence = np.insert(word_hashes(words, fold_case=False), words.bounds[1:],
                                 mix(rows.astype(np.uint64) + _U(1 << 63)))
            runs: list[list[dict]] = [[] for _ in rows]
            for begin, length, period in find_runs(sequence, int(sizes.max(initial=0))):
                row = int(np.searchsorted(begins, begin, "right")) - 1
                runs[row].append({"start": begin - int(begins[row]), "length": length, "period": period})
            kept = []
            for row in rows.tolist():
                said = (texts[words.first + row].as_py() or "").encode().split()
                if runs[row]:
                    keep = np.ones(len(said), bool)
                    for run in runs[row]:
                        keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
                    said = [said[k] for k in np.flatnonzero(keep).tolist()]
                kept.append(b" ".join(said).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[words.first:words.last], pa.array(sizes), pa.array(runs, kind),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "runs", "text"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``text`` without repetition, for every row of ``docs``.

    Words are runs of characters outside space and 0x09-0x0D, numbered from 0. A
    run has at least six words and four periods; ``runs`` are sorted by start,
    then period. ``text`` has its words joined by one space, without those that
    any run holds after its first period. Null and empty texts have no words and
    an empty text; repeated rows are described each; other columns are ignored. A
    task needs about 100 bytes of memory per word of its longest text.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_describe, RUN_SCHEMA)
