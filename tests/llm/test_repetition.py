"""Phrases, repeated lines and periodic runs against plain Python, on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from farebox.llm import periodic_runs, phrase_mining, queries, repeated_lines
from farebox.llm.words import mix

SPACE = " \t\n\x0b\x0c\r"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _phrases(rows, min_count, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            said = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(said)
            counts[lang or "und"].update(tuple(said[k:k + m]) for m in range(1, 5) for k in range(len(said) - m + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        held = Counter()
        for p, a in frequent.items():
            for inside in {p[k:k + m] for m in range(2, len(p)) for k in range(len(p) - m + 1)}:
                held[inside] = max(held[inside], a)
        found = []
        for p, a in frequent.items():
            if 100 * held[p] < 80 * a:
                score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, words[lang], -score


@pytest.fixture(scope="module")
def spoken():
    """Texts of few words, so that phrases repeat; with every kind of piece end, other scripts and capitals."""
    draw = random.Random(5)
    words = ["New", "york", "the", "of", "É", "é", "漢字", "city", "and", "x"]
    ends = [" ", " ", " ", " ", "\t", ", ", ". ", "\n", "\x0b", " ! ", "?", " ; ", ":"]
    rows = [("".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randrange(60))),
             draw.choice(["en", "fr", None])) for _ in range(300)]
    return rows + [(None, "en"), ("", None), (" \n.", "de"), ("new york " * 3000, "en"), ("only once", "es")]


def test_phrases_equal_plain_counts(spark, spoken, monkeypatch):
    docs = spark.createDataFrame([(*r, 1, "w") for r in spoken], "text string, lang string, n int, word string")
    want = sorted(_phrases(spoken, 12, 60))
    assert sorted(map(tuple, phrase_mining.mine_phrases(docs, 12, 60).collect())) == want and len(want) > 100
    assert phrase_mining.mine_phrases(docs.where("false")).count() == 0
    monkeypatch.setattr(phrase_mining, "TRIE_PHRASES", 40)  # several tries give the same counts
    assert sorted(map(tuple, phrase_mining.mine_phrases(docs, 12, 60).collect())) == want


@pytest.mark.parametrize("words, phrases", [(5, 20), (300, 5000), (3000, 60_000)])
def test_trie_accepts_its_phrases_alone(words, phrases):
    draw = np.random.default_rng(1)
    held = np.unique(draw.integers(0, words, (phrases, 2)).astype(np.uint64), axis=0)
    text = draw.integers(0, words + 3, 20_000).astype(np.uint64)
    known = set(map(tuple, held.tolist()))
    got = phrase_mining.accepted(phrase_mining.build_trie(held), text, np.arange(len(text) - 1), 2)
    assert got.tolist() == [k for k in range(len(text) - 1) if (int(text[k]), int(text[k + 1])) in known]


def _without_repeats(rows, min_chars, min_documents):
    def key(line):
        return line.strip(SPACE).translate(FOLD)

    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= min_chars:
                held[key(line)].add(i)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(held.get(key(line), ())) < min_documents or i in (None, max(held[key(line)]))]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("min_chars, min_documents", [(20, 3), (3, 2)])
def test_repeated_lines_stay_in_one_document(spark, min_chars, min_documents):
    shared = "This line stands in every document"
    rows = [(i, f"{shared}\nline {i % 40} that a few documents hold\n\n \t{shared.upper()} \r\nshort") for i in range(300)]
    rows += [(None, shared), (400, None), (401, ""), (402, "\n\n"), (403, shared), (403, shared + "\nmore"),
             (404, "É" * 25 + "\n" + "é" * 25), (405, "É" * 25), (406, " " + "É" * 25),
             (407, "\n".join(f"long text with line {k % 70}" for k in range(9000))), (408, "long text with line 5\n" * 3),
             (409, "x\n" * 130 + "long text with line 5")]
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "doc_id long, text string, at int, keep string")
    got = repeated_lines.drop_repeated_lines(docs, min_chars, min_documents)
    assert Counter(map(tuple, got.collect())) == Counter(_without_repeats(rows, min_chars, min_documents))
    assert repeated_lines.drop_repeated_lines(docs.where("false")).count() == 0


def _runs(words):
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        k = 0
        while k < len(words) - lag:
            end = k
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            if end - k + lag >= max(6, 4 * lag):
                found.setdefault((k, end + lag), lag)
            k = end + 1
    return sorted((a, b - a, lag) for (a, b), lag in found.items())


def _looping(draw, words, size):
    text = [draw.randrange(words) for _ in range(size)]
    for _ in range(draw.randrange(4) if size > 8 else 0):
        begin = draw.randrange(size)
        lag = draw.randint(1, max(1, (size - begin) // draw.randint(3, 6)))
        for k in range(begin, draw.randint(begin, size)):
            text[k] = text[begin + (k - begin) % lag]
    return text


def test_runs_equal_plain_search():
    draw = random.Random(2)
    for _ in range(800):
        words = _looping(draw, draw.choice([1, 2, 3, 60]), draw.randrange(400))
        assert periodic_runs.find_runs(mix(np.array(words, np.uint64) + np.uint64(9)), len(words)) == _runs(words)


def test_run_report_equals_plain_search(spark):
    draw = random.Random(4)
    texts = [" ".join(f"é{w}" for w in _looping(draw, 30, 250)) for _ in range(40)]
    # One text's end and the next one's start would make a run together.
    texts += ["a a a", "a a a", None, "", " \t\n", "x\ty\x0bx  y x y x y\n", " ".join(["loop of words"] * 4000), texts[0]]
    docs = spark.createDataFrame([(k % 45, t, 1, "r") for k, t in enumerate(texts)], "doc_id int, text string, start int, runs string")
    want = Counter()
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 12_000, 3)] if len(words) == 12_000 else _runs(words)
        again = {w for begin, size, lag in runs for w in range(begin + lag, begin + size)}
        best = min(((-size, begin, lag) for begin, size, lag in runs), default=None)
        digests = ("".join(f"{a},{b},{c}\n" for a, b, c in runs), " ".join(w for n, w in enumerate(words) if n not in again))
        want[(k % 45, len(runs), *((best[1], -best[0], best[2], -1000 * best[0] // best[2]) if best else [None] * 4),
              *(hashlib.sha256(d.encode()).hexdigest() for d in digests))] += 1
    assert Counter(map(tuple, queries.run_report(docs).collect())) == want
    assert periodic_runs.periodic_runs(docs.where("false")).count() == 0
