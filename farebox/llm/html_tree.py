"""Main text of web pages by belief propagation on the element tree.

Each element is content or not. What an element looks like (tag, class words,
amount of text, share of links) gives evidence for itself, and content tends
to sit in content, so parents and children inform each other: messages pass
from the leaves to the root and back, which yields every element's exact
marginal. The potentials are frequencies counted on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import product
from math import exp, log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^'">]*(?:(?:"[^"]*"|'[^']*')[^'">]*)*)>|<[!?][^>]*>""",
                  re.DOTALL)
_NAMING = re.compile(r"""(?:^|\s)(class|id|role|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strong sub sup time tt u var wbr".split())
# Opening one of these ends an open element of the same group.
ENDS = {tag: group for group in (("p",), ("li",), ("dt", "dd"), ("option",), ("tr",), ("td", "th")) for tag in group}
BLOCKS_END_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                         "main nav ol p pre section table ul".split())
HOLDERS = frozenset("article aside body div footer form header html main nav ol section table ul dl".split())


class Element(NamedTuple):
    tag: str
    parent: int
    names: tuple[str, ...]
    marked: bool | None


class Page(NamedTuple):
    """Elements in page order (a parent precedes its children) and text pieces (element, text)."""

    elements: list[Element]
    pieces: list[tuple[int, str]]


def read_page(html: str) -> Page:
    """The element tree of a page; missing and stray end tags are repaired, nothing fails."""
    elements, pieces = [Element("html", -1, (), None)], []
    open_at, at = [0], 0
    while True:
        found = _TAG.search(html, at)
        piece = html[at:found.start()] if found else html[at:]
        if piece:
            pieces.append((open_at[-1], piece))
        if not found:
            return Page(elements, pieces)
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            for depth in range(len(open_at) - 1, 0, -1):
                if elements[open_at[depth]].tag == tag:
                    del open_at[depth:]
                    break
                if tag in INLINE and elements[open_at[depth]].tag not in INLINE:
                    break
            continue
        if tag in BLOCKS_END_P:
            _close(elements, open_at, ("p",))
        if tag in ENDS:
            _close(elements, open_at, ENDS[tag])
        names, marked = _names(found[3])
        elements.append(Element(tag, open_at[-1], names, marked))
        if tag in RAW and not (tag == "svg" and found[3].endswith("/")):  # of these only svg can close itself
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not found[3].endswith("/"):
            open_at.append(len(elements) - 1)


def _close(elements: list[Element], open_at: list[int], tags: tuple[str, ...]) -> None:
    for depth in range(len(open_at) - 1, 0, -1):
        tag = elements[open_at[depth]].tag
        if tag in tags:
            del open_at[depth:]
            return
        if tag in HOLDERS:
            return


def _names(attributes: str) -> tuple[tuple[str, ...], bool | None]:
    found = {name.lower(): value.strip("\"'") for name, value in _NAMING.findall(attributes)} if "=" in attributes else {}
    marked = found.pop("data-main", None)
    words = re.findall(r"[a-z]+", " ".join(found.values()).lower())
    return tuple(sorted(set(words))), None if marked is None else marked == "1"


def _features(page: Page) -> list[list[str]]:
    """What each element looks like: tag, name words, size of its text, share of links in it, and whether
    several paragraphs are its own."""
    n = len(page.elements)
    text, linked = [0] * n, [0] * n
    in_link = [False] * n
    for k, e in enumerate(page.elements):
        in_link[k] = e.tag == "a" or (k > 0 and in_link[e.parent])
    for k, piece in page.pieces:
        size = len(piece.strip())
        text[k] += size
        linked[k] += size if in_link[k] else 0
    for k in range(n - 1, 0, -1):
        text[page.elements[k].parent] += text[k]
        linked[page.elements[k].parent] += linked[k]
    paragraphs = Counter(e.parent for e in page.elements if e.tag == "p")
    return [[f"tag {e.tag}", *(f"name {w}" for w in e.names), "paragraphs" if paragraphs[k] > 1 else "no paragraphs",
             "text none" if not text[k] else "links many" if 2 * linked[k] > text[k]
             else "text long" if text[k] > 200 else "text short"]
            for k, e in enumerate(page.elements)]


class Potentials(NamedTuple):
    """Log odds of content for each feature, and log P(child state | parent state)."""

    evidence: dict[str, float]
    given: tuple[tuple[float, float], tuple[float, float]]


def learn_potentials(pages: list[str]) -> Potentials:
    """Frequencies from pages whose elements carry ``data-main="1"`` or ``"0"``; others inherit their parent's."""
    seen = (Counter(), Counter())
    moves = Counter()
    for page in map(read_page, pages):
        state = []
        for k, (element, looks) in enumerate(zip(page.elements, _features(page))):
            state.append(int(element.marked if element.marked is not None else k > 0 and state[element.parent]))
            seen[state[k]].update(looks)
            seen[state[k]]["all"] += 1
            if k:
                moves[state[element.parent], state[k]] += 1
    sizes = [s.pop("all", 0) + 2 for s in seen]
    evidence = {f: log((seen[1][f] + 1) / sizes[1]) - log((seen[0][f] + 1) / sizes[0]) for f in seen[0] | seen[1]}
    given = tuple(tuple(log((moves[a, b] + 1) / (moves[a, 0] + moves[a, 1] + 2)) for b in (0, 1)) for a in (0, 1))
    return Potentials(evidence, given)


def content_marginals(page: Page, potentials: Potentials) -> list[float]:
    """The probability of each element to be content, given the whole page."""
    (p00, p01), (p10, p11) = potentials.given
    own = [sum(potentials.evidence.get(f, 0.0) for f in looks) for looks in _features(page)]
    sent = [0.0] * len(own)
    for k in range(len(own) - 1, 0, -1):  # upward; own[k] already holds its children's messages
        sent[k] = _log_sum(p10, p11 + own[k]) - _log_sum(p00, p01 + own[k])
        own[page.elements[k].parent] += sent[k]
    for k in range(1, len(own)):  # downward; own[parent] is final, less what k itself told it
        rest = own[page.elements[k].parent] - sent[k]
        own[k] += _log_sum(p01, p11 + rest) - _log_sum(p00, p10 + rest)
    return [1 / (1 + exp(-min(max(x, -500.0), 500.0))) for x in own]


def _log_sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + log(1 + exp(low - high))


def main_text(html: str | None, potentials: Potentials) -> str:
    """Text of the content elements: references decoded, white space single, blocks joined by a space."""
    if not html:
        return ""
    page = read_page(html)
    marginals = content_marginals(page, potentials)
    block = []
    for k, e in enumerate(page.elements):
        block.append(block[e.parent] if k and e.tag in INLINE else k)
    out, last = [], None
    for k, piece in page.pieces:
        if marginals[block[k]] >= 0.5:
            if block[k] != last:
                out.append(" ")
            out.append(unescape(piece))
        last = block[k]
    return _SPACE.sub(" ", "".join(out)).strip()


def labelled_pages() -> list[str]:
    """Small made-up pages in common layouts, with their content marked, to learn potentials from."""
    prose = "Plain sentences that tell the reader something, one after another, as an article does. " * 3
    mains = ['<article data-main="1">', '<main data-main="1">', '<div class="content" data-main="1">',
             '<div class="post-body entry" data-main="1">', '<section class="article-text story" data-main="1">',
             '<div data-main="1">', '<table data-main="1">', '']  # the last: directly in the body
    tops = ['<nav data-main="0"><ul class="menu"><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>',
            '<header class="site-header" data-main="0"><a href="/">Site name</a><p>Motto</p></header>',
            '<div class="cookie-notice banner" role="alert" data-main="0"><p>We use cookies.</p></div>']
    inner = ['<div class="ad" data-main="0">Buy this now.</div>',
             '<div class="advert sponsored promo" data-main="0"><p>Sponsored offer</p></div>',
             '<aside class="related" data-main="0"><ul><li><a href="/r">Related story</a></li></ul></aside>',
             '<form class="newsletter subscribe" data-main="0"><label>Mail</label><button>Send</button></form>',
             '<div class="share social" data-main="0"><a href="/s">Share</a></div>']
    ends = ['<footer data-main="0">&copy; 2020 Site name. <a href="/t">Terms</a></footer>',
            '<section class="comments" id="comments" data-main="0"><div class="comment"><p>' + prose + '</p></div></section>',
            '<div class="sidebar widget" data-main="0"><h3>Popular</h3><p>' + prose + '</p></div>']
    def opened(main: str) -> str:
        return main + "<tr><td>" if main.startswith("<table") else main

    return [f"<html><head><title>T</title></head><body{'' if main else ' data-main=1'}>{top}{opened(main)}<h1>Title</h1><p>{prose}</p><h2>Part</h2>"
            f"<p>Short <b>line</b> with <a href='/x'>a link</a>.<br>More.</p><ul><li>{prose}</li></ul>{box}"
            f"<blockquote><p>{prose}</p></blockquote><table><tr><td>Cell</td></tr></table>"
            f"{f'</{main[1:].split()[0]}>' if main else ''}{box}{end}</body></html>"
            for main, top, box, end in product(mains, tops, inner, ends)]


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row's whole ``html``.

    ``labelled`` are pages to learn from (``data-main`` on elements); left out,
    the built-in examples are used. A null or empty page has an empty text.
    Other columns are ignored, repeated rows are read each, no rows give none.
    """
    potentials = learn_potentials(labelled or labelled_pages())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                texts = [main_text(html.as_py(), potentials) for html in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                    ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string")
