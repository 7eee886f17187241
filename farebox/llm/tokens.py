"""Token ids of whole texts, from public tokenizer files."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import reliable_checkpoint

CACHED_PIECES = 600_000
_LATIN_PIECE = re.compile(r"[!-~\xc0-\xd6\xd8-\xf6\xf8-\xff]*").fullmatch
_LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\xff]+|[0-9]|[^a-z0-9\xdf-\xf6\xf8-\xff]+").findall
# Byte-level vocabularies write bytes that are no printable character as letters from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {b: 0x100 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
BYTE_PAIR_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """A tokenizer file as text, to travel with a task (a few MB whatever the corpus)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def special_tokens(definition: str) -> dict[str, int]:
    """Names and ids of the tokens that a tokenizer file adds to its vocabulary."""
    return {token["content"]: token["id"] for token in json.loads(definition)["added_tokens"]}


def id_type(definition: str) -> str:
    """The smallest little-endian unsigned type that holds every id of a tokenizer file."""
    largest = max([*json.loads(definition)["model"]["vocab"].values(), *special_tokens(definition).values()])
    return "<u2" if largest < 1 << 16 else "<u4"


def _word_merger(definition: str) -> Callable[[str], list]:
    """Merges a single word under a byte-pair vocabulary, with nothing kept: the model's own
    store of words costs more than it saves where each word comes only once."""
    from tokenizers.models import BPE

    options = {k: v for k, v in json.loads(definition)["model"].items() if k != "type" and v is not None}
    pairs = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in options.pop("merges")]
    return BPE(merges=pairs, cache_capacity=0, **options).tokenize


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> Callable[[str | None], np.ndarray]:
    """Ids of a text (null: empty) under a ``tokenizers`` vocabulary that drops white space.

    No token of such a vocabulary crosses a space, so the ids of a text are
    those of its space-separated pieces in order. The ids of pieces seen
    before are kept and only new pieces reach the tokenizer. Pieces of Latin
    letters, digits and marks need no Unicode normalisation: they are cut into
    words here and only new words are merged. The name of a special token
    inside a text is that token, as the library has it.

    The encoder last made is kept, so tasks that follow each other in one Python
    process share what it has learned, at most ``CACHED_PIECES`` pieces and as many words.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    merge = _word_merger(definition)
    special = list(special_tokens(definition))
    written = [i.to_bytes(4, "little") for i in range(max(tokenizer.get_vocab().values()) + 1)]
    known: dict[str, bytes] = {}
    merged: dict[str, bytes] = {}

    def latin(piece: str) -> bytes:
        found = b""
        lower = piece.lower()
        for word in (lower,) if lower.isalpha() else _LATIN_WORDS(lower):
            ids = merged.get(word)
            if ids is None:
                letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
                ids = merged[word] = b"".join([written[token.id] for token in merge(letters)])
            found += ids
        return found

    def learn(pieces: list[str]) -> None:
        others = []
        together = " ".join(pieces)
        named = [name for name in special if name in together]
        for piece in pieces:
            if _LATIN_PIECE(piece) and not (named and any(name in piece for name in named)):
                known[piece] = latin(piece)
            else:
                others.append(piece)
        for piece, found in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[piece] = np.array(found.ids, "<u4").tobytes()

    def encode(text: str | None) -> np.ndarray:
        pieces = (text or "").replace("\n", " ").split(" ")
        new = set(pieces).difference(known)
        if new:
            if len(known) + len(new) > CACHED_PIECES:
                known.clear()
                if len(merged) > CACHED_PIECES:
                    merged.clear()
                new = set(pieces)
            learn(list(new))
        return np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.uint32)

    return encode


def byte_pair_encoder(definition: str) -> Callable[[str | None], np.ndarray]:
    """Ids of a text (null: empty) under a byte-level ``tokenizers`` vocabulary without normalisation.

    tiktoken does the merging, which is faster and gives the same ids: in such a
    vocabulary ids rise in the order of merging. Names of special tokens inside
    a text are those tokens, as the ``tokenizers`` library has it.
    """
    import tiktoken

    special = special_tokens(definition)
    byte_of = {chr(_BYTE_LETTERS.get(b, b)): b for b in range(256)}
    ranks = {bytes(map(byte_of.__getitem__, token)): i
             for token, i in json.loads(definition)["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("corpus", pat_str=BYTE_PAIR_WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str | None) -> np.ndarray:
        text = text or ""
        found = (encoding.encode(text, allowed_special="all") if any(name in text for name in special)
                 else encoding.encode_ordinary(text))
        return np.array(found, np.uint32)

    return encode


def ordered_ids(docs: DataFrame, order: list[str], encoder: Callable[[str], Callable], definition: str,
                end_id: int, kind: str = "<u4") -> DataFrame:
    """The ids of every row's ``text`` followed by ``end_id``, laid end to end in ``order``.

    ``docs`` has ``doc_id``, ``text`` and the columns ``order``, which must tell
    all rows apart for a repeatable order. Returns ``doc_id``, ``start`` (ids
    before the row's, over the whole table), ``part``, ``n_tokens`` and ``ids``
    (of the type ``kind``, little-endian unsigned 32-bit), stored, so each text is encoded once.
    Range partitions keep the order; only their totals pass through the driver.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(definition)
        end = np.array([end_id], kind).tobytes()
        before = 0
        for batch in batches:
            texts = batch.column("text")
            for first in range(0, len(texts), 256):
                rows = [to_ids(t.as_py()).astype(kind).tobytes() + end for t in texts[first:first + 256]]
                counts = np.array([len(r) // np.dtype(kind).itemsize for r in rows], np.int64)
                after = before + np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:first + 256], pa.array(after - counts), pa.array(counts),
                     pa.array(rows, pa.binary())], ["doc_id", "offset", "n_tokens", "ids"])
                before = int(after[-1])

    spread = docs.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    stored = reliable_checkpoint(
        spread.mapInArrow(encode, "doc_id long, offset long, n_tokens long, ids binary")
        .withColumn("part", F.spark_partition_id()))
    totals = sorted(stored.groupBy("part").agg(F.sum("n_tokens")).collect())
    starts = accumulate((total for _, total in totals), initial=0)
    bases = stored.sparkSession.createDataFrame(
        [(part, start) for (part, _), start in zip(totals, starts)], "part int, base long")
    return stored.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "part", "n_tokens", "ids")
