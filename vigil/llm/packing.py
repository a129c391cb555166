"""Packing documents into fixed-length token sequences along a space-filling curve.

Each document's hashed token counts are projected to three dimensions, and its
place on a Hilbert curve through that space is its sort key. Neighbours on the
curve resemble each other, and neighbours are packed together.

Long documents are cut into full sequences; what remains of each document is
fitted whole, best fit first, among its neighbours. Only lengths and keys are
sorted and shuffled for this, not tokens.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm.common import held_by_worker, in_small_batches, stored
from vigil.llm.token_counts import SETTLED, PairMerger

SEQUENCE_TOKENS = 4096
# Pieces that are packed together: neighbours on the curve.
NEIGHBOURS = 8192
_BUCKETS, _DIMENSIONS, _CURVE_BITS = 256, 3, 10
_REMEMBERED_WORDS = 150_000
_DOCUMENTS_AT_ONCE = 64
# Stands between words while they are encoded; no token has this id.
_BREAK = b"\xff\xff\xff\xff"
_PIECES_TYPE = "struct<curve: long, doc_tokens: long, pieces: array<binary>>"


class WordIds:
    """Token ids of texts, for vocabularies that ignore case and drop white space.

    White space then always ends a token, so a text's ids are those of its words
    in turn. Words met before are looked up; new ones are merged together. Words
    that Unicode versions may read differently, and those with special tokens, go
    to the ``tokenizers`` library.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.merger = PairMerger(definition)
        pattern = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.cut = regex.compile(f"\n|{pattern}")
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"\n": _BREAK}

    def texts(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian 32-bit numbers."""
        # Special tokens are written in lower case and must not appear by lowering.
        words = [(t if b"<|" in t else t.lower()).split() for t in texts]
        new = set().union(*words).difference(self.words)
        if len(self.words) + len(new) > _REMEMBERED_WORDS:
            self.words, self.parts, new = {}, {"\n": _BREAK}, set().union(*words)
        self._learn(list(new))
        return [b"".join(map(self.words.__getitem__, ws)) for ws in words]

    def _learn(self, words: list[bytes]) -> None:
        lines = b"\n".join(words)
        text = lines.decode()
        if b"<|" in lines or "Σ" in text or not SETTLED.fullmatch(text):
            odd = {w for w in words if b"<|" in w or "Σ" in (word := w.decode()) or not SETTLED.fullmatch(word)}
            self.words |= {w: np.array(self.library.encode(w.decode(), add_special_tokens=False).ids, "<u4").tobytes() for w in odd}
            words = [w for w in words if w not in odd]
            text = b"\n".join(words).decode()
        if not words:
            return
        parts = self.cut.findall(normalize("NFC", text).lower())
        new = list(set(parts).difference(self.parts))
        if new:
            ids, counts = self.merger.merge([p.encode() for p in new])
            ids, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
            self.parts.update(zip(new, map(ids.__getitem__, map(slice, [0, *ends], ends))))
        self.words.update(zip(words, b"".join(map(self.parts.__getitem__, parts)).split(_BREAK)))


def hilbert_keys(points: np.ndarray, bits: int = _CURVE_BITS) -> np.ndarray:
    """Places on the Hilbert curve of integer ``points`` (row, dimension), each below 2**``bits``."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(n):
            turned = (x[i] >> b) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """A Hilbert key for each array of token ids."""
    directions = np.random.default_rng(0).normal(size=(_BUCKETS, _DIMENSIONS))
    hashed = np.array([np.bincount((ids * np.uint32(2654435761)) >> np.uint32(24), minlength=_BUCKETS) for ids in documents], float).reshape(-1, _BUCKETS)
    hashed /= np.maximum(np.linalg.norm(hashed, axis=1, keepdims=True), 1)
    cells = (np.tanh(0.8 * (hashed @ directions)) + 1) / 2 * (1 << _CURVE_BITS)
    return hilbert_keys(cells.astype(np.int64).clip(0, (1 << _CURVE_BITS) - 1))


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of every document, cut every ``length`` tokens.

    Returns ``row`` (a number for the input row), ``doc_id``, ``curve``,
    ``doc_tokens``, ``start``, ``length`` and ``ids`` (little-endian 32-bit).
    A document ends with ``end_id``, so one without text has a single token.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf(_PIECES_TYPE)
    def cut(texts: pa.Array) -> pa.Array:
        word_ids, keys, sizes, pieces = held_by_worker(("word ids", shared.value), lambda: WordIds(shared.value)), [], [], []
        for at in range(0, len(texts), _DOCUMENTS_AT_ONCE):
            raw = [t.as_py() or b"" for t in texts.slice(at, _DOCUMENTS_AT_ONCE).cast(pa.large_binary())]
            ids = [i + end for i in word_ids.texts(raw)]
            keys.append(curve_keys([np.frombuffer(i, "<u4") for i in ids]))
            sizes += [len(i) // 4 for i in ids]
            pieces += [[i[s : s + 4 * length] for s in range(0, len(i), 4 * length)] for i in ids]
        columns = [pa.array(np.concatenate([*keys, []]).astype(np.int64)), pa.array(sizes, pa.int64()), pa.array(pieces, pa.list_(pa.binary()))]
        return pa.StructArray.from_arrays(columns, ["curve", "doc_tokens", "pieces"])

    cut_up = in_small_batches(docs).select("doc_id", cut("text").alias("cut"), F.monotonically_increasing_id().alias("row"))
    rows = cut_up.select("row", "doc_id", "cut.curve", "cut.doc_tokens", F.posexplode("cut.pieces").alias("piece", "ids"))
    start = F.col("piece").cast("long") * length
    size = (F.octet_length("ids") / 4).cast("long")
    return stored(rows.select("row", "doc_id", "curve", "doc_tokens", start.alias("start"), size.alias("length"), "ids"), "token_pieces")


def fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece: the largest first, each where it leaves the least room."""
    sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    room: list[tuple[int, int]] = []
    opened = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = length, opened
            opened += 1
        sequence[i], offset[i] = number, length - left
        if left > size:
            insort(room, (left - size, number))
    return sequence, offset


def place_pieces(pieces: DataFrame, length: int = SEQUENCE_TOKENS, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``row``, ``start``, ``sequence_id`` and ``offset`` for every piece of :func:`tokenized_pieces`.

    Sequences are filled from offset 0 without gaps, by pieces that lie together
    on the curve. Equal documents follow one another in row order.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base = TaskContext.get().partitionId() << 40
        waiting = pd.DataFrame()
        for batch in batches:
            waiting = pd.concat([waiting, batch])
            while len(waiting) >= 2 * neighbours:
                done = placed(waiting[:neighbours], base)
                base = int(done.sequence_id.max()) + 1
                waiting = waiting[neighbours:]
                yield done
        if len(waiting):
            yield placed(waiting, base)

    def placed(some: pd.DataFrame, base: int) -> pd.DataFrame:
        sequence, offset = fit(some.length.to_numpy(), length)
        return pd.DataFrame({"row": some.row.to_numpy(), "start": some.start.to_numpy(), "sequence_id": base + sequence, "offset": offset})

    along = pieces.select("row", "start", "length", "curve").repartitionByRange("curve", "row", "start").sortWithinPartitions("curve", "row", "start")
    return along.mapInPandas(pack, "row long, start long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its ids and its place: ``sequence_id`` and ``offset``.

    Sorted by offset, the pieces of a sequence are its tokens. Null texts count
    as empty, repeated rows are packed as often as they occur, and an empty
    table gives no pieces. Other columns of ``docs`` are not looked at.
    """
    pieces = tokenized_pieces(docs, tokenizer_file, end_id, length)
    return pieces.join(place_pieces(pieces, length), ["row", "start"]).drop("row", "curve")
