"""Token counts by byte-pair encoding, merged in step across many words at once.

The distinct words of a batch lie one after another in flat numpy arrays. In
every round each word finds its lowest-ranked pair and merges all places where
it stands, until no word has a pair to merge. The symbols that are left are the
tokens.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm.common import held_by_worker, in_small_batches

# How this kind of vocabulary cuts a text before merging.
_CUT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters beyond these may be letters to one Unicode version and not to another.
SETTLED = re.compile("[\0-ԯ֐-תؠ-ۿ‐-⁰₠-₰぀-ゖ゠-ヿ一-龥가-힣]*")
_NONE = np.iinfo(np.int32).max
_REMEMBERED_WORDS = 150_000
_DOCUMENTS_AT_ONCE = 64


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in vocabulary files."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairMerger:
    """Merges words by the ranks of a byte-level vocabulary."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocabulary, merges = model["model"]["vocab"], model["model"]["merges"]
        self.size = max(vocabulary.values()) + 1
        # Some vocabularies mark the last symbol of a word.
        end = model["model"].get("end_of_word_suffix") or ""
        self.of_byte, self.of_last_byte = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for sign, byte in _byte_signs().items():
            self.of_byte[byte], self.of_last_byte[byte] = vocabulary[sign], vocabulary[sign + end]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.special = [t["content"] for t in model.get("added_tokens", [])]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], _NONE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in turn, and how many each word has. Words must not be empty."""
        counts = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbol, last = self.of_byte[raw], np.cumsum(counts) - 1
        symbol[last] = self.of_last_byte[raw[last]]
        word = np.repeat(np.arange(len(words)), counts)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        # The rank of each symbol's pair with the next one in its word.
        rank = np.full(len(symbol), _NONE, np.int64)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self._ranks(symbol[inside], symbol[inside + 1])
        while len(symbol):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(rank, starts)
            # Words without a pair to merge are done.
            going = np.repeat(lowest < _NONE, sizes)
            done.append((word[~going], symbol[~going]))
            lowest = np.repeat(lowest, sizes)[going]
            symbol, word, rank = symbol[going], word[going], rank[going]
            at = np.flatnonzero(rank == lowest)
            if not len(at):
                break
            # In a run such as "aaa" pairs overlap: every other one merges, from the left.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0))
            at = at[(at - run) % 2 == 0]
            symbol[at] = self.merged[rank[at]]
            stays = np.ones(len(symbol), bool)
            stays[at + 1] = False
            place = np.cumsum(stays) - 1
            symbol, word, rank = symbol[stays], word[stays], rank[stays]
            changed = np.concatenate([place[at], place[at] - 1])
            changed = changed[changed >= 0]
            rank[changed] = _NONE
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._ranks(symbol[changed], symbol[changed + 1])
        word, symbol = (np.concatenate([d[i] for d in done]) if done else np.zeros(0, np.int64) for i in (0, 1))
        return symbol[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


class TokenCounter:
    """Counts the tokens of texts; words met before are looked up."""

    def __init__(self, definition: str):
        self.merger = PairMerger(definition)
        self.definition = definition
        self.library: Tokenizer | None = None
        self.known: dict[str, int] = {}
        self.special = re.compile("|".join(map(re.escape, sorted(self.merger.special, key=len, reverse=True)))) if self.merger.special else None

    def _words(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return _CUT.findall(text)
        self.library = self.library or Tokenizer.from_str(self.definition)
        return [text[start:end] for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def count(self, texts: list[str]) -> list[int]:
        parts = [self.special.split(t) if self.special else [t] for t in texts]
        words = [self._words(p[0]) if len(p) == 1 else [w for part in p for w in self._words(part)] for p in parts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > _REMEMBERED_WORDS:
            self.known, new = {}, set().union(*words)
        if new:
            ordered = list(new)
            self.known.update(zip(ordered, self.merger.merge([w.encode() for w in ordered])[1].tolist()))
        return [sum(map(self.known.__getitem__, ws)) + len(p) - 1 for ws, p in zip(words, parts)]


def token_count_column(docs: DataFrame, tokenizer_file: str, text: str = "text"):
    """A column of token counts of ``text`` for a byte-level vocabulary file of the ``tokenizers`` library.

    Special tokens spelled out in a text count as one token each, as the library
    reads them. No begin or end tokens are added. Null and empty texts have 0.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = in_small_batches(docs).sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        counter, counts = held_by_worker(("token counter", shared.value), lambda: TokenCounter(shared.value)), []
        for at in range(0, len(texts), _DOCUMENTS_AT_ONCE):
            counts += counter.count([t.as_py() or "" for t in texts.slice(at, _DOCUMENTS_AT_ONCE)])
        return pa.array(counts, pa.int64())

    return of(text)
