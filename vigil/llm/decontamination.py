"""Finding and cutting benchmark passages with a generalised suffix automaton.

The automaton holds every run of words of every benchmark item. A document's
words stream through it once; at each word it knows the longest run ending
there that some item contains. Runs of ``WINDOW`` words or more, and whole items
shorter than that, are hits.

Benchmark items are small next to the corpus. They are split into slices of at
most ``SLICE_WORDS`` words with an automaton each, so what a task holds stays
bounded for any number of items.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import drop_held, in_small_batches, stored, whole_row

WINDOW = 13
SLICE_WORDS = 200_000
# UTF-8 bytes of words: digits, lower-case letters and everything beyond ASCII.
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")

HITS_TYPE = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<start: long, end: long>>, clean: string>"


class SuffixAutomaton:
    """All runs of words of a set of items. States are numbers; state 0 is the empty run."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        coded = []
        for name, words in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            if ids:
                coded.append((name, ids))
                last = 0
                for word in ids:
                    last = self._extend(last, word)
        # Of the state of each full window or whole short item: length and items.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for name, ids in coded:
            size = min(window, len(ids))
            for state, length in self._walk(ids):
                if length >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(name)
        # Of each state: the nearest state up its links, itself included, with a window.
        self.nearest = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]] if state else -1

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word`` holding no run longer than those of ``state`` and the word."""
        after = self.next[state][word]
        if self.length[after] == self.length[state] + 1:
            return after
        copy = self._new(self.length[state] + 1, self.link[after], dict(self.next[after]))
        self.link[after] = copy
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _walk(self, ids: list[int]):
        state = length = 0
        for word in ids:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of ``words`` (start, end) covered by windows, disjoint and in order, and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        following, link, lengths, nearest = self.next, self.link, self.length, self.nearest
        state = length = 0
        for at, word in enumerate(map(self.vocabulary.get, words)):
            if word is None:
                state = length = 0
                continue
            while state and word not in following[state]:
                state = link[state]
                length = lengths[state]
            if word not in following[state]:
                continue
            state = following[state][word]
            length += 1
            holder = nearest[state]
            while holder >= 0:
                for size, names in self.windows[holder].items():
                    if size <= length:
                        items |= names
                        start = at + 1 - size
                        while spans and spans[-1][1] >= start:
                            start = min(start, spans.pop()[0])
                        spans.append((start, at + 1))
                holder = nearest[link[holder]] if holder else -1
        return spans, items


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased. Null has none."""
    return _WORDS.findall(text.encode().lower()) if text else []


def _item_slices(benchmark: DataFrame, slice_words: int):
    """The items in slices of about ``slice_words`` words, one slice on the driver at a time."""
    size = F.ceil(F.length(F.coalesce("text", F.lit(""))) / 2) + 1  # no text has more words than this
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text", size.alias("size"))
    total = items.agg(F.sum("size")).first()[0] or 0
    slices = max(1, -(-total // slice_words))
    for i in range(slices):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i)
        yield [(r.item_id if r.item_id is not None else "", words_of(r.text)) for r in rows.toLocalIterator()]


def _cut(raw: bytes, spans: list[tuple[int, int]]) -> bytes:
    """A text without the words in ``spans`` and what stands between them."""
    at = [m.span() for m in _WORDS.finditer(raw.lower())]
    for start, end in reversed(spans):
        raw = raw[: at[start][0]] + raw[at[end - 1][1] :]
    return raw


def _hits_column(text, earlier, automaton, cut: bool):
    """Hits of one slice, merged with those that earlier slices found. With ``cut``, ``clean`` is the text without them."""

    @F.arrow_udf(HITS_TYPE)
    def of(texts: pa.Array, found: pa.Array) -> pa.Array:
        drop_held()
        search = automaton.value
        out = []
        for text, before in zip(texts.cast(pa.large_binary()), found):
            raw, before = text.as_py(), before.as_py()
            words = _WORDS.findall(raw.lower()) if raw else []
            spans, items = search.hits(words)
            if before:
                spans = _merged(spans + [(s["start"], s["end"]) for s in before["spans"]])
                items |= set(before["items"])
            clean = _cut(raw, spans) if cut and spans else None
            out.append({"clean": clean, "n_words": len(words), "n_hit": sum(e - s for s, e in spans), "items": sorted(items), "spans": [{"start": s, "end": e} for s, e in spans]})
        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("clean", pa.string())])
        return pa.array(out, kind)

    # Else Spark may search a text anew for each place that uses its hits.
    return of.asNondeterministic()(text, earlier)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slice_words: int = SLICE_WORDS, cut: bool = False) -> DataFrame:
    """``docs`` as a struct ``row``, with ``hits``: number of words, hit words, items found and spans of hit words.
    With ``cut`` also ``clean``, the text without these spans, where there are any.

    Every row is returned. Null and empty texts have no words and no hits. An
    empty benchmark hits nothing. Repeated items count once; a null ``item_id``
    counts as the empty text.
    """
    out = whole_row(in_small_batches(docs), text=F.col("text").cast("string"), hits=F.lit(None).cast(HITS_TYPE))
    for done, items in enumerate(_item_slices(benchmark, slice_words)):
        if done:  # so that no task holds more than one automaton
            out = stored(out, "benchmark_hits")
        automaton = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(items, window))
        out = out.withColumn("hits", _hits_column(F.col("text"), F.col("hits"), automaton, cut))
    return out.select("row", "hits")


def is_contaminated(hits, min_share: float = 0.05):
    """Whether hit words are at least ``min_share`` of a document's words."""
    return (hits["n_hit"] > 0) & (hits["n_hit"] >= hits["n_words"] * F.lit(min_share).cast("decimal(10,6)"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = 0.05) -> DataFrame:
    """``docs`` without contaminated documents, and without benchmark passages in the others.

    A document goes when benchmark passages make up at least ``min_share`` of
    its words. From other documents the passages are cut, and ``n_chars``, where
    there is such a column, is counted anew. Documents without hits stay as
    they are, null and empty texts included.
    """
    found = benchmark_hits(docs, benchmark, window, cut=True).where(~is_contaminated(F.col("hits"), min_share))
    touched = F.col("hits.n_hit") > 0
    out = found.select("row.*", F.coalesce("hits.clean", "row.text").alias("__clean"), touched.alias("__touched"))
    columns = []
    for name in docs.columns:
        if name == "text":
            columns.append(F.col("__clean").alias("text"))
        elif name == "n_chars":
            columns.append(F.when(F.col("__touched"), F.length("__clean")).otherwise(F.col("n_chars")).cast(docs.schema[name].dataType).alias(name))
        else:
            columns.append(F.col(f"`{name}`"))
    return out.select(columns)
