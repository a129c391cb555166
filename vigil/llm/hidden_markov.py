"""Language model scores from a hidden Markov model over words.

A text is a sequence of symbols, each drawn from a hidden state that depends on
the state before it. Training alternates two steps: tasks run the forward and
backward recursions over their documents and return expected counts, Spark adds
these up, and the sums give the next model. This goes through all documents
part by part, and each part's counts replace those it gave in the sweep before,
so the model improves within a sweep and always rests on every document (in the
first sweep, on those read so far). A text's likelihood comes from the
forward recursion over all of it, rescaled at every word so that no length
underflows.

Each frequent word is a symbol. A word is frequent if it makes up more than one
in ``SHARE`` of all tokens, so there are fewer than ``SHARE`` of them whatever
the size of the corpus, and the model fits in every task. All other words share
one symbol per ending; the word itself is then drawn by its count among the
words of its ending. These counts can be as many as the corpus has words, so
they stay in a table and are joined to the documents that use them. No word in
this join has more than one in ``SHARE`` of the tokens, so no task gets a hot key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import in_small_batches, stored

SHARE = 1 << 18
ENDINGS = 1 << 12
STATES = 16
SMOOTHING = 0.1
# Training goes so often through all documents, and makes a new model after each of so many parts.
SWEEPS = 2
PARTS = 8
# Training cuts documents into runs of so many tokens. Scoring never cuts.
RUN = 256
# The end of a text as a word; no real word is empty.
END = b""
_WORDS_HELD = 200_000
_TOKENS_AT_ONCE = 1 << 18


def tokens_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, split at ASCII white space, with A-Z in lower case, and the end."""
    return [*(text or b"").lower().split(), END]


def ending_of(word: bytes) -> int:
    return crc32(word[-4:]) % ENDINGS


@dataclass
class Model:
    """``start`` has the chances of the first state of a text and of a later run; ``move`` and ``emit`` are by state and next state or symbol."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def first(cls, counts: np.ndarray, states: int = STATES, seed: int = 7) -> Model:
        """States that last and differ at random from the overall frequencies of symbols."""
        random = np.random.default_rng(seed)
        emit = (counts + 1) * random.gamma(1.0, size=(states, len(counts)))
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full((2, states), 1 / states), move, emit / emit.sum(axis=1, keepdims=True))

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, overall: np.ndarray) -> Model:
        """The model that makes the expected counts likeliest, with a little of the overall frequencies in each state."""
        share = lambda x, prior: (x + prior) / (x + prior).sum(axis=1, keepdims=True)
        return cls(share(start, 0.1), share(move, 0.1), share(emit, 20 * (overall + 0.1) / (overall + 0.1).sum()))


class _Steps:
    """Sequences side by side, the longest first, so that each step takes the next symbol of all that still run."""

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[self.order]
        running = np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
        self.starts, self.running = starts, len(lengths) - running

    def __iter__(self) -> Iterator[np.ndarray]:
        """For each step, where the symbols of the running sequences stand."""
        return (self.starts[:n] + t for t, n in enumerate(self.running))


def log_likelihoods(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The natural logarithm of the likelihood of each sequence; ``symbols`` holds them one after the other."""
    emit, found = np.ascontiguousarray(model.emit.T), np.zeros(len(lengths))
    steps, forward = _Steps(lengths), None
    for at in steps:
        forward = (model.start[:1] if forward is None else forward[: len(at)] @ model.move) * emit[symbols[at]]
        scale = forward.sum(axis=1)
        forward /= scale[:, None]
        found[: len(at)] += np.log(scale)
    result = np.empty_like(found)
    result[steps.order] = found
    return result


def expected_counts(model: Model, symbols: np.ndarray, lengths: np.ndarray, later: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each state is expected to start, to follow each state and to emit each symbol, over all sequences.

    ``later`` is 1 for sequences that continue a document, else 0.
    """
    states = len(model.move)
    # Counts need no more than single precision; sums over tasks are kept in double.
    begin_with, step_to = model.start.astype(np.float32), model.move.astype(np.float32)
    emit = np.ascontiguousarray(model.emit.T, np.float32)
    steps = _Steps(lengths)
    begins, places = later[steps.order], [*steps]
    forward, drawn, scales, before = [], [], [], None
    for at in places:
        drawn.append(emit[symbols[at]])
        before = (begin_with[begins] if before is None else before[: len(at)] @ step_to) * drawn[-1]
        scales.append(before.sum(axis=1, keepdims=True))
        before = before / scales[-1]
        forward.append(before)
    move, weight = np.zeros((states, states)), np.empty((len(symbols), states), np.float32)
    back = np.ones((0, states), np.float32)
    for t in range(len(forward) - 1, -1, -1):
        here = np.ones_like(forward[t])
        if len(back):
            move += forward[t][: len(back)].T @ back
            here[: len(back)] = back @ step_to.T
        weight[places[t]] = forward[t] * here
        back = here * drawn[t] / scales[t]
    start = np.zeros((2, states))
    if forward:
        np.add.at(start, begins, weight[places[0]])
    counts = np.stack([np.bincount(symbols, weight[:, k], minlength=model.emit.shape[1]) for k in range(states)])
    return start, move * model.move, counts


class _Symbols(dict):
    """The symbols of frequent words; any other word has that of its ending."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + ending_of(word)


@dataclass
class Vocabulary:
    """Counts over the training texts: of the ``frequent`` words by symbol, and in the table ``rare`` (``word``, ``n``) of all others."""

    frequent: _Symbols
    frequent_counts: np.ndarray
    rare: DataFrame
    ending_tokens: np.ndarray
    ending_words: np.ndarray
    tokens: int
    words: int

    @property
    def symbol_counts(self) -> np.ndarray:
        return np.concatenate([self.frequent_counts, self.ending_tokens])


def count_tokens(texts: DataFrame) -> Vocabulary:
    """Count the tokens of the column ``text``; a null text has only its end."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def handed_on() -> pa.RecordBatch:
            columns = [pa.array(counts.keys(), pa.binary()), pa.array(map(ending_of, counts), pa.int32()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                counts.update(tokens_of(text.as_py()))
                if len(counts) > _WORDS_HELD:
                    yield handed_on()
        yield handed_on()

    found = in_small_batches(texts).select("text").mapInArrow(partial, "word binary, ending int, n long")
    counts = stored(found.groupBy("word", "ending").agg(F.sum("n").alias("n")), "token_counts")
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    is_frequent = F.col("n") * SHARE > tokens
    frequent = sorted(zip(*(counts.where(is_frequent).select("word", "n").toArrow().to_pydict().values())))
    rare = counts.where(~is_frequent)
    endings = rare.groupBy("ending").agg(F.sum("n"), F.count("n")).toArrow().to_pydict().values()
    by_ending = np.zeros((2, ENDINGS), np.int64)
    for ending, n_tokens, n_words in zip(*endings):
        by_ending[:, ending] = n_tokens, n_words
    symbols = _Symbols((word, i) for i, (word, _) in enumerate(frequent))
    return Vocabulary(symbols, np.array([n for _, n in frequent], np.int64), rare.select("word", "n"), *by_ending, tokens, words)


def _symbol_column(text: str, frequent: _Symbols) -> Column:
    """A text's ``symbols`` as 32-bit numbers, and how often it has each word that is not a symbol of its own (``rare``)."""

    @F.arrow_udf("symbols binary, rare array<struct<word: binary, times: int>>")
    def of(texts: pa.Array) -> pa.Array:
        symbols, rare, rare_ends = [], [], [0]
        for text in texts.cast(pa.large_binary()):
            words = tokens_of(text.as_py())
            own = np.fromiter(map(frequent.__getitem__, words), np.int32, len(words))
            symbols.append(own.tobytes())
            rare += Counter(compress(words, (own >= len(frequent)).tolist())).items()
            rare_ends.append(len(rare))
        words = pa.StructArray.from_arrays([pa.array([w for w, _ in rare], pa.binary()), pa.array([n for _, n in rare], pa.int32())], ["word", "times"])
        columns = [pa.array(symbols, pa.binary()), pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), words)]
        return pa.StructArray.from_arrays(columns, ["symbols", "rare"])

    return of(text)


def _flat(symbols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts one after the other, and how many each text has."""
    texts = symbols.to_pylist()
    return np.frombuffer(b"".join(texts), np.int32), np.fromiter(map(len, texts), np.int64, len(texts)) // 4


def _runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the runs that documents are cut into, and 1 for those that are not the first of a document."""
    runs = -(-lengths // RUN)
    last = np.cumsum(runs) - 1
    cut = np.full(runs.sum(), RUN)
    cut[last] = lengths - (runs - 1) * RUN
    later = np.ones(len(cut), np.int64)
    later[last - runs + 1] = 0
    return cut, later


def _expected(coded: DataFrame, model: Model) -> np.ndarray:
    """Expected counts of all tasks, added up by Spark: by state, rows for both starts, the states before and the symbols."""
    states, symbols = model.emit.shape
    names = [f"state_{k}" for k in range(states)]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((2, states)), np.zeros((states, states)), np.zeros((states, symbols))]
        for batch in batches:
            flat, lengths = _flat(batch.column(0))
            cut, later = _runs(lengths)
            ends = np.cumsum(cut)
            at = 0
            while at < len(cut):
                begin = ends[at] - cut[at]
                to = max(at + 1, np.searchsorted(ends, begin + _TOKENS_AT_ONCE, side="right"))
                for whole, some in zip(total, expected_counts(model, flat[begin : ends[to - 1]], cut[at:to], later[at:to])):
                    whole += some
                at = to
        rows = np.concatenate([total[0], total[1], total[2].T])
        place = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), *[pa.array(rows[place, k], pa.float32()) for k in range(states)]], ["place", *names])

    found = coded.select("coded.symbols").mapInArrow(counted, "place long, " + ", ".join(f"{name} float" for name in names))
    # At most one row for each symbol and state.
    summed = found.groupBy("place").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
    rows = np.zeros((2 + states + symbols, states), np.float32)
    rows[summed["place"].to_numpy()] = np.stack([summed[name].to_numpy() for name in names], axis=1)
    return rows


def _train(coded: DataFrame, vocabulary: Vocabulary) -> Model:
    overall = vocabulary.symbol_counts
    model = Model.first(overall)
    states = len(model.move)
    # Each task returns counts of most symbols, so a part is left to as many fewer tasks.
    tasks = -(-coded.rdd.getNumPartitions() // PARTS)
    part_of = F.pmod(F.xxhash64("number"), F.lit(PARTS))
    newest: dict[int, np.ndarray] = {}
    for _ in range(SWEEPS):
        for part in range(PARTS):
            newest[part] = _expected(coded.where(part_of == part).coalesce(max(tasks, 1)), model)
            rows = np.zeros(newest[part].shape)
            for counts in newest.values():
                rows += counts
            model = Model.from_counts(rows[:2], rows[2 : 2 + states], rows[2 + states :].T, overall)
    return model


def _sums_column(symbols: str, model: Model, vocabulary: Vocabulary) -> Column:
    """What a text's symbols alone give: tokens, tokens known from training, and both scores without the counts of rare words."""
    n = len(vocabulary.frequent)
    base = np.zeros(n + ENDINGS)
    base[:n] = np.log10(vocabulary.frequent_counts + SMOOTHING)
    within = np.zeros(n + ENDINGS)
    within[n:] = np.log10(vocabulary.ending_tokens + SMOOTHING * (vocabulary.ending_words + 1))
    of_any = np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.words + 1))

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def of(texts: pa.Array) -> pa.Array:
        flat, lengths = _flat(texts)
        starts = np.cumsum(lengths) - lengths
        total = lambda values: np.add.reduceat(values, starts) if len(starts) else np.zeros(0)
        columns = [
            pa.array(lengths, pa.int64()),
            pa.array(total((flat < n).astype(np.int64)), pa.int64()),
            pa.array(total(base[flat]) - lengths * of_any, pa.float64()),
            pa.array(log_likelihoods(model, flat, lengths) / np.log(10) - total(within[flat]), pa.float64()),
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "base_score", "score"])

    return of(symbols)


def score_documents(docs: DataFrame, learns: Column, keep: list[str]) -> DataFrame:
    """Log10 probabilities of the column ``text`` of ``docs``, by a model learnt from the rows where ``learns`` is true.

    Returns the columns ``keep`` as the struct ``row``, and

    * ``n_tokens``: the words and the end of the text;
    * ``n_known``: those that occur in the texts learnt from;
    * ``train_tokens``: all tokens learnt from;
    * ``base_score``: the log10 probability of the tokens by their smoothed counts alone;
    * ``score``: that by the hidden Markov model.

    A null text is scored like an empty one. Rows that ``learns`` is null for
    are not learnt from. Repeated rows are returned as often as they occur. If
    nothing is learnt from, all texts are equally likely word by word.
    """
    learns = F.coalesce(learns, F.lit(False))
    vocabulary = count_tokens(docs.where(learns))
    coded = in_small_batches(docs).select(
        F.struct(*keep).alias("row"), F.monotonically_increasing_id().alias("number"), learns.alias("learns"), _symbol_column("text", vocabulary.frequent).alias("coded")
    )
    coded = stored(coded, "coded_texts")
    model = _train(coded.where("learns"), vocabulary)
    sums = coded.select("row", "number", _sums_column("coded.symbols", model, vocabulary).alias("sums"))

    words = coded.select("number", F.explode("coded.rare").alias("found")).select("number", "found.word", "found.times")
    seen = F.coalesce("n", F.lit(0))
    by_text = words.join(vocabulary.rare, "word", "left").groupBy("number")
    rare = by_text.agg(
        F.sum(F.col("times") * F.log10(seen + SMOOTHING)).alias("log_counts"), F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("known")
    )
    log_counts, known = F.coalesce("log_counts", F.lit(0.0)), F.coalesce("known", F.lit(0))
    return sums.join(rare, "number", "left").select(
        "row",
        "sums.n_tokens",
        (F.col("sums.n_known") + known).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("sums.base_score") + log_counts).alias("base_score"),
        (F.col("sums.score") + log_counts).alias("score"),
    )
