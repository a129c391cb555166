"""Language of documents by a bidirectional gated recurrent network over bytes.

Two recurrent layers read the bytes of every word, one from either end, and
label each byte with language probabilities. A document's probabilities are the
mean over the bytes of all its words. The state starts anew at each word, so
a word that was seen before needs no second pass; documents of any length
are read whole.

The network is trained in numpy by backpropagation through time, on a bounded
sample of labelled words.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import held_by_worker, in_small_batches, whole_row

UNDETERMINED = "und"
# Bounds of the training sample.
DOCUMENTS_PER_LANGUAGE = 400
TRAINING_WORDS = 24_000
# Longer words are read in pieces of this many bytes.
PIECE_BYTES = 24
_LETTERS = re.compile(r"[^\W\d_]+")
_REMEMBERED_WORDS = 100_000
_DOCUMENTS_AT_ONCE = 64
_PREDICTION_TYPE = "struct<lang_pred: string, score: double>"


def letter_runs(text: str | None) -> list[str]:
    """The words of a text in lower case, as runs of letters."""
    found = _LETTERS.findall(text.lower()) if text else []
    # The pattern also lets numerals such as fractions through.
    return found if any(c.isalpha() for w in found for c in w) else []


def _pieces(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of words in rows of ``PIECE_BYTES`` (0 beyond the end), row lengths and the word of each row."""
    rows, owner = [], []
    for i, word in enumerate(words):
        raw = word.encode()
        for at in range(0, len(raw), PIECE_BYTES):
            rows.append(raw[at : at + PIECE_BYTES])
            owner.append(i)
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    flat = np.frombuffer(b"".join(row.ljust(PIECE_BYTES, b"\0") for row in rows), np.uint8)
    return flat.reshape(-1, PIECE_BYTES), lengths, np.array(owner, np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class GatedLayer:
    """One direction: update gate, reset gate and candidate state for each byte."""

    def __init__(self, hidden: int, rng: np.random.Generator):
        scale = 1 / np.sqrt(hidden)
        self.byte = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
        self.gates = rng.normal(0, scale, (hidden, 2 * hidden)).astype(np.float32)
        self.candidate = rng.normal(0, scale, (hidden, hidden)).astype(np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.byte, self.gates, self.candidate]

    def forward(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each of ``steps`` (time, row). ``keep`` collects what the way back needs."""
        n = self.candidate.shape[0]
        state = np.zeros((steps.shape[1], n), np.float32)
        states = np.empty((*steps.shape, n), np.float32)
        for t, column in enumerate(steps):
            given = self.byte[column]
            gate = _sigmoid(given[:, : 2 * n] + state @ self.gates)
            update, reset = gate[:, :n], gate[:, n:]
            new = np.tanh(given[:, 2 * n :] + (reset * state) @ self.candidate)
            if keep is not None:
                keep.append((column, state, update, reset, new))
            state = states[t] = state + update * (new - state)
        return states

    def backward(self, kept: list, d_states: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, through time."""
        d_byte, d_gates, d_candidate = (np.zeros_like(w) for w in self.weights)
        n = self.candidate.shape[0]
        carried = np.zeros_like(d_states[0])
        for (column, state, update, reset, new), d_out in zip(reversed(kept), d_states[::-1]):
            d_state = carried + d_out
            d_new = d_state * update * (1 - new**2)
            d_update = d_state * (new - state) * update * (1 - update)
            d_mixed = d_new @ self.candidate.T
            d_reset = d_mixed * state * reset * (1 - reset)
            d_gate = np.concatenate([d_update, d_reset], axis=1)
            d_candidate += (reset * state).T @ d_new
            d_gates += state.T @ d_gate
            np.add.at(d_byte, column, np.concatenate([d_gate, d_new], axis=1))
            carried = d_state * (1 - update) + d_mixed * reset + d_gate @ self.gates.T
        return [d_byte, d_gates, d_candidate]


@dataclass
class ByteTagger:
    """The bidirectional network: language probabilities for every byte of a word."""

    languages: list[str]
    hidden: int = 12
    seed: int = 1
    name: str = field(default_factory=lambda: uuid.uuid4().hex)
    forwards: GatedLayer = field(init=False)
    backwards: GatedLayer = field(init=False)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.forwards, self.backwards = GatedLayer(self.hidden, rng), GatedLayer(self.hidden, rng)
        self.out = rng.normal(0, 0.1, (2 * self.hidden, len(self.languages))).astype(np.float32)
        self.bias = np.zeros(len(self.languages), np.float32)

    @staticmethod
    def _reversed(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each (time, row), where the mirrored step of the same word lies."""
        steps = np.arange(rows.shape[1])[:, None]
        return np.where(steps < lengths, lengths - 1 - steps, steps)

    def _states(self, rows: np.ndarray, lengths: np.ndarray, keep: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        mirror = self._reversed(rows, lengths)
        column = np.arange(len(rows))
        ahead = self.forwards.forward(rows.T, keep and keep[0])
        behind = self.backwards.forward(rows.T[mirror, column], keep and keep[1])
        return np.concatenate([ahead, behind[mirror, column]], axis=2), mirror

    def byte_probabilities(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probabilities by time, row and language; 0 beyond the end of a row."""
        states, _ = self._states(rows, lengths)
        return self._labels(states) * (np.arange(rows.shape[1])[:, None] < lengths)[:, :, None]

    def _labels(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def word_sums(self, words: list[str]) -> np.ndarray:
        """Per word, the sum of its bytes' probabilities."""
        sums = np.zeros((len(words), len(self.languages)))
        rows, lengths, owner = _pieces(words)
        order = np.argsort(lengths, kind="stable")
        for some in np.array_split(order, max(1, len(order) // 4096)):
            if len(some):
                longest = lengths[some].max()
                np.add.at(sums, owner[some], self.byte_probabilities(rows[some, :longest], lengths[some]).sum(axis=0))
        return sums

    def fit(self, words: list[str], labels: np.ndarray, weights: np.ndarray, steps: int = 500, batch: int = 256, rate: float = 0.02) -> ByteTagger:
        """Train on words drawn by weight, each byte labelled with its word's language."""
        rng = np.random.default_rng(self.seed)
        rows, lengths, owner = _pieces(words)
        labels, chance = labels[owner], weights[owner] / weights[owner].sum()
        parameters = [*self.forwards.weights, *self.backwards.weights, self.out, self.bias]
        mean, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
        draws = rng.choice(len(rows), (steps, batch), p=chance)
        for step, drawn in enumerate(draws, 1):
            size = lengths[drawn]
            grads = self._gradients(rows[drawn, : size.max()], size, labels[drawn])
            for p, g, m, s in zip(parameters, grads, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return self

    def _gradients(self, rows: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        keep: tuple[list, list] = ([], [])
        column, n = np.arange(len(rows)), self.hidden
        mirror = self._reversed(rows, lengths)
        ahead = self.forwards.forward(rows.T, keep[0])
        behind = self.backwards.forward(rows.T[mirror, column], keep[1])
        states = np.concatenate([ahead, behind[mirror, column]], axis=2)
        error = self._labels(states)
        error[:, column, labels] -= 1
        error *= (np.arange(rows.shape[1])[:, None] < lengths)[:, :, None] / lengths.sum()
        d_states = error @ self.out.T
        d_out = np.einsum("trs,trl->sl", states, error)
        return [
            *self.forwards.backward(keep[0], d_states[:, :, :n]),
            *self.backwards.backward(keep[1], d_states[:, :, n:][mirror, column]),
            d_out,
            error.sum(axis=(0, 1)),
        ]


def train(docs: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE, words: int = TRAINING_WORDS) -> ByteTagger | None:
    """A network for the languages in ``lang``, trained on ``text``. None if no row has both.

    The sample is bounded: about ``documents_per_language`` different texts for each
    language, chosen by a hash of the text, and of these at most ``words``
    distinct words, the frequent ones more likely.
    """
    known = in_small_batches(docs).where("text is not null and lang is not null").select("text", "lang")
    # All copies of a text are drawn or none, so texts are counted and drawn, not rows.
    known = known.withColumn("text_hash", F.xxhash64("text"))
    counts = {r.lang: r["count"] for r in known.select("text_hash", "lang").distinct().groupBy("lang").count().collect()}
    if not counts:
        return None
    chance = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, documents_per_language / n))])
    uniform = lambda *columns: (F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) + 0.5) / float(1 << 30)
    word = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")
    counted = (
        known.where(uniform("text") < F.element_at(chance, F.col("lang")))
        .dropDuplicates(["text_hash", "lang"])
        .select("lang", word)
        .where("word != ''")
        .groupBy("lang", "word")
        .count()
    )
    sample = counted.orderBy(-F.log(uniform("word", "lang")) / F.col("count"), "lang", "word").limit(words).toPandas()
    if sample.empty:
        return None
    languages = sorted(sample.lang.unique())
    labels = sample.lang.map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    # Each language weighs the same; within it, words weigh by how often they occur.
    weights = np.sqrt(sample["count"].to_numpy(float))
    weights /= np.bincount(labels, weights)[labels]
    return ByteTagger(languages).fit(sample.word.tolist(), labels, weights)


class _Memory:
    """Sums of the words that this worker has met, up to ``_REMEMBERED_WORDS`` of them."""

    def __init__(self, model: ByteTagger):
        self.model, self.place, self.sums = model, {}, np.zeros((0, len(model.languages) + 1))

    def documents(self, texts: list[list[str]]) -> np.ndarray:
        """Per document, the summed probabilities of its bytes and their number."""
        new = list(set().union(*texts).difference(self.place))
        if new:
            if len(self.place) + len(new) > _REMEMBERED_WORDS:
                self.place, self.sums, new = {}, self.sums[:0], list(set().union(*texts))
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            sizes = np.fromiter((len(w.encode()) for w in new), float, len(new))
            self.sums = np.concatenate([self.sums, np.column_stack([self.model.word_sums(new), sizes])])
        out = np.zeros((len(texts), self.sums.shape[1]))
        for i, words in enumerate(texts):
            out[i] = self.sums[np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))].sum(axis=0)
        return out


def language_column(text, model: ByteTagger | None):
    """A column of ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter is ``und``, with score 0. So is every
    text when there is no model.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf(_PREDICTION_TYPE)
    def of(texts: pa.Array) -> pa.Array:
        memory, names, scores = held_by_worker(("languages", model.name), lambda: _Memory(model)), [], []
        for at in range(0, len(texts), _DOCUMENTS_AT_ONCE):
            documents = [letter_runs(t.as_py()) for t in texts.slice(at, _DOCUMENTS_AT_ONCE)]
            sums = memory.documents(documents)
            share = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
            names += [model.languages[b] if words else UNDETERMINED for b, words in zip(share.argmax(axis=1), documents)]
            scores.append(share.max(axis=1).clip(0, 1))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([*scores, []]))], ["lang_pred", "score"])

    # Else Spark may run the network anew for each place that uses its result.
    return of.asNondeterministic()(text)


def keep_identified(docs: DataFrame, model: ByteTagger | None) -> DataFrame:
    """The rows of ``docs`` that have a language; null texts and texts without letters go.

    The language found takes the place of what ``lang`` said, where there is such a
    column. Without a model nothing can be told apart, and every row stays as it is.
    """
    if model is None:
        return docs
    found = whole_row(docs, found=language_column("text", model)).where(F.col("found.lang_pred") != UNDETERMINED)
    return found.select([F.col("found.lang_pred").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])
