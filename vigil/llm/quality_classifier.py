"""Hierarchical empirical Bayes for document quality.

A text classifier gives each document its own evidence, as log odds. A host's
share of good documents is estimated from all its documents and shrunk toward
the global share, and a path's toward its host's. How much they shrink follows
from how much hosts, or the paths of a host, differ beyond chance, so sites with
few documents lean on what is known above them. The share of its path is the
prior that a document's evidence updates.

Whether a text is toxic is a question of its own, with a classifier that also
sees how words begin, as toxic words vary in their endings.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import drop_held, in_small_batches, stored

# Bounds of the training sample and of the classifier.
TRAINING_DOCUMENTS = 12_000
TERMS = 2_000
# The least G statistic of a term and the label; chance gives as much to about one term in 16,000.
LEAST_ASSOCIATION = 16.0
# Lengths of the beginnings of words that tell toxic texts, and the shares of a text (one in so many words) that are told apart.
BEGINNINGS = range(2, 7)
SHARES = (20, 40, 80)
_TERM = re.compile(r"[^\W_]+|[^\w\s]+")
_WORD = re.compile(r"[^\W_]+")
# Longer words count by their first characters.
_LONGEST_TERM = 40


def terms(text: str | None) -> set[str]:
    """What the classifier sees of a text: its words, its runs of signs, and marks for its shape."""
    found = _TERM.findall(text) if text else []
    distinct = set(found)
    marks = {f"<length {len(found).bit_length()}>"}
    if found:
        marks.add(f"<distinct {10 * len(distinct) // len(found)}>")
        marks.add(f"<capitals {5 * sum(map(str.isupper, found)) // len(found)}>")
        marks.add(f"<signs {5 * sum(not w[0].isalnum() for w in found) // len(found)}>")
    return {w[:_LONGEST_TERM].lower() for w in distinct} | marks


def word_beginnings(text: str | None, heads: set[str] | None = None) -> set[str]:
    """The words of a text and their beginnings, as ``begin*``, and as ``begin*40`` if two words and one in 40 begin so.

    With ``heads``, only of words whose first letters are among them.
    """
    counts = Counter(_WORD.findall(text.lower())) if text else Counter()
    size, shortest = counts.total(), BEGINNINGS[0]
    found, begun = set(), Counter()
    for word, n in counts.items():
        if heads is None or word[:shortest] in heads:
            found.add(word[:_LONGEST_TERM])
            for length in BEGINNINGS[: max(0, len(word) - shortest + 1)]:
                begun[word[:length]] += n
    for start, n in begun.items():
        found.add(f"{start}*")
        found.update(f"{start}*{share}" for share in SHARES if n >= 2 and n * share >= size)
    return found


@dataclass
class TermClassifier:
    """Logistic regression on which terms a text has. ``evidence`` is free of the training sample's prior."""

    weights: dict[str, float]
    bias: float
    terms = staticmethod(terms)

    def evidence(self, text: str | None) -> float:
        return self._sum(self.terms(text))

    def _sum(self, found: set[str]) -> float:
        get = self.weights.get
        return self.bias + sum(get(term, 0.0) for term in found)

    @classmethod
    def fit(cls, names: list[str], rows: list[list[int]], good: np.ndarray, steps: int = 900, batch: int = 2000, rate: float = 0.05, decay: float = 2e-4) -> TermClassifier:
        """``rows``: for each document the places of its terms in ``names``. A third of the documents only calibrates."""
        held = np.random.default_rng(1).permutation(len(rows)) % 3 == 0
        prior = np.log((good[~held].sum() + 1) / ((~good[~held]).sum() + 1))
        has = np.zeros((len(rows), len(names)), bool)
        for i, places in enumerate(rows):
            has[i, places] = True
        learnt = np.random.default_rng(0).permutation(np.flatnonzero(~held))
        w, b = np.zeros(len(names), np.float32), np.float32(prior)
        mean, square = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
        for step in range(1, steps + 1):
            drawn = np.take(learnt, np.arange(step * batch, (step + 1) * batch), mode="wrap") if len(learnt) > batch else learnt
            x = has[drawn].astype(np.float32)
            error = (1 / (1 + np.exp(-(x @ w + b))) - good[drawn]) / max(len(drawn), 1)
            g = np.append(x.T @ error + decay * w, error.sum())
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            move = rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            w -= move[:-1].astype(np.float32)
            b -= np.float32(move[-1])
        scale = _calibrated(has[held].astype(np.float32) @ w + b, good[held])
        return cls({n: float(scale * v) for n, v in zip(names, w)}, float(scale * b - prior))


@dataclass
class ToxicityClassifier(TermClassifier):
    """Logistic regression on words and how they begin. ``good`` stands for toxic here."""

    terms = staticmethod(word_beginnings)

    def __post_init__(self):
        self.heads = {term[: BEGINNINGS[0]] for term in self.weights}

    def evidence(self, text: str | None) -> float:
        return self._sum(word_beginnings(text, self.heads))


def _calibrated(scores: np.ndarray, good: np.ndarray) -> float:
    """The factor on ``scores`` under which held-out documents are most likely."""
    factors = np.geomspace(0.1, 3, 40)
    loss = [np.logaddexp(0, np.where(good, -f * scores, f * scores)).mean() if len(good) else 0 for f in factors]
    return float(factors[int(np.argmin(loss))]) if len(good) else 1.0


def _terms_column(text, terms) -> Column:
    @F.arrow_udf("array<string>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(terms(t.as_py())) for t in texts], pa.list_(pa.string()))

    return of(text)


def _association(good: int, bad: int) -> Column:
    """The G statistic of a term that ``g`` of the good and ``b`` of the bad documents have."""
    part = lambda n: F.when(n > 0, n * F.log(n)).otherwise(0.0)
    g, b = F.col("g").cast("double"), F.col("b").cast("double")
    cells = part(g) + part(good - g) + part(b) + part(bad - b)
    return 2 * (cells - part(g + b) - part(good + bad - g - b) - part(F.lit(float(good))) - part(F.lit(float(bad))) + part(F.lit(float(good + bad))))


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, size: int = TERMS, kind: type[TermClassifier] = TermClassifier) -> TermClassifier | None:
    """A classifier for ``labels`` (``doc_id``, boolean ``good``). None if no labelled document exists.

    It is fitted on at most ``documents`` labelled documents, chosen by a hash of
    the id (if documents or labels repeat, on at most twice as many rows), and on the up to ``size`` terms that go with the label most and more
    than chance explains: others would only fit the sample.
    """
    chosen = labels.where("doc_id is not null and good is not null").orderBy(F.xxhash64("doc_id"), "good").limit(documents)
    # At most ``documents`` rows of two columns.
    sample = stored(docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "good", _terms_column("text", kind.terms).alias("terms")), "quality_sample")
    good, bad = sample.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    if not good + bad:
        return None
    seen = sample.select("good", F.explode("terms").alias("term")).groupBy("term").agg(F.count_if("good").alias("g"), F.count_if(~F.col("good")).alias("b"))
    telling = seen.where("g + b >= 3").withColumn("association", _association(good, bad)).where(F.col("association") >= LEAST_ASSOCIATION)
    chosen_terms = [r.term for r in telling.orderBy(F.desc("association"), "term").limit(size).collect()]
    names = F.array(*[F.lit(t) for t in chosen_terms]) if chosen_terms else F.array().cast("array<string>")
    rows = sample.select("doc_id", "good", F.array_intersect("terms", names).alias("terms")).limit(2 * documents).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    place = {t: i for i, t in enumerate(chosen_terms)}
    return kind.fit(chosen_terms, [[place[t] for t in row] for row in rows.terms], rows.good.to_numpy(bool))


def evidence_column(text, model: TermClassifier | None) -> Column:
    """The log odds that a text adds to whatever prior applies. 0 without a model."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        drop_held()
        return pa.array([model.evidence(t.as_py()) for t in texts], pa.float64())

    return of(text)


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, above: str) -> float:
    """How many documents the share in column ``above`` is worth, by the method of moments.

    ``groups`` has ``n`` documents with the sum ``s`` of their shares each. The
    less groups differ beyond chance, the more the level above counts.
    """
    chance = F.col(above) * (1 - F.col(above))
    apart = (F.col("s") / F.col("n") - F.col(above)) ** 2 - chance / F.col("n")
    spread, within = groups.agg(F.sum(F.col("n") * apart) / F.sum("n"), F.sum(F.col("n") * chance) / F.sum("n")).first()
    if spread is None or spread <= 0 or not within:
        return 1e4
    return float(min(1e4, max(1.0, within / spread - 1)))


def with_site_priors(documents: DataFrame, global_share: float) -> DataFrame:
    """``documents`` with ``prior``, the shrunk share of good documents among the others of its path.

    ``documents`` has ``host``, ``path`` and ``evidence``. A document is left out
    of the shares of its own path and host, so that its evidence counts once.
    Null hosts and paths are sites like any other.
    """
    share = _sigmoid(F.col("evidence") + _logit(F.lit(global_share)))
    paths = stored(documents.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(share).alias("s")), "path_shares")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).withColumn("above", F.lit(global_share))
    host_strength = _strength(hosts, "above")
    above = (F.col("host_s") + host_strength * global_share) / (F.col("host_n") + host_strength)
    hosts = hosts.select(F.col("host").alias("of_host"), F.col("n").alias("host_n"), F.col("s").alias("host_s")).withColumn("above", above)
    paths = stored(paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).drop("of_host"), "site_shares")
    strength = _strength(paths, "above")
    sites = paths.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), F.struct("n", "s", "host_n", "host_s").alias("site"))
    same = F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path"))
    others = lambda n, s, strength, prior: (F.greatest(F.col(s) - share, F.lit(0.0)) + strength * prior) / (F.col(n) - 1 + strength)
    prior = others("site.n", "site.s", strength, others("site.host_n", "site.host_s", host_strength, F.lit(global_share)))
    return documents.join(sites, same).withColumn("prior", prior).drop("of_host", "of_path", "site")


def score_documents(docs: DataFrame, labels: DataFrame, host: Column, path: Column, keep: list[str], threshold: float = 0.5) -> DataFrame:
    """The columns ``keep`` of ``docs`` as a struct ``row``, with ``evidence``, ``site_prior``, ``quality``, ``toxicity`` and ``accepted``.

    ``labels`` has ``doc_id``, a boolean ``good`` and, where toxic texts are to be
    found, a boolean ``toxic``; ``host`` and ``path`` tell a document's site.
    ``quality`` is the probability that a document is good, ``toxicity`` that it is
    toxic. It is ``accepted`` if the first reaches ``threshold`` and the second does
    not. Null and empty texts are judged by their site and their lack of words.
    Without labels all are accepted.
    """
    docs = in_small_batches(docs)
    if "toxic" not in labels.columns:
        labels = labels.withColumn("toxic", F.lit(None).cast("boolean"))
    good, judged, toxic, tested = labels.agg(F.count_if("good"), F.count("good"), F.count_if("toxic"), F.count("toxic")).first()
    model = train(docs, labels.select("doc_id", "good")) if judged else None
    # Without an example there is nothing to find.
    toxic_model = train(docs, labels.select("doc_id", F.col("toxic").alias("good")), kind=ToxicityClassifier) if toxic else None
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    toxicity = _sigmoid(evidence_column("text", toxic_model) + _logit(F.lit((toxic + 1) / (tested + 2)))) if toxic_model else F.lit(0.0)
    documents = stored(
        docs.select(row, host.alias("host"), path.alias("path"), evidence_column("text", model).alias("evidence"), toxicity.alias("toxicity")), "quality_evidence"
    )
    quality = _sigmoid(F.col("evidence") + _logit(F.col("prior")))
    scored = with_site_priors(documents, (good + 1) / (judged + 2)).select("row", "evidence", F.col("prior").alias("site_prior"), quality.alias("quality"), "toxicity")
    good_enough = F.col("quality") >= threshold if model else F.lit(True)
    return scored.withColumn("accepted", good_enough & (F.col("toxicity") < threshold))


def usable(labels: DataFrame) -> DataFrame:
    """``doc_id``, ``good`` and ``toxic``: whether a labelled document is of good quality, and whether it is toxic."""
    return labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
