"""The hidden Markov model against sums over all state sequences, and its scores against plain counts."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import hidden_markov as hm


def test_recursions_equal_sums_over_all_state_sequences():
    random = np.random.default_rng(1)
    model = hm.Model(random.dirichlet(np.ones(3), 2), random.dirichlet(np.ones(3), 3), random.dirichlet(np.ones(5), 3))
    lengths, later = np.array([3, 1, 5, 2]), np.array([0, 1, 1, 0])
    symbols = random.integers(0, 5, lengths.sum())
    start, move, emit, likelihood = np.zeros((2, 3)), np.zeros((3, 3)), np.zeros((3, 5)), []
    for text, part in zip(np.split(symbols, np.cumsum(lengths)[:-1]), later):
        paths = [*product(range(3), repeat=len(text))]
        chance = lambda path, begin: begin[path[0]] * math.prod(model.move[a, b] for a, b in zip(path, path[1:])) * math.prod(model.emit[k, s] for k, s in zip(path, text))
        total = sum(chance(path, model.start[part]) for path in paths)
        likelihood.append(math.log(sum(chance(path, model.start[0]) for path in paths)))
        for path in paths:
            share = chance(path, model.start[part]) / total
            start[part, path[0]] += share
            for a, b in zip(path, path[1:]):
                move[a, b] += share
            for k, s in zip(path, text):
                emit[k, s] += share
    for found, expected in zip(hm.expected_counts(model, symbols, lengths, later), (start, move, emit)):
        assert np.allclose(found, expected, atol=1e-5)
    assert np.allclose(hm.log_likelihoods(model, symbols, lengths), likelihood)


def test_documents_are_cut_into_runs():
    cut, later = hm._runs(np.array([1, hm.RUN, hm.RUN + 1, 2 * hm.RUN]))
    assert cut.tolist() == [1, hm.RUN, hm.RUN, 1, hm.RUN, hm.RUN] and later.tolist() == [0, 0, 0, 1, 0, 1]


TEXTS = ["the cat sat", "The dog\tsat the", None, "", " \n", "chat le chien le", "le chat", "unseen words sat", "cat " * 3_000, "the cat sat"]


@pytest.mark.parametrize("share", [hm.SHARE, 8])
def test_scores_follow_the_counts(spark, monkeypatch, share):
    """With a share of 8 most words are rare, so their counts are joined."""
    monkeypatch.setattr(hm, "SHARE", share)
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "number int, text string, coded string")
    found = {row.row.number: row for row in hm.score_documents(docs, F.col("number") != 7, keep=["number", "coded"]).collect()}
    tokens = [hm.tokens_of(text.encode() if text else None) for text in TEXTS]
    counts = Counter(word for i, own in enumerate(tokens) if i != 7 for word in own)
    whole = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[word] + 0.1) / (whole + 0.1 * (len(counts) + 1))) for word in own)
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[word] > 0 for word in own), whole)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert len(found) == len(TEXTS) and found[0].score == pytest.approx(found[9].score)


def test_held_out_texts_are_likelier_than_by_counts_alone(spark):
    """Texts made up for this test in two vocabularies; states must tell them apart."""
    random = np.random.default_rng(3)
    words = [[f"{kind}{i}" for i in range(40)] for kind in "ab"]
    texts = [(i, " ".join(random.choice(words[i % 2], 30))) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    held_out = hm.score_documents(docs, F.col("doc_id") >= 60, keep=["doc_id"]).where("row.doc_id < 60")
    better, n = held_out.agg(F.avg((F.col("score") - F.col("base_score")) / F.col("n_tokens")), F.count("*")).first()
    assert n == 60 and better > 0.2


def test_every_text_is_learnt_from_in_every_sweep(spark, monkeypatch):
    parts, expected = [], hm._expected

    def noted(coded, model):
        parts.append([row.number for row in coded.select("number").collect()])
        return expected(coded, model)

    monkeypatch.setattr(hm, "_expected", noted)
    docs = spark.createDataFrame([(i, f"word{i % 7} end") for i in range(60)], "doc_id int, text string")
    hm.score_documents(docs, F.lit(True), keep=["doc_id"])
    sweeps = [sum(parts[at : at + hm.PARTS], []) for at in range(0, len(parts), hm.PARTS)]
    assert len(sweeps) == hm.SWEEPS and all(len(read) == len(set(read)) == 60 for read in sweeps)


def test_nothing_to_learn_from_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    rows = hm.score_documents(docs, F.lit(None).cast("boolean"), keep=["doc_id"]).collect()
    assert [(row.n_known, row.train_tokens, row.base_score) for row in rows] == [(0, 0, 0.0)] * 2
    assert hm.score_documents(docs.limit(0), F.lit(True), keep=["doc_id"]).collect() == []
