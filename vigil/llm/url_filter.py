"""Accepting and rejecting URLs by rules and by two character language models.

One model learns accepted URLs and one rejected URLs: variable-order Markov
models that predict each character from up to ``ORDER`` characters before it and
blend in shorter contexts where longer ones were seldom seen. A URL is judged by
the difference of its log-likelihoods per character. The limit is calibrated on
hosts that the models never saw.

All of it is DataFrame work: every character of every URL is one n-gram, the
models are aggregated n-gram counts, and only distinct n-grams are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import stored
from vigil.llm.urls import host_of, path_of
from vigil.operators.matching import sized_broadcast

ORDER = 3
_START = "\u0002"  # stands before the first character of a URL
HELD_OUT = 5
_CHARACTERS = 256  # a character never seen has this share of the shortest context's remainder


@dataclass(frozen=True)
class Rule:
    """``site`` is a host, then a path prefix, such as ``example.org/en/``."""

    site: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, own_path = self.site.partition("/")
        return ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)


def first_fit(rules: list[Rule], host: Column, path: Column, value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda r: (-len(r.site), r.site))
    return F.coalesce(*[F.when(r.fits(host, path), F.lit(value(r))) for r in ordered], F.lit(None).cast("string"))


def _grams(urls: DataFrame) -> DataFrame:
    """One row per character of each row's ``url``, with up to ``ORDER`` characters before it."""
    padded = F.concat(F.lit(_START * ORDER), F.col("url"))
    places = F.sequence(F.lit(1), F.length("url"))
    return urls.where("length(url) > 0").select("*", F.explode(F.transform(places, lambda i: F.substring(padded, i, F.lit(ORDER + 1)))).alias("gram"))


def _model_scores(counts: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``, the log of its last character's odds between accepted and rejected URLs.

    ``counts`` has ``good`` and ``bad`` for each gram of full length. Every
    context gives the share of its remainder that equals how many different
    characters followed it (Witten-Bell smoothing).
    """
    shorter = None
    level = counts
    levels = [counts]
    for size in range(ORDER, 0, -1):
        level = level.groupBy(F.expr(f"right(gram, {size})").alias("gram")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        levels.append(level)
    for level in reversed(levels):
        context = F.expr("left(gram, length(gram) - 1)").alias("context")
        totals = level.groupBy(context).agg(
            *[F.sum(c).alias(f"{c}_all") for c in ("good", "bad")], *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("good", "bad")]
        )
        level = level.select("*", context).join(totals, "context")
        if shorter is None:
            level = level.withColumns({f"{c}_less": F.lit(1 / _CHARACTERS) for c in ("good", "bad")})
        else:
            below = shorter.select(F.col("gram").alias("suffix"), *[F.col(f"{c}_share").alias(f"{c}_less") for c in ("good", "bad")])
            level = level.join(below, F.expr("right(gram, length(gram) - 1)") == F.col("suffix"))
        share = lambda c: F.when(F.col(f"{c}_all") == 0, F.col(f"{c}_less")).otherwise(
            (F.col(c) + F.col(f"{c}_kinds") * F.col(f"{c}_less")) / (F.col(f"{c}_all") + F.col(f"{c}_kinds"))
        )
        shorter = stored(level.select("gram", share("good").alias("good_share"), share("bad").alias("bad_share")), "url_model")
    return shorter.select("gram", F.log(F.col("good_share") / F.col("bad_share")).alias("ratio"))


def likelihood_ratios(urls: DataFrame) -> DataFrame:
    """``url`` and ``ratio``, the mean log odds per character, for each distinct ``url`` that is not empty.

    ``urls`` has distinct ``url`` values and ``good``: whether it is an accepted
    (true) or rejected (false) example, or none (null). Without examples of either
    kind its model knows nothing and finds all characters alike.
    """
    grams = _grams(urls)
    counts = grams.groupBy("gram").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    scores = _model_scores(stored(counts, "url_grams"))
    return grams.join(sized_broadcast(scores), "gram").groupBy("url").agg(F.avg("ratio").alias("ratio"))


def _limit(examples: DataFrame, spared: float) -> float:
    """The ratio from which on URLs are accepted, from examples with their ``kind``, ``ratio`` and whether they are ``unseen``."""

    def edge(kind: bool, share: float) -> Column:
        of = lambda rows: F.percentile_approx(F.when((F.col("kind") == kind) & rows, F.col("ratio")), share, 10_000)
        return F.coalesce(of(F.col("unseen")), of(F.lit(True)))

    accepted, rejected = examples.agg(edge(True, 1 - spared), edge(False, spared)).first()
    if accepted is None or rejected is None:
        return float("-inf") if rejected is None else float("inf")
    return min(accepted, (accepted + rejected) / 2)


def filter_urls(pages: DataFrame, rules: list[Rule], bad_terms: list[str], spared: float = 0.98) -> DataFrame:
    """``pages`` as a struct ``row``, with ``host``, ``path``, ``rule``, ``ratio`` and ``verdict``.

    The longest rule that fits a URL decides. The others are judged by the two
    models. URLs whose host has any of ``bad_terms`` are rejected examples, all
    others accepted ones, but for those that a rule blocks: a rule closes part of a
    site, which says nothing of how URLs to reject look.

    One host in ``HELD_OUT`` is kept from the models to set the limit: ``spared`` of
    the accepted examples there lie above it. It is lower where the rejected ones
    leave room: halfway to what ``spared`` of them stay under. A kind without
    held-out hosts is measured on its other ones; without rejected examples all
    pass. Null and empty URLs that no rule fits are blocked. Repeated URLs count once.
    """
    url = F.col("url")
    host, path = host_of(url), path_of(url)
    parts = pages.select(F.struct("*").alias("row"), url).select("*", host.alias("host"), path.alias("path"))
    ruled = first_fit(rules, F.col("host"), F.col("path"), lambda r: r.verdict)
    bad_host = F.coalesce(*[F.when(F.contains("host", F.lit(t)), F.lit(True)) for t in bad_terms], F.lit(False))
    kind = F.when(bad_host, F.lit(False)).when(F.coalesce(ruled != "block", F.lit(True)), F.lit(True))
    unseen = F.pmod(F.xxhash64("host"), F.lit(HELD_OUT)) == 0
    distinct = stored(parts.where("url is not null").select("url", kind.alias("kind"), unseen.alias("unseen")).distinct(), "distinct_urls")
    ratios = stored(likelihood_ratios(distinct.select("url", F.when(~F.col("unseen"), F.col("kind")).alias("good"))), "url_ratios")
    limit = _limit(ratios.join(distinct, "url"), spared)
    judged = F.when(F.col("ratio") >= limit, "allow").otherwise("block")
    found = parts.join(ratios.withColumnRenamed("url", "of_url"), url == F.col("of_url"), "left")
    rule = first_fit(rules, F.col("host"), F.col("path"), lambda r: r.site)
    return found.select("row", "host", "path", rule.alias("rule"), "ratio", F.coalesce(ruled, judged).alias("verdict"))
