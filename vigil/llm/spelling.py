"""Spelling variants: words one character apart, and the common word each varies.

The words form two tries, one read forwards and one backwards. A place in a word
is a pair of nodes: that of the letters before it and that of the letters after
it. Two words that differ in one replaced letter share the pair around this
letter. If one word has a letter more, its pair around that letter is also the
pair between two letters of the other word. So equal pairs of integers give
exactly the neighbours, and no word is compared with words that are not near.

A node's number is made from its parent's number and the letter that leads to it
(a polynomial modulo a prime), so any task can number any word on its own.
Two different pairs meet only if both of their numbers collide, which for words
of 100 letters has a chance below 1e-32.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.common import in_small_batches, stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_PRIME = (1 << 61) - 1
_BASE = 0x1F3D5B79A2C4E687 % _PRIME
# Words counted in a task before it hands its counts on, and rows in a batch it returns.
_WORDS_HELD = 200_000
_ROWS_AT_ONCE = 100_000


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences, over the whole ``text`` of all documents.

    Words are maximal runs of Latin letters; only A-Z are lower-cased. Shorter
    and rarer words are left out. Null and empty texts have no words.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def handed_on() -> pa.RecordBatch:
            long = {word: n for word, n in counts.items() if len(word) >= min_length}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).drop_null().cast(pa.large_binary()):
                # As bytes, lower() changes A-Z alone.
                counts.update(map(re.Match.group, LETTERS.finditer(text.as_py().lower().decode())))
                if len(counts) > _WORDS_HELD:
                    yield handed_on()
        yield handed_on()

    counted = in_small_batches(docs).select("text").mapInArrow(partial, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node pairs around each letter of each word (``gap``) and between its letters.

    ``fresh`` is false for a letter that repeats the one before it: leaving out
    either of them gives the same word, which must count once.
    """
    rows: list[list] = [[], [], [], [], []]

    def full() -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
        batch = pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(rows, kinds)], ["rank", "before", "after", "gap", "fresh"])
        for column in rows:
            column.clear()
        return batch

    def child(node: int, letter: int) -> int:
        return (node * _BASE + letter) % _PRIME

    for batch in batches:
        for rank, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            letters = [*map(ord, word)]
            before = [*accumulate(letters, child, initial=1)]
            after = [*accumulate(reversed(letters), child, initial=1)][::-1]
            size = len(letters)
            rows[0] += [rank] * (2 * size + 1)
            rows[1] += before[:-1] + before
            rows[2] += after[1:] + after
            rows[3] += [True] * size + [False] * (size + 1)
            rows[4] += [i == 0 or letters[i] != letters[i - 1] for i in range(size)] + [False] * (size + 1)
            if len(rows[0]) > _ROWS_AT_ONCE:
                yield full()
    yield full()


def _neighbours(ranked: DataFrame) -> DataFrame:
    """``rank``, ``n_near`` and ``best``, the highest rank among the near words, for words that have any.

    A pair of nodes is shared by at most one word for each letter of the
    alphabet and one that lacks the letter, however many words there are. Its
    words are counted and ranked, not paired with each other.
    """
    places = ranked.select("rank", "word").mapInArrow(_places, "rank long, before long, after long, gap boolean, fresh boolean")
    pair = Window.partitionBy("before", "after")
    of = lambda which: F.when(which, F.col("rank"))
    met = places.select(
        "*",
        F.count(of(F.col("gap"))).over(pair).alias("replaced"),
        F.max(of(F.col("gap"))).over(pair).alias("top"),
        F.max(of(~F.col("gap"))).over(pair).alias("shorter"),
        F.count(of(F.col("fresh"))).over(pair).alias("longer"),
        F.max(of(F.col("fresh"))).over(pair).alias("top_longer"),
    ).where("replaced + if(shorter is null, 0, 1) > 1")
    met = met.withColumn("second", F.max(of(F.col("gap") & (F.col("rank") < F.col("top")))).over(pair))
    shorter = F.when(F.col("fresh"), F.col("shorter"))
    found = met.select(
        "rank",
        F.when(F.col("gap"), F.col("replaced") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)).otherwise(F.col("longer")).alias("near"),
        F.when(F.col("gap"), F.greatest(F.when(F.col("rank") < F.col("top"), F.col("top")).otherwise(F.col("second")), shorter))
        .otherwise(F.col("top_longer"))
        .alias("best"),
    )
    return found.where("near > 0").groupBy("rank").agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``rank`` and ``root``, where following ``form`` from word to word ends. Each step doubles the distance covered."""
    reached = stored(forms.select("rank", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not reached.where("moved").isEmpty():
        ahead = reached.select(F.col("rank").alias("root"), F.col("root").alias("further"))
        reached = stored(
            reached.join(ahead, "root", "left").select("rank", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots"
        )
    return reached.select("rank", "root")


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Near words, form and root for each row of ``words`` (distinct ``word`` and its count ``n``).

    Two words are near if one inserted, deleted or replaced character turns one
    into the other. ``n_near`` counts a word's near words. ``form`` is the one
    with the largest ``n`` (of equal ones, the first in code-point order) if it
    occurs at least ``times`` times as often as the word, which must be over 1; else null.
    ``root`` is the last word that forms lead to, the word itself if it has no
    form. Null words are left out; an empty table gives an empty table.
    """
    if times <= 1:
        raise ValueError("times must be over 1, or forms could go round in a circle")
    # Later in this order means a better form, so one number stands for a word and its standing.
    ordered = words.where("word is not null").select("word", F.col("n").cast("long").alias("n")).orderBy("n", F.desc("word"))
    ranked = stored(ordered.select(F.monotonically_increasing_id().alias("rank"), "word", "n"), "ranked_words")
    form = ranked.select(F.col("rank").alias("best"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    near = stored(
        ranked.join(_neighbours(ranked), "rank").join(form, "best").select("rank", "n_near", "best", F.col("form_n") >= times * F.col("n")).toDF("rank", "n_near", "best", "common"),
        "near_words",
    )
    roots = _last_forms(near.where("common").select("rank", F.col("best").alias("form")))
    root = ranked.select(F.col("rank").alias("root"), F.col("word").alias("root_word"))
    found = near.join(roots, "rank", "left").withColumn("best", F.when(F.col("common"), F.col("best"))).join(form, "best", "left").join(root, "root", "left")
    return ranked.join(found.select("rank", "n_near", "form_word", "form_n", "root_word"), "rank", "left").select(
        "word",
        F.col("form_word").alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        "form_n",
    )
