"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds the majority of each bit over the hashes of all word
shingles. Two fingerprints that differ in at most ``d`` bits, cut into ``d + k``
blocks, agree in at least ``k`` whole blocks (the pigeonhole principle). They
meet on every choice of ``k`` blocks, then their distance is checked, so no close
pair is missed and few others meet.

Equal fingerprints are one row from the start, so a group of copies of any size
costs as much as one document.
"""

from __future__ import annotations

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.common import drop_held, in_small_batches, stored, whole_row
from vigil.llm.components import connected_components

BITS = 64
SEED = 42
_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, width: int = 4) -> int:
    """The 64-bit fingerprint of a UTF-8 text, unsigned.

    Case is ignored for A-Z. Words are what ASCII white space separates. A text
    of fewer than ``width`` words is a single shingle; one without words gives 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    width = min(width, len(words))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(islice(words, i, None) for i in range(width)))), repeat(SEED))
    set_bits = np.zeros(BITS, np.int64)
    while len(some := np.fromiter(islice(hashes, _AT_ONCE), ">u8")):
        set_bits += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(words) - width + 1).tobytes(), "big")


def fingerprint_column(text, width: int = 4):
    """A column of fingerprints as signed 64-bit numbers."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        drop_held()
        found = np.fromiter((fingerprint(t.as_py(), width) for t in texts.cast(pa.large_binary())), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return of(text)


def block_masks(max_bits: int, count: int) -> list[int]:
    """Masks of the block choices to join ``count`` fingerprints on.

    The more fingerprints there are, the more blocks must agree, so that a join
    key has about as many values as there are fingerprints.
    """
    agree = 1
    while BITS * agree // (max_bits + agree) < math.log2(max(count, 2)) and agree < 8:
        agree += 1
    blocks = max_bits + agree
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block, agree)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a`` < ``b`` that join all distinct ``fingerprint`` values differing in at most ``max_bits`` bits.

    Fingerprints that share blocks link to the smallest of them if it is close,
    and then need no links among each other. Only those too far from it are
    compared with all others there. So each close pair is joined, directly or by
    way of others, but a large group of near copies doesn't give all its pairs.
    Pass a stored table of distinct values.
    """
    masks = block_masks(max_bits, fingerprints.count())
    choices = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("blocks")) for i, m in enumerate(masks)])
    keyed = fingerprints.select("fingerprint", F.explode(choices).alias("key")).select("key.choice", "key.blocks", "fingerprint")
    sharing = Window.partitionBy("choice", "blocks")
    keyed = keyed.select("*", F.min("fingerprint").over(sharing).alias("first"), F.max("fingerprint").over(sharing).alias("last")).where("first < last")
    close = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits
    to_first = keyed.where((F.col("first") < F.col("fingerprint")) & close("first", "fingerprint")).select("first", "fingerprint")
    far = keyed.where(~close("first", "fingerprint")).select("choice", "blocks", F.col("fingerprint").alias("far"))
    others = far.join(keyed, ["choice", "blocks"]).where((F.col("far") != F.col("fingerprint")) & close("far", "fingerprint"))
    return to_first.union(others.select(F.least("far", "fingerprint"), F.greatest("far", "fingerprint"))).toDF("a", "b").distinct()


def near_duplicates(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed), ``text_hash`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``max_bits`` differing bits lead to, the row's own included. Null and empty
    texts have fingerprint 0 and link like any other. A null ``doc_id`` is
    never the smallest, unless a component has no other. Repeated rows are
    returned as often as they occur; an empty table gives an empty table.
    """
    light = stored(in_small_batches(docs).select("doc_id", fingerprint_column("text", width).alias("fingerprint"), F.xxhash64("text").alias("text_hash")), "fingerprints")
    distinct = stored(light.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    linked = connected_components(close_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("key", "fingerprint")
    roots = distinct.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = roots.join(smallest, "root").select("fingerprint", "component_id")
    return light.join(groups, "fingerprint").select("doc_id", "fingerprint", "text_hash", "component_id")


def keep_one_per_group(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the row with the smallest ``doc_id``.

    Of rows that share this id, the one with the smallest text hash stays, once.
    All columns are returned as they are.
    """
    found = near_duplicates(docs, width, max_bits)
    # Rows without an id form groups by fingerprint, as no id names their group.
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    kept = found.groupBy(group.alias("group")).agg(F.min(first).alias("first")).select("first.*")
    # A null id cannot be a join key; the text hash and the flag stand for it.
    kept = kept.select("no_id", F.coalesce("doc_id", F.lit(0)).alias("id"), "text_hash")
    keyed = whole_row(docs, no_id=F.col("doc_id").isNull(), id=F.coalesce("doc_id", F.lit(0)), text_hash=F.xxhash64("text"))
    return keyed.join(kept, ["no_id", "id", "text_hash"], "left_semi").dropDuplicates(["no_id", "id", "text_hash"]).select("row.*")
