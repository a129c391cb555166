"""Connected components of links between keys, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Join every key's neighbours to the smallest key it sees.

    ``larger``: only neighbours above the key move; else those up to the key.
    """
    both = links.select(F.col("a").alias("key"), F.col("b").alias("other"))
    if larger:
        both = both.union(links.select("b", "a"))
        root = both.groupBy("key").agg(F.least("key", F.min("other")).alias("root"))
        moved = both.join(root, "key").where("other > key").select("other", "root")
    else:
        both = links.select(F.greatest("a", "b").alias("key"), F.least("a", "b").alias("other"))
        root = both.groupBy("key").agg(F.min("other").alias("root"))
        moved = both.join(root, "key").select("other", "root").union(root.select("key", "root"))
    return moved.toDF("a", "b").where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``key`` and ``root``, the smallest key of its component, for every key in ``links`` (columns ``a``, ``b``).

    Alternates two kinds of star contraction until the links stop changing,
    which takes a number of steps that grows with the logarithm of the longest
    chain. Keys without links to other keys are not returned.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = lambda df: df.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = mark(links)
    while before[0]:
        links = stored(_stars(_stars(links, larger=True), larger=False), "links")
        now = mark(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("key"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
