"""Order-dependent computations that stay parallel when one key is hot.

Arrival order is global ((received_at, record_seq)), and some keys hold a large
share of all alarms, so neither a global window nor a per-key window over the
whole history may run in one task. Both helpers cut the order into time
buckets of ``received_at``: each bucket is processed on its own, and a small
per-bucket summary (its maximum, or its last few items) is carried forward
with a window over the summaries, whose size grows with the time span only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.order import ARRIVAL, epoch_us
from vigil.operators.matching import sized_broadcast

# Default width of an arrival bucket: ten seconds.
DEFAULT_BUCKET_US = 10_000_000


def _bucket(width_us: int) -> Column:
    return F.floor(epoch_us(F.col("received_at")) / F.lit(width_us)).cast("long")


def last_items(arr: Column, k: int) -> Column:
    """The last ``k`` elements of an array (all of them when it is shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(k - 1), F.lit(1)), k)


def max_before(df: DataFrame, value: str, out: str = "max_before", width_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Add ``out``: the largest ``value`` over all rows strictly earlier in arrival order.

    Null values never count. This is a distributed prefix scan: a running
    maximum inside each arrival bucket, plus the maximum of all earlier buckets.
    """
    d = df.withColumn("_b", _bucket(width_us))
    inside = Window.partitionBy("_b").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.max(value).over(inside))
    per_bucket = d.groupBy("_b").agg(F.max(value).alias("_bmax"))
    # One row per bucket: small, ordered once.
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_b", F.max("_bmax").over(earlier).alias("_carry"))
    joined = d.join(sized_broadcast(carry), "_b", "left")
    return joined.withColumn(out, F.greatest(F.col("_local"), F.col("_carry"))).drop("_b", "_local", "_carry")


def _key_cols(key: str) -> list[Column]:
    return [F.coalesce(F.col(key), F.lit("")).alias("_k"), F.col(key).isNull().alias("_kn")]


def keyed_recent(
    df: DataFrame,
    key: str,
    k: int,
    item: Column,
    width_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Per key in arrival order: add ``_n`` (1-based position) and ``_recent``.

    ``_recent`` holds ``item`` of the last ``k`` rows of the key ending at this
    row, oldest first. A null key is its own key. Each (key, bucket) is
    sorted on its own; a bucket's position offset and the items carried in
    from earlier buckets come from a per-(key, bucket) summary that keeps at
    most ``k - 1`` items, so no task ever holds a key's whole history.
    """
    part = ["_k", "_kn", "_b"]
    d = df.select("*", *_key_cols(key), _bucket(width_us).alias("_b"), item.alias("_item"))
    w = Window.partitionBy(*part).orderBy(*ARRIVAL)
    d = d.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.collect_list("_item").over(w.rowsBetween(-(k - 1), 0)).alias("_local"),
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_bcnt"),
    )
    tail_keep = max(k - 1, 1)
    tails = (
        d.where(F.col("_pos") > F.col("_bcnt") - F.lit(tail_keep))
        .groupBy(*part)
        .agg(
            F.max("_bcnt").alias("_bcnt"),
            F.sort_array(F.collect_list(F.struct("_pos", "_item"))).alias("_t"),
        )
        .withColumn("_t", F.transform("_t", lambda x: x["_item"]))
    )
    by_bucket = Window.partitionBy("_k", "_kn").orderBy("_b")
    summary = tails.select(
        *part,
        F.coalesce(F.sum("_bcnt").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        last_items(F.flatten(F.collect_list("_t").over(by_bucket.rowsBetween(-tail_keep, -1))), tail_keep).alias("_carry"),
    )
    joined = d.join(summary, part, "left")
    carry = F.col("_carry") if k > 1 else F.slice(F.col("_carry"), 1, 0)
    return joined.select(
        *df.columns,
        (F.col("_before") + F.col("_pos")).alias("_n"),
        last_items(F.concat(carry, F.col("_local")), k).alias("_recent"),
    )


def first_n(df: DataFrame, key: str, n: int) -> DataFrame:
    """The first ``n`` rows of each key in arrival order, with ``_rn`` (1..n).

    ``row_number() <= n`` is planned as a window group limit, which trims each
    key to ``n`` rows before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(*ARRIVAL)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)


def last_n(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The last ``n`` rows of each group in arrival order, with ``_rn`` counted from the end."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in ARRIVAL])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
