"""What changed between the published snapshots of a rule store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.matching import sized_broadcast

_CONTENT = ("scope_field", "scope_value", "metric", "threshold")


def published_in_order(runs: DataFrame) -> DataFrame:
    """``at``, the publication of each snapshot (``published_at``, ``snapshot_version``), and ``next``, the one after it.

    Runs that never published are left out. Each day is put in order on its own;
    only its first snapshot is passed on to the day before.
    """
    at = F.struct("published_at", "snapshot_version")
    published = runs.where("published_at is not null").select(at.alias("at"), F.to_date("published_at").alias("day"))
    days = published.groupBy("day").agg(F.min("at").alias("first"))
    days = days.select("day", F.lead("first").over(Window.orderBy("day")).alias("next_day"))
    following = F.lead("at").over(Window.partitionBy("day").orderBy("at"))
    return published.join(sized_broadcast(days), "day").select("at", F.coalesce(following, "next_day").alias("next"))


def snapshot_changes(runs: DataFrame, snapshot_rules: DataFrame) -> DataFrame:
    """Rules that each published snapshot added, removed or changed against the one before it.

    Every stored rule is sent to its own snapshot as what is there now, and to the
    next one as what was there before. One aggregation by snapshot and rule then
    shows the differences, so no snapshot is read whole in one place and none is
    joined with another. Repeated rows count once.
    """
    order = published_in_order(runs).withColumn("snapshot_version", F.col("at.snapshot_version"))
    content = F.struct(*_CONTENT)
    placed = snapshot_rules.join(sized_broadcast(order), "snapshot_version")
    seen = F.array(
        F.struct(F.col("at"), content.alias("after"), F.lit(None).cast(_struct_type(snapshot_rules)).alias("before")),
        F.struct(F.col("next").alias("at"), F.lit(None).cast(_struct_type(snapshot_rules)).alias("after"), content.alias("before")),
    )
    sides = placed.select("rule_name", F.explode(seen).alias("s")).select("rule_name", "s.*").where("at is not null")
    compared = sides.groupBy("at", "rule_name").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return compared.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "at.snapshot_version",
        "at.published_at",
        "rule_name",
        change.alias("change"),
        F.col("before.threshold").alias("threshold_before"),
        F.col("after.threshold").alias("threshold_after"),
    )


def _struct_type(rules: DataFrame):
    return rules.select(F.struct(*_CONTENT).alias("c")).schema["c"].dataType
