"""What a change of rules does to the records that are already stored.

A rule only asks whether a metric is above its threshold. So all that counts of
a record is its ids and, for each metric, the highest threshold in use that it
exceeds. Records are counted by these in one pass, and the rules before and after
the change are matched with the counts, however many records there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.matching import SCOPE_FIELDS, sized_broadcast

METRICS = ("jitter", "time_cost", "dns_cost")
_RULE = ("scope_field", "scope_value", "metric", "threshold")


def _exceeded(metric: str, thresholds: list[float]) -> Column:
    """The highest of ``thresholds`` that the metric is above; null if none."""
    above = F.filter(F.array(*map(F.lit, thresholds)), lambda t: F.col(metric) > t) if thresholds else F.array()
    return F.when(F.col(metric).isNotNull() & ~F.isnan(metric), F.array_max(above.cast("array<double>"))).alias(metric)


def count_by_thresholds(records: DataFrame, rules: DataFrame) -> DataFrame:
    """``n`` records for each pair of ids and highest exceeded thresholds. Records with a detail match no rule and are left out."""
    used = rules.where(F.col("metric").isin(*METRICS) & F.col("threshold").isNotNull() & ~F.isnan("threshold")).select("metric", "threshold").distinct()
    of = {metric: [] for metric in METRICS}
    for row in used.collect():  # no more than there are rules
        of[row.metric].append(row.threshold)
    light = records.where("alarm_info_detail is null").select(*SCOPE_FIELDS, *[_exceeded(metric, sorted(of[metric])) for metric in METRICS])
    return light.groupBy(*SCOPE_FIELDS, *METRICS).agg(F.count(F.lit(1)).alias("n"))


def _in_scope(rule: str) -> Column:
    ids = F.coalesce(*[F.when(F.col(f"{rule}.scope_field") == field, F.col(field)) for field in SCOPE_FIELDS])
    return F.coalesce(ids == F.col(f"{rule}.scope_value"), F.lit(False))


def _matches(rule: str) -> Column:
    exceeded = F.coalesce(*[F.when(F.col(f"{rule}.metric") == metric, F.col(metric)) for metric in METRICS])
    return _in_scope(rule) & F.coalesce(exceeded >= F.col(f"{rule}.threshold"), F.lit(False))


def change_impact(records: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """For each rule name in either store, how many records it matches before and after, newly, and no longer.

    Each rule is judged alone. ``records_after`` is ``records_before`` plus
    ``records_gained`` minus ``records_lost``.
    """
    counts = count_by_thresholds(records, before.select(*_RULE).unionByName(after.select(*_RULE)))
    side = lambda rules, name: rules.select("rule_name", F.struct(*_RULE).alias(name))
    rules = side(before, "old").join(side(after, "new"), "rule_name", "full")
    scope = lambda rule: F.when(F.col(rule).isNotNull(), F.struct(F.col(f"{rule}.scope_field"), F.col(f"{rule}.scope_value")))
    scoped = rules.select("*", F.explode(F.array_distinct(F.array_compact(F.array(scope("old"), scope("new"))))).alias("scope"))
    tallies = None
    for field in SCOPE_FIELDS:
        own = scoped.where(F.col("scope.scope_field") == field)
        # A rule that changes its scope meets a record twice if both hold it; the old scope has it then.
        once = (scope("old") == F.col("scope")) | ~_in_scope("old")
        met = counts.join(sized_broadcast(own), F.col(field) == F.col("scope.scope_value")).where(F.coalesce(once, F.lit(True)))
        some = met.select("rule_name", "n", _matches("old").alias("was"), _matches("new").alias("is"))
        tallies = some if tallies is None else tallies.unionByName(some)
    total = lambda which, name: F.sum(F.when(which, F.col("n")).otherwise(0)).alias(name)
    was, now = F.col("was"), F.col("is")
    columns = {"records_before": was, "records_after": now, "records_gained": now & ~was, "records_lost": was & ~now}
    summed = tallies.groupBy("rule_name").agg(*[total(which, name) for name, which in columns.items()])
    return rules.select("rule_name").join(summed, "rule_name", "left").select("rule_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns])
