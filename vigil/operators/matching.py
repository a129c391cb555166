"""Matching probe records against rules.

Rules are small (a configuration table), records are huge. Rules are grouped
per scope value into an array sorted by priority (salience descending, then
name) and broadcast after a size check; each record picks up the candidate
arrays of its own ``alarm_id`` and ``task_type_name`` with two broadcast hash
joins, filters them with the threshold test and takes the first. Records are
never shuffled. One equi-join per scope field avoids the nested-loop join an
``OR`` of scopes would plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.metrics import metric_for_task_type, metric_value, strictly_above
from vigil.functions.order import epoch_us
from vigil.functions.text import jstr, template_detail
from vigil.operators.rules import always_valid, live_periods

SCOPE_FIELDS = ("alarm_id", "task_type_name")

# Upper bound on rule rows (or derived rows) shipped to every task.
MAX_BROADCAST_ROWS = 500_000


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, holding: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows; otherwise leave it to a shuffle join.

    Where the rows of ``df`` gather those of another frame, give that one as
    ``holding``, and its rows count.

    Beyond the bound the planner picks a sort-merge join, and adaptive
    execution splits skewed keys.
    """
    n = (df if holding is None else holding).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _entry(rules: DataFrame) -> Column:
    return F.struct(
        (-F.col("salience")).alias("neg_salience"),
        F.col("rule_name"),
        F.col("metric"),
        F.col("threshold"),
        F.col("write_once"),
        F.col("message"),
        F.col("append_id"),
        F.col("version"),
        F.col("valid_from"),
        F.col("valid_to"),
    )


def _with_validity(rules: DataFrame) -> DataFrame:
    return rules if "valid_from" in rules.columns else always_valid(rules)


def _first_only(rules: DataFrame) -> DataFrame:
    """Keep, per (scope, metric, threshold, validity), only the highest-priority rule.

    Rules equal in those fields fire on exactly the same records, so for
    first-match tagging of records without a detail only the first of them
    can win. Type-scoped rule sets shrink to a handful of entries per type.
    """
    group = ["scope_field", "scope_value", "metric", "threshold", "valid_from", "valid_to"]
    best = rules.where(F.col("threshold").isNotNull()).groupBy(*group).agg(F.min(_entry(rules)).alias("_e"))
    return best.select(
        "scope_field",
        "scope_value",
        "metric",
        "threshold",
        (-F.col("_e.neg_salience")).alias("salience"),
        F.col("_e.rule_name").alias("rule_name"),
        F.col("_e.write_once").alias("write_once"),
        F.col("_e.message").alias("message"),
        F.col("_e.append_id").alias("append_id"),
        F.col("_e.version").alias("version"),
        "valid_from",
        "valid_to",
    )


def with_candidates(records: DataFrame, rules: DataFrame, first_only: bool = False) -> DataFrame:
    """Add ``_candidates``: every rule version in scope of the record, in priority order."""
    rules = _with_validity(rules)
    if first_only:
        rules = _first_only(rules)
    out = records
    arrays = []
    for field in SCOPE_FIELDS:
        own = rules.where(F.col("scope_field") == F.lit(field))
        side = (
            own.groupBy(F.col("scope_value").alias(f"_sv_{field}"))
            .agg(F.sort_array(F.collect_list(_entry(rules))).alias(f"_rules_{field}"))
        )
        dtype = side.schema[f"_rules_{field}"].dataType.simpleString()
        out = out.join(sized_broadcast(side, holding=own), out[field] == F.col(f"_sv_{field}"), "left").drop(f"_sv_{field}")
        arrays.append(F.coalesce(F.col(f"_rules_{field}"), F.expr(f"cast(array() as {dtype})")))
    return out.withColumn("_candidates", F.concat(*arrays)).drop(*[f"_rules_{f}" for f in SCOPE_FIELDS])


def _fires(rule: Column, at_us: Column | None) -> Column:
    value = metric_value(rule["metric"])
    ok = strictly_above(value, rule["threshold"])
    ok = ok & (~rule["write_once"] | F.col("alarm_info_detail").isNull())
    if at_us is not None:
        ok = ok & (rule["valid_from"].isNull() | (rule["valid_from"] <= at_us))
        ok = ok & (rule["valid_to"].isNull() | (at_us < rule["valid_to"]))
    return F.coalesce(ok, F.lit(False))


def arrival_us() -> Column:
    return epoch_us(F.col("received_at"))


def tag_text(hit: Column) -> Column:
    """Rule message, followed by the record id when the rule appends it (null written as ``null``)."""
    return F.when(hit["append_id"], F.concat(jstr(hit["message"]), jstr(F.col("id")))).otherwise(jstr(hit["message"]))


def _hits(records: DataFrame, rules: DataFrame, at: Column | None, first_only: bool = False) -> DataFrame:
    cands = with_candidates(records, rules, first_only)
    return cands.withColumn("_hits", F.filter(F.col("_candidates"), lambda r: _fires(r, at))).drop("_candidates")


def tag_first(records: DataFrame, rules: DataFrame, at: Column | None = None) -> DataFrame:
    """Tag each record by the first rule in priority order that fires on it.

    Records that arrive with a detail are never re-tagged. Adds ``tag`` (the
    new detail or null), ``rule_name`` and ``rule_version`` of the tagging rule.
    ``at`` restricts rules to those in force at that instant (epoch µs).
    """
    hits = _hits(records, rules, at, first_only=True)
    first = F.when(F.col("alarm_info_detail").isNull(), F.array_min(F.col("_hits")))
    out = hits.withColumn("_hit", first).drop("_hits")
    return out.withColumn("tag", tag_text(F.col("_hit"))).select(
        *records.columns,
        F.col("tag"),
        F.col("_hit.rule_name").alias("rule_name"),
        F.col("_hit.version").alias("rule_version"),
    ).withColumn("tag", F.when(F.col("rule_name").isNotNull(), F.col("tag")))


def tag_all(records: DataFrame, rules: DataFrame, at: Column | None = None) -> DataFrame:
    """One row per (record, firing rule), each rule judged alone on the record as it arrived."""
    hits = _hits(records, rules, at).where(F.col("alarm_info_detail").isNull())
    exploded = hits.select(*records.columns, F.explode("_hits").alias("_hit"))
    return exploded.select(
        *records.columns,
        tag_text(F.col("_hit")).alias("tag"),
        F.col("_hit.rule_name").alias("rule_name"),
        F.col("_hit.version").alias("rule_version"),
    )


def live_at(rules: DataFrame, at: Column | None = None) -> Column:
    """Whether the rule set is non-empty (at instant ``at`` when rules carry validity).

    The merged live periods, at most one per rule version, are read back once
    and become one constant array.
    """
    rows = live_periods(_with_validity(rules)).collect()
    if at is None or not rows:
        return F.lit(bool(rows))
    periods = F.arrays_zip(F.lit([r["valid_from"] for r in rows]).alias("since"), F.lit([r["valid_to"] for r in rows]).alias("until"))
    return F.coalesce(F.exists(periods, lambda p: (at >= p["since"]) & (at < p["until"])), F.lit(False))


def alarms_first_match(records: DataFrame, rules: DataFrame, at: Column | None = None) -> DataFrame:
    """Records that are alarms under first-match tagging.

    A record arriving with a detail keeps it (``rule_name`` null) and is an
    alarm when some rule is in force; otherwise it is an alarm when a rule
    tags it, and the tag becomes its detail.
    """
    tagged = tag_first(records, rules, at)
    live = live_at(rules, at)
    arrived = F.col("alarm_info_detail").isNotNull()
    return tagged.where(F.col("rule_name").isNotNull() | (arrived & live)).withColumn(
        "alarm_info_detail", F.coalesce(F.col("alarm_info_detail"), F.col("tag"))
    ).drop("tag")


def alarm_filter(records: DataFrame) -> DataFrame:
    """Records that carry an alarm detail (any non-null text)."""
    return records.where(F.col("alarm_info_detail").isNotNull())


def with_template(records: DataFrame, templates: DataFrame) -> DataFrame:
    """Attach the active template whose id equals the record's ``alarm_id`` (broadcast, size-checked)."""
    active = templates.where(F.col("delete_flag") == F.lit(0)).select(
        F.col("id").alias("template_id"), F.col("task_type_name").alias("template_type")
    )
    return records.join(sized_broadcast(active), records["alarm_id"] == F.col("template_id"), "left")


def scope_guard(records: DataFrame, templates: DataFrame) -> DataFrame:
    """Whether each record is in scope of an active template rule (exact id match)."""
    joined = with_template(records, templates)
    return joined.select("record_seq", F.col("template_id").isNotNull().alias("in_scope"), "template_id")


def threshold_predicate(records: DataFrame, templates: DataFrame) -> DataFrame:
    """For in-scope records: the template's metric and whether it is strictly above 1."""
    joined = with_template(records, templates).where(F.col("template_id").isNotNull())
    metric = metric_for_task_type(F.col("template_type"))
    return joined.select(
        "record_seq",
        metric.alias("metric"),
        strictly_above(metric_value(metric), F.lit(1.0)).alias("passes"),
    )


def annotate_alarm(records: DataFrame, templates: DataFrame) -> DataFrame:
    """Set the template detail on firing records unless they already carry one (write-once)."""
    joined = with_template(records, templates)
    metric = metric_for_task_type(F.col("template_type"))
    fires = (
        F.col("alarm_info_detail").isNull()
        & F.col("template_id").isNotNull()
        & strictly_above(metric_value(metric), F.lit(1.0))
    )
    return joined.select(
        "record_seq",
        F.when(fires, template_detail(F.col("template_type"), F.col("template_id")))
        .otherwise(F.col("alarm_info_detail"))
        .alias("alarm_info_detail"),
        fires.alias("annotated"),
    )
