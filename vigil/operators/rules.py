"""Threshold rules: from templates, from the versioned rule store, and the store sync.

A rule is a row: it is in scope for a record when the record's column named by
``scope_field`` equals ``scope_value``, and fires when the record's column
named by ``metric`` is present, not NaN and strictly above ``threshold``.
Rules carry a validity interval ``[valid_from, valid_to)`` in epoch microseconds (null
means unbounded) so that one matcher serves a fixed rule set, rules that
change while data streams, and a single newest rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.metrics import metric_for_task_type
from vigil.functions.order import epoch_us
from vigil.functions.text import template_detail

RULE_COLUMNS = (
    "rule_name",
    "scope_field",
    "scope_value",
    "metric",
    "threshold",
    "salience",
    "write_once",
    "message",
    "append_id",
)
VERSIONED_COLUMNS = RULE_COLUMNS + ("version",)
MATCH_COLUMNS = VERSIONED_COLUMNS + ("valid_from", "valid_to")

# Generated template rules run at this priority.
TEMPLATE_SALIENCE = 98


def active_templates(templates: DataFrame) -> DataFrame:
    """Templates in use: ``delete_flag`` exactly 0 (1, 2, other values and null are dropped)."""
    return templates.where(F.col("delete_flag") == F.lit(0)).select("id", "task_type_name")


def rules_by_alarm_id(templates: DataFrame) -> DataFrame:
    """One write-once rule per active template, scoped to its own alarm id, firing above 1."""
    t = active_templates(templates)
    return t.select(
        F.col("id").alias("rule_name"),
        F.lit("alarm_id").alias("scope_field"),
        F.col("id").alias("scope_value"),
        metric_for_task_type(F.col("task_type_name")).alias("metric"),
        F.lit(1.0).alias("threshold"),
        F.lit(TEMPLATE_SALIENCE).cast("int").alias("salience"),
        F.lit(True).alias("write_once"),
        template_detail(F.col("task_type_name"), F.col("id")).alias("message"),
        F.lit(False).alias("append_id"),
    )


def rules_by_task_type(templates: DataFrame) -> DataFrame:
    """One overwriting rule per active template, scoped to its task type, firing above 0."""
    t = active_templates(templates)
    return t.select(
        F.col("id").alias("rule_name"),
        F.lit("task_type_name").alias("scope_field"),
        F.col("task_type_name").alias("scope_value"),
        metric_for_task_type(F.col("task_type_name")).alias("metric"),
        F.lit(0.0).alias("threshold"),
        F.lit(TEMPLATE_SALIENCE).cast("int").alias("salience"),
        F.lit(False).alias("write_once"),
        template_detail(F.col("task_type_name"), F.col("id")).alias("message"),
        F.lit(False).alias("append_id"),
    )


def _distinct_log(rule_log: DataFrame) -> DataFrame:
    # Rows equal in (rule_name, version) are copies of one write.
    return rule_log.dropDuplicates(["rule_name", "version"])


def active_rule_set(rule_log: DataFrame) -> DataFrame:
    """Live rules: the newest version per ``rule_name``, tombstones removed."""
    row = F.struct(*[F.col(c) for c in VERSIONED_COLUMNS + ("deleted",)])
    newest = _distinct_log(rule_log).groupBy("rule_name").agg(F.max_by(row, F.col("version")).alias("r"))
    return newest.select("r.*").where(~F.col("deleted")).select(*VERSIONED_COLUMNS)


def always_valid(rules: DataFrame) -> DataFrame:
    """Give a fixed rule set an unbounded validity interval."""
    out = rules
    if "version" not in out.columns:
        out = out.withColumn("version", F.lit(None).cast("long"))
    return out.select(
        *VERSIONED_COLUMNS,
        F.lit(None).cast("long").alias("valid_from"),
        F.lit(None).cast("long").alias("valid_to"),
    )


def rules_in_force(rule_log: DataFrame) -> DataFrame:
    """Rule versions with the interval in which each is the one in force for its name.

    At time t the version in force for a name is the greatest version among
    its rows written at or before t; a tombstone in force means no rule.
    The log is small and fixed, so the per-name window below is cheap.
    """
    log = _distinct_log(rule_log).withColumn("written_us", epoch_us(F.col("written_at")))
    row = F.struct(*[F.col(c) for c in ("version",) + RULE_COLUMNS + ("deleted",)])
    per_write = log.groupBy("rule_name", "written_us").agg(F.max(row).alias("w"))
    by_time = Window.partitionBy("rule_name").orderBy("written_us")
    in_force = per_write.select(
        "rule_name",
        F.col("written_us").alias("valid_from"),
        F.lead("written_us").over(by_time).alias("valid_to"),
        F.max("w").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("r"),
    )
    return in_force.where(~F.col("r.deleted")).select(
        *[F.col(f"r.{c}").alias(c) for c in VERSIONED_COLUMNS], "valid_from", "valid_to"
    )


def newest_rule_timeline(rule_log: DataFrame) -> DataFrame:
    """The single rule in force over time: the row with the latest ``written_at`` not after t.

    Ties at one instant go to the smallest ``rule_name``. Intervals whose row is
    a tombstone are dropped, so no rule applies then.
    """
    log = _distinct_log(rule_log).withColumn("written_us", epoch_us(F.col("written_at")))
    row = F.struct(*[F.col(c) for c in RULE_COLUMNS + ("version", "deleted")])
    per_instant = log.groupBy("written_us").agg(F.min(row).alias("r"))
    # Rule writes are a small fixed log: one ordered pass over its instants.
    by_time = Window.orderBy("written_us")
    timeline = per_instant.select(
        "r",
        F.col("written_us").alias("valid_from"),
        F.lead("written_us").over(by_time).alias("valid_to"),
    )
    return timeline.where(~F.col("r.deleted")).select(
        *[F.col(f"r.{c}").alias(c) for c in VERSIONED_COLUMNS], "valid_from", "valid_to"
    )


def latest_rule(rule_log: DataFrame) -> DataFrame:
    """The most recently written rule row (ties to the smallest name), or nothing if it is a tombstone."""
    log = _distinct_log(rule_log)
    key = F.struct((-epoch_us(F.col("written_at"))).alias("neg_written"), F.col("rule_name"))
    row = F.struct(*[F.col(c) for c in VERSIONED_COLUMNS + ("deleted",)])
    newest = log.agg(F.min_by(row, key).alias("r"))
    return newest.where(F.col("r").isNotNull() & ~F.col("r.deleted")).select(*[F.col(f"r.{c}").alias(c) for c in VERSIONED_COLUMNS])


def live_periods(rules: DataFrame) -> DataFrame:
    """Merged intervals in which at least one rule is in force (``valid_from``/``valid_to``)."""
    lo = F.coalesce(F.col("valid_from"), F.lit(-(2**62)))
    hi = F.coalesce(F.col("valid_to"), F.lit(2**62))
    spans = rules.select(lo.alias("s"), hi.alias("e"))
    order = Window.orderBy("s", "e")
    marked = spans.withColumn(
        "reach", F.max("e").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("new", F.col("reach").isNull() | (F.col("s") > F.col("reach")))
    grouped = marked.withColumn("grp", F.sum(F.col("new").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("grp").agg(F.min("s").alias("valid_from"), F.max("e").alias("valid_to")).drop("grp")


def rule_store_sync(stored: DataFrame, templates: DataFrame) -> DataFrame:
    """Apply the templates to a rule store.

    An active template (flag 0) puts its alarm-id rule under its id, replacing
    any stored rule of that name; any other flag (1, 2, null) removes it.
    Stored rules named after no template stay as they are.
    """
    kept = stored.select(*RULE_COLUMNS).join(
        templates.select(F.col("id").alias("rule_name")).distinct(), "rule_name", "left_anti"
    )
    return kept.unionByName(rules_by_alarm_id(templates))
