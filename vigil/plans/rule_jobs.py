"""Rule generation, rule store and matching jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.metrics import metric_for_task_type as metric_choice
from vigil.functions.metrics import metric_value
from vigil.operators import matching, rule_history, rule_impact, rules, silence, user_conditions
from vigil.session import job, new_run_dir
from vigil.sources import bus, rule_files, sinks, snapshots, tables, templates

RECORD_OUT = ("record_seq", "id", "alarm_id", "task_type_name", "test_time", "alarm_info_detail")


@job
def template_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full scan of the template table."""
    return templates.template_scan(tables.alarm_templates(spark, data_dir))


@job
def active_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Templates with delete flag 0."""
    return rules.active_templates(tables.alarm_templates(spark, data_dir))


@job
def rules_by_alarm_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write-once alarm-id rules from the active templates."""
    return rules.rules_by_alarm_id(tables.alarm_templates(spark, data_dir))


@job
def rules_by_task_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwriting task-type rules from the active templates."""
    return rules.rules_by_task_type(tables.alarm_templates(spark, data_dir))


@job
def active_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rules of the versioned store."""
    return rules.active_rule_set(tables.rule_log(spark, data_dir))


@job
def rule_store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule file as one named rule text."""
    return rule_files.rule_store_scan(tables.rule_files(spark, data_dir))


@job
def rule_store_sync(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The store after applying the current templates, written as a new snapshot below ``store_dir``."""
    stored = rules.active_rule_set(tables.rule_log(spark, data_dir))
    synced = rules.rule_store_sync(stored, tables.alarm_templates(spark, data_dir))
    path = snapshots.publish_snapshot(synced, store_dir or new_run_dir(spark, "rule_store"))
    return spark.read.schema(synced.schema).parquet(path)


@job
def metric_for_task_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's metric name and value, chosen by its own task type."""
    rec = tables.probe_records(spark, data_dir)
    m = metric_choice(F.col("task_type_name"))
    return rec.select("record_seq", m.alias("metric"), metric_value(m).alias("metric_value"))


@job
def scope_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records in and out of scope of the active template rules."""
    return matching.scope_guard(tables.probe_records(spark, data_dir), tables.alarm_templates(spark, data_dir))


@job
def threshold_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold test of in-scope records against their template's metric."""
    return matching.threshold_predicate(tables.probe_records(spark, data_dir), tables.alarm_templates(spark, data_dir))


@job
def annotate_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write-once annotation of every record."""
    return matching.annotate_alarm(tables.probe_records(spark, data_dir), tables.alarm_templates(spark, data_dir))


@job
def alarm_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that carry an alarm detail."""
    return matching.alarm_filter(tables.probe_records(spark, data_dir)).select(*RECORD_OUT)


def template_alarms(records: DataFrame, template_table: DataFrame) -> DataFrame:
    """Alarms of records against the alarm-id rules of the active templates."""
    return matching.alarms_first_match(records, rules.rules_by_alarm_id(template_table))


def template_alarm_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template alarms with every record column (metrics included)."""
    return template_alarms(tables.probe_records(spark, data_dir), tables.alarm_templates(spark, data_dir))


@job
def alarms_from_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm records found directly from the template table."""
    return template_alarm_records(spark, data_dir).select(*RECORD_OUT, "received_at")


@job
def task_type_rule_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms of the first task-type rule that fires (threshold zero)."""
    rec = tables.probe_records(spark, data_dir)
    found = matching.alarms_first_match(rec, rules.rules_by_task_type(tables.alarm_templates(spark, data_dir)))
    return found.select("record_seq", "task_type_name", "alarm_id", "rule_name", "alarm_info_detail")


@job
def rule_match_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records tagged by the first live rule that fires."""
    rec = tables.probe_records(spark, data_dir)
    found = matching.alarms_first_match(rec, rules.active_rule_set(tables.rule_log(spark, data_dir)))
    return found.select(*RECORD_OUT, "rule_name")


def _all_matches(records: DataFrame, rule_set: DataFrame, at=None) -> DataFrame:
    hits = matching.tag_all(records, rule_set, at).withColumn("alarm_info_detail", F.col("tag")).drop("tag")
    arrived = matching.alarm_filter(records).select(
        *records.columns, F.lit(None).cast("string").alias("rule_name"), F.lit(None).cast("long").alias("rule_version")
    )
    return hits.unionByName(arrived)


@job
def rule_match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (record, live rule that fires)."""
    rec = tables.probe_records(spark, data_dir)
    found = _all_matches(rec, rules.active_rule_set(tables.rule_log(spark, data_dir)))
    return found.select("record_seq", "rule_name", "alarm_id", "task_type_name", "alarm_info_detail")


@job
def rule_match_keyed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records tagged by the most recently written rule."""
    rec = tables.probe_records(spark, data_dir)
    tagged = matching.tag_first(rec, rules.latest_rule(tables.rule_log(spark, data_dir)))
    return tagged.where(F.col("rule_name").isNotNull()).select(
        "record_seq", "task_type_name", "alarm_id", "rule_name", F.col("tag").alias("alarm_info_detail")
    )


@job
def rule_tag_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record, tagged when the newest rule fires on it."""
    rec = tables.probe_records(spark, data_dir)
    tagged = matching.tag_first(rec, rules.latest_rule(tables.rule_log(spark, data_dir)))
    hit = F.col("rule_name").isNotNull()
    return tagged.select(
        "record_seq",
        "alarm_id",
        F.when(hit, F.col("tag")).otherwise(F.col("alarm_info_detail")).alias("alarm_info_detail"),
        hit.alias("tagged"),
    )


def hot_update_alarms(records: DataFrame, rule_log: DataFrame) -> DataFrame:
    """Alarms against the rule set in force when each record arrived."""
    return matching.alarms_first_match(records, rules.rules_in_force(rule_log), at=matching.arrival_us())


@job
def rule_hot_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms under rules as changed while data streamed."""
    found = hot_update_alarms(tables.probe_records(spark, data_dir), tables.rule_log(spark, data_dir))
    return found.select(*RECORD_OUT, "rule_name", "rule_version")


@job
def json_batch_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per result object of every upload message."""
    out = bus.explode_results(tables.upload_messages(spark, data_dir))
    return out.select("partition", "offset", "pos", "id", "task_type_name", "alarm_id", "fields")


@job
def upload_alarm_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms found in raw uploads against the active templates, in one batch pass."""
    recs = bus.upload_records(tables.upload_messages(spark, data_dir))
    found = template_alarms(recs.withColumn("record_seq", F.lit(None).cast("long")), tables.alarm_templates(spark, data_dir))
    return found.select("partition", "offset", "pos", "id", "alarm_id", "test_time", "alarm_info_detail")


@job
def notification_sink(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Notification lines of the template alarms, written as text to a folder of this run and returned."""
    lines = sinks.notification_lines(template_alarm_records(spark, data_dir), prefix)
    sinks.write_lines(lines, f"{new_run_dir(spark, 'notification_sink')}/lines")
    return lines


@job
def custom_rule_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every group of user-written conditions makes of each record."""
    return user_conditions.all_group_tags(tables.probe_records(spark, data_dir), tables.read_table(spark, data_dir, "user_conditions"))


@job
def user_condition_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms found with the conditions that users wrote."""
    return user_conditions.condition_alarms(tables.probe_records(spark, data_dir), tables.read_table(spark, data_dir, "user_conditions"))


@job
def rule_store_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published snapshot of the rule store with the number of its rules."""
    runs = tables.read_table(spark, data_dir, "snapshot_runs").where("published_at is not null")
    rules_of = tables.read_table(spark, data_dir, "snapshot_rules").groupBy("snapshot_version").agg(F.count_distinct("rule_name").alias("rule_count"))
    return runs.join(rules_of, "snapshot_version", "left").select(
        "snapshot_version", "published_at", F.coalesce("rule_count", F.lit(0)).cast("long").alias("rule_count")
    )


@job
def alarm_rate_by_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and alarms of each template by hour, and the share that alarmed."""
    hour = (F.floor(F.col("test_time") / 3_600_000) * 3_600_000).cast("long").alias("hour_start")
    per_hour = lambda df, name: df.where("test_time is not null").groupBy("alarm_id", hour).agg(F.count(F.lit(1)).alias(name))
    known = tables.alarm_templates(spark, data_dir).select(F.col("id").alias("alarm_id")).distinct()
    records = per_hour(tables.probe_records(spark, data_dir), "record_count").join(known, "alarm_id", "left_semi")
    counts = records.join(per_hour(template_alarm_records(spark, data_dir), "alarm_count"), ["alarm_id", "hour_start"], "left")
    counts = counts.withColumn("alarm_count", F.coalesce("alarm_count", F.lit(0)))
    return counts.withColumn("alarm_share", F.col("alarm_count") / F.col("record_count"))


@job
def rule_sync_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored records each rule would match newly, or no longer, if the templates were synced now."""
    before = rules.active_rule_set(tables.rule_log(spark, data_dir))
    after = rules.rule_store_sync(before, tables.alarm_templates(spark, data_dir))
    return rule_impact.change_impact(tables.probe_records(spark, data_dir), before, after)


@job
def rule_file_import_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The rules of the rule-file directory, published as a new snapshot of the rule store.

    Files without a complete rule are written beside the store, to ``<store_dir>_files_without_rules``.
    """
    files = tables.rule_files(spark, data_dir)
    store = (store_dir or f"{new_run_dir(spark, 'rule_file_import_job')}/store").rstrip("/")
    rule_files.files_without_rules(files).write.mode("append").parquet(f"{store}_files_without_rules")
    imported = rule_files.rules_in_files(files)
    return spark.read.schema(imported.schema).parquet(snapshots.publish_snapshot(imported, store))


@job
def rule_store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules that each published snapshot of the rule store added, removed or changed."""
    return rule_history.snapshot_changes(tables.read_table(spark, data_dir, "snapshot_runs"), tables.read_table(spark, data_dir, "snapshot_rules"))


@job
def silent_template_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When active templates got no results for longer than the probe interval."""
    return silence.silences(tables.probe_records(spark, data_dir), rules.active_templates(tables.alarm_templates(spark, data_dir)))
