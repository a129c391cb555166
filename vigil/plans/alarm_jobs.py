"""Alarm policy, time-window, count-window and timer jobs over the template alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import alarms as alarm_ops
from vigil.operators import count_windows, notification_study, time_windows, timers
from vigil.operators.matching import sized_broadcast
from vigil.operators.rules import rules_by_alarm_id
from vigil.plans.rule_jobs import hot_update_alarms, template_alarm_records
from vigil.session import job
from vigil.sources import tables


def _projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template alarms as alarm rows on event time."""
    return alarm_ops.alarm_projection(template_alarm_records(spark, data_dir))


@job
def alarm_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm rows with their policy fields."""
    return _projected(spark, data_dir)


@job
def alarm_projection_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm rows stamped with their ingestion time."""
    out = alarm_ops.alarm_projection_ingest_time(template_alarm_records(spark, data_dir))
    return out.drop("received_at")


@job
def policy_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing flags of every alarm."""
    return alarm_ops.policy_split(_projected(spark, data_dir))


@job
def event_time_watermark(spark: SparkSession, data_dir: str, delay_ms: int = 1) -> DataFrame:
    """Event time and watermark of each alarm in arrival order."""
    return time_windows.event_time_watermark(_projected(spark, data_dir), delay_ms)


@job
def late_data_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which time-policy alarms miss their five-minute window."""
    return time_windows.late_data_drop(_projected(spark, data_dir))


@job
def five_minute_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute windows of time-policy alarms with the last-three notice."""
    return time_windows.five_minute_tumbling(_projected(spark, data_dir))


@job
def template_five_minute_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fired five-minute windows with the template's name."""
    fired = time_windows.five_minute_tumbling(_projected(spark, data_dir)).where(F.col("fired"))
    names = tables.alarm_templates(spark, data_dir).select(F.col("id").alias("_tid"), "template_name")
    joined = fired.join(sized_broadcast(names), fired["alarm_id"] == F.col("_tid"), "left")
    return joined.select("alarm_id", "template_name", "window_start", "alarm_count", "task_ids")


@job
def sliding_time_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second windows every second of time-policy alarms."""
    return time_windows.sliding_time_threshold(_projected(spark, data_dir))


@job
def policy_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail summaries in 5-second windows every 3 seconds."""
    return time_windows.policy_sliding_window(_projected(spark, data_dir))


@job
def policy_sliding_window_gapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail summaries in 2-second windows every 5 seconds, gaps uncovered."""
    return time_windows.policy_sliding_window(_projected(spark, data_dir), 2_000, 5_000, 0)


@job
def window_concat_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute detail summaries."""
    return time_windows.window_concat_details(_projected(spark, data_dir))


@job
def window_threshold_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-input threshold per template over time-policy alarms."""
    return count_windows.window_threshold_last_n(_projected(spark, data_dir))


@job
def count_window_single(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_windows.count_window_single(_projected(spark, data_dir))


@job
def count_window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_windows.count_window_tumbling(_projected(spark, data_dir))


@job
def count_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_windows.count_window_sliding(_projected(spark, data_dir))


@job
def count_window_evicting(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_windows.count_window_evicting(_projected(spark, data_dir))


@job
def moving_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_windows.moving_average_score(_projected(spark, data_dir)).drop("message")


@job
def streak_within_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_windows.streak_within_span(_projected(spark, data_dir))


@job
def last_n_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_windows.last_n_status(_projected(spark, data_dir))


@job
def timer_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timer episodes per template on event time."""
    return timers.timer_episodes(_projected(spark, data_dir))


@job
def missed_notification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute notifications that the live job never sent, because their alarms came late."""
    found = hot_update_alarms(tables.probe_records(spark, data_dir), tables.rule_log(spark, data_dir))
    return time_windows.missed_windows(alarm_ops.alarm_projection(found))


@job
def threshold_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Below which threshold each template would have notified in each five-minute window."""
    rules = rules_by_alarm_id(tables.alarm_templates(spark, data_dir))
    return notification_study.threshold_backtest(tables.probe_records(spark, data_dir), rules)


@job
def templates_alarming_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Templates that notify in the same five-minute windows."""
    return notification_study.alarming_together(_projected(spark, data_dir))
