"""Every batch job against its reference SQL, on the small tables and on the odd-row tables."""

import pytest

from compare import diff, duck_rows, spark_rows
from vigil.plans import alarm_jobs, alarm_sql, rule_jobs, rule_sql, stream_sql

BATCH = [
    (rule_jobs, rule_sql, n)
    for n in (
        "template_scan", "active_templates", "rules_by_alarm_id", "rules_by_task_type", "active_rule_set",
        "rule_store_scan", "rule_store_sync", "metric_for_task_type", "scope_guard", "threshold_predicate",
        "annotate_alarm", "alarm_filter", "alarms_from_templates", "notification_sink", "task_type_rule_alarms",
        "rule_match_first", "rule_match_all", "rule_match_keyed_latest", "rule_tag_passthrough", "rule_hot_update",
        "rule_sync_impact", "rule_file_import_job", "rule_store_changes", "silent_template_job",
    )
] + [
    (alarm_jobs, alarm_sql, n)
    for n in (
        "alarm_projection", "alarm_projection_ingest_time", "policy_split", "event_time_watermark", "late_data_drop",
        "five_minute_tumbling", "sliding_time_threshold", "template_five_minute_alarms", "policy_sliding_window",
        "policy_sliding_window_gapped", "window_concat_details", "window_threshold_last_n", "count_window_single",
        "count_window_tumbling", "count_window_sliding", "count_window_evicting", "moving_average_score",
        "streak_within_span", "last_n_status", "timer_threshold", "threshold_backtest_job", "templates_alarming_together",
    )
] + [(rule_jobs, stream_sql, "json_batch_explode"), (rule_jobs, stream_sql, "upload_alarm_extract"), (alarm_jobs, stream_sql, "missed_notification_job")]


@pytest.mark.parametrize("jobs,sql,name", BATCH, ids=[b[2] for b in BATCH])
def test_batch_job_matches_reference_sql(spark, small, odd, jobs, sql, name):
    for folder in (small, odd):
        got = spark_rows(getattr(jobs, name)(spark, folder))
        want = duck_rows(folder, getattr(sql, name.upper()))
        assert diff(got, want) is None, (folder, diff(got, want))
