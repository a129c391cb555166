"""Streams that stop, get more input and go on: nothing is lost, nothing is told twice."""

import datetime as dt
import tempfile

from helpers import RECORD_DDL, T0, record
from vigil.plans import stream_jobs
from vigil.streaming.store import BatchStore

MESSAGE = "key string, value string, topic string, partition int, offset long, timestamp timestamp, timestampType int"
RULES = (
    "rule_name string, scope_field string, scope_value string, metric string, threshold double, salience int, "
    "write_once boolean, message string, append_id boolean, version long, deleted boolean, written_at timestamp"
)
LONG_AGO = dt.datetime(2023, 1, 1)


def _message(partition, offset, minute):
    value = f'[{{"id":"{offset}","alarm_id":"A","task_type_name":"PING","jitter":2.5}}]'
    return ("agent", value, "uploads", partition, offset, dt.datetime(2024, 1, 1, 10, minute), 1)


def _rule_log(spark):
    folder = tempfile.mkdtemp(prefix="vigil-rules-")
    rule = ("r", "alarm_id", "A", "jitter", 1.0, 5, True, "slow", True, 1, False, LONG_AGO)
    spark.createDataFrame([rule], RULES).write.mode("overwrite").parquet(folder)
    return folder


def test_uploads_count_once_from_lagging_partitions_and_after_stops(spark):
    inbox, run, rules = tempfile.mkdtemp(prefix="vigil-in-"), tempfile.mkdtemp(prefix="vigil-run-"), _rule_log(spark)
    land = lambda *rows: spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(inbox)
    jobs = {
        "source": lambda to: stream_jobs.run_probe_stream_source(spark, inbox, to, max_files=1),
        "ingest": lambda to: stream_jobs.run_probe_ingest(spark, inbox, to, max_files=1),
        "newest": lambda to: stream_jobs.run_bus_rule_job(spark, inbox, rules, to, stream_jobs.tag_with_newest_rule, max_files=1),
        "keyed": lambda to: stream_jobs.run_bus_rule_job(spark, inbox, rules, to, stream_jobs.keyed_newest_rule, max_files=1),
        "every": lambda to: stream_jobs.run_bus_rule_job(spark, inbox, rules, to, stream_jobs.every_rule_in_force, max_files=1),
    }
    land(_message(0, 1, 50), _message(0, 2, 51), _message(0, 1, 50))
    land(_message(0, 3, 55))
    for name, start in jobs.items():
        start(f"{run}/{name}")
    land(_message(1, 1, 20), _message(0, 2, 51))  # half an hour behind, and a late copy
    for name, start in jobs.items():
        start(f"{run}/{name}")
        rows = BatchStore(spark, f"{run}/{name}/out").read_all().collect()
        assert sorted((r.partition, r.offset) for r in rows) == [(0, 1), (0, 2), (0, 3), (1, 1)], name
    assert sorted(r.value for r in spark.read.text(f"{run}/newest/notifications").collect()) == ["slow1", "slow1", "slow2", "slow3"]


def test_a_window_that_grows_after_a_flush_is_told_once(spark):
    inbox, run, rules = tempfile.mkdtemp(prefix="vigil-in-"), tempfile.mkdtemp(prefix="vigil-run-"), _rule_log(spark)

    def land(seqs):
        rows = [record(i, str(2 * i), "PING", "A", T0 + i, jitter=2.0) for i in seqs]
        spark.createDataFrame(rows, RECORD_DDL).coalesce(1).write.mode("append").parquet(inbox)

    windows = lambda flush: stream_jobs.run_five_minute_job(spark, inbox, rules, f"{run}/a", flush=flush).results()
    land(range(1, 4))
    assert [r.alarm_count for r in windows(True).collect()] == [3]
    land(range(4, 6))
    assert windows(False) is None or windows(False).count() == 0
    assert [r.alarm_count for r in windows(True).collect()] == [5]
