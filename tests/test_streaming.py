"""Stream jobs give the whole-input answer whatever the micro-batch cuts, and across restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_rows, spark_rows
from vigil.plans import stream_jobs, stream_sql
from vigil.streaming.store import BatchStore

SLICES = 5


@pytest.fixture(scope="module")
def sliced(spark, small):
    """The small probe records landed as arrival-ordered files, one micro-batch each."""
    folder = tempfile.mkdtemp(prefix="vigil-slices-")
    rec = spark.read.parquet(f"{small}/probe_records.parquet")
    lo, hi = rec.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    step = (hi - lo) // SLICES + 1
    for i in range(SLICES):
        at = F.unix_micros("received_at")
        rec.where((at >= lo + i * step) & (at < lo + (i + 1) * step)).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _run(tmp="vigil-run-"):
    return tempfile.mkdtemp(prefix=tmp)


def test_five_minute_job_over_many_batches_with_restarts(spark, small, sliced):
    run = _run()
    # Two stops: the first runs read part of the files, as a job stopped with windows open.
    for _ in range(2):
        job = stream_jobs.run_five_minute_job(spark, sliced, f"{small}/rule_log.parquet", run, max_files=1, flush=False)
    job = stream_jobs.run_five_minute_job(spark, sliced, f"{small}/rule_log.parquet", run, max_files=1, flush=True)
    assert len(job.progress.batch_ids()) == SLICES
    got = spark_rows(job.results())
    assert diff(got, duck_rows(small, stream_sql.FIVE_MINUTE_JOB)) is None


def test_timer_event_time_over_many_batches(spark, small, sliced):
    run = _run()
    emit = stream_jobs.EpisodeNotices(spark, run, 5000, 3)
    to_alarms = stream_jobs._hot_update_projection(spark, f"{small}/rule_log.parquet")
    job = stream_jobs.run_event_time_job(spark, sliced, run, to_alarms, emit, 1000, 5000, max_files=1, flush=True)
    assert diff(spark_rows(job.results()), duck_rows(small, stream_sql.TIMER_JOB_EVENT_TIME)) is None


def test_all_policies_over_many_batches(spark, small, sliced):
    run = _run()
    job = stream_jobs.run_all_policies(spark, sliced, f"{small}/rule_log.parquet", run, max_files=1, flush=True)
    assert diff(spark_rows(job.results()), duck_rows(small, stream_sql.ALL_POLICIES_JOB)) is None


def test_last_three_over_many_batches(spark, small, sliced):
    run = _run()
    stream_jobs.run_last_three(spark, sliced, f"{small}/rule_log.parquet", run, max_files=1)
    got = spark_rows(BatchStore(spark, f"{run}/out").read_all().drop("batch_id"))
    assert diff(got, duck_rows(small, stream_sql.LAST_THREE_JOB)) is None


def test_alarm_log_is_exactly_once_after_a_replayed_batch(spark, small, sliced):
    run = _run()
    stream_jobs.run_alarm_log_append(spark, sliced, f"{small}/rule_log.parquet", run, max_files=1)
    store = BatchStore(spark, f"{run}/out")
    before = store.read_all().drop("batch_id").count()
    # Replaying the last batch id (as after a failure before its commit) rewrites only its own folder.
    last = store.batch_ids()[-1]
    replay = spark.read.parquet(store.path(last)).collect()
    store.write(spark.createDataFrame(replay, spark.read.parquet(store.path(last)).schema), last)
    assert store.read_all().drop("batch_id").count() == before
    assert diff(spark_rows(store.read_all().drop("batch_id")), duck_rows(small, stream_sql.ALARM_LOG_APPEND_JOB)) is None


def test_processing_time_timer_counts_a_single_batch(spark, small):
    from vigil.plans import rule_sql

    got = sorted((r.alarm_id, r.alarm_count) for r in stream_jobs.timer_job(spark, small, duration_ms=1000).collect())
    want = duck_rows(
        small,
        f"WITH {rule_sql.TEMPLATE_ALARM_RECORDS_CTE} SELECT alarm_id, count(*) FROM template_alarms GROUP BY alarm_id HAVING count(*) >= 3",
    )
    assert got == sorted(want)
