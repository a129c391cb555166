"""Streams of uploads and alarms that are cut anywhere, stop, and run for long."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_rows, spark_rows
from vigil.operators import time_windows
from vigil.plans import alarm_jobs, stream_jobs, stream_sql
from vigil.sources.result_json import read_upload
from vigil.streaming.positions import TakenPositions
from vigil.streaming.store import BatchStore

MESSAGE = "key string, value string, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _dir():
    return tempfile.mkdtemp(prefix="vigil-test-")


def _messages(spark, positions):
    return spark.createDataFrame([("agent", "[]", "uploads", p, o, dt.datetime(2024, 1, 1), 1) for p, o in positions], MESSAGE)


def test_positions_are_kept_as_spans(spark):
    taken = TakenPositions(spark, _dir())
    batches = [
        [(0, 1), (0, 2), (0, 2), (1, 70_000)],
        [(0, 3), (0, 9), (1, 5)],  # a gap, and a partition that lags
        [(0, 2), (0, 4), (1, 70_000), (1, 65_536), (1, 65_535)],  # late copies, both sides of a block
        [(0, o) for o in range(1, 12)],  # fills the gap
    ]
    seen = set()
    for i, positions in enumerate(batches):
        new = sorted((r.partition, r.offset) for r in taken.new_messages(_messages(spark, positions), i).collect())
        assert new == sorted(set(positions) - seen)
        seen |= set(positions)
    spans = sorted((r.partition, r.first, r.last) for r in taken.store.read_batch(3).collect())
    assert spans == [(0, 1, 11), (1, 5, 5), (1, 65_535, 65_536), (1, 70_000, 70_000)]
    # A replayed micro-batch gives the same messages again.
    assert {(r.partition, r.offset) for r in taken.new_messages(_messages(spark, batches[1]), 1).collect()} == {(0, 3), (0, 9), (1, 5)}


def test_rejects_have_their_reasons():
    whole = {None: "null", "": "blank", " 　\n": "blank", "[1": "malformed", "[] x": "malformed", "{}": "not_array", "null": "not_array", '"a"': "not_array"}
    for value, reason in whole.items():
        assert read_upload(value) == ([], [{"pos": None, "reason": reason}]), value
    results, rejects = read_upload('[1,{"id":"1"},null,[],"x",{}]')
    assert [r["pos"] for r in results] == [1, 5] and [r["pos"] for r in rejects] == [0, 2, 3, 4]
    assert read_upload("[]") == ([], [])


@pytest.fixture(scope="module")
def cut_uploads(spark, odd):
    """The odd uploads in four files whose partitions run ahead of each other, with copies in later files."""
    folder = _dir()
    rows = spark.read.parquet(f"{odd}/upload_messages.parquet").withColumn("at", F.unix_seconds("timestamp") + F.col("partition") * 9_000)
    edges = [float("-inf"), *rows.approxQuantile("at", [0.3, 0.5, 0.8], 0.01), float("inf")]
    for low, high in zip(edges, edges[1:]):
        rows.where((F.col("at") >= low) & (F.col("at") < high)).drop("at").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_every_element_is_a_record_or_a_reject(spark, odd, cut_uploads):
    runs = [_dir(), _dir()]
    stream_jobs.run_probe_ingest(spark, cut_uploads, runs[0], max_files=1)
    stream_jobs.run_upload_rejects(spark, cut_uploads, runs[1], max_files=1)
    records, rejects = (BatchStore(spark, f"{run}/out").read_all().collect() for run in runs)
    found = [(r.partition, r.offset, r.pos) for r in records + rejects]
    expected = set()
    for r in spark.read.parquet(f"{odd}/upload_messages.parquet").collect():
        try:
            value = json.loads(r.value)
        except (TypeError, ValueError):
            value = None
        places = range(len(value)) if isinstance(value, list) else [None]
        expected |= {(r.partition, r.offset, pos) for pos in places}
    assert len(found) == len(set(found)) and set(found) == expected


def test_notifications_do_not_depend_on_cuts_or_stops(spark, odd, cut_uploads):
    run, inbox = _dir(), _dir()
    partitions = spark.read.parquet(cut_uploads).select("partition").distinct().count()
    start = lambda flush: stream_jobs.run_upload_notifications(spark, inbox, f"{odd}/rule_log.parquet", run, partitions, max_files=1, flush=flush)
    # As they were written: each partition brings its messages in order.
    parts = sorted(spark.read.parquet(cut_uploads).inputFiles(), key=lambda part: os.path.getmtime(part.removeprefix("file://")))
    for i, part in enumerate(parts):
        spark.read.parquet(part).coalesce(1).write.mode("append").parquet(inbox)
        # The second stop also closes what is open, as if the input had ended; more input follows all the same.
        got = start(flush=i in (1, len(parts) - 1)).results()
    assert diff(spark_rows(got), duck_rows(odd, stream_sql.UPLOAD_NOTIFICATION_JOB)) is None


def test_each_window_is_told_live_or_found_missed(spark, odd):
    live = {(r.alarm_id, r.window_start) for r in stream_jobs.five_minute_job(spark, odd).collect()}
    missed = {(r.alarm_id, r.window_start) for r in alarm_jobs.missed_notification_job(spark, odd).collect()}
    alarms = stream_jobs.hot_update_alarms(spark.read.parquet(f"{odd}/probe_records.parquet"), spark.read.parquet(f"{odd}/rule_log.parquet"))
    every = time_windows.five_minute_tumbling(stream_jobs.alarm_ops.alarm_projection(alarms)).where("fired").collect()
    assert missed and not live & missed and live | missed == {(r.alarm_id, r.window_start) for r in every}
