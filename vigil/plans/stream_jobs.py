"""Streaming jobs: the upload bus and probe records as unbounded inputs.

Each ``*_job`` function of (spark, data_dir) replays the landed table as a
stream to the end of the available input, below a fresh folder of the
checkpoint root, and returns what the job wrote. The ``run_*`` functions
underneath take explicit sources and folders; pass ``available_now=False``
(and Kafka options for the bus) to keep them running.

Jobs that must see rule changes while running re-read the rule log inside
``foreachBatch`` on every micro-batch and apply, to each record, the rules in
force at its arrival time, so a replayed batch gives the same result.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.text import timer_message
from vigil.operators import alarms as alarm_ops
from vigil.operators import count_windows, matching, rules, time_windows, timers
from vigil.plans.rule_jobs import hot_update_alarms, template_alarms
from vigil.session import job, new_run_dir
from vigil.sources import bus, sinks, snapshots, tables
from vigil.sources.tables import PROBE_RECORD_SCHEMA, RULE_LOG_SCHEMA
from vigil.streaming import count_state
from vigil.streaming.arrival import ArrivalOrder
from vigil.streaming.event_time import EventTimeJob, closing_between, time_range
from vigil.streaming.positions import TakenPositions
from vigil.streaming.runner import run_until_done, start_foreach_batch
from vigil.streaming.store import BatchStore

BUS_POSITION = ("partition", "offset", "pos")


def _records_path(data_dir: str) -> str:
    return tables.table_path(data_dir, tables.PROBE_RECORDS)


def _bus_path(data_dir: str) -> str:
    return tables.table_path(data_dir, tables.UPLOAD_MESSAGES)


def _rule_log_path(data_dir: str) -> str:
    return tables.table_path(data_dir, tables.RULE_LOG)


def _read_rule_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RULE_LOG_SCHEMA).parquet(path)


def _records_stream(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    return tables.stream_table(spark, path, PROBE_RECORD_SCHEMA, max_files)


def _finish(query, available_now: bool):
    if available_now:
        run_until_done(query)
    return query


def _union_or_empty(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- bus source and ingest


def _run_bus_job(spark, source, run_dir, write, kafka_options=None, available_now=True, max_files=None):
    """Call ``write(messages, batch_id)`` with the new messages of every micro-batch, each bus position once."""
    taken = TakenPositions(spark, f"{run_dir}/positions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write(taken.new_messages(batch, batch_id), batch_id)
        batch.unpersist()

    messages = bus.read_bus_stream(spark, source, kafka_options, max_files)
    return _finish(start_foreach_batch(messages, handle, f"{run_dir}/checkpoint", available_now), available_now)


def run_probe_stream_source(spark, source: str | None, run_dir: str, kafka_options=None, available_now=True, max_files=None):
    """Land distinct bus messages as a table."""
    out = BatchStore(spark, f"{run_dir}/out")
    land = lambda new, batch_id: out.write(new.select("key", "value", "partition", "offset", "timestamp"), batch_id)
    return _run_bus_job(spark, source, run_dir, land, kafka_options, available_now, max_files)


@job
def probe_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upload topic as a stream of distinct messages with their bus position and time."""
    run = new_run_dir(spark, "probe_stream_source")
    run_probe_stream_source(spark, _bus_path(data_dir), run)
    return BatchStore(spark, f"{run}/out").read_all().drop("batch_id")


def run_probe_ingest(spark, source: str | None, run_dir: str, kafka_options=None, available_now=True, max_files=None):
    """Split uploads into typed result records and land them."""
    out = BatchStore(spark, f"{run_dir}/out")
    land = lambda new, batch_id: out.write(bus.typed_results(bus.explode_results(new)), batch_id)
    return _run_bus_job(spark, source, run_dir, land, kafka_options, available_now, max_files)


@job
def probe_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed probe records from the upload stream, each bus position once."""
    run = new_run_dir(spark, "probe_ingest_job")
    run_probe_ingest(spark, _bus_path(data_dir), run)
    return BatchStore(spark, f"{run}/out").read_all().drop("batch_id")


def run_upload_rejects(spark, source: str | None, run_dir: str, kafka_options=None, available_now=True, max_files=None):
    """Land what ingestion drops: messages that are no arrays, and array elements that are no results."""
    out = BatchStore(spark, f"{run_dir}/out")
    land = lambda new, batch_id: out.write(bus.rejected_items(new), batch_id)
    return _run_bus_job(spark, source, run_dir, land, kafka_options, available_now, max_files)


@job
def upload_reject_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected uploads and elements with the reason, to find faulty agents and send data again."""
    run = new_run_dir(spark, "upload_reject_job")
    run_upload_rejects(spark, _bus_path(data_dir), run)
    return BatchStore(spark, f"{run}/out").read_all().drop("batch_id")


# ---------------------------------------------------------------- rule jobs on the bus


def run_bus_rule_job(spark, source, rule_log_path, run_dir, tagger, kafka_options=None, available_now=True, max_files=None, prefix=""):
    """Tag the records of new uploads, land them, and write a notification line for each."""
    out = BatchStore(spark, f"{run_dir}/out")

    def tag(new: DataFrame, batch_id: int) -> None:
        records = bus.typed_results(bus.explode_results(new))
        out.write(tagger(records, _read_rule_log(spark, rule_log_path)), batch_id)
        lines = out.read_batch(batch_id).select(F.concat(F.lit(prefix), F.col("alarm_info_detail")).alias("line"))
        sinks.write_batch_lines(lines, f"{run_dir}/notifications", batch_id)

    return _run_bus_job(spark, source, run_dir, tag, kafka_options, available_now, max_files)


def tag_with_newest_rule(records: DataFrame, rule_log: DataFrame) -> DataFrame:
    """Records that end with a detail, tagged by the single newest rule in force at arrival."""
    tagged = matching.tag_first(records, rules.newest_rule_timeline(rule_log), at=matching.arrival_us())
    final = F.coalesce(F.col("alarm_info_detail"), F.col("tag"))
    return tagged.where(final.isNotNull()).select(
        *BUS_POSITION, "id", "alarm_id", "task_type_name", "test_time", final.alias("alarm_info_detail")
    )


def keyed_newest_rule(records: DataFrame, rule_log: DataFrame) -> DataFrame:
    """Records the newest rule in force tags (records arriving with a detail are never tagged)."""
    tagged = matching.tag_first(records, rules.newest_rule_timeline(rule_log), at=matching.arrival_us())
    return tagged.where(F.col("rule_name").isNotNull()).select(
        *BUS_POSITION, "id", "task_type_name", "alarm_id", "rule_name", F.col("tag").alias("alarm_info_detail")
    )


def every_rule_in_force(records: DataFrame, rule_log: DataFrame) -> DataFrame:
    """One row per (record, rule in force at arrival that fires); arrivals with a detail once."""
    hits = matching.tag_all(records, rules.rules_in_force(rule_log), at=matching.arrival_us()).select(
        *BUS_POSITION, "id", "alarm_id", "rule_name", F.col("tag").alias("alarm_info_detail")
    )
    arrived = matching.alarm_filter(records).select(
        *BUS_POSITION, "id", "alarm_id", F.lit(None).cast("string").alias("rule_name"), "alarm_info_detail"
    )
    return hits.unionByName(arrived)


@job
def tag_and_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads tagged by the newest rule in force, keeping records with a detail."""
    run = new_run_dir(spark, "tag_and_filter_job")
    run_bus_rule_job(spark, _bus_path(data_dir), _rule_log_path(data_dir), run, tag_with_newest_rule)
    return BatchStore(spark, f"{run}/out").read_all().drop("batch_id")


@job
def keyed_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads keyed by task type; the records the newest rule in force tags."""
    run = new_run_dir(spark, "keyed_rules_job")
    run_bus_rule_job(spark, _bus_path(data_dir), _rule_log_path(data_dir), run, keyed_newest_rule)
    return BatchStore(spark, f"{run}/out").read_all().drop("batch_id")


@job
def all_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads against every rule in force, one row per matching rule."""
    run = new_run_dir(spark, "all_rules_job")
    run_bus_rule_job(spark, _bus_path(data_dir), _rule_log_path(data_dir), run, every_rule_in_force)
    return BatchStore(spark, f"{run}/out").read_all().drop("batch_id")


# ---------------------------------------------------------------- rule jobs on probe records


def run_alarm_log_append(spark, records_path, rule_log_path, run_dir, max_files=None, available_now=True):
    """Append every alarm, under the rules in force at arrival, to an alarm table once per batch id."""
    out = BatchStore(spark, f"{run_dir}/out")

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = hot_update_alarms(batch, _read_rule_log(spark, rule_log_path))
        out.write(found.select(*ALARM_LOG_COLUMNS), batch_id)

    q = start_foreach_batch(_records_stream(spark, records_path, max_files), handle, f"{run_dir}/checkpoint", available_now)
    return _finish(q, available_now)


ALARM_LOG_COLUMNS = ("record_seq", "id", "alarm_id", "task_type_name", "test_time", "alarm_info_detail", "rule_name", "rule_version")


@job
def alarm_log_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alarm table after streaming all probe records."""
    run = new_run_dir(spark, "alarm_log_append_job")
    run_alarm_log_append(spark, _records_path(data_dir), _rule_log_path(data_dir), run)
    return BatchStore(spark, f"{run}/out").read_all().drop("batch_id")


def run_last_three(spark, records_path, rule_log_path, run_dir, max_files=None, available_now=True):
    """Last-three status on every alarm, per-key buffers carried between micro-batches."""
    out = BatchStore(spark, f"{run_dir}/out")
    state = BatchStore(spark, f"{run_dir}/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = hot_update_alarms(batch, _read_rule_log(spark, rule_log_path))
        projected = alarm_ops.alarm_projection_ingest_time(found).persist()
        seq = count_state.carry_recent(projected, state, batch_id, 3)
        out.write(count_windows.evicting_status(seq, 3), batch_id)
        sinks.write_batch_lines(out.read_batch(batch_id).select(F.col("message").alias("line")), f"{run_dir}/notifications", batch_id)
        projected.unpersist()

    q = start_foreach_batch(_records_stream(spark, records_path, max_files), handle, f"{run_dir}/checkpoint", available_now)
    return _finish(q, available_now)


@job
def last_three_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-three status per template on every alarm of the record stream."""
    run = new_run_dir(spark, "last_three_job")
    run_last_three(spark, _records_path(data_dir), _rule_log_path(data_dir), run)
    return BatchStore(spark, f"{run}/out").read_all().drop("batch_id")


# ---------------------------------------------------------------- event-time windows


def window_notices(size: int, slide: int, n: int = 3, policy: str | None = "time"):
    """Emitter: windows with at least ``n`` on-time alarms that closed between two watermarks."""

    def emit(log: DataFrame, old_wm, new_wm, batch_id: int) -> DataFrame:
        alarms = log.where(time_range(old_wm, new_wm, size))
        if policy is not None:
            alarms = alarms.where(F.col("type") == F.lit(policy))
        counted = time_windows.count_last_n(alarms, size, slide, n=n, on_time=True)
        return time_windows.notify_windows(counted.where(closing_between("window_end", old_wm, new_wm)), n)

    return emit


def window_summaries(size: int, slide: int, offset: int = 0):
    """Emitter: detail summaries of windows that closed between two watermarks."""

    def emit(log: DataFrame, old_wm, new_wm, batch_id: int) -> DataFrame:
        alarms = log.where(time_range(old_wm, new_wm, size))
        pairs = time_windows.assign_windows(alarms, size, slide, offset).where(closing_between("window_end", old_wm, new_wm))
        return time_windows.summarise_pairs(time_windows.drop_late(pairs))

    return emit


class EpisodeNotices:
    """Emitter: timer episodes that became final, continuing each key's chain between batches."""

    def __init__(self, spark: SparkSession, root: str, duration_ms: int, threshold: int):
        self.state = BatchStore(spark, f"{root}/episode_state")
        self.found = BatchStore(spark, f"{root}/episodes")
        self.duration = duration_ms
        self.threshold = threshold

    def __call__(self, log: DataFrame, old_wm, new_wm, batch_id: int) -> DataFrame:
        on_time = log.where(F.col("watermark_before").isNull() | (F.col("test_time") >= F.col("watermark_before")))
        if old_wm is not None:
            on_time = on_time.where(F.col("test_time") >= F.lit(old_wm - self.duration))
        keyed = on_time.withColumn("_k", F.coalesce(F.col("alarm_id"), F.lit(""))).withColumn("_kn", F.col("alarm_id").isNull())
        prev = self.state.latest_before(batch_id)
        if prev is not None:
            st = self.state.read_batch(prev)
            keyed = keyed.join(matching.sized_broadcast(st), ["_k", "_kn"], "left").where(
                F.col("next_start").isNull() | (F.col("test_time") >= F.col("next_start"))
            )
        eps = timers.episodes(keyed, "alarm_id", self.duration)
        final = eps if new_wm is None else eps.where(F.col("episode_end") <= F.lit(new_wm))
        self.found.write(final, batch_id)
        final = self.found.read_batch(batch_id)
        upd = final.groupBy(
            F.coalesce(F.col("alarm_id"), F.lit("")).alias("_k"), F.col("alarm_id").isNull().alias("_kn")
        ).agg(F.max("episode_end").alias("next_start"))
        if prev is not None:
            upd = upd.unionByName(self.state.read_batch(prev).join(upd.select("_k", "_kn"), ["_k", "_kn"], "left_anti"))
        self.state.write(upd, batch_id)
        fired = final.where(F.col("alarm_count") >= F.lit(self.threshold))
        return fired.select("alarm_id", "episode_start", "episode_end", "alarm_count", timer_message(F.col("alarm_id")).alias("message"))


def _hot_update_projection(spark: SparkSession, rule_log_path: str):
    def to_alarms(batch: DataFrame, batch_id: int) -> DataFrame:
        return alarm_ops.alarm_projection(hot_update_alarms(batch, _read_rule_log(spark, rule_log_path)))

    return to_alarms


def _template_projection(spark: SparkSession, templates_path: str):
    def to_alarms(batch: DataFrame, batch_id: int) -> DataFrame:
        return alarm_ops.alarm_projection(template_alarms(batch, spark.read.parquet(templates_path)))

    return to_alarms


def run_event_time_job(spark, records_path, run_dir, to_alarms, emit, delay_ms, look_back_ms, max_files=None, available_now=True, flush=False) -> EventTimeJob:
    """Stream records through ``to_alarms`` and an event-time emitter.

    ``flush`` closes the windows that are still open, for input that has ended;
    a job that will be resumed keeps them open.
    """
    job = EventTimeJob(spark, run_dir, to_alarms, emit, delay_ms, look_back_ms)
    q = start_foreach_batch(_records_stream(spark, records_path, max_files), job, f"{run_dir}/checkpoint", available_now)
    _finish(q, available_now)
    if available_now and flush:
        job.flush()
    return job


WINDOW_SCHEMA = "alarm_id string, window_start bigint, window_end bigint, alarm_count bigint, task_ids string, message string"
SUMMARY_SCHEMA = "alarm_id string, window_start bigint, window_end bigint, alarm_count bigint, summary string"
EPISODE_SCHEMA = "alarm_id string, episode_start bigint, episode_end bigint, alarm_count bigint, message string"


def run_five_minute_job(spark, records_path, rule_log_path, run_dir, max_files=None, available_now=True, flush=False) -> EventTimeJob:
    """Five-minute notices under rules as changed while running."""
    return run_event_time_job(
        spark,
        records_path,
        run_dir,
        _hot_update_projection(spark, rule_log_path),
        window_notices(time_windows.FIVE_MINUTES_MS, time_windows.FIVE_MINUTES_MS),
        1,
        time_windows.FIVE_MINUTES_MS,
        max_files,
        available_now,
        flush,
    )


@job
def five_minute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices for templates with three time-policy alarms in a five-minute window, from the record stream."""
    run = new_run_dir(spark, "five_minute_job")
    job = run_five_minute_job(spark, _records_path(data_dir), _rule_log_path(data_dir), run, flush=True)
    return _union_or_empty(spark, job.results(), WINDOW_SCHEMA)


@job
def timer_job_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time timer notices per template, late alarms dropped with a 1 s delay."""
    run = new_run_dir(spark, "timer_job_event_time")
    emit = EpisodeNotices(spark, run, timers.DEFAULT_DURATION_MS, timers.DEFAULT_THRESHOLD)
    job = run_event_time_job(spark, _records_path(data_dir), run, _hot_update_projection(spark, _rule_log_path(data_dir)), emit, 1000, timers.DEFAULT_DURATION_MS, flush=True)
    return _union_or_empty(spark, job.results(), EPISODE_SCHEMA)


@job
def stream_sliding_time_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second windows every second over the alarm stream, late alarms dropped."""
    run = new_run_dir(spark, "stream_sliding_time_threshold")
    templates = tables.table_path(data_dir, tables.ALARM_TEMPLATES)
    job = run_event_time_job(spark, _records_path(data_dir), run, _template_projection(spark, templates), window_notices(30_000, 1_000), 1, 30_000, flush=True)
    return _union_or_empty(spark, job.results(), WINDOW_SCHEMA)


@job
def stream_policy_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail summaries in 5-second windows every 3 seconds over the alarm stream."""
    run = new_run_dir(spark, "stream_policy_sliding_window")
    templates = tables.table_path(data_dir, tables.ALARM_TEMPLATES)
    job = run_event_time_job(spark, _records_path(data_dir), run, _template_projection(spark, templates), window_summaries(5_000, 3_000), 1, 5_000, flush=True)
    return _union_or_empty(spark, job.results(), SUMMARY_SCHEMA)


def run_all_policies(spark, records_path, rule_log_path, run_dir, max_files=None, available_now=True, flush=False) -> EventTimeJob:
    """Every alarm printed; time alarms to 30 s / 1 s last-three windows; count alarms to single,
    tumbling-five and sliding-five count windows; summaries of 5 s / 3 s windows returned."""
    single = BatchStore(spark, f"{run_dir}/count_single")
    tumbling = BatchStore(spark, f"{run_dir}/count_tumbling")
    sliding = BatchStore(spark, f"{run_dir}/count_sliding")
    count_state_store = BatchStore(spark, f"{run_dir}/count_state")
    sliding_time = BatchStore(spark, f"{run_dir}/time_sliding")
    summaries = BatchStore(spark, f"{run_dir}/summaries")
    base = _hot_update_projection(spark, rule_log_path)
    time_emit = window_notices(30_000, 1_000)
    summary_emit = window_summaries(5_000, 3_000)

    def to_alarms(batch: DataFrame, batch_id: int) -> DataFrame:
        alarms = base(batch, batch_id).persist()
        sinks.write_batch_lines(alarms.select(F.col("alarm_info_detail").alias("line")), f"{run_dir}/alarms_printed", batch_id)
        counted = alarms.where(F.col("type") == F.lit("count"))
        single.write(count_windows.count_window_single(counted), batch_id)
        seq = count_state.carry_recent(counted, count_state_store, batch_id, 5).persist()
        tumbling.write(count_windows.tumbling_groups(seq, 5, 3), batch_id)
        sliding.write(count_windows.sliding_windows(seq, 5), batch_id)
        seq.unpersist()
        return alarms

    def emit(log: DataFrame, old_wm, new_wm, batch_id: int) -> DataFrame:
        sliding_time.write(time_emit(log, old_wm, new_wm, batch_id), batch_id)
        summaries.write(summary_emit(log, old_wm, new_wm, batch_id), batch_id)
        written = summaries.read_batch(batch_id)
        sinks.write_batch_lines(written.select(F.col("summary").alias("line")), f"{run_dir}/summaries_printed", batch_id)
        return written

    return run_event_time_job(spark, records_path, run_dir, to_alarms, emit, 1, 30_000, max_files, available_now, flush)


@job
def all_policies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All alarm policies over the record stream; returns the 5 s / 3 s summary branch."""
    run = new_run_dir(spark, "all_policies_job")
    job = run_all_policies(spark, _records_path(data_dir), _rule_log_path(data_dir), run, flush=True)
    return _union_or_empty(spark, job.results(), SUMMARY_SCHEMA)


# ---------------------------------------------------------------- notifications from uploads


class UploadNotifications:
    """Uploads to notifications: time alarms by five-minute windows, count alarms by groups of five.

    Both follow one arrival order over all partitions (message time, then
    partition, offset and place in the message), so the result is the same
    however the stream is cut. Alarms without a policy only move the watermark.
    """

    GROUP, LEAST = 5, 3
    COLUMNS = ("policy", "alarm_id", "window_no", "task_ids", "message")

    def __init__(self, spark: SparkSession, rule_log_path: str, run_dir: str, partitions: int):
        self.spark, self.rule_log_path, self.run_dir = spark, rule_log_path, run_dir
        self.taken = TakenPositions(spark, f"{run_dir}/positions")
        self.order = ArrivalOrder(spark, f"{run_dir}/arrival", partitions)
        self.count_state = BatchStore(spark, f"{run_dir}/count_state")
        self.counted = BatchStore(spark, f"{run_dir}/count_notices")
        self.timed = BatchStore(spark, f"{run_dir}/time_notices")
        size = time_windows.FIVE_MINUTES_MS
        self.notices = window_notices(size, size, self.LEAST)
        self.events = EventTimeJob(spark, f"{run_dir}/events", self._settled_alarms, self._time_notices, 1, size)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        self.events(batch, batch_id)
        batch.unpersist()

    def _settled_alarms(self, batch: DataFrame, batch_id: int) -> DataFrame:
        records = bus.typed_results(bus.explode_results(self.taken.new_messages(batch, batch_id)))
        records = records.withColumn("record_seq", F.struct(*BUS_POSITION))
        found = alarm_ops.alarm_projection(hot_update_alarms(records, _read_rule_log(self.spark, self.rule_log_path)))
        settled = self.order.release(found, batch, batch_id)
        self._count_notices(settled, batch_id)
        return settled

    def _count_notices(self, alarms: DataFrame, batch_id: int) -> None:
        seq = count_state.carry_recent(alarm_ops.count_branch(alarms), self.count_state, batch_id, self.GROUP)
        fired = count_windows.tumbling_groups(seq, self.GROUP, self.LEAST).where("fired")
        self._tell(fired.select(F.lit("count").alias("policy"), "alarm_id", F.col("group_no").alias("window_no"), "task_ids", "message"), self.counted, batch_id)

    def _time_notices(self, alarms: DataFrame, old_wm, new_wm, batch_id: int) -> DataFrame:
        rows = self.notices(alarms, old_wm, new_wm, batch_id)
        return self._tell(rows.select(F.lit("time").alias("policy"), "alarm_id", F.col("window_start").alias("window_no"), "task_ids", "message"), self.timed, batch_id)

    def _tell(self, notices: DataFrame, store: BatchStore, batch_id: int) -> DataFrame:
        """Store the notices of a micro-batch and write their lines, both in place of an earlier attempt."""
        store.write(notices, batch_id)
        told = store.read_batch(batch_id)
        sinks.write_batch_lines(told.select(F.col("message").alias("line")), f"{store.root}_lines", batch_id)
        return told

    def flush(self) -> None:
        """Settle and close everything: the input has ended. Later input replaces what this adds."""
        last = self.order.rows.latest_before(1 << 62)
        if last is not None:
            rest = self.order.waiting(last)
            self._count_notices(rest, last + 1)
            self.events.flush(rest)

    def results(self) -> DataFrame:
        parts = [self.events.results(), self.counted.read_all()]
        found = [p.select(*self.COLUMNS) for p in parts if p is not None]
        return functools.reduce(DataFrame.unionByName, found, self.spark.createDataFrame([], NOTIFICATION_SCHEMA))


NOTIFICATION_SCHEMA = "policy string, alarm_id string, window_no bigint, task_ids string, message string"


def run_upload_notifications(
    spark, source: str | None, rule_log_path: str, run_dir: str, partitions: int, kafka_options=None, available_now=True, max_files=None, flush=False
) -> UploadNotifications:
    """Stream uploads of a topic with so many ``partitions`` to notifications, under rules as changed while running."""
    notifications = UploadNotifications(spark, rule_log_path, run_dir, partitions)
    messages = bus.read_bus_stream(spark, source, kafka_options, max_files)
    _finish(start_foreach_batch(messages, notifications, f"{run_dir}/checkpoint", available_now), available_now)
    if available_now and flush:
        notifications.flush()
    return notifications


@job
def upload_notification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications by alarm policy, straight from the uploads on the bus."""
    partitions = tables.upload_messages(spark, data_dir).select("partition").distinct().count()
    run = new_run_dir(spark, "upload_notification_job")
    return run_upload_notifications(spark, _bus_path(data_dir), _rule_log_path(data_dir), run, partitions, flush=True).results()


# ---------------------------------------------------------------- count windows with state by template


def run_stateful_count(spark, records_path, templates_path, run_dir, k, policy, finish, max_files=None, available_now=True):
    """Template alarms through count windows whose state is carried between micro-batches.

    A template's alarms are split by arrival time, so one with a large share of
    them is spread over tasks.
    """
    out = BatchStore(spark, f"{run_dir}/out")
    state = BatchStore(spark, f"{run_dir}/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        alarms = alarm_ops.alarm_projection(template_alarms(batch, spark.read.parquet(templates_path)))
        if policy is not None:
            alarms = alarms.where(F.col("type") == F.lit(policy))
        alarms = alarms.persist()
        out.write(finish(count_state.carry_recent(alarms, state, batch_id, k)), batch_id)
        alarms.unpersist()

    q = start_foreach_batch(_records_stream(spark, records_path, max_files), handle, f"{run_dir}/checkpoint", available_now)
    return _finish(q, available_now)


def _stateful_count_job(spark: SparkSession, data_dir: str, name: str, k: int, policy: str | None, finish) -> DataFrame:
    run = new_run_dir(spark, name)
    templates = tables.table_path(data_dir, tables.ALARM_TEMPLATES)
    run_stateful_count(spark, _records_path(data_dir), templates, run, k, policy, finish)
    return BatchStore(spark, f"{run}/out").read_all().drop("batch_id")


@job
def stream_count_window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling count windows of five per template, kept in streaming state."""
    return _stateful_count_job(
        spark, data_dir, "stream_count_window_tumbling", 5, "count", lambda seq: count_windows.tumbling_groups(seq, 5, 3)
    )


@job
def stream_count_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding count windows of the last five per template, kept in streaming state."""
    return _stateful_count_job(
        spark, data_dir, "stream_count_window_sliding", 5, "count", lambda seq: count_windows.sliding_windows(seq, 5)
    )


@job
def stream_moving_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean score of the last five alarms per template, kept in streaming state."""
    return _stateful_count_job(
        spark,
        data_dir,
        "stream_moving_average_score",
        5,
        None,
        lambda seq: count_windows.moving_scores(seq).drop("message"),
    )


# ---------------------------------------------------------------- processing-time timer


def wait_until_idle(query, max_wait_s: float) -> None:
    """Wait until a running query has read input and has no more available, or until the deadline."""
    import time

    deadline = time.time() + max_wait_s
    while time.time() < deadline:
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
        read = sum(int(p["numInputRows"] or 0) for p in query.recentProgress)
        if read > 0 and not query.status["isDataAvailable"]:
            return
        time.sleep(0.5)
    raise TimeoutError("streaming query did not finish reading its input in time")


def wait_for_batches(query, n: int, max_wait_s: float) -> None:
    """Wait until a running query completed ``n`` micro-batches, or until the deadline."""
    import time

    deadline = time.time() + max_wait_s
    while time.time() < deadline:
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
        if len(query.recentProgress) >= n:
            return
        time.sleep(0.5)
    raise TimeoutError("scheduled query did not run in time")


def run_timer_job(spark, records_path, templates_path, run_dir, duration_ms=5_000, threshold=3, trigger="1 second"):
    """Start the processing-time timer job over template alarms; returns the running query."""
    from vigil.streaming.timers import timer_notices

    templates = spark.read.parquet(templates_path)
    alarms = alarm_ops.alarm_projection(template_alarms(_records_stream(spark, records_path, None), templates))
    return (
        timer_notices(alarms, duration_ms, threshold)
        .writeStream.format("parquet")
        .option("path", f"{run_dir}/out")
        .option("checkpointLocation", f"{run_dir}/checkpoint")
        .outputMode("append")
        .trigger(processingTime=trigger)
        .start()
    )


@job
def timer_job(spark: SparkSession, data_dir: str, duration_ms: int = 5_000, threshold: int = 3) -> DataFrame:
    """Processing-time timer notices: run until the input is read and every open timer expired."""
    import time

    run = new_run_dir(spark, "timer_job")
    q = run_timer_job(spark, _records_path(data_dir), tables.table_path(data_dir, tables.ALARM_TEMPLATES), run, duration_ms, threshold)
    try:
        wait_until_idle(q, max_wait_s=600)
        time.sleep(duration_ms / 1000 + 3)
    finally:
        q.stop()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")
    return spark.read.schema("alarm_id string, opened_at bigint, alarm_count bigint, message string").parquet(f"{run}/out")


# ---------------------------------------------------------------- template sync on a schedule


def schedule_template_sync(spark: SparkSession, templates_path: str, rule_log_path: str, store_dir: str, run_dir: str, every: str = "10 seconds"):
    """Run the template sync on a schedule; each trigger publishes a new snapshot.

    A rate source serves as the clock. A run that is repeated after a failure
    publishes the same rules once more.
    """
    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def sync(_batch: DataFrame, _batch_id: int) -> None:
        stored = rules.active_rule_set(_read_rule_log(spark, rule_log_path))
        synced = rules.rule_store_sync(stored, spark.read.parquet(templates_path))
        snapshots.publish_snapshot(synced, store_dir)

    return start_foreach_batch(clock, sync, f"{run_dir}/checkpoint", available_now=False, processing_time=every)


@job
def template_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled template sync; returns the published snapshot."""
    run = new_run_dir(spark, "template_sync_job")
    q = schedule_template_sync(
        spark, tables.table_path(data_dir, tables.ALARM_TEMPLATES), _rule_log_path(data_dir), f"{run}/store", run
    )
    try:
        wait_for_batches(q, 1, max_wait_s=300)
    finally:
        q.stop()
    if q.exception() is not None:
        raise RuntimeError(f"scheduled sync failed: {q.exception()}")
    return snapshots.latest_snapshot(spark, f"{run}/store")
