"""From alarm records to alarm rows with their notification policy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.metrics import metric_for_task_type, metric_value
from vigil.functions.order import epoch_ms

# Policy defaults of the alarm service: window seconds / timer factor, minimum
# alarm count (also the slide seconds of the policy window) and probe period in minutes.
DEFAULT_SIZE = 5
DEFAULT_SLIDE = 3
DEFAULT_INTERVAL = 10

ALARM_COLUMNS = (
    "record_seq",
    "task_id",
    "alarm_id",
    "alarm_info_detail",
    "index",
    "type",
    "size",
    "slide",
    "interval",
    "test_time",
    "received_at",
)


def parity_policy(record_id: Column) -> Column:
    """``time`` for an all-digit id ending in an even digit, ``count`` for odd, null otherwise."""
    digits = record_id.rlike(r"^[0-9]+\z")
    last = F.substring(record_id, -1, 1).try_cast("int")
    return F.when(digits & (last % 2 == 0), F.lit("time")).when(digits, F.lit("count"))


def alarm_projection(
    alarms: DataFrame,
    size: int = DEFAULT_SIZE,
    slide: int = DEFAULT_SLIDE,
    interval: int = DEFAULT_INTERVAL,
    policy: Column | None = None,
    score: Column | None = None,
) -> DataFrame:
    """Alarm rows on event time.

    ``type`` defaults to the id-parity policy and ``index`` (the score) to the
    value of the metric chosen by the record's own task type.
    """
    policy = parity_policy(F.col("id")) if policy is None else policy
    score = metric_value(metric_for_task_type(F.col("task_type_name"))) if score is None else score
    return alarms.select(
        "record_seq",
        F.col("id").alias("task_id"),
        "alarm_id",
        "alarm_info_detail",
        score.cast("double").alias("index"),
        policy.alias("type"),
        F.lit(size).cast("long").alias("size"),
        F.lit(slide).cast("long").alias("slide"),
        F.lit(interval).cast("long").alias("interval"),
        "test_time",
        "received_at",
    )


def alarm_projection_ingest_time(alarms: DataFrame, clock: Column | None = None, size: int = DEFAULT_SIZE, slide: int = DEFAULT_SLIDE) -> DataFrame:
    """Alarm rows stamped with ingestion time, always under the time policy, interval 0.

    ``clock`` defaults to ``received_at``; pass ``F.current_timestamp()`` for wall-clock stamping.
    """
    clock = F.col("received_at") if clock is None else clock
    out = alarm_projection(alarms, size=size, slide=slide, interval=0, policy=F.lit("time"))
    return out.withColumn("test_time", epoch_ms(clock) if clock is not None else F.col("test_time"))


def policy_split(alarms: DataFrame) -> DataFrame:
    """Routing flags: the main stream keeps every alarm; ``to_time``/``to_count`` mark the branches."""
    return alarms.select(
        "record_seq",
        "alarm_id",
        "type",
        F.coalesce(F.col("type") == F.lit("time"), F.lit(False)).alias("to_time"),
        F.coalesce(F.col("type") == F.lit("count"), F.lit(False)).alias("to_count"),
    )


def time_branch(alarms: DataFrame) -> DataFrame:
    return alarms.where(F.col("type") == F.lit("time"))


def count_branch(alarms: DataFrame) -> DataFrame:
    return alarms.where(F.col("type") == F.lit("count"))
