"""Processing-time timers per key with ``applyInPandasWithState``.

A key's first alarm opens a timer of ``duration_ms`` on the wall clock.
Alarms that arrive before it expires add to its count and never extend it.
At expiry the key fires when the count reached ``threshold``, and the state
is cleared. The deadline is stored absolutely and the timeout set again on
every call; an overdue timer is closed before new rows are added, since a key
with input in a batch gets no timeout call in that batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vigil.functions.text import TIMER_END, TIMER_HEAD

STATE = T.StructType([T.StructField("opened_at", T.LongType()), T.StructField("alarm_count", T.LongType())])
OUTPUT = T.StructType(
    [
        T.StructField("alarm_id", T.StringType()),
        T.StructField("opened_at", T.LongType()),
        T.StructField("alarm_count", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)


def _notice(key, opened: int, count: int) -> pd.DataFrame:
    text = f"{TIMER_HEAD}{'null' if key is None else key}{TIMER_END}"
    return pd.DataFrame({"alarm_id": [key], "opened_at": [opened], "alarm_count": [count], "message": [text]})


def processing_timer(duration_ms: int, threshold: int):
    def run(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        alarm_id = key[0]
        now = state.getCurrentProcessingTimeMs()
        if state.hasTimedOut:
            opened, count = state.get
            state.remove()
            if count >= threshold:
                yield _notice(alarm_id, opened, count)
            return
        n = sum(int(c["alarm_count"].sum()) for c in chunks)
        if state.exists:
            opened, count = state.get
            if now >= opened + duration_ms:
                state.remove()
                if count >= threshold:
                    yield _notice(alarm_id, opened, count)
            else:
                state.update((opened, count + n))
                state.setTimeoutDuration(max(opened + duration_ms - now, 1))
                return
        if n:
            state.update((now, n))
            state.setTimeoutDuration(duration_ms)

    return run


def count_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per alarm id of a partition with the number of its alarms."""
    counts = pa.table({"alarm_id": pa.array([], pa.string()), "alarm_count": pa.array([], pa.int64())})
    for batch in batches:
        found = pa.table({"alarm_id": batch["alarm_id"].cast(pa.string()), "alarm_count": pa.array(np.ones(len(batch), np.int64))})
        summed = pa.concat_tables([counts, found]).group_by("alarm_id").aggregate([("alarm_count", "sum")])
        counts = pa.table({"alarm_id": summed["alarm_id"], "alarm_count": summed["alarm_count_sum"]})
    yield from counts.to_batches()


def timer_notices(alarms: DataFrame, duration_ms: int = 5_000, threshold: int = 3) -> DataFrame:
    """Streaming notices of processing-time timers per alarm id.

    Alarms are counted before the shuffle, so however many a template has, each
    partition of a micro-batch sends one row for it.
    """
    return (
        alarms.select("alarm_id")
        .mapInArrow(count_by_key, "alarm_id string, alarm_count long")
        .groupBy("alarm_id")
        .applyInPandasWithState(processing_timer(duration_ms, threshold), OUTPUT, STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)
    )
