"""Timer episodes: per key, the first alarm opens ``[f, f + duration)``.

Later alarms inside join the episode but never extend it; the first alarm at
or after its end opens the next one. An episode fires when it holds at least
``threshold`` alarms. Each start depends on the previous one, so this is a
sequential fold per key. To keep a hot key out of a single task, the key's
timeline is cut into event-time buckets at least one duration wide:

1. Per (key, bucket), every alarm in the bucket's first ``duration`` could be
   where the chain enters it (plus the first alarm after that). For each such
   candidate, the chain is followed to the bucket's last episode start; its
   end is the candidate's exit.
2. Per key, a pass over the small candidate table picks the true entry of each
   bucket from the exit of the bucket before.
3. Per (key, bucket), episodes are folded from the chosen entry; an episode
   that runs into the next bucket adds the alarms that bucket skipped.

A (key, bucket) never spans more than one bucket width of event time, so a
Python call holds one batch of rows and at most one unfinished (key, bucket),
never a key's history. Many small groups share one call and are processed
together with sorted composite keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.text import timer_message

# Timer policy defaults: duration interval * size * 100 ms (10 * 5 * 100) and threshold slide.
DEFAULT_DURATION_MS = 5_000
DEFAULT_THRESHOLD = 3
DEFAULT_BUCKET_MS = 60_000

_KEYS = [
    T.StructField("_k", T.StringType()),
    T.StructField("_kn", T.BooleanType()),
    T.StructField("_b", T.LongType()),
]
_CANDIDATES = T.StructType(
    _KEYS
    + [
        T.StructField("p", T.LongType()),
        T.StructField("t_p", T.LongType()),
        T.StructField("exit", T.LongType()),
    ]
)
_ENTRIES = T.StructType(_KEYS + [T.StructField("entry", T.LongType())])
_EPISODES = T.StructType(
    _KEYS
    + [
        T.StructField("episode_start", T.LongType()),
        T.StructField("local_count", T.LongType()),
        T.StructField("spills", T.BooleanType()),
    ]
)


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows in frames that end where a (key, bucket) ends."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch.iloc[-1]
        still_open = ((batch["_b"] == last["_b"]) & (batch["_k"] == last["_k"]) & (batch["_kn"] == last["_kn"])).to_numpy()
        before = waiting[-1].iloc[-1] if waiting else last
        if still_open.all() and (before["_b"], before["_k"], before["_kn"]) == (last["_b"], last["_k"], last["_kn"]):
            waiting.append(batch)
            continue
        done = [*waiting, batch[~still_open]]
        waiting = [batch[still_open]]
        yield pd.concat(done, ignore_index=True)
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def _each(fold: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    return lambda batches: map(fold, _whole_groups(batches))


def _sorted_groups(pdf: pd.DataFrame, width: int):
    """Sort rows by (key, bucket, t); return arrays plus per-row group bounds."""
    pdf = pdf.sort_values(["_kn", "_k", "_b", "t"], kind="mergesort").reset_index(drop=True)
    t = pdf["t"].to_numpy(dtype=np.int64)
    b = pdf["_b"].to_numpy(dtype=np.int64)
    new = np.ones(len(pdf), dtype=bool)
    if len(pdf) > 1:
        same = (
            (pdf["_k"].to_numpy()[1:] == pdf["_k"].to_numpy()[:-1])
            & (pdf["_kn"].to_numpy()[1:] == pdf["_kn"].to_numpy()[:-1])
            & (b[1:] == b[:-1])
        )
        new[1:] = ~same
    g = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(pdf))
    rel = t - b * width
    span = 4 * width
    comp = g * span + rel
    return pdf, t, b, g, starts, ends, rel, comp, span


def _candidates_fn(duration: int, width: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame(columns=[f.name for f in _CANDIDATES.fields])
        pdf, t, b, g, starts, ends, rel, comp, span = _sorted_groups(pdf, width)
        nxt = np.searchsorted(comp, comp + duration, side="left")
        end_row = ends[g]
        cut = np.searchsorted(comp, g * span + duration, side="left")
        idx = np.arange(len(t))
        cand = idx[idx <= np.minimum(cut, end_row - 1)]
        ptr = cand.copy()
        while True:
            step = nxt[ptr]
            move = step < end_row[ptr]
            if not move.any():
                break
            ptr = np.where(move, step, ptr)
        return pd.DataFrame(
            {
                "_k": pdf["_k"].to_numpy()[cand],
                "_kn": pdf["_kn"].to_numpy()[cand],
                "_b": b[cand],
                "p": cand - starts[g[cand]],
                "t_p": t[cand],
                "exit": t[ptr] + duration,
            }
        )

    return run


def _entries_fn(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        previous, running_until = None, 0
        for pdf in _whole_groups(batches):
            k, kn, b, p, tp, ex = (pdf[c].to_numpy() for c in ("_k", "_kn", "_b", "p", "t_p", "exit"))
            first = np.flatnonzero(np.append(True, (k[1:] != k[:-1]) | (kn[1:] != kn[:-1]) | (b[1:] != b[:-1])))
            entry = np.zeros(len(first), np.int64)
            for g, (i, j) in enumerate(zip(first, np.append(first[1:], len(pdf)))):
                if previous == (k[i], kn[i], b[i] - 1) and running_until > b[i] * width:
                    at = i + int(np.searchsorted(tp[i:j], running_until))
                else:
                    at = i
                # Where the running episode takes in every candidate, the bucket opens none of its own.
                entry[g] = p[at] if at < j else p[j - 1] + 1
                running_until = ex[at] if at < j else running_until
                previous = (k[i], kn[i], b[i])
            yield pd.DataFrame({"_k": k[first], "_kn": kn[first], "_b": b[first], "entry": entry})

    return run


def _episodes_fn(duration: int, width: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame(columns=[f.name for f in _EPISODES.fields])
        pdf, t, b, g, starts, ends, rel, comp, span = _sorted_groups(pdf, width)
        nxt = np.searchsorted(comp, comp + duration, side="left")
        entry = pdf["entry"].to_numpy(dtype=np.int64)[starts]
        ptr = starts + entry
        live = ptr < ends
        ptr, stop = ptr[live], ends[live]
        rows_start, rows_count = [], []
        while len(ptr):
            step = nxt[ptr]
            rows_start.append(ptr)
            rows_count.append(step - ptr)
            keep = step < stop
            ptr, stop = step[keep], stop[keep]
        if not rows_start:
            return pd.DataFrame(columns=[f.name for f in _EPISODES.fields])
        first = np.concatenate(rows_start)
        counts = np.concatenate(rows_count)
        ep_start = t[first]
        return pd.DataFrame(
            {
                "_k": pdf["_k"].to_numpy()[first],
                "_kn": pdf["_kn"].to_numpy()[first],
                "_b": b[first],
                "episode_start": ep_start,
                "local_count": counts.astype(np.int64),
                "spills": ep_start + duration > (b[first] + 1) * width,
            }
        )

    return run


def episodes(
    alarms: DataFrame,
    key: str = "alarm_id",
    duration_ms: int = DEFAULT_DURATION_MS,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Every episode per key: ``episode_start``, ``episode_end`` and ``alarm_count``."""
    if bucket_ms < duration_ms:
        raise ValueError("bucket_ms must be at least duration_ms")
    timed = alarms.where(F.col("test_time").isNotNull()).select(
        F.coalesce(F.col(key), F.lit("")).alias("_k"),
        F.col(key).isNull().alias("_kn"),
        F.floor(F.col("test_time") / F.lit(bucket_ms)).cast("long").alias("_b"),
        F.col("test_time").alias("t"),
    )
    groups = ["_k", "_kn", "_b"]
    in_order = lambda df, by, *order: df.repartition(*by).sortWithinPartitions("_k", "_kn", "_b", *order)
    cands = in_order(timed, groups, "t").mapInPandas(_each(_candidates_fn(duration_ms, bucket_ms)), _CANDIDATES)
    entries = in_order(cands, ["_k", "_kn"], "p").mapInPandas(_entries_fn(bucket_ms), _ENTRIES)
    folded = in_order(timed.join(entries, groups), groups, "t").mapInPandas(_each(_episodes_fn(duration_ms, bucket_ms)), _EPISODES)
    # A bucket's entry is the number of its alarms absorbed by the episode running in from the bucket before.
    skipped_next = entries.select("_k", "_kn", (F.col("_b") - 1).alias("_b"), F.col("entry").alias("_next_skipped"))
    joined = folded.join(skipped_next, groups, "left")
    extra = F.when(F.col("spills"), F.coalesce(F.col("_next_skipped"), F.lit(0))).otherwise(F.lit(0))
    return joined.select(
        F.when(~F.col("_kn"), F.col("_k")).alias(key),
        "episode_start",
        (F.col("episode_start") + F.lit(duration_ms)).alias("episode_end"),
        (F.col("local_count") + extra).alias("alarm_count"),
    )


def timer_episodes(
    alarms: DataFrame,
    duration_ms: int = DEFAULT_DURATION_MS,
    threshold: int = DEFAULT_THRESHOLD,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Episodes with ``fired`` (at least ``threshold`` alarms) and the notice when fired."""
    ep = episodes(alarms, "alarm_id", duration_ms, bucket_ms)
    fired = F.col("alarm_count") >= F.lit(threshold)
    return ep.select(
        "alarm_id",
        "episode_start",
        "episode_end",
        "alarm_count",
        fired.alias("fired"),
        F.when(fired, timer_message(F.col("alarm_id"))).alias("message"),
    )
