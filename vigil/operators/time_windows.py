"""Event-time windows over alarms: assignment, thresholds, summaries and late data.

Times are epoch-ms longs (``test_time``). A window is ``[start, start + size)``
with starts at ``offset + j * slide``. Aggregation is incremental: alarms are
first reduced to panes (the largest grid dividing size, slide and offset), a
pane keeps its count and only its last ``n`` task ids, and windows combine
their panes. A 30-second window sliding by one second therefore copies panes,
not alarms, thirty times.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.order import ARRIVAL
from vigil.functions.text import count_message, id_list, summary_text
from vigil.operators.sequence import last_items, last_n, max_before

FIVE_MINUTES_MS = 300_000


def window_starts(t: Column, size: int, slide: int, offset: int = 0) -> Column:
    """Array of the starts of every window holding time ``t``.

    The latest start is ``t - pmod(t - offset, slide)``; earlier ones step back
    by ``slide`` while ``start > t - size``. With ``slide > size`` a time may lie
    in no window.
    """
    if size <= 0 or abs(offset) >= slide:
        raise ValueError("need size > 0 and |offset| < slide")
    latest = t - F.pmod(t - F.lit(offset), F.lit(slide))
    count = -(-size // slide)
    starts = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda j: latest - j * F.lit(slide))
    return F.filter(starts, lambda s: s > t - F.lit(size))


def assign_windows(df: DataFrame, size: int, slide: int, offset: int = 0, time_col: str = "test_time") -> DataFrame:
    """One row per (alarm, window holding it), with ``window_start`` and ``window_end``."""
    out = df.withColumn("window_start", F.explode(window_starts(F.col(time_col), size, slide, offset)))
    return out.withColumn("window_end", F.col("window_start") + F.lit(size))


def _nullsafe(key: str) -> list[Column]:
    return [F.coalesce(F.col(key), F.lit("")).alias("_k"), F.col(key).isNull().alias("_kn")]


def _restore(key: str) -> Column:
    return F.when(~F.col("_kn"), F.col("_k")).alias(key)


def _count_and_last(d: DataFrame, groups: list[str], n: int) -> DataFrame:
    """Per group of ``d``: ``_cnt`` and ``_tail``, its last ``n`` (arrival, item) structs."""
    counts = d.groupBy(*groups).agg(F.count(F.lit(1)).alias("_cnt"))
    tails = (
        last_n(d, groups, n)
        .groupBy(*groups)
        .agg(F.collect_list(F.struct(*[F.col(c) for c in ARRIVAL], F.col("_item"))).alias("_tail"))
    )
    return counts.join(tails, groups)


def _finish(windows: DataFrame, key: str, size: int, n: int) -> DataFrame:
    last = F.transform(last_items(F.array_sort(F.col("_tail")), n), lambda x: x["_item"])
    return windows.select(
        _restore(key),
        "window_start",
        (F.col("window_start") + F.lit(size)).alias("window_end"),
        F.col("_cnt").alias("alarm_count"),
        last.alias("_last"),
    )


def count_last_n(
    alarms: DataFrame,
    size: int,
    slide: int,
    offset: int = 0,
    n: int = 3,
    key: str = "alarm_id",
    item: str = "task_id",
    on_time: bool = False,
) -> DataFrame:
    """Per (key, window): ``alarm_count`` and ``_last``, the last ``n`` items by arrival, oldest first.

    ``on_time`` leaves an alarm out of windows that its ``watermark_before`` had closed.
    """
    pane = math.gcd(math.gcd(size, slide), abs(offset)) if offset else math.gcd(size, slide)
    on_grid = lambda t: t - F.pmod(t - F.lit(offset), F.lit(pane))
    # The first window end an alarm counts for. All alarms of a pane share it, but for late ones.
    first_end = F.col("_pane") + F.lit(pane)
    if on_time:
        first_end = F.greatest(first_end, on_grid(F.col("watermark_before") + F.lit(1)) + F.lit(pane))
    d = (
        alarms.withColumn("_pane", on_grid(F.col("test_time")))
        .select(*_nullsafe(key), "_pane", first_end.alias("_first_end"), *ARRIVAL, F.col(item).alias("_item"))
        .where(F.col("_first_end") <= F.col("_pane") + F.lit(size))
    )
    panes = _count_and_last(d, ["_k", "_kn", "_pane", "_first_end"], n)
    if pane == size and pane == slide:
        windows = panes.withColumnRenamed("_pane", "window_start")
    else:
        per_window = panes.withColumn(
            "window_start", F.explode(window_starts(F.col("_pane"), size, slide, offset))
        ).where(F.col("_first_end") <= F.col("window_start") + F.lit(size))
        windows = per_window.groupBy("_k", "_kn", "window_start").agg(
            F.sum("_cnt").alias("_cnt"),
            F.flatten(F.collect_list("_tail")).alias("_tail"),
        )
    return _finish(windows, key, size, n)


def notify_windows(counted: DataFrame, n: int = 3, key: str = "alarm_id") -> DataFrame:
    """Windows with at least ``n`` alarms, with the last ``n`` task ids and the notice."""
    ids = id_list(F.col("_last"))
    return counted.where(F.col("alarm_count") >= F.lit(n)).select(
        key,
        "window_start",
        "window_end",
        "alarm_count",
        ids.alias("task_ids"),
        count_message(n, ids, F.col(key)).alias("message"),
    )


def threshold_windows(alarms: DataFrame, size: int, slide: int, offset: int = 0, n: int = 3, key: str = "alarm_id") -> DataFrame:
    """Windows with their count; fired at ``n`` or more, listing the last ``n`` task ids."""
    w = count_last_n(alarms.where(F.col("test_time").isNotNull()), size, slide, offset, n, key)
    fired = F.col("alarm_count") >= F.lit(n)
    ids = id_list(F.col("_last"))
    return w.select(
        key,
        "window_start",
        "window_end",
        "alarm_count",
        fired.alias("fired"),
        F.when(fired, ids).alias("task_ids"),
        F.when(fired, count_message(n, ids, F.col(key))).alias("message"),
    )


def five_minute_tumbling(alarms: DataFrame, n: int = 3) -> DataFrame:
    """Clock-aligned five-minute windows over time-policy alarms, fired at ``n``."""
    return threshold_windows(alarms.where(F.col("type") == F.lit("time")), FIVE_MINUTES_MS, FIVE_MINUTES_MS, 0, n)


def sliding_time_threshold(alarms: DataFrame, size_ms: int = 30_000, slide_ms: int = 1_000, n: int = 3) -> DataFrame:
    """30-second windows every second over time-policy alarms, fired at ``n``."""
    return threshold_windows(alarms.where(F.col("type") == F.lit("time")), size_ms, slide_ms, 0, n)


def detail_summaries(alarms: DataFrame, size: int, slide: int, offset: int = 0, key: str = "alarm_id") -> DataFrame:
    """Per (key, window): ``alarm_count`` and the summary of all details in arrival order."""
    d = assign_windows(alarms.where(F.col("test_time").isNotNull()), size, slide, offset)
    return summarise_pairs(d, key)


def summarise_pairs(d: DataFrame, key: str = "alarm_id") -> DataFrame:
    """Summaries from (alarm, window) pairs already assigned and filtered."""
    windows = d.groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("alarm_count"),
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in ARRIVAL], F.col("alarm_info_detail")))).alias("_d"),
    )
    return windows.select(
        key,
        "window_start",
        "window_end",
        "alarm_count",
        summary_text(F.transform("_d", lambda x: x["alarm_info_detail"])).alias("summary"),
    )


def window_concat_details(alarms: DataFrame) -> DataFrame:
    """Five-minute summaries of every alarm's detail, in arrival order."""
    return detail_summaries(alarms, FIVE_MINUTES_MS, FIVE_MINUTES_MS).drop("window_end")


def policy_sliding_window(alarms: DataFrame, size_ms: int = 5_000, slide_ms: int = 3_000, offset_ms: int = 0) -> DataFrame:
    """Summaries over windows sized from the alarm policy (5 s every 3 s by default)."""
    return detail_summaries(alarms, size_ms, slide_ms, offset_ms)


def with_watermark_before(alarms: DataFrame, delay_ms: int = 1) -> DataFrame:
    """Add ``watermark_before``: the largest earlier-arriving ``test_time`` minus ``delay_ms``.

    Alarms without a ``test_time`` neither get one nor advance it.
    """
    timed = alarms.where(F.col("test_time").isNotNull())
    out = max_before(timed, "test_time", "_mb")
    return out.withColumn("watermark_before", F.col("_mb") - F.lit(delay_ms)).drop("_mb")


def event_time_watermark(alarms: DataFrame, delay_ms: int = 1) -> DataFrame:
    """Event time of each alarm and the watermark after it (never decreasing in arrival order)."""
    wm = with_watermark_before(alarms, delay_ms)
    after = F.greatest(F.col("test_time") - F.lit(delay_ms), F.col("watermark_before"))
    return wm.select(
        "record_seq",
        F.timestamp_millis(F.col("test_time")).alias("event_time"),
        after.alias("watermark"),
    )


def drop_late(windowed: DataFrame, delay_ms: int = 1) -> DataFrame:
    """Keep (alarm, window) pairs whose window was still open when the alarm arrived."""
    late = F.coalesce(F.col("watermark_before") >= F.col("window_end") - F.lit(1), F.lit(False))
    return windowed.where(~late)


def late_data_drop(alarms: DataFrame, delay_ms: int = 1) -> DataFrame:
    """Which time-policy alarms are too late for their five-minute window."""
    wm = with_watermark_before(alarms, delay_ms).where(F.col("type") == F.lit("time"))
    start = F.col("test_time") - F.pmod(F.col("test_time"), F.lit(FIVE_MINUTES_MS))
    late = F.coalesce(F.col("watermark_before") >= start + F.lit(FIVE_MINUTES_MS - 1), F.lit(False))
    return wm.select("record_seq", "alarm_id", "test_time", start.alias("window_start"), late.alias("late"))


def missed_windows(alarms: DataFrame, size: int = FIVE_MINUTES_MS, n: int = 3, delay_ms: int = 1) -> DataFrame:
    """Windows of time-policy alarms that reach ``n`` only with the alarms that came too late for them.

    Lists the last ``n`` task ids, late ones included. A live job never tells
    these windows; it tells all others with ``n`` alarms.
    """
    pairs = assign_windows(with_watermark_before(alarms, delay_ms).where(F.col("type") == F.lit("time")), size, size)
    late = F.coalesce(F.col("watermark_before") >= F.col("window_end") - F.lit(1), F.lit(False))
    groups = ["_k", "_kn", "window_start"]
    d = pairs.select(*_nullsafe("alarm_id"), "window_start", *ARRIVAL, F.col("task_id").alias("_item"), late.alias("_late"))
    counts = d.groupBy(*groups).agg(F.count(F.lit(1)).alias("alarm_count"), F.count_if("_late").alias("late_count"))
    missed = counts.where((F.col("alarm_count") >= n) & (F.col("alarm_count") - F.col("late_count") < n))
    item = F.struct(*[F.col(c) for c in ARRIVAL], F.col("_item"))
    tails = last_n(d.join(missed, groups), groups, n).groupBy(*groups, "alarm_count", "late_count").agg(F.array_sort(F.collect_list(item)).alias("_tail"))
    ids, key = id_list(F.transform("_tail", lambda x: x["_item"])), _restore("alarm_id")
    return tails.select(
        key,
        "window_start",
        (F.col("window_start") + F.lit(size)).alias("window_end"),
        "alarm_count",
        "late_count",
        ids.alias("task_ids"),
        count_message(n, ids, key).alias("message"),
    )


def on_time_in_windows(alarms: DataFrame, size: int, slide: int, offset: int = 0, delay_ms: int = 1) -> DataFrame:
    """Alarms exploded to their windows, minus the pairs that arrived after the window closed.

    The watermark comes from every alarm given, so filter by policy afterwards.
    """
    wm = with_watermark_before(alarms, delay_ms)
    return drop_late(assign_windows(wm, size, slide, offset), delay_ms)
