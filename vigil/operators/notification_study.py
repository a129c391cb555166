"""Looking back at notifications: what thresholds would have caused, and which templates notify together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.metrics import metric_value
from vigil.operators.alarms import parity_policy
from vigil.operators.matching import sized_broadcast
from vigil.operators.time_windows import FIVE_MINUTES_MS


def _window_start(size: int):
    return (F.col("test_time") - F.pmod("test_time", F.lit(size))).alias("window_start")


def threshold_backtest(records: DataFrame, rules: DataFrame, size: int = FIVE_MINUTES_MS, n: int = 3) -> DataFrame:
    """For each template and window, ``fires_below``: it would have notified under any threshold below this.

    That is the ``n``-th largest value of the metric that the template's rule reads,
    among records under the time policy. Records that arrived with a detail alarm
    whatever the threshold and count as infinite. Windows with fewer than ``n``
    values never notify and are left out.
    """
    metric_of = rules.select(F.col("scope_value").alias("alarm_id"), "metric")
    timed = records.where(F.col("test_time").isNotNull() & (parity_policy(F.col("id")) == "time")).join(sized_broadcast(metric_of), "alarm_id")
    value = F.when(F.col("alarm_info_detail").isNotNull(), F.lit(float("inf"))).otherwise(metric_value(F.col("metric")))
    values = timed.select("alarm_id", _window_start(size), value.alias("value")).where(F.col("value").isNotNull() & ~F.isnan("value"))
    group = ["alarm_id", "window_start"]
    # Both sides shuffle little: counts are summed and only n values a group are kept before it.
    counts = values.groupBy(*group).agg(F.count(F.lit(1)).alias("record_count"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("value")))
    deciding = values.withColumn("place", place).where(F.col("place") == n)
    return counts.join(deciding, group).select(*group, "record_count", F.col("value").alias("fires_below"))


def alarming_together(alarms: DataFrame, size: int = FIVE_MINUTES_MS, n: int = 3) -> DataFrame:
    """Pairs of templates that notified in the same window, with how much their windows overlap.

    A template notifies in a window that holds ``n`` or more of its time-policy
    alarms. Alarms are reduced to these windows first, so the pairs of a window are
    as many as the templates that notified in it, however many alarms there were.
    """
    timed = alarms.where((F.col("type") == "time") & F.col("test_time").isNotNull() & F.col("alarm_id").isNotNull())
    fired = timed.groupBy("alarm_id", _window_start(size)).agg(F.count(F.lit(1)).alias("alarms")).where(F.col("alarms") >= n)
    fired = fired.select("alarm_id", "window_start", F.count(F.lit(1)).over(Window.partitionBy("alarm_id")).alias("windows"))
    side = lambda s: fired.select("window_start", F.col("alarm_id").alias(f"alarm_id_{s}"), F.col("windows").alias(f"windows_{s}"))
    pairs = side("a").join(side("b"), "window_start").where("alarm_id_a < alarm_id_b")
    both = pairs.groupBy("alarm_id_a", "alarm_id_b", "windows_a", "windows_b").agg(F.count(F.lit(1)).alias("windows_both"))
    return both.withColumn("overlap", F.col("windows_both") / (F.col("windows_a") + F.col("windows_b") - F.col("windows_both")))
