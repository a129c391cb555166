"""Metric choice and threshold tests on probe records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("jitter", "time_cost", "dns_cost")


def metric_for_task_type(task_type: Column) -> Column:
    """HTTP reads ``dns_cost``, DNS reads ``time_cost``, anything else ``jitter``.

    The comparison is exact: lower case, padded, unknown and null types read ``jitter``.
    """
    return (
        F.when(task_type == F.lit("HTTP"), F.lit("dns_cost"))
        .when(task_type == F.lit("DNS"), F.lit("time_cost"))
        .otherwise(F.lit("jitter"))
    )


def metric_value(metric: Column) -> Column:
    """The record's value in the column named by ``metric``; null for any other name."""
    out = None
    for name in METRICS:
        cond = metric == F.lit(name)
        out = F.when(cond, F.col(name)) if out is None else out.when(cond, F.col(name))
    return out


def strictly_above(value: Column, threshold: Column) -> Column:
    """True when ``value`` is present, not NaN and strictly above ``threshold``; false otherwise."""
    return F.coalesce(value.isNotNull() & ~F.isnan(value) & (value > threshold), F.lit(False))
