"""Arrival order and time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probe records arrive in (received_at, record_seq) order.
ARRIVAL = ("received_at", "record_seq")


def epoch_ms(ts: Column) -> Column:
    """Timestamp to epoch milliseconds (UTC, truncated)."""
    return F.unix_millis(ts)


def epoch_us(ts: Column) -> Column:
    """Timestamp to epoch microseconds, the precision rule validity is compared at."""
    return F.unix_micros(ts)


def ms_bucket(ms: Column, width_ms: int) -> Column:
    """Floor of ``ms`` to a multiple of ``width_ms``, as a bucket number."""
    return F.floor(ms / F.lit(width_ms)).cast("long")
