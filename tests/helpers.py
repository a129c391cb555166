"""Small frames for operator tests."""

from __future__ import annotations

import datetime as dt

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC, aligned to every window slide used here

RECORD_DDL = (
    "record_seq long, id string, task_type_name string, alarm_id string, test_time long, "
    "jitter double, time_cost double, dns_cost double, alarm_info_detail string, received_at timestamp"
)
ALARM_DDL = (
    "record_seq long, task_id string, alarm_id string, alarm_info_detail string, index double, type string, "
    "size long, slide long, interval long, test_time long, received_at timestamp"
)


def ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).replace(tzinfo=None)


def record(seq, rid, ttype, alarm_id, test_time, jitter=None, time_cost=None, dns_cost=None, detail=None, recv_ms=None):
    return (seq, rid, ttype, alarm_id, test_time, jitter, time_cost, dns_cost, detail, ts(recv_ms if recv_ms is not None else T0 + seq))


def alarm(seq, alarm_id, test_time, type_="time", task_id=None, detail=None, index=None, recv_ms=None):
    return (
        seq, task_id if task_id is not None else str(seq), alarm_id, detail, index, type_, 5, 3, 10, test_time,
        ts(recv_ms if recv_ms is not None else T0 + seq),
    )


def templates(spark, rows):
    return spark.createDataFrame(rows, "id string, task_type_name string, delete_flag int")


# Active templates of a shop with a depot, made up for the tests: ids and task types.
SITES = [
    ("DepotPing", "PING"), ("AnnexPing", "PING"), ("SpareLink", "PING"),
    ("DepotPath", "TRACE"), ("CheckoutDns", "DNS"), ("CheckoutWeb", "HTTP"),
]


def shop_morning(spark):
    """Fourteen records of a morning, in arrival order: id, template, seconds since the start, metric.

    Two are healthy, one id has no policy, and some alarms of a template share their second.
    """
    metric = {"PING": "jitter", "TRACE": "jitter", "DNS": "time_cost", "HTTP": "dns_cost"}
    plan = [
        ("11", "CheckoutWeb", 0, 3.5), ("20", "DepotPath", 0, 0.4), ("2", "DepotPing", 10, 1.2), ("4", "DepotPing", 10, 7.0),
        ("x7", "CheckoutDns", 50, 9.0), ("22", "DepotPath", 100, 2.0), ("6", "DepotPing", 250, 1.1), ("8", "DepotPing", 310, 4.0),
        ("13", "CheckoutWeb", 600, 1.0), ("15", "CheckoutWeb", 600, 2.5), ("17", "CheckoutWeb", 600, 6.0),
        ("19", "CheckoutWeb", 3000, 2.0), ("21", "CheckoutWeb", 3060, 2.0), ("23", "CheckoutWeb", 3100, 8.0),
    ]
    types = dict(SITES)
    rows = [record(i, rid, types[site], site, T0 + 1000 * second, **{metric[types[site]]: value}) for i, (rid, site, second, value) in enumerate(plan)]
    return spark.createDataFrame(rows, RECORD_DDL)
