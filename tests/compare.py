"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("probe_records", "upload_messages", "alarm_templates", "rule_log", "rule_files", "snapshot_runs", "snapshot_rules")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, limit: int = 5):
    """Empty when equal; otherwise (only in Spark, only in DuckDB) samples and counts."""
    a = Counter(tuple(_norm(x) for x in r) for r in spark_result)
    b = Counter(tuple(_norm(x) for x in r) for r in duck_result)
    if a == b:
        return None
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    return {
        "spark_rows": sum(a.values()),
        "duck_rows": sum(b.values()),
        "only_spark": len(only_a),
        "only_duck": len(only_b),
        "spark_sample": sorted(only_a, key=repr)[:limit],
        "duck_sample": sorted(only_b, key=repr)[:limit],
    }
