"""User-written conditions and reports on templates and snapshots, with expected rows written by hand."""

import datetime as dt
import random

from helpers import RECORD_DDL, T0, record
from vigil.operators import user_conditions
from vigil.plans import rule_jobs

CONDITIONS = (
    "condition_id long, rule_group string, salience int, "
    "tests array<struct<field: string, op: string, text: string, number: double>>, action string, message string"
)


def test_first_tag_wins_and_halts_end_their_group(spark):
    # Messages made up to hold what would break if they were parsed.
    rows = [
        (1, "a", 5, [("alarm_id", "=", "B", None)], "halt", None),
        (2, "a", 1, [("jitter", ">", None, 1.0)], "tag", "C:\\temp\\ '\"{x}\n"),
        (3, "b", 1, [("task_type_name", "!=", "PING", None)], "tag", ""),
        (4, "b", 1, [], "tag", None),
        (5, "0", 9, [("Jitter", ">", None, 0.0)], "tag", "never"),
        (6, "0", 9, [None], "tag", "never"),
        (7, "0", 9, [], "unknown", "never"),
    ]
    conditions = spark.createDataFrame(rows, CONDITIONS)
    records = spark.createDataFrame(
        [
            record(1, "10", "PING", "A", T0, jitter=2.0),
            record(2, "20", "PING", "B", T0, jitter=2.0),
            record(3, None, None, "A", T0, jitter=float("nan")),
            record(4, "40", "PING", "A", T0, jitter=9.0, detail="own"),
        ],
        RECORD_DDL,
    )
    got = {r.record_seq: (r.alarm_info_detail, r.rule_group, r.condition_id) for r in user_conditions.condition_alarms(records, conditions).collect()}
    assert got == {1: ("C:\\temp\\ '\"{x}\n10", "a", 2), 2: ("null20", "b", 4), 3: ("null", "b", 3), 4: ("own", None, None)}
    tags = sorted((r.record_seq, r.condition_id) for r in user_conditions.all_group_tags(records, conditions).collect())
    assert tags == [(1, 2), (1, 4), (2, 4), (3, 3), (4, 2), (4, 4)]
    assert user_conditions.condition_alarms(records, conditions.limit(0)).count() == 1


def test_snapshot_history_counts_different_rules(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)
    runs = spark.createDataFrame([(1, day, day), (2, day, None), (3, day, day)], "snapshot_version long, started_at timestamp, published_at timestamp")
    rules = spark.createDataFrame([(1, "a"), (1, "a"), (1, "A"), (2, "a"), (9, "a")], "snapshot_version long, rule_name string")
    runs.write.parquet(f"{tmp_path}/snapshot_runs.parquet")
    rules.write.parquet(f"{tmp_path}/snapshot_rules.parquet")
    assert sorted((r.snapshot_version, r.rule_count) for r in rule_jobs.rule_store_snapshot_history(spark, str(tmp_path)).collect()) == [(1, 2), (3, 0)]


def test_alarm_rate_by_hour(spark, tmp_path):
    hour = 3_600_000
    records = [
        record(1, "1", "PING", "A", T0, jitter=2.0),
        record(2, "2", "PING", "A", T0 + hour - 1, jitter=0.5),
        record(3, "3", "PING", "A", T0 + hour, jitter=0.5),
        record(4, "4", "PING", "gone", T0, jitter=2.0),
        record(5, "5", "PING", "unknown", T0, jitter=2.0),
        record(6, "6", "PING", "A", None, jitter=2.0),
    ]
    spark.createDataFrame(records, RECORD_DDL).write.parquet(f"{tmp_path}/probe_records.parquet")
    templates = spark.createDataFrame([("A", "PING", 0), ("gone", "PING", 1)], "id string, task_type_name string, delete_flag int")
    templates.write.parquet(f"{tmp_path}/alarm_templates.parquet")
    got = sorted(map(tuple, rule_jobs.alarm_rate_by_template(spark, str(tmp_path)).collect()))
    assert got == [("A", T0, 2, 1, 0.5), ("A", T0 + hour, 1, 0, 0.0), ("gone", T0, 1, 0, 0.0)]


def _first_tags(record, conditions):
    """Each group's tag on a record, in order of the groups, tried one condition after another."""
    def passes(test):
        if test is None:
            return False
        field, op, text, number = test
        if op == ">" and field in user_conditions.METRICS:
            return record[field] is not None and number is not None and record[field] > number
        if op in ("=", "!=") and field in user_conditions.NAMES:
            return (text is not None and record[field] == text) == (op == "=")
        return False

    found, ended = [], set()
    for cid, group, _, tests, action, _ in sorted(conditions, key=lambda c: (c[1], -c[2], c[0])):
        if group not in ended and action in ("tag", "halt") and all(map(passes, tests)):
            ended.add(group)
            if action == "tag":
                found.append((record["record_seq"], group, cid))
    return found


def test_random_conditions_equal_trying_one_after_another(spark):
    rng = random.Random(5)
    number = lambda: rng.choice([None, float("nan"), 1.0, 2.0, 3.0])

    def test():
        if rng.random() < 0.04:
            return None
        if rng.random() < 0.4:
            return (rng.choice(user_conditions.METRICS), rng.choice(">>>>="), None, number())
        return (rng.choice(user_conditions.NAMES), rng.choice(["=", "!=", "!="]), rng.choice(["A", "B", "C", "a", None]), None)

    conditions = [
        (i, rng.choice("xyzXYZ"), rng.randrange(4), [test() for _ in range(rng.randrange(4))], rng.choice(["tag", "tag", "halt", "skip"]), "m")
        for i in range(90)
    ]
    rows = [
        record(i, str(i), rng.choice(["A", "B", None]), rng.choice(["A", "B", "C", None]), T0, number(), number(), number()) for i in range(300)
    ]
    names = [part.split()[0] for part in RECORD_DDL.split(", ")]
    want = [_first_tags(dict(zip(names, row)), conditions) for row in rows]
    records, table = spark.createDataFrame(rows, RECORD_DDL), spark.createDataFrame(conditions, CONDITIONS)
    got = user_conditions.all_group_tags(records, table).select("record_seq", "rule_group", "condition_id")
    assert sorted(map(tuple, got.collect())) == sorted(tag for tags in want for tag in tags)
    got = user_conditions.condition_alarms(records, table).select("record_seq", "rule_group", "condition_id")
    assert sorted(map(tuple, got.collect())) == sorted(tags[0] for tags in want if tags)


def test_ten_thousand_conditions_leave_the_plan_as_it_is(spark):
    # Group after group: all alarms but those of one template stop, and those tag above 1.
    rows = [
        row
        for i in range(5000)
        for row in (
            (2 * i, f"g{i}", 9, [("alarm_id", "!=", f"T{i}", None)], "halt", None),
            (2 * i + 1, f"g{i}", 1, [("jitter", ">", None, 1.0), ("alarm_id", "=", f"T{i}", None)], "tag", "high "),
        )
    ]
    conditions = spark.createDataFrame(rows, CONDITIONS)
    records = spark.createDataFrame([record(i, str(i), "PING", f"T{i * 2500}", T0, jitter=2.0) for i in range(3)], RECORD_DDL)
    few = user_conditions.condition_alarms(records, conditions.where("condition_id < 0"))
    many = user_conditions.condition_alarms(records, conditions)
    assert sorted((r.record_seq, r.rule_group) for r in many.collect()) == [(0, "g0"), (1, "g2500")]
    size = lambda df: len(df._jdf.queryExecution().analyzed().toString())
    assert size(many) < 1.1 * size(few)
