"""Importing rule files, changes between snapshots, silent templates and threshold backtests."""

from helpers import RECORD_DDL, T0, record, shop_morning, templates, ts, SITES
from vigil.operators import alarms, notification_study, rule_history, rules, silence, time_windows
from vigil.plans.rule_jobs import template_alarms
from vigil.sources import rule_files


def rule_text(alarm_id, metric="jitter", above="1", message="late", reads=None, gap=" "):
    """A threshold rule made up for the tests, with ``gap`` between its parts."""
    parts = [
        "rule", f'"{alarm_id} rule"', "salience", "98", "when", "$r", ":", "Record(", f'$r.containsKey("{metric}")', "&&", reads or metric, ">", above,
        "&&", "alarm_id", "==", f'"{alarm_id}"', "&&", '(!$r.containsKey("alarm_info_detail"))', ")", "then",
        f'$r.put("alarm_info_detail", "{message}"', "+", '$r.getString("id")', ");", "end",
    ]
    return gap.join(parts)


def test_rules_are_read_from_any_place_in_a_file(spark):
    cut = rule_text("Cut")[:-30]
    rows = [
        ("a.drl", "notes " + rule_text("One", message="old") + rule_text("One", above="2.5", message="new  text"), ts(T0)),
        ("b.drl", rule_text("One", message="same time, later name"), ts(T0)),
        ("c.txt", cut + "\n" + rule_text("Two", gap="\r\n\t ") + cut, ts(T0)),
        ("d.drl", cut, ts(T0)),
        ("e.drl", "", ts(T0)),
        ("f.drl", rule_text("Three", reads="time_cost"), ts(T0)),
        ("g.drl", rule_text("two", message="later"), ts(T0 + 1)),
        ("h.drl", rule_text("two", message="earlier"), ts(T0)),
    ]
    files = spark.createDataFrame(rows, "file_name string, content string, modified_at timestamp")
    found = {r.rule_name: (r.threshold, r.message) for r in rule_files.rules_in_files(files).collect()}
    assert found == {"One": (2.5, "new  text"), "Two": (1.0, "late"), "two": (1.0, "later")}
    assert {r.file_name for r in rule_files.files_without_rules(files).collect()} == {"d.drl", "e.drl", "f.drl"}


def test_imported_rules_tag_records(spark):
    files = spark.createDataFrame([("a", rule_text("Depot", message="slow "), ts(T0))], "file_name string, content string, modified_at timestamp")
    from vigil.operators import matching

    records = spark.createDataFrame([record(1, "7", "PING", "Depot", T0, jitter=1.5), record(2, "8", "PING", "Depot", T0, jitter=1.0)], RECORD_DDL)
    assert [r.alarm_info_detail for r in matching.alarms_first_match(records, rule_files.rules_in_files(files)).collect()] == ["slow 7"]


def test_changes_lead_from_one_snapshot_to_the_next(spark):
    day = 86_400_000
    runs = [(5, ts(T0)), (2, ts(T0 + 1)), (3, None), (9, ts(T0 + 3 * day)), (4, ts(T0 + 3 * day)), (10, ts(T0 + 4 * day))]
    nan = float("nan")
    stored = [
        (5, "a", 1.0), (5, "a", 1.0), (5, "b", None), (5, "c", nan), (5, "A", 1.0),
        (2, "a", 2.0), (2, "b", None), (2, "c", nan),
        (3, "lost", 1.0),
        (9, "a", 2.0), (9, "b", 0.5),
    ]  # 4 is empty and comes before 9; 10 is empty too
    rule_rows = [(v, n, "alarm_id", n, "jitter", t) for v, n, t in stored]
    got = rule_history.snapshot_changes(
        spark.createDataFrame(runs, "snapshot_version long, published_at timestamp"),
        spark.createDataFrame(rule_rows, "snapshot_version long, rule_name string, scope_field string, scope_value string, metric string, threshold double"),
    ).collect()
    changes = {(r.snapshot_version, r.rule_name): r.change for r in got}
    assert len(got) == len(changes)
    assert changes == {
        **{(5, n): "added" for n in "abcA"}, (2, "a"): "changed", (2, "A"): "removed",
        **{(4, n): "removed" for n in "abc"}, (9, "a"): "added", (9, "b"): "added", (10, "a"): "removed", (10, "b"): "removed",
    }


def test_silence_is_longer_than_the_interval(spark):
    minute = 60_000
    heard = {"Steady": [0, 10, 20, 30, 40], "Back": [0, 10, 40], "Gone": [5, 6], "Other": [40]}
    rows = [record(i, "1", "PING", name, T0 + m * minute) for i, (name, m) in enumerate((n, m) for n, ms in heard.items() for m in ms)]
    records = spark.createDataFrame(rows + rows[:3] + [record(99, "1", "PING", "Never", None)], RECORD_DDL)
    active = rules.active_templates(templates(spark, [(n, "PING", 0) for n in ("Steady", "Back", "Gone", "Never")] + [("Other", "PING", 1)]))
    got = {(r.alarm_id, (r.silence_start - T0) // minute, (r.silence_end - T0) // minute, r.ongoing) for r in silence.silences(records, active).collect()}
    assert got == {("Back", 10, 40, False), ("Gone", 6, 40, True), ("Never", 0, 40, True)}
    assert silence.silences(records.where("test_time is null"), active).count() == 0


def test_backtest_agrees_with_fired_windows(spark):
    known = templates(spark, [(i, t, 0) for i, t in SITES])
    records = shop_morning(spark)
    back = notification_study.threshold_backtest(records, rules.rules_by_alarm_id(known)).collect()
    five = time_windows.five_minute_tumbling(alarms.alarm_projection(template_alarms(records, known))).where("fired").collect()
    assert {(r.alarm_id, r.window_start) for r in back if r.fires_below > 1} == {(r.alarm_id, r.window_start) for r in five} != set()
    # Three probes of the depot in the first window: 1.2, 7.0 and 1.1.
    assert [(r.record_count, r.fires_below) for r in back if r.alarm_id == "DepotPing" and r.window_start == T0] == [(3, 1.1)]


def test_pairs_of_templates_that_notify_together(spark):
    from helpers import ALARM_DDL, alarm

    window = time_windows.FIVE_MINUTES_MS
    plan = {"b": [0, 1, 2], "B": [1], "a": [1, 2, 5], "lone": [7]}
    rows = [alarm(0, name, T0 + w * window + k) for name, ws in plan.items() for w in ws for k in range(3)]
    rows += [alarm(0, "few", T0 + k) for k in range(2)] + [alarm(0, None, T0 + k) for k in range(3)]
    got = notification_study.alarming_together(spark.createDataFrame(rows, ALARM_DDL)).collect()
    assert {tuple(r) for r in got} == {("a", "b", 3, 3, 2, 0.5), ("B", "a", 1, 3, 1, 1 / 3), ("B", "b", 1, 3, 1, 1 / 3)}
