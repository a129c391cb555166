from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from helpers import RECORD_DDL, SITES, T0, record, shop_morning, templates, ts
from vigil.operators import matching, rules
from vigil.plans import rule_jobs
from vigil.sources import snapshots


def test_active_templates_keep_only_flag_zero(spark):
    t = templates(spark, [("a", "PING", 0), ("b", "PING", 1), ("c", "DNS", 2), ("d", "HTTP", None), ("e", " ping", 0)])
    assert sorted(r.id for r in rules.active_templates(t).collect()) == ["a", "e"]


def test_metric_choice_is_exact(spark):
    from vigil.functions.metrics import metric_for_task_type

    df = spark.createDataFrame([("HTTP",), ("DNS",), ("PING",), ("ping",), ("PING ",), ("ICMP",), (None,)], "t string")
    got = [r.m for r in df.select(metric_for_task_type(F.col("t")).alias("m")).collect()]
    assert got == ["dns_cost", "time_cost", "jitter", "jitter", "jitter", "jitter", "jitter"]


def test_threshold_edges(spark):
    t = templates(spark, [("A", "PING", 0)])
    recs = spark.createDataFrame(
        [
            record(1, "1", "PING", "A", T0, jitter=1.0),
            record(2, "2", "PING", "A", T0, jitter=None),
            record(3, "3", "PING", "A", T0, jitter=float("nan")),
            record(4, "4", "PING", "A", T0, jitter=1.0000001),
            record(5, "5", "PING", "A", T0, jitter=-3.0),
            record(6, "6", "DNS", "A", T0, jitter=5.0),
        ],
        RECORD_DDL,
    )
    got = {r.record_seq: r.passes for r in matching.threshold_predicate(recs, t).collect()}
    assert got == {1: False, 2: False, 3: False, 4: True, 5: False, 6: True}


def test_dns_record_with_only_jitter_does_not_match_dns_rule(spark):
    t = templates(spark, [("D", "DNS", 0)])
    recs = spark.createDataFrame([record(1, "1", "DNS", "D", T0, jitter=9.0)], RECORD_DDL)
    assert rule_jobs.template_alarms(recs, t).count() == 0


def test_unknown_or_null_alarm_id_gives_no_alarm(spark):
    t = templates(spark, [(i, ty, 0) for i, ty in SITES])
    recs = spark.createDataFrame(
        [record(1, "1", "PING", None, T0, jitter=5.0), record(2, "2", "PING", "nope", T0, jitter=5.0)], RECORD_DDL
    )
    assert rule_jobs.template_alarms(recs, t).count() == 0


def test_arrived_detail_kept_once_and_never_retagged(spark):
    t = templates(spark, [(i, ty, 0) for i, ty in SITES])
    recs = spark.createDataFrame([record(1, "1", "PING", "DepotPing", T0, jitter=5.0, detail="agent 标记")], RECORD_DDL)
    out = rule_jobs.template_alarms(recs, t).collect()
    assert len(out) == 1 and out[0].alarm_info_detail == "agent 标记" and out[0].rule_name is None


def test_first_match_vs_all_matches_on_type_rules(spark):
    t = templates(spark, [(i, ty, 0) for i, ty in SITES])
    type_rules = rules.rules_by_task_type(t)
    recs = spark.createDataFrame([record(1, "1", "PING", "DepotPing", T0, jitter=0.5)], RECORD_DDL)
    assert matching.tag_all(recs, type_rules).count() == 3
    first = matching.alarms_first_match(recs, type_rules).collect()
    assert [r.rule_name for r in first] == ["AnnexPing"]


def test_only_records_above_the_threshold_alarm(spark):
    t = templates(spark, [(i, ty, 0) for i, ty in SITES])
    alarms = rule_jobs.template_alarms(shop_morning(spark), t)
    assert {r.id for r in shop_morning(spark).collect()} - {r.id for r in alarms.collect()} == {"20", "13"}


def test_hot_update_delete_between_arrivals(spark):
    log = spark.createDataFrame(
        [
            ("r1", "alarm_id", "A", "jitter", 1.0, 98, True, "m", False, 1000, False, ts(T0)),
            ("r1", "alarm_id", "A", "jitter", 1.0, 98, True, "m", False, 2000, True, ts(T0 + 10_000)),
        ],
        "rule_name string, scope_field string, scope_value string, metric string, threshold double, salience int, "
        "write_once boolean, message string, append_id boolean, version long, deleted boolean, written_at timestamp",
    )
    recs = spark.createDataFrame(
        [
            record(1, "1", "PING", "A", T0, jitter=2.0, recv_ms=T0 + 5_000),
            record(2, "2", "PING", "A", T0, jitter=2.0, recv_ms=T0 + 20_000),
            record(3, "3", "PING", "A", T0, jitter=2.0, recv_ms=T0 - 1),
        ],
        RECORD_DDL,
    )
    got = sorted(r.record_seq for r in rule_jobs.hot_update_alarms(recs, log).collect())
    assert got == [1]


def test_rule_match_is_a_broadcast_join_without_python(spark, small):
    plan = rule_jobs.rule_match_first(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_rule_store_sync_twice_is_stable(spark, small):
    from vigil.sources import tables

    once = rule_jobs.rule_store_sync(spark, small)
    twice = rules.rule_store_sync(once, tables.alarm_templates(spark, small))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_many_live_periods_of_a_rule_store(spark):
    from pyspark.sql import functions as F

    from vigil.operators import matching

    periods = spark.range(3000).selectExpr("id * 10 + 4000000000000 AS valid_from", "id * 10 + 4000000000005 AS valid_to")
    times = spark.range(4_000_000_000_000, 4_000_000_030_010).withColumnRenamed("id", "at")
    live = times.where(matching.live_at(periods, F.col("at")))
    assert live.agg(F.count("at"), F.count_if(F.col("at") % 10 >= 5)).first()[:] == (15_000, 0)


def test_each_sync_publishes_a_whole_snapshot(spark, small, tmp_path):
    first = rule_jobs.rule_store_sync(spark, small, str(tmp_path))
    again = rule_jobs.rule_store_sync(spark, small, str(tmp_path))
    newest = snapshots.latest_snapshot(spark, str(tmp_path))
    assert len(list(tmp_path.glob("version=*/_SUCCESS"))) == 2
    assert sorted(first.collect(), key=str) == sorted(again.collect(), key=str) == sorted(newest.select(first.columns).collect(), key=str)


def test_snapshots_published_at_once_get_a_number_each(spark, tmp_path):
    publish = lambda i: snapshots.publish_snapshot(spark.range(i, i + 1), str(tmp_path))
    with ThreadPoolExecutor(4) as writers:
        paths = list(writers.map(publish, range(8)))
    assert sorted(paths) == [f"{tmp_path}/version={n}" for n in range(1, 9)]
    assert [spark.read.parquet(p).first().id for p in paths] == list(range(8))
    assert sorted(p.name for p in tmp_path.iterdir()) == [f"version={n}" for n in range(1, 9)]
