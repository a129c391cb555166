import random

from pyspark.sql import functions as F

from helpers import ALARM_DDL, SITES, T0, alarm, shop_morning, templates
from vigil.operators import alarms as alarm_ops
from vigil.operators import time_windows, timers
from vigil.operators.sequence import keyed_recent, max_before
from vigil.plans import rule_jobs


def _alarms(spark, rows):
    return spark.createDataFrame(rows, ALARM_DDL)


def _shop_alarms(spark):
    t = templates(spark, [(i, ty, 0) for i, ty in SITES])
    return alarm_ops.alarm_projection(rule_jobs.template_alarms(shop_morning(spark), t))


def test_policies_of_a_morning(spark):
    split = alarm_ops.policy_split(_shop_alarms(spark)).collect()
    # Even ids are judged by time, odd ones by count, and x7 by neither.
    assert (len(split), sum(r.to_time for r in split), sum(r.to_count for r in split)) == (12, 5, 6)


def test_time_windows_of_a_morning(spark):
    a = _shop_alarms(spark)
    depot = time_windows.policy_sliding_window(a).where(F.col("alarm_id") == "DepotPing").collect()
    assert {(r.window_start - T0) // 1000: r.alarm_count for r in depot} == {6: 2, 9: 2, 246: 1, 249: 1, 306: 1, 309: 1}
    five = time_windows.five_minute_tumbling(a).collect()
    assert {(r.alarm_id, r.window_start - T0): r.task_ids for r in five} == {
        ("DepotPing", 0): "[2, 4, 6]", ("DepotPing", 300_000): None, ("DepotPath", 0): None
    }


def test_sliding_window_membership_edges(spark):
    a = _alarms(spark, [alarm(1, "k", T0 + 4999), alarm(2, "j", T0 + 5000)])
    got = sorted((r.alarm_id, r.window_start - T0) for r in time_windows.assign_windows(a, 5000, 3000).collect())
    assert got == [("j", 3000), ("k", 0), ("k", 3000)]


def test_five_minute_buckets_are_clock_aligned(spark):
    a = _alarms(spark, [alarm(1, "k", 1536268066000), alarm(2, "j", 1536271199999)])
    got = {r.alarm_id: (r.window_start, r.window_end) for r in time_windows.five_minute_tumbling(a).collect()}
    assert got == {"k": (1536267900000, 1536268200000), "j": (1536270900000, 1536271200000)}


def test_gapped_windows_leave_gaps(spark):
    a = _alarms(spark, [alarm(1, "k", T0 + 1999), alarm(2, "k", T0 + 2000), alarm(3, "k", T0 + 5000)])
    got = sorted(r.window_start - T0 for r in time_windows.policy_sliding_window(a, 2000, 5000).collect())
    assert got == [0, 5000]


def test_timer_episode_edges(spark):
    one = _alarms(spark, [alarm(1, "k", T0), alarm(2, "k", T0 + 1000), alarm(3, "k", T0 + 4999)])
    assert [(r.alarm_count, r.fired) for r in timers.timer_episodes(one).collect()] == [(3, True)]
    two = _alarms(spark, [alarm(1, "k", T0), alarm(2, "k", T0 + 4000), alarm(3, "k", T0 + 5000)])
    assert sorted((r.episode_start - T0, r.fired) for r in timers.timer_episodes(two).collect()) == [(0, False), (5000, False)]


def _brute_episodes(rows, duration=5000):
    by = {}
    for k, t in rows:
        by.setdefault(k, []).append(t)
    out = {}
    for k, ts in by.items():
        ts.sort()
        i = 0
        while i < len(ts):
            j = i
            while j < len(ts) and ts[j] < ts[i] + duration:
                j += 1
            out[(k, ts[i])] = j - i
            i = j
    return out


def test_timer_episodes_match_a_sequential_fold(spark):
    rnd = random.Random(7)
    rows = []
    for key, n in (("hot", 2000), ("a", 150), (None, 150)):
        t = T0
        for _ in range(n):
            t += rnd.choice([0, 10, 700, 2500, 4999, 5000, 5001, 61_000, 400_000])
            rows.append((key, t))
    df = _alarms(spark, [alarm(i, k, t) for i, (k, t) in enumerate(rows)])
    expect = _brute_episodes(rows)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    try:
        # Groups that end inside a batch of rows, and groups over several batches.
        for bucket, batch in ((5000, usual), (9000, "3"), (60_000, "7"), (60_000, usual)):
            spark.conf.set(setting, batch)
            got = {(r.alarm_id, r.episode_start): r.alarm_count for r in timers.episodes(df, bucket_ms=bucket).collect()}
            assert got == expect
    finally:
        spark.conf.set(setting, usual)


def test_keyed_recent_matches_plain_sequences(spark):
    rnd = random.Random(3)
    rows = []
    for seq in range(1, 900):
        key = rnd.choice(["hot"] * 6 + ["a", "b", None])
        rows.append(alarm(seq, key, T0 + seq, recv_ms=T0 + seq * rnd.choice([1, 2, 50, 3000])))
    df = _alarms(spark, rows)
    order = sorted(rows, key=lambda r: (r[10], r[0]))
    expect, hist = {}, {}
    for r in order:
        h = hist.setdefault(r[2], [])
        h.append(r[1])
        expect[r[0]] = (len(h), h[-4:])
    for width in (1_000, 100_000, 10**12):
        got = keyed_recent(df, "alarm_id", 4, F.col("task_id"), width_us=width).collect()
        assert {r.record_seq: (r._n, list(r._recent)) for r in got} == expect


def test_max_before_matches_prefix_maximum(spark):
    rnd = random.Random(5)
    rows = [alarm(i, "k", rnd.choice([None, rnd.randint(0, 10**6)]), recv_ms=T0 + rnd.randint(0, 10**7)) for i in range(600)]
    df = _alarms(spark, rows)
    order = sorted(rows, key=lambda r: (r[10], r[0]))
    best, expect = None, {}
    for r in order:
        expect[r[0]] = best
        if r[9] is not None:
            best = r[9] if best is None else max(best, r[9])
    for width in (1_000_000, 10**12):
        got = {r.record_seq: r.max_before for r in max_before(df, "test_time", width_us=width).collect()}
        assert got == expect


def test_late_alarms_count_for_the_windows_still_open(spark):
    rng = random.Random(5)
    times = [T0 + 40 * i - rng.choice([0, 0, 0, 900, 4_000, 29_500, 40_000]) for i in range(1_500)]
    rows = [alarm(i, rng.choice(["A", "B", None]), t) for i, t in enumerate(times)]
    expected, newest = {}, None
    for seq, _, key, *_, t, _ in rows:
        for start in range(t - t % 1000 - 29_000, t + 1, 1000):
            if newest is None or newest - 1 < start + 30_000 - 1:
                expected.setdefault((key, start), []).append(str(seq))
        newest = t if newest is None else max(newest, t)
    timed = time_windows.with_watermark_before(_alarms(spark, rows))
    counted = time_windows.count_last_n(timed, 30_000, 1_000, on_time=True)
    assert {(r.alarm_id, r.window_start): (r.alarm_count, r._last) for r in counted.collect()} == {k: (len(v), v[-3:]) for k, v in expected.items()}
