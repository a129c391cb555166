"""Reference SQL for the alarm policy, window, count-window and timer jobs (DuckDB)."""

from vigil.plans.rule_sql import TEMPLATE_ALARM_RECORDS_CTE

# Template alarms projected to alarm rows on event time.
PROJECTED_CTE = f"""{TEMPLATE_ALARM_RECORDS_CTE},
projected AS (
  SELECT record_seq, id AS task_id, alarm_id, alarm_info_detail,
         CASE WHEN task_type_name = 'HTTP' THEN dns_cost WHEN task_type_name = 'DNS' THEN time_cost ELSE jitter END AS "index",
         CASE WHEN regexp_full_match(id, '[0-9]+')
              THEN CASE WHEN CAST(right(id, 1) AS INTEGER) % 2 = 0 THEN 'time' ELSE 'count' END END AS type,
         5::BIGINT AS size, 3::BIGINT AS slide, 10::BIGINT AS "interval", test_time, received_at
  FROM template_alarms
)"""


def _ids(list_expr: str) -> str:
    return f"'[' || array_to_string(list_transform({list_expr}, lambda x: coalesce(x, 'null')), ', ') || ']'"


def _notice(n: str, ids: str, key: str = "alarm_id") -> str:
    return f"'总数为：' || {n} || 'task_id为==》' || {ids} || 'alarm_id为==》' || coalesce({key}, 'null')"


ALARM_PROJECTION = f"WITH {PROJECTED_CTE} SELECT * FROM projected"

ALARM_PROJECTION_INGEST_TIME = f"""
WITH {PROJECTED_CTE}
SELECT record_seq, task_id, alarm_id, alarm_info_detail, "index", 'time' AS type, size, slide, 0::BIGINT AS "interval",
       epoch_ms(received_at) AS test_time
FROM projected"""

POLICY_SPLIT = f"""
WITH {PROJECTED_CTE}
SELECT record_seq, alarm_id, type, coalesce(type = 'time', false) AS to_time, coalesce(type = 'count', false) AS to_count
FROM projected"""

EVENT_TIME_WATERMARK = f"""
WITH {PROJECTED_CTE}
SELECT record_seq, make_timestamptz(test_time * 1000) AS event_time,
       max(test_time) OVER (ORDER BY received_at, record_seq ROWS UNBOUNDED PRECEDING) - 1 AS watermark
FROM projected WHERE test_time IS NOT NULL"""

LATE_DATA_DROP = f"""
WITH {PROJECTED_CTE},
w AS (
  SELECT *, max(test_time) OVER (ORDER BY received_at, record_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM projected WHERE test_time IS NOT NULL
)
SELECT record_seq, alarm_id, test_time, (test_time // 300000) * 300000 AS window_start,
       coalesce(wm >= (test_time // 300000) * 300000 + 300000 - 1, false) AS late
FROM w WHERE type = 'time'"""


def _threshold_windows(windows_sql: str, size: int) -> str:
    return f"""
WITH {PROJECTED_CTE},
pairs AS ({windows_sql}),
g AS (
  SELECT alarm_id, window_start, count(*) AS c,
         list(task_id ORDER BY received_at DESC, record_seq DESC) AS l
  FROM pairs GROUP BY alarm_id, window_start
)
SELECT alarm_id, window_start, window_start + {size} AS window_end, c AS alarm_count, c >= 3 AS fired,
       CASE WHEN c >= 3 THEN {_ids('list_reverse(l[1:3])')} END AS task_ids,
       CASE WHEN c >= 3 THEN {_notice("'3'", _ids('list_reverse(l[1:3])'))} END AS message
FROM g"""


FIVE_MINUTE_TUMBLING = _threshold_windows(
    "SELECT *, (test_time // 300000) * 300000 AS window_start FROM projected WHERE type = 'time' AND test_time IS NOT NULL",
    300000,
)

SLIDING_TIME_THRESHOLD = _threshold_windows(
    """SELECT p.*, (p.test_time // 1000 - j) * 1000 AS window_start
       FROM projected p, range(0, 30) r(j) WHERE p.type = 'time' AND p.test_time IS NOT NULL""",
    30000,
)

TEMPLATE_FIVE_MINUTE_ALARMS = f"""
WITH f AS ({FIVE_MINUTE_TUMBLING})
SELECT f.alarm_id, t.template_name, f.window_start, f.alarm_count, f.task_ids
FROM f LEFT JOIN alarm_templates t ON t.id = f.alarm_id WHERE f.fired"""


def _summaries(windows_sql: str, size: int, with_end: bool = True) -> str:
    end = f"window_start + {size} AS window_end, " if with_end else ""
    return f"""
WITH {PROJECTED_CTE},
pairs AS ({windows_sql})
SELECT alarm_id, window_start, {end}count(*) AS alarm_count,
       '信息统计：' || string_agg(';' || coalesce(alarm_info_detail, 'null'), '' ORDER BY received_at, record_seq) AS summary
FROM pairs GROUP BY alarm_id, window_start"""


POLICY_SLIDING_WINDOW = _summaries(
    """SELECT p.*, p.test_time - (p.test_time % 3000) - j * 3000 AS window_start
       FROM projected p, range(0, 2) r(j)
       WHERE p.test_time IS NOT NULL AND p.test_time - (p.test_time % 3000) - j * 3000 > p.test_time - 5000""",
    5000,
)

POLICY_SLIDING_WINDOW_GAPPED = _summaries(
    """SELECT p.*, p.test_time - (p.test_time % 5000) AS window_start
       FROM projected p WHERE p.test_time IS NOT NULL AND p.test_time % 5000 < 2000""",
    2000,
)

WINDOW_CONCAT_DETAILS = _summaries(
    "SELECT *, (test_time // 300000) * 300000 AS window_start FROM projected WHERE test_time IS NOT NULL",
    300000,
    with_end=False,
)

WINDOW_THRESHOLD_LAST_N = f"""
WITH {PROJECTED_CTE},
g AS (
  SELECT alarm_id, count(*) AS c, arg_min(slide, (epoch_us(received_at), record_seq)) AS n,
         list(task_id ORDER BY received_at DESC, record_seq DESC) AS l
  FROM projected WHERE type = 'time' GROUP BY alarm_id
)
SELECT alarm_id, c AS alarm_count, c >= n AS fired,
       CASE WHEN c >= n THEN {_ids('list_reverse(l[1:n])')} END AS task_ids,
       CASE WHEN c >= n THEN {_notice('n', _ids('list_reverse(l[1:n])'))} END AS message
FROM g"""

_ORDERED = """
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY alarm_id ORDER BY received_at, record_seq) AS rn
  FROM projected {where}
)"""

COUNT_WINDOW_SINGLE = f"""
WITH {PROJECTED_CTE}
SELECT record_seq, alarm_id, task_id,
       '总数为：1task_id为==》[' || coalesce(task_id, 'null') || ']alarm_id为==》' || coalesce(alarm_id, 'null') AS message
FROM projected WHERE type = 'count' AND "interval" > 0"""

COUNT_WINDOW_TUMBLING = f"""
WITH {PROJECTED_CTE}, {_ORDERED.format(where="WHERE type = 'count'")},
g AS (
  SELECT alarm_id, (rn - 1) // 5 AS group_no, count(*) AS c,
         list(task_id ORDER BY rn) AS ids, list(test_time ORDER BY rn) AS ts
  FROM ordered GROUP BY alarm_id, (rn - 1) // 5
),
s AS (SELECT *, ts[3] - ts[1] AS span FROM g WHERE c = 5)
SELECT alarm_id, group_no, span, coalesce(span < 2400000, false) AS fired,
       CASE WHEN span < 2400000 THEN {_ids('ids[1:3]')} END AS task_ids,
       CASE WHEN span < 2400000 THEN {_notice("'3'", _ids('ids[1:3]'))} END AS message
FROM s"""

COUNT_WINDOW_SLIDING = f"""
WITH {PROJECTED_CTE}, {_ORDERED.format(where="WHERE type = 'count'")},
w AS (
  SELECT *, list(task_id) OVER f AS ids, first_value(test_time) OVER f AS t0
  FROM ordered WINDOW f AS (PARTITION BY alarm_id ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
s AS (SELECT *, test_time - t0 AS span FROM w WHERE rn >= 5)
SELECT record_seq, alarm_id, span, coalesce(span < 3600000, false) AS fired,
       CASE WHEN span < 3600000 THEN {_ids('ids')} END AS task_ids,
       CASE WHEN span < 3600000 THEN {_notice("'5'", _ids('ids'))} END AS message
FROM s"""

COUNT_WINDOW_EVICTING = f"""
WITH {PROJECTED_CTE}, {_ORDERED.format(where="")},
w AS (
  SELECT *, list(task_id) OVER (PARTITION BY alarm_id ORDER BY rn ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ids
  FROM ordered
)
SELECT record_seq, alarm_id, rn >= 3 AS reached,
       CASE WHEN rn >= 3 THEN {_ids('ids')} END AS task_ids,
       CASE WHEN rn >= 3 THEN {_notice("'3'", _ids('ids'))} ELSE '未达到告警数据不报警~~~~' END AS message
FROM w"""

MOVING_AVERAGE_SCORE = f"""
WITH {PROJECTED_CTE}, {_ORDERED.format(where="")}
SELECT record_seq, alarm_id, count(*) OVER f AS n,
       avg(CASE WHEN isnan("index") THEN NULL ELSE "index" END) OVER f AS mean_score
FROM ordered WINDOW f AS (PARTITION BY alarm_id ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

STREAK_WITHIN_SPAN = f"""
WITH {PROJECTED_CTE}, {_ORDERED.format(where="WHERE type = 'count'")},
g AS (
  SELECT alarm_id, count(*) AS c, list(task_id ORDER BY rn) FILTER (WHERE rn <= 3) AS ids,
         list(test_time ORDER BY rn) FILTER (WHERE rn <= 3) AS ts
  FROM ordered GROUP BY alarm_id
),
s AS (SELECT *, ts[3] - ts[1] AS span FROM g WHERE c >= 3)
SELECT alarm_id, span, coalesce(span < 2400000, false) AS fired, {_ids('ids')} AS task_ids,
       CASE WHEN span < 2400000 THEN {_notice("'3'", _ids('ids'))} END AS message
FROM s"""

LAST_N_STATUS = f"""
WITH {PROJECTED_CTE}, {_ORDERED.format(where="")},
g AS (SELECT alarm_id, count(*) AS c, list(task_id ORDER BY rn) FILTER (WHERE rn <= 3) AS ids FROM ordered GROUP BY alarm_id)
SELECT alarm_id, c >= 3 AS reached,
       CASE WHEN c >= 3 THEN {_ids('ids')} END AS task_ids,
       CASE WHEN c >= 3 THEN {_notice("'3'", _ids('ids'))} ELSE '未达到告警数据不报警~~~~' END AS message
FROM g"""

TIMER_THRESHOLD = f"""
WITH RECURSIVE {PROJECTED_CTE},
a AS (SELECT alarm_id, test_time AS t FROM projected WHERE test_time IS NOT NULL),
ep(alarm_id, s) AS (
  SELECT alarm_id, min(t) FROM a GROUP BY alarm_id
  UNION ALL
  SELECT e.alarm_id, (SELECT min(a.t) FROM a WHERE a.alarm_id IS NOT DISTINCT FROM e.alarm_id AND a.t >= e.s + 5000)
  FROM ep e WHERE e.s IS NOT NULL
),
c AS (
  SELECT e.alarm_id, e.s,
         (SELECT count(*) FROM a WHERE a.alarm_id IS NOT DISTINCT FROM e.alarm_id AND a.t >= e.s AND a.t < e.s + 5000) AS n
  FROM ep e WHERE e.s IS NOT NULL
)
SELECT alarm_id, s AS episode_start, s + 5000 AS episode_end, n AS alarm_count, n >= 3 AS fired,
       CASE WHEN n >= 3 THEN '记录告警(' || coalesce(alarm_id, 'null') || ')设定时间内告警达到预期数' END AS message
FROM c"""

THRESHOLD_BACKTEST_JOB = """
WITH v AS (
  SELECT p.alarm_id, (p.test_time // 300000) * 300000 AS window_start,
         CASE WHEN p.alarm_info_detail IS NOT NULL THEN 'Infinity'::DOUBLE
              WHEN t.task_type_name = 'HTTP' THEN p.dns_cost WHEN t.task_type_name = 'DNS' THEN p.time_cost ELSE p.jitter END AS value
  FROM probe_records p JOIN alarm_templates t ON p.alarm_id = t.id AND t.delete_flag = 0
  WHERE p.test_time IS NOT NULL AND regexp_full_match(p.id, '[0-9]*[02468]')
)
SELECT alarm_id, window_start, count(*) AS record_count, list(value ORDER BY value DESC)[3] AS fires_below
FROM v WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL HAVING count(*) >= 3"""

TEMPLATES_ALARMING_TOGETHER = f"""
WITH fired AS (SELECT alarm_id, window_start FROM ({FIVE_MINUTE_TUMBLING}) WHERE fired AND alarm_id IS NOT NULL),
totals AS (SELECT alarm_id, count(*) AS n FROM fired GROUP BY alarm_id),
shared AS (
  SELECT a.alarm_id AS x, b.alarm_id AS y, count(*) AS n FROM fired a JOIN fired b ON a.window_start = b.window_start AND a.alarm_id < b.alarm_id
  GROUP BY ALL
)
SELECT x AS alarm_id_a, y AS alarm_id_b, a.n AS windows_a, b.n AS windows_b, s.n AS windows_both, s.n / (a.n + b.n - s.n) AS overlap
FROM shared s JOIN totals a ON a.alarm_id = x JOIN totals b ON b.alarm_id = y"""
