"""Reference SQL for the streaming jobs (DuckDB), stating their final result over the whole input.

Lateness is judged per alarm: the watermark an alarm sees is the largest
``test_time`` among alarms that arrived before it, minus the delay.
"""

from vigil.plans import alarm_sql, rule_sql
from vigil.plans.rule_sql import _fires, _in_scope, _tag, hot_update_alarms_cte

PROBE_STREAM_SOURCE = """
SELECT key, value, partition, "offset", timestamp
FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM upload_messages)"""

# Typed result records of the upload bus, each bus position once.
UPLOAD_RECORDS_CTE = """
msgs AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM upload_messages),
arrays AS (
  SELECT partition, "offset", timestamp, value::JSON AS v FROM msgs
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'ARRAY'
),
elements AS (
  SELECT partition, "offset", timestamp, i::INTEGER AS pos, v -> CAST(i AS BIGINT) AS el
  FROM arrays, unnest(range(0, CAST(json_array_length(v) AS BIGINT))) AS t(i)
),
upload_records AS (
  SELECT partition, "offset", pos,
         el ->> 'id' AS id, el ->> 'task_type_name' AS task_type_name, el ->> 'alarm_id' AS alarm_id,
         CASE WHEN regexp_full_match(el ->> 'test_time', '-?[0-9]+') THEN TRY_CAST(el ->> 'test_time' AS BIGINT) END AS test_time,
         TRY_CAST(el ->> 'jitter' AS DOUBLE) AS jitter,
         TRY_CAST(el ->> 'time_cost' AS DOUBLE) AS time_cost,
         TRY_CAST(el ->> 'dns_cost' AS DOUBLE) AS dns_cost,
         el ->> 'alarm_info_detail' AS alarm_info_detail,
         timestamp AS received_at
  FROM elements WHERE json_type(el) = 'OBJECT'
)"""

PROBE_INGEST_JOB = f"WITH {UPLOAD_RECORDS_CTE} SELECT * FROM upload_records"

# Every message row (copies included) split into its object elements; fields as a text map.
JSON_BATCH_EXPLODE = """
WITH arrays AS (
  SELECT partition, "offset", value::JSON AS v FROM upload_messages
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'ARRAY'
),
elements AS (
  SELECT partition, "offset", i::INTEGER AS pos, v -> CAST(i AS BIGINT) AS el
  FROM arrays, unnest(range(0, CAST(json_array_length(v) AS BIGINT))) AS t(i)
)
SELECT partition, "offset", pos, el ->> 'id' AS id, el ->> 'task_type_name' AS task_type_name, el ->> 'alarm_id' AS alarm_id,
       map_from_entries(list_transform(json_keys(el), lambda k: struct_pack(k := k, v := el ->> k))) AS fields
FROM elements WHERE json_type(el) = 'OBJECT'"""

# The single newest rule over time: latest written_at not after t, ties to the smallest name.
_TIMELINE_CTE = """
distinct_log AS (SELECT DISTINCT * FROM rule_log),
per_instant AS (SELECT DISTINCT ON (written_at) * FROM distinct_log ORDER BY written_at, rule_name),
timeline AS (
  SELECT *, lead(written_at) OVER (ORDER BY written_at) AS valid_to FROM per_instant
)"""

_NEWEST_MATCH = f"""
tagged AS (
  SELECT p.*, r.rule_name AS rule_name, {_tag('r')} AS tag
  FROM upload_records p JOIN timeline r
    ON NOT r.deleted AND r.written_at <= p.received_at AND (r.valid_to IS NULL OR p.received_at < r.valid_to)
   AND {_in_scope('r')}
  WHERE p.alarm_info_detail IS NULL AND {_fires('r')}
)"""

TAG_AND_FILTER_JOB = f"""
WITH {UPLOAD_RECORDS_CTE}, {_TIMELINE_CTE}, {_NEWEST_MATCH}
SELECT partition, "offset", pos, id, alarm_id, task_type_name, test_time, tag AS alarm_info_detail FROM tagged
UNION ALL
SELECT partition, "offset", pos, id, alarm_id, task_type_name, test_time, alarm_info_detail
FROM upload_records WHERE alarm_info_detail IS NOT NULL"""

KEYED_RULES_JOB = f"""
WITH {UPLOAD_RECORDS_CTE}, {_TIMELINE_CTE}, {_NEWEST_MATCH}
SELECT partition, "offset", pos, id, task_type_name, alarm_id, rule_name, tag AS alarm_info_detail FROM tagged"""

ALL_RULES_JOB = f"""
WITH {UPLOAD_RECORDS_CTE}, {rule_sql.IN_FORCE_CTE}
SELECT p.partition, p."offset", p.pos, p.id, p.alarm_id, r.rule_name, {_tag('r')} AS alarm_info_detail
FROM upload_records p JOIN in_force r
  ON {_in_scope('r')} AND r.valid_from <= p.received_at AND (r.valid_to IS NULL OR p.received_at < r.valid_to)
WHERE p.alarm_info_detail IS NULL AND {_fires('r')}
UNION ALL
SELECT partition, "offset", pos, id, alarm_id, NULL, alarm_info_detail FROM upload_records WHERE alarm_info_detail IS NOT NULL"""

UPLOAD_ALARM_EXTRACT = f"""
WITH {UPLOAD_RECORDS_CTE},
active AS (SELECT id, task_type_name FROM alarm_templates WHERE delete_flag = 0),
s AS (
  SELECT u.*, a.id AS tid, a.task_type_name AS ttype,
         CASE WHEN a.task_type_name = 'HTTP' THEN u.dns_cost WHEN a.task_type_name = 'DNS' THEN u.time_cost ELSE u.jitter END AS v
  FROM upload_records u LEFT JOIN active a ON u.alarm_id = a.id
)
SELECT partition, "offset", pos, id, alarm_id, test_time,
       coalesce(alarm_info_detail, coalesce(ttype, 'null') || '告警模板' || tid || '数据存在告警') AS alarm_info_detail
FROM s
WHERE (alarm_info_detail IS NOT NULL AND (SELECT count(*) FROM active) > 0)
   OR (alarm_info_detail IS NULL AND tid IS NOT NULL AND v IS NOT NULL AND NOT isnan(v) AND v > 1)"""

ALARM_LOG_APPEND_JOB = rule_sql.RULE_HOT_UPDATE

# Hot-update alarms projected to alarm rows.
_HOT_PROJECTED_CTE = f"""{hot_update_alarms_cte()},
projected AS (
  SELECT record_seq, id AS task_id, alarm_id, _detail AS alarm_info_detail,
         CASE WHEN task_type_name = 'HTTP' THEN dns_cost WHEN task_type_name = 'DNS' THEN time_cost ELSE jitter END AS "index",
         CASE WHEN regexp_full_match(id, '[0-9]+')
              THEN CASE WHEN CAST(right(id, 1) AS INTEGER) % 2 = 0 THEN 'time' ELSE 'count' END END AS type,
         test_time, received_at
  FROM hot_alarms
)"""

LAST_THREE_JOB = f"""
WITH {_HOT_PROJECTED_CTE},
w AS (
  SELECT *, row_number() OVER f AS rn, list(task_id) OVER (f ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ids
  FROM projected WINDOW f AS (PARTITION BY alarm_id ORDER BY received_at, record_seq)
)
SELECT record_seq, alarm_id, rn >= 3 AS reached,
       CASE WHEN rn >= 3 THEN '[' || array_to_string(list_transform(ids, lambda x: coalesce(x, 'null')), ', ') || ']' END AS task_ids,
       CASE WHEN rn >= 3 THEN '总数为：3task_id为==》[' || array_to_string(list_transform(ids, lambda x: coalesce(x, 'null')), ', ')
            || ']alarm_id为==》' || coalesce(alarm_id, 'null') ELSE '未达到告警数据不报警~~~~' END AS message
FROM w"""


def _with_watermark(delay: int) -> str:
    return f"""
timed AS (
  SELECT *, max(test_time) OVER (ORDER BY received_at, record_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm
  FROM projected WHERE test_time IS NOT NULL
)"""


def _late_windows(projected_cte: str, windows: str, size: int) -> str:
    return f"""
WITH {projected_cte}, {_with_watermark(1)},
pairs AS (SELECT * FROM ({windows}) WHERE wm IS NULL OR wm < window_start + {size} - 1),
g AS (
  SELECT alarm_id, window_start, count(*) AS c, list(task_id ORDER BY received_at DESC, record_seq DESC) AS l
  FROM pairs GROUP BY alarm_id, window_start
)
SELECT alarm_id, window_start, window_start + {size} AS window_end, c AS alarm_count,
       '[' || array_to_string(list_transform(list_reverse(l[1:3]), lambda x: coalesce(x, 'null')), ', ') || ']' AS task_ids,
       '总数为：3task_id为==》[' || array_to_string(list_transform(list_reverse(l[1:3]), lambda x: coalesce(x, 'null')), ', ')
         || ']alarm_id为==》' || coalesce(alarm_id, 'null') AS message
FROM g WHERE c >= 3"""


FIVE_MINUTE_JOB = _late_windows(
    _HOT_PROJECTED_CTE,
    "SELECT *, (test_time // 300000) * 300000 AS window_start FROM timed WHERE type = 'time'",
    300000,
)

STREAM_SLIDING_TIME_THRESHOLD = _late_windows(
    alarm_sql.PROJECTED_CTE,
    "SELECT p.*, (p.test_time // 1000 - j) * 1000 AS window_start FROM timed p, range(0, 30) r(j) WHERE p.type = 'time'",
    30000,
)


def _late_summaries(projected_cte: str) -> str:
    return f"""
WITH {projected_cte}, {_with_watermark(1)},
pairs AS (
  SELECT p.*, p.test_time - (p.test_time % 3000) - j * 3000 AS window_start
  FROM timed p, range(0, 2) r(j) WHERE p.test_time - (p.test_time % 3000) - j * 3000 > p.test_time - 5000
),
kept AS (SELECT * FROM pairs WHERE wm IS NULL OR wm < window_start + 5000 - 1)
SELECT alarm_id, window_start, window_start + 5000 AS window_end, count(*) AS alarm_count,
       '信息统计：' || string_agg(';' || coalesce(alarm_info_detail, 'null'), '' ORDER BY received_at, record_seq) AS summary
FROM kept GROUP BY alarm_id, window_start"""


STREAM_POLICY_SLIDING_WINDOW = _late_summaries(alarm_sql.PROJECTED_CTE)
ALL_POLICIES_JOB = _late_summaries(_HOT_PROJECTED_CTE)

TIMER_JOB_EVENT_TIME = f"""
WITH RECURSIVE {_HOT_PROJECTED_CTE}, {_with_watermark(1000)},
a AS (SELECT alarm_id, test_time AS t FROM timed WHERE wm IS NULL OR test_time >= wm),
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
SELECT alarm_id, s AS episode_start, s + 5000 AS episode_end, n AS alarm_count,
       '记录告警(' || coalesce(alarm_id, 'null') || ')设定时间内告警达到预期数' AS message
FROM c WHERE n >= 3"""

STREAM_COUNT_WINDOW_TUMBLING = alarm_sql.COUNT_WINDOW_TUMBLING
STREAM_COUNT_WINDOW_SLIDING = alarm_sql.COUNT_WINDOW_SLIDING
STREAM_MOVING_AVERAGE_SCORE = alarm_sql.MOVING_AVERAGE_SCORE

# Uploads as the record table, so that the SQL over probe records holds for them.
_UPLOADS_AS_RECORDS = f"""{UPLOAD_RECORDS_CTE},
probe_records AS (SELECT row_number() OVER (ORDER BY received_at, partition, "offset", pos) AS record_seq, * FROM upload_records)"""

UPLOAD_NOTIFICATION_JOB = f"""
WITH {_UPLOADS_AS_RECORDS}
SELECT 'time' AS policy, alarm_id, window_start AS window_no, task_ids, message FROM ({FIVE_MINUTE_JOB})
UNION ALL
SELECT 'count', alarm_id, group_no, task_ids, message
FROM ({alarm_sql.COUNT_WINDOW_TUMBLING.replace(alarm_sql.PROJECTED_CTE, _HOT_PROJECTED_CTE)}) WHERE fired"""

MISSED_NOTIFICATION_JOB = f"""
WITH {_HOT_PROJECTED_CTE}, {_with_watermark(1)},
g AS (
  SELECT alarm_id, test_time // 300000 * 300000 AS window_start, count(*) AS c,
         count(*) FILTER (WHERE wm >= test_time // 300000 * 300000 + 299999) AS late,
         list(task_id ORDER BY received_at DESC, record_seq DESC) AS l
  FROM timed WHERE type = 'time' GROUP BY 1, 2
),
told AS (
  SELECT *, '[' || array_to_string(list_transform(list_reverse(l[1:3]), lambda x: coalesce(x, 'null')), ', ') || ']' AS task_ids
  FROM g WHERE c >= 3 AND c - late < 3
)
SELECT alarm_id, window_start, window_start + 300000 AS window_end, c AS alarm_count, late AS late_count, task_ids,
       '总数为：3task_id为==》' || task_ids || 'alarm_id为==》' || coalesce(alarm_id, 'null') AS message
FROM told"""
