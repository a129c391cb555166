"""Reference SQL for the rule jobs, for DuckDB over the landed tables as views.

Each constant states what the job of the same name returns, written
independently of the DataFrame plan so tests can compare the two.
"""

# Active templates; the metric each template's task type reads.
_ACTIVE = """
active AS (
  SELECT id, task_type_name,
         CASE WHEN task_type_name = 'HTTP' THEN 'dns_cost' WHEN task_type_name = 'DNS' THEN 'time_cost' ELSE 'jitter' END AS metric
  FROM alarm_templates WHERE delete_flag = 0
)"""

# Template alarms with every record column: arrived with a detail (and some template is active),
# or the template of the record's alarm id fires above 1.
TEMPLATE_ALARM_RECORDS_CTE = f"""{_ACTIVE},
scored AS (
  SELECT p.*, a.id AS tid, a.task_type_name AS ttype,
         CASE a.metric WHEN 'dns_cost' THEN p.dns_cost WHEN 'time_cost' THEN p.time_cost ELSE p.jitter END AS v
  FROM probe_records p LEFT JOIN active a ON p.alarm_id = a.id
),
template_alarms AS (
  SELECT record_seq, id, alarm_id, task_type_name, test_time, jitter, time_cost, dns_cost,
         coalesce(alarm_info_detail, coalesce(ttype, 'null') || '告警模板' || tid || '数据存在告警') AS alarm_info_detail,
         received_at
  FROM scored
  WHERE (alarm_info_detail IS NOT NULL AND (SELECT count(*) FROM active) > 0)
     OR (alarm_info_detail IS NULL AND tid IS NOT NULL AND v IS NOT NULL AND NOT isnan(v) AND v > 1)
)"""

TEMPLATE_SCAN = "SELECT id, task_type_name, delete_flag FROM alarm_templates"

ACTIVE_TEMPLATES = "SELECT id, task_type_name FROM alarm_templates WHERE delete_flag = 0"

_TEMPLATE_RULE_COLUMNS = """
  CASE WHEN task_type_name = 'HTTP' THEN 'dns_cost' WHEN task_type_name = 'DNS' THEN 'time_cost' ELSE 'jitter' END AS metric"""

RULES_BY_ALARM_ID = f"""
SELECT id AS rule_name, 'alarm_id' AS scope_field, id AS scope_value, {_TEMPLATE_RULE_COLUMNS},
       1.0::DOUBLE AS threshold, 98 AS salience, true AS write_once,
       coalesce(task_type_name, 'null') || '告警模板' || id || '数据存在告警' AS message, false AS append_id
FROM alarm_templates WHERE delete_flag = 0"""

RULES_BY_TASK_TYPE = f"""
SELECT id AS rule_name, 'task_type_name' AS scope_field, task_type_name AS scope_value, {_TEMPLATE_RULE_COLUMNS},
       0.0::DOUBLE AS threshold, 98 AS salience, false AS write_once,
       coalesce(task_type_name, 'null') || '告警模板' || id || '数据存在告警' AS message, false AS append_id
FROM alarm_templates WHERE delete_flag = 0"""

_ACTIVE_RULES_CTE = """
distinct_log AS (SELECT DISTINCT * FROM rule_log),
ranked AS (SELECT *, row_number() OVER (PARTITION BY rule_name ORDER BY version DESC) AS rn FROM distinct_log),
live AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1 AND NOT deleted)"""

ACTIVE_RULE_SET = f"""
WITH {_ACTIVE_RULES_CTE}
SELECT rule_name, scope_field, scope_value, metric, threshold, salience, write_once, message, append_id, version FROM live"""

RULE_STORE_SCAN = """
WITH n AS (SELECT file_name, regexp_replace(content, '\\r\\n?', chr(10), 'g') AS c FROM rule_files)
SELECT file_name AS rule_name,
       CASE WHEN c = '' THEN '' WHEN suffix(c, chr(10)) THEN c ELSE c || chr(10) END AS rule_text,
       0 AS operate
FROM n"""

RULE_STORE_SYNC = f"""
WITH {_ACTIVE_RULES_CTE},
new_rules AS ({RULES_BY_ALARM_ID})
SELECT rule_name, scope_field, scope_value, metric, threshold, salience, write_once, message, append_id FROM live
WHERE rule_name NOT IN (SELECT id FROM alarm_templates WHERE id IS NOT NULL)
UNION ALL SELECT * FROM new_rules"""

METRIC_FOR_TASK_TYPE = """
SELECT record_seq,
       CASE WHEN task_type_name = 'HTTP' THEN 'dns_cost' WHEN task_type_name = 'DNS' THEN 'time_cost' ELSE 'jitter' END AS metric,
       CASE WHEN task_type_name = 'HTTP' THEN dns_cost WHEN task_type_name = 'DNS' THEN time_cost ELSE jitter END AS metric_value
FROM probe_records"""

SCOPE_GUARD = f"""
WITH {_ACTIVE}
SELECT p.record_seq, a.id IS NOT NULL AS in_scope, a.id AS template_id
FROM probe_records p LEFT JOIN active a ON p.alarm_id = a.id"""

THRESHOLD_PREDICATE = f"""
WITH {_ACTIVE},
s AS (
  SELECT p.record_seq, a.metric,
         CASE a.metric WHEN 'dns_cost' THEN p.dns_cost WHEN 'time_cost' THEN p.time_cost ELSE p.jitter END AS v
  FROM probe_records p JOIN active a ON p.alarm_id = a.id
)
SELECT record_seq, metric, coalesce(v IS NOT NULL AND NOT isnan(v) AND v > 1.0, false) AS passes FROM s"""

ANNOTATE_ALARM = f"""
WITH {_ACTIVE},
s AS (
  SELECT p.record_seq, p.alarm_info_detail, a.id AS tid, a.task_type_name AS ttype,
         CASE a.metric WHEN 'dns_cost' THEN p.dns_cost WHEN 'time_cost' THEN p.time_cost ELSE p.jitter END AS v
  FROM probe_records p LEFT JOIN active a ON p.alarm_id = a.id
),
f AS (SELECT *, coalesce(alarm_info_detail IS NULL AND tid IS NOT NULL AND v IS NOT NULL AND NOT isnan(v) AND v > 1.0, false) AS fires FROM s)
SELECT record_seq,
       CASE WHEN fires THEN coalesce(ttype, 'null') || '告警模板' || tid || '数据存在告警' ELSE alarm_info_detail END AS alarm_info_detail,
       fires AS annotated
FROM f"""

ALARM_FILTER = """
SELECT record_seq, id, alarm_id, task_type_name, test_time, alarm_info_detail
FROM probe_records WHERE alarm_info_detail IS NOT NULL"""

ALARMS_FROM_TEMPLATES = f"""
WITH {TEMPLATE_ALARM_RECORDS_CTE}
SELECT record_seq, id, alarm_id, task_type_name, test_time, alarm_info_detail, received_at FROM template_alarms"""

NOTIFICATION_SINK = f"""
WITH {TEMPLATE_ALARM_RECORDS_CTE}
SELECT record_seq, alarm_info_detail AS line FROM template_alarms"""

TASK_TYPE_RULE_ALARMS = f"""
WITH {_ACTIVE},
m AS (
  SELECT p.record_seq, a.id AS rule_name, a.task_type_name AS ttype,
         row_number() OVER (PARTITION BY p.record_seq ORDER BY a.id) AS k
  FROM probe_records p JOIN active a ON p.task_type_name = a.task_type_name
  WHERE p.alarm_info_detail IS NULL
    AND (CASE a.metric WHEN 'dns_cost' THEN p.dns_cost WHEN 'time_cost' THEN p.time_cost ELSE p.jitter END) > 0
    AND NOT isnan(CASE a.metric WHEN 'dns_cost' THEN p.dns_cost WHEN 'time_cost' THEN p.time_cost ELSE p.jitter END)
)
SELECT p.record_seq, p.task_type_name, p.alarm_id, m.rule_name,
       coalesce(p.alarm_info_detail, coalesce(m.ttype, 'null') || '告警模板' || m.rule_name || '数据存在告警') AS alarm_info_detail
FROM probe_records p LEFT JOIN (SELECT * FROM m WHERE k = 1) m USING (record_seq)
WHERE m.rule_name IS NOT NULL OR (p.alarm_info_detail IS NOT NULL AND (SELECT count(*) FROM active) > 0)"""


def _metric(rule: str, rec: str = "p") -> str:
    return (
        f"(CASE {rule}.metric WHEN 'jitter' THEN {rec}.jitter WHEN 'time_cost' THEN {rec}.time_cost "
        f"WHEN 'dns_cost' THEN {rec}.dns_cost END)"
    )


def _fires(rule: str, rec: str = "p") -> str:
    v = _metric(rule, rec)
    return f"{v} IS NOT NULL AND NOT isnan({v}) AND {v} > {rule}.threshold"


def _in_scope(rule: str, rec: str = "p") -> str:
    return (
        f"(({rule}.scope_field = 'alarm_id' AND {rec}.alarm_id = {rule}.scope_value) OR "
        f"({rule}.scope_field = 'task_type_name' AND {rec}.task_type_name = {rule}.scope_value))"
    )


def _tag(rule: str, rec: str = "p") -> str:
    return f"coalesce({rule}.message, 'null') || CASE WHEN {rule}.append_id THEN coalesce({rec}.id, 'null') ELSE '' END"


RULE_MATCH_FIRST = f"""
WITH {_ACTIVE_RULES_CTE},
m AS (
  SELECT p.record_seq, r.rule_name, {_tag('r')} AS tag,
         row_number() OVER (PARTITION BY p.record_seq ORDER BY r.salience DESC, r.rule_name) AS k
  FROM probe_records p JOIN live r ON {_in_scope('r')}
  WHERE p.alarm_info_detail IS NULL AND {_fires('r')}
)
SELECT p.record_seq, p.id, p.alarm_id, p.task_type_name, p.test_time,
       coalesce(p.alarm_info_detail, m.tag) AS alarm_info_detail, m.rule_name
FROM probe_records p LEFT JOIN (SELECT * FROM m WHERE k = 1) m USING (record_seq)
WHERE m.rule_name IS NOT NULL OR (p.alarm_info_detail IS NOT NULL AND (SELECT count(*) FROM live) > 0)"""

RULE_MATCH_ALL = f"""
WITH {_ACTIVE_RULES_CTE}
SELECT p.record_seq, r.rule_name, p.alarm_id, p.task_type_name, {_tag('r')} AS alarm_info_detail
FROM probe_records p JOIN live r ON {_in_scope('r')}
WHERE p.alarm_info_detail IS NULL AND {_fires('r')}
UNION ALL
SELECT record_seq, NULL, alarm_id, task_type_name, alarm_info_detail FROM probe_records WHERE alarm_info_detail IS NOT NULL"""

_LATEST_CTE = """
distinct_log AS (SELECT DISTINCT * FROM rule_log),
newest AS (SELECT * FROM distinct_log ORDER BY written_at DESC, rule_name LIMIT 1),
latest AS (SELECT * FROM newest WHERE NOT deleted)"""

RULE_MATCH_KEYED_LATEST = f"""
WITH {_LATEST_CTE}
SELECT p.record_seq, p.task_type_name, p.alarm_id, r.rule_name, {_tag('r')} AS alarm_info_detail
FROM probe_records p JOIN latest r ON {_in_scope('r')}
WHERE p.alarm_info_detail IS NULL AND {_fires('r')}"""

RULE_TAG_PASSTHROUGH = f"""
WITH {_LATEST_CTE},
m AS (
  SELECT p.record_seq, {_tag('r')} AS tag
  FROM probe_records p JOIN latest r ON {_in_scope('r')}
  WHERE p.alarm_info_detail IS NULL AND {_fires('r')}
)
SELECT p.record_seq, p.alarm_id, coalesce(p.alarm_info_detail, m.tag) AS alarm_info_detail, m.tag IS NOT NULL AS tagged
FROM probe_records p LEFT JOIN m USING (record_seq)"""

# Rule versions with the interval in which each is the version in force for its name.
IN_FORCE_CTE = """
distinct_log AS (SELECT DISTINCT * FROM rule_log),
writes AS (SELECT rule_name, written_at, max(version) AS v FROM distinct_log GROUP BY rule_name, written_at),
spans AS (
  SELECT rule_name, written_at AS valid_from,
         lead(written_at) OVER (PARTITION BY rule_name ORDER BY written_at) AS valid_to,
         max(v) OVER (PARTITION BY rule_name ORDER BY written_at ROWS UNBOUNDED PRECEDING) AS v
  FROM writes
),
in_force AS (
  SELECT s.valid_from, s.valid_to, d.* FROM spans s JOIN distinct_log d ON d.rule_name = s.rule_name AND d.version = s.v
  WHERE NOT d.deleted
)"""


def hot_update_alarms_cte(records: str = "probe_records", at: str = "received_at") -> str:
    """CTE ``hot_alarms``: alarms of ``records`` under the rules in force at column ``at``."""
    return f"""{IN_FORCE_CTE},
hot_m AS (
  SELECT p.*, r.rule_name AS _rule, r.version AS _version, {_tag('r')} AS _tag,
         row_number() OVER (PARTITION BY p._rid ORDER BY r.salience DESC, r.rule_name) AS _k
  FROM (SELECT *, row_number() OVER () AS _rid FROM {records}) p JOIN in_force r
    ON {_in_scope('r')} AND r.valid_from <= p.{at} AND (r.valid_to IS NULL OR p.{at} < r.valid_to)
  WHERE p.alarm_info_detail IS NULL AND {_fires('r')}
),
hot_alarms AS (
  SELECT * EXCLUDE (_rid, _rule, _version, _tag, _k), _tag AS _detail, _rule AS rule_name, _version AS rule_version
  FROM hot_m WHERE _k = 1
  UNION ALL
  SELECT *, alarm_info_detail AS _detail, NULL AS rule_name, NULL AS rule_version FROM {records} p
  WHERE p.alarm_info_detail IS NOT NULL AND EXISTS (
    SELECT 1 FROM in_force r WHERE r.valid_from <= p.{at} AND (r.valid_to IS NULL OR p.{at} < r.valid_to))
)"""


RULE_HOT_UPDATE = f"""
WITH {hot_update_alarms_cte()}
SELECT record_seq, id, alarm_id, task_type_name, test_time, _detail AS alarm_info_detail, rule_name, rule_version
FROM hot_alarms"""

# Every rule of the store before and after a sync against every record, one by one.
RULE_SYNC_IMPACT = f"""
WITH before AS ({ACTIVE_RULE_SET}), after AS ({RULE_STORE_SYNC}),
was AS (SELECT r.rule_name, p.record_seq FROM before r JOIN probe_records p ON p.alarm_info_detail IS NULL AND {_in_scope('r')} AND {_fires('r')}),
now AS (SELECT r.rule_name, p.record_seq FROM after r JOIN probe_records p ON p.alarm_info_detail IS NULL AND {_in_scope('r')} AND {_fires('r')}),
met AS (
  SELECT coalesce(w.rule_name, n.rule_name) AS rule_name, w.record_seq IS NOT NULL AS b, n.record_seq IS NOT NULL AS a
  FROM was w FULL JOIN now n ON w.rule_name = n.rule_name AND w.record_seq = n.record_seq
),
names AS (SELECT rule_name FROM before UNION SELECT rule_name FROM after)
SELECT x.rule_name, count(*) FILTER (WHERE b) AS records_before, count(*) FILTER (WHERE a) AS records_after,
       count(*) FILTER (WHERE a AND NOT b) AS records_gained, count(*) FILTER (WHERE b AND NOT a) AS records_lost
FROM names x LEFT JOIN met m ON x.rule_name = m.rule_name GROUP BY x.rule_name"""

# White space outside quotes is taken out first, then each part of a rule is read by its own list.
_RULE_TEXT = (
    r'rule"[^"]*"salience(\d+)when\$r:Record\(\$r\.containsKey\("(\w+)"\)&&(\w+)>(\d+(?:\.\d+)?)&&alarm_id=="([^"]*)"'
    r'&&\(!\$r\.containsKey\("alarm_info_detail"\)\)\)then\$r\.put\("alarm_info_detail","([^"]*)"\+\$r\.getString\("id"\)\);end'
)
_FOUND = ", ".join(f"regexp_extract_all(c, '{_RULE_TEXT}', {i}) AS g{i}" for i in range(1, 7))

RULE_FILE_IMPORT_JOB = f"""
WITH squeezed AS (
  SELECT file_name, modified_at,
         array_to_string(list_transform(string_split(content, '"'), lambda x, i: CASE WHEN i % 2 = 1 THEN regexp_replace(x, '\\s+', '', 'g') ELSE x END), '"') AS c
  FROM rule_files
),
lists AS (SELECT file_name, modified_at, {_FOUND} FROM squeezed),
one AS (
  SELECT file_name, modified_at, i, g1[i] AS s, g2[i] AS m, g3[i] AS m2, g4[i] AS t, g5[i] AS a, g6[i] AS x
  FROM (SELECT *, unnest(range(1, len(g1) + 1)) AS i FROM lists)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY modified_at DESC, file_name, i DESC) AS k FROM one WHERE m = m2)
SELECT a AS rule_name, 'alarm_id' AS scope_field, a AS scope_value, m AS metric, t::DOUBLE AS threshold, s::INTEGER AS salience,
       true AS write_once, x AS message, true AS append_id
FROM ranked WHERE k = 1"""

RULE_STORE_CHANGES = """
WITH runs AS (
  SELECT snapshot_version AS v, published_at, lag(snapshot_version) OVER (ORDER BY published_at, snapshot_version) AS prev
  FROM snapshot_runs WHERE published_at IS NOT NULL
),
stored AS (SELECT DISTINCT snapshot_version AS v, rule_name, scope_field, scope_value, metric, threshold, true AS here FROM snapshot_rules),
newer AS (SELECT r.v, s.* EXCLUDE (v) FROM runs r JOIN stored s ON s.v = r.v),
older AS (SELECT r.v, s.* EXCLUDE (v) FROM runs r JOIN stored s ON s.v = r.prev),
paired AS (
  SELECT coalesce(n.v, o.v) AS v, coalesce(n.rule_name, o.rule_name) AS rule_name,
         CASE WHEN o.here IS NULL THEN 'added' WHEN n.here IS NULL THEN 'removed'
              WHEN (n.scope_field, n.scope_value, n.metric) IS DISTINCT FROM (o.scope_field, o.scope_value, o.metric)
                OR n.threshold IS DISTINCT FROM o.threshold THEN 'changed' END AS change,
         o.threshold AS threshold_before, n.threshold AS threshold_after
  FROM newer n FULL JOIN older o ON n.v = o.v AND n.rule_name = o.rule_name
)
SELECT v AS snapshot_version, published_at, rule_name, change, threshold_before, threshold_after
FROM paired JOIN runs USING (v) WHERE change IS NOT NULL"""

SILENT_TEMPLATE_JOB = """
WITH span AS (SELECT min(test_time) AS s, max(test_time) AS e FROM probe_records),
active AS (SELECT id FROM alarm_templates WHERE delete_flag = 0),
results AS (SELECT DISTINCT alarm_id, test_time AS t FROM probe_records WHERE test_time IS NOT NULL AND alarm_id IN (SELECT id FROM active)),
points AS (
  SELECT alarm_id, t FROM results UNION SELECT id, s FROM active, span UNION SELECT id, e FROM active, span
),
neighbours AS (SELECT alarm_id, t AS a, lead(t) OVER (PARTITION BY alarm_id ORDER BY t) AS b FROM points)
SELECT alarm_id, a AS silence_start, b AS silence_end,
       NOT EXISTS (SELECT 1 FROM results r WHERE r.alarm_id = n.alarm_id AND r.t = n.b) AS ongoing
FROM neighbours n WHERE b - a > 600000"""
