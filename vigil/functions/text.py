"""Notification texts and Java-style string rendering.

Downstream consumers match on these texts, so they are kept exactly as the
alarm service has always written them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed notification fragments, in the order they appear in a message:
# template rule detail "{type}告警模板{id}数据存在告警"; count notice
# "总数为：{n}task_id为==》[a, b, c]alarm_id为==》{key}"; below-threshold notice;
# window summary header; timer notice "记录告警({key})设定时间内告警达到预期数";
# moving score "连续测试{n}条数据得分为{mean}".
TEMPLATE_ALARM_MID = "告警模板"
TEMPLATE_ALARM_END = "数据存在告警"
COUNT_HEAD = "总数为："
COUNT_TASKS = "task_id为==》"
COUNT_KEY = "alarm_id为==》"
NOT_REACHED = "未达到告警数据不报警~~~~"
SUMMARY_HEAD = "信息统计："
TIMER_HEAD = "记录告警("
TIMER_END = ")设定时间内告警达到预期数"
SCORE_HEAD = "连续测试"
SCORE_MID = "条数据得分为"

NULL_TEXT = "null"


def jstr(c: Column) -> Column:
    """Render a value as text the way string concatenation does: null becomes ``null``."""
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def id_list(ids: Column) -> Column:
    """Render an array as ``[a, b, c]`` with nulls written as ``null``."""
    return F.concat(F.lit("["), F.array_join(ids, ", ", NULL_TEXT), F.lit("]"))


def template_detail(task_type: Column, template_id: Column) -> Column:
    """Detail text of a rule generated from a template."""
    return F.concat(jstr(task_type), F.lit(TEMPLATE_ALARM_MID), jstr(template_id), F.lit(TEMPLATE_ALARM_END))


def count_message(n: Column | int, ids_text: Column, key: Column) -> Column:
    """Notice of a count or time threshold; ``n`` is the threshold, not the window's count."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.concat(F.lit(COUNT_HEAD), n_col.cast("string"), F.lit(COUNT_TASKS), ids_text, F.lit(COUNT_KEY), jstr(key))


def timer_message(key: Column) -> Column:
    """Notice that a timer episode reached its expected count."""
    return F.concat(F.lit(TIMER_HEAD), jstr(key), F.lit(TIMER_END))


def summary_text(details: Column) -> Column:
    """Summary header followed by ``;detail`` for each detail, nulls written as ``null``."""
    return F.concat(
        F.lit(SUMMARY_HEAD),
        F.array_join(F.transform(details, lambda d: F.concat(F.lit(";"), jstr(d))), ""),
    )


def score_message(n: Column, mean: Column) -> Column:
    """Moving score notice."""
    return F.concat(F.lit(SCORE_HEAD), n.cast("string"), F.lit(SCORE_MID), jstr(mean))
