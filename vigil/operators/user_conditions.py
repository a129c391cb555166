"""Alarm conditions that users write: groups of tests that tag a record or halt their group.

Conditions are data and are looked up by what they ask for. One that names an
alarm id is seen only by records of that id, one that names a task type only by
records of that type; all others are seen by every record. Each tagging
condition carries the halts that stand before it in its group and could hold
for the same record, so a record needs no other part of the group. The plan is
the same for ten conditions and for ten thousand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.text import jstr
from vigil.operators.matching import sized_broadcast

METRICS = ("jitter", "time_cost", "dns_cost")
NAMES = ("alarm_id", "task_type_name")


def _can_hold(test: Column) -> Column:
    """Whether any record can pass a test; unknown fields and operators, and a null test, never do."""
    above = test["field"].isin(*METRICS) & (test["op"] == ">") & test["number"].isNotNull() & ~F.isnan(test["number"])
    named = test["field"].isin(*NAMES) & ((test["op"] == "!=") | ((test["op"] == "=") & test["text"].isNotNull()))
    return F.coalesce(above | named, F.lit(False))


def _texts(field: str, op: str) -> Column:
    """The different texts that a condition compares ``field`` with by ``op``."""
    tests = F.filter("tests", lambda t: (t["field"] == field) & (t["op"] == op) & t["text"].isNotNull())
    return F.array_distinct(F.transform(tests, lambda t: t["text"]))


def _limit(metric: str) -> Column:
    """The highest number that ``metric`` must exceed, or null."""
    return F.array_max(F.transform(F.filter("tests", lambda t: t["field"] == metric), lambda t: t["number"]))


def requirements(conditions: DataFrame) -> DataFrame:
    """Conditions that some record can meet, with their tests merged into one struct ``needs``.

    It holds a limit per metric, and per name the text it must equal and those it
    must not; null where nothing is asked. A null list of tests is never met.
    """
    needs = F.struct(
        *[_limit(m).alias(m) for m in METRICS],
        *[F.get(_texts(n, "="), F.lit(0)).alias(n) for n in NAMES],
        *[_texts(n, "!=").alias(f"not_{n}") for n in NAMES],
    )
    agreeing = [F.size(_texts(n, "=")) <= 1 for n in NAMES]
    return conditions.where(F.forall("tests", _can_hold) & agreeing[0] & agreeing[1]).select(
        "rule_group", (-F.col("salience").cast("long")).alias("neg_salience"), "condition_id", "action", "message", needs.alias("needs")
    )


def _can_meet(a: Column, b: Column) -> Column:
    """Whether one record's names can fit both requirements."""
    fits = F.lit(True)
    for n in NAMES:
        clash = (a[n] != b[n]) | F.array_contains(a[f"not_{n}"], b[n]) | F.array_contains(b[f"not_{n}"], a[n])
        fits = fits & ~F.coalesce(clash, F.lit(False))
    return fits


def tagging_conditions(conditions: DataFrame) -> DataFrame:
    """Structs ``tag`` that sort in the order in which conditions are tried, each with the ``halts`` before it."""
    met = requirements(conditions)
    tags = met.where("action = 'tag'").drop("action").alias("t")
    halts = met.where("action = 'halt'").select("rule_group", "neg_salience", "condition_id", "needs").distinct().alias("h")
    place = lambda side: F.struct(f"{side}.neg_salience", f"{side}.condition_id")
    before = (
        F.col("t.rule_group").eqNullSafe(F.col("h.rule_group"))
        & (place("h") < place("t"))
        & _can_meet(F.col("t.needs"), F.col("h.needs"))
    )
    own = [f"t.{c}" for c in tags.columns]
    found = tags.join(halts, before, "left").groupBy(*own).agg(F.collect_list("h.needs").alias("halts"))
    return found.select(F.struct("*").alias("tag"))


def _meets(needs: Column) -> Column:
    """Whether the record at hand meets a requirement."""
    ok = F.lit(True)
    for m in METRICS:
        ok = ok & (needs[m].isNull() | (~F.isnan(F.col(m)) & (F.col(m) > needs[m])))
    for n in NAMES:
        ok = ok & (needs[n].isNull() | (F.col(n) == needs[n])) & ~F.coalesce(F.array_contains(needs[f"not_{n}"], F.col(n)), F.lit(False))
    return F.coalesce(ok, F.lit(False))


def with_tags(records: DataFrame, conditions: DataFrame) -> DataFrame:
    """Add ``tags``: all conditions that tag the record and are not halted, in no order."""
    tagging = tagging_conditions(conditions)
    alarm_id, task_type = (F.col(f"tag.needs.{n}") for n in NAMES)
    listed = F.collect_list("tag")
    records = records.withColumn("_for_all", tagging.where(alarm_id.isNull() & task_type.isNull()).agg(listed).scalar())
    seen = [F.col("_for_all")]
    for name, key, own in (
        ("alarm_id", alarm_id, tagging.where(alarm_id.isNotNull())),
        ("task_type_name", task_type, tagging.where(alarm_id.isNull() & task_type.isNotNull())),
    ):
        side = own.groupBy(key.alias(f"_of_{name}")).agg(listed.alias(f"_by_{name}"))
        records = records.join(sized_broadcast(side, holding=own), records[name] == F.col(f"_of_{name}"), "left")
        seen.append(F.coalesce(f"_by_{name}", F.array().cast(side.schema[f"_by_{name}"].dataType)))
    holding = F.filter(F.concat(*seen), lambda tag: _meets(tag["needs"]) & ~F.exists(tag["halts"], _meets))
    return records.withColumn("tags", holding).drop("_for_all", *[f"_{kind}_{n}" for kind in ("of", "by") for n in NAMES])


def _detail(tag: Column) -> Column:
    return F.concat(jstr(tag["message"]), jstr(F.col("id")))


def condition_alarms(records: DataFrame, conditions: DataFrame) -> DataFrame:
    """One row per record with a detail: its own, or that of the first group that tags it.

    Groups are tried by name, conditions within a group by salience, highest first, then by id.
    """
    own = F.col("alarm_info_detail").isNotNull()
    tagged = with_tags(records, conditions).withColumn("tag", F.when(~own, F.array_min("tags")))
    return tagged.where(own | F.col("tag").isNotNull()).select(
        "record_seq",
        "alarm_id",
        F.when(own, F.col("alarm_info_detail")).otherwise(_detail(F.col("tag"))).alias("alarm_info_detail"),
        "tag.rule_group",
        "tag.condition_id",
    )


def all_group_tags(records: DataFrame, conditions: DataFrame) -> DataFrame:
    """One row per record and group that tags it, so that authors see every group at work."""
    tagged = with_tags(records, conditions).withColumn("tags", F.array_sort("tags"))
    first = lambda tag, i: (i == 0) | ~F.get("tags", i - 1)["rule_group"].eqNullSafe(tag["rule_group"])
    return tagged.withColumn("tag", F.explode(F.filter("tags", first))).select(
        "record_seq", "alarm_id", "tag.rule_group", "tag.condition_id", _detail(F.col("tag")).alias("alarm_info_detail")
    )
