"""The probe upload bus: message stream, deduplication and JSON unpacking.

An upload is one bus message whose value is a JSON array of result objects.
The bus may redeliver a message after a consumer restart; (topic, partition,
offset) identifies it, so copies are dropped by that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.result_json import rejects_column, result_objects_column
from vigil.sources.tables import UPLOAD_SCHEMA, stream_table

MESSAGE_KEY = ("topic", "partition", "offset")


def read_bus_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Open the upload topic as an unbounded stream of messages.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``, security
    settings, ...) this reads the topic itself; ``value`` and ``key`` are cast to
    text. With ``path`` it reads landed bus rows (same columns) as a file stream,
    which is how an archived topic is replayed.
    """
    if kafka_options:
        raw = spark.readStream.format("kafka").options(**kafka_options).load()
        return raw.select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "topic",
            "partition",
            "offset",
            "timestamp",
            "timestampType",
        )
    if path is None:
        raise ValueError("give a path or kafka_options")
    return stream_table(spark, path, UPLOAD_SCHEMA, max_files_per_trigger)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per bus position of a batch of messages; copies are equal, so any of them will do."""
    return messages.dropDuplicates(list(MESSAGE_KEY))


def explode_results(messages: DataFrame) -> DataFrame:
    """One row per JSON object in each message's array.

    Null, blank, malformed and non-array values give no rows. Elements that are
    not objects are skipped without losing the rest of the array; ``pos`` keeps
    counting them. ``fields`` maps every key to its value as text, and
    ``integers`` names the keys whose value is a JSON integer.
    """
    found = messages.select("partition", "offset", "timestamp", F.explode(result_objects_column("value")).alias("result"))
    field = lambda name: F.try_element_at("result.fields", F.lit(name)).alias(name)
    return found.select(
        "partition", "offset", "result.pos", field("id"), field("task_type_name"), field("alarm_id"), "result.fields", "result.integers", "timestamp"
    )


def rejected_items(messages: DataFrame) -> DataFrame:
    """What :func:`explode_results` leaves out, one row per message or array element, with its ``reason`` and whole message."""
    found = messages.select("partition", "offset", F.explode(rejects_column("value")).alias("reject"), "key", "value", "timestamp")
    return found.select("partition", "offset", "reject.pos", "reject.reason", "key", "value", "timestamp")


def _field(name: str) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(name))


# Texts that read as a number. A cast alone also takes the forms of program code, such as 1.5d.
NUMBER = r"^[ \t\r\n]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?(?i:inf(inity)?))[ \t\r\n]*\z"


def _number(name: str) -> Column:
    return F.when(_field(name).rlike(NUMBER), _field(name).try_cast("double"))


def typed_results(results: DataFrame) -> DataFrame:
    """Typed probe records from exploded results (``probe_ingest_job`` rows).

    ``test_time`` comes from a JSON integer or a digit string; metrics from a
    JSON number or numeric text (``NaN`` stays NaN). Texts keep their bytes.
    """
    tt = _field("test_time")
    return results.select(
        "partition",
        "offset",
        "pos",
        "id",
        "task_type_name",
        "alarm_id",
        F.when(tt.rlike(r"^[0-9]+\z") | F.array_contains("integers", "test_time"), F.expr("try_cast(try_element_at(fields, 'test_time') AS bigint)")).alias("test_time"),
        _number("jitter").alias("jitter"),
        _number("time_cost").alias("time_cost"),
        _number("dns_cost").alias("dns_cost"),
        _field("alarm_info_detail").alias("alarm_info_detail"),
        F.col("timestamp").alias("received_at"),
    )


def upload_records(messages: DataFrame) -> DataFrame:
    """Distinct messages, unpacked and typed: the landed probe record table."""
    return typed_results(explode_results(distinct_messages(messages)))
