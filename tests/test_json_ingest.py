import datetime as dt

from pyspark.sql import functions as F

from vigil.operators.alarms import parity_policy
from vigil.sources import bus
from vigil.sources.result_json import read_upload

# Made-up upload values for the test, malformed ones on purpose.
VALUES = [
    '[{"id":"4"},5,{"id":"6"}]',
    '[{"id":"7"},null,{"id":"8"}]',
    "",
    "   ",
    "[]",
    "nope",
    '[{"id":"1"',
    '{"id":"1"}',
    "null",
    None,
    '["{\\"id\\":\\"9\\"}", [{"id":"10"}], "str", true, {"id":12, "jitter": "1.52", "dns_cost": "NaN", "time_cost": 0.0009, "test_time": "1704067200000"}]',
]


def _messages(spark):
    rows = [("agent", v, "probe_upload", 0, i, dt.datetime(2024, 1, 1), 1) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long, timestamp timestamp, timestampType int")


def test_explode_keeps_objects_and_skips_the_rest(spark):
    got = sorted((r.offset, r.pos, r.id) for r in bus.explode_results(_messages(spark)).collect())
    assert got == [(0, 0, "4"), (0, 2, "6"), (1, 0, "7"), (1, 2, "8"), (10, 4, "12")]


def test_typed_records_parse_numbers_and_text(spark):
    row = bus.typed_results(bus.explode_results(_messages(spark))).where(F.col("id") == "12").first()
    assert row.jitter == 1.52 and row.dns_cost != row.dns_cost and row.time_cost == 0.0009
    assert row.test_time == 1704067200000


def test_field_text_keeps_json_number_text(spark):
    row = bus.explode_results(_messages(spark)).where(F.col("id") == "12").first()
    assert row.fields["time_cost"] == "0.0009" and row.fields["id"] == "12"


def test_bus_copies_count_once(spark):
    msgs = _messages(spark)
    assert bus.upload_records(msgs.unionByName(msgs)).count() == 5


def test_what_is_json_and_what_is_not(spark):
    assert [(o["pos"], dict(o["fields"])) for o in read_upload('[{"id":"1","id":"2"},{"id":"3"}]')[0]] == [(0, {"id": "2"}), (1, {"id": "3"})]
    for value in ("[{'id':'1'}]", '[{"id":NaN}]', '[{"id":"1"}] more', '[{"id":"1"}]]', "[" * 100_000):
        assert read_upload(value)[0] == []


def test_numbers_keep_their_text():
    fields = dict(read_upload('[{"a":1e-05,"b":1.50,"c":{"d":[1.0,true,null,"é\\n"]},"e":"\\ud800"}]')[0][0]["fields"])
    assert fields == {"a": "1e-05", "b": "1.50", "c": '{"d":[1.0,true,null,"é\\n"]}', "e": "\ufffd"}


def test_only_integers_and_digits_are_times(spark):
    value = '[{"test_time":-5},{"test_time":"-5"},{"test_time":"7"},{"test_time":7.0},{"test_time":"7\\n"}]'
    messages = _messages(spark).limit(1).withColumn("value", F.lit(value))
    assert [r.test_time for r in bus.typed_results(bus.explode_results(messages)).sort("pos").collect()] == [-5, None, 7, None, None]


def test_an_id_with_a_line_break_has_no_policy(spark):
    ids = spark.createDataFrame([("12",), ("13",), ("12\n",), ("",), (None,)], "id string")
    assert [r[0] for r in ids.select(parity_policy(F.col("id"))).collect()] == ["time", "count", None, None, None]
