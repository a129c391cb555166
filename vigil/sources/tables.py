"""Reading the landed tables.

Each table is a parquet dataset named after the table below a data folder.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PROBE_RECORDS = "probe_records"
UPLOAD_MESSAGES = "upload_messages"
ALARM_TEMPLATES = "alarm_templates"
RULE_LOG = "rule_log"
RULE_FILES = "rule_files"

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

PROBE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("task_type_name", T.StringType()),
        T.StructField("alarm_id", T.StringType()),
        T.StructField("test_time", T.LongType()),
        T.StructField("jitter", T.DoubleType()),
        T.StructField("time_cost", T.DoubleType()),
        T.StructField("dns_cost", T.DoubleType()),
        T.StructField("alarm_info_detail", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RULE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("rule_name", T.StringType()),
        T.StructField("scope_field", T.StringType()),
        T.StructField("scope_value", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("salience", T.IntegerType()),
        T.StructField("write_once", T.BooleanType()),
        T.StructField("message", T.StringType()),
        T.StructField("append_id", T.BooleanType()),
        T.StructField("version", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(data_dir, name))


def probe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROBE_RECORDS)


def upload_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOAD_MESSAGES)


def alarm_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ALARM_TEMPLATES)


def rule_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RULE_LOG)


def rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RULE_FILES)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of a table folder with a declared schema.

    A path naming a single file streams its folder filtered to that file name.
    New files that land in the folder are picked up as new micro-batches.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)
