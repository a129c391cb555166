"""The rule-file directory: every file is one named rule text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.order import epoch_us
from vigil.operators.rules import RULE_COLUMNS

# A threshold rule of an alarm id, token by token; white space may stand between any two.
# Groups: salience, metric, threshold, alarm id, message.
_RULE_TOKENS = (
    "rule", r'"[^"]*"', "salience", r"(\d+)", "when", r"\$r", ":", "Record", r"\(",
    r"\$r", r"\.", "containsKey", r"\(", r'"(\w+)"', r"\)", "&&", r"\2", ">", r"(\d+(?:\.\d+)?)", "&&",
    "alarm_id", "==", r'"([^"]*)"', "&&", r"\(", "!", r"\$r", r"\.", "containsKey", r"\(", '"alarm_info_detail"', r"\)", r"\)", r"\)",
    "then", r"\$r", r"\.", "put", r"\(", '"alarm_info_detail"', ",", r'"([^"]*)"', r"\+", r"\$r", r"\.", "getString", r"\(", '"id"', r"\)", r"\)", ";",
    "end",
)
THRESHOLD_RULE = r"\s*".join(_RULE_TOKENS)


def read_rule_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read a live rule directory as (file_name, content) rows, one per file."""
    return spark.read.format("binaryFile").load(path).select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


def rule_store_scan(files: DataFrame) -> DataFrame:
    """One rule text per file, lines normalised to ``\\n`` endings.

    Any file counts, whatever its name, empty and half-written ones included;
    nothing is parsed here. A last line without a break gets one.
    """
    normalised = F.regexp_replace(F.col("content"), "\r\n?", "\n")
    text = (
        F.when(normalised == F.lit(""), F.lit(""))
        .when(normalised.endswith("\n"), normalised)
        .otherwise(F.concat(normalised, F.lit("\n")))
    )
    return files.select(
        F.col("file_name").alias("rule_name"),
        text.alias("rule_text"),
        F.lit(0).cast("int").alias("operate"),
    )


def rules_in_files(files: DataFrame) -> DataFrame:
    """The threshold rules that rule files hold, as rows of a rule store; one for each alarm id.

    Only complete rules count; guards, notes and rules that are cut off are passed
    over, wherever in a file they stand. If several rules name an alarm id, the file
    changed last has it, then the file with the smallest name, then its last rule.
    """
    texts = F.regexp_extract_all("content", F.lit(THRESHOLD_RULE), F.lit(0))
    found = files.select("file_name", "modified_at", F.posexplode(texts).alias("pos", "text"))
    part = lambda group: F.regexp_extract("text", THRESHOLD_RULE, group)
    rule = found.select(
        part(4).alias("rule_name"),
        F.lit("alarm_id").alias("scope_field"),
        part(4).alias("scope_value"),
        part(2).alias("metric"),
        part(3).cast("double").alias("threshold"),
        part(1).try_cast("int").alias("salience"),
        F.lit(True).alias("write_once"),
        part(5).alias("message"),
        F.lit(True).alias("append_id"),
        F.struct((-epoch_us(F.col("modified_at"))).alias("newest"), "file_name", (-F.col("pos")).alias("last")).alias("order"),
    )
    chosen = rule.groupBy("rule_name").agg(F.min_by(F.struct(*RULE_COLUMNS), "order").alias("r"))
    return chosen.select("r.*")


def files_without_rules(files: DataFrame) -> DataFrame:
    """Files in which :func:`rules_in_files` finds nothing."""
    return files.where(~F.coalesce(F.col("content").rlike(THRESHOLD_RULE), F.lit(False)))
