"""The alarm template table of the configuration database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEMPLATE_COLUMNS = ("id", "task_type_name", "delete_flag")


def read_templates_jdbc(spark: SparkSession, url: str, table: str = "t_m_alarm_template", **options: str) -> DataFrame:
    """Full scan of the template table over JDBC (driver jar and credentials via ``options``)."""
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options).load()


def template_scan(templates: DataFrame) -> DataFrame:
    """Every template, deleted or not, with the three columns the rule generator reads."""
    return templates.select(*TEMPLATE_COLUMNS)
