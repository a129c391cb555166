"""Templates whose probes stopped reporting.

A probe that is silent raises no alarm, so silence has to be looked for. Results
are first reduced to the first and last time of each template in every stretch
as long as the allowed silence. A silence can't lie within one, and the stretches
that remain for a template depend on the time span, not on how many results it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROBE_INTERVAL_MS = 600_000


def silences(records: DataFrame, active: DataFrame, allowed_ms: int = PROBE_INTERVAL_MS) -> DataFrame:
    """Stretches of more than ``allowed_ms`` in which a template of ``active`` has no result.

    The start and end of all ``records`` bound the search, so a template without any
    result is silent throughout. ``ongoing`` marks silence that had not ended by
    then. Records without ``test_time`` don't count; without others there are no rows.
    """
    timed = records.where("test_time is not null")
    start, end = timed.agg(F.min("test_time"), F.max("test_time")).first()
    ids = active.select(F.col("id").alias("alarm_id"))
    heard = timed.groupBy("alarm_id", F.floor(F.col("test_time") / allowed_ms).alias("stretch")).agg(
        F.min("test_time").alias("first"), F.max("test_time").alias("last")
    )
    heard = heard.join(ids, "alarm_id", "left_semi").select("alarm_id", "first", "last", F.lit(False).alias("bound"))
    bounds = ids.select("alarm_id", F.explode(F.array(F.lit(start), F.lit(end)).cast("array<long>")).alias("first"))
    points = heard.unionByName(bounds.select("alarm_id", "first", F.col("first").alias("last"), F.lit(True).alias("bound")))
    # A result at the very end comes before the bound there, so that it ends the silence.
    before = F.lag("last").over(Window.partitionBy("alarm_id").orderBy("first", "last", "bound"))
    return (
        points.withColumn("silence_start", before)
        .where(F.col("first") - F.col("silence_start") > allowed_ms)
        .select("alarm_id", "silence_start", F.col("first").alias("silence_end"), F.col("bound").alias("ongoing"))
    )
