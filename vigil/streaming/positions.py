"""Which bus positions a job has taken in, so that each message counts once.

Positions are kept as spans of offsets without a gap. A topic that is read in
order is one span per partition however long the job has run; what a micro-batch
reads grows with the gaps, not with the messages before it. Nothing is ever
forgotten: a message is new however late its partition is read, and a copy is
recognised however late it comes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.sources.bus import distinct_messages
from vigil.streaming.store import BatchStore

PARTITION = ("topic", "partition")
# Offsets are compared with spans within blocks of 2 ** 16, so that a busy partition spreads over tasks.
BLOCK_BITS = 16


def _block(offset: str) -> Column:
    return F.shiftright(offset, BLOCK_BITS)


def _runs(messages: DataFrame) -> DataFrame:
    """Spans ``first`` to ``last`` of the distinct positions of ``messages``, cut at blocks."""
    order = Window.partitionBy(*PARTITION, _block("offset")).orderBy("offset")
    numbered = messages.select(*PARTITION, "offset", (F.col("offset") - F.row_number().over(order)).alias("run"), _block("offset").alias("block"))
    return numbered.groupBy(*PARTITION, "block", "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("block", "run")


def merged_spans(spans: DataFrame) -> DataFrame:
    """``spans`` with those that overlap or touch made one."""
    order = Window.partitionBy(*PARTITION).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.when(F.col("first") <= reach + 1, 0).otherwise(1))
    numbered = opened.withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*PARTITION, "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span")


class TakenPositions:
    """Spans after each micro-batch; a replayed micro-batch replaces its own."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = BatchStore(spark, root)

    def new_messages(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The messages of ``batch`` that no earlier micro-batch had, each once."""
        new = distinct_messages(batch)
        spans = _runs(new)
        before = self.store.latest_before(batch_id)
        if before is not None:
            taken = self.store.read_batch(before)
            # Only the blocks that the batch lies in.
            seen = batch.groupBy(*PARTITION).agg(F.min(_block("offset")).alias("low"), F.max(_block("offset")).alias("high"))
            low, high = F.greatest(_block("first"), "low"), F.least(_block("last"), "high")
            blocks = taken.join(seen, [*PARTITION]).where(low <= high).select(*PARTITION, "first", "last", F.explode(F.sequence(low, high)).alias("block"))
            inside = F.col("offset").between(F.col("first"), F.col("last"))
            same = [F.col(f"m.{c}") == F.col(f"t.{c}") for c in (*PARTITION, "block")]
            new = new.withColumn("block", _block("offset")).alias("m").join(blocks.alias("t"), [*same, inside], "left_anti").drop("block")
            spans = spans.unionByName(taken)
        self.store.write(merged_spans(spans).coalesce(1), batch_id)
        return new
