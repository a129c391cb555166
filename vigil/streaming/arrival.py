"""One arrival order over all partitions of a topic.

The partitions of a topic are read at their own pace, so rows that a micro-batch
brings can belong before rows that came earlier. Each partition is in time order,
though: what still comes from it is no older than what it has brought. Rows
older than the newest message of every partition are therefore settled: nothing
can come before them any more. They are released in order; all others wait.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.streaming.store import BatchStore


class ArrivalOrder:
    """Holds rows with ``received_at`` back until their place is settled; a replayed micro-batch replaces its own.

    ``partitions`` is how many the topic has. One that brings nothing holds the
    others back, as it may lag behind them.
    """

    def __init__(self, spark: SparkSession, root: str, partitions: int):
        self.partitions = partitions
        self.rows = BatchStore(spark, f"{root}/rows")
        self.reached = BatchStore(spark, f"{root}/reached")

    def _settled(self, batch_id: int):
        """Whether a row held at ``batch_id`` was released with it."""
        count, oldest = self.reached.read_batch(batch_id).agg(F.count(F.lit(1)), F.min("newest")).first()
        return F.col("received_at") < F.lit(oldest) if count >= self.partitions else F.lit(False)

    def release(self, new: DataFrame, messages: DataFrame, batch_id: int) -> DataFrame:
        """The settled rows among ``new`` and those that waited. ``messages`` is what the micro-batch read."""
        newest = messages.groupBy("partition").agg(F.max("timestamp").alias("newest"))
        before = self.reached.latest_before(batch_id)
        if before is not None:
            newest = newest.unionByName(self.reached.read_batch(before)).groupBy("partition").agg(F.max("newest").alias("newest"))
            new = new.unionByName(self.waiting(before))
        self.reached.write(newest.coalesce(1), batch_id)
        self.rows.write(new, batch_id)
        return self.rows.read_batch(batch_id).where(self._settled(batch_id))

    def waiting(self, batch_id: int) -> DataFrame:
        """The rows that ``batch_id`` left waiting."""
        return self.rows.read_batch(batch_id).where(~self._settled(batch_id))
