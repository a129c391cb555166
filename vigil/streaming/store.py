"""Per-micro-batch folders that make ``foreachBatch`` writes exactly-once.

A micro-batch that is replayed after a failure gets the same batch id and the
same input offsets, so writing its output to ``<root>/batch_id=<id>`` with
overwrite replaces any partial attempt. Readers see the union of all batch
folders. Small carried state (a running maximum, per-key buffers) is stored
the same way and read back from the latest batch before the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class BatchStore:
    """Parquet folders keyed by micro-batch id below ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        return root.getFileSystem(conf), root

    def batch_ids(self) -> list[int]:
        """Ids of the batch folders that were written completely."""
        fs, root = self._fs()
        if not fs.exists(root):
            return []
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch_id="):
                done = status.getPath().suffix("/_SUCCESS")
                if fs.exists(done):
                    ids.append(int(name.split("=", 1)[1]))
        return sorted(ids)

    def latest_before(self, batch_id: int) -> int | None:
        # Micro-batches are numbered in turn, so this is the answer in all but a few cases, without listing them all.
        fs, _ = self._fs()
        if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path(batch_id - 1)}/_SUCCESS")):
            return batch_id - 1
        earlier = [b for b in self.batch_ids() if b < batch_id]
        return earlier[-1] if earlier else None

    def read_batch(self, batch_id: int) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.path(batch_id))

    def read_all(self, upto: int | None = None) -> DataFrame | None:
        """Union of the completed batches (up to and including ``upto``), with a ``batch_id`` column."""
        ids = [b for b in self.batch_ids() if upto is None or b <= upto]
        if not ids:
            return None
        return self.spark.read.option("basePath", self.root).parquet(*[self.path(b) for b in ids])
