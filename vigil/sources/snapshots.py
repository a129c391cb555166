"""Snapshots of a rule store: whole folders ``version=1``, ``version=2`` and so on; the highest is in force.

A snapshot is written aside and then renamed to the next free number. A rename
onto a name that is taken fails, so writers that publish at once get a number
each and readers never see half a snapshot. This needs a file system with
atomic renames, as HDFS and local disks have.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, store_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(store_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root) if fs.exists(s.getPath().suffix("/_SUCCESS"))]
    return sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))


def _take_number(spark: SparkSession, written: str, path: str) -> bool:
    """Rename ``written`` to ``path``, or return False if another writer has that name."""
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(written), hadoop.Path(path)
    uri = source.getFileSystem(sc._jsc.hadoopConfiguration()).getUri()
    files = hadoop.FileContext.getFileContext(uri, sc._jsc.hadoopConfiguration())
    try:
        files.rename(source, target, sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
    except Py4JJavaError as failed:
        if "FileAlreadyExistsException" in failed.java_exception.getClass().getName():
            return False
        raise
    return True


def publish_snapshot(rules: DataFrame, store_dir: str) -> str:
    """Write ``rules`` as the newest snapshot of a store; returns its folder."""
    spark, store = rules.sparkSession, store_dir.rstrip("/")
    written = f"{store}/_writing_{uuid.uuid4().hex}"
    rules.write.parquet(written)
    version = max(_versions(spark, store), default=0) + 1
    while not _take_number(spark, written, f"{store}/version={version}"):
        version += 1
    return f"{store}/version={version}"


def latest_snapshot(spark: SparkSession, store_dir: str) -> DataFrame:
    """The newest snapshot of a rule store."""
    versions = _versions(spark, store_dir)
    if not versions:
        raise FileNotFoundError(f"no snapshot in {store_dir}")
    return spark.read.parquet(f"{store_dir.rstrip('/')}/version={versions[-1]}")
