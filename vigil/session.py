"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Used below the cluster's default file system when the session names no folder.
DEFAULT_CHECKPOINTS = "/tmp/checkpoints"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "vigil") -> SparkSession:
    """A local session with the settings the operators assume (UTC, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, job outputs and state snapshots.

    Taken from ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``.
    Where neither is set, a folder on the cluster's default file system is
    used, which every executor can read. A cluster whose default is each
    machine's own disk has no such folder, so there one of them must be set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jvm = sc._jvm
        fs = jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
        if fs.getUri().getScheme() == "file" and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(DEFAULT_CHECKPOINTS)).toString()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/vigil/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``vigil`` importable on executors that do not have it installed.

    Zips the package once per application and adds it with ``addPyFile``
    (the programmatic form of ``--py-files``).
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="vigil-pkg-"), "vigil.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    _SHIPPED.add(sc.applicationId)


def job(run: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark ``run(spark, data_dir)`` as a job that can start on a bare session.

    Times are read as UTC and the executors get the package before it runs.
    """

    @functools.wraps(run)
    def started(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        ship_package(spark)
        return run(spark, data_dir, *args, **options)

    return started
