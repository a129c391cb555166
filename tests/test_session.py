"""Where jobs keep what all executors must read."""

from types import SimpleNamespace

import pytest

from vigil.session import checkpoint_root


def unset_session(spark, master):
    """A stand-in for a session on ``master`` that names no checkpoint folder; the file system is that of ``spark``."""
    sc = spark.sparkContext
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None, _jvm=sc._jvm, _jsc=sc._jsc)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default: default))


def test_a_cluster_without_shared_folder_is_refused(spark):
    assert checkpoint_root(unset_session(spark, "local[4]")).startswith("file:")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(unset_session(spark, "spark://head:7077"))
