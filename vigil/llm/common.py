"""What the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For results that several later steps read: they neither repeat the work
    nor lose it with an executor.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame, **own: Column) -> DataFrame:
    """The columns of ``df`` as one struct ``row``, next to ``own`` columns.

    Whatever columns a caller's table has, their names cannot clash with those
    an operator adds. ``select("row.*")`` gives the table back.
    """
    return df.select(F.struct("*").alias("row"), *[value.alias(name) for name, value in own.items()])


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand Python functions about 2 MB at once, however long the texts are.

    Spark reads this setting when a result is computed, so it stays as it is. It
    changes how much memory Python functions take, not what they return.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")
    return df


_HELD: dict[Hashable, Any] = {}


def held_by_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, kept in this Python worker for the next calls and tasks with the same ``key``.

    Workers live on from one step of a job to the next, so each holds one such
    object at a time: a new key drops what an earlier step left.
    """
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]


def drop_held() -> None:
    """Free what an earlier step left in this Python worker. For steps that keep nothing themselves."""
    _HELD.clear()
