"""Consistent-hash ring with virtual nodes and bounded loads.

Documents hash to fine cells of a ring. Every shard owns many points of the
ring (virtual nodes), and a cell belongs to the next point clockwise. When that
shard is full, the cell continues clockwise to the first shard with room, so
no shard exceeds its share, and a change in the number of shards moves few
documents.

Only the load of each cell reaches the driver: at most ``RING_CELLS`` rows,
whatever the number of documents.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.common import stored

RING_CELLS = 1 << 16
VIRTUAL_NODES = 128


def ring_points(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = RING_CELLS) -> tuple[np.ndarray, np.ndarray]:
    """The virtual nodes in clockwise order: their cells and their shards."""
    points = sorted(
        (int.from_bytes(hashlib.blake2b(f"{shard}:{node}".encode(), digest_size=8).digest(), "big") % cells, shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )
    return np.array([p[0] for p in points]), np.array([p[1] for p in points])


def place_cells(loads: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = RING_CELLS) -> dict[int, int]:
    """The shard of every loaded cell.

    Large cells claim their place first, so that small ones level the shards.
    A shard has room while its load stays within an equal share. A cell that
    fits nowhere goes to the emptiest shard.
    """
    at, owner = ring_points(shards, virtual_nodes, cells)
    share = -(-sum(loads.values()) // shards)
    filled = [0] * shards
    placed = {}
    for cell in sorted(loads, key=lambda c: (-loads[c], c)):
        load, first = loads[cell], int(np.searchsorted(at, cell))
        tried: set[int] = set()
        for step in range(len(owner)):
            shard = int(owner[(first + step) % len(owner)])
            if filled[shard] + load <= share:
                break
            tried.add(shard)
            if len(tried) == shards:
                shard = min(range(shards), key=lambda s: (filled[s], s))
                break
        placed[cell] = shard
        filled[shard] += load
    return placed


def assign_shards(
    rows: DataFrame, key: str, size: str, shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = RING_CELLS
) -> DataFrame:
    """``rows`` with ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard).

    ``key`` should be close to unique, such as a document id: rows of one key
    share a cell and so a shard. ``size`` is what the shards share equally. A
    null key is a key of its own and a null size counts as 0. Input columns
    named ``shard``, ``slot`` or ``ring_cell`` are replaced. Slots follow the
    ring, then key and size; equal rows take any order. An empty table gives
    an empty table.

    Pass a stored table: it is read twice.
    """
    spark = rows.sparkSession
    load = F.coalesce(F.col(size).cast("long"), F.lit(0))
    rows = rows.drop("shard", "slot").withColumn("ring_cell", F.pmod(F.xxhash64(key), F.lit(cells)).cast("int"))
    loads = {r[0]: (r[1], r[2]) for r in rows.groupBy("ring_cell").agg(F.sum(load), F.count(F.lit(1))).collect()}
    placed = place_cells({cell: total for cell, (total, _) in loads.items()}, shards, virtual_nodes, cells)
    before = [0] * shards
    table = []
    for cell in sorted(placed):
        table.append((cell, placed[cell], before[placed[cell]]))
        before[placed[cell]] += loads[cell][1]
    ring = spark.createDataFrame(
        pd.DataFrame(table, columns=["ring_cell", "shard", "slots_before"]).astype({"ring_cell": "int32", "shard": "int32", "slots_before": "int64"}),
        "ring_cell int, shard int, slots_before long",
    )
    in_cell = Window.partitionBy("ring_cell").orderBy(key, size)
    return (
        rows.withColumn("slot", F.row_number().over(in_cell))
        .join(F.broadcast(ring), "ring_cell")  # at most ``cells`` rows
        .withColumn("slot", F.col("slots_before") + F.col("slot") - 1)
        .drop("ring_cell", "slots_before")
    )


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text in UTF-8, plus 1), ``text_crc32``, ``shard`` and ``slot``.

    A null text has no bytes. Shards are nearly equal in bytes.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    light = docs.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(stored(light, "shard_sizes"), "doc_id", "size", shards)
