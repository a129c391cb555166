"""Vectors compressed to a few bytes: one codebook entry for each part of a vector.

Codebooks are fitted by rounds of assigning every part to its nearest entry and
moving each entry to the mean of its parts. All numbers are integers, so the
result is the same however the rows are spread over tasks.

A part is not compared with every entry. Space is cut into boxes of equal width,
and for the box a part falls in, an entry whose least distance to the box is
above another entry's greatest distance can never be the nearest. A task
remembers which entries each box leaves, and only these are measured exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Width of a box in units of 1 / SCALE.
CELL_WIDTH = 32
# Squared distances of larger components could exceed 64 bits.
_LARGEST = 1 << 26
_CELLS_HELD = 1 << 16
_ROWS_AT_ONCE = 2048


class Codebook:
    """The entries for one part position, with the boxes met so far."""

    def __init__(self, entries: np.ndarray, cell_width: int = CELL_WIDTH):
        self.entries, self.cell_width = entries, cell_width
        self.slots: dict[bytes, int] = {}
        self.possible = np.zeros((0, len(entries)), bool)

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """For each box, which entries can be the nearest to a point in it."""
        least, most = (np.zeros((len(cells), len(self.entries)), np.int64) for _ in range(2))
        for place in range(cells.shape[1]):
            # Boxes have few different sides, so distances are worked out once for each.
            sides, side = np.unique(cells[:, place], return_inverse=True)
            low = sides[:, None] * self.cell_width
            below, above = low - self.entries[:, place], self.entries[:, place] - (low + self.cell_width - 1)
            least += (np.maximum(np.maximum(below, above), 0) ** 2)[side]
            # With signs turned, the larger one is the distance to the far side.
            most += (np.maximum(-below, -above) ** 2)[side]
        return least <= most.min(axis=1, keepdims=True)

    def _remembered(self, points: np.ndarray) -> np.ndarray:
        """The rows of ``possible`` for the boxes of ``points``, computed for boxes not met before."""
        cells = points // self.cell_width
        keys = [cell.tobytes() for cell in cells]
        if len(self.slots) > _CELLS_HELD:
            self.slots, self.possible = {}, self.possible[:0]
        new = {key: i for i, key in enumerate(keys) if key not in self.slots}
        if new:
            self.slots |= zip(new, range(len(self.possible), len(self.possible) + len(new)))
            self.possible = np.concatenate([self.possible, self._undominated(cells[[*new.values()]])])
        return self.possible[[self.slots[key] for key in keys]]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry to each point, of equally near ones the first, and the squared distance."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for at in range(0, len(points), _ROWS_AT_ONCE):
            some = points[at : at + _ROWS_AT_ONCE]
            point, entry = np.nonzero(self._remembered(some))
            distance = np.zeros(len(point), np.int64)
            for place in range(points.shape[1]):
                distance += (some[point, place] - self.entries[entry, place]) ** 2
            # Candidates stand by point, then by entry.
            start = np.searchsorted(point, np.arange(len(some)))
            smallest = np.minimum.reduceat(distance, start)
            hits = np.flatnonzero(distance == smallest[point])
            found.append((entry[hits[np.searchsorted(point[hits], np.arange(len(some)))]], smallest))
        return tuple(np.concatenate(x) for x in zip(*found))


def _integers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors as integers, by row, part and place in the part."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(flat) and np.abs(flat).max() >= _LARGEST:
        raise OverflowError(f"vector components must be below {_LARGEST // SCALE} in size")
    if len(vectors) and len(flat) % (len(vectors) * parts):
        raise ValueError(f"vectors must have one length, which {parts} divides")
    return flat.astype(np.int64).reshape(len(vectors), parts, -1) if len(vectors) else np.zeros((0, parts, 1), np.int64)


def is_whole(vector: Column) -> Column:
    """True for vectors that are not null or empty and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for ``vec_id`` and ``embedding`` rows, by part, entry and place, as integers.

    They start as the parts of the vectors with the smallest ids, null ids last.
    Rows with an unusable vector are left out. With fewer vectors than
    ``entries`` there are as many entries as vectors.
    """
    kept = vectors.where(is_whole(F.col("embedding"))).select("vec_id", "embedding")
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()["embedding"].combine_chunks()
    books = np.ascontiguousarray(_integers(first, parts).transpose(1, 0, 2))
    for _ in range(rounds if len(first) else 0):
        books = _moved(kept, books)
    return books


def _moved(kept: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry moved to the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [Codebook(book) for book in books]
        count, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            rows = _integers(batch.column(0), parts)
            for part, book in enumerate(own):
                index, _ = book.nearest(rows[:, part])
                np.add.at(total[part], index, rows[:, part])
                count[part] += np.bincount(index, minlength=entries)
        part, entry, place = np.nonzero(np.broadcast_to(count[:, :, None], total.shape))
        columns = (part, entry, place, count[part, entry], total[part, entry, place])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "place", "n", "total"])

    found = kept.select("embedding").mapInArrow(sums, "part long, entry long, place long, n long, total long")
    # One row for each number in the codebooks.
    whole = found.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow()
    part, entry, place, n, total = (whole[c].to_numpy() for c in ("part", "entry", "place", "n", "total"))
    moved = books.copy()
    moved[part, entry, place] = total // n
    return moved


def code_column(vector: str, books: np.ndarray) -> Column:
    """``code`` (entry numbers in part order, two hex digits each) and ``error``, the squared distance to the entries."""
    held: list[Codebook] = []

    @F.arrow_udf("code string, error long")
    def of(vectors: pa.Array) -> pa.Array:
        if not held:
            held.extend(map(Codebook, books))
        rows = _integers(vectors, len(books))
        found = [book.nearest(rows[:, part]) for part, book in enumerate(held)]
        digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
        errors = sum(distance for _, distance in found)
        return pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in digits], pa.string()), pa.array(errors, pa.int64())], ["code", "error"])

    return of(vector)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimal text, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code``, ``error`` and ``label_error`` for each usable row of ``vectors``.

    ``label_error`` is the error summed over all rows of the same label; null
    labels count as one. Repeated rows are returned as often as they occur.
    """
    kept = vectors.where(is_whole(F.col("embedding")))
    coded = kept.select("vec_id", "label", code_column("embedding", books).alias("found")).select("vec_id", "label", "found.code", "found.error")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
