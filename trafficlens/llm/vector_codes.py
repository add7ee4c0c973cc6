"""Vector codes: every part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are refined over all vectors: each round assigns every part to its nearest entry and
moves the entries to the mean of their parts. Only sums per entry leave the tasks.

Most entries are never looked at. Space is cut into a grid, and what is known about a part's
cell is kept for the next part that falls into it: the entries that could be the nearest to
some point of the cell. An entry drops out when even its smallest distance to the cell is more
than another entry's largest. Only the rest is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.whole_vectors import usable_vectors, whole_numbers

#: Cells are 2 ** CELL_BITS whole numbers wide in each dimension.
CELL_BITS = 4
#: Cells remembered for each part position, at most; then the memory starts anew.
CELLS = 50_000


class CellMemory:
    """Nearest entries of one codebook, with the open entries of every grid cell met so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.open: dict[bytes, np.ndarray] = {}

    def _learn(self, cells: np.ndarray) -> list[np.ndarray]:
        low = cells[:, None] << CELL_BITS
        high = low + (1 << CELL_BITS) - 1
        below, above = low - self.entries, self.entries - high
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(-below, -above) ** 2).sum(axis=2)
        return [np.flatnonzero(row) for row in nearest <= farthest.min(axis=1, keepdims=True)]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each point's nearest entry (ties to the lower number) and its squared distance."""
        cells = np.ascontiguousarray(points >> CELL_BITS)
        keys, first, cell_of = np.unique(cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel(),
                                         return_index=True, return_inverse=True)
        names = [k.tobytes() for k in keys]
        if len(self.open) > CELLS:
            self.open = {}
        new = [i for i, name in enumerate(names) if name not in self.open]
        for start in range(0, len(new), 1000):
            some = new[start:start + 1000]
            self.open.update(zip((names[i] for i in some), self._learn(cells[first[some]])))
        lists = [self.open[name] for name in names]
        # One row per cell, filled up with its last entry: a repeat never beats the first.
        sizes = np.array([len(entries) for entries in lists])
        ends = np.cumsum(sizes)
        places = np.minimum((ends - sizes)[:, None] + np.arange(sizes.max()), ends[:, None] - 1)
        choices = np.concatenate(lists)[places][cell_of]
        apart = ((points[:, None] - self.entries[choices]) ** 2).sum(axis=2)
        best = apart.argmin(axis=1)
        rows = np.arange(len(points))
        return choices[rows, best], apart[rows, best]


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids: part x entry x position."""
    last = vectors.select("vec_id").distinct().orderBy("vec_id").limit(entries).agg(F.max("vec_id")).first()[0]
    found = (vectors.where(F.col("vec_id") <= F.lit(last)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
             .orderBy("vec_id").collect())
    if not found:
        return np.zeros((parts, 0, 0), np.int64)
    length = len(found[0].embedding)
    if length == 0 or length % parts:
        raise ValueError(f"vectors of {length} numbers can't be cut into {parts} equal parts")
    alike = [r.embedding for r in found if len(r.embedding) == length]
    matrix = whole_numbers(pa.array(alike, pa.list_(pa.float64())), length)
    return np.ascontiguousarray(matrix.reshape(len(alike), parts, -1).transpose(1, 0, 2))


def _assignments(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray):
    """For each batch its parts, and each part's entry number and squared distance."""
    parts, _, width = codebooks.shape
    memories = [CellMemory(entries) for entries in codebooks]
    for batch in batches:
        if batch.num_rows:
            pieces = whole_numbers(batch.column("embedding"), parts * width).reshape(-1, parts, width)
            found = [memory.nearest(pieces[:, p]) for p, memory in enumerate(memories)]
            yield batch, pieces, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def refine_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Move every entry to the mean of the parts nearest to it, rounded down; unused ones stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * entries, width + 1), np.int64)
        for _, pieces, numbers, _ in _assignments(batches, codebooks):
            np.add.at(totals, (numbers + entries * np.arange(parts)).ravel(),
                      np.concatenate((pieces.reshape(-1, width), np.ones((numbers.size, 1), np.int64)), axis=1))
        used = np.flatnonzero(totals[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(c) for c in totals[used].T)], names)

    names = ["entry", *(f"sum{i}" for i in range(width)), "times"]
    sums = vectors.select("embedding").mapInArrow(add_up, "entry int, " + ", ".join(f"{n} long" for n in names[1:]))
    refined = codebooks.reshape(-1, width).copy()
    for entry, *total, times in sums.groupBy("entry").agg(*(F.sum(n) for n in names[1:])).collect():
        refined[entry] = np.array(total) // times
    return refined.reshape(codebooks.shape)


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Code every vector of ``vectors`` (vec_id, label, embedding) by codebooks learned from all.

    Returns the coded rows and the codebooks (part x entry x position). A coded row has vec_id,
    label, codes (one byte for each part) and error (squared distances to the entries, summed).
    The codebooks start as the parts of the vectors with the ``entries`` smallest ids.

    Rows without an id and unusable vectors are left out, and so are vectors of another length
    than the one with the smallest id. Repeated rows are coded and counted each; only the start
    takes one vector for each id, the smallest. Other columns are ignored. An empty table gives
    an empty result and codebooks without entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of one byte needs 1 to 256 entries")
    rows = usable_vectors(vectors, "label")
    codebooks = first_codebooks(rows, parts, entries)
    rows = rows.where(F.size("embedding") == codebooks.shape[0] * codebooks.shape[2]) if codebooks.size else rows.limit(0)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = refine_codebooks(rows, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, numbers, apart in _assignments(batches, codebooks):
            codes = [row.tobytes() for row in numbers.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.binary()),
                                              pa.array(apart.sum(axis=1))], ["vec_id", "label", "codes", "error"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(encode, f"vec_id long, label {label}, codes binary, error long"), codebooks
