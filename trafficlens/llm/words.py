"""Word hashing for whole batches of texts with numpy.

Word-level operators run inside Arrow batches. They need, for every text, the
64-bit hash of each of its words. Looping over words in Python is far too slow for
that, so a batch is handled as one byte buffer: a running polynomial sum over its
bytes gives the hash of any word as the difference of two sums.

Words are runs of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, length: int) -> np.ndarray:
    """``base ** 0 .. base ** (length - 1)`` modulo 2**64, kept for reuse."""
    table = _powers.get(int(base))
    if table is None or len(table) < length:
        size = max(length, SLICE_BYTES + 4096)
        table = np.empty(size, np.uint64)
        table[0] = 1
        table[1:] = base
        np.multiply.accumulate(table, out=table)
        if size <= 4 * SLICE_BYTES:
            _powers[int(base)] = table
    return table[:length]


def bounded_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send whole texts to Python in smaller Arrow batches than Spark does by default.

    Ten thousand texts at once, in the executor and in its Python workers, can take more
    memory than all of the work on them. A session with a setting of its own keeps it.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(name) == "10000":
        spark.conf.set(name, str(rows))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so no new collisions)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def row_slices(batch: pa.RecordBatch, column: str = "text",
               slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut an Arrow batch into runs of rows holding about ``slice_bytes`` of text.

    Keeps the memory of the numpy steps bounded whatever the batch size is. A null
    text becomes an empty one; a longer text forms a slice of its own.
    """
    texts = batch.column(column).cast(pa.large_binary())
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64,
                                  len(texts) + 1, 8 * texts.offset)) if len(texts) else np.zeros(0)
    start, filled = 0, 0
    for i, size in enumerate(sizes):
        if i > start and filled + size > slice_bytes:
            yield batch.slice(start, i - start), [t or b"" for t in texts.slice(start, i - start).to_pylist()]
            start, filled = i, 0
        filled += size
    if start < len(texts):
        yield batch.slice(start), [t or b"" for t in texts.slice(start).to_pylist()]


def map_texts(rows: DataFrame, schema: str, compute: Callable[[list[bytes]], list[pa.Array]],
              text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add columns computed from the text of each row, keeping the other columns.

    ``compute`` gets the UTF-8 texts of some rows (null as empty) and returns one array
    for each column of ``schema``. Columns of the input with the new names are replaced.
    """
    bounded_batches(rows.sparkSession)
    new = StructType.fromDDL(schema)
    replaced = {f.name.lower() for f in new}
    kept = [c for c in rows.columns if c.lower() not in replaced and (keep_text or c.lower() != text)]
    source = rows.select(*[F.col(f"`{c}`") for c in kept], F.col(text).cast("string").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in row_slices(batch, "_text"):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *compute(texts)], [*kept, *new.names])

    return source.mapInArrow(run, StructType([*source.schema.fields[:-1], *new.fields]))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range of ``data``; ``starts`` must ascend.

    Works through the buffer in pieces, which bounds the memory for very long texts.
    """
    pieces, first = [np.zeros(0, np.uint64)], 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE_BYTES)))
        low, high = int(starts[first]), int(ends[first:last].max())
        piece = data[low:high]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[piece] * _power_table(_BASE, len(piece)), out=sums[1:])
        begin = starts[first:last] - low
        pieces.append(mix((sums[ends[first:last] - low] - sums[begin]) * _power_table(_INVERSE, len(piece) + 1)[begin]))
        first = last
    return np.concatenate(pieces)


def word_bounds(data: np.ndarray, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word of a buffer that ends in a separator."""
    inside = ~separators[data]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        change = np.concatenate(([0], change))
    return change[0::2], change[1::2]


def join_texts(texts: list[bytes], lower: bool = False) -> np.ndarray:
    """The bytes of all texts, each followed by a line feed; A to Z lowered on request."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    return _LOWER[data] if lower else data


def text_offsets(texts: list[bytes]) -> np.ndarray:
    """Where each text begins in the joined buffer, and the buffer's end."""
    return np.cumsum([0, *(len(t) + 1 for t in texts)])


def hash_words(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and where each text's words begin.

    Returns ``(hashes, offsets)`` with ``len(texts) + 1`` offsets: the words of text
    ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``.
    """
    data = join_texts(texts, lower)
    starts, ends = word_bounds(data)
    hashes = hash_spans(data, starts, ends)
    return hashes, np.searchsorted(starts, text_offsets(texts))


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words (empty if there are fewer)."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = words[:count].copy()
    for i in range(1, length):
        total *= _BASE
        total += words[i:count + i]
    return mix(total)


class RangeHash:
    """Hashes of arbitrary word ranges of one text in constant time each."""

    def __init__(self, words: np.ndarray):
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * _power_table(_BASE, len(words)), out=self.sums[1:])
        self.inverse = _power_table(_INVERSE, len(words) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def as_long(values: np.ndarray) -> pa.Array:
    """64-bit hashes as a Spark ``long`` column."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
