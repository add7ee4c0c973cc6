"""Vectors as whole numbers, so that scores and distances are exact and rank alike everywhere."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A component x becomes the whole number floor(STEPS * x).
STEPS = 256
#: Components from this size on don't fit: products of whole vectors have to stay within 64 bits.
LARGEST = 2.0 ** 16


def usable_vectors(rows: DataFrame, *columns: str) -> DataFrame:
    """vec_id, ``columns`` and embedding of the rows that can be compared.

    Left out are rows without an id, and vectors that are null or hold a null, a non-finite
    number or one of ``LARGEST`` or more in size.
    """
    numbers = F.col("embedding").cast("array<double>")
    return (rows.select(F.col("vec_id").cast("long"), *columns, numbers.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
                   & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))))


def whole_numbers(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors of equal ``length`` as the rows of a matrix of whole numbers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(values * STEPS).astype(np.int64).reshape(len(vectors), length)
