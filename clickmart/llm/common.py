"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, folds: int) -> Column:
    """True for rows kept out of learning: CRC-32 of the key's text divisible by `folds`."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0, F.lit(False))


def summed(vectors: DataFrame, parts: int = 16) -> np.ndarray | None:
    """The sum of a column of equally long vectors of doubles, held as binary.

    A few tasks add up what all others found, so the driver gets at most `parts`
    vectors; None without rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for one in batch.column(0).to_pylist():
                total = np.frombuffer(one).copy() if total is None else total + np.frombuffer(one)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    found = vectors.toDF("total").repartition(parts).mapInArrow(add, "total binary").collect()
    return np.sum([np.frombuffer(r.total) for r in found], axis=0) if found else None
