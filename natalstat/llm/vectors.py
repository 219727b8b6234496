"""Shared helpers for columns of embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for a vector that is not null, not empty and holds finite numbers only."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def common_length(df: DataFrame, vector: str) -> int:
    """The length that most vectors have, the greater one on a tie; 0 without vectors."""
    sizes = df.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    found = sizes.first()
    return found["size"] if found else 0


def whole_steps(vector: str, steps: int, origin: int = 0, largest: int = 1 << 40) -> Column:
    """The vector in whole numbers: steps to a unit, rounded down, plus origin.

    Whole numbers can be summed in any order with the same result. Entries beyond largest steps become that many.
    """
    most = F.lit(float(largest))
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * steps, most), -most)) + F.lit(origin).cast("long"))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length, none of them null, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
