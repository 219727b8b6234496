"""Whitening of embeddings: projection on the main components of their covariance, each scaled to variance 1.

Three passes over the vectors, none of which moves them: counts and sums, products of the centred vectors, and
the covariance of what comes out, as a check. Every task sends the sums of its rows only. The matrix of
covariances, as large as the square of a vector's length, is taken apart on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstat.llm.eigen import leading
from natalstat.llm.vectors import common_length, matrix

#: Components with less than this part of the whole variance are rounding errors.
LEAST = 1e-12


@dataclass
class Whitening:
    """Mean (whole part and rest), and the components with their variances, of count vectors."""

    count: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors less their mean, without the error of a difference of large numbers."""
        whole, rest = np.array([divmod(s, self.count) for s in self.sums], np.int64).T
        return (vectors - whole) - rest / self.count

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.variances))

    def deviation(self, vectors: np.ndarray) -> np.ma.MaskedArray:
        """Squared distance from the mean times the square of count: a whole number, masked beyond 64 bits."""
        rough = self.count**2 * (self.centred(vectors) ** 2).sum(axis=1)
        sums = np.array([s % 2**64 for s in self.sums], np.uint64).astype(np.int64)
        with np.errstate(over="ignore"):  # what goes over the top comes back in the sum
            exact = ((self.count * vectors - sums) ** 2).sum(axis=1)
        return np.ma.masked_array(exact, rough > 2.0**63 * (1 - 1e-9))


def _products(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Mean of the products of every two of width values of a vector, and last of the values alone."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            found = values(matrix(batch.column(0)))
            found = np.column_stack([found, np.ones(len(found))])
            total += found.T @ found
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    parts = vectors.mapInArrow(sums, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    found = parts.toArrow().sort_by("place")["total"].to_numpy().reshape(width + 1, width + 1)
    return found / found[-1, -1]


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit to the one column of vectors, arrays of whole numbers of one length; None without any."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = matrix(batch.column(0)).sum(axis=0)
                yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), batch.num_rows))], ["place", "total", "rows"])

    parts = vectors.mapInArrow(sums, "place long, total long, rows long").groupBy("place")
    found = parts.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("rows").alias("rows")).orderBy("place").collect()
    if not found:
        return None
    model = Whitening(found[0]["rows"], [int(r["total"]) for r in found], np.zeros(0), np.zeros((len(found), 0)), 0.0)
    covariance = _products(vectors, model.centred, len(found))[:-1, :-1]
    model.total = float(np.trace(covariance))
    variances, turned = leading(covariance, components)
    kept = variances > LEAST * model.total
    model.variances, model.components = variances[kept], turned[:, kept]
    return model


RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(df: DataFrame, key: str, vector: str, components: int = 32) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance, with the key and:

    n, the number of vectors; deviation, the squared distance from their mean times n squared, exact, or null
    beyond 64 bits; whitened, the projection; explained, the component's share of the whole variance; and
    identity_error, the largest entry by which the covariance of all that was whitened misses the identity.

    The vectors are arrays of whole numbers without nulls. Null vectors and those of another length than most
    are left out. Components without variance are left out too, so equal vectors have no rows. Repeated keys
    and further columns do not matter.
    """
    rows = df.where(F.col(vector).isNotNull()).select(F.col(key), F.col(vector))
    length = common_length(rows, vector)
    rows = rows.where(F.size(vector) == length)
    model = fit(rows.select(vector), components) if length else None
    width = len(model.variances) if model else 0
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, {RESULT}"
    if not width:
        return df.sparkSession.createDataFrame([], schema)
    found = _products(rows.select(vector), model.whitened, width)
    error = float(np.abs(found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1]) - np.eye(width)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1))
            deviation = model.deviation(vectors)
            each = np.repeat(np.arange(len(vectors)), width)
            columns = {
                key: batch.column(0).take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(vectors))),
                "n": pa.array(np.full(len(each), model.count)),
                "deviation": pa.array(deviation.data[each], mask=np.ma.getmaskarray(deviation)[each]),
                "whitened": pa.array(model.whitened(vectors).ravel()),
                "explained": pa.array(np.tile(model.variances / model.total, len(vectors))),
                "identity_error": pa.array(np.full(len(each), error)),
            }
            yield pa.record_batch(columns)

    return rows.mapInArrow(project, schema)
