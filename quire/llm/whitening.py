"""Whitening of vectors: centred, turned to their principal components and scaled to unit variance.

A covariance matrix squares the spread between wide and narrow directions, and with it the
rounding errors. So the centred rows are made orthogonal instead, by shifted CholeskyQR: each pass adds
up a Gram matrix over all rows, and its triangular factor is solved out of the rows in the next
pass. The composed factors have the components of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.common import bounded_batches, stored

#: Most passes over the rows. Two make well-spread rows orthogonal; each further one reaches directions about a million times narrower.
PASSES = 6
#: Directions narrower than this share of the widest one hold only rounding errors.
NARROWEST = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What was learned from the ``n`` distinct vectors, whose entries add up to ``sums``.

    ``directions`` holds the components as rows, widest first, with their ``variances`` and their
    share of the whole variance, ``explained``. ``identity_error`` is the largest entry by which the covariance of the whitened
    vectors, measured in a pass of its own, differs from the identity matrix.
    """
    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return _centred(rows, self.n, self.sums)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean. The whole part of the mean goes first, so that whole numbers lose no digits."""
    whole = sums // n
    return (rows - whole).astype(np.float64) - (sums - whole * n) / n


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, None
    for batch in batches:
        rows = _matrix(batch.column(0))
        if len(rows):
            n, total = n + len(rows), rows.sum(axis=0) + (0 if total is None else total)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array([n] * len(total), pa.int64()), pa.array(total)],
                                         ["place", "n", "total"])


def _gram(turned):
    """Partial Gram matrices of the rows that ``turned`` makes of a batch."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = turned(_matrix(batch.column(0)))
                total = total + rows.T @ rows
        if np.ndim(total):
            yield _lines(dict(enumerate(total)))
    return of


def _add_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for place, line in zip(batch.column(0).to_pylist(), _matrix(batch.column(1))):
            total[place] = total.get(place, 0) + line
    yield _lines(total)


def _lines(total: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.list_(pa.float64()))], ["place", "line"])


def _gram_matrix(rows: DataFrame, turned) -> np.ndarray:
    """The Gram matrix over all rows. Parts are added up in tasks, line by line; only the sum comes to the driver."""
    schema = "place int, line array<double>"
    lines = rows.mapInArrow(_gram(turned), schema).repartition("place").mapInArrow(_add_lines, schema).collect()
    return np.array([line for _, line in sorted(lines)])


def _factor(gram: np.ndarray) -> np.ndarray:
    """Upper triangular factor of a Gram matrix, shifted until it exists."""
    shift = 100 * len(gram) * np.finfo(np.float64).eps * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 100


def sound_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is neither null nor empty nor holds null or non-finite entries, and is as long as most are."""
    finite = "" if dict(vectors.dtypes)["embedding"] == "array<bigint>" else " AND NOT isnan(x) AND abs(x) < double('Infinity')"
    sound = vectors.where(f"size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL{finite})")
    usual = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return sound.where(F.size("embedding") == (usual["size"] if usual else 0))


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn the widest ``components`` of the distinct vectors in ``embedding``, an array of doubles or longs; see ``sound_vectors`` for those left out.

    Sums of longs are exact. Fewer components come back if the vectors spread in fewer directions, and None if
    they don't spread at all. Memory is bounded by the square of the vector length.
    """
    bounded_batches(vectors.sparkSession)
    rows = stored(vectors.select("embedding").distinct(), "whitening-vectors")
    kind = rows.schema["embedding"].dataType.elementType.simpleString()
    found = (rows.mapInArrow(_sums, f"place int, n bigint, total {kind}").groupBy("place").agg(F.sum("n"), F.sum("total")).orderBy("place").collect())
    if not found:
        return None
    n, sums = found[0][1], np.array([r[2] for r in found])
    factors: list[np.ndarray] = []

    def orthogonal(batch: np.ndarray) -> np.ndarray:
        batch = _centred(batch, n, sums)
        for factor in factors:
            batch = np.linalg.solve(factor.T, batch.T).T
        return batch

    gram = spread = _gram_matrix(rows, orthogonal)
    if not np.trace(gram) > 0:
        return None
    composed = np.eye(len(gram))
    for _ in range(PASSES):
        factors.append(_factor(gram))
        composed = factors[-1] @ composed
        gram = _gram_matrix(rows, orthogonal)
        if np.abs(gram - np.eye(len(gram))).max() < 1e-11:
            break
    # What the last pass left of the Gram matrix belongs to the factors, also where rows have no spread at all.
    left, turn = np.linalg.eigh(gram)
    _, widths, directions = np.linalg.svd(np.sqrt(left.clip(0))[:, None] * turn.T @ composed)
    kept = min(components, int((widths > NARROWEST * widths[0]).sum()))
    directions = directions[:kept] * np.sign(directions[np.arange(kept), np.abs(directions[:kept]).argmax(axis=1)])[:, None]
    variances = widths[:kept] ** 2 / n
    scaled = directions.T / np.sqrt(variances)
    error = np.abs(_gram_matrix(rows, lambda batch: _centred(batch, n, sums) @ scaled) / n - np.eye(kept)).max()
    return Whitening(n, sums, directions, variances, variances * n / np.trace(spread), float(error))


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vec_id, component, whitened`` for each row of ``vec_id, embedding`` and component, counted from 1."""
    bounded_batches(vectors.sparkSession)
    scaled = fit.directions.T / np.sqrt(fit.variances)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = fit.centred(_matrix(batch.column(1))) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.arange(len(found)).repeat(found.shape[1]))),
                     pa.array(np.tile(np.arange(1, found.shape[1] + 1, dtype=np.int32), len(found))), pa.array(found.ravel())], ["vec_id", "component", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(of, f"vec_id {kind}, component int, whitened double")
