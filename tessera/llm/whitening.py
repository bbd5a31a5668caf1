"""Whiten embeddings: project them on the main directions of their covariance, each scaled
to unit variance.

Spark sums the covariance in whole numbers, so it does not depend on the order of rows.  Its
eigenvectors are found in single precision and then corrected in higher precision by
iterations that consist of matrix products.  Eigenvalues too close to be told apart at some
step form a cluster, which is solved as a small problem of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.integer_vectors import scaled_integers
from tessera.session import fresh_dir, read_table
from tessera.sources.tables import write_table

#: An eigenvalue below this share of the total variance counts as none.
_NOTHING = 1e-15


def _clusters(values: np.ndarray, least_gap: float) -> list[np.ndarray]:
    """Positions of neighbouring values that are at most ``least_gap`` apart, two or more."""
    order = np.argsort(values)
    runs = np.split(order, np.flatnonzero(np.diff(values[order]) > least_gap) + 1)
    return [run for run in runs if len(run) > 1]


def precise_eigenvectors(matrix: np.ndarray, max_steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of a symmetric matrix.

    Starts from single-precision vectors.  Each step measures how far they are from
    orthonormal and from diagonalising the matrix and removes both errors to first order, so
    correct digits double.  Equal eigenvalues get some orthonormal basis of their space.
    """
    matrix = np.asarray(matrix, np.longdouble)
    size = float(np.abs(matrix).max(initial=0)) or 1.0
    a, one = matrix / size, np.eye(len(matrix), dtype=np.longdouble)
    vectors = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(max_steps):
        skew, seen = one - vectors.T @ vectors, vectors.T @ a @ vectors
        values = np.diag(seen) / (1 - np.diag(skew))
        error = np.linalg.norm((seen - np.diag(values)).astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(skew.astype(float))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > 2 * error
        # Half of the step mends lengths and angles; the other half only turns.
        mixed = np.where(apart, (seen + seen.T) / 2 + (values[None, :] + values[:, None]) / 2 * skew, 0)
        vectors = vectors + vectors @ (skew / 2 + mixed / np.where(apart, gaps, 1))
        settled = max(np.abs(mixed).max(initial=0), np.abs(skew).max(initial=0)) < 1e-17
        for own in _clusters(values, 2 * error):
            part, centre = vectors[:, own], values[own].mean()
            small = part.T @ (a @ part - centre * part)  # without the centre, so that small differences keep their digits
            if np.abs(small - np.diag(np.diag(small))).max() > 1e-18:  # else they are equal for all that can be told
                vectors[:, own] = part @ np.linalg.eigh((small / np.abs(small).max()).astype(float))[1]
                settled = False
        if settled:
            break
    values = np.diag(vectors.T @ a @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    signs = np.sign(np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], axis=0)) if len(a) else 1
    return values[order] * size, vectors * signs


@dataclass
class Whitening:
    """What maps vectors of one length: the fit list's size and sums, split into a whole
    ``centre`` and the ``rest`` of ``n * mean``, and the chosen directions."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    explained: list[float | None]
    identity_error: float = 0.0

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre) - self.rest / self.n) @ self.directions

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """The squared length of ``n * x - sums``, exactly."""
        off, n = x - self.centre, self.n
        fits = float(np.abs(off).max(initial=0)) * float(np.abs(self.rest).sum()) < 2.0**62
        mixed = off @ self.rest if fits else off.astype(object) @ self.rest.astype(object)
        rest = sum(int(r) ** 2 for r in self.rest)
        return n * n * (off * off).sum(axis=1).astype(object) - 2 * n * mixed.astype(object) + rest


def _by_length(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors of a batch as one matrix for each length, with their rows' positions."""
    lists = batch.column(column)
    lengths, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy().astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length, values[starts[rows][:, None] + np.arange(length)], rows


def _summed(fit: DataFrame, measure: Callable[[int, np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """The sum over all vectors, for each length, of a small matrix that ``measure`` finds
    for some of them.  Each task sends one matrix for each length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, x, _ in _by_length(batch, 0):
                totals[length] = totals.get(length, 0) + measure(length, x)
        for length, total in totals.items():
            i, j = np.indices(total.shape)
            columns = [np.full(total.size, length), i.ravel(), j.ravel(), total.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["dims", "i", "j", "total"])

    found = fit.mapInArrow(add, f"dims long, i long, j long, total {kind}").groupBy("dims", "i", "j").agg(F.sum("total").alias("total"))
    cells: dict[int, list] = {}
    for row in found.collect():  # as many as a covariance has entries
        cells.setdefault(row["dims"], []).append((row["i"], row["j"], row["total"]))
    sums = {}
    for length, own in cells.items():
        i, j, total = zip(*own, strict=True)
        sums[length] = np.zeros((max(i) + 1, max(j) + 1), np.int64 if kind == "long" else np.float64)
        sums[length][i, j] = total
    return sums


def fit_whitening(fit: DataFrame, components: int) -> dict[int, Whitening]:
    """Fit on a stored table of distinct whole-number vectors; one fit for each length."""
    ones = _summed(fit, lambda _, x: np.append(x.sum(axis=0), len(x))[None], "long")
    n = {length: int(s[0, -1]) for length, s in ones.items()}
    centres = {length: np.rint(s[0, :-1] / n[length]).astype(np.int64) for length, s in ones.items()}

    def products(length: int, x: np.ndarray) -> np.ndarray:
        off = (x - centres[length]).astype(float)  # products of small whole numbers stay exact
        return (off.T @ off).astype(np.int64)

    fits = {}
    for length, total in _summed(fit, products, "long").items():
        rest = ones[length][0, :-1] - n[length] * centres[length]
        shift = rest.astype(np.longdouble) / n[length]
        covariance = total.astype(np.longdouble) / n[length] - np.outer(shift, shift)
        values, vectors = precise_eigenvectors(covariance)
        values, vectors, trace = values[:components], vectors[:, :components], np.trace(covariance)
        some = values > _NOTHING * trace
        directions = np.where(some, vectors / np.sqrt(np.where(some, values, 1)), np.nan).astype(float)
        explained = [float(v / trace) if trace else None for v in values]
        fits[length] = Whitening(n[length], centres[length], rest, directions, explained)

    def spread(length: int, x: np.ndarray) -> np.ndarray:
        found = np.column_stack([np.nan_to_num(fits[length].whitened(x)), np.ones(len(x))])
        return found.T @ found

    for length, total in _summed(fit, spread, "double").items():
        mean, some = total[:-1, -1] / n[length], ~np.isnan(fits[length].directions[0])
        off = total[:-1, :-1] / n[length] - np.outer(mean, mean) - np.eye(len(mean))
        fits[length].identity_error = float(np.abs(off[np.ix_(some, some)]).max(initial=0))
    return fits


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector, a row for each of its first ``components``.

    Components c become ``x = floor(scale * c)``.  The fit counts each distinct x vector once,
    so copies have no weight.  Returns ``id``, ``component`` (from 1, by falling variance),
    ``n`` (vectors in the fit), ``deviation`` (squared length of ``n * x`` minus the fit's
    sums, exact), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened fit is from the identity).

    Vectors that are null or hold a null or non-finite component have no rows.  Those of
    another length have a fit of their own, and empty ones no components.  Where a component
    has no variance ``whitened`` is null.  Repeated rows and ids keep their own rows; an empty
    table gives none.  Only the named columns are read.  The driver holds matrices of the
    vectors' length, whatever the number of vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id).alias("id"), scaled_integers(F.col(vector), scale).alias("x")).where("size(x) > 0")
    fits = fit_whitening(write_table(rows.select("x").distinct(), fresh_dir(spark, "whitening")), components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, x, at in _by_length(batch, 1):
                own = fits[length]
                many = own.directions.shape[1]
                deviations = pa.array(own.deviations(x).tolist(), pa.decimal128(38, 0))
                each = pa.array(np.repeat(np.arange(len(x)), many))
                columns = [
                    batch.column(0).take(pa.array(at)).take(each),
                    pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), own.n)),
                    deviations.take(each),
                    pa.array(own.whitened(x).ravel(), from_pandas=True),  # NaN is null
                    pa.array(own.explained * len(x), pa.float64()),
                    pa.array(np.full(len(each), own.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return rows.mapInArrow(project, schema).withColumnRenamed("id", id)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of all embeddings.  A deviation that does not fit 64
    bits is null."""
    found = whiten(read_table(spark, tables_dir, "embeddings"), components=4)
    return found.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
