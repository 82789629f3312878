"""Whitening of embeddings: each vector's position along the strongest principal components, in units of their spread.

Vectors are first put on a grid of whole numbers, so that sums over the table are exact. The
components are eigenvectors of the covariance matrix, which is never formed: the solver only needs
its products with a few directions, and each of those is one pass over the table in which every
task centres its rows, multiplies them and returns one small matrix.

The solver is a block Jacobi-Davidson method. Rayleigh-Ritz on a growing subspace proposes
components; for those whose residual is not yet at the limit of double precision, a correction
orthogonal to all proposals is found by a few steps of MINRES and joins the subspace. Finished
components are locked and kept out of everything that follows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemaflow.session import new_work_folder

#: Grid points in one unit of an embedding, and the number of the point at zero.
GRID, ZERO = 64, 1_000_000

#: Steps of MINRES for each correction, and directions in the subspace for each component before it is cut back.
INNER_STEPS = 5
SUBSPACE = 5
#: Components sought beyond those asked for, so that none of similar strength is missed.
SPARE = 2
#: Largest residual of a finished component, as a share of the strongest one's variance.
PRECISION = 64 * np.finfo(float).eps
#: Rounds after which a solver that makes no progress gives up.
ROUNDS = 200


def is_usable(vector: Column) -> Column:
    """Whether a vector is there, holds something and only finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _rows(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


class Spread:
    """The distinct grid vectors of a table: their number, their sums by dimension, and sums over them."""

    def __init__(self, points: DataFrame):
        """``points`` has one column ``x`` of equally long lists, and is read once in every pass."""
        self.points = points

        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, sums = 0, 0
            for batch in batches:
                if len(batch):
                    count, sums = count + len(batch), sums + _rows(batch.column("x")).sum(axis=0)
            if count:
                yield pa.record_batch([np.arange(len(sums)), np.full(len(sums), count), sums], ["dimension", "n", "total"])

        found = points.mapInArrow(totals, "dimension long, n long, total long").groupBy("dimension").agg(F.sum("n"), F.sum("total"))
        rows = sorted(found.collect())  # one row for each dimension
        self.n = rows[0][1] if rows else 0
        self.totals = np.array([r[2] for r in rows], np.int64)

    def mean(self, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The mean over all points of a matrix that ``terms`` returns, summed up, for a block of centred points."""
        n, totals = self.n, self.totals

        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = None
            for batch in batches:
                if len(batch):
                    found = terms((n * _rows(batch.column("x")) - totals) / n)
                    part = found if part is None else part + found
            if part is not None:
                row, column = np.indices(part.shape)
                yield pa.record_batch([row.ravel(), column.ravel(), part.ravel()], ["row", "column", "value"])

        sums = self.points.mapInArrow(parts, "row long, column long, value double").groupBy("row", "column").agg(F.sum("value"))
        cells = np.array(sums.collect())  # as many as the matrix has
        matrix = np.zeros((int(cells[:, 0].max()) + 1, int(cells[:, 1].max()) + 1))
        matrix[cells[:, 0].astype(int), cells[:, 1].astype(int)] = cells[:, 2] / n
        return matrix

    def product(self, directions: np.ndarray) -> np.ndarray:
        """The covariance matrix times some directions, in one pass over the points."""
        return self.mean(lambda centred: centred.T @ (centred @ directions))


def orthonormal(new: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Directions that span ``new`` without what lies in ``others``; those with nothing left are dropped."""
    fixed = np.hstack([np.zeros((len(new), 0)), *others])
    kept = []
    for column in new.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - fixed @ (fixed.T @ column)
            column = column / max(np.linalg.norm(column), 1e-300) if np.linalg.norm(column) > 1e-10 * size else column * 0
            size = 1
        if column.any():
            kept.append(column)
            fixed = np.column_stack([fixed, column])
    return np.array(kept).T.reshape(len(new), -1)


def minres(product: Callable[[np.ndarray], np.ndarray], sides: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems with one matrix each, a column for each right side."""
    size = np.linalg.norm(sides, axis=0)
    size = np.where(size > 0, size, 1)
    before, now, left, between = np.zeros_like(sides), sides / size, size, np.zeros(sides.shape[1])
    cosines, sines = [np.ones_like(size)] * 2, [np.zeros_like(size)] * 2
    ways, found = [np.zeros_like(sides)] * 2, np.zeros_like(sides)
    for _ in range(steps):
        after = product(now)
        along = (now * after).sum(axis=0)
        after = after - along * now - between * before
        next_between = np.linalg.norm(after, axis=0)
        # Two earlier rotations act on the new column of the tridiagonal matrix, a third one clears what lies below it.
        reach = cosines[1] * along - cosines[0] * sines[1] * between
        length = np.maximum(np.hypot(reach, next_between), 1e-300)
        way = now - sines[0] * between * ways[0] - (sines[1] * along + cosines[0] * cosines[1] * between) * ways[1]
        ways = [ways[1], way / length]
        cosines, sines = [cosines[1], reach / length], [sines[1], next_between / length]
        found = found + cosines[1] * left * ways[1]
        left = -sines[1] * left
        before, now, between = now, after / np.maximum(next_between, 1e-300), next_between
    return found


def principal_components(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix with no negative ones, falling, and their unit eigenvectors.

    ``product`` multiplies the matrix with the columns it is given; ``size`` is the matrix's dimension.
    """
    wanted = min(count + SPARE, size)
    locked, values = np.zeros((size, 0)), []
    basis = orthonormal(np.random.default_rng(0).normal(size=(size, wanted)))
    image = product(basis)
    for _ in range(ROUNDS):
        small = basis.T @ image
        ritz, turns = np.linalg.eigh((small + small.T) / 2)
        ritz, turns = ritz[::-1], turns[:, ::-1]
        basis, image = basis @ turns, image @ turns
        missing = min(wanted - len(values), len(ritz))
        residual = image[:, :missing] - basis[:, :missing] * ritz[:missing]
        residual -= locked @ (locked.T @ residual)
        top = max([*values, ritz[0]])
        done = np.linalg.norm(residual, axis=0) <= PRECISION * max(top, 0)
        first = int(np.argmin(done)) if not done.all() else missing
        locked, values = np.hstack([locked, basis[:, :first]]), [*values, *ritz[:first]]
        basis, image, ritz, residual = basis[:, first:], image[:, first:], ritz[first:], residual[:, first:]
        if len(values) >= wanted:
            order = np.argsort(values)[::-1][:count]
            return np.array(values)[order], locked[:, order]
        proposals = np.hstack([locked, basis[:, : missing - first]])
        shifts, open_ = ritz[: missing - first], ~done[first:]

        def outside(columns: np.ndarray) -> np.ndarray:
            return columns - proposals @ (proposals.T @ columns)

        corrections = minres(
            lambda columns: outside(product(columns) - columns * shifts[open_]), -outside(residual[:, open_]), INNER_STEPS
        )
        if basis.shape[1] > SUBSPACE * wanted:
            basis, image = basis[:, : 2 * wanted], image[:, : 2 * wanted]
        new = orthonormal(np.hstack([corrections, residual[:, open_]])[:, : size - basis.shape[1] - locked.shape[1]], locked, basis)
        if new.shape[1]:
            basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
        else:
            basis = orthonormal(basis, locked)
            image = product(basis)
    raise RuntimeError("the principal components did not settle")


def whiten(vectors: DataFrame, count: int = 16, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per vector and component its whitened coordinate, with figures of the fit.

    Returns (``id_column``, component, n, deviation, whitened, explained, identity_error). Components are
    numbered from 1 by falling variance, up to ``count``; those without variance are left out. They are
    fitted to the distinct grid vectors, ``n`` of them. ``deviation`` is the squared distance from their
    mean, times n squared, exactly (null beyond 64 bits). ``explained`` is the component's share of the
    whole variance, ``identity_error`` how far the whitened fit is from unit covariance.

    Vectors that are null, empty or hold null or non-finite numbers take no part, and neither do
    those shorter than the longest one. Repeated rows are returned each. Other columns are ignored.
    With fewer than two different vectors there are no components and no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))
    rows = rows.where(is_usable(F.col("vector")))
    longest = rows.agg(F.max(F.size("vector"))).first()[0]
    rows = rows.where(F.size("vector") == (longest or 0)).select(
        "id", F.transform("vector", lambda c: F.floor(c * GRID) + F.lit(ZERO)).alias("x")
    )
    # Written once, as the solver passes over the points many times.
    folder = new_work_folder(spark, "grid-points")
    rows.select("x").distinct().write.parquet(folder)
    spread = Spread(spark.read.schema("x array<long>").parquet(folder))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if spread.n < 2:
        return spark.createDataFrame([], schema)

    variances, components = principal_components(spread.product, longest, count)
    whole = spread.mean(lambda centred: np.array([[(centred**2).sum()]]))[0, 0]
    present = variances > 1e-12 * variances[0]
    variances, axes = variances[present], components[:, present] / np.sqrt(variances[present])
    moments = spread.mean(lambda centred: np.vstack([(centred @ axes).T @ (centred @ axes), (centred @ axes).sum(axis=0)]))
    error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(variances))).max())
    n, totals, explained = spread.n, spread.totals, variances / whole

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            if not len(batch):
                continue
            offsets = n * _rows(batch.column("x")) - totals
            fits = (offsets.astype(float) ** 2).sum(axis=1) < 2.0**63
            each = np.repeat(np.arange(len(batch)), k)
            yield pa.record_batch(
                [
                    batch.column("id").take(pa.array(each)),
                    np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch)),
                    np.full(len(each), n),
                    pa.array((offsets**2).sum(axis=1)[each], mask=~fits[each]),
                    (offsets / n @ axes).ravel(),
                    np.tile(explained, len(batch)),
                    np.full(len(each), error),
                ],
                [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(whitened, schema)
