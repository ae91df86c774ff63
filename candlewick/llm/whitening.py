"""Whitening of integer vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that only the cluster holds.  Every step
multiplies it by one direction, ``Xv``, and the result by its transpose, both in one pass
over the rows.  The driver keeps a few short vectors, makes each new one orthogonal to all
earlier ones, and collects the factors in a small bidiagonal matrix.  The singular vectors
of that matrix give the components, its singular values their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.common import read_table, stored
from candlewick.llm.vectors import finite, matrix, of_common_length

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
LARGEST = 2**40  # of a scaled entry; beyond it an entry counts as this large
LONG_MAX = 2**63 - 1
NEGLIGIBLE = 1e-12  # a deviation this small against the largest one is rounding noise


@dataclass
class Whitening:
    """``n`` points with exact ``sums`` per dimension; unit ``components`` in columns with the
    variance along each, the ``total`` variance, and how far whitened points are from having
    the identity as their covariance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float = 0.0
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows minus the mean, without rounding the mean first."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], np.int64).T
        return (x - whole) - rest / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Per row the exact sum of ``(n * x - sum) ** 2``; None where a long cannot hold it."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], np.int64).T
        offsets = x - whole
        largest = int(np.abs(offsets).max(initial=0)) * self.n + self.n
        exact = np.int64 if largest**2 * x.shape[1] <= LONG_MAX else object
        values = ((offsets.astype(exact) * self.n - rest.astype(exact)) ** 2).sum(axis=1)
        return [int(v) if v <= LONG_MAX else None for v in values]


def fixed_point(vector: Column) -> Column:
    """Each entry in steps of 1/64, as a long with an offset that keeps usual entries positive."""
    def entry(x: Column) -> Column:
        return F.floor(F.greatest(F.least(SCALE * x, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))) + OFFSET

    return F.transform(vector, entry)


def blocks(points: DataFrame) -> DataFrame:
    """The vectors ``points.x`` as matrices in bytes, which every pass over them reads faster."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch["x"])
                yield pa.RecordBatch.from_pydict({"rows": pa.array([len(x)], pa.int32()), "block": [x.tobytes()]})

    return points.select("x").mapInArrow(run, "rows int, block binary")


def summed(packed: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(rows)`` over all blocks.

    Every task sends one small array, and they are added in the order of the tasks, so a
    repeated run gives the same digits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows, block in zip(batch["rows"].to_pylist(), batch["block"]):
                value = part(np.frombuffer(block.as_buffer(), np.int64).reshape(rows, -1))
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()], "type": [total.dtype.str]})

    rows = packed.mapInArrow(run, "total binary, type string").collect()
    return sum(np.frombuffer(r.total, r.type) for r in rows)


def orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its parts along ``basis``; a second round removes what rounding left."""
    for _ in range(2 if basis else 0):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def right_singular(multiply: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int,
                   wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X and their right singular vectors, in columns.

    ``multiply(z)`` gives the squared length of ``Xz`` and the vector ``XᵀXz``.  A left
    vector is as long as X has rows, so each is kept as the short ``w`` with ``u = Xw``,
    and ``Xᵀu`` tells how far a new one leans on it.  It ends when the wanted vectors are
    exact to rounding, after ``width`` steps at the latest.
    """
    draw = np.random.default_rng(1)
    v = draw.normal(size=width)
    v /= np.linalg.norm(v)
    rights, lefts, backs, diagonal, above = [], [], [], [], []
    while True:
        z = v - sum((back @ v) * w for back, w in zip(backs, lefts))
        square, back = multiply(z)
        alpha = np.sqrt(square)
        rights.append(v)
        diagonal.append(alpha)
        if alpha > NEGLIGIBLE * max(diagonal):
            lefts.append(z / alpha)
            backs.append(back / alpha)
            rest = orthogonal(back / alpha - alpha * v, rights)
        else:
            rest = np.zeros(width)
        beta = np.linalg.norm(rest)
        bidiagonal = np.diag(diagonal) + np.diag(above, 1)
        turned, values, mixed = np.linalg.svd(bidiagonal)
        settled = len(rights) > wanted and (beta * np.abs(turned[-1, :wanted]) <= 1e-15 * values[0]).all() and beta > 0
        if len(rights) == width or settled:
            return values[:wanted], np.array(rights).T @ mixed[:wanted].T
        if beta <= NEGLIGIBLE * max(diagonal):  # X maps no further: go on in a new direction
            beta, rest = 0.0, orthogonal(draw.normal(size=width), rights)
        above.append(beta)
        v = rest / np.linalg.norm(rest)


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of ``points(x)``; None when all points are equal or there are none."""
    packed = stored(blocks(points), "vector-blocks")
    totals = summed(packed, lambda x: np.append(x.sum(axis=0), len(x)))
    if not np.any(totals):
        return None
    *sums, n = totals.tolist()
    model = Whitening(n, sums, np.empty(0), np.empty(0))

    def multiply(z: np.ndarray) -> tuple[float, np.ndarray]:
        def part(x: np.ndarray) -> np.ndarray:
            rows = model.centred(x)
            along = rows @ z
            return np.append(rows.T @ along, along @ along)

        *back, square = summed(packed, part)
        return square, np.array(back)

    values, vectors = right_singular(multiply, len(sums), min(components, len(sums)))
    real = values > NEGLIGIBLE**0.5 * values[0] if values[0] > 0 else values > 0
    if not real.any():
        return None
    model.components, model.variances = vectors[:, real], values[real] ** 2 / n

    def spread(x: np.ndarray) -> np.ndarray:
        white = model.whitened(x)
        return np.append((white.T @ white).ravel(), (model.centred(x) ** 2).sum())

    *products, square = summed(packed, spread)
    model.total = square / n
    model.identity_error = float(np.abs(np.array(products) / n - np.eye(real.sum()).ravel()).max())
    return model


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of ``vectors(vec_id, x)``, one row per vector and component.

    ``x`` is an array of longs.  The mean, the components and all variances are those of the
    distinct vectors, so copies weigh nothing.  Columns: ``vec_id, component`` (from 1, by
    falling variance), ``n`` (distinct vectors), ``deviation`` (sum of ``(n * x - sum)²``;
    null beyond a long), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error``.

    Rows whose ``x`` is null or has another length than most are left out; null and repeated
    ids are kept as they are.  There are fewer components when the vectors span fewer
    dimensions, and no rows at all when no two vectors differ.  Other columns are ignored.
    """
    rows = of_common_length(vectors.select("vec_id", "x"), "x")
    model = fit(rows.select("x").distinct(), components)
    result = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if model is None:
        return vectors.sparkSession.createDataFrame([], result)
    found = len(model.variances)
    explained = model.variances / model.total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch["x"])
            row = np.repeat(np.arange(len(x)), found)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(row)),
                "component": pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(row), model.n)),
                "deviation": pa.array(model.deviation(x), pa.int64()).take(pa.array(row)),
                "whitened": pa.array(model.whitened(x).ravel()),
                "explained": pa.array(np.tile(explained, len(x))),
                "identity_error": pa.array(np.full(len(row), model.identity_error))})

    return rows.mapInArrow(run, result)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 strongest whitened coordinates of every sound vector of ``embeddings``."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", finite(F.col("embedding")).alias("vector"))
    return whiten(vectors.select("vec_id", fixed_point(F.col("vector")).alias("x")))
