"""Whitening of embeddings on their leading principal components.

The components are found by Chebyshev-filtered subspace iteration.  The covariance is
never formed: Spark multiplies it with a block of directions, one pass over the centred
vectors a time.  A polynomial recurrence over these passes damps the part of the spectrum
below the block, and QR and a Rayleigh-Ritz step turn the block towards the components,
until their residuals are down to rounding.

Vectors are counted in whole steps of ``1 / scale``, so sums, means and distances from the
mean are exact.  Repeated vectors count once for the covariance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.session import materialize

#: Directions in the block for each wanted component.
BLOCK = 8

#: Residuals, as shares of the largest eigenvalue: reached at best, and accepted once they stop falling.
BEST, ACCEPTED = 1e-14, 1e-10
MOST_STEPS = 500

#: Arrays that the driver adds up; more are first added up in tasks.
FAN_IN = 64


def whole_steps(vector: Column, scale: int) -> Column:
    """Each entry as a number of steps of ``1 / scale``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def filtered_subspace(
    multiply: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a positive semi-definite matrix, and their vectors.

    ``multiply`` gives the matrix times a block of columns.
    """
    size = min(dimensions, BLOCK * wanted)
    block = np.linalg.qr(np.random.default_rng(5).standard_normal((dimensions, size)))[0]
    last = math.inf
    for _ in range(MOST_STEPS):
        image = multiply(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top, bottom = values[0], values[-1]
        if top <= 0:
            break
        residual = np.linalg.norm(image[:, :wanted] - block[:, :wanted] * values[:wanted], axis=0).max() / top
        if residual <= BEST or size == dimensions or (residual <= ACCEPTED and residual > last / 2):
            break
        last = residual
        if bottom <= top * 1e-12:  # the block holds everything but rounding
            block = np.linalg.qr(image)[0]
            continue
        # The damped interval is from 0 to the smallest value in the block.  The degree is
        # limited so that the first component does not drown the others.
        centre = bottom / 2
        growth = math.acosh(max(top / centre - 1, 1 + 1e-9))
        degree = int(min(max(16 / growth, 2), 12))
        before, now = block, (image - centre * block) / centre
        for _ in range(degree - 1):
            before, now = now, 2 * (multiply(now) - centre * now) / centre - before
        block = np.linalg.qr(now)[0]
    else:
        raise ArithmeticError(f"The components were not found in {MOST_STEPS} steps")
    values, vectors = values[:wanted], block[:, :wanted]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _one_array(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary())], ["sums"])


class _Passes:
    """Sums over the vectors of a table with one column ``x``."""

    def __init__(self, vectors: DataFrame, dimensions: int) -> None:
        self.vectors, self.dimensions, self.tasks = vectors, dimensions, 0

    def total(self, part: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
        """``part`` of all rows, added up; each task sends one array."""
        dimensions = self.dimensions

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    found = part(_matrix(batch.column(0), dimensions))
                    total = found if total is None else total + found
            if total is not None:
                yield _one_array(total)

        def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for value in batch.column(0):
                    found = np.frombuffer(value.as_py(), kind)
                    total = found if total is None else total + found
            if total is not None:
                yield _one_array(total)

        sums, left = self.vectors.mapInArrow(add, "sums binary"), self.tasks
        while left > FAN_IN:
            left = -(-left // FAN_IN)
            sums = sums.repartition(left).mapInArrow(join, "sums binary")
        rows = sums.collect()
        self.tasks = self.tasks or len(rows)
        return np.sum([np.frombuffer(row["sums"], kind) for row in rows], axis=0)


def whiten(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "vector", components: int = 4, scale: int = 256
) -> DataFrame:
    """The leading whitened components of every vector, one row a vector and component.

    Columns: id, ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (n² times the squared distance from their mean, in steps, exact),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (the largest error in the covariance of the whitened components).

    Vectors that are null or hold null, NaN or infinite entries are left out, and so are
    those of another length than most.  Directions without variance are no components: a
    table whose vectors are all equal has no rows.  Repeated rows come out repeated.
    Further columns are not read.
    """
    usable = F.forall(F.col(vector), lambda c: c.isNotNull() & (F.abs(c.cast("double")) < math.inf))
    rows = vectors.filter(usable & (F.size(vector) > 0)).select(F.col(vec_id).alias("id"), whole_steps(F.col(vector), scale).alias("x"))
    common = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    id_type = rows.schema["id"].dataType.simpleString()
    found = f"id {id_type}, n long, deviation decimal(38,0), whitened array<double>"
    columns = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    if common is None:
        empty = vectors.sparkSession.createDataFrame([], found + ", component int, explained double, identity_error double")
        return empty.withColumn("whitened", F.col("whitened")[0]).select(F.col("id").alias(vec_id), *columns)
    dimensions = common["length"]
    rows = rows.filter(F.size("x") == dimensions)
    passes = _Passes(materialize(rows.select("x").distinct()), dimensions)

    first = passes.total(lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), np.int64)
    n, sums = int(first[0]), first[1:]
    mean = sums / n
    trace = float(passes.total(lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / n

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ block)).ravel()

        return passes.total(part).reshape(block.shape) / n

    values, directions = filtered_subspace(multiply, dimensions, min(components, dimensions))
    varied = values > max(trace, 0) * 1e-12
    values, directions = values[varied], directions[:, varied]
    project = directions / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ project
        return (white.T @ white).ravel()

    count = len(values)
    covariance = passes.total(spread).reshape(count, count) / n
    error = float(np.abs(covariance - np.eye(count)).max()) if count else 0.0
    # (n x - S)² added up is n² x·x - 2 n x·S + S·S; only the last sums outgrow 64 bits.
    mean_square = sum(int(s) ** 2 for s in sums)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1), dimensions)
            products = zip((x * x).sum(axis=1).tolist(), (x @ sums).tolist())
            white = (x - mean) @ project
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.full(len(x), n)),
                    pa.array([Decimal(n * n * own - 2 * n * cross + mean_square) for own, cross in products], pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(np.arange(0, white.size + 1, count, dtype=np.int32), white.ravel()) if count else pa.array([[]] * len(x), pa.list_(pa.float64())),
                ],
                ["id", "n", "deviation", "whitened"],
            )

    explained = F.array(*[F.lit(float(v / trace)) for v in values]) if count else F.array().cast("array<double>")
    return rows.mapInArrow(score, found).select("*", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias(vec_id),
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
