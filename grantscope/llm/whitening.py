"""Whitens vectors: their leading principal components, scaled to unit variance.

The covariance matrix is never formed. A block of directions Q is multiplied by
it in passes over the vectors, each task adding up X'(XQ) of its own centred
rows. A Chebyshev polynomial of such passes damps the part of the spectrum that
is not wanted. Orthogonalisation and a small Rayleigh-Ritz problem then give
components and residuals, and the rounds end when the residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.frames import binary_rows, common_size, finite, keep, matrix, read_table
from grantscope.session import ship_package

COMPONENTS = 8
#: Directions carried along besides the wanted ones. More of them need fewer passes.
SPARE_DIRECTIONS = 32
#: Passes over the vectors in one polynomial.
DEGREE = 10
ROUNDS = 40
#: Residual, and bound of a component's error, that certify it; relative to the largest eigenvalue.
RESIDUAL, ERROR = 2e-14, 1e-11
#: Components whose share of the largest eigenvalue is smaller are rounding noise.
NOISE = 1e-12
#: Entries are scaled and shifted before they are cut to whole numbers.
SCALE, SHIFT = 1024, 100_000
SEED = 5


class Centre:
    """Exact means of whole-number columns: sums over a count, split so that nothing is rounded."""

    def __init__(self, sums: list[int], count: int) -> None:
        self.count = count
        self.whole = np.array([s // count for s in sums], np.int64)
        self.rest = np.array([s % count for s in sums], np.int64)

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.whole) - self.rest / self.count

    def deviation(self, rows: np.ndarray) -> pa.Array:
        """Sum over the columns of (count * x - sum)^2, exactly."""
        away = rows - self.whole
        limit = (int(np.abs(away).max(initial=0)) + 1) * self.count
        if limit * limit * rows.shape[1] < 1 << 63:
            return pa.array(((away * self.count - self.rest) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        exact = ((away.astype(object) * self.count - self.rest) ** 2).sum(axis=1)
        return pa.array([Decimal(v) if v < 10**38 else None for v in exact], pa.decimal128(38, 0))


def add_up(rows: DataFrame, centre: Centre, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `part` over centred blocks of the rows, a small matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(centre.centred(matrix(batch.column("x"), "<i8")))
                total = found if total is None else total + found
        if total is not None:
            cells = np.arange(total.size)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], ["cell", "value"])

    cells = rows.select("x").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(cells.collect())])


def leading_components(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of a symmetric matrix without negative ones, and their unit vectors as columns.

    `multiply` gives the matrix times a block of columns. Fewer than `count`
    come back when the others are zero but for rounding.
    """
    width = min(size, count + SPARE_DIRECTIONS)
    block = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, width)))[0]
    before = np.inf
    for _ in range(ROUNDS):
        image = multiply(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = max(values[0], 0.0)
        wanted = min(count, int((values > NOISE * top).sum()))
        if wanted == 0 or width == size:  # the block spans everything
            break
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted]
        gap = np.abs(np.subtract.outer(values[:wanted], values))
        gap[np.arange(wanted), np.arange(wanted)] = np.inf
        error = residual / np.maximum(gap.min(axis=1), 1e-300)
        worst = residual.max() / top
        if worst <= RESIDUAL or (error.max() <= ERROR and worst > before / 2):
            break
        before = worst
        # Between 0 and the smallest value of the block the polynomial stays within 1; above, it grows.
        middle = half = max(values[-1], NOISE * top) / 2
        last, now = block, (image - middle * block) / half
        for _ in range(DEGREE - 1):
            last, now = now, 2 * (multiply(now) - middle * now) / half - last
        block = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    return values[:wanted], block[:, :wanted]


def whiten(
    spark: SparkSession, vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = COMPONENTS
) -> DataFrame:
    """The first `count` whitened components of every vector, one row each.

    An entry c counts as the whole number floor(1024 * c) + 100000. Returns the
    key, component (from 1, by falling variance), n (vectors that take part),
    deviation (n^2 times the squared distance to the mean vector, exact),
    whitened, explained (the component's share of the total variance) and
    identity_error (how far the covariance of all whitened values is from the
    identity, at most).

    Vectors that are null or empty, or hold null, infinite or undefined entries
    or ones beyond 2^40, take no part; nor do those of another length than most
    have. Repeated rows and null keys count like all others. Components without
    variance are left out, so equal vectors, a single one or an empty table give
    an empty result.
    """
    ship_package(spark)
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    usable = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    usable = usable.where(finite(F.col("v")) & F.forall("v", lambda x: F.abs(x) < F.lit(2.0**40)))
    size = common_size(usable, "v")
    if size is None:
        return spark.createDataFrame([], schema)

    def to_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column("v").flatten().to_numpy().reshape(len(batch), size)
            x = np.floor(v * SCALE).astype("<i8") + SHIFT
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), binary_rows(x)], ["vec_id", "x"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                total = matrix(batch.column("x"), "<i8").sum(axis=0)  # a batch is too short to overflow
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(size)), pa.array(total), pa.array(np.full(size, len(batch)))], ["cell", "sum", "n"])

    rows = keep(spark, usable.where(F.size("v") == size).mapInArrow(to_numbers, "vec_id long, x binary"), "vectors")
    totals = rows.select("x").mapInArrow(sums, "cell long, sum long, n long").groupBy("cell").agg(
        F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"), F.sum("n").alias("n")).orderBy("cell").collect()
    n = totals[0]["n"]
    centre = Centre([int(r["sum"]) for r in totals], n)
    multiply = lambda q: add_up(rows, centre, lambda x: x.T @ (x @ q)).reshape(q.shape) / n
    values, axes = leading_components(multiply, size, count)
    if len(values) == 0:
        return spark.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)
    trace = add_up(rows, centre, lambda x: np.array([(x * x).sum()]))[0] / n
    spread = add_up(rows, centre, lambda x: (x @ scaled).T @ (x @ scaled)).reshape(len(values), -1) / n
    identity_error = float(np.abs(spread - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column("x"), "<i8")
                each = np.repeat(np.arange(len(x)), len(values))
                columns = {
                    "vec_id": batch.column("vec_id").take(pa.array(each)),
                    "component": np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(each), n), "deviation": centre.deviation(x).take(pa.array(each)),
                    "whitened": (centre.centred(x) @ scaled).ravel(), "explained": np.tile(values / trace, len(x)),
                    "identity_error": np.full(len(each), identity_error)}
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))

    return rows.mapInArrow(project, schema)


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Eight whitened components of every embedding; `deviation` is null beyond 64 bits."""
    found = whiten(spark, read_table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
