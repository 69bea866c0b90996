"""Whitening of embeddings by their principal components, found with Jacobi-Davidson.

Vectors are brought to whole numbers first, so that sums over them are exact and equal
vectors count once. The covariance matrix is never built: each step sends a few
directions to the tasks, which multiply them with their centred vectors and return
sums of the size of the directions. The components come from a small subspace
(Rayleigh-Ritz) that grows by the solutions of projected correction equations, each
solved to some accuracy by MINRES; all equations advance together, so one pass over the
data serves all of them. A component is locked once its residual has reached double
precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlens.session import cut_lineage

SCALE = 256  # steps of an entry's whole number in one
COMPONENTS = 4
PRECISION = 2e-14  # residual of a component, relative to the largest eigenvalue
INNER_STEPS = 4  # most MINRES steps for one correction
SUBSPACE = 40  # directions kept before the subspace is shrunk to the best ones
BLOCK_ROWS = 4096  # vectors stored together

Product = Callable[[np.ndarray], np.ndarray]


def whole_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Key and the vector in whole steps of 1 / SCALE, ``x``, of every row with finite entries only."""
    entry = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return vectors.where(F.coalesce(finite, F.lit(False))).select(
        F.col(key).alias("key"), F.transform(entry, lambda c: F.floor(c * SCALE)).alias("x"))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows of whole numbers; a shorter vector ends in zeros."""
    sizes = column.value_lengths().to_numpy()
    if (sizes == dims).all():
        return column.flatten().to_numpy().reshape(-1, dims)
    rows = np.zeros((len(sizes), dims), np.int64)
    rows[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def stored_blocks(whole: DataFrame, dims: int) -> DataFrame:
    """Every distinct vector once, many to a row: ``block``, the numbers of the vectors one after the other."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = matrix(batch.column("x").slice(start, BLOCK_ROWS), dims)
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], names=["block"])

    padded = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("x")))
    return cut_lineage(whole.select(padded.alias("x")).distinct().mapInArrow(pack, "block binary"))


def summed(blocks: DataFrame, dims: int, compute: Callable[[np.ndarray], np.ndarray], kind: type = float) -> np.ndarray:
    """The sum of what ``compute`` returns for each block; every task adds up its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("block"):
                made = compute(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, dims))
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    rows = (blocks.mapInArrow(run, f"place long, value {'long' if kind is int else 'double'}")
            .groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place"))
    return rows["value"].to_numpy()


def orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns add to the span of ``against``."""
    scale = np.linalg.norm(columns, axis=0)
    columns = columns[:, scale > 0] / scale[scale > 0]
    for _ in range(2):
        columns = columns - against @ (against.T @ columns)
    basis, size, _ = np.linalg.svd(columns, full_matrices=False)
    basis = basis[:, size > 1e-10]
    basis = basis - against @ (against.T @ basis)
    return np.linalg.qr(basis)[0]


def corrections(product: Product, values: np.ndarray, known: list[np.ndarray], residuals: np.ndarray) -> np.ndarray:
    """Solve ``(1 - QQ')(A - value)(1 - QQ') t = -residual`` by MINRES for every column, in step.

    ``known`` has the orthonormal columns Q of each equation. A column stops taking
    part once its residual is a thousandth of the first one.
    """
    def project(v: np.ndarray) -> np.ndarray:
        return np.stack([c - q @ (q.T @ c) for c, q in zip(v.T, known)], axis=1)

    count = residuals.shape[1]
    lanczos = project(-residuals)
    first = np.linalg.norm(lanczos, axis=0)
    before, lanczos = np.zeros_like(lanczos), lanczos / np.where(first > 0, first, 1)
    solution = np.zeros_like(lanczos)
    step = [np.zeros_like(lanczos), np.zeros_like(lanczos)]
    cosines, sines, left = [np.ones(count)] * 2, [np.zeros(count)] * 2, first.copy()
    beta = np.zeros(count)
    for _ in range(INNER_STEPS):
        active = np.abs(left) > 1e-3 * first
        if not active.any():
            break
        image = np.zeros_like(lanczos)
        image[:, active] = product(lanczos[:, active])
        image = project(image - values * lanczos)
        alpha = (lanczos * image).sum(axis=0)
        image = image - alpha * lanczos - beta * before
        following = np.linalg.norm(image, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations and a new one.
        upper, middle = sines[0] * beta, cosines[0] * beta
        high, low = cosines[1] * middle + sines[1] * alpha, cosines[1] * alpha - sines[1] * middle
        length = np.maximum(np.hypot(low, following), 1e-300)
        cosine, sine = low / length, following / length
        direction = (lanczos - upper * step[0] - high * step[1]) / length
        solution += np.where(active, cosine * left, 0) * direction
        left = np.where(active, -sine * left, left)
        cosines, sines, step = [cosines[1], cosine], [sines[1], sine], [step[1], direction]
        before, lanczos, beta = lanczos, image / np.maximum(following, 1e-300), following
    return solution


def principal_components(product: Product, dims: int, wanted: int = COMPONENTS, trace: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric positive matrix and their eigenvectors (as columns), largest first.

    ``product`` multiplies the matrix with the columns of an array. Directions in
    which the matrix is zero to double precision of ``trace`` aren't returned, so there
    can be fewer components than wanted. Of equal eigenvalues any basis may come.
    """
    wanted = min(wanted, dims)
    basis = orthonormal(np.random.default_rng(7).standard_normal((dims, wanted)), np.zeros((dims, 0)))
    images = product(basis)
    locked, values = np.zeros((dims, 0)), []
    while True:
        theta, turn = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        ritz, moved = basis @ turn, images @ turn
        short = wanted - len(values)
        residuals = moved[:, :short] - theta[:short] * ritz[:, :short]
        residuals -= locked @ (locked.T @ residuals)
        done = np.linalg.norm(residuals, axis=0) <= PRECISION * max([*values, theta[0]])
        full = basis.shape[1] + locked.shape[1] == dims
        ready = short if full else int(np.argmin(np.append(done, False)))
        locked, values = np.hstack([locked, ritz[:, :ready]]), [*values, *theta[:ready]]
        if ready == short or (theta[0] <= 1e-13 * trace):
            order = np.argsort(values)[::-1]
            values, locked = np.array(values)[order], locked[:, order]
            real = values > 1e-13 * trace
            return values[real], locked[:, real]
        keep = slice(ready, None if basis.shape[1] < SUBSPACE else ready + 2 * short)
        basis, images = ritz[:, keep], moved[:, keep]
        open_ = np.flatnonzero(~done[ready:]) + ready
        known = [np.hstack([locked, ritz[:, [i]]]) for i in open_]
        added = orthonormal(corrections(product, theta[open_], known, residuals[:, open_]), np.hstack([locked, basis]))
        if not added.shape[1]:
            added = orthonormal(np.random.default_rng(len(values)).standard_normal((dims, 1)), np.hstack([locked, basis]))
        basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every vector's coordinates along the largest principal components, scaled to unit variance.

    Returns one row for each input row and component: the key, ``component`` (from 1,
    by falling eigenvalue), ``n`` (distinct vectors), ``deviation`` (exact squared
    distance of n times the vector from the sum of all), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error`` (how far the
    whitened vectors' covariance is from the identity). Mean and covariance are over
    the distinct vectors.

    Rows whose vector is null or has null or non-finite entries are left out. A
    shorter vector counts as ending in zeros. Repeated keys keep a row each. There are
    fewer components if the vectors vary in fewer directions, and none (an empty
    result) for an empty table or a single distinct vector.
    """
    spark = vectors.sparkSession
    schema = (f"{key} {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    whole = cut_lineage(whole_vectors(vectors, key, vector))
    dims = whole.agg(F.max(F.size("x"))).first()[0]
    if not dims:
        return spark.createDataFrame([], schema)
    blocks = stored_blocks(whole, dims)
    sums = summed(blocks, dims, lambda x: np.append(x.sum(axis=0), len(x)), int)
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n

    def product(directions: np.ndarray) -> np.ndarray:
        def multiply(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ directions)
        return summed(blocks, dims, multiply).reshape(directions.shape) / n

    trace = float(summed(blocks, dims, lambda x: ((x - mean) ** 2).sum(axis=0)).sum()) / n
    values, axes = principal_components(product, dims, components, trace) if trace else (np.zeros(0), np.zeros((dims, 0)))
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.hstack([(x - mean) @ scaled, np.ones((len(x), 1))])
        return white.T @ white

    around = summed(blocks, dims, moments).reshape(len(values) + 1, -1) / n
    covariance = around[:-1, :-1] - np.outer(around[-1, :-1], around[-1, :-1])
    error = float(np.abs(covariance - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            x = matrix(batch.column("x"), dims)
            rows = np.repeat(np.arange(len(x)), count)
            columns = [batch.column("key").take(pa.array(rows)), np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                       np.full(len(rows), n), ((n * x - sums) ** 2).sum(axis=1)[rows], ((x - mean) @ scaled).ravel(),
                       np.tile(values / trace, len(x)), np.full(len(rows), error)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                             names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(project, schema)
