"""Whitening embeddings along their leading principal components, found by a Jacobi-Davidson method."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.rows import in_slices, settle
from shelfwise.sources.tables import scan_table

GRID, SHIFT = 64, 1_000_000   # an entry c becomes the whole number floor(64 c) + 1000000
LARGEST = float(1 << 44)      # entries beyond it have no exact place on the grid
BLOCK_ROWS = 2000
PRECISE = 64 * np.finfo(float).eps


def grid_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, x``: vectors on a whole-number grid, so that their sums are exact.

    Rows whose vector is null, empty, or holds a null, non-finite or huge (over 2^44) entry are left out.
    """
    vector = F.col("vector")
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)) & ~F.isnan(c))
    return (table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where((F.size("vector") > 0) & usable)
            .select("vec_id", F.transform(vector, lambda c: F.floor(c * GRID) + SHIFT).alias("x")))


def matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long lists as one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class FitList:
    """Each distinct vector once, in binary blocks, and its exact sums."""

    blocks: DataFrame
    n: int
    sums: list[int]

    @classmethod
    def of(cls, vectors: DataFrame, width: int) -> FitList:
        def pack(batches):
            for batch in batches:
                for part in in_slices([batch], BLOCK_ROWS):
                    yield pa.RecordBatch.from_arrays([pa.array([matrix(part.column(0)).astype("<i8").tobytes()])], ["block"])

        blocks = settle(vectors.select("x").distinct().mapInArrow(pack, "block binary"))
        fit = cls(blocks, 0, [0] * width)
        counted = fit.total(lambda x: np.append(x.sum(axis=0), len(x)), "decimal(38,0)")
        return cls(blocks, int(counted[-1]), [int(s) for s in counted[:-1]]) if len(counted) else fit

    def total(self, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
        """The sum of ``part(x)`` over all blocks. Each task adds up its own blocks; Spark adds up the tasks' results."""
        width = len(self.sums)

        def run(batches):
            own = None
            for batch in batches:
                for block in batch.column(0):
                    value = part(np.frombuffer(block.as_buffer(), "<i8").reshape(-1, width)).ravel()
                    own = value if own is None else own + value
            if own is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own), dtype=np.int32)), pa.array(own)], ["at", "value"])

        partial = self.blocks.mapInArrow(run, f"at int, value {'double' if kind == 'double' else 'bigint'}")
        rows = partial.groupBy("at").agg(F.sum(F.col("value").cast(kind)).alias("value")).collect()
        return np.array([r["value"] for r in sorted(rows)])

    def centred(self, x: np.ndarray) -> np.ndarray:
        return centre(x, self.n, self.sums)

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """The covariance times the columns of ``vectors``, without ever forming the covariance."""
        n, sums = self.n, self.sums

        def part(x):
            y = centre(x, n, sums)
            return y.T @ (y @ vectors)
        return self.total(part).reshape(vectors.shape) / n

    def trace(self) -> float:
        n, sums = self.n, self.sums
        return float(self.total(lambda x: np.array([np.square(centre(x, n, sums)).sum()]))[0]) / n


def centre(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``x - sums / n``, rounded only once the large common part is gone."""
    whole = np.array([s // n for s in sums], np.int64)
    return (x - whole) - np.array([s % n / n for s in sums])


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of ``new`` add to ``basis``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-10]
    return new


def minres(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int, drop: float) -> np.ndarray:
    """Solve one symmetric system per column of ``right`` side by side; each step takes one product for all.

    Ends after ``steps`` or once every residual has fallen to ``drop`` of its start.
    """
    tiny = np.finfo(float).tiny
    beta = start = np.linalg.norm(right, axis=0)
    before, now = np.zeros_like(right), right / np.maximum(beta, tiny)
    x, older, old = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    rest, beta = beta, np.zeros_like(beta)
    cos, sin, cos_old, sin_old = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        ahead = times(now) - beta * before
        alpha = (now * ahead).sum(axis=0)
        ahead = ahead - alpha * now
        beta_next = np.linalg.norm(ahead, axis=0)
        # Two earlier rotations act on the new column of the tridiagonal matrix, then a new one clears its last entry.
        far, mid = sin_old * beta, cos_old * beta
        near, turned = cos * mid + sin * alpha, cos * alpha - sin * mid
        length = np.maximum(np.hypot(turned, beta_next), tiny)
        cos_old, sin_old, cos, sin = cos, sin, turned / length, beta_next / length
        older, old = old, (now - far * older - near * old) / length
        x = x + cos * rest * old
        rest = -sin * rest
        before, now, beta = now, ahead / np.maximum(beta_next, tiny), beta_next
        if (np.abs(rest) <= drop * start).all():
            break
    return x


def leading_components(times: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, inner_steps: int = 4,
                       seed: int = 11, most_rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix known only by its products, and their vectors.

    Each round takes the best approximations within the search space (Rayleigh-Ritz), locks those whose residual
    has reached double precision, and widens the space by approximate solutions of the projected correction
    equations of all others. A few more pairs than wanted are followed, so that close values are told apart.
    """
    wanted = min(wanted, width)
    followed = min(width, wanted + max(2, wanted // 4))
    basis = orthonormal(np.random.default_rng(seed).standard_normal((width, followed)), np.zeros((width, 0)))
    image = times(basis)
    for _ in range(most_rounds):
        small = basis.T @ image
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        if basis.shape[1] > 6 * followed:  # start again from the best part of the search space
            turns = turns[:, :2 * followed]
            basis, image = basis @ turns, image @ turns
            values, turns = values[:2 * followed], np.eye(2 * followed)
        ritz = basis @ turns[:, :followed]
        residual = image @ turns[:, :followed] - ritz * values[:followed]
        open_ = np.linalg.norm(residual, axis=0) > PRECISE * np.sqrt(width) * max(abs(values[0]), np.finfo(float).tiny)
        if not open_[:wanted].any():
            break
        shift = values[:followed][open_]

        def away(v):
            return v - ritz @ (ritz.T @ v)

        def corrected(v):
            v = away(v)
            return away(times(v) - shift * v)
        new = orthonormal(minres(corrected, -away(residual[:, open_]), inner_steps, 0.01), basis)
        if not new.shape[1]:  # the search space is the whole space: only rounding is left
            break
        basis, image = np.hstack([basis, new]), np.hstack([image, times(new)])
    else:
        raise ArithmeticError("the leading components did not reach double precision")
    return values[:wanted], ritz[:, :wanted]


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project ``vec_id, x`` of ``grid_vectors`` on the leading components, each scaled to variance one.

    The components are those of the covariance over distinct vectors, so copies have no weight. One row for each
    vector and component: ``vec_id, component, n`` (distinct vectors), ``deviation`` (the exact sum of squares of
    ``n * x - sums``; null beyond the range of a long), ``whitened, explained`` (share of the whole variance) and
    ``identity_error`` (largest deviation of the whitened covariance from the identity). Vectors must be equally
    long: those of another length than the most frequent one (ties: the longest) are left out. Components without
    variance are left out too, so a table with a single distinct vector, or none, gives no rows.
    """
    lengths = vectors.groupBy(F.size("x").alias("width")).count()
    usual = lengths.agg(F.max(F.struct("count", "width"))["width"]).first()[0]
    schema = (f"vec_id {dict(vectors.dtypes)['vec_id']}, component int, n bigint, deviation bigint, whitened double, "
              "explained double, identity_error double")
    nothing = vectors.sparkSession.createDataFrame([], schema)
    if usual is None:
        return nothing
    vectors = vectors.where(F.size("x") == usual)
    fit = FitList.of(vectors, usual)
    trace = fit.trace()
    if not trace:
        return nothing
    values, directions = leading_components(fit.times, usual, components)
    real = values > 1e-12 * values[0]
    values, directions = values[real], directions[:, real]
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ fit.times(scaled) - np.eye(len(values))).max())
    n, sums, k, shares = fit.n, fit.sums, len(values), values / trace

    def project(batches):
        exact = np.array(sums, object)
        for batch in in_slices(batches, BLOCK_ROWS):
            x = matrix(batch.column(1))
            y = centre(x, n, sums)
            if np.square(y).sum(axis=1).max(initial=0) * float(n) ** 2 < 2.0 ** 62 and n * int(np.abs(x).max(initial=0)) < 2 ** 62:
                deviation = np.square(n * x - np.array(sums, np.int64)).sum(axis=1).tolist()
            else:
                deviation = [d if d < 2 ** 63 else None for d in (((n * row - exact) ** 2).sum() for row in x.astype(object))]
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)), pa.array(deviation, pa.int64()).take(pa.array(each)),
                pa.array((y @ scaled).ravel()), pa.array(np.tile(shares, len(x))), pa.array(np.full(len(each), error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return vectors.select("vec_id", "x").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding along the 16 leading components."""
    return whiten(grid_vectors(scan_table(spark, root, "embeddings")), components=16)
