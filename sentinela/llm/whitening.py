"""Whitening of embeddings: principal directions in which all vectors vary by one.

The covariance matrix is never formed, since squaring the data would lose half of the digits:

1. Every task reduces its centred rows, block by block, to a triangular matrix R (QR); these are merged in groups
   until one is left.  It has as many rows as a vector has components, however many vectors there are.
2. Householder reflections make R bidiagonal.
3. Its singular values come from the differential qd algorithm with shifts (dqds), to full relative accuracy.
4. Each direction comes from a twisted factorisation: one elimination from the top and one from the bottom meet
   where the matrix is nearest to singular.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.sources.tables import new_run_dir, write_snapshot

EPS = float(np.finfo(float).eps)
#: Triangular matrices merged by one task.
MERGE = 16


def whole_numbers(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Components as whole numbers, floor(scale * c) + offset.

    Null for a null vector, and for one with a component that is null, not finite or beyond the long numbers.
    """
    whole = F.transform(vector, lambda c: F.floor(F.when(F.abs(c.cast("double")) < 2.0**62 / scale, c.cast("double")) * scale) + offset)
    return F.when(~F.exists(whole, lambda c: c.isNull()), whole)


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper side diagonal of a bidiagonal B, and V, with r = U B Vᵀ for some orthogonal U."""
    b, v = r.copy(), np.eye(len(r))

    def reflector(x: np.ndarray) -> np.ndarray:
        h = x.copy()
        h[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(h)
        return h / length if length else h

    for i in range(len(b)):
        h = reflector(b[i:, i])
        b[i:, i:] -= 2 * np.outer(h, h @ b[i:, i:])
        if i + 1 < len(b):
            h = reflector(b[i, i + 1:])
            b[i:, i + 1:] -= 2 * np.outer(b[i:, i + 1:] @ h, h)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ h, h)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def squared_singular_values(diagonal: np.ndarray, side: np.ndarray) -> list[float]:
    """Squares of the singular values of a bidiagonal matrix without zeros, largest first, by dqds."""
    q, e = [float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in side]
    found, shifted = [], 0.0

    def transform(shift: float) -> float:
        """One qd step; returns the harmonic bound, below which no square can lie if ``shift`` is zero."""
        d, inverse = q[0] - shift, 0.0
        for i in range(len(q)):
            inverse += 1 / d if d > 0 else float("inf")
            if i + 1 == len(q):
                q[i] = max(d, 0.0)
            else:
                q[i] = d + e[i]
                ratio = q[i + 1] / q[i]
                e[i] *= ratio
                d = d * ratio - shift
        return 1 / inverse

    while len(q) > 1:
        if e[-1] <= EPS**2 * (shifted + q[-1]):
            found.append(shifted + q.pop())
            e.pop()
            continue
        # The bound is safe but for rounding; the next step then works closer to the smallest square.
        below = transform(0.0) * (1 - 64 * EPS * len(q))
        transform(below)
        shifted += below
    return sorted([*found, shifted + q[0]], reverse=True)


def twisted_solver(diagonal: np.ndarray, side: np.ndarray, square: float) -> tuple[int, Callable[[np.ndarray], np.ndarray]]:
    """Where BᵀB - square * I is nearest to singular, and a function that solves equations with that matrix."""
    n, some = len(diagonal), lambda x: x if abs(x) > 1e-200 else 1e-200
    pivot, ratio = diagonal**2, side / diagonal[:-1]
    top, down, s = np.zeros(n), np.zeros(n - 1), np.full(n, -square)
    for i in range(n - 1):
        top[i] = some(s[i] + pivot[i])
        down[i] = pivot[i] * ratio[i] / top[i]
        s[i + 1] = down[i] * ratio[i] * s[i] - square
    bottom, up, p = np.zeros(n), np.zeros(n - 1), np.full(n, pivot[-1] - square)
    for i in reversed(range(n - 1)):
        bottom[i + 1] = some(pivot[i] * ratio[i] ** 2 + p[i + 1])
        up[i] = ratio[i] * pivot[i] / bottom[i + 1]
        p[i] = p[i + 1] * pivot[i] / bottom[i + 1] - square
    twist = s + p + square
    k = int(np.argmin(np.abs(twist)))
    middle = np.concatenate([top[:k], [some(twist[k])], bottom[k + 1:]])

    def solve(x: np.ndarray) -> np.ndarray:
        x = x.copy()
        for i in range(k):
            x[i + 1] -= down[i] * x[i]
        for i in reversed(range(k, n - 1)):
            x[i] -= up[i] * x[i + 1]
        x /= middle
        for i in reversed(range(k)):
            x[i] -= down[i] * x[i + 1]
        for i in range(k, n - 1):
            x[i + 1] -= up[i] * x[i]
        x /= np.abs(x).max()
        return x / np.linalg.norm(x)

    return k, solve


def directions_of(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of r, at most ``most``, and their right singular vectors as columns.

    Directions without any variance are left out.
    """
    diagonal, side, v = bidiagonal(r)
    size = np.linalg.norm(r)
    if not size:
        return np.zeros(0), np.zeros((len(r), 0))
    # A zero is off by no more than the rounding of the reflections if a tiny number takes its place.
    diagonal = np.where(np.abs(diagonal) < EPS * size / 1000, EPS * size / 1000, diagonal)
    cuts = [0, *(np.flatnonzero(np.abs(side) <= EPS * size / 1000) + 1).tolist(), len(diagonal)]
    found = []
    for begin, end in zip(cuts, cuts[1:]):
        found += [(square, begin, end) for square in squared_singular_values(diagonal[begin:end], side[begin:end - 1])]
    found = [f for f in sorted(found, reverse=True)[:most] if f[0] > (len(r) * EPS * size) ** 2]
    vectors, random = np.zeros((len(r), len(found))), np.random.default_rng(0)
    for i, (square, begin, end) in enumerate(found):
        k, solve = twisted_solver(diagonal[begin:end], side[begin:end - 1], square)
        close = [j for j in range(i) if found[j][1] == begin and found[j][0] - square < 1e-3 * square]
        others = vectors[begin:end, close]
        x = solve(np.eye(end - begin)[k])
        for _ in range(3 if close else 0):  # near-equal values: keep the vectors apart by hand
            x -= others @ (others.T @ x)
            x = solve(x if np.linalg.norm(x) > 1e-3 else random.normal(size=end - begin))
            x -= others @ (others.T @ x)
            x /= np.linalg.norm(x)
        vectors[begin:end, i] = x
    return np.array([f[0] for f in found]), v @ vectors


@dataclass
class Whitening:
    """Number and sums of the vectors learned from, and what makes a centred vector white."""

    n: int
    sums: np.ndarray
    project: np.ndarray  # one column per component
    explained: np.ndarray  # share of the whole variance per component
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """n times the vectors' distance from the mean, in whole numbers."""
        return self.n * vectors - self.sums


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of the vectors and sum of each component; of several lengths, the most frequent one counts."""
    sizes = vectors.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if sizes is None or not sizes["dims"]:
        return 0, np.zeros(0, np.int64)
    dims = sizes["dims"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dims, np.int64)
        for batch in batches:
            total += _matrix(batch, dims).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(total)], names=["at", "total"])

    parts = vectors.where(F.size("vector") == dims).select("vector").mapInArrow(run, "at int, total long")
    return sizes["count"], np.array([r["total"] for r in parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()])


def _triangle(vectors: DataFrame, model: Whitening) -> np.ndarray:
    """R of the QR factorisation of all centred vectors."""
    dims, spark = len(model.sums), vectors.sparkSession
    pack = lambda r: np.vstack([r, np.zeros((dims - len(r), dims))]).tobytes()
    unpack = lambda data: np.frombuffer(data).reshape(dims, dims)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, dims))
        for batch in batches:
            r = np.linalg.qr(np.vstack([r, model.centred(_matrix(batch, dims)) / model.n]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([pack(r)], pa.binary())],
                                         names=["part", "r"])

    def merge(table: pa.Table) -> pa.Table:
        r = np.linalg.qr(np.vstack([unpack(x.as_py()) for x in table.column("r")]), mode="r")
        return pa.table({"part": table.column("part").slice(0, 1), "r": pa.array([pack(r)], pa.binary())})

    parts = vectors.select("vector").mapInArrow(reduce_rows, "part long, r binary")
    while True:
        parts = write_snapshot(parts, new_run_dir(spark, "triangles"))
        if parts.count() == 1:
            return unpack(bytes(parts.first()["r"]))
        order = parts.select(F.floor(F.col("part") / MERGE).alias("part"), "r")
        parts = order.groupBy("part").applyInArrow(merge, "part long, r binary")


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute difference between the covariance of the whitened vectors and the identity."""
    k = model.project.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            white = model.centred(_matrix(batch, len(model.sums))) / model.n @ model.project
            white = np.column_stack([white, np.ones(len(white))])
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["at", "total"])

    parts = vectors.select("vector").mapInArrow(run, "at int, total double").groupBy("at").agg(F.sum("total").alias("total"))
    total = np.array([r["total"] for r in parts.orderBy("at").collect()]).reshape(k + 1, k + 1) / model.n
    return float(np.abs(total[:k, :k] - np.outer(total[k, :k], total[k, :k]) - np.eye(k)).max(initial=0))


def fit(vectors: DataFrame, components: int = 16) -> Whitening:
    """Learn from the distinct vectors in the column ``vector`` (whole numbers); null ones don't count.

    At most ``components`` directions are kept, largest variance first, and none without variance.  Vectors of a
    length other than the most frequent one are ignored.  What reaches the driver are sums and one triangular
    matrix, whose size depends on the vectors' length only.
    """
    distinct = write_snapshot(vectors.where("vector is not null").select("vector").distinct(), new_run_dir(vectors.sparkSession, "vectors"))
    n, sums = _sums(distinct)
    model = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0))
    if n:
        distinct = distinct.where(F.size("vector") == len(sums))
        r = _triangle(distinct, model)
        squares, directions = directions_of(r, components)
        model.project = directions / np.sqrt(squares / n)
        model.explained = squares / max((r**2).sum(), np.finfo(float).tiny)
        model.identity_error = _identity_error(distinct, model)
    return model


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id") -> DataFrame:
    """(id, deviation, whitened) for every row that has a vector of the model's length.

    ``whitened`` holds one number per component.  ``deviation`` is the squared distance from the mean times n²,
    exact, and null where it doesn't fit a long number.  Repeated rows each give a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = model.centred(_matrix(batch, len(model.sums)))
            white = away / model.n @ model.project
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array((away**2).sum(axis=1), mask=~fits),
                 pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())],
                names=["id", "deviation", "whitened"])

    usable = vectors.where(F.size("vector") == len(model.sums)) if model.n else vectors.limit(0)
    kind = vectors.schema[id_col].dataType.simpleString()
    return usable.select(F.col(id_col).alias("id"), "vector").mapInArrow(run, f"id {kind}, deviation long, whitened array<double>")
