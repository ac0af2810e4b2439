"""Whitening of embeddings: exact moments in Spark, and principal components by contour integration."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

#: Entries are counted in steps of 1 / SCALE from -SHIFT steps on, so that their sums are exact.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: Eigenvalues that one contour encloses, if the gaps between them allow it, and points on its upper half.
ENCLOSED, POINTS = 8, 12
#: Eigenvalues nearer to each other than this share of the largest are never parted by a contour.
LEAST_GAP = 1e-9
#: Variance below this share of the largest is rounding, not a component.
LEAST_VARIANCE = 1e-12


# ------------------------------------------------------ eigenpairs of a symmetric matrix


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    rest, diagonal, beside = matrix.copy(), [], []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        mirror, rest = rest[1:, 0].copy(), rest[1:, 1:]
        length = np.linalg.norm(mirror)
        beside.append(length ** 2)
        mirror[0] += np.copysign(length, mirror[0])
        if length:
            mirror /= np.linalg.norm(mirror)
            image = 2 * (rest @ mirror)
            image -= (image @ mirror) * mirror
            rest = rest - np.outer(mirror, image) - np.outer(image, mirror)
    return np.array([*diagonal, rest[0, 0]]), np.array(beside)


def count_above(parts: tuple[np.ndarray, np.ndarray], shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of the shifted matrix (its inertia)."""
    diagonal, beside = parts
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - shifts
    count = (pivot > 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = d - shifts - b / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot > 0
    return count


def contours(parts: tuple[np.ndarray, np.ndarray], bound: float, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals from the top down that hold the ``wanted`` largest eigenvalues, with the number in each.

    Inertia counts place every eigenvalue roughly; the borders lie in wide gaps.
    """
    size = len(parts[0])
    rank = np.arange(1, size + 1)
    low, high = np.full(size, -bound), np.full(size, bound)
    for _ in range(40):
        middle = (low + high) / 2
        above = count_above(parts, middle) >= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    place = np.append((low + high) / 2, -np.inf)
    found, first, top = [], 0, None
    while first < wanted:
        gaps = place[first:-1] - place[first + 1:]
        gaps[-1] = bound  # nothing lies below the last one
        open_gaps = np.flatnonzero(gaps > bound * LEAST_GAP)
        near = open_gaps[(open_gaps >= ENCLOSED // 2) & (open_gaps < 2 * ENCLOSED)]
        last = int(near[gaps[near].argmax()] if len(near) else next((g for g in open_gaps if g >= ENCLOSED // 2), open_gaps[-1]))
        border = place[first + last] - gaps[last] / 2
        top = place[0] + max(place[0] - border, bound * LEAST_GAP) / 4 if top is None else top
        found.append((border, top, last + 1))
        first, top = first + last + 1, border
    return found


def inside_contour(matrix: np.ndarray, low: float, high: float, count: int, bound: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs with eigenvalues between ``low`` and ``high``.

    The integral of the resolvent around them projects on their vectors (the
    FEAST algorithm of Polizzi, 2009).  A few points on the circle approximate it,
    so it is applied again and again, each time with the best vectors of the
    space that it leaves (Rayleigh-Ritz).
    """
    size, radius = len(matrix), (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(POINTS) + 0.5) / POINTS)
    eye = np.eye(size)
    projector = sum((radius * t * np.linalg.solve(((low + high) / 2 + radius * t) * eye - matrix, eye)).real
                    for t in turns) / POINTS
    vectors = np.random.default_rng(0).normal(size=(size, min(size, count + count // 2 + 4)))
    before = np.inf
    for _ in range(200):
        space = np.linalg.qr(projector @ vectors)[0]
        values, mix = np.linalg.eigh(space.T @ matrix @ space)
        vectors = space @ mix
        inside = (values > low) & (values < high)
        if inside.sum() == count:
            error = np.abs(matrix @ vectors[:, inside] - vectors[:, inside] * values[inside]).max()
            if error < bound * 1e-10 and error >= before / 2:  # as near as rounding allows
                return values[inside], vectors[:, inside]
            before = error
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but {inside.sum()} were found")


def top_components(matrix: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as columns; none without variance."""
    bound = float(np.abs(matrix).sum(1).max(initial=0))
    if not bound:
        return np.zeros(0), np.zeros((len(matrix), 0))
    parts = tridiagonal(matrix / bound)
    wanted = min(wanted, int(count_above(parts, np.array([LEAST_VARIANCE]))[0]))
    found = [inside_contour(matrix / bound, *c, 1.0) for c in contours(parts, 1.0, wanted)]
    values, vectors = np.concatenate([v for v, _ in found]), np.hstack([v for _, v in found])
    order = np.argsort(-values, kind="stable")[:wanted]
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(order))])
    return values[order] * bound, vectors * signs


# ------------------------------------------------------------------- Spark side


@dataclass
class Whitening:
    """What takes vectors to uncorrelated entries of variance 1: their number and exact sums, and the components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each entry from its mean, exactly."""
        return self.n * steps(vectors) - self.sums

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (self.centred(vectors) / self.n) @ (self.vectors / np.sqrt(self.values))


def steps(vectors: np.ndarray) -> np.ndarray:
    """Whole steps of each entry."""
    scaled = np.floor(vectors.astype("f8") * SCALE)
    if np.abs(scaled).max(initial=0) > 1 << 40:
        raise OverflowError("an entry is too large for exact sums")
    return scaled.astype("i8") + SHIFT


def usable(vector: str) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def usable_rows(rows: DataFrame, vector: str) -> DataFrame:
    """Rows with usable vectors, all of the length that most of them have (of two, the greater)."""
    rows = rows.where(usable(vector))
    length = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(vector) == length["length"]) if length else rows


def matrix_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of the matrix that ``part`` makes of a batch of vectors.

    Each task adds up its own batches; Spark then adds up the tasks' matrices by
    row.  The driver gets one matrix.
    """
    schema, values = f"row int, total array<{kind}>", pa.int64() if kind == "long" else pa.float64()

    def rows_of(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(
                list(totals.values()), pa.list_(values))], names=["row", "total"])

    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(matrix_of(batch.column(0)))
                total = own if total is None else total + own
        yield from rows_of({} if total is None else dict(enumerate(total)))

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, own in zip(batch.column(0).to_pylist(), matrix_of(batch.column(1)) if batch.num_rows else ()):
                totals[row] = totals[row] + own if row in totals else own
        yield from rows_of(totals)

    found = rows.select(vector).mapInArrow(partly, schema).repartition("row").mapInArrow(together, schema).collect()
    return np.array([r.total for r in sorted(found, key=lambda r: r.row)])


def fit(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all usable vectors; None if there are none."""
    sums = summed(rows, vector, lambda v: np.vstack([steps(v).sum(0), np.full(v.shape[1], len(v))]), "long")
    if not len(sums):
        return None
    model = Whitening(int(sums[1][0]), sums[0], np.zeros(0), np.zeros((len(sums[0]), 0)), 0.0)

    def squares(vectors: np.ndarray) -> np.ndarray:
        centred = model.centred(vectors) / model.n
        return centred.T @ centred
    covariance = summed(rows, vector, squares, "double") / model.n
    values, vectors = top_components(covariance, components)
    return Whitening(model.n, model.sums, values, vectors, float(np.trace(covariance)))


def identity_error(rows: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """How far the covariance of the whitened rows is from the identity, at its worst entry."""
    def squares(vectors: np.ndarray) -> np.ndarray:
        white = model.apply(vectors)
        return white.T @ white
    if not len(model.values):
        return 0.0
    return float(np.abs(summed(rows, vector, squares, "double") / model.n - np.eye(len(model.values))).max())


def whiten(rows: DataFrame, model: Whitening, keep: list[str], vector: str = "embedding") -> DataFrame:
    """Columns ``keep`` with ``whitened`` and the exact ``deviation`` of every row's vector.

    The deviation is the squared distance from the mean in steps, times the square
    of the number of vectors; it is null where it exceeds a long.
    """
    source = rows.select(F.col(vector).alias("v"), *[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)])
    schema = source.drop("v").withColumns({"deviation": F.lit(0).cast("long"),
                                           "whitened": F.lit(None).cast("array<double>")}).schema

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix_of(batch.column(0))
            centred = model.centred(vectors)
            if float(np.abs(centred).max()) ** 2 * centred.shape[1] < 2 ** 62:
                deviation = (centred * centred).sum(1).tolist()
            else:
                deviation = [d if d < 2 ** 63 else None for d in (centred.astype(object) ** 2).sum(1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(deviation, pa.int64()), pa.array(list(model.apply(vectors)), pa.list_(pa.float64()))],
                names=[f.name for f in schema])

    done = source.mapInArrow(work, schema)
    return done.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], "deviation", "whitened")


def whitening_report(vectors: DataFrame) -> DataFrame:
    """One row for each usable vector and component, with the share of variance that the component explains.

    Vectors that are null or empty, or hold a null or non-finite entry, are left
    out, as are those of another length than most.  Repeated rows count as often as
    they stand.  An empty table, or one whose vectors are all equal, gives no rows.
    """
    rows = usable_rows(vectors, "embedding")
    model = fit(rows)
    if model is None:
        model = Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values]).cast("array<double>")
    error = identity_error(rows, model) if model.n else 0.0
    return (whiten(rows, model, ["vec_id"])
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings on their 32 strongest components, each with variance 1."""
    return whitening_report(read_table(spark, data_dir, "embeddings"))
