"""Whitening of vectors by their principal directions, from a singular value decomposition in steps.

Blocks of centred rows are reduced by QR where they lie, then their triangular factors are stacked
and reduced again, until one of the size of a vector squared is left. So the covariance is never
formed, which would square the rounding errors. The rest is small and runs once: Householder
reflections turn the factor into a bidiagonal one, the differential qd algorithm finds its singular
values, and twisted factorisations give the direction that belongs to each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored

#: Entries are cut to whole steps of one over this.
STEPS = 256
#: Larger entries are treated as unusable, so that sums of products stay exact.
LARGEST = 1 << 30
#: Triangular factors stacked at a time.
STACKED = 16
EPS = float(np.finfo("float64").eps)


# -- Small dense steps ---------------------------------------------------------------------


def triangle(rows: np.ndarray) -> np.ndarray:
    """The square triangular factor of ``rows``, which has the same products between columns."""
    factor = np.linalg.qr(rows, mode="r")
    return np.vstack([factor, np.zeros((rows.shape[1] - len(factor), rows.shape[1]))])


def reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector of the reflection that leaves only the first entry of ``x``; zeros for none."""
    v = x.copy()
    v[0] += math.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonal(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``Q' factor P``, and ``P``, by Householder reflections."""
    a, n = factor.copy(), len(factor)
    right = np.eye(n)
    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < n:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def qd_sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform with a shift; also its running differences, all positive if it succeeded."""
    d, ds, new_q, new_e = q[0] - shift, [], [], []
    for i, below in enumerate(e):
        ds.append(d)
        new_q.append(d + below)
        share = q[i + 1] / new_q[-1] if new_q[-1] else math.inf
        new_e.append(below * share)
        d = d * share - shift
    return [*new_q, d], new_e, [*ds, d]


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, each to high relative accuracy.

    The reciprocals of an unshifted sweep's differences add up to the trace of the inverse, so the
    reciprocal of that sum is a Newton step towards the smallest value that never passes it.
    """
    q, e = [float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in upper]
    if q and q[0] < q[-1]:  # small values are found at the end
        q, e = q[::-1], e[::-1]
    found, total = [], 0.0
    while len(q) > 1:
        if e[-1] <= (100 * EPS) ** 2 * (total + q[-1]):
            found.append(total + q.pop())
            e.pop()
            continue
        differences = qd_sweep(q, e, 0.0)[2]
        shift = (1 - 8 * EPS * len(q)) / sum(1 / d if d else math.inf for d in differences)
        if total + shift == total:
            shift = 0.0
        swept = qd_sweep(q, e, shift)
        while shift and not min(swept[2]) >= 0:  # rounding took it too far
            shift = shift / 2 if total + shift / 2 != total else 0.0
            swept = qd_sweep(q, e, shift)
        q, e, total = swept[0], swept[1], total + shift
    return np.array(sorted(found + [total + x for x in q], reverse=True))


def twisted_direction(diagonal: np.ndarray, upper: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """Unit vector that ``B'B`` stretches by ``value``, for the bidiagonal ``B``.

    ``B'B - value`` is factored from the top and from the bottom. Where both meet with the smallest
    remainder, the vector is largest, and it follows from there without cancellation. Of equal
    values each gets a vector at right angles to the ``others``.
    """
    n = len(diagonal)
    pivots, steps = diagonal**2, upper / diagonal[:-1]
    tiny = lambda x: x if x else EPS * EPS * value
    top, down = np.empty(n), np.empty(n - 1)
    top[0] = -value
    for i in range(n - 1):
        down[i] = pivots[i] * steps[i] / tiny(top[i] + pivots[i])
        top[i + 1] = down[i] * steps[i] * top[i] - value
    bottom, up = np.empty(n), np.empty(n - 1)
    bottom[-1] = pivots[-1] - value
    for i in range(n - 2, -1, -1):
        share = pivots[i] / tiny(pivots[i] * steps[i] ** 2 + bottom[i + 1])
        up[i] = steps[i] * share
        bottom[i] = bottom[i + 1] * share - value
    best, most = np.zeros(n), 0.0
    for twist in np.argsort(np.abs(top + bottom + value), kind="stable"):
        z = np.zeros(n)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in others:
                z -= (z @ other) * other
        left = np.linalg.norm(z)
        if left > most:
            best, most = z / left, left
        if left > 0.5:
            break
    return best


def principal_directions(factor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of ``factor`` and their right singular vectors, as columns.

    Values that are zero but for rounding are left out.
    """
    diagonal, upper, right = bidiagonal(factor)
    size = np.linalg.norm(factor)
    if not size:
        return np.zeros(0), np.zeros((len(factor), 0))
    diagonal[np.abs(diagonal) < EPS * size] = EPS * size  # the algorithm needs a nonzero diagonal
    values = squared_singular_values(diagonal, upper)
    values = values[: int(np.sum(values[:count] > (len(factor) * EPS * 8 * size) ** 2))]
    directions: list[np.ndarray] = []
    for i, value in enumerate(values):
        close = [directions[j] for j in range(i) if values[j] - value < 1e-3 * value]
        directions.append(twisted_direction(diagonal, upper, value, close))
    return values, right @ np.array(directions).reshape(-1, len(factor)).T


# -- The distributed steps -------------------------------------------------------------------


def matrix(batch: pd.DataFrame) -> np.ndarray:
    return np.stack(batch["x"].to_numpy()).astype("int64")


def column_sums(fit: DataFrame, width: int) -> np.ndarray:
    """Exact sum of each entry, then the number of vectors: one small row for each entry and task is shuffled."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width + 1, "int64")
        for batch in batches:
            if len(batch):
                total += np.append(matrix(batch).sum(0), len(batch))
        yield pd.DataFrame({"entry": np.arange(width + 1), "total": total})

    sums = fit.mapInPandas(add, "entry int, total long").groupBy("entry").agg(F.sum("total").alias("total"))
    return np.array([r["total"] for r in sums.orderBy("entry").collect()], "int64")


def reduced(fit: DataFrame, mean: np.ndarray) -> np.ndarray:
    """One triangular factor of all centred vectors."""
    width, kind = len(mean), "part long, factor binary"

    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factor = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                factor = triangle(np.vstack([factor, matrix(batch) - mean]))
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "factor": [factor.tobytes()]})

    def stack(rows: list[bytes]) -> np.ndarray:
        return triangle(np.vstack([np.frombuffer(r).reshape(width, width) for r in rows]))

    def reduce_factors(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        return pd.DataFrame({"part": [group["part"].iloc[0] // STACKED], "factor": [stack(list(group["factor"])).tobytes()]})

    factors = stored(fit.mapInPandas(reduce_rows, kind), "whitening")
    while factors.count() > STACKED:
        factors = stored(factors.groupBy(F.floor(F.col("part") / STACKED)).applyInPandas(reduce_factors, kind), "whitening")
    return stack([r["factor"] for r in factors.orderBy("part").collect()])


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors it was fitted on."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    total: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of centred vectors along the directions, with unit variance."""
        return (vectors - self.sums / self.n) @ (self.directions / np.sqrt(self.values))


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``(key, x)``: vectors of finite entries, each entry rounded down to whole steps."""
    entry = lambda c: c.cast("double") * STEPS
    fine = F.forall(vector, lambda c: F.coalesce(F.abs(entry(c)) < LARGEST, F.lit(False)))
    kept = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & fine)
    return kept.select(F.col(key).alias(key), F.transform(vector, lambda c: F.floor(entry(c))).alias("x"))


def fit_whitening(fit: DataFrame, width: int, components: int) -> Whitening | None:
    """The directions of largest variance of the distinct vectors ``fit``; none without variance."""
    *sums, n = column_sums(fit, width).tolist()
    if n < 2:
        return None
    factor = reduced(fit, np.array(sums) / n)
    values, directions = principal_directions(factor, components)
    if not len(values):
        return None
    return Whitening(n, np.array(sums), values / n, directions, float(np.sum(factor**2)) / n)


def whiten(vectors: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's coordinates along the ``components`` directions of largest variance, scaled to unit variance.

    Directions are learned from each distinct vector once, so copies do not weigh more. A row for
    every usable vector and direction: ``n`` distinct vectors, ``deviation`` (squared distance from
    the mean, times ``n`` squared, exact), ``whitened``, ``explained`` (the direction's share of all
    variance) and ``identity_error`` (how far the whitened covariance is from the identity).

    Vectors that are null, empty or hold null, non-finite or huge entries give no rows; nor do those
    whose number of entries is not the most frequent one. Repeated rows are returned each. Directions
    without variance are left out, so equal vectors alone, or an empty table, give an empty result.
    """
    schema = f"{key} {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = stored(usable(vectors, key, vector), "whitening")
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    model = None
    if widths:
        rows = rows.where(F.size("x") == widths["width"])
        fit = stored(rows.select("x").distinct(), "whitening")
        model = fit_whitening(fit, widths["width"], components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def coordinates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = matrix(batch)
                more = {"squares": (x * x).sum(1), "along": x @ model.sums, "whitened": list(model.apply(x))}
                yield batch.drop(columns="x").assign(**more)

    found = "squares long, along long, whitened array<double>"
    places = range(len(model.values))
    pairs = [(i, j) for i in places for j in places if i <= j]
    apart = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j)) for i, j in pairs]
    error = max(fit.mapInPandas(coordinates, found).agg(*apart).first())
    whole = lambda number: F.lit(str(number)).cast("decimal(38,0)")
    n, of_sums = model.n, sum(s * s for s in model.sums.tolist())
    # The sum over entries of (n x - sum)^2, multiplied out.
    deviation = whole(n * n) * F.col("squares").cast("decimal(19,0)") - whole(2 * n) * F.col("along").cast("decimal(19,0)") + whole(of_sums)
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.values])
    spread = rows.mapInPandas(coordinates, f"{schema.split(', ')[0]}, {found}").select(
        key, deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")
    )
    return spread.select(
        key,
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
