"""Whitening of embeddings by shifted Cholesky QR.

The centred rows are made orthogonal in passes over the table. Each pass sums the
Gram matrix of the rows as the passes before left them, and its Cholesky factor R
turns them again by a triangular solve. A small shift keeps each factor defined,
also where dimensions depend on one another, and fades from the product of the
factors, whose singular vectors are the principal components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.sinks.stored import stored
from chainrisk.sources.tables import read_table

SCALE, OFFSET = 64, 1_000_000  # how the entries of an embedding become integers
ROWS = 1 << 12  # rows worked on together
MOST_PASSES = 8
# Variances below this share of the largest one are rounding errors, not components.
LEAST_SHARE = 1e-11


@dataclass(frozen=True)
class Whitening:
    """What a fit learned: plain arrays whose size depends on the number of dimensions alone."""

    n: int  # distinct vectors
    sums: np.ndarray  # per dimension, exact
    variances: np.ndarray  # of the components, falling
    total_variance: float
    directions: np.ndarray  # one column a component, already divided by its deviation

    def centred(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.n, self.sums)


def integer_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Add ``x``: the entries of ``column`` as integers. Rows whose vector is NULL, empty or not finite are left out."""
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where(F.coalesce((F.size(column) > 0) & finite, F.lit(False)))
    return usable.withColumn("x", F.transform(column, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET))


def matrices(batches: Iterator[pa.RecordBatch], column: str = "x") -> Iterator[np.ndarray]:
    """The rows of a list column as matrices of some thousand rows."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            lists = batch.column(column).slice(at, ROWS)
            yield lists.flatten().to_numpy().reshape(len(lists), -1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``; the whole part of the mean is taken off in integers, so no digits are lost."""
    whole, rest = np.divmod(sums, n)
    return (x - whole) - rest / n


def solve_rows(rows: np.ndarray, r: np.ndarray) -> np.ndarray:
    """``rows @ inverse(r)`` for an upper triangular ``r``, column by column."""
    solved = np.empty_like(rows)
    for j in range(len(r)):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ r[:j, j]) / r[j, j]
    return solved


def summed(table: DataFrame, terms: Callable[[np.ndarray], np.ndarray], kind: str, column: str = "x") -> np.ndarray:
    """The sum over all rows of what ``terms`` gives for a matrix of rows, in a flat array.

    Each task adds up its own rows; the sums of the tasks are added by position.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for rows in matrices(batches, column):
            found = terms(rows)
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["i", "v"])

    parts = table.select(column).mapInArrow(add, f"i long, v {kind}").groupBy("i").agg(F.sum("v").alias("v"))
    found = parts.toArrow().sort_by("i")
    return found["v"].to_numpy()


def fit_whitening(distinct: DataFrame, components: int | None = None) -> Whitening | None:
    """Fit on the integer vectors in ``x``, each counted as often as it occurs; None for an empty table."""
    size = distinct.agg(F.count("x"), F.min(F.size("x")), F.max(F.size("x"))).first()
    n, width = size[0], size[2]
    if not n:
        return None
    if size[1] != width:
        raise ValueError(f"the vectors have from {size[1]} to {width} dimensions")
    sums = summed(distinct, lambda x: x.sum(axis=0), "long")
    factors: list[np.ndarray] = []
    upper = np.eye(width)
    total_variance = 0.0
    for turn in range(MOST_PASSES):

        def gram(x: np.ndarray) -> np.ndarray:
            rows = centred(x, n, sums)
            for r in factors:
                rows = solve_rows(rows, r)
            return rows.T @ rows

        g = summed(distinct, gram, "double").reshape(width, width)
        g = (g + g.T) / 2
        if not turn:
            total_variance = float(np.trace(g)) / n
            if not total_variance:
                return Whitening(n, sums, np.zeros(0), 0.0, np.zeros((width, 0)))
        spread = np.linalg.eigvalsh(g)
        # Rows are orthogonal once every direction has length 1, or none where dimensions depend on one another.
        if turn > 1 and np.all(np.minimum(abs(spread - 1), abs(spread)) < 1e-12 * width):
            break
        shift = 11 * np.finfo(float).eps * width * spread[-1]
        r = np.linalg.cholesky(g + shift * np.eye(width)).T
        factors.append(r)
        upper = r @ upper
    _, singular, directions = np.linalg.svd(upper)
    variances = singular**2 / n
    kept = int((variances > LEAST_SHARE * variances[0]).sum())
    kept = min(kept, components or kept)
    return Whitening(n, sums, variances[:kept], total_variance, directions[:kept].T / np.sqrt(variances[:kept]))


def whiten(table: DataFrame, fit: Whitening, column: str = "x") -> DataFrame:
    """Add ``whitened``: each row's components, with variance 1 and no correlation over the fitted vectors."""

    @F.arrow_udf("array<double>")
    def project(x: pa.Array) -> pa.Array:
        width = fit.directions.shape[1]
        found = [fit.centred(rows) @ fit.directions for rows in matrices(iter([pa.record_batch([x], ["x"])]))]
        flat = np.concatenate(found).ravel() if found else np.zeros(0)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * width, pa.int32()), pa.array(flat))

    return table.withColumn("whitened", project(column))


def identity_error(whitened: DataFrame) -> float:
    """The largest entry by which the covariance of ``whitened`` differs from the identity."""
    n = whitened.count()
    mean = summed(whitened, lambda rows: rows.sum(axis=0), "double", "whitened") / n
    products = summed(whitened, lambda rows: (rows - mean).T @ (rows - mean), "double", "whitened")
    return float(abs(products.reshape(len(mean), -1) / n - np.eye(len(mean))).max())


def whitened_embeddings(spark: SparkSession, tables: str, components: int = 16) -> DataFrame:
    """Each embedding on the first principal components of all distinct ones, scaled to variance 1.

    One row for each vector and component: ``deviation`` is the exact sum of
    ``(n * x - sum)`` squared, ``explained`` the component's share of the variance.
    Vectors that are NULL, empty or not finite give no rows, repeated ones count
    once in the fit and are all returned. Components without variance are left out.
    """
    usable = integer_vectors(read_table(spark, tables, "embeddings").select("vec_id", "embedding")).select("vec_id", "x")
    distinct = stored(usable.select("x").distinct(), "distinct-vectors")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit = fit_whitening(distinct, components)
    if fit is None or not len(fit.variances):
        return spark.createDataFrame([], schema)
    error = identity_error(whiten(distinct, fit))
    sums = F.array(*[F.lit(int(s)) for s in fit.sums])
    gaps = F.zip_with("x", sums, lambda x, s: x * F.lit(fit.n) - s)
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap * gap)
    shares = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances])
    rows = whiten(usable.withColumn("deviation", deviation), fit).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    )
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
