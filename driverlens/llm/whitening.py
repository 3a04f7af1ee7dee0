"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

The centred vectors A are factored as A = Q R by repeated Cholesky steps: each
pass over the rows sums the Gram matrix of A R1⁻¹ R2⁻¹ ..., whose triangular
factor joins the list.  The first factor is of a slightly shifted matrix, so
that nearly dependent dimensions do no harm.  R is as small as the vectors are
long, and its singular vectors are the components.  Unlike a plain covariance
matrix, this keeps weak components precise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.session import materialize, ship_package

MOST_PASSES = 10
_PRECISION = np.finfo(float).eps


@dataclass
class Whitening:
    """What ``fit_whitening`` learns: the fitted rows' count, sums and components (as columns, strongest first)."""

    rows: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def centre(self) -> np.ndarray:
        return np.array([s / self.rows for s in self.sums])


def _matrix(vectors: pd.Series, centre: np.ndarray) -> np.ndarray:
    return np.concatenate(vectors.to_numpy()).reshape(len(vectors), -1) - centre


def divide(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``, column by column."""
    solved = np.empty_like(rows)
    for i in range(len(factor)):
        solved[:, i] = (rows[:, i] - solved[:, :i] @ factor[:i, i]) / factor[i, i]
    return solved


def _gram(vectors: DataFrame, prepare: Callable[[pd.Series], np.ndarray], size: int) -> np.ndarray:
    """Sum over all rows of the products of each two of ``size`` prepared columns."""

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = prepare(batch["vector"])
            total += rows.T @ rows
        yield pd.DataFrame({"place": np.arange(size * size), "product": total.ravel()})

    products = vectors.select("vector").mapInPandas(multiply, "place long, product double")
    found = products.groupBy("place").agg(F.sum("product").alias("product")).toPandas()  # size * size rows
    total = np.zeros(size * size)
    total[found["place"]] = found["product"]
    return total.reshape(size, size)


def shifted_cholesky(gram: np.ndarray) -> np.ndarray:
    """Upper triangular R with RᵀR = ``gram``, plus the least tried multiple of the identity that makes R exist."""
    shift = 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, 11 * len(gram) * (len(gram) + 1) * _PRECISION * np.trace(gram), np.finfo(float).tiny)


def usable_vectors(rows: DataFrame, vector: str = "vector") -> DataFrame:
    """``rows`` whose vector is not null, not empty, and without null, infinite or not-a-number entries."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)


def fit_whitening(rows: DataFrame) -> Whitening | None:
    """Learn the components of all ``rows(vector)``; None if there are no rows.

    Vectors hold numbers without nulls (see ``usable_vectors``) and must be
    equally long; other lengths are an error.  Repeated rows count as often as
    they occur.  Directions in which the rows do not differ are no components.
    Other columns are not read.
    """
    ship_package(rows.sparkSession)
    sums = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col"), F.count("*")).orderBy("pos").collect()
    if not sums:
        return None
    count = sums[0][2]
    if any(n != count for _, _, n in sums):
        raise ValueError("the vectors differ in length")
    fitted = Whitening(count, [s for _, s, _ in sums], np.empty((len(sums), 0)), np.empty(0), 0.0)
    factors: list[np.ndarray] = []
    for _ in range(MOST_PASSES):
        centre, done = fitted.centre, list(factors)

        def orthogonalise(vectors: pd.Series, centre=centre, done=done) -> np.ndarray:
            solved = _matrix(vectors, centre)
            for factor in done:
                solved = divide(solved, factor)
            return solved

        gram = _gram(rows, orthogonalise, len(sums))
        # columns are orthogonal with length 1, or 0 where the rows do not differ
        if not gram.any() or factors and np.abs(gram @ gram - gram).max() < 100 * len(gram) * _PRECISION:
            break
        factors.append(shifted_cholesky(gram))
    if not factors:
        return fitted
    _, lengths, directions = np.linalg.svd(np.linalg.multi_dot([*factors[::-1], np.eye(len(sums))]))
    kept = lengths > 1e-7 * lengths[0]
    components = directions[kept].T
    components *= np.sign(components[np.abs(components).argmax(axis=0), np.arange(components.shape[1])])
    fitted.components, fitted.variances = components, lengths[kept] ** 2 / count
    fitted.total_variance = float((lengths**2).sum() / count)
    return fitted


def whiten(rows: DataFrame, fitted: Whitening, components: int | None = None, into: str = "whitened") -> DataFrame:
    """``rows(vector, ...)`` with column ``into``: the row's values on the strongest components, each of unit variance.

    Other columns pass through; a column already named ``into`` is replaced.
    """
    ship_package(rows.sparkSession)
    centre, turn = fitted.centre, (fitted.components / np.sqrt(fitted.variances))[:, :components]

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(_matrix(vectors, centre) @ turn))

    return rows.withColumn(into, project("vector"))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of ``whitened(vector)`` and the identity matrix."""

    def with_ones(vectors: pd.Series) -> np.ndarray:
        return np.column_stack([_matrix(vectors, np.zeros(components)), np.ones(len(vectors))])

    products = _gram(whitened, with_ones, components + 1)
    count, means = products[-1, -1], products[-1, :-1] / products[-1, -1]
    return float(np.abs(products[:-1, :-1] / count - np.outer(means, means) - np.eye(components)).max())


def whitening_report(spark: SparkSession, data_dir: str, components: int = 32) -> DataFrame:
    """Every embedding on the strongest ``components`` of all of them, in steps of 1/64.

    ``deviation`` is the exact squared distance from the mean, scaled by the
    squared number of rows; it is null where it exceeds 64 bits.
    """
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    embeddings = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "embedding")
    rows = embeddings.select("vec_id", steps.alias("vector"))
    fitted = fit_whitening(rows)
    shape = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not fitted.variances.size:
        return spark.createDataFrame([], shape)
    used = min(components, len(fitted.variances))
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums])
    apart = F.zip_with("vector", sums, lambda x, s: (x * fitted.rows - s).cast("decimal(19,0)"))
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, x: (a + x * x).cast("decimal(38,0)"))
    whitened = materialize(whiten(rows.withColumn("deviation", squares.try_cast("long")), fitted, used), "whitened")
    error = identity_error(whitened.select(F.col("whitened").alias("vector")), used)
    explained = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances[:used]])
    each = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
