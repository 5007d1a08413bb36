"""Gaussian models of measurement vectors: fitting, scoring and their summary tables.

Fitting is one pass over the rows: every task reduces its vectors to a count, a mean and a matrix of
summed products of deviations, and those are merged in two steps. Only a bounded number of d x d
matrices reaches the driver, where NumPy decomposes the sum. Scoring is a column expression over
the model's matrix. Both work for vectors of any width.

The multivariate density tolerates a singular covariance S the way MLlib's Gaussian does:
eigenvalues at or below ``eps * d * max_eigenvalue`` count as zero, the pseudo-inverse and the
pseudo-determinant use the others, and the constant keeps the full d:

    log p(x) = -0.5 * (d ln(2 pi) + ln pdet(S) + (x - mu)' pinv(S) (x - mu))
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import is_valid_vector, vector_problem

MACHINE_EPSILON = float(np.finfo(float).eps)


def valid_observations(df: DataFrame, dim: int, features_col: str = "features", key: str = "obs_id") -> DataFrame:
    """Rows whose vector has ``dim`` non-NULL finite elements, one per ``key`` (repeats are copies).

    The filter runs before the de-duplication, and the de-duplication aggregates map-side, so a
    key delivered many times is collapsed before the shuffle.
    """
    return df.filter(is_valid_vector(F.col(features_col), dim)).dropDuplicates([key])


def invalid_observations(df: DataFrame, dim: int, features_col: str = "features", key: str = "obs_id") -> DataFrame:
    """Rows that cannot be scored, one per ``key``, with ``reason`` (see ``vector_problem``)."""
    return (df.dropDuplicates([key])
            .withColumn("reason", vector_problem(F.col(features_col), dim))
            .filter(F.col("reason").isNotNull()))


MERGED_PARTS = 64
PARTS = pa.schema([("n", pa.int64()), ("mean", pa.list_(pa.float64())), ("scatter", pa.list_(pa.float64()))])


def _merge(parts: Iterable[tuple[int, np.ndarray, np.ndarray]], dim: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, mean and summed products of deviations of all parts together."""
    n, mean, scatter = 0, np.zeros(dim), np.zeros((dim, dim))
    for m, other, more in parts:
        shift = np.asarray(other) - mean
        scatter = scatter + np.reshape(more, (dim, dim)) + np.outer(shift, shift) * (n * m / (n + m))
        mean = mean + shift * (m / (n + m))
        n += m
    return n, mean, scatter


def _batch_moments(batches: Iterable[pa.RecordBatch], dim: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            x = batch.column(0).flatten().to_numpy().reshape(-1, dim)
            x0 = x[0]  # taken off first, so that a constant feature has a variance of exactly 0
            mean = (x - x0).mean(axis=0)
            centred = x - x0 - mean
            yield len(x), x0 + mean, centred.T @ centred


def _as_row(part: tuple[int, np.ndarray, np.ndarray]) -> list[pa.Array]:
    return [pa.array([v], f.type) for v, f in zip((part[0], part[1], part[2].ravel()), PARTS)]


def partial_moments(df: DataFrame, dim: int, features_col: str = "features") -> DataFrame:
    """``n, mean, scatter`` of at most ``MERGED_PARTS`` parts of the rows, which all have valid vectors."""
    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = _merge(_batch_moments(batches, dim), dim)
        if part[0]:
            yield pa.RecordBatch.from_arrays(_as_row(part), schema=PARTS)

    def merged(table: pa.Table) -> pa.Table:
        rows = zip(*(table.column(c).to_pylist() for c in PARTS.names))
        return pa.Table.from_arrays(_as_row(_merge(rows, dim)), schema=PARTS)

    columns = "n bigint, mean array<double>, scatter array<double>"
    parts = df.select(F.col(features_col).cast("array<double>")).mapInArrow(reduced, columns)
    return (parts.withColumn("part", F.spark_partition_id() % MERGED_PARTS)
            .groupBy("part").applyInArrow(merged, columns))


@dataclass(frozen=True)
class Moments:
    """Collected one-pass statistics: row count, means and the sample covariance matrix.

    Entries are None where they are undefined (no rows; fewer than two rows for a covariance).
    """

    n: int
    mean: list
    cov: list

    @staticmethod
    def of(df: DataFrame, dim: int, features_col: str = "features") -> "Moments":
        """Reduce ``df`` in one pass; a bounded number of partial results reaches the driver."""
        n, mean, scatter = _merge(partial_moments(df, dim, features_col).collect(), dim)
        if n < 2:
            return Moments(n, mean.tolist() if n else [None] * dim, [[None] * dim] * dim)
        return Moments(n, mean.tolist(), ((scatter + scatter.T) / (2 * (n - 1))).tolist())

    @property
    def dim(self) -> int:
        return len(self.mean)


def column_stats(spark, mom: Moments) -> DataFrame:
    """``feature, n, mean, variance`` rows (sample variance) from collected moments."""
    rows = [(i, mom.n, mom.mean[i], mom.cov[i][i]) for i in range(mom.dim)]
    return spark.createDataFrame(rows, "feature int, n bigint, mean double, variance double")


def covariance_rows(spark, mom: Moments) -> DataFrame:
    """``i, j, cov`` for every ordered pair; (i, j) and (j, i) hold the same aggregate, bit for bit."""
    rows = [(i, j, mom.cov[i][j]) for i in range(mom.dim) for j in range(mom.dim)]
    return spark.createDataFrame(rows, "i int, j int, cov double")


def correlation_rows(spark, mom: Moments) -> DataFrame:
    """``i, j, corr``: Pearson correlation, 1.0 on the diagonal, NULL off it for a constant feature."""
    def corr(i: int, j: int):
        if i == j:
            return 1.0
        c, vi, vj = mom.cov[i][j], mom.cov[i][i], mom.cov[j][j]
        if c is None or vi is None or vj is None or vi * vj == 0:
            return None
        return c / math.sqrt(vi * vj)
    rows = [(i, j, corr(i, j)) for i in range(mom.dim) for j in range(mom.dim)]
    return spark.createDataFrame(rows, "i int, j int, corr double")


def model_table(spark, mom: Moments) -> DataFrame:
    """``n, mean ARRAY<DOUBLE>, cov ARRAY<ARRAY<DOUBLE>>``: the fitted model as one row."""
    return spark.createDataFrame([(mom.n, mom.mean, mom.cov)],
                                 "n bigint, mean array<double>, cov array<array<double>>")


def _constant(values: np.ndarray) -> Column:
    """A vector or matrix as one constant, whatever its size."""
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<double>" if values.ndim == 1 else "array<array<double>>")


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


@dataclass(frozen=True)
class GaussianModel:
    """Mean and sample covariance of d features, with the pseudo-inverse factors used for scoring."""

    n: int
    mean: np.ndarray
    cov: np.ndarray

    @staticmethod
    def from_moments(mom: Moments) -> "GaussianModel":
        if mom.n < 2:
            raise ValueError(f"a Gaussian needs at least 2 valid rows to estimate a covariance, got {mom.n}")
        return GaussianModel(mom.n, np.array(mom.mean, dtype=float), np.array(mom.cov, dtype=float))

    @staticmethod
    def from_model_row(row) -> "GaussianModel":
        return GaussianModel(int(row["n"]), np.array(row["mean"], dtype=float), np.array(row["cov"], dtype=float))

    @property
    def dim(self) -> int:
        return len(self.mean)

    def whitening(self) -> tuple[np.ndarray, float]:
        """``W`` with ``W W' = pinv(S)`` over the kept eigenvalues, and ``ln pdet(S)``."""
        values, vectors = np.linalg.eigh(self.cov)
        tol = MACHINE_EPSILON * self.dim * float(values.max(initial=0.0))
        keep = values > tol
        if not keep.any():
            raise ValueError("the covariance matrix has no eigenvalue above the tolerance")
        return vectors[:, keep] / np.sqrt(values[keep]), float(np.sum(np.log(values[keep])))

    def _centred(self, features: Column) -> Column:
        return F.zip_with(features, _constant(self.mean), lambda x, m: x - m)

    def squared_distance(self, features: Column) -> Column:
        """Column expression of a vector's squared Mahalanobis distance from the mean."""
        w, _ = self.whitening()

        def distance(centred: Column) -> Column:
            along = F.transform(_constant(w.T), lambda axis: _dot(centred, axis))
            return F.aggregate(along, F.lit(0.0), lambda total, z: total + z * z)

        # wrapped in an array so that the centred vector is computed once, not once per axis
        return F.transform(F.array(self._centred(features)), distance)[0]

    def log_density(self, features: Column) -> Column:
        """Column expression of the log density of a vector column under this model."""
        const = self.dim * math.log(2 * math.pi) + self.whitening()[1]
        return F.lit(-0.5) * (F.lit(const) + self.squared_distance(features))

    def contributions(self, features: Column) -> Column:
        """What each feature adds to the squared distance from the mean, as an array; its sum is the distance."""
        w, _ = self.whitening()

        def shares(centred: Column) -> Column:
            pulled = F.transform(_constant(w @ w.T), lambda row: _dot(centred, row))
            return F.zip_with(centred, pulled, lambda v, p: v * p)

        return F.transform(F.array(self._centred(features)), shares)[0]

    def log_density_numpy(self, x: np.ndarray) -> np.ndarray:
        """The same log density in NumPy, for checks on small inputs."""
        w, log_pdet = self.whitening()
        z = (np.atleast_2d(x) - self.mean) @ w
        return -0.5 * (self.dim * math.log(2 * math.pi) + log_pdet + np.sum(z * z, axis=1))


def fit_gaussian(valid: DataFrame, dim: int, features_col: str = "features") -> GaussianModel:
    """Fit the full-covariance Gaussian of ``valid`` rows."""
    return GaussianModel.from_moments(Moments.of(valid, dim, features_col))


def bivariate_moments(df: DataFrame, x: Column, y: Column) -> DataFrame:
    """One row: ``n, mean_x, mean_y, var_x, var_y, rho`` (sample variances, Pearson correlation)."""
    var_x = F.var_samp(x)
    var_y = F.var_samp(y)
    return df.agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"),
        var_x.alias("var_x"), var_y.alias("var_y"),
        F.try_divide(F.covar_samp(x, y), F.sqrt(var_x * var_y)).alias("rho"))


@dataclass(frozen=True)
class BivariateModel:
    """Two-variable Gaussian: means, sample variances and the correlation rho."""

    n: int
    mean_x: float
    mean_y: float
    var_x: float
    var_y: float
    rho: float

    @staticmethod
    def from_row(row) -> "BivariateModel":
        if row["n"] < 2:
            raise ValueError(f"a bivariate Gaussian needs at least 2 valid rows, got {row['n']}")
        model = BivariateModel(int(row["n"]), row["mean_x"], row["mean_y"], row["var_x"], row["var_y"], row["rho"])
        if not model.var_x > 0 or not model.var_y > 0 or model.rho is None or abs(model.rho) >= 1:
            raise ValueError("degenerate bivariate fit (zero variance or |rho| = 1); "
                             "use the multivariate model, which tolerates a singular covariance")
        return model

    def _parts(self, x: Column, y: Column, center_y_on_x: bool) -> tuple[Column, float]:
        sx, sy = math.sqrt(self.var_x), math.sqrt(self.var_y)
        zx = (x - F.lit(self.mean_x)) / F.lit(sx)
        zy = (y - F.lit(self.mean_x if center_y_on_x else self.mean_y)) / F.lit(sy)
        one_minus = 1 - self.rho * self.rho
        exponent = -(zx * zx + zy * zy - F.lit(2 * self.rho) * zx * zy) / F.lit(2 * one_minus)
        norm = 2 * math.pi * sx * sy * math.sqrt(one_minus)
        return exponent, norm

    def density(self, x: Column, y: Column, center_y_on_x: bool = False) -> Column:
        """``exp(-(zx^2 + zy^2 - 2 rho zx zy) / (2 (1 - rho^2))) / (2 pi sx sy sqrt(1 - rho^2))``.

        ``center_y_on_x`` reproduces the original formula, which centres y on the mean of x.
        """
        exponent, norm = self._parts(x, y, center_y_on_x)
        return F.exp(exponent) / F.lit(norm)

    def log_density(self, x: Column, y: Column, center_y_on_x: bool = False) -> Column:
        """The exponent plus the log of the normalising factor; finite where the density underflows."""
        exponent, norm = self._parts(x, y, center_y_on_x)
        return exponent - F.lit(math.log(norm))


def fit_bivariate(valid: DataFrame, x: Column, y: Column) -> BivariateModel:
    """Fit the bivariate model of two columns; six numbers reach the driver."""
    return BivariateModel.from_row(bivariate_moments(valid, x, y).first())
