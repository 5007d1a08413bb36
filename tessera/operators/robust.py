"""Robust Gaussian fit: the mean and covariance of the most compact half of the rows.

Outliers pull an ordinary fit towards themselves and stretch it, which can hide them. The minimum
covariance determinant looks for the core, the ``h`` rows whose covariance has the smallest determinant.
Refitting on the ``h`` rows nearest to a fit never raises the determinant, so:

1. Tasks refine many random starts on a bounded sample of the rows until they stop improving.
2. The best few are refined on all rows. Each step is one pass that measures all rows, kept while the
   nearest ``h`` are selected, and one that fits these. No step sorts the rows or moves them.
3. The best of those is refined until the core is exactly the nearest ``h`` rows, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.gaussian import MACHINE_EPSILON, GaussianModel, fit_gaussian
from tessera.operators.ordinal import with_position

SAMPLE = 10_000  # rows that the random starts see
STARTS = 1000
FINALISTS = 3  # refined on all rows
IMPROVEMENT = 1e-10  # of the log determinant; less means that the core stays the same
COLLECTED = 50_000  # numbers that a selection may bring to one place
ACCURACY = 10_000  # of approximate percentiles


def kth_smallest(rows: DataFrame, column: str, k: int) -> float:
    """The ``k``-th smallest value of a number column, from 1, exactly.

    Approximate percentiles around the rank leave a small share of the rows, until few enough are left
    to be sorted in one place.
    """
    rows, margin = rows.select(column), 2 / ACCURACY
    n = rows.count()
    while n > COLLECTED:
        around = [min(1.0, max(0.0, k / n + side)) for side in (-margin, margin)]
        low, high = rows.agg(F.percentile_approx(column, around, ACCURACY)).first()[0]
        value = F.col(column)
        below, at_low, between, at_high = rows.agg(F.count_if(value < low), F.count_if(value == low), F.count_if((value > low) & (value < high)),
                                                   F.count_if((value == high) & (value > low))).first()
        if not below < k <= below + at_low + between + at_high:
            margin *= 2
        elif k <= below + at_low:
            return low
        elif k > below + at_low + between:
            return high
        else:
            rows, k, n = rows.filter((value > low) & (value < high)), k - below - at_low, between
    return sorted(r[0] for r in rows.collect())[k - 1]


def median(rows: DataFrame, column: str, n: int) -> float:
    """The exact median of ``n`` rows; the mean of the middle two if ``n`` is even."""
    middle = kth_smallest(rows, column, (n + 1) // 2)
    return middle if n % 2 else (middle + kth_smallest(rows, column, n // 2 + 1)) / 2


def nearest(rows: DataFrame, distance: Column, h: int, key: str = "obs_id") -> Column:
    """A condition that holds for exactly the ``h`` rows with the smallest distance, ties to the smaller key."""
    scored = rows.select(key, distance.alias("distance")).persist(StorageLevel.MEMORY_AND_DISK)
    bound = kth_smallest(scored, "distance", h)
    nearer, tied = scored.agg(F.count_if(F.col("distance") < bound), F.count_if(F.col("distance") == bound)).first()
    scored.unpersist()
    if nearer + tied == h:
        return distance <= bound
    last = with_position(scored.filter(F.col("distance") == bound), [key]).filter(F.col("position") == h - nearer - 1).first()[key]
    return (distance < bound) | ((distance == bound) & (F.col(key) <= last))


def core_size(n: int, dim: int) -> int:
    """Rows in the core of ``n`` rows: just over half, so that outliers can't be a majority of it."""
    return (n + dim + 1) // 2


def _log_det(cov: np.ndarray) -> float:
    """Log determinant, minus infinity for a singular covariance, whatever the scales of the features."""
    scale = np.sqrt(cov.diagonal())
    if not scale.all():
        return -np.inf
    values = np.linalg.eigvalsh(cov / np.outer(scale, scale))
    return float(np.log(values).sum() + 2 * np.log(scale).sum()) if values[0] > MACHINE_EPSILON * len(cov) * values[-1] else -np.inf


def concentrate(x: np.ndarray, h: int, rng: np.random.Generator) -> tuple[float, np.ndarray, np.ndarray]:
    """Log determinant, mean and covariance that one random start leads to on the rows of ``x``."""
    order, dim = rng.permutation(len(x)), x.shape[1]
    size = dim + 1
    cov = np.cov(x[order[:size]].T).reshape(dim, dim)
    while _log_det(cov) == -np.inf and size < len(x):  # a start needs a volume
        size += dim + 1
        cov = np.cov(x[order[:size]].T).reshape(dim, dim)
    mean, best = x[order[:size]].mean(axis=0), np.inf
    while _log_det(cov) > -np.inf:
        centred = x - mean
        core = x[np.argpartition(np.einsum("ij,ij->i", centred @ np.linalg.inv(cov), centred), h - 1)[:h]]
        mean, cov = core.mean(axis=0), np.cov(core.T).reshape(dim, dim)
        if _log_det(cov) > best - IMPROVEMENT:
            break
        best = _log_det(cov)
    return _log_det(cov), mean, cov


def _first_fits(rows: DataFrame, n: int, dim: int, key: str, starts: int, sample: int) -> list[GaussianModel]:
    """The best different fits of random starts on a sample chosen by a hash of the key."""
    chosen = rows.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < min(1.0, sample / n) * (1 << 20))
    x = np.array([r[0] for r in chosen.orderBy(key).select("features").collect()], float)
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)  # a determinant doesn't depend on units
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(x / scale)  # about `sample` rows

    def fits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [concentrate(shared.value, core_size(len(shared.value), dim), np.random.default_rng(seed)) for seed in batch["id"]]
            yield pd.DataFrame({"log_det": [f[0] for f in found], "mean": [f[1] for f in found], "cov": [f[2].ravel() for f in found]})

    found = spark.range(starts).mapInPandas(fits, "log_det double, mean array<double>, cov array<double>")
    best = (found.groupBy(F.round("log_det", 6).alias("log_det")).agg(F.min(F.struct("mean", "cov")).alias("fit"))
            .orderBy("log_det").limit(FINALISTS).collect())
    if best[0]["log_det"] == -np.inf:
        raise ValueError("the core has a singular covariance: half of the rows agree in a feature or a combination of features")
    return [GaussianModel(len(x), r["fit"]["mean"] * scale, np.reshape(r["fit"]["cov"], (dim, dim)) * np.outer(scale, scale)) for r in best]


def _measured(rows: DataFrame, fit: GaussianModel, bound: float | None = None) -> DataFrame:
    """``distance`` of every row from ``fit``; with a ``bound``, the ``features`` of the rows within it instead."""
    mean, axes = np.asarray(fit.mean, float), fit.whitening()[0]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(mean))
            distance = (((x - mean) @ axes) ** 2).sum(axis=1)
            if bound is None:
                yield pa.RecordBatch.from_arrays([pa.array(distance)], ["distance"])
            else:
                yield batch.filter(pa.array(distance <= bound))

    return rows.select("features").mapInArrow(measure, "distance double" if bound is None else "features array<double>")


def _refined(rows: DataFrame, fit: GaussianModel, h: int, dim: int) -> tuple[float, GaussianModel]:
    """The fit that refitting on the nearest ``h`` rows leads to, except for ties, and its log determinant."""
    reached, last = np.inf, None
    while last is None or last < reached - IMPROVEMENT:
        reached = np.inf if last is None else last
        distances = _measured(rows, fit).persist(StorageLevel.MEMORY_AND_DISK)
        bound = kth_smallest(distances, "distance", h)
        distances.unpersist()
        fit = fit_gaussian(_measured(rows, fit, bound), dim)
        last = _log_det(fit.cov)
        if last == -np.inf:
            raise ValueError("the core has a singular covariance")
    return last, fit


def fit_core(rows: DataFrame, dim: int, key: str = "obs_id", starts: int = STARTS, sample: int = SAMPLE) -> tuple[GaussianModel, Column]:
    """The Gaussian of the core, and the condition that holds for its rows.

    ``rows`` has ``key`` and ``features``, valid vectors with one row per key, and at least twice as many rows
    as a covariance needs. It is read many times, so it should be kept. A singular core is an error.
    """
    n = rows.count()
    h = core_size(n, dim)
    best = None
    for start in _first_fits(rows, n, dim, key, starts, sample):
        found = _refined(rows, start, h, dim)
        if best is None or found[0] < best[0] - IMPROVEMENT:
            best = found
    fit, reached, last = best[1], np.inf, None
    while last is None or last < reached - IMPROVEMENT:
        reached = np.inf if last is None else last
        core = nearest(rows, fit.squared_distance(F.col("features")), h, key)
        fit = fit_gaussian(rows.filter(core), dim)
        last = _log_det(fit.cov)
        if last == -np.inf:
            raise ValueError("the core has a singular covariance")
    return fit, core


def robust_distances(rows: DataFrame, dim: int, median_distance: float, key: str = "obs_id", **options) -> tuple[DataFrame, GaussianModel]:
    """``key, in_core, distance`` of every row, and the Gaussian of the core.

    Distances are squared Mahalanobis distances from the core, scaled so that their median is
    ``median_distance``, which for Gaussian rows is the median of the chi-squared distribution with ``dim``
    degrees of freedom. ``rows`` and ``options`` are those of ``fit_core``.
    """
    model, core = fit_core(rows, dim, key, **options)
    scored = rows.select(key, core.alias("in_core"), model.squared_distance(F.col("features")).alias("distance")).persist(StorageLevel.MEMORY_AND_DISK)
    middle = median(scored, "distance", rows.count())
    return scored.withColumn("distance", F.lit(median_distance) * F.col("distance") / F.lit(middle)), model
