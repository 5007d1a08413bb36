"""Gaussian fits, densities and threshold tuning: hand-worked cases, NumPy and DuckDB agreement."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import gaussian as gs
from tessera.operators import threshold as th
from tessera.plans import anomaly as plans
from tests.helpers import assert_same_rows, duck


def _points(spark, pts):
    return spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(pts)], "obs_id bigint, features array<double>")


def test_bivariate_fit_and_density(spark):
    df = _points(spark, [(0, 10), (2, 10), (0, 12), (2, 12)])
    x, y = F.col("features")[0], F.col("features")[1]
    model = gs.fit_bivariate(df, x, y)
    assert (model.mean_x, model.mean_y) == (1, 11)
    assert model.var_x == pytest.approx(4 / 3) and model.var_y == pytest.approx(4 / 3)
    assert model.rho == pytest.approx(0)
    at = spark.createDataFrame([(1.0, 11.0)], "x double, y double")
    assert at.select(model.density(F.col("x"), F.col("y"))).first()[0] == pytest.approx(0.119366, rel=1e-5)
    compat = at.select(model.density(F.col("x"), F.col("y"), center_y_on_x=True)).first()[0]
    assert compat == pytest.approx(6.178e-18, rel=1e-3)


def test_singular_covariance_uses_pseudo_inverse(spark):
    df = _points(spark, [(0, 0), (1, 1), (2, 2)])
    model = gs.fit_gaussian(df, 2)
    got = math.exp(df.select(model.log_density(F.array(F.lit(1.0), F.lit(1.0)))).first()[0])
    assert got == pytest.approx(0.112540, rel=1e-5)
    with pytest.raises(ValueError):
        gs.fit_bivariate(df, F.col("features")[0], F.col("features")[1])


def test_multivariate_equals_bivariate_in_two_dimensions(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(50, 2)) @ np.array([[1.0, 0.4], [0.0, 2.0]])
    df = _points(spark, pts)
    x, y = F.col("features")[0], F.col("features")[1]
    biv = gs.fit_bivariate(df, x, y)
    mv = gs.fit_gaussian(df, 2)
    got = df.select(F.log(biv.density(x, y)).alias("a"), mv.log_density(F.col("features")).alias("b")).collect()
    for r in got:
        assert r["a"] == pytest.approx(r["b"], rel=1e-9)


def test_multivariate_density_matches_numpy(spark, sf001):
    train = spark.read.parquet(f"{sf001}/metrics_train.parquet")
    valid = gs.valid_observations(train, 11).toPandas()
    x = np.array(valid["features"].tolist())
    mean, cov = x.mean(axis=0), np.cov(x, rowvar=False)
    model = gs.fit_gaussian(gs.valid_observations(train, 11), 11)
    assert np.allclose(model.mean, mean, rtol=1e-12) and np.allclose(model.cov, cov, rtol=1e-9)
    values, vectors = np.linalg.eigh(cov)
    inv = vectors @ np.diag(1 / values) @ vectors.T
    centred = x - mean
    expected = -0.5 * (11 * math.log(2 * math.pi) + np.sum(np.log(values)) + np.einsum("ij,jk,ik->i", centred, inv, centred))
    scored = gs.valid_observations(train, 11).select("obs_id", model.log_density(F.col("features")).alias("ld"))
    got = dict(zip(*zip(*[(r["obs_id"], r["ld"]) for r in scored.collect()])))
    for obs_id, e in zip(valid["obs_id"], expected):
        assert got[obs_id] == pytest.approx(e, rel=1e-9)
    assert np.allclose(model.log_density_numpy(x), expected, rtol=1e-9)
    holdout = plans.multivariate_density(spark, sf001)
    assert holdout.count() == len(duck(sf001, plans._valid_sql("metrics_holdout")))


@pytest.mark.parametrize(
    "densities,labels,expected",
    [
        ([0, 0.1005, 0.5005, 1], [1, 1, 0, 0], (101, 0.101, 1.0)),
        ([0, 0.1005, 0.5005, 1], [0, 0, 0, 0], (None, 0.0, 0.0)),
        ([0.3, 0.3, 0.3], [1, 0, 1], (None, 0.0, 0.0)),
    ],
)
def test_threshold_selection(spark, densities, labels, expected):
    df = spark.createDataFrame(list(zip(range(len(labels)), [float(d) for d in densities], labels)),
                               "obs_id bigint, density double, label int")
    best = th.select_threshold(th.threshold_curve(df)).first()
    assert best["k"] == expected[0]
    assert best["epsilon"] == pytest.approx(expected[1])
    assert best["f1"] == pytest.approx(expected[2])


def test_threshold_curve_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    dens = np.concatenate([rng.exponential(size=300), [0.0, 0.0, 5.0], np.linspace(0, 5, 1001)])
    labels = rng.integers(0, 2, size=len(dens))
    df = spark.createDataFrame([(i, float(d), int(l)) for i, (d, l) in enumerate(zip(dens, labels))],
                               "obs_id bigint, density double, label int")
    curve = {r["k"]: r for r in th.threshold_curve(df).collect()}
    lo, hi = dens.min(), dens.max()
    step = (hi - lo) / 1000
    assert len(curve) == 1001
    for k in range(1001):
        eps = hi if k == 1000 else lo + k * step
        flagged = dens < eps
        assert curve[k]["tp"] == int(np.sum(flagged & (labels == 1))), k
        assert curve[k]["fp"] == int(np.sum(flagged & (labels == 0))), k
        assert curve[k]["fn"] == int(np.sum(~flagged & (labels == 1))), k


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("bivariate_fit", plans.BIVARIATE_FIT_SQL),
        ("bivariate_density", plans.BIVARIATE_DENSITY_SQL),
        ("bivariate_density_compat", plans.BIVARIATE_DENSITY_COMPAT_SQL),
        ("flag_anomalies", plans.FLAG_ANOMALIES_SQL),
        ("attach_labels", plans.ATTACH_LABELS_SQL),
        ("density_range", plans.DENSITY_RANGE_SQL),
        ("confusion_counts", plans.CONFUSION_COUNTS_SQL),
        ("f1_metrics", plans.F1_METRICS_SQL),
        ("threshold_curve", plans.THRESHOLD_CURVE_SQL),
        ("bivariate_anomaly_job", plans.BIVARIATE_ANOMALY_JOB_SQL),
        ("column_stats", plans.COLUMN_STATS_SQL),
        ("feature_covariance", plans.FEATURE_COVARIANCE_SQL),
        ("feature_correlation", plans.FEATURE_CORRELATION_SQL),
        ("metric_quarantine", plans.METRIC_QUARANTINE_SQL),
        ("holdout_label_coverage", plans.HOLDOUT_LABEL_COVERAGE_SQL),
        ("anomalies_per_day", plans.ANOMALIES_PER_DAY_SQL),
    ],
)
def test_anomaly_queries_match_duckdb(spark, request, table_set, name, sql):
    tables = request.getfixturevalue(table_set)
    assert_same_rows(getattr(plans, name)(spark, tables), duck(tables, sql), rel=1e-7, abs_=1e-300)


def test_covariance_is_exactly_symmetric(spark, sf001):
    cov = {(r["i"], r["j"]): r["cov"] for r in plans.feature_covariance(spark, sf001).collect()}
    assert all(cov[(i, j)] == cov[(j, i)] for i in range(11) for j in range(11))


def test_multivariate_job_and_best_threshold_agree(spark, sf001):
    report = []
    outliers = plans.multivariate_anomaly_job(spark, sf001, report)
    best = plans.best_threshold(spark, sf001).first()
    # Both fit the same rows; distributed sums may add them in another order, so the last bits differ.
    assert report[0].epsilon == pytest.approx(best["epsilon"], rel=1e-9) and report[0].f1 == best["f1"]
    assert outliers.count() == report[0].n_outliers
    assert outliers.filter(F.col("density") >= F.col("epsilon")).count() == 0
    counts = {r["model"]: r for r in plans.outlier_count(spark, sf001).collect()}
    assert counts["multivariate"]["n_outliers"] == report[0].n_outliers


def test_density_quantiles_rank_error(spark, sf001):
    got = plans.approx_density_quantiles(spark, sf001).collect()
    train = spark.read.parquet(f"{sf001}/metrics_train.parquet")
    valid = gs.valid_observations(train, 11)
    model = gs.fit_gaussian(valid, 11)
    logs = np.sort(np.array([r[0] for r in valid.select(model.log_density(F.col("features"))).collect()]))
    n = len(logs)
    assert [r["p"] for r in got] == plans.QUANTILE_PROBABILITIES
    for r in got:
        rank = np.searchsorted(logs, r["log_density"], side="right") / n
        assert abs(rank - r["p"]) <= 0.001 + 1.0 / n


def test_rate_per_host_matches_numpy(spark, odd):
    epsilon = 1e-9
    got = {r["host"]: r for r in plans.anomaly_rate_per_host(spark, odd, epsilon).collect()}
    valid = duck(odd, f"SELECT host, obs_id, features FROM ({plans._valid_sql('metrics_train')})")
    x = np.array(valid["features"].tolist())
    d = x - x.mean(axis=0)
    cov = np.cov(x, rowvar=False)
    log_density = -0.5 * (np.einsum("ij,jk,ik->i", d, np.linalg.inv(cov), d) + np.linalg.slogdet(2 * np.pi * cov)[1])
    valid["flagged"] = np.exp(log_density) < epsilon
    every = duck(odd, "SELECT host, count(DISTINCT obs_id) AS n FROM metrics_train GROUP BY host").set_index("host")["n"]
    assert set(got) == set(valid["host"]) and valid["flagged"].any()
    for host, rows in valid.groupby("host"):
        r = got[host]
        assert (r["n_obs"], r["n_flagged"], r["n_invalid"]) == (len(rows), rows["flagged"].sum(), every[host] - len(rows))
        assert r["rate"] == pytest.approx(rows["flagged"].mean())
