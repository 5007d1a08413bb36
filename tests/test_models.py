"""Model outputs without reference SQL: checked against NumPy, brute force or their stated properties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import gaussian as gs
from tessera.plans import anomaly, recommend
from tests.helpers import duck


def _valid_train(sf001):
    return duck(sf001, f"SELECT obs_id, host, features FROM ({anomaly._valid_sql('metrics_train')})")


def test_gaussian_fit_saves_the_numpy_model(spark, sf001, tmp_path):
    saved = anomaly.gaussian_fit(spark, sf001, str(tmp_path / "model")).first()
    x = np.array(_valid_train(sf001)["features"].tolist())
    assert saved["n"] == len(x)
    assert np.allclose(saved["mean"], x.mean(axis=0), rtol=1e-12)
    cov = np.array(saved["cov"])
    assert np.allclose(cov, np.cov(x, rowvar=False), rtol=1e-9)
    assert (cov == cov.T).all()
    model = anomaly.load_gaussian(spark, str(tmp_path / "model"))
    assert model.n == len(x)


def test_training_outliers_match_numpy(spark, sf001):
    train = _valid_train(sf001)
    x = np.array(train["features"].tolist())
    mean, cov = x.mean(axis=0), np.cov(x, rowvar=False)
    values, vectors = np.linalg.eigh(cov)
    keep = values > np.finfo(float).eps * 11 * values.max()
    w = vectors[:, keep] / np.sqrt(values[keep])
    z = (x - mean) @ w
    logd = -0.5 * (11 * math.log(2 * math.pi) + np.log(values[keep]).sum() + (z * z).sum(axis=1))
    expected = set(train["obs_id"][np.exp(logd) < 1e-12])
    got = anomaly.training_outliers(spark, sf001).collect()
    assert {r["obs_id"] for r in got} == expected
    by_id = dict(zip(train["obs_id"], logd))
    for r in got:
        assert r["log_density"] == pytest.approx(by_id[r["obs_id"]], rel=1e-9)


def test_gaussian_of_wide_vectors_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 100)) @ rng.normal(size=(100, 100)) + 50
    x[:, 7] = 0.1  # a constant feature makes the covariance singular
    df = spark.createDataFrame([(v,) for v in x.tolist()], "features array<double>").repartition(5)
    model = gs.fit_gaussian(df, 100)
    assert np.allclose(model.cov, np.cov(x, rowvar=False), rtol=1e-9, atol=1e-9) and model.cov[7, 7] == 0
    got = [r[0] for r in df.select(model.log_density(F.col("features"))).collect()]
    assert sorted(got) == pytest.approx(sorted(model.log_density_numpy(x)), rel=1e-9)


def test_outlier_contributions_sum_to_the_distance(spark, sf001):
    rows = anomaly.outlier_explanations(spark, sf001).toPandas()
    outliers = {r["obs_id"]: r["log_density"] for r in anomaly.training_outliers(spark, sf001).collect()}
    model = gs.GaussianModel.from_model_row(anomaly.gaussian_fit(spark, sf001).first())
    const = 11 * math.log(2 * math.pi) + model.whitening()[1]
    assert len(rows) == 11 * len(outliers) > 0
    for obs_id, distance in rows.groupby("obs_id")["contribution"].sum().items():
        assert distance == pytest.approx(-2 * outliers[obs_id] - const, rel=1e-6)
    assert np.allclose(rows["z"], (rows["value"] - model.mean[rows["feature"]]) / np.sqrt(model.cov.diagonal()[rows["feature"]]))


def test_embedding_scores_obey_the_trace_law(spark, sf0001, tmp_path):
    scores = anomaly.embedding_anomaly_scores(spark, sf0001, str(tmp_path / "m")).toPandas()
    model = anomaly.load_gaussian(spark, str(tmp_path / "m"))
    w, log_pdet = model.whitening()
    distances = -2 * scores["log_density"] - model.dim * math.log(2 * math.pi) - log_pdet
    assert len(scores) == model.n and distances.sum() == pytest.approx((model.n - 1) * w.shape[1], rel=1e-6)


def test_multivariate_curve_agrees_with_the_best_threshold(spark, sf001):
    curve = anomaly.threshold_curve_multivariate(spark, sf001).toPandas().sort_values("k")
    best = anomaly.best_threshold(spark, sf001).first()
    assert curve["k"].tolist() == list(range(1001)) and curve["f1"].max() == best["f1"]
    assert curve["tp"].is_monotonic_increasing and curve["fp"].is_monotonic_increasing


def test_als_factor_table_and_test_predictions(spark, sf001, tmp_path):
    factors = recommend.als_train(spark, sf001, str(tmp_path / "als")).cache()
    p = recommend.parts(spark, sf001)
    users = {r[0] for r in p.train.select("user_id").distinct().collect()}
    films = {r[0] for r in p.train.select("movie_id").distinct().collect()}
    assert {r[0] for r in factors.filter(F.col("kind") == "user").select("id").collect()} == users
    assert {r[0] for r in factors.filter(F.col("kind") == "film").select("id").collect()} == films
    assert factors.filter(F.size("factors") != 10).count() == 0
    assert factors.filter(F.exists("factors", lambda v: F.isnan(v) | (F.abs(v) == float("inf")))).count() == 0
    params = spark.read.parquet(str(tmp_path / "als" / "params")).first()
    assert (params["rank"], params["reg_param"]) == (10, 0.1)
    preds = recommend.als_test_predictions(spark, sf001)
    test_pairs = {(r[0], r[1]) for r in p.test.select("user_id", "movie_id").collect()}
    got = preds.collect()
    assert {(r["user_id"], r["movie_id"]) for r in got} == test_pairs
    for r in got:
        cold = r["user_id"] not in users or r["movie_id"] not in films
        assert (r["prediction"] is None) == cold


def test_similar_movies_query_shape(spark, sf0001):
    rows = recommend.similar_movies(spark, sf0001).collect()
    assert rows and all(r["movie_id"] != r["similar_id"] for r in rows)
    assert all(-1.0 - 1e-9 <= r["similarity"] <= 1.0 + 1e-9 for r in rows)
    per_film = {}
    for r in rows:
        per_film.setdefault(r["movie_id"], []).append(r)
    for film_rows in per_film.values():
        film_rows.sort(key=lambda r: r["position"])
        assert [r["position"] for r in film_rows] == list(range(1, len(film_rows) + 1)) and len(film_rows) <= 10
        sims = [r["similarity"] for r in film_rows]
        assert sims == sorted(sims, reverse=True)


def test_film_coverage_counts_lists(spark):
    lists = spark.createDataFrame([(1, 10), (1, 20), (2, 20)], "user_id long, movie_id long")
    catalog = spark.createDataFrame([(30, "c"), (10, "a"), (20, "b"), (5, None)], "movie_id long, title string")
    got = [tuple(r) for r in recommend.film_coverage(lists, catalog).orderBy("position").collect()]
    assert got == [(1, 20, "b", 2, 0.5), (2, 10, "a", 1, 0.5), (3, 5, None, 0, 0.5), (4, 30, "c", 0, 0.5)]


def test_tuned_model_and_its_top_lists(spark, sf0001):
    parts, tuned = recommend.tuned_model(spark, sf0001, max_iter=10)
    log = tuned.log.orderBy("position").collect()
    assert [r["reg_param"] for r in log] == recommend.REG_PARAMS
    errors = [r["validation_rmse"] for r in log]
    assert all(math.isfinite(e) and e > 0 for e in errors + [r["train_rmse"] for r in log])
    assert [r["chosen"] for r in log] == [i == errors.index(min(errors)) for i in range(len(log))]
    assert all(a <= b + 1e-6 for a, b in zip(errors[1:], errors[2:]))

    users = {r["user_id"]: np.array(r["factors"], float) for r in tuned.best.users.collect()}
    films = {r["movie_id"]: np.array(r["factors"], float) for r in tuned.best.items.collect()}
    train = parts.train.select("user_id", "movie_id", "rating").toPandas()
    assert set(users) == set(train["user_id"]) and set(films) == set(train["movie_id"])

    catalog = spark.read.parquet(f"{sf0001}/movie_catalog.parquet")
    known = sorted({r["movie_id"] for r in catalog.collect()} & set(films))
    lists = recommend.recommend(tuned.best, tuned.best.users, catalog).toPandas()
    assert len(lists) == min(10, len(known)) * len(users)
    for user, rows in lists.groupby("user_id"):
        best = sorted((-float(users[user] @ films[m]) for m in known))[:10]
        rows = rows.sort_values("position")
        assert np.allclose(-rows["prediction"], best) and rows["movie_id"].is_unique
        assert all(np.isclose(users[user] @ films[m], p) for m, p in zip(rows["movie_id"], rows["prediction"]))


def test_trained_factors_beat_the_mean(spark, sf001):
    train = recommend.parts(spark, sf001).train.select("user_id", "movie_id", "rating").toPandas()
    rows = recommend.als_train(spark, sf001).collect()
    factors = {(r["kind"], r["id"]): np.array(r["factors"], float) for r in rows}
    assert set(factors) == {("user", u) for u in train["user_id"]} | {("film", m) for m in train["movie_id"]}
    errors = [factors["user", u] @ factors["film", m] - r for u, m, r in train.itertuples(index=False)]
    assert np.sqrt(np.mean(np.square(errors))) < min(1.0, train["rating"].std(ddof=0))
