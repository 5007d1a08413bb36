"""The robust fit against exhaustive search, planted outliers and the law of its output."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import robust
from tessera.operators.gaussian import fit_gaussian
from tessera.plans import anomaly


def table(spark, x):
    return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "obs_id bigint, features array<double>").repartition(4).cache()


@pytest.mark.parametrize("collected", [3, 50_000])
@pytest.mark.parametrize("n", [1, 2, 999, 1000])
def test_selection_is_exact(spark, monkeypatch, collected, n):
    monkeypatch.setattr(robust, "COLLECTED", collected)
    monkeypatch.setattr(robust, "ACCURACY", 50)
    values = np.random.default_rng(n).choice([*range(40), *np.linspace(0, 1, 400)], n)  # many ties
    rows = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(3)
    assert [robust.kth_smallest(rows, "v", k) for k in {1, (n + 1) // 2, n}] == [np.sort(values)[k - 1] for k in {1, (n + 1) // 2, n}]
    assert robust.median(rows, "v", n) == pytest.approx(np.median(values))


def test_nearest_breaks_ties_by_key(spark):
    rows = table(spark, np.array([[1.0], [0.0], [1.0], [1.0], [2.0], [1.0]]))
    for h in range(1, 7):
        chosen = robust.nearest(rows, F.col("features")[0], h)
        assert sorted(r[0] for r in rows.filter(chosen).collect()) == sorted([1, 0, 2, 3, 5, 4][:h])


def test_selection_measures_every_row_once(spark):
    measured = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def distance(features):
        measured.add(1)
        return features[0]

    rows = table(spark, np.arange(200.0).reshape(-1, 1))
    robust.nearest(rows, distance("features"), 100)
    assert measured.value == 200


@pytest.mark.parametrize("seed", range(3))
def test_core_has_the_smallest_determinant_of_all(spark, seed):
    rng = np.random.default_rng(seed)
    x = np.concatenate([rng.normal(0, 1, (9, 2)), rng.normal(6, 0.3, (5, 2))]) * [1, 1000]
    h = robust.core_size(len(x), 2)
    least = min(combinations(range(len(x)), h), key=lambda rows: np.linalg.det(np.cov(x[list(rows)].T)))
    rows = table(spark, x)
    model, core = robust.fit_core(rows, 2, starts=200)
    assert sorted(r[0] for r in rows.filter(core).collect()) == list(least)
    assert np.allclose(model.cov, np.cov(x[list(least)].T))


def test_hidden_outliers_are_found(spark):
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(0, 1, (700, 4)), rng.normal(5, 0.5, (300, 4))])  # so many that they bend the fit
    rows = table(spark, x)
    cut = 18.467  # one in a thousand exceeds it with 4 degrees of freedom
    plain = fit_gaussian(rows, 4).squared_distance(F.col("features"))
    assert rows.filter(plain > cut).filter("obs_id >= 700").count() == 0
    scored, _ = robust.robust_distances(rows, 4, 3.357, starts=50, sample=400)
    found = [r[0] for r in scored.filter(F.col("distance") > cut).collect()]
    assert set(range(700, 1000)) <= set(found) and len(found) < 330


def test_flat_core_is_an_error(spark):
    x = np.random.default_rng(2).normal(0, 1, (40, 3))
    x[:30, 1] = 7.0
    with pytest.raises(ValueError, match="singular"):
        robust.fit_core(table(spark, x), 3, starts=20)


@pytest.mark.parametrize("table_set", ["sf0001", "sf001", "odd"])
def test_core_rows_alone_reproduce_every_distance(spark, request, tmp_path, table_set):
    tables, report = request.getfixturevalue(table_set), []
    out = anomaly.robust_outliers(spark, tables, str(tmp_path / "out"), report).toPandas().set_index("obs_id")
    train = anomaly._train(spark, tables).select("obs_id", "features").toPandas().set_index("obs_id")["features"]
    assert set(out.index) == set(train.index) and len(out) == len(train) == report[0].n_valid
    x = np.stack(train.loc[out.index])
    core = out["in_core"].to_numpy()
    assert core.sum() == (len(x) + 12) // 2
    centred = x - x[core].mean(axis=0)
    q = np.einsum("ij,ij->i", centred @ np.linalg.inv(np.cov(x[core].T)), centred)
    assert q[core].max() <= q[~core].min() * (1 + 1e-9)
    assert np.allclose(out["distance"], 10.341 * q / np.median(q), rtol=1e-6)
    assert (out["is_outlier"] == (out["distance"] > 31.264)).all() and report[0].n_outliers == out["is_outlier"].sum()
    assert np.allclose(report[0].mean, x[core].mean(axis=0))
    least = min(robust.concentrate(x, core.sum(), np.random.default_rng(10_000 + i))[0] for i in range(300))
    assert np.linalg.slogdet(np.cov(x[core].T))[1] < least + 0.1


def test_too_few_rows_give_no_output(spark, tmp_path):
    rows = [(i, [float(i * j % 7) for j in range(11)]) for i in range(23)]
    spark.createDataFrame(rows, "obs_id bigint, features array<double>").write.parquet(str(tmp_path / "metrics_train.parquet"))
    assert anomaly.robust_outliers(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
