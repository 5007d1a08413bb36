"""Jobs over text files, and the text readers and writers, on small files written by the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.plans import files
from tessera.sources.text import (read_adjacency, read_features, read_labels, read_rating_lines, write_features,
                                  write_labels)


def _write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + "\n" for line in lines), encoding="utf-8")
    return str(path)


def test_word_count_files(spark, tmp_path):
    text = _write(tmp_path / "in" / "book.txt", ["a, b.", "", "...", ". a", "A? a;"])
    out = str(tmp_path / "out")
    got = {r["word"]: r["count"] for r in files.word_count_files(spark, text, out).collect()}
    assert got == {"a": 2, "": 4, "b": 1, "A?": 1, "a;": 1}
    written = sorted(r[0] for r in spark.read.text(out).collect())
    assert "(a,2)" in written and "(,4)" in written


def test_pagerank_files_and_adjacency_reader(spark, tmp_path):
    path = _write(tmp_path / "pages.txt", ["a: b", "b: a, c", "c: a, d", "d: a"])
    got = {r["node"]: r["rank"] for r in files.pagerank_files(spark, path, 2, str(tmp_path / "w")).collect()}
    assert got == pytest.approx({"a": 1.308125, "b": 1.7225, "c": 0.575, "d": 0.394375})
    _write(tmp_path / "adj" / "part-0.txt", ["x: y", "z:"])
    _write(tmp_path / "adj" / "part-1.txt", ["x: w,\tv "])
    merged = {r["src"]: list(r["links"]) for r in read_adjacency(spark, str(tmp_path / "adj")).collect()}
    assert merged == {"x": ["y", "w", "v"], "z": []}


def test_feature_and_label_round_trip(spark, tmp_path):
    rows = [(i, [float(i) / 3, -1e-300 * i, 12.6401 + i]) for i in range(50)]
    df = spark.createDataFrame(rows, "id bigint, features array<double>")
    write_features(df.repartition(5), str(tmp_path / "x"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "id bigint, label int")
    write_labels(labels.repartition(3), str(tmp_path / "y"))
    back = sorted((r["id"], list(r["features"])) for r in read_features(spark, str(tmp_path / "x"), 3).collect())
    assert back == [(i, f) for i, f in rows]
    assert sorted((r["id"], r["label"]) for r in read_labels(spark, str(tmp_path / "y")).collect()) == \
        [(i, i % 2) for i in range(50)]


def test_feature_reader_fails_on_bad_lines(spark, tmp_path):
    bad = _write(tmp_path / "bad.txt", ["1,2", "3,x"])
    with pytest.raises(Exception):
        read_features(spark, bad, 2).collect()
    short = _write(tmp_path / "short.txt", ["1,2", "3"])
    with pytest.raises(Exception):
        read_features(spark, short, 2).collect()


def _brute_force_bivariate(x, xval, yval):
    mx, my = x.mean(axis=0)
    vx, vy = x.var(axis=0, ddof=1)
    rho = np.cov(x, rowvar=False)[0, 1] / math.sqrt(vx * vy)
    sx, sy = math.sqrt(vx), math.sqrt(vy)

    def dens(p):
        zx, zy = (p[:, 0] - mx) / sx, (p[:, 1] - my) / sy
        return np.exp(-(zx * zx + zy * zy - 2 * rho * zx * zy) / (2 * (1 - rho * rho))) / (
            2 * math.pi * sx * sy * math.sqrt(1 - rho * rho))

    pv = dens(xval)
    lo, hi = pv.min(), pv.max()
    step = (hi - lo) / 1000
    best = (0.0, 0.0)
    for k in range(1001):
        eps = hi if k == 1000 else lo + k * step
        flagged = pv < eps
        tp = np.sum(flagged & (yval == 1))
        fp = np.sum(flagged & (yval == 0))
        fn = np.sum(~flagged & (yval == 1))
        f1 = 0.0 if tp == 0 else 2 * tp / (2 * tp + fp + fn)
        if f1 > best[1]:
            best = (eps, f1)
    return best, np.nonzero(dens(x) < best[0])[0]


def test_bivariate_detection_from_files_matches_brute_force(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = rng.normal([15, 15], [1.5, 1.2], size=(300, 2))
    x[:6] = rng.uniform(0, 30, size=(6, 2))
    xval = rng.normal([15, 15], [1.5, 1.2], size=(300, 2))
    yval = np.zeros(300, dtype=int)
    xval[:9] = rng.uniform(0, 30, size=(9, 2))
    yval[:9] = 1
    paths = [_write(tmp_path / n, [",".join(repr(float(v)) for v in row) for row in arr])
             for n, arr in (("X.txt", x), ("Xval.txt", xval))]
    ypath = _write(tmp_path / "yval.txt", [str(v) for v in yval])
    report = []
    out = files.anomaly_files(spark, paths[0], paths[1], ypath, "bivariate", report)
    (eps, f1), expected = _brute_force_bivariate(x, xval, yval)
    assert report[0].f1 == pytest.approx(f1) and report[0].epsilon == pytest.approx(eps, rel=1e-9)
    assert sorted(r["obs_id"] for r in out.collect()) == list(expected)
    multi = files.anomaly_files(spark, paths[0], paths[1], ypath, "multivariate")
    assert multi.count() == report[0].n_outliers


def test_recommender_from_files(spark, tmp_path):
    # Made-up ratings with a planted pattern: rating = 1 + user % 3 + movie % 3.
    lines = [f"{u}::{m}::{1 + u % 3 + m % 3}::{1000000 + u * 1000 + m}"
             for u in range(1, 121) for m in range(60) if (u * 7 + m * 3) % 5 != 0]
    ratings = _write(tmp_path / "ratings.dat", lines)
    personal = _write(tmp_path / "personal.txt", [f"0::{m}::{1 + m % 3}::1700000000" for m in range(6)])
    catalog = _write(tmp_path / "movies.dat", [f"{m}::Film {m}: part::two (19{m % 90 + 10})::Drama|Comedy"
                                              for m in range(60)])
    report = []
    recs = files.recommender_files(spark, ratings, personal, catalog, str(tmp_path / "run"), report, max_iter=8)
    rows = sorted(recs.collect(), key=lambda r: r["position"])
    assert [r["user_id"] for r in rows] == [0] * 10
    assert [r["position"] for r in rows] == list(range(1, 11))
    assert rows[0]["title"].startswith("Film ") and "::" in rows[0]["title"]
    assert report[0].test_rmse < report[0].baseline_rmse
    back = read_rating_lines(spark, ratings, keep_time=True)
    assert back.count() == len(lines) and "rated_at" in back.columns
