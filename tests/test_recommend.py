"""Ratings cleaning, split, survey answers, statistics, factor scoring and ALS."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.ratings import answer_outcome, split_bucket
from tessera.operators import ratings as rt
from tessera.plans import recommend as plans
from tests.helpers import assert_same_rows, duck


def test_survey_answer_rules(spark):
    # Made-up answers for the test, most of them deliberately invalid.
    answers = ["5", "0", "6", "-1", "x", "3.5", "1", "05", " 4", "4 ", "", None, "４", "00", "10"]
    df = spark.createDataFrame([(a,) for a in answers], "answer string")
    got = [r[0] for r in df.select(answer_outcome(F.col("answer"))).collect()]
    assert got == ["rated", "not_seen", "invalid", "invalid", "invalid", "invalid", "rated", "rated",
                   "invalid", "invalid", "invalid", "invalid", "invalid", "not_seen", "invalid"]


def test_rmse_counts_cold_start(spark):
    df = spark.createDataFrame([(4.0, 3.0), (2.0, 4.0), (5.0, None)], "rating double, prediction double")
    r = rt.rmse(df).first()
    assert r["rmse"] == pytest.approx(1.581139, rel=1e-6)
    assert r["rmse_all"] == pytest.approx(1.290994, rel=1e-6)
    assert (r["n_scored"], r["n_total"]) == (2, 3)


def test_baseline_and_improvement(spark):
    train = spark.createDataFrame([(2.0,), (4.0,)], "rating double")
    test = spark.createDataFrame([(1.0,), (5.0,)], "rating double")
    b = rt.baseline_rmse(train, test).first()
    assert (b["mean_rating"], b["rmse"]) == (3.0, 2.0)
    assert plans.improvement(2.0, 1.0) == 50.0
    assert plans.improvement(0.0, 1.0) is None


def test_split_is_independent_of_partitioning(spark):
    pairs = spark.range(5000).select((F.col("id") % 97).alias("user_id"), F.col("id").alias("movie_id"))
    a = {(r[0], r[1]): r[2] for r in pairs.select("user_id", "movie_id", split_bucket(F.col("user_id"), F.col("movie_id"))).collect()}
    b = {(r[0], r[1]): r[2] for r in pairs.repartition(7).select("user_id", "movie_id", split_bucket(F.col("user_id"), F.col("movie_id"))).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v < 60) / len(a)
    assert 0.55 < share < 0.65


def test_backtest_lists_new_films_with_the_ratings_they_got(spark, sf001, tmp_path):
    report = []
    lists = plans.recommendation_backtest(spark, sf001, str(tmp_path / "lists"), report, max_iter=5).toPandas()
    split = duck(sf001, plans.RATING_SPLIT_SQL)
    parts = {name: rows.set_index(["user_id", "movie_id"])["rating"] for name, rows in split.groupby("part")}
    pairs = list(zip(lists["user_id"], lists["movie_id"]))
    assert not set(pairs) & (set(parts["train"].index) | set(parts["validation"].index))
    assert set(lists["user_id"]) == set(parts["train"].index.get_level_values(0)) & set(parts["test"].index.get_level_values(0))
    assert [r if r == r else None for r in lists["test_rating"]] == [parts["test"].get(pair) for pair in pairs]
    films = set(duck(sf001, f"SELECT DISTINCT movie_id FROM ({plans.TRAINING_WITH_PERSONAL_SQL}) JOIN movie_catalog USING (movie_id)")["movie_id"])
    rated = split[split["part"] != "test"].groupby("user_id")["movie_id"].agg(set)
    for user, own in lists.sort_values("position").groupby("user_id"):
        assert own["position"].tolist() == list(range(1, 1 + min(10, len(films - rated[user])))) and own["prediction"].is_monotonic_decreasing
        assert set(own["movie_id"]) <= films
    assert report[0].test_ratings == len(parts["test"]) and report[0].found == lists["test_rating"].count()
    assert report[0].mean_found >= report[0].mean_test


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("latest_rating_per_pair", plans.LATEST_RATING_PER_PAIR_SQL),
        ("rating_split", plans.RATING_SPLIT_SQL),
        ("training_with_personal", plans.TRAINING_WITH_PERSONAL_SQL),
        ("rating_validation", plans.RATING_VALIDATION_SQL),
        ("survey_ratings", plans.SURVEY_RATINGS_SQL),
        ("personal_ratings_titled", plans.PERSONAL_RATINGS_TITLED_SQL),
        ("recommendation_candidates", plans.RECOMMENDATION_CANDIDATES_SQL),
        ("catalog_titles", plans.CATALOG_TITLES_SQL),
        ("movie_rating_stats", plans.MOVIE_RATING_STATS_SQL),
        ("most_rated_movies", plans.MOST_RATED_MOVIES_SQL),
        ("genre_rating_stats", plans.GENRE_RATING_STATS_SQL),
        ("user_activity", plans.USER_ACTIVITY_SQL),
        ("cold_start_report", plans.COLD_START_REPORT_SQL),
        ("baseline_rmse", plans.BASELINE_RMSE_SQL),
        ("ratings_export", plans.RATINGS_EXPORT_SQL),
    ],
)
def test_rating_queries_match_duckdb(spark, request, table_set, name, sql):
    tables = request.getfixturevalue(table_set)
    assert_same_rows(getattr(plans, name)(spark, tables), duck(tables, sql))


def test_approx_distinct_raters_within_bounds(spark, sf001):
    got = {r[0]: r[1] for r in plans.approx_distinct_raters(spark, sf001).collect()}
    exact = duck(sf001, "SELECT movie_id, count(DISTINCT user_id) AS n FROM movie_ratings "
                        "WHERE movie_id IS NOT NULL AND rating IN (1,2,3,4,5) GROUP BY movie_id")
    assert len(got) == len(exact)
    for m, n in zip(exact["movie_id"], exact["n"]):
        assert abs(got[m] - n) <= (2 if n < 40 else 0.05 * n)


def test_survey_personal_ratings_written_as_lines(spark, sf001, tmp_path):
    out = str(tmp_path / "personal")
    rows = plans.survey_personal_ratings(spark, sf001, out).collect()
    lines = sorted(r[0] for r in spark.read.text(out).collect())
    expect = sorted(f"{r['user_id']}::{r['movie_id']}::{int(r['rating'])}::"
                    f"{int(r['rated_at'].replace(tzinfo=datetime.timezone.utc).timestamp())}" for r in rows)
    assert lines == expect
    assert_same_rows(plans.personal_ratings(spark, sf001), duck(sf001, plans.PERSONAL_SQL))


def test_als_tuning_and_recommendations(spark, sf001, tmp_path):
    report = []
    recs = plans.recommender_job(spark, sf001, str(tmp_path / "rec"), report, max_iter=10).collect()
    r = report[0]
    log = r.tuning_log.orderBy("position").collect()
    assert [x["reg_param"] for x in log] == plans.REG_PARAMS
    assert sum(x["chosen"] for x in log) == 1
    chosen = [x for x in log if x["chosen"]][0]
    assert chosen["validation_rmse"] == min(x["validation_rmse"] for x in log)
    assert r.test_rmse < r.baseline_rmse and r.improvement_pct > 0
    assert all(np.isfinite(x["train_rmse"]) and x["train_rmse"] > 0 for x in log)
    users = {x["user_id"] for x in plans.survey_users(spark, sf001).collect()}
    by_user = {}
    for x in recs:
        by_user.setdefault(x["user_id"], []).append(x)
    assert set(by_user) == users
    for rows in by_user.values():
        rows.sort(key=lambda x: x["position"])
        assert [x["position"] for x in rows] == list(range(1, 11))
        preds = [x["prediction"] for x in rows]
        assert preds == sorted(preds, reverse=True)
        assert all(x["title"] is not None for x in rows)
    csv = spark.read.option("header", True).csv(str(tmp_path / "rec" / "tuning_log"))
    assert csv.columns == ["reg_param", "train_rmse", "validation_rmse"] and csv.count() == 5


def test_candidates_are_stored_small(spark, tmp_path):
    """Every survey user meets every film, in an order that files can compress however many users there are."""
    users, films = 60_000, 100
    answers = spark.range(users).select(F.col("id").alias("user_id"), F.lit(1).cast("bigint").alias("movie_id"), F.lit("4").alias("answer"),
                                        F.current_timestamp().alias("answered_at"))
    answers.write.parquet(f"{tmp_path}/survey_answers.parquet")
    titles = F.concat(*[F.sha2(F.concat("id", F.lit(f" {i}")), 256) for i in range(100)])  # made-up, long and different
    spark.range(films).select(F.col("id").alias("movie_id"), titles.alias("title")).write.parquet(f"{tmp_path}/movie_catalog.parquet")
    plans.recommendation_candidates(spark, str(tmp_path)).write.parquet(f"{tmp_path}/pairs")
    pairs = spark.read.parquet(f"{tmp_path}/pairs")
    assert pairs.count() == users * films == pairs.distinct().count()
    assert sum(f.stat().st_size for f in (tmp_path / "pairs").glob("*.parquet")) < 0.5 * users * films
