"""Rating-based film recommendation over ``movie_ratings``, ``survey_answers`` and ``movie_catalog``.

Ratings are cleaned to one current rating per (user, film): rows with a film and 1-5 whole stars,
latest ``rated_at`` first, higher rating on a tie. Pairs are split 60/20/20 into train,
validation and test by an md5 bucket of the pair (seed 42), so the split is reproducible and
independent of partitioning. Survey users' usable answers (ASCII digits, value 1-5) join the
training part only.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.ratings import rating_status
from tessera.operators import ratings as rt
from tessera.operators.als import FactorModel, TuningResult, train_als, tune_als
from tessera.operators.factors import fold_in, top_k
from tessera.operators.ordinal import with_position
from tessera.runtime import new_dir
from tessera.sources.tables import read_table
from tessera.sources.text import rating_lines

log = logging.getLogger(__name__)

REG_PARAMS = [0.1, 1.0, 5.0, 10.0, 20.0]
RANK = 10
MAX_ITER = 100
TOP_N = 10
USERS_PER_RUN, FILMS_PER_GROUP = 200, 2000  # of the pairs of users and films


def _ratings(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "movie_ratings")


def _catalog(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "movie_catalog")


def _answers(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "survey_answers")


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, movie_id, rating, rated_at, n_rows``: one current rating per pair."""
    return rt.latest_per_pair(_ratings(spark, tables_dir))


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings with ``bucket`` and ``part``."""
    return rt.with_split(current_ratings(spark, tables_dir))


def personal_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, movie_id, rating, rated_at`` from the usable survey answers."""
    return rt.usable_answers(_answers(spark, tables_dir))


@dataclass
class Parts:
    """Training ratings (bulk train part plus personal ratings), validation and test ratings."""

    train: DataFrame
    validation: DataFrame
    test: DataFrame


def parts(spark: SparkSession, tables_dir: str) -> Parts:
    """The three parts as ``user_id, movie_id, rating``; the split is computed once and kept."""
    split = split_ratings(spark, tables_dir).select("user_id", "movie_id", "rating", "part").persist(
        StorageLevel.MEMORY_AND_DISK)
    personal = personal_ratings(spark, tables_dir).select("user_id", "movie_id", "rating")
    train = split.filter(F.col("part") == "train").drop("part").unionByName(personal)
    return Parts(train, split.filter(F.col("part") == "validation").drop("part"),
                 split.filter(F.col("part") == "test").drop("part"))


# Cleaning and the split ------------------------------------------------------------------------

def rating_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``status, n, share``: rows per first defect (null_movie, null_rating, bad_rating) or valid.

    Rows with a defect are written to ``quarantine_dir`` with their status.
    """
    quarantine_dir = quarantine_dir or new_dir(spark, "rating-quarantine")
    tagged = _ratings(spark, tables_dir).withColumn("status", rating_status(F.col("movie_id"), F.col("rating")))
    tagged.filter(F.col("status") != "valid").write.mode("errorifexists").parquet(quarantine_dir)
    counts = tagged.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("status", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def latest_rating_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, movie_id, rating, rated_at, n_rows``."""
    return current_ratings(spark, tables_dir)


def rating_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, movie_id, rating, part`` for every rated pair."""
    return split_ratings(spark, tables_dir).select("user_id", "movie_id", "rating", "part")


def training_with_personal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, movie_id, rating, source``: the bulk training part plus the personal ratings."""
    bulk = (split_ratings(spark, tables_dir).filter(F.col("part") == "train")
            .select("user_id", "movie_id", "rating", F.lit("bulk").alias("source")))
    personal = personal_ratings(spark, tables_dir).select("user_id", "movie_id", "rating",
                                                          F.lit("personal").alias("source"))
    return bulk.unionByName(personal)


def cold_start_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``part, n_pairs, n_new_user, n_new_film, n_cold`` for the validation and test parts."""
    p = parts(spark, tables_dir)
    train_users = p.train.select("user_id").distinct().withColumn("_u", F.lit(True))
    train_films = p.train.select("movie_id").distinct().withColumn("_f", F.lit(True))
    held = (p.validation.withColumn("part", F.lit("validation"))
            .unionByName(p.test.withColumn("part", F.lit("test"))))
    tagged = held.join(train_users, "user_id", "left").join(train_films, "movie_id", "left")
    new_user, new_film = F.col("_u").isNull(), F.col("_f").isNull()
    return tagged.groupBy("part").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count(F.when(new_user, 1)).alias("n_new_user"),
        F.count(F.when(new_film, 1)).alias("n_new_film"), F.count(F.when(new_user | new_film, 1)).alias("n_cold"))


def baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``mean_rating, rmse``: test error of predicting the mean training rating."""
    p = parts(spark, tables_dir)
    return rt.baseline_rmse(p.train, p.test)


def improvement(base_rmse: float | None, model_rmse: float | None) -> float | None:
    """Percent by which ``model_rmse`` improves on ``base_rmse``; None when the base is 0 or missing."""
    if base_rmse is None or model_rmse is None or base_rmse == 0:
        return None
    return (base_rmse - model_rmse) / base_rmse * 100.0


# Survey answers and the catalogue ------------------------------------------------------------

def survey_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``movie_id, n_rated, n_not_seen, n_invalid, mean_rating`` per surveyed film."""
    return rt.answer_counts(_answers(spark, tables_dir))


def survey_personal_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Personal ratings from the survey, written as ``user::movie::rating::epoch`` lines to ``out_dir``.

    Users who gave no usable answer are logged.
    """
    out_dir = out_dir or new_dir(spark, "personal-ratings")
    personal = personal_ratings(spark, tables_dir).persist()
    rating_lines(personal).write.mode("errorifexists").text(out_dir)
    users = _answers(spark, tables_dir).select("user_id").distinct()
    without = users.join(personal.select("user_id").distinct(), "user_id", "left_anti").count()
    log.info("personal ratings written to %s; %d survey users gave no usable answer", out_dir, without)
    return personal


def personal_ratings_titled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, movie_id, rating, title``; the title is NULL for a film missing from the catalogue."""
    titles = _catalog(spark, tables_dir).select("movie_id", "title")
    return personal_ratings(spark, tables_dir).join(titles, "movie_id", "left").select(
        "user_id", "movie_id", "rating", "title")


def survey_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users with at least one usable survey answer."""
    return personal_ratings(spark, tables_dir).select("user_id").distinct()


def recommendation_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, movie_id``: every survey user paired with every catalogue film.

    The output is the full product by definition, so what counts is how small it can be stored. Users and
    films are paired in groups, and each film comes with the same short run of users again and again, which
    columnar files store in a fraction of a byte a row.
    """
    users = _id_groups(survey_users(spark, tables_dir), "user_id", USERS_PER_RUN)
    films = _id_groups(_catalog(spark, tables_dir), "movie_id", FILMS_PER_GROUP)
    pairs = users.crossJoin(films).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return pairs.select("user_ids", F.explode("movie_ids").alias("movie_id")).select(F.explode("user_ids").alias("user_id"), "movie_id")


def _id_groups(table: DataFrame, column: str, size: int) -> DataFrame:
    """``<column>s``: the ids in lists of about ``size``, repeats kept."""
    group = F.pmod(F.xxhash64(column), F.lit(max(1, math.ceil(table.count() / size))))
    return table.groupBy(group).agg(F.collect_list(column).alias(f"{column}s")).select(f"{column}s")


def catalog_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``movie_id, title, name, year``: the title split at a final ' (dddd)'."""
    title = F.col("title")
    pattern = r"(?s)^(.*) \(([0-9]{4})\)\z"
    bare = r"(?s)\(([0-9]{4})\)\z"
    year = F.when(title.rlike(bare), F.regexp_extract(title, bare, 1).cast("int"))
    name = F.when(title.rlike(pattern), F.regexp_extract(title, pattern, 1)).otherwise(title)
    return _catalog(spark, tables_dir).select("movie_id", "title", name.alias("name"), year.alias("year"))


# Statistics --------------------------------------------------------------------------------------

def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``movie_id, title, n_ratings, n_users, mean_rating, stars`` over current ratings."""
    cur = current_ratings(spark, tables_dir)
    stars = F.array(*[F.count(F.when(F.col("rating") == s, 1)) for s in range(1, 6)])
    stats = cur.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
                                        F.avg("rating").alias("mean_rating"), stars.alias("stars"))
    titles = _catalog(spark, tables_dir).select("movie_id", "title")
    return stats.join(titles, "movie_id", "left").select("movie_id", "title", "n_ratings", "n_users", "mean_rating",
                                                         "stars")


def most_rated_movies(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """``position, movie_id, title, n_users, mean_rating``: the films with the most distinct raters."""
    cur = current_ratings(spark, tables_dir)
    stats = cur.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_users"), F.avg("rating").alias("mean_rating"))
    order = [F.col("n_users").desc(), F.col("movie_id").asc()]
    top = stats.orderBy(*order).limit(n)
    titles = _catalog(spark, tables_dir).select("movie_id", "title")
    return (top.join(titles, "movie_id", "left")
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                    "movie_id", "title", "n_users", "mean_rating"))


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``genre, n_films, n_ratings, mean_rating``, each film counted under every genre it lists.

    Ratings are first reduced to per-film counts and sums, so the explode by genre multiplies
    film rows, not rating rows.
    """
    per_film = current_ratings(spark, tables_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    genres = F.when(F.col("genres").isNull() | (F.col("genres") == "(no genres listed)"),
                    F.array(F.lit("(none)"))).otherwise(F.split(F.col("genres"), r"\|", -1))
    film_genres = _catalog(spark, tables_dir).select("movie_id", F.explode(F.array_distinct(genres)).alias("genre"))
    return (per_film.join(film_genres, "movie_id")
            .groupBy("genre").agg(F.count(F.lit(1)).alias("n_films"), F.sum("n").alias("n_ratings"),
                                  (F.sum("s") / F.sum("n")).alias("mean_rating")))


def approx_distinct_raters(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """``movie_id, approx_users``: HyperLogLog estimate of distinct raters per film (about 1% error)."""
    valid = rt.valid_ratings(_ratings(spark, tables_dir))
    return valid.groupBy("movie_id").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, n_rows, n_invalid, n_films, mean_rating, first_at, last_at`` per user."""
    raw = _ratings(spark, tables_dir)
    status = rating_status(F.col("movie_id"), F.col("rating"))
    per_user = raw.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(status != "valid", 1)).alias("n_invalid"),
        F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"))
    films = rt.latest_per_pair(raw).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_films"),
                                                           F.avg("rating").alias("mean_rating"))
    return (per_user.join(films, "user_id", "left")
            .select("user_id", "n_rows", "n_invalid", F.coalesce("n_films", F.lit(0).cast("bigint")).alias("n_films"),
                    "mean_rating", "first_at", "last_at"))


def ratings_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid bulk ratings (repeats kept) written as ``user::movie::rating::epoch`` lines."""
    out_dir = out_dir or new_dir(spark, "ratings-export")
    rating_lines(rt.valid_ratings(_ratings(spark, tables_dir))).write.mode("errorifexists").text(out_dir)
    return spark.read.text(out_dir).select(F.col("value").alias("line"))


# Matrix factorisation -------------------------------------------------------------------------

def als_train(spark: SparkSession, tables_dir: str, out_dir: str | None = None, reg_param: float = 0.1,
              max_iter: int = MAX_ITER) -> DataFrame:
    """``kind, id, factors`` of a rank-10 model fitted on the training part; saved to ``out_dir``."""
    model = train_als(parts(spark, tables_dir).train, RANK, reg_param, max_iter)
    model.save(out_dir or new_dir(spark, "als-model"))
    return model.factor_table()


def tuned_model(spark: SparkSession, tables_dir: str, max_iter: int = MAX_ITER) -> tuple[Parts, TuningResult]:
    """Tune the regularisation over REG_PARAMS on the validation part; the chosen model is kept."""
    p = parts(spark, tables_dir)
    return p, tune_als(p.train, p.validation, REG_PARAMS, RANK, max_iter)


def als_tuning(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """``position, reg_param, train_rmse, validation_rmse, chosen``; the log is also written as CSV."""
    p, tuned = tuned_model(spark, tables_dir)
    write_tuning_log(tuned.log, log_dir or new_dir(spark, "als-tuning-log"))
    test = rt.rmse(tuned.best.predict(p.test)).first()
    log.info("chosen reg_param %s: test RMSE %s over %s of %s pairs", tuned.best_reg_param, test["rmse"],
             test["n_scored"], test["n_total"])
    return tuned.log


def write_tuning_log(tuning_log: DataFrame, path: str) -> None:
    """Write ``reg_param, train_rmse, validation_rmse`` as CSV with a header line, in search order."""
    (tuning_log.orderBy("position").select("reg_param", "train_rmse", "validation_rmse").coalesce(1)
     .write.mode("errorifexists").option("header", True).csv(path))


def als_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, movie_id, rating, prediction`` for every test pair under the tuned model."""
    p, tuned = tuned_model(spark, tables_dir)
    return tuned.best.predict(p.test).select("user_id", "movie_id", "rating", "prediction")


def recommend(model: FactorModel, users: DataFrame, catalog: DataFrame, n: int = TOP_N) -> DataFrame:
    """``user_id, position, movie_id, title, prediction``: each user's n best catalogue films."""
    return recommend_from_factors(model.users, model.items, users, catalog, n)


def recommend_from_factors(user_factors: DataFrame, film_factors: DataFrame, users: DataFrame, catalog: DataFrame,
                           n: int = TOP_N, decimals: int | None = None) -> DataFrame:
    """Top ``n`` catalogue films per user from stored factor tables (``user_id|movie_id, factors``).

    Only ``users`` are ranked and only catalogue films with factors are candidates; films the
    user already rated are not excluded. Ties go to the smaller movie_id.
    """
    user_f = user_factors.join(users.select("user_id").distinct(), "user_id", "left_semi")
    film_f = film_factors.join(catalog.select("movie_id"), "movie_id", "left_semi")
    best = top_k(user_f, film_f, n, decimals=decimals)
    return best.join(catalog.select("movie_id", "title"), "movie_id", "left").select(
        "user_id", "position", "movie_id", "title", "prediction")


def recommend_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 catalogue films for every user with factors under the tuned model."""
    p, tuned = tuned_model(spark, tables_dir)
    return recommend(tuned.best, tuned.best.users, _catalog(spark, tables_dir))


def recommend_new_users(answers: DataFrame, film_factors: DataFrame, catalog: DataFrame, rank: int = 3,
                        reg_param: float = 0.1) -> DataFrame:
    """Top 10 catalogue films of users whose factors are worked out from their answers, without retraining."""
    users = fold_in(answers, film_factors, rank, reg_param)
    return recommend_from_factors(users, film_factors, users, catalog, decimals=9)


def film_coverage(lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """``position, movie_id, title, n_users, coverage``: how many of the top lists hold each catalogue film.

    ``coverage`` is the share of catalogue films that are in any list, the same on every row.
    """
    films = (catalog.select("movie_id", "title").join(lists.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_users")), "movie_id", "left")
             .fillna(0, ["n_users"]))
    placed = with_position(films, [F.desc("n_users"), F.asc("movie_id")]).withColumn("position", F.col("position") + 1)
    share = placed.agg(F.avg((F.col("n_users") > 0).cast("double")).alias("coverage"))  # one row
    return placed.join(F.broadcast(share)).select("position", "movie_id", "title", "n_users", "coverage")


def recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users' top 10 lists each catalogue film is in under the tuned model, most recommended first."""
    return film_coverage(recommend_all_users(spark, tables_dir), _catalog(spark, tables_dir))


def held_out_lists(model: FactorModel, p: Parts, catalog: DataFrame, n: int = TOP_N) -> DataFrame:
    """``user_id, position, movie_id, prediction, test_rating``: top lists of films that are new to their users.

    Every user with training and test ratings gets the ``n`` best catalogue films that they rated neither
    in the training nor in the validation part. ``test_rating`` is what the user gave the film in the
    test part, NULL if nothing.
    """
    users = model.users.join(p.test.select("user_id").distinct(), "user_id", "left_semi")
    films = model.items.join(catalog.select("movie_id"), "movie_id", "left_semi")
    rated = p.train.select("user_id", "movie_id").union(p.validation.select("user_id", "movie_id"))
    test = p.test.select("user_id", "movie_id", F.col("rating").alias("test_rating"))
    return (top_k(users, films, n, known=rated).join(test, ["user_id", "movie_id"], "left")
            .select("user_id", "position", "movie_id", "prediction", "test_rating"))


@dataclass
class BacktestReport:
    """How well the lists foresee the test part."""

    test_ratings: int
    found: int
    mean_found: float | None
    mean_test: float | None

    @property
    def recall(self) -> float | None:
        """The share of the test ratings that the lists contain."""
        return self.found / self.test_ratings if self.test_ratings else None


def recommendation_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None, report: list | None = None,
                            max_iter: int = MAX_ITER) -> DataFrame:
    """Top 10 lists of new films for every user with test ratings, and what the users really gave them.

    The lists come from the tuned model and are stored in ``out_dir``. The share of test ratings that
    they contain, and the mean rating of those and of all, go to the log and to ``report``.
    """
    out_dir = out_dir or new_dir(spark, "recommendation-backtest")
    p, tuned = tuned_model(spark, tables_dir, max_iter)
    held_out_lists(tuned.best, p, _catalog(spark, tables_dir)).write.mode("errorifexists").parquet(out_dir)
    lists = spark.read.parquet(out_dir)
    found = lists.agg(F.count("test_rating"), F.avg("test_rating")).first()
    test = p.test.agg(F.count(F.lit(1)), F.avg("rating")).first()
    result = BacktestReport(test[0], found[0], found[1], test[1])
    log.info("backtest: lists contain %s of %s test ratings (%s), mean rating %s against %s",
             result.found, result.test_ratings, result.recall, result.mean_found, result.mean_test)
    if report is not None:
        report.append(result)
    return lists


def similar_movies(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """``movie_id, position, similar_id, similarity, title, similar_title``: the n films with the closest factors.

    Closeness is the cosine of the film factor vectors of a rank-10 model fitted on all current
    ratings (reg_param 0.1); a film is never listed as similar to itself.
    """
    model = train_als(current_ratings(spark, tables_dir).select("user_id", "movie_id", "rating"), RANK, 0.1, MAX_ITER)
    norm = F.sqrt(F.aggregate(F.transform("factors", lambda x: x.cast("double") * x.cast("double")), F.lit(0.0),
                              lambda a, b: a + b))
    unit = model.items.select("movie_id", F.transform("factors", lambda x: x.cast("double") / norm).alias("factors"))
    best = top_k(unit, unit, n, user_col="movie_id", item_col="movie_id", exclude_self=True, out_item_col="similar_id")
    titles = _catalog(spark, tables_dir).select("movie_id", "title")
    return (best.join(titles, "movie_id", "left")
            .join(titles.toDF("similar_id", "similar_title"), "similar_id", "left")
            .select("movie_id", "position", "similar_id", F.col("prediction").alias("similarity"), "title", "similar_title"))


@dataclass
class RecommenderReport:
    """The recommender job's figures besides its recommendations."""

    tuning_log: DataFrame
    chosen_reg_param: float
    test_rmse: float | None
    test_scored: int
    test_total: int
    baseline_rmse: float | None
    improvement_pct: float | None
    personal: DataFrame


def run_recommender(spark: SparkSession, ratings: DataFrame, personal: DataFrame, catalog: DataFrame,
                    out_dir: str, report: list | None = None, max_iter: int = MAX_ITER,
                    reg_params: list[float] | None = None) -> DataFrame:
    """The recommender over given inputs: tune, evaluate against the mean baseline, recommend.

    ``ratings``: raw bulk ratings (user_id, movie_id, rating, rated_at), cleaned to the latest
    valid rating per pair and split by md5 bucket; ``personal``: (user_id, movie_id, rating),
    added to the training part only; ``catalog``: (movie_id, title). Writes the tuning log as
    CSV to ``out_dir/tuning_log``; returns the top 10 catalogue films of every personal user.
    """
    split = rt.with_split(rt.latest_per_pair(ratings)).select("user_id", "movie_id", "rating", "part").persist(
        StorageLevel.MEMORY_AND_DISK)
    p = Parts(split.filter(F.col("part") == "train").drop("part").unionByName(
        personal.select("user_id", "movie_id", "rating")),
        split.filter(F.col("part") == "validation").drop("part"), split.filter(F.col("part") == "test").drop("part"))
    tuned = tune_als(p.train, p.validation, reg_params or REG_PARAMS, RANK, max_iter)
    write_tuning_log(tuned.log, f"{out_dir}/tuning_log")
    test = rt.rmse(tuned.best.predict(p.test)).first()
    base = rt.baseline_rmse(p.train, p.test).first()
    titled = personal.join(catalog.select("movie_id", "title"), "movie_id", "left").select(
        "user_id", "movie_id", "rating", "title")
    result = RecommenderReport(tuned.log, tuned.best_reg_param, test["rmse"], test["n_scored"], test["n_total"],
                               base["rmse"], improvement(base["rmse"], test["rmse"]), titled)
    log.info("recommender: reg_param %s, test RMSE %s (%s of %s pairs scored), baseline %s, improvement %s%%",
             result.chosen_reg_param, result.test_rmse, result.test_scored, result.test_total,
             result.baseline_rmse, result.improvement_pct)
    if report is not None:
        report.append(result)
    return recommend(tuned.best, personal.select("user_id").distinct(), catalog)


def recommender_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    report: list | None = None, max_iter: int = MAX_ITER) -> DataFrame:
    """Tune, evaluate against the mean baseline and recommend 10 films to each survey user.

    Writes the tuning log as CSV under ``out_dir``; test RMSE (over scored pairs, with the count of
    unscored pairs), baseline RMSE, improvement and the titled personal ratings go to the log and
    to ``report`` when given. Returns ``user_id, position, movie_id, title, prediction``.
    """
    return run_recommender(spark, _ratings(spark, tables_dir), personal_ratings(spark, tables_dir),
                           _catalog(spark, tables_dir), out_dir or new_dir(spark, "recommender"), report, max_iter)


# DuckDB reference SQL ---------------------------------------------------------------------------

CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at,
       count(*)::BIGINT AS n_rows
FROM movie_ratings WHERE movie_id IS NOT NULL AND rating IN (1, 2, 3, 4, 5)
GROUP BY user_id, movie_id
"""

SPLIT_SQL = f"""
SELECT *, (('0x' || substr(md5('42:' || user_id || ':' || movie_id), 1, 8))::UBIGINT % 100)::INTEGER AS bucket
FROM ({CURRENT_RATINGS_SQL})
"""

PART_SQL = f"""
SELECT *, CASE WHEN bucket < 60 THEN 'train' WHEN bucket < 80 THEN 'validation' ELSE 'test' END AS part
FROM ({SPLIT_SQL})
"""

PERSONAL_SQL = """
SELECT DISTINCT ON (user_id, movie_id) user_id, movie_id, TRY_CAST(ltrim(answer, '0') AS BIGINT)::DOUBLE AS rating,
       answered_at AS rated_at
FROM survey_answers
WHERE regexp_full_match(answer, '[0-9]+') AND length(ltrim(answer, '0')) BETWEEN 1 AND 18
  AND TRY_CAST(ltrim(answer, '0') AS BIGINT) BETWEEN 1 AND 5
"""

LATEST_RATING_PER_PAIR_SQL = CURRENT_RATINGS_SQL

RATING_SPLIT_SQL = f"SELECT user_id, movie_id, rating, part FROM ({PART_SQL})"

TRAINING_WITH_PERSONAL_SQL = f"""
SELECT user_id, movie_id, rating, 'bulk' AS source FROM ({PART_SQL}) WHERE part = 'train'
UNION ALL SELECT user_id, movie_id, rating, 'personal' FROM ({PERSONAL_SQL})
"""

RATING_VALIDATION_SQL = """
WITH s AS (SELECT CASE WHEN movie_id IS NULL THEN 'null_movie' WHEN rating IS NULL THEN 'null_rating'
                       WHEN rating NOT IN (1, 2, 3, 4, 5) OR isnan(rating) THEN 'bad_rating' ELSE 'valid' END AS status
           FROM movie_ratings)
SELECT status, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share FROM s GROUP BY status
"""

SURVEY_RATINGS_SQL = """
WITH a AS (SELECT DISTINCT * FROM survey_answers),
o AS (SELECT movie_id, answer,
             CASE WHEN regexp_full_match(answer, '[0-9]+') AND length(ltrim(answer, '0')) <= 18 THEN
                  CASE WHEN ltrim(answer, '0') = '' THEN 0 ELSE TRY_CAST(ltrim(answer, '0') AS BIGINT) END END AS v
      FROM a)
SELECT movie_id, count(*) FILTER (WHERE v BETWEEN 1 AND 5)::BIGINT AS n_rated,
       count(*) FILTER (WHERE v = 0)::BIGINT AS n_not_seen,
       count(*) FILTER (WHERE v IS NULL OR v > 5)::BIGINT AS n_invalid,
       avg(v) FILTER (WHERE v BETWEEN 1 AND 5)::DOUBLE AS mean_rating
FROM o GROUP BY movie_id
"""

PERSONAL_RATINGS_TITLED_SQL = f"""
SELECT p.user_id, p.movie_id, p.rating, c.title FROM ({PERSONAL_SQL}) p LEFT JOIN movie_catalog c USING (movie_id)
"""

RECOMMENDATION_CANDIDATES_SQL = f"""
SELECT u.user_id, c.movie_id FROM (SELECT DISTINCT user_id FROM ({PERSONAL_SQL})) u, movie_catalog c
"""

CATALOG_TITLES_SQL = """
SELECT movie_id, title,
       CASE WHEN regexp_full_match(title, '(?s).* \\([0-9]{4}\\)') THEN regexp_extract(title, '(?s)^(.*) \\([0-9]{4}\\)$', 1)
            ELSE title END AS name,
       CASE WHEN regexp_full_match(title, '(?s).*\\([0-9]{4}\\)') THEN CAST(regexp_extract(title, '\\(([0-9]{4})\\)$', 1) AS INTEGER) END AS year
FROM movie_catalog
"""

MOVIE_RATING_STATS_SQL = f"""
WITH c AS ({CURRENT_RATINGS_SQL})
SELECT c.movie_id, m.title, count(*)::BIGINT AS n_ratings, count(DISTINCT user_id)::BIGINT AS n_users,
       avg(rating) AS mean_rating,
       [count(*) FILTER (WHERE rating = 1), count(*) FILTER (WHERE rating = 2), count(*) FILTER (WHERE rating = 3),
        count(*) FILTER (WHERE rating = 4), count(*) FILTER (WHERE rating = 5)]::BIGINT[] AS stars
FROM c LEFT JOIN movie_catalog m USING (movie_id) GROUP BY c.movie_id, m.title
"""

MOST_RATED_MOVIES_SQL = f"""
WITH s AS (SELECT movie_id, count(*)::BIGINT AS n_users, avg(rating) AS mean_rating FROM ({CURRENT_RATINGS_SQL}) GROUP BY movie_id)
SELECT row_number() OVER (ORDER BY n_users DESC, movie_id)::INTEGER AS position, s.movie_id, m.title, n_users, mean_rating
FROM s LEFT JOIN movie_catalog m USING (movie_id) ORDER BY n_users DESC, movie_id LIMIT 10
"""

GENRE_RATING_STATS_SQL = f"""
WITH f AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM ({CURRENT_RATINGS_SQL}) GROUP BY movie_id),
g AS (SELECT DISTINCT movie_id, UNNEST(CASE WHEN genres IS NULL OR genres = '(no genres listed)' THEN ['(none)']
                                           ELSE string_split(genres, '|') END) AS genre FROM movie_catalog)
SELECT genre, count(*)::BIGINT AS n_films, sum(n)::BIGINT AS n_ratings, sum(s) / sum(n) AS mean_rating
FROM f JOIN g USING (movie_id) GROUP BY genre
"""

USER_ACTIVITY_SQL = f"""
WITH a AS (SELECT user_id, count(*)::BIGINT AS n_rows,
                  count(*) FILTER (WHERE movie_id IS NULL OR rating IS NULL OR rating NOT IN (1, 2, 3, 4, 5) OR isnan(rating))::BIGINT AS n_invalid,
                  min(rated_at) AS first_at, max(rated_at) AS last_at FROM movie_ratings GROUP BY user_id),
f AS (SELECT user_id, count(*)::BIGINT AS n_films, avg(rating) AS mean_rating FROM ({CURRENT_RATINGS_SQL}) GROUP BY user_id)
SELECT a.user_id, n_rows, n_invalid, coalesce(n_films, 0)::BIGINT AS n_films, mean_rating, first_at, last_at
FROM a LEFT JOIN f USING (user_id)
"""

COLD_START_REPORT_SQL = f"""
WITH p AS ({PART_SQL}),
t AS (SELECT user_id, movie_id FROM p WHERE part = 'train' UNION ALL SELECT user_id, movie_id FROM ({PERSONAL_SQL})),
h AS (SELECT user_id, movie_id, part,
             user_id NOT IN (SELECT user_id FROM t) AS nu, movie_id NOT IN (SELECT movie_id FROM t) AS nf
      FROM p WHERE part <> 'train')
SELECT part, count(*)::BIGINT AS n_pairs, count(*) FILTER (WHERE nu)::BIGINT AS n_new_user,
       count(*) FILTER (WHERE nf)::BIGINT AS n_new_film, count(*) FILTER (WHERE nu OR nf)::BIGINT AS n_cold
FROM h GROUP BY part
"""

BASELINE_RMSE_SQL = f"""
WITH p AS ({PART_SQL}),
t AS (SELECT rating FROM p WHERE part = 'train' UNION ALL SELECT rating FROM ({PERSONAL_SQL})),
m AS (SELECT avg(rating) AS mean_rating FROM t)
SELECT mean_rating, sqrt(avg((rating - mean_rating) * (rating - mean_rating))) AS rmse
FROM p, m WHERE part = 'test' GROUP BY mean_rating
"""

RATINGS_EXPORT_SQL = """
SELECT user_id || '::' || movie_id || '::' || CAST(rating AS BIGINT) || '::' || epoch(rated_at)::BIGINT AS line
FROM movie_ratings WHERE movie_id IS NOT NULL AND rating IN (1, 2, 3, 4, 5)
"""
