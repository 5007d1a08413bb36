"""Star ratings: cleaning, the reproducible split, personal ratings and error measures.

All steps are aggregations or joins on the (user_id, movie_id) pair or on single ids. The pair is
never skewed; a popular film or an active user only matters for joins on one id, where the
other side (factors, titles) is one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ratings import (answer_outcome, digit_value, is_valid_rating, latest_rating,
                                       split_bucket, split_part)

PAIR = ["user_id", "movie_id"]


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows naming a film with 1 to 5 whole stars."""
    return ratings.filter(is_valid_rating(F.col("movie_id"), F.col("rating")))


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, rated_at, n_rows``: the current rating of each pair.

    The latest ``rated_at`` wins and a tie goes to the higher rating; ``n_rows`` counts the valid
    rows of the pair, repeats included. One hash aggregation, combined map-side.
    """
    latest = latest_rating(F.col("rated_at"), F.col("rating"))
    return (valid_ratings(ratings).groupBy(*PAIR)
            .agg(latest.alias("r"), F.count(F.lit(1)).alias("n_rows"))
            .select(*PAIR, F.col("r.rating").alias("rating"), F.col("r.rated_at").alias("rated_at"), "n_rows"))


def with_split(pairs: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``bucket`` (0-99, from md5 of the pair) and ``part`` (train 0-59, validation 60-79, test 80-99)."""
    bucket = split_bucket(F.col("user_id"), F.col("movie_id"), seed)
    return pairs.withColumn("bucket", bucket).withColumn("part", split_part(F.col("bucket")))


def usable_answers(answers: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, rated_at`` from survey answers of ASCII digits with value 1 to 5.

    Exact repeated rows count once; 0 (not seen) and every other answer give no row.
    """
    rated = answers.filter(answer_outcome(F.col("answer")) == "rated").dropDuplicates(PAIR)
    return rated.select("user_id", "movie_id", digit_value(F.col("answer")).cast("double").alias("rating"),
                        F.col("answered_at").alias("rated_at"))


def answer_counts(answers: DataFrame) -> DataFrame:
    """``movie_id, n_rated, n_not_seen, n_invalid, mean_rating`` over de-duplicated survey answers."""
    outcome = answer_outcome(F.col("answer"))
    value = digit_value(F.col("answer")).cast("double")
    return answers.dropDuplicates().groupBy("movie_id").agg(
        F.count(F.when(outcome == "rated", 1)).alias("n_rated"),
        F.count(F.when(outcome == "not_seen", 1)).alias("n_not_seen"),
        F.count(F.when(outcome == "invalid", 1)).alias("n_invalid"),
        F.avg(F.when(outcome == "rated", value)).alias("mean_rating"))


def rmse(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """``rmse, rmse_all, n_scored, n_total``: error over rows with a prediction, and over all rows.

    ``rmse`` divides by the scored rows; ``rmse_all`` divides the same sum by every row, which
    understates the error when some rows cannot be scored.
    """
    err = F.col(label) - F.col(prediction)
    sq = F.sum(F.when(F.col(prediction).isNotNull(), err * err))
    out = scored.agg(sq.alias("sse"), F.count(F.col(prediction)).alias("n_scored"),
                     F.count(F.lit(1)).alias("n_total"))
    return out.select(F.sqrt(F.try_divide(F.col("sse"), F.col("n_scored"))).alias("rmse"),
                      F.sqrt(F.try_divide(F.coalesce("sse", F.lit(0.0)), F.col("n_total"))).alias("rmse_all"),
                      "n_scored", "n_total")


def baseline_rmse(train: DataFrame, test: DataFrame) -> DataFrame:
    """``mean_rating, rmse``: test error of always predicting the mean training rating.

    The mean is one aggregate; it is carried into the test pass as a literal, not a join.
    """
    mean = train.agg(F.avg("rating")).first()[0]
    err = F.col("rating") - F.lit(mean)
    return test.agg(F.sqrt(F.avg(err * err)).alias("rmse")).select(
        F.lit(mean).cast("double").alias("mean_rating"), "rmse")
