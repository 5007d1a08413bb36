"""Validity rules and parsers for star ratings, raw rating lines and survey answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-star ratings the recommender accepts.
STAR_VALUES = [1.0, 2.0, 3.0, 4.0, 5.0]

# A raw rating line: user::movie::rating::epoch, ASCII digits only, rating one digit 1 to 5,
# nothing else on the line (\z, unlike $, does not accept a trailing line terminator).
RATING_LINE_PATTERN = r"^[0-9]+::[0-9]+::[1-5]::[0-9]+\z"

ASCII_DIGITS_PATTERN = r"^[0-9]+\z"

# Largest epoch second a timestamp can hold: it counts microseconds in 64 bits.
MAX_EPOCH_SECONDS = 9223372036854


def is_digits(text: Column) -> Column:
    """True when ``text`` is non-empty and made only of ASCII digits 0-9."""
    return F.coalesce(text.rlike(ASCII_DIGITS_PATTERN), F.lit(False))


def is_valid_rating(movie_id: Column, rating: Column) -> Column:
    """A bulk rating row is usable when it names a film and gives 1 to 5 whole stars.

    Written as plain predicates so that a filter on it is pushed into the parquet scan
    (``IsNotNull(movie_id)``, ``In(rating, ...)``); a NULL rating makes it NULL, which filters out.
    """
    return movie_id.isNotNull() & rating.isNotNull() & rating.isin(STAR_VALUES)


def rating_status(movie_id: Column, rating: Column) -> Column:
    """First defect of a bulk rating row: null_movie, null_rating, bad_rating, or valid."""
    return (F.when(movie_id.isNull(), "null_movie")
            .when(rating.isNull(), "null_rating")
            .when(~rating.isin(STAR_VALUES), "bad_rating")
            .otherwise("valid"))


def latest_rating(rated_at: Column, rating: Column) -> Column:
    """Aggregate picking the latest rating; a tie on time goes to the higher rating.

    Returns a struct with fields ``rated_at`` and ``rating``; ``max`` of a struct compares field by
    field, so this is one pass with map-side partial aggregation.
    """
    return F.max(F.struct(rated_at.alias("rated_at"), rating.alias("rating")))


def split_bucket(user_id: Column, movie_id: Column, seed: int = 42) -> Column:
    """Reproducible bucket 0-99 of a user and film pair.

    The first 8 hex digits of md5('<seed>:<user_id>:<movie_id>'), read as an unsigned number,
    modulo 100. It depends only on the pair, never on partitioning or row order.
    """
    key = F.concat(F.lit(f"{seed}:"), user_id.cast("string"), F.lit(":"), movie_id.cast("string"))
    return (F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") % F.lit(100)).cast("int")


def split_part(bucket: Column, train_below: int = 60, validation_below: int = 80) -> Column:
    """Name of the part a bucket belongs to: train, validation or test."""
    return (F.when(bucket < train_below, "train")
            .when(bucket < validation_below, "validation")
            .otherwise("test"))


def _line_fields(line: Column) -> list[Column]:
    fields = F.split(line, "::", -1)
    return [F.get(fields, i) for i in range(4)]


def rating_line_problem(line: Column) -> Column:
    """Short name of the first problem of a raw rating line; NULL for a valid line.

    A valid line is exactly user::movie::rating::epoch with user, movie and epoch of ASCII digits
    and the rating one digit 1 to 5. Numbers too large for a 64-bit id or a timestamp are
    reported as out of range.
    """
    fields = F.split(line, "::", -1)
    user, movie, rating, epoch = _line_fields(line)
    return (F.when(line.isNull(), "null_line")
            .when(line == "", "empty_line")
            .when(line != F.trim(line), "surrounding_space")
            .when(F.size(fields) != 4, "field_count")
            .when(~is_digits(user), "bad_user")
            .when(~is_digits(movie), "bad_movie")
            .when(~F.coalesce(rating.rlike(r"^[1-5]\z"), F.lit(False)), "bad_rating")
            .when(~is_digits(epoch), "bad_epoch")
            .when(user.try_cast("bigint").isNull() | movie.try_cast("bigint").isNull(), "id_out_of_range")
            .when(F.coalesce(epoch.try_cast("bigint") > MAX_EPOCH_SECONDS, F.lit(True)), "epoch_out_of_range")
            .when(~F.coalesce(line.rlike(RATING_LINE_PATTERN), F.lit(False)), "malformed"))


def is_valid_rating_line(line: Column) -> Column:
    """True for a raw line that parses as a rating (see ``rating_line_problem``)."""
    return rating_line_problem(line).isNull()


def parse_rating_line(line: Column) -> list[Column]:
    """Typed columns user_id, movie_id, rating, rated_at (UTC) of a valid raw rating line."""
    user, movie, rating, epoch = _line_fields(line)
    return [
        user.cast("bigint").alias("user_id"),
        movie.cast("bigint").alias("movie_id"),
        rating.cast("double").alias("rating"),
        F.timestamp_seconds(epoch.cast("bigint")).alias("rated_at"),
    ]


def digit_value(answer: Column) -> Column:
    """Integer value of an answer made only of ASCII digits ('05' is 5); NULL otherwise.

    Leading zeros are dropped first; a value with more than 18 significant digits is NULL, which is
    never a usable rating anyway.
    """
    significant = F.ltrim(answer, F.lit("0"))
    return F.when(is_digits(answer),
                  F.when(significant == "", F.lit(0).cast("bigint"))
                  .when(F.length(significant) <= 18, significant.cast("bigint")))


def answer_outcome(answer: Column) -> Column:
    """Outcome of a survey answer: rated (digits, value 1-5), not_seen (value 0) or invalid."""
    value = digit_value(answer)
    return (F.when(value.between(1, 5), "rated")
            .when(value == 0, "not_seen")
            .otherwise("invalid"))
