"""Line-oriented text formats: feature vectors, labels and ratings.

Readers fail the job on a malformed line (``raise_error``) instead of dropping it; the checks run
per row inside the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordinal import read_lines_indexed, with_position


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line``: one row per line of the text files under ``path`` (a file, folder or glob)."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``src, links, n_lines`` from ``src: dst, dst`` lines, lines of one source merged in file order."""
    from tessera.operators.graph import merged_link_lists

    return merged_link_lists(read_lines_indexed(spark, path).withColumnRenamed("value", "line"), "line", "id")


def write_word_counts(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``word, count`` as ``(word,count)`` lines into a new folder of part files."""
    from tessera.operators.text import format_word_count_lines

    format_word_count_lines(counts).write.mode(mode).text(path)


def _fail(message: str, line: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message + ": "), F.coalesce(line, F.lit("NULL"))))


def read_features(spark: SparkSession, path: str, dim: int | None = None) -> DataFrame:
    """``id, features``: comma-separated numbers per line, ``id`` the 0-based line position.

    With ``dim`` every line must have exactly that many fields; each field must be a number.
    """
    lines = read_lines_indexed(spark, path)
    fields = F.split(F.col("value"), ",", -1)
    parsed = F.transform(fields, lambda f: f.try_cast("double"))
    bad_number = F.exists(F.zip_with(fields, parsed, lambda f, v: v.isNull()), lambda x: x)
    checked = F.when(bad_number, _fail("not a number in feature line", F.col("value")))
    if dim is not None:
        checked = F.when(F.size(fields) != dim, _fail(f"feature line without {dim} fields", F.col("value"))) \
            .otherwise(checked)
    return lines.select("id", F.coalesce(checked.cast("array<double>"), parsed).alias("features"))


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """``id, label``: one integer per line, ``id`` the 0-based line position."""
    lines = read_lines_indexed(spark, path)
    label = F.col("value").try_cast("int")
    return lines.select("id", F.when(label.isNull(), _fail("not an integer label", F.col("value")).cast("int"))
                        .otherwise(label).alias("label"))


def feature_line(features: Column) -> Column:
    """Numbers joined by ',' with no spaces; each prints so that it parses back to the same double."""
    return F.array_join(F.transform(features, lambda x: x.cast("string")), ",")


def write_aligned_lines(df: DataFrame, order_col: str, columns: dict[str, str], out_dir: str,
                        num_files: int | None = None) -> None:
    """Write each string column of ``columns`` (column -> folder name) as text, in ``order_col`` order.

    All folders get the same range partitioning, so line k of the concatenated files of every
    folder comes from the same row; file names sort in the order of their rows.
    """
    ordered = (df.repartitionByRange(num_files, order_col) if num_files else df.repartitionByRange(order_col))
    ordered = ordered.sortWithinPartitions(order_col).persist()
    for col, folder in columns.items():
        target = out_dir if folder == "." else f"{out_dir}/{folder}"
        ordered.select(F.col(col).alias("value")).write.mode("errorifexists").text(target)
    ordered.unpersist()


def positioned(df: DataFrame, order_col: str, name: str = "position") -> DataFrame:
    """``df`` with a 0-based position in ``order_col`` order."""
    return with_position(df, [order_col], name)


def write_features(df: DataFrame, path: str, order_col: str = "id") -> None:
    """Write ``features`` as comma-separated lines in ``order_col`` order (readable by ``read_features``)."""
    lines = df.select(order_col, feature_line(F.col("features")).alias("line"))
    write_aligned_lines(lines, order_col, {"line": "."}, path)


def write_labels(df: DataFrame, path: str, order_col: str = "id") -> None:
    """Write ``label`` as one integer per line in ``order_col`` order (readable by ``read_labels``)."""
    lines = df.select(order_col, F.col("label").cast("string").alias("line"))
    write_aligned_lines(lines, order_col, {"line": "."}, path)


def write_ratings(df: DataFrame, path: str) -> None:
    """Write ``user_id, movie_id, rating, rated_at`` as ``user::movie::rating::epoch`` lines."""
    rating_lines(df).write.mode("errorifexists").text(path)


def rating_lines(df: DataFrame) -> DataFrame:
    """``user::movie::rating::epoch`` lines (rating as an integer, epoch in whole seconds)."""
    return df.select(F.concat_ws("::", F.col("user_id").cast("string"), F.col("movie_id").cast("string"),
                                 F.col("rating").cast("bigint").cast("string"),
                                 F.unix_seconds(F.col("rated_at")).cast("string")).alias("value"))


def read_rating_lines(spark: SparkSession, path: str, keep_time: bool = False) -> DataFrame:
    """``user_id, movie_id, rating`` from ``user::movie::rating::epoch`` lines.

    Exactly four integer fields are required; any other line fails the job. The epoch is dropped
    unless ``keep_time``, which adds ``rated_at`` (UTC).
    """
    line = F.col("value")
    fields = F.split(line, "::", -1)
    ints = [F.get(fields, i).try_cast("bigint") for i in range(4)]
    ok = (F.size(fields) == 4) & ints[0].isNotNull() & ints[1].isNotNull() & ints[2].isNotNull() & ints[3].isNotNull()
    ok = ok & F.forall(fields, lambda f: f.rlike(r"^-?[0-9]+\z"))
    guard = F.when(~ok, _fail("not a user::movie::rating::epoch line", line))
    cols = [F.coalesce(guard.cast("bigint"), ints[0]).alias("user_id"),
            ints[1].alias("movie_id"), ints[2].cast("double").alias("rating")]
    if keep_time:
        cols.append(F.timestamp_seconds(ints[3]).alias("rated_at"))
    return spark.read.text(path).select(*cols)


def triple_lines(df: DataFrame) -> DataFrame:
    """``user,movie,rating,epoch`` lines (the rating as a number)."""
    return df.select(F.concat_ws(",", F.col("user_id").cast("string"), F.col("movie_id").cast("string"),
                                 F.col("rating").cast("string"),
                                 F.unix_seconds(F.col("rated_at")).cast("string")).alias("value"))


def read_rating_triples(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, movie_id, rating`` from ``user,movie,rating[,...]`` lines; extra fields are ignored.

    Fewer than three fields or a field that is not a number fails the job.
    """
    line = F.col("value")
    fields = F.split(line, ",", -1)
    user, movie, rating = F.get(fields, 0).try_cast("bigint"), F.get(fields, 1).try_cast("bigint"), \
        F.get(fields, 2).try_cast("double")
    ok = (F.size(fields) >= 3) & user.isNotNull() & movie.isNotNull() & rating.isNotNull()
    guard = F.when(~ok, _fail("not a user,movie,rating line", line))
    return spark.read.text(path).select(F.coalesce(guard.cast("bigint"), user).alias("user_id"),
                                        movie.alias("movie_id"), rating.alias("rating"))


def catalog_lines(df: DataFrame) -> DataFrame:
    """``movie_id::title::genres`` lines; NULL genres become an empty field."""
    return df.select(F.concat_ws("::", F.col("movie_id").cast("string"), F.col("title"),
                                 F.coalesce(F.col("genres"), F.lit(""))).alias("value"))


def read_catalog(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """``movie_id, title`` from ``id::title::genres`` lines; genres are dropped.

    The title is the text between the first and the last ``::`` separators that delimit the id and
    the genres, kept exactly. A line with fewer than three fields fails the job.
    """
    # the text reader takes UTF-8 only; as CSV with an unused separator a line is one column
    text = spark.read.text(path) if encoding.upper() == "UTF-8" else spark.read.csv(
        path, schema="value string", sep="\x01", quote="", encoding=encoding)
    line = F.col("value")
    fields = F.split(line, "::", -1)
    movie = F.get(fields, 0).try_cast("bigint")
    ok = (F.size(fields) >= 3) & movie.isNotNull()
    guard = F.when(~ok, _fail("not a movie_id::title::genres line", line))
    title = F.array_join(F.slice(fields, 2, F.size(fields) - 2), "::")
    return text.select(F.coalesce(guard.cast("bigint"), movie).alias("movie_id"), title.alias("title"))
