"""The four jobs over delimited text files, for data kept as lines rather than tables.

* word counts of text files, written as ``(word,count)`` lines;
* page rank of ``src: dst, dst`` adjacency lines;
* anomaly detection from comma-separated feature lines and one label per line, matched by line
  position (training file, validation file, validation labels);
* recommendation from ``user::movie::rating::epoch`` bulk and personal rating lines and an
  ``id::title::genres`` catalogue.

They parse the files with ``tessera.sources.text`` and then run the same operators as the table
jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.operators.text import word_count
from tessera.plans.anomaly import detect
from tessera.plans.recommend import run_recommender
from tessera.runtime import new_dir
from tessera.sources.text import (read_catalog, read_features, read_labels, read_lines, read_lines_indexed,
                                  read_rating_lines, write_word_counts)


def word_count_files(spark: SparkSession, text_path: str, out_path: str) -> DataFrame:
    """Count the tokens of all lines under ``text_path`` and write ``(word,count)`` lines to ``out_path``."""
    counts = word_count(read_lines(spark, text_path))
    write_word_counts(counts, out_path)
    return counts


def pagerank_files(spark: SparkSession, adjacency_path: str, iterations: int, work_dir: str | None = None) -> DataFrame:
    """``node, rank`` after ``iterations`` rounds over the adjacency lines under ``adjacency_path``."""
    lines = read_lines_indexed(spark, adjacency_path).select(F.col("id").alias("line_id"), F.col("value").alias("line"))
    edges = g.store_links(g.edges_with_degree(lines), f"{work_dir or new_dir(spark, 'pagerank')}/edges")
    return g.pagerank(edges, g.initial_ranks(g.link_sources(lines)), iterations)


def anomaly_files(spark: SparkSession, train_path: str, validation_path: str, labels_path: str,
                  model: str = "bivariate", report: list | None = None) -> DataFrame:
    """Detect anomalies from feature and label files; rows are matched to labels by line position.

    The bivariate model requires exactly two fields per line; the multivariate one takes the width
    of the first training line and requires it everywhere.
    """
    if model == "bivariate":
        dim = 2
    else:
        first = spark.read.text(train_path).first()
        if first is None:
            raise ValueError(f"no feature lines under {train_path}")
        dim = len(first["value"].split(","))
    train = read_features(spark, train_path, dim).withColumnRenamed("id", "obs_id")
    holdout = read_features(spark, validation_path, dim).withColumnRenamed("id", "obs_id")
    labels = read_labels(spark, labels_path).withColumnRenamed("id", "obs_id")
    return detect(train, holdout, labels, model, report=report, dim=dim)


def recommender_files(spark: SparkSession, ratings_path: str, personal_path: str, catalog_path: str,
                      out_dir: str | None = None, report: list | None = None, max_iter: int = 100) -> DataFrame:
    """Tune, evaluate and recommend from rating and catalogue files (``run_recommender``)."""
    ratings = read_rating_lines(spark, ratings_path, keep_time=True)
    personal = read_rating_lines(spark, personal_path)
    catalog = read_catalog(spark, catalog_path)
    return run_recommender(spark, ratings, personal, catalog, out_dir or new_dir(spark, "recommender"), report,
                           max_iter)
