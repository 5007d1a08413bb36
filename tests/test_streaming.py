"""Streaming jobs: results after a stop and restart equal the batch results, with no double counting."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.gaussian import fit_gaussian, valid_observations
from tessera.operators.text import word_count
from tessera.plans import anomaly
from tessera.streaming import metrics, text
from tessera.sources.tables import folder_stream
from tests.helpers import assert_same_rows, duck


def _arrive(df, folder, parts, order_col, which):
    """Append the rows of bucket ``which`` (of ``parts`` by ``order_col``) as new files in ``folder``."""
    df.filter(F.pmod(F.col(order_col), F.lit(parts)) == which).coalesce(1).write.mode("append").parquet(folder)


def _stream_in_phases(spark, table, order_col, work, run, parts=3):
    src = str(work / "incoming")
    schema = table.schema
    for which in range(parts):
        _arrive(table, src, parts, order_col, which)
        run(folder_stream(spark, src, schema, max_files_per_trigger=1))
    run(folder_stream(spark, src, schema, max_files_per_trigger=1))


def test_word_count_survives_restarts(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    _stream_in_phases(spark, lines, "line_id", tmp_path, lambda s: text.run_word_count(s, out, ckpt))
    assert_same_rows(text.word_counts(spark, out), word_count(lines).toPandas())


def test_query_reads_the_table_as_a_stream(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet")
    assert_same_rows(text.streaming_word_count(spark, sf0001), word_count(lines).toPandas())


def test_anomaly_flags_stream(spark, sf001, tmp_path):
    holdout = spark.read.parquet(f"{sf001}/metrics_holdout.parquet")
    train = spark.read.parquet(f"{sf001}/metrics_train.parquet")
    model = fit_gaussian(valid_observations(train, 11), 11)
    work = str(tmp_path / "a")
    _stream_in_phases(spark, holdout, "obs_id", tmp_path, lambda s: metrics.run_anomaly_flags(s, model, 1e-12, work))
    got = metrics.anomaly_flags(spark, work)
    batch = anomaly.multivariate_density(spark, sf001)
    assert got.count() == got.select("obs_id").distinct().count() == batch.count()
    joined = got.join(batch, "obs_id").select(
        (F.abs(got["log_density"] - batch["log_density"]) <= 1e-9 * F.abs(batch["log_density"])).alias("ok"),
        (got["is_anomaly"] == (batch["density"] < 1e-12)).alias("same"))
    assert joined.filter(~F.col("ok") | ~F.col("same")).count() == 0


def test_drift_ignores_order_and_restarts(spark, sf001, tmp_path):
    holdout = spark.read.parquet(f"{sf001}/metrics_holdout.parquet")
    work = str(tmp_path / "drift")
    _stream_in_phases(spark, holdout, "obs_id", tmp_path, lambda s: metrics.run_host_levels(s, work))
    got = metrics.host_drift(spark, work, spark.read.parquet(f"{sf001}/metrics_train.parquet"))
    assert_same_rows(got, duck(sf001, metrics.METRIC_DRIFT_SQL), abs_=1e-9, sort_cols=["host", "feature"])


def test_drift_of_odd_rows(spark, odd):
    assert_same_rows(metrics.metric_drift_stream(spark, odd), duck(odd, metrics.METRIC_DRIFT_SQL), abs_=1e-9, sort_cols=["host", "feature"])
