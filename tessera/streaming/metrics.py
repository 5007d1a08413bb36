"""Arriving server metrics: flags from a Gaussian fitted on the training set, and drift per host.

Drift compares a host's recent level with the training set. Recent means weighted: a row loses half of its
weight every ``HALF_LIFE_DAYS`` before the host's newest row. The stored state has one row per
host with its newest time, total weight, weighted means and weighted squared deviations. Two such
rows merge exactly, whichever came first: the older one's weights are scaled down to the newer time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, TimestampType

from tessera.functions.vectors import is_valid_vector, vector_problem
from tessera.operators.gaussian import GaussianModel, fit_gaussian, valid_observations
from tessera.runtime import new_dir
from tessera.sources import store
from tessera.sources.tables import read_table, table_stream
from tessera.streaming.sinks import appended_rows, file_log, run_available, schema

DIM = 11
HALF_LIFE_DAYS = 7.0
FLAG_SCHEMA = schema(("obs_id", LongType()), ("observed_at", TimestampType()), ("log_density", DoubleType()),
                     ("is_anomaly", BooleanType()))
QUARANTINE_SCHEMA = schema(("obs_id", LongType()), ("host", StringType()), ("observed_at", TimestampType()),
                           ("reason", StringType()))
DRIFT_SCHEMA = schema(("host", StringType()), ("feature", IntegerType()), ("n_obs", LongType()), ("last_observed_at", TimestampType()),
                      ("mean", DoubleType()), ("drift", DoubleType()), ("spread", DoubleType()))


def run_anomaly_flags(metrics: DataFrame, model: GaussianModel, epsilon: float, work_dir: str) -> None:
    """Score each valid arriving row once and flag it when its density is below ``epsilon``.

    Repeated deliveries of an obs_id are dropped by streaming de-duplication on obs_id (state
    keeps the ids seen; there is no watermark because late rows must still be scored once).
    Invalid rows go to a quarantine log, also once per obs_id.
    """
    tagged = metrics.withColumn("reason", vector_problem(F.col("features"), DIM))
    valid = tagged.filter(F.col("reason").isNull()).dropDuplicates(["obs_id"])
    log_density = model.log_density(F.col("features"))
    flags = valid.select("obs_id", "observed_at", log_density.alias("log_density")).withColumn(
        "is_anomaly", F.exp("log_density") < F.lit(epsilon))
    run_available(file_log(flags, f"{work_dir}/flags", f"{work_dir}/checkpoint-flags"))
    _run_quarantine(tagged, work_dir)


def _run_quarantine(tagged: DataFrame, work_dir: str) -> None:
    """Log the rows that have a ``reason``, once per obs_id."""
    bad = tagged.filter(F.col("reason").isNotNull()).dropDuplicates(["obs_id"]).select(
        "obs_id", "host", "observed_at", "reason")
    run_available(file_log(bad, f"{work_dir}/quarantine", f"{work_dir}/checkpoint-quarantine"))


def anomaly_flags(spark: SparkSession, work_dir: str) -> DataFrame:
    """``obs_id, observed_at, log_density, is_anomaly`` committed so far."""
    return appended_rows(spark, f"{work_dir}/flags", FLAG_SCHEMA)


def streaming_anomaly_flags(spark: SparkSession, tables_dir: str, epsilon: float = 1e-12, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Fit on ``metrics_train``, stream ``metrics_holdout`` through the flags and return them."""
    work_dir = work_dir or new_dir(spark, "stream-anomaly-flags")
    model = fit_gaussian(valid_observations(read_table(spark, tables_dir, "metrics_train"), DIM), DIM)
    run_anomaly_flags(table_stream(spark, tables_dir, "metrics_holdout", max_files_per_trigger), model, epsilon,
                      work_dir)
    return anomaly_flags(spark, work_dir)


def _weight(at: Column, newest: Column) -> Column:
    """Weight of something observed at ``at`` when the host's newest row is from ``newest``."""
    days = (F.unix_micros(newest) - F.unix_micros(at)) / F.lit(86_400_000_000)
    return F.pow(F.lit(0.5), days / HALF_LIFE_DAYS)


def _merged_levels(parts: DataFrame) -> DataFrame:
    """One row per host from rows of ``host, newest, n, weight, mean, scatter``.

    Squared deviations are taken from the merged mean, which keeps them exact where a variance from
    sums of squares would cancel out.
    """
    newest = parts.groupBy("host").agg(F.max("newest").alias("_newest"))
    scaled = parts.join(newest, "host").withColumn("_scale", _weight(F.col("newest"), F.col("_newest")))
    weight = F.col("weight") * F.col("_scale")
    means = scaled.groupBy("host").agg(
        F.sum(weight).alias("_weight"), F.array(*[F.sum(weight * F.col("mean")[i]) / F.sum(weight) for i in range(DIM)]).alias("_mean"))
    moved = [F.sum(F.col("scatter")[i] * F.col("_scale") + weight * F.pow(F.col("mean")[i] - F.col("_mean")[i], F.lit(2.0)))
             for i in range(DIM)]
    return (scaled.join(means, "host").groupBy("host")
            .agg(F.max("_newest").alias("newest"), F.sum("n").alias("n"), F.first("_weight").alias("weight"),
                 F.first("_mean").alias("mean"), F.array(*moved).alias("scatter")))


def run_host_levels(metrics: DataFrame, work_dir: str) -> None:
    """Keep each host's decayed level and spread of every feature up to date with arriving rows.

    Each obs_id counts once and rows may arrive in any order. Invalid rows go to a quarantine log.
    Every micro-batch merges into the version stored before it, under its own number, so a batch
    that is run again after a restart doesn't count twice.
    """
    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        spark, levels = batch.sparkSession, f"{work_dir}/levels"
        batch = batch.persist()  # merging reads it three times
        parts = _merged_levels(batch)
        before = store.latest_version(spark, levels, before=epoch_id)
        if before is not None:
            parts = _merged_levels(store.read_part(spark, levels, version=before).unionByName(parts))
        store.commit_version(levels, epoch_id, {"data": parts})
        batch.unpersist()

    rows = metrics.filter(is_valid_vector(F.col("features"), DIM)).dropDuplicates(["obs_id"]).select(
        "host", F.col("observed_at").alias("newest"), F.lit(1).cast("bigint").alias("n"), F.lit(1.0).alias("weight"),
        F.col("features").alias("mean"), F.array_repeat(F.lit(0.0), DIM).alias("scatter"))
    run_available(rows.writeStream.foreachBatch(merge_batch).option("checkpointLocation", f"{work_dir}/checkpoint-levels"))
    _run_quarantine(metrics.withColumn("reason", vector_problem(F.col("features"), DIM)), work_dir)


def host_drift(spark: SparkSession, work_dir: str, train: DataFrame) -> DataFrame:
    """``host, feature, n_obs, last_observed_at, mean, drift, spread`` from the levels stored so far.

    ``drift`` is how many standard deviations of the training rows the host's level lies from their
    mean, and ``spread`` its own deviation in the same unit. Both are NULL for a feature that doesn't
    vary in training.
    """
    levels = store.read_part(spark, f"{work_dir}/levels")
    if levels is None:
        return spark.createDataFrame([], DRIFT_SCHEMA)
    x = [F.col("features")[i] for i in range(DIM)]
    usual = valid_observations(train, DIM).agg(F.array(*[  # one row
        F.struct(F.avg(v).alias("mean"), F.when(F.min(v) < F.max(v), F.stddev_samp(v)).alias("deviation")) for v in x]).alias("usual"))
    each = levels.crossJoin(F.broadcast(usual)).select("*", F.posexplode("usual").alias("feature", "trained"))
    mean, deviation = F.col("mean")[F.col("feature")], F.col("trained.deviation")
    return each.select("host", "feature", F.col("n").alias("n_obs"), F.col("newest").alias("last_observed_at"), mean.alias("mean"),
                       ((mean - F.col("trained.mean")) / deviation).alias("drift"),
                       (F.sqrt(F.col("scatter")[F.col("feature")] / F.col("weight")) / deviation).alias("spread"))


def metric_drift_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``metrics_holdout`` into levels per host and compare them with ``metrics_train``."""
    work_dir = work_dir or new_dir(spark, "stream-metric-drift")
    run_host_levels(table_stream(spark, tables_dir, "metrics_holdout", max_files_per_trigger), work_dir)
    return host_drift(spark, work_dir, read_table(spark, tables_dir, "metrics_train"))


METRIC_DRIFT_SQL = """
WITH valid AS (
    SELECT obs_id, any_value(host) AS host, any_value(observed_at) AS seen_at, any_value(features) AS x, part
    FROM (SELECT *, 'train' AS part FROM metrics_train UNION ALL SELECT *, 'new' FROM metrics_holdout)
    WHERE len(features) = 11 AND len(list_filter(features, lambda v: v IS NOT NULL AND isfinite(v))) = 11
    GROUP BY part, obs_id),
cells AS (SELECT part, host, seen_at, UNNEST(range(11))::INTEGER AS feature, UNNEST(x) AS v FROM valid),
usual AS (SELECT feature, avg(v) AS mu, CASE WHEN min(v) < max(v) THEN stddev_samp(v) END AS s
          FROM cells WHERE part = 'train' GROUP BY feature),
aged AS (SELECT *, max(seen_at) OVER (PARTITION BY host) AS newest FROM cells WHERE part = 'new'),
weighed AS (SELECT *, pow(0.5, (epoch_us(newest) - epoch_us(seen_at)) / 86400000000.0 / 7) AS w FROM aged),
centred AS (SELECT *, sum(w * v) OVER h / sum(w) OVER h AS m FROM weighed WINDOW h AS (PARTITION BY host, feature))
SELECT host, feature, count(*)::BIGINT AS n_obs, any_value(newest) AS last_observed_at, any_value(m) AS mean,
       (any_value(m) - any_value(mu)) / any_value(s) AS drift,
       sqrt(sum(w * (v - m) * (v - m)) / sum(w)) / any_value(s) AS spread
FROM centred LEFT JOIN usual USING (feature) GROUP BY host, feature
"""
