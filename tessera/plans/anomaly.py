"""Gaussian anomaly detection over server metrics.

Tables: ``metrics_train`` and ``metrics_holdout`` (obs_id, host, observed_at, features of 11
measurements; element 0 latency, element 1 throughput) and ``holdout_labels`` (obs_id, label 0/1/2
or NULL). A metric row is valid when its vector has exactly 11 non-NULL finite elements; rows of
one obs_id are copies and count once. Models are fitted on the valid training rows; thresholds are
tuned for F1 on the valid holdout rows labelled 0 or 1.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import is_valid_vector, vector_problem
from tessera.operators import gaussian as gs
from tessera.operators import threshold as th
from tessera.operators.robust import robust_distances
from tessera.runtime import new_dir
from tessera.sources.tables import read_table
from tessera.sources.text import feature_line, positioned, write_aligned_lines

log = logging.getLogger(__name__)

DIM = 11
#: Chi-squared distribution with 11 degrees of freedom: its median, and what one in a thousand exceeds.
CHI2_MEDIAN, CHI2_OUTLIER = 10.341, 31.264
QUANTILE_PROBABILITIES = [0.001, 0.01, 0.05, 0.5, 0.95]


def _latency() -> Column:
    return F.get(F.col("features"), 0)


def _throughput() -> Column:
    return F.get(F.col("features"), 1)


def _valid(spark: SparkSession, tables_dir: str, name: str, extra: tuple[str, ...]) -> DataFrame:
    rows = read_table(spark, tables_dir, name).select("obs_id", "features", *extra)
    return gs.valid_observations(rows, DIM)


def _train(spark, tables_dir, *extra: str) -> DataFrame:
    """Valid training rows with obs_id, features and the ``extra`` columns (others are pruned)."""
    return _valid(spark, tables_dir, "metrics_train", extra)


def _holdout(spark, tables_dir, *extra: str) -> DataFrame:
    """Valid holdout rows with obs_id, features and the ``extra`` columns (others are pruned)."""
    return _valid(spark, tables_dir, "metrics_holdout", extra)


def _labels(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "holdout_labels")


def _bivariate(train: DataFrame) -> gs.BivariateModel:
    return gs.fit_bivariate(train, _latency(), _throughput())


def _bivariate_scored(model: gs.BivariateModel, rows: DataFrame, *keep: str) -> DataFrame:
    return rows.select("obs_id", *keep, model.density(_latency(), _throughput()).alias("density"))


def _multivariate_scored(model: gs.GaussianModel, rows: DataFrame, *keep: str) -> DataFrame:
    log_density = model.log_density(F.col("features"))
    return rows.select("obs_id", *keep, log_density.alias("log_density")).withColumn(
        "density", F.exp("log_density"))


# Fitting and scoring ---------------------------------------------------------------------------

def bivariate_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n, mean_x, mean_y, var_x, var_y, rho`` of latency and throughput over valid training rows."""
    return gs.bivariate_moments(_train(spark, tables_dir), _latency(), _throughput())


def bivariate_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``obs_id, density`` of each valid holdout row under the bivariate fit."""
    model = _bivariate(_train(spark, tables_dir))
    return _bivariate_scored(model, _holdout(spark, tables_dir))


def bivariate_density_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``obs_id, log_density, density`` with the original formula, which centres y on the mean of x."""
    model = _bivariate(_train(spark, tables_dir))
    x, y = _latency(), _throughput()
    return _holdout(spark, tables_dir).select(
        "obs_id", model.log_density(x, y, center_y_on_x=True).alias("log_density"),
        model.density(x, y, center_y_on_x=True).alias("density"))


def column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``feature, n, mean, variance`` of the 11 features over valid training rows."""
    return gs.column_stats(spark, gs.Moments.of(_train(spark, tables_dir), DIM))


def feature_covariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``i, j, cov``: the sample covariance matrix, exactly symmetric."""
    return gs.covariance_rows(spark, gs.Moments.of(_train(spark, tables_dir), DIM))


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``i, j, corr``: the Pearson correlation matrix."""
    return gs.correlation_rows(spark, gs.Moments.of(_train(spark, tables_dir), DIM))


def gaussian_fit(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """``n, mean, cov`` of the 11-dimensional Gaussian, saved to ``model_dir`` for scoring jobs."""
    model_dir = model_dir or new_dir(spark, "gaussian-model")
    mom = gs.Moments.of(_train(spark, tables_dir), DIM)
    if mom.n < 2:
        raise ValueError(f"a Gaussian needs at least 2 valid training rows, got {mom.n}")
    gs.model_table(spark, mom).coalesce(1).write.mode("errorifexists").parquet(model_dir)
    return spark.read.parquet(model_dir)


def load_gaussian(spark: SparkSession, model_dir: str) -> gs.GaussianModel:
    """Read a model saved by ``gaussian_fit``."""
    return gs.GaussianModel.from_model_row(spark.read.parquet(model_dir).first())


def multivariate_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``obs_id, log_density, density`` of each valid holdout row under the 11-dimensional fit."""
    model = gs.fit_gaussian(_train(spark, tables_dir), DIM)
    return _multivariate_scored(model, _holdout(spark, tables_dir))


def flag_anomalies(spark: SparkSession, tables_dir: str, epsilon: float = 0.001) -> DataFrame:
    """``obs_id, density, is_anomaly``: holdout rows whose bivariate density is below ``epsilon``."""
    return th.flag(bivariate_density(spark, tables_dir), epsilon)


def training_outliers(spark: SparkSession, tables_dir: str, epsilon: float = 1e-12) -> DataFrame:
    """``obs_id, host, features, log_density`` of training rows with multivariate density below ``epsilon``."""
    train = _train(spark, tables_dir, "host").persist(StorageLevel.MEMORY_AND_DISK)
    model = gs.fit_gaussian(train, DIM)
    scored = _multivariate_scored(model, train, "host", "features")
    return scored.filter(F.col("density") < F.lit(epsilon)).select("obs_id", "host", "features", "log_density")


@dataclass
class RobustReport:
    """The core that robust distances are measured from."""

    n_valid: int
    n_invalid: int
    mean: list | None = None
    cov: list | None = None
    n_outliers: int = 0


def robust_outliers(spark: SparkSession, tables_dir: str, out_dir: str | None = None, report: list | None = None) -> DataFrame:
    """``obs_id, in_core, distance, is_outlier``: training rows far from the most compact half of them.

    Finds outliers that distort the ordinary fit and so hide from it. Fewer than 24 valid rows give no
    output. The rows are stored in ``out_dir``; the core's mean and covariance and the number of
    excluded rows go to the log and to ``report``.
    """
    out_dir = out_dir or new_dir(spark, "robust-outliers")
    tagged = _tagged(spark, tables_dir, "metrics_train")
    train, n_invalid = _split_valid(tagged)
    result = RobustReport(train.count(), n_invalid)
    columns = "obs_id bigint, in_core boolean, distance double"
    if result.n_valid < 2 * (DIM + 1):
        scored = spark.createDataFrame([], columns)
    else:
        scored, model = robust_distances(train, DIM, CHI2_MEDIAN)
        result.mean, result.cov = model.mean.tolist(), model.cov.tolist()
    scored.withColumn("is_outlier", F.col("distance") > CHI2_OUTLIER).write.mode("errorifexists").parquet(out_dir)
    tagged.unpersist()
    found = spark.read.parquet(out_dir)
    result.n_outliers = found.filter("is_outlier").count()
    log.info("robust outliers: %s", result)
    if report is not None:
        report.append(result)
    return found


def outlier_explanations(spark: SparkSession, tables_dir: str, epsilon: float = 1e-12) -> DataFrame:
    """``obs_id, host, feature, value, z, contribution``: why each training outlier is one.

    ``z`` is the feature's distance from its mean in standard deviations (NULL for a constant
    feature); the contributions of an outlier sum to its squared distance from the mean.
    """
    train = _train(spark, tables_dir, "host")
    model = gs.fit_gaussian(train, DIM)
    features = F.col("features")
    outliers = train.filter(F.exp(model.log_density(features)) < F.lit(epsilon))
    each = outliers.select("obs_id", "host", F.posexplode(F.arrays_zip(features.alias("value"), model.contributions(features).alias("contribution"))))
    mean, sd = (F.array(*map(F.lit, v.tolist()))[F.col("pos")] for v in (model.mean, model.cov.diagonal() ** 0.5))
    value = F.col("col.value")
    return each.select("obs_id", "host", F.col("pos").alias("feature"), value.alias("value"),
                       F.try_divide(value - mean, sd).alias("z"), F.col("col.contribution").alias("contribution"))


def embedding_anomaly_scores(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """``vec_id, log_density``: how usual each embedding is under a Gaussian fitted on all of them.

    The most frequent width counts (the larger on ties); NULL, empty and non-finite vectors and
    those of another width are left out and counted in the log. The mean and the covariance are
    saved to ``model_dir``. Without any usable vector there are no rows.
    """
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("features"))
    widths = (rows.filter((F.size("features") > 0) & is_valid_vector(F.col("features"), F.size("features")))
              .groupBy(F.size("features").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first())
    if widths is None:
        return spark.createDataFrame([], "vec_id bigint, log_density double")
    valid = rows.filter(is_valid_vector(F.col("features"), widths["width"]))
    moments = gs.Moments.of(valid, widths["width"])
    model = gs.GaussianModel.from_moments(moments)
    gs.model_table(spark, moments).coalesce(1).write.parquet(model_dir or new_dir(spark, "embedding-model"))
    log.info("embeddings: width %d, %d valid, %d left out", widths["width"], model.n, rows.count() - model.n)
    return valid.select("vec_id", model.log_density(F.col("features")).alias("log_density"))


# Labels and thresholds -------------------------------------------------------------------------

def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``obs_id, observed_at, label`` for holdout observations with a label row (label as given)."""
    holdout = read_table(spark, tables_dir, "metrics_holdout").select("obs_id", "observed_at").dropDuplicates(["obs_id"])
    labels = _labels(spark, tables_dir).select("obs_id", "label").dropDuplicates(["obs_id"])
    return holdout.join(labels, "obs_id")


def _bivariate_labelled(spark: SparkSession, tables_dir: str) -> tuple[gs.BivariateModel, DataFrame]:
    model = _bivariate(_train(spark, tables_dir))
    labelled = th.labelled_rows(_bivariate_scored(model, _holdout(spark, tables_dir)), _labels(spark, tables_dir))
    return model, labelled


def density_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n, lo, hi, step`` of the bivariate densities of labelled holdout rows."""
    return th.score_range(_bivariate_labelled(spark, tables_dir)[1])


def confusion_counts(spark: SparkSession, tables_dir: str, epsilon: float = 0.001) -> DataFrame:
    """``epsilon, tp, fp, fn`` of the bivariate detector at ``epsilon``."""
    counts = th.confusion(_bivariate_labelled(spark, tables_dir)[1], epsilon)
    return counts.select(F.lit(epsilon).alias("epsilon"), "tp", "fp", "fn")


def f1_metrics(spark: SparkSession, tables_dir: str, epsilon: float = 0.001) -> DataFrame:
    """``tp, fp, fn, precision, recall, f1`` of the bivariate detector at ``epsilon``."""
    counts = th.confusion(_bivariate_labelled(spark, tables_dir)[1], epsilon)
    return counts.select("tp", "fp", "fn", *th.f1_columns(F.col("tp"), F.col("fp"), F.col("fn")))


def threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 of the bivariate detector at each of the 1,001 grid thresholds."""
    return th.threshold_curve(_bivariate_labelled(spark, tables_dir)[1].persist())


def _multivariate_labelled(spark, tables_dir, train: DataFrame | None = None):
    model = gs.fit_gaussian(train if train is not None else _train(spark, tables_dir), DIM)
    labelled = th.labelled_rows(_multivariate_scored(model, _holdout(spark, tables_dir)), _labels(spark, tables_dir))
    return model, labelled


def threshold_curve_multivariate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 of the multivariate detector at each of the 1,001 grid thresholds."""
    return th.threshold_curve(_multivariate_labelled(spark, tables_dir)[1].persist())


def best_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``k, epsilon, f1``: the multivariate detector's best grid threshold."""
    labelled = _multivariate_labelled(spark, tables_dir)[1].persist()
    return th.select_threshold(th.threshold_curve(labelled))


@dataclass
class AnomalyReport:
    """What a detection job found, besides its outlier rows."""

    model: str
    n_invalid_train: int
    n_invalid_holdout: int
    fit: dict = field(default_factory=dict)
    epsilon: float = 0.0
    f1: float = 0.0
    best_k: int | None = None
    n_outliers: int = 0


def _tuned(labelled: DataFrame) -> tuple[int | None, float, float]:
    best = th.select_threshold(th.threshold_curve(labelled.persist())).first()
    return best["k"], float(best["epsilon"]), float(best["f1"])


def _tagged(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One row per obs_id (obs_id, features) with ``reason`` NULL when valid; kept for reuse."""
    rows = read_table(spark, tables_dir, name).select("obs_id", "features").dropDuplicates(["obs_id"])
    return rows.withColumn("reason", vector_problem(F.col("features"), DIM)).persist(StorageLevel.MEMORY_AND_DISK)


def _split_valid(tagged: DataFrame) -> tuple[DataFrame, int]:
    """The valid rows of a tagged table and the number of invalid ones (one pass over the kept rows)."""
    n_invalid = tagged.filter(F.col("reason").isNotNull()).count()
    return tagged.filter(F.col("reason").isNull()).drop("reason"), n_invalid


def detect(train: DataFrame, holdout: DataFrame, labels: DataFrame, model: str = "bivariate",
           n_invalid: tuple[int, int] = (0, 0), report: list | None = None, dim: int = DIM) -> DataFrame:
    """Fit on ``train``, tune epsilon for F1 on labelled ``holdout`` rows, list training outliers.

    ``train`` and ``holdout`` hold valid rows (obs_id, features); ``labels`` has obs_id and label.
    ``model`` is 'bivariate' (the first two features) or 'multivariate' (all ``dim`` features).
    Bivariate output: ``obs_id, latency, throughput, density, epsilon, f1``; multivariate output:
    ``obs_id, log_density, density, epsilon, f1``. The fit, the excluded row counts, the choice and
    the number of outliers are logged and appended to ``report`` when given.
    """
    if model == "bivariate":
        fitted = _bivariate(train)
        scored_holdout = _bivariate_scored(fitted, holdout)
        fit = dict(fitted.__dict__)
    elif model == "multivariate":
        fitted = gs.fit_gaussian(train, dim)
        scored_holdout = _multivariate_scored(fitted, holdout)
        fit = {"n": fitted.n, "mean": fitted.mean.tolist(), "variance": fitted.cov.diagonal().tolist(),
               "cov": fitted.cov.tolist()}
    else:
        raise ValueError(f"unknown model {model!r}; use 'bivariate' or 'multivariate'")
    k, epsilon, f1 = _tuned(th.labelled_rows(scored_holdout, labels))
    tuned = [F.lit(epsilon).alias("epsilon"), F.lit(f1).alias("f1")]
    if model == "bivariate":
        outliers = (_bivariate_scored(fitted, train, "features").filter(F.col("density") < F.lit(epsilon))
                    .select("obs_id", _latency().alias("latency"), _throughput().alias("throughput"), "density",
                            *tuned))
    else:
        outliers = (_multivariate_scored(fitted, train).filter(F.col("density") < F.lit(epsilon))
                    .select("obs_id", "log_density", "density", *tuned))
    result = AnomalyReport(model, n_invalid[0], n_invalid[1], fit=fit, epsilon=epsilon, f1=f1, best_k=k,
                           n_outliers=outliers.count())
    log.info("%s detection: %s", model, result)
    if report is not None:
        report.append(result)
    return outliers


def _detect_tables(spark: SparkSession, tables_dir: str, model: str, report: list | None) -> DataFrame:
    train, bad_train = _split_valid(_tagged(spark, tables_dir, "metrics_train"))
    holdout, bad_holdout = _split_valid(_tagged(spark, tables_dir, "metrics_holdout"))
    return detect(train, holdout, _labels(spark, tables_dir), model, (bad_train, bad_holdout), report)


def bivariate_anomaly_job(spark: SparkSession, tables_dir: str, report: list | None = None) -> DataFrame:
    """Fit latency and throughput, tune epsilon for F1 on the holdout, list training outliers.

    Returns ``obs_id, latency, throughput, density, epsilon, f1`` of the valid training rows with
    density below the chosen epsilon (see ``detect``).
    """
    return _detect_tables(spark, tables_dir, "bivariate", report)


def multivariate_anomaly_job(spark: SparkSession, tables_dir: str, report: list | None = None) -> DataFrame:
    """Fit the 11-dimensional Gaussian, tune epsilon for F1 on the holdout, list training outliers.

    Returns ``obs_id, log_density, density, epsilon, f1`` of the valid training rows with density
    below the chosen epsilon; the report carries the mean, the covariance matrix and the counts.
    """
    return _detect_tables(spark, tables_dir, "multivariate", report)


def outlier_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``model, epsilon, n_outliers`` for the bivariate and the multivariate detector."""
    rows = []
    for name, job in (("bivariate", bivariate_anomaly_job), ("multivariate", multivariate_anomaly_job)):
        report: list[AnomalyReport] = []
        job(spark, tables_dir, report)
        rows.append((name, report[0].epsilon, report[0].n_outliers))
    return spark.createDataFrame(rows, "model string, epsilon double, n_outliers bigint")


# Data quality and monitoring -------------------------------------------------------------------

def metric_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``obs_id, source, host, reason`` of metric rows (both tables) that cannot be scored."""
    parts = []
    for name, source in (("metrics_train", "train"), ("metrics_holdout", "holdout")):
        bad = gs.invalid_observations(read_table(spark, tables_dir, name), DIM)
        parts.append(bad.select("obs_id", F.lit(source).alias("source"), "host", "reason"))
    return parts[0].unionByName(parts[1])


def holdout_label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How completely the holdout observations are labelled, in one row."""
    obs = read_table(spark, tables_dir, "metrics_holdout").select("obs_id").distinct().withColumn("_obs", F.lit(True))
    labels = _labels(spark, tables_dir).select("obs_id", "label").dropDuplicates(["obs_id"]).withColumn(
        "_lab", F.lit(True))
    both = obs.join(labels, "obs_id", "full_outer")
    is_obs, has_label, label = F.col("_obs").isNotNull(), F.col("_lab").isNotNull(), F.col("label")
    return both.agg(
        F.count(F.when(is_obs, 1)).alias("n_obs"),
        F.count(F.when(is_obs & has_label & label.isin(0, 1), 1)).alias("n_labelled_01"),
        F.count(F.when(is_obs & has_label & (label == 1), 1)).alias("n_positive"),
        F.count(F.when(is_obs & has_label & (label.isNull() | (label == 2)), 1)).alias("n_other"),
        F.count(F.when(is_obs & ~has_label, 1)).alias("n_missing"),
        F.count(F.when(~is_obs & has_label, 1)).alias("n_orphan"))


def approx_density_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """``p, log_density``: approximate quantiles of the training log densities (rank error 1/accuracy)."""
    train = _train(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    scored = _multivariate_scored(gs.fit_gaussian(train, DIM), train)
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBABILITIES])
    q = scored.agg(F.percentile_approx("log_density", probs, accuracy).alias("q"))
    return q.select(F.explode(F.arrays_zip(probs.alias("p"), F.col("q").alias("log_density"))).alias("r")).select(
        F.col("r.p").alias("p"), F.col("r.log_density").alias("log_density"))


def anomaly_rate_per_host(spark: SparkSession, tables_dir: str, epsilon: float = 1e-12) -> DataFrame:
    """``host, n_obs, n_flagged, rate, n_invalid``: share of each host's valid rows the detector flags.

    The training rows are de-duplicated and tagged once; fitting uses the valid ones, and a single
    aggregation per host counts valid, flagged and invalid rows.
    """
    tagged = (read_table(spark, tables_dir, "metrics_train").select("obs_id", "host", "features")
              .dropDuplicates(["obs_id"])
              .withColumn("reason", vector_problem(F.col("features"), DIM))
              .persist(StorageLevel.MEMORY_AND_DISK))
    valid = F.col("reason").isNull()
    model = gs.fit_gaussian(tagged.filter(valid), DIM)
    flagged = valid & (F.exp(model.log_density(F.col("features"))) < F.lit(epsilon))
    per_host = tagged.groupBy("host").agg(
        F.count(F.when(valid, 1)).alias("n_obs"), F.count(F.when(flagged, 1)).alias("n_flagged"),
        F.count(F.when(~valid, 1)).alias("n_invalid"))
    return (per_host.filter(F.col("n_obs") > 0)
            .select("host", "n_obs", "n_flagged", (F.col("n_flagged") / F.col("n_obs")).alias("rate"), "n_invalid"))


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def anomalies_per_day(spark: SparkSession, tables_dir: str, epsilon: float = 0.001) -> DataFrame:
    """``day, n_obs, n_flagged`` over valid rows of both metric tables, by UTC day of measurement."""
    train = _train(spark, tables_dir, "observed_at").persist(StorageLevel.MEMORY_AND_DISK)
    model = _bivariate(train)
    rows = train.unionByName(_holdout(spark, tables_dir, "observed_at"))
    scored = _bivariate_scored(model, rows, "observed_at")
    return scored.groupBy(utc_day(F.col("observed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_obs"), F.count(F.when(F.col("density") < F.lit(epsilon), 1)).alias("n_flagged"))


def feature_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export labelled holdout rows as aligned ``features`` and ``labels`` text files in obs_id order.

    Returns ``position, obs_id, feature_line, label_line``; line ``position`` of both files holds
    that row.
    """
    out_dir = out_dir or new_dir(spark, "feature-export")
    labelled = th.labelled_rows(_holdout(spark, tables_dir).select("obs_id", "features"), _labels(spark, tables_dir))
    lines = labelled.select("obs_id", feature_line(F.col("features")).alias("feature_line"),
                            F.col("label").cast("string").alias("label_line"))
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    write_aligned_lines(lines, "obs_id", {"feature_line": "features", "label_line": "labels"}, out_dir)
    return positioned(lines, "obs_id").select("position", "obs_id", "feature_line", "label_line")


# DuckDB reference SQL -------------------------------------------------------------------------

def _valid_sql(table: str) -> str:
    return (f"SELECT DISTINCT ON (obs_id) * FROM {table} WHERE features IS NOT NULL AND len(features) = 11 "
            f"AND len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) = 0")


BIVARIATE_FIT_SQL = f"""
WITH t AS ({_valid_sql('metrics_train')})
SELECT count(*)::BIGINT AS n, avg(features[1]) AS mean_x, avg(features[2]) AS mean_y,
       var_samp(features[1]) AS var_x, var_samp(features[2]) AS var_y,
       covar_samp(features[1], features[2]) / sqrt(var_samp(features[1]) * var_samp(features[2])) AS rho
FROM t
"""


def _bivariate_scores_sql(rows: str, y_center: str = "mean_y") -> str:
    return f"""
WITH m AS ({BIVARIATE_FIT_SQL}),
src AS ({rows}),
z AS (SELECT src.*, (features[1] - mean_x) / sqrt(var_x) AS zx, (features[2] - {y_center}) / sqrt(var_y) AS zy,
             rho, sqrt(var_x) AS sx, sqrt(var_y) AS sy FROM src, m)
SELECT z.*, -(zx * zx + zy * zy - 2 * rho * zx * zy) / (2 * (1 - rho * rho)) AS expo,
       2 * pi() * sx * sy * sqrt(1 - rho * rho) AS norm,
       exp(-(zx * zx + zy * zy - 2 * rho * zx * zy) / (2 * (1 - rho * rho))) / (2 * pi() * sx * sy * sqrt(1 - rho * rho)) AS density
FROM z
"""


BIVARIATE_DENSITY_SQL = f"SELECT obs_id, density FROM ({_bivariate_scores_sql(_valid_sql('metrics_holdout'))})"

BIVARIATE_DENSITY_COMPAT_SQL = (
    f"SELECT obs_id, expo - ln(norm) AS log_density, density "
    f"FROM ({_bivariate_scores_sql(_valid_sql('metrics_holdout'), 'mean_x')})")

FLAG_ANOMALIES_SQL = f"SELECT obs_id, density, density < 0.001 AS is_anomaly FROM ({BIVARIATE_DENSITY_SQL})"

ATTACH_LABELS_SQL = """
SELECT h.obs_id, h.observed_at, l.label
FROM (SELECT DISTINCT obs_id, observed_at FROM metrics_holdout) h
JOIN (SELECT DISTINCT obs_id, label FROM holdout_labels) l USING (obs_id)
"""

BIVARIATE_LABELLED_SQL = f"""
SELECT s.obs_id, s.density, l.label FROM ({BIVARIATE_DENSITY_SQL}) s
JOIN (SELECT DISTINCT obs_id, label FROM holdout_labels) l USING (obs_id) WHERE l.label IN (0, 1)
"""

DENSITY_RANGE_SQL = f"""
SELECT count(*)::BIGINT AS n, min(density) AS lo, max(density) AS hi, (max(density) - min(density)) / 1000 AS step
FROM ({BIVARIATE_LABELLED_SQL})
"""

CONFUSION_COUNTS_SQL = f"""
SELECT 0.001::DOUBLE AS epsilon,
       count(*) FILTER (WHERE density < 0.001 AND label = 1)::BIGINT AS tp,
       count(*) FILTER (WHERE density < 0.001 AND label = 0)::BIGINT AS fp,
       count(*) FILTER (WHERE NOT density < 0.001 AND label = 1)::BIGINT AS fn
FROM ({BIVARIATE_LABELLED_SQL})
"""

F1_METRICS_SQL = f"""
SELECT tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tp = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM ({CONFUSION_COUNTS_SQL})
"""

# Brute force: every labelled row against every grid threshold.
THRESHOLD_CURVE_SQL = f"""
WITH l AS ({BIVARIATE_LABELLED_SQL}),
r AS (SELECT min(density) AS lo, max(density) AS hi, (max(density) - min(density)) / 1000 AS step FROM l),
g AS (SELECT k::INTEGER AS k, CASE WHEN k = 1000 THEN hi ELSE lo + k * step END AS epsilon
      FROM r, range(0, 1001) t(k) WHERE k = 0 OR hi > lo),
c AS (SELECT g.k, g.epsilon,
             count(*) FILTER (WHERE l.density < g.epsilon AND l.label = 1)::BIGINT AS tp,
             count(*) FILTER (WHERE l.density < g.epsilon AND l.label = 0)::BIGINT AS fp,
             count(*) FILTER (WHERE NOT l.density < g.epsilon AND l.label = 1)::BIGINT AS fn
      FROM g, l GROUP BY g.k, g.epsilon)
SELECT k, epsilon, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tp = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

BIVARIATE_ANOMALY_JOB_SQL = f"""
WITH c AS ({THRESHOLD_CURVE_SQL}),
b AS (SELECT coalesce((SELECT epsilon FROM c WHERE f1 > 0 ORDER BY f1 DESC, k LIMIT 1), 0.0) AS epsilon,
             coalesce((SELECT f1 FROM c WHERE f1 > 0 ORDER BY f1 DESC, k LIMIT 1), 0.0) AS f1),
s AS ({_bivariate_scores_sql(_valid_sql('metrics_train'))})
SELECT s.obs_id, s.features[1] AS latency, s.features[2] AS throughput, s.density, b.epsilon, b.f1
FROM s, b WHERE s.density < b.epsilon
"""

COLUMN_STATS_SQL = f"""
WITH t AS ({_valid_sql('metrics_train')}), e AS (SELECT UNNEST(range(11))::INTEGER AS feature, UNNEST(features) AS x FROM t)
SELECT feature, count(*)::BIGINT AS n, avg(x) AS mean, var_samp(x) AS variance FROM e GROUP BY feature
"""

_PAIRS_SQL = f"""
WITH t AS ({_valid_sql('metrics_train')}),
p AS (SELECT i::INTEGER AS i, j::INTEGER AS j FROM range(11) a(i), range(11) b(j)),
v AS (SELECT p.i, p.j, t.features[p.i + 1] AS x, t.features[p.j + 1] AS y FROM t, p)
"""

FEATURE_COVARIANCE_SQL = _PAIRS_SQL + """
SELECT i, j, covar_samp(x, y) AS cov FROM v GROUP BY i, j
"""

FEATURE_CORRELATION_SQL = _PAIRS_SQL + """
SELECT i, j, CASE WHEN i = j THEN 1.0 WHEN var_samp(x) = 0 OR var_samp(y) = 0 THEN NULL
                  ELSE covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS corr
FROM v GROUP BY i, j
"""


def _reason_sql(table: str, source: str) -> str:
    return f"""
SELECT obs_id, '{source}' AS source, host,
       CASE WHEN features IS NULL THEN 'null_vector'
            WHEN len(features) <> 11 THEN 'wrong_width'
            WHEN len(list_filter(features, lambda x: x IS NULL)) > 0 THEN 'null_element'
            WHEN len(list_filter(features, lambda x: NOT isfinite(x))) > 0 THEN 'not_finite' END AS reason
FROM (SELECT DISTINCT ON (obs_id) * FROM {table})
"""


METRIC_QUARANTINE_SQL = f"""
SELECT * FROM ({_reason_sql('metrics_train', 'train')} UNION ALL {_reason_sql('metrics_holdout', 'holdout')})
WHERE reason IS NOT NULL
"""

HOLDOUT_LABEL_COVERAGE_SQL = """
WITH o AS (SELECT DISTINCT obs_id FROM metrics_holdout), l AS (SELECT DISTINCT obs_id, label FROM holdout_labels)
SELECT count(o.obs_id)::BIGINT AS n_obs,
       count(*) FILTER (WHERE o.obs_id IS NOT NULL AND l.label IN (0, 1))::BIGINT AS n_labelled_01,
       count(*) FILTER (WHERE o.obs_id IS NOT NULL AND l.label = 1)::BIGINT AS n_positive,
       count(*) FILTER (WHERE o.obs_id IS NOT NULL AND l.obs_id IS NOT NULL AND (l.label IS NULL OR l.label = 2))::BIGINT AS n_other,
       count(*) FILTER (WHERE o.obs_id IS NOT NULL AND l.obs_id IS NULL)::BIGINT AS n_missing,
       count(*) FILTER (WHERE o.obs_id IS NULL)::BIGINT AS n_orphan
FROM o FULL OUTER JOIN l ON o.obs_id = l.obs_id
"""

ANOMALIES_PER_DAY_SQL = f"""
WITH r AS ({_valid_sql('metrics_train')} UNION ALL {_valid_sql('metrics_holdout')}),
s AS ({_bivariate_scores_sql('SELECT * FROM r')})
SELECT CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n_obs,
       count(*) FILTER (WHERE density < 0.001)::BIGINT AS n_flagged
FROM s GROUP BY 1
"""
