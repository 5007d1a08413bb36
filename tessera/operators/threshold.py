"""Choosing a density threshold that maximises F1 on labelled rows.

The grid is ``epsilon_k = lo + k * step`` for k = 0..steps, with ``step = (hi - lo) / steps``, ``lo``
and ``hi`` the lowest and highest labelled density, and the last point pinned to ``hi``. A row is
flagged at k when ``density < epsilon_k`` (strict). When all densities are equal only k = 0
exists and nothing is flagged.

Sweeping all thresholds takes one pass: each labelled row gets the first k that flags it (an
arithmetic estimate corrected by one against the real grid values), positives and negatives are
counted per k, and running sums over the steps + 1 grid rows give tp and fp at every k. The
window therefore sees steps + 1 rows whatever the input size, and no join per threshold is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STEPS = 1000


def labelled_rows(scored: DataFrame, labels: DataFrame, key: str = "obs_id") -> DataFrame:
    """Scored rows with a label of 0 or 1; labels 2 and NULL enter no count."""
    usable = labels.select(key, "label").dropDuplicates([key]).filter(F.col("label").isin(0, 1))
    return scored.join(usable, key)


def score_range(labelled: DataFrame, steps: int = STEPS, density_col: str = "density") -> DataFrame:
    """One row: ``n, lo, hi, step`` of the labelled densities."""
    d = F.col(density_col)
    return labelled.agg(F.count(F.lit(1)).alias("n"), F.min(d).alias("lo"), F.max(d).alias("hi")).select(
        "n", "lo", "hi", ((F.col("hi") - F.col("lo")) / F.lit(float(steps))).alias("step"))


def f1_columns(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """precision and recall (NULL for a zero divisor) and f1 = 2tp / (2tp + fp + fn), 0 when tp = 0."""
    return [
        F.try_divide(tp.cast("double"), (tp + fp).cast("double")).alias("precision"),
        F.try_divide(tp.cast("double"), (tp + fn).cast("double")).alias("recall"),
        F.when(tp == 0, F.lit(0.0)).otherwise((2 * tp).cast("double") / (2 * tp + fp + fn).cast("double")).alias("f1"),
    ]


def confusion(labelled: DataFrame, epsilon: float, density_col: str = "density") -> DataFrame:
    """One row: ``tp, fp, fn`` when flagging ``density < epsilon``."""
    flagged = F.col(density_col) < F.lit(epsilon)
    label = F.col("label")
    return labelled.agg(
        F.count(F.when(flagged & (label == 1), 1)).alias("tp"),
        F.count(F.when(flagged & (label == 0), 1)).alias("fp"),
        F.count(F.when(~flagged & (label == 1), 1)).alias("fn"))


def _epsilon(k: Column, lo: float, hi: float, step: float, steps: int) -> Column:
    return F.when(k == steps, F.lit(hi)).otherwise(F.lit(lo) + k.cast("double") * F.lit(step))


def threshold_curve(labelled: DataFrame, steps: int = STEPS, density_col: str = "density") -> DataFrame:
    """``k, epsilon, tp, fp, fn, precision, recall, f1`` at every grid point.

    Collects only ``lo``, ``hi`` and the row count; everything else stays distributed.
    """
    spark: SparkSession = labelled.sparkSession
    rng = score_range(labelled, steps, density_col).first()
    if rng["n"] == 0:
        raise ValueError("no labelled rows to tune a threshold on")
    lo, hi, step = float(rng["lo"]), float(rng["hi"]), float(rng["step"])
    last = steps if hi > lo else 0
    d = F.col(density_col)
    if last == 0:
        first_k = F.lit(None).cast("int")
    else:
        est = F.least(F.greatest(F.floor((d - F.lit(lo)) / F.lit(step)).cast("int") + 1, F.lit(0)), F.lit(last))
        def eps(k: Column) -> Column:
            return _epsilon(k, lo, hi, step, last)
        first_k = (F.when((est >= 1) & (d < eps(est - 1)), est - 1)
                   .when(d < eps(est), est)
                   .when((est + 1 <= last) & (d < eps(est + 1)), est + 1))
    # Rows flagged at no grid point go to the extra index last + 1, so that one window over the
    # grid both accumulates tp and fp and totals the positives.
    never = F.lit(last + 1)
    per_k = (labelled.select(F.coalesce(first_k, never).alias("k"), F.col("label"))
             .groupBy("k").agg(F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
                               F.count(F.when(F.col("label") == 0, 1)).alias("neg")))
    grid = spark.range(last + 2).select(F.col("id").cast("int").alias("k"))
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pos, neg = F.coalesce("pos", F.lit(0)), F.coalesce("neg", F.lit(0))
    counted = (grid.join(per_k, "k", "left")
               .select("k", F.sum(pos).over(upto).alias("tp"), F.sum(neg).over(upto).alias("fp"),
                       F.sum(pos).over(whole).alias("p"))
               .filter(F.col("k") <= last))
    tp, fp = F.col("tp").cast("bigint"), F.col("fp").cast("bigint")
    fn = (F.col("p") - F.col("tp")).cast("bigint")
    return counted.select("k", _epsilon(F.col("k"), lo, hi, step, last).alias("epsilon"),
                          tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), *f1_columns(tp, fp, fn))


def select_threshold(curve: DataFrame) -> DataFrame:
    """One row ``k, epsilon, f1``: best F1, smallest k on ties; k NULL and 0, 0 when the best F1 is 0."""
    best = curve.filter(F.col("f1") > 0).orderBy(F.col("f1").desc(), F.col("k").asc()).limit(1)
    fallback = curve.sparkSession.createDataFrame([(None, 0.0, 0.0)], "k int, epsilon double, f1 double")
    return (best.select("k", "epsilon", "f1").unionByName(fallback)
            .orderBy(F.col("k").isNull().asc()).limit(1))


def flag(scored: DataFrame, epsilon: float, density_col: str = "density") -> DataFrame:
    """Add ``is_anomaly``: density strictly below ``epsilon``."""
    return scored.withColumn("is_anomaly", F.col(density_col) < F.lit(epsilon))
