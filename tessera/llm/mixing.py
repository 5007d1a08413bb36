"""Mix sources to target weights by systematic sampling, with DataFrame operations only.

Every source gets a target number of words. Its documents share one rate, target / source size, as
their expected number of copies. Documents stand in order of size within their source; the
expected copies are summed up in that order, one random offset is added, and a document is emitted
once for every whole number that its stretch of the sum crosses. Since neighbours in that order have
nearly the same size, what a source gives differs from its target by no more than about its largest
document, however uneven the sizes are.

No source is handled by one task: documents are range-partitioned on (source, size, id), each task
numbers its own, and the tasks' counts per source, summed over tasks, give every task its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.runtime import new_dir
from tessera.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
WORD_BREAK = r"[\x20\x09-\x0D]+"
_LOCAL_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in the low 33 bits


def word_count(text: Column) -> Column:
    """Number of words, which are runs of characters other than space and 0x09-0x0D; 0 for null."""
    pieces = F.split(text, WORD_BREAK)
    blank = F.when(F.element_at(pieces, 1) == "", 1).otherwise(0) + F.when(
        (F.size(pieces) > 1) & (F.element_at(pieces, -1) == ""), 1).otherwise(0)
    return F.coalesce(F.size(pieces) - blank, F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size`` (one row per source).

    Sources in code point order, null last, take the weights in turn and divide ``share`` of all
    words by weight. No target exceeds ``most_copies`` times its source; what is cut off there is
    divided among the others by weight, until none is above. That is the level at which
    min(limit, level * weight) adds up to the total, and it is found by filling up the sources in
    order of limit / weight.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_full_at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weighted = (sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
                .withColumn("_limit", F.col("source_size") * most_copies)
                .withColumn("_full_at", F.col("_limit") / F.col("_weight")))
    spare = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    open_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    # the level rises with every source that it fills up and falls from the first that it doesn't
    return (weighted.withColumn("_level", spare / open_weight).withColumn("_level", F.max("_level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("_limit").cast("double"), F.col("_level") * F.col("_weight")).alias("target")))


def sample_to_targets(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                      most_copies: int = MOST_COPIES, seed: int = 42) -> DataFrame:
    """``row, size, source_size, target, copies`` for every row of ``docs``; ``row`` holds its columns.

    ``docs`` needs ``doc_id, text, source``. The order, the offset and so the result depend only on
    the rows and ``seed``. Null and empty texts have size 0 and are copied at their source's rate,
    which adds no words; in a source without words nothing is copied. Repeated rows are sampled one
    by one. Columns of any other name are kept in ``row``. An empty table gives no rows.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("source"), word_count(F.col("text")).alias("size"),
                       F.col("doc_id").alias("id"), F.xxhash64("text").alias("tie"))
    return _sampled(rows, weights, share, most_copies, seed)


def _sampled(rows: DataFrame, weights: tuple[int, ...], share: float, most_copies: int, seed: int) -> DataFrame:
    spark = rows.sparkSession
    path = new_dir(spark, "sampling-order")
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.col("id"), F.col("tie")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("part", F.spark_partition_id())
     .withColumn("place", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
     .write.parquet(path))
    ordered = spark.read.parquet(path)
    runs = ordered.groupBy("source", "part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"),
                                                 F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("source", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("start"))
    targets = source_targets(runs.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most_copies)
    plan = (starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .select(F.col("s.source").alias("run_source"), F.col("part").alias("run_part"), "start", "source_size", "target"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1024)) + 0.5) / 1024  # random, one for each source
    return (ordered.join(plan, ordered.source.eqNullSafe(plan.run_source) & (ordered.part == plan.run_part))
            .select("row", "size", "source_size", "target", rate.alias("rate"), offset.alias("offset"), (F.col("start") + F.col("place")).alias("rank"))
            .select("row", "size", "source_size", "target", _copies(most_copies).alias("copies")))


def _copies(most_copies: int) -> Column:
    """Whole numbers crossed by a row's stretch of the summed expected copies; rounding must not add one."""
    before, after = (F.floor(F.col("offset") + rank * F.col("rate")) for rank in (F.col("rank"), F.col("rank") + 1))
    return F.least(after - before, F.lit(most_copies))


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``sample_to_targets`` takes it."""
    return (sample_to_targets(docs, **settings).filter("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    docs = read_table(spark, tables_dir, "documents")
    rows = docs.select(F.struct("doc_id").alias("row"), "source", word_count(F.col("text")).alias("size"),
                       F.col("doc_id").alias("id"), F.lit(0).alias("tie"))
    return _sampled(rows, WEIGHTS, SHARE, MOST_COPIES, 42).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
