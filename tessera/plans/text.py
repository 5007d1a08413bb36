"""Word-count jobs over ``text_lines`` (line_id, file_name, line_no, line).

A token is a piece of a line between single space, tab, ``,`` ``:`` ``.`` or ``!`` characters,
with the empty-piece rules of ``tessera.functions.tokens``; nothing is normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text as ops
from tessera.runtime import new_dir
from tessera.sources import store
from tessera.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every token of all volumes and write ``(word,count)`` lines into a new folder.

    The folder must not exist yet (the write fails rather than overwrite). The counts are computed
    once and stored as a table, which the lines are written from and which is returned.
    """
    out_dir = out_dir or new_dir(spark, "word-counts")
    table = new_dir(spark, "word-count-table")
    ops.word_count(_lines(spark, tables_dir).select("line")).write.parquet(table)
    counts = spark.read.parquet(table)
    ops.format_word_count_lines(counts).write.mode("errorifexists").text(out_dir)
    return counts


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, count`` over all lines, empty tokens included."""
    return ops.word_count(_lines(spark, tables_dir).select("line"))


def word_count_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, count`` over all lines without the empty tokens."""
    return ops.word_count(_lines(spark, tables_dir).select("line"), drop_empty=True)


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, position, word``: every token with its 0-based place in its line."""
    return (ops.tokenize(_lines(spark, tables_dir), keep=["line_id"])
            .select("line_id", F.col("position").cast("int").alias("position"), "word"))


def top_words(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """``rank, word, count`` of the ``n`` most frequent non-empty tokens."""
    counts = ops.word_count(_lines(spark, tables_dir).select("line"), drop_empty=True)
    return ops.top_words(counts, n).select(F.col("rank").cast("int").alias("rank"), "word", "count")


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, word, count, share``: counts per volume and the volume's share of each word."""
    return ops.word_share_per_group(_lines(spark, tables_dir), "file_name")


def text_line_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-volume counts of NULL, empty, delimiter-only and repeated lines, tokens and longest line."""
    return ops.line_profile(_lines(spark, tables_dir), "file_name")


def approx_distinct_words(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-empty tokens per volume, plus one row (file_name NULL) for all volumes.

    Each volume's tokens go into one HyperLogLog sketch (2^14 buckets, about 0.8% standard error);
    the overall estimate is the union of the volume sketches, so tokens are read once and no
    grouping-set expansion multiplies them.
    """
    tokens = ops.tokenize(_lines(spark, tables_dir), keep=["file_name"], drop_empty=True)
    sketches = tokens.groupBy("file_name").agg(F.hll_sketch_agg("word", lg_config_k).alias("sketch"))
    sketches = sketches.persist()
    volumes = _lines(spark, tables_dir).select("file_name").distinct()  # a volume may have blank tokens only
    per_file = volumes.join(sketches, "file_name", "left").select(
        "file_name", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("approx_distinct"))
    overall = sketches.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("string").alias("file_name"),
        F.hll_sketch_estimate("sketch").alias("approx_distinct"))
    return per_file.unionByName(overall)


def approx_top_words(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Non-empty tokens making up at least ``support`` of all of them, with estimated counts (see ``frequent_words``)."""
    return ops.frequent_words(ops.tokenize(_lines(spark, tables_dir).select("line"), drop_empty=True), support)


# DuckDB: the tokens of each line, by the same splitting rules.
TOKENS_SQL = """
WITH t AS (
  SELECT line_id, file_name,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ' || chr(9) || ',:.!') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(rtrim(line, ' ' || chr(9) || ',:.!'), '[ \\t,:.!]') END AS toks
  FROM text_lines WHERE line IS NOT NULL)
SELECT line_id, file_name, UNNEST(range(len(toks)))::INTEGER AS position, UNNEST(toks) AS word FROM t
"""

WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS count FROM ({TOKENS_SQL}) GROUP BY word"

WORD_COUNT_NONEMPTY_SQL = (
    f"SELECT word, count(*)::BIGINT AS count FROM ({TOKENS_SQL}) WHERE word <> '' GROUP BY word")

TOKENIZE_LINES_SQL = f"SELECT line_id, position, word FROM ({TOKENS_SQL})"

TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM ({WORD_COUNT_NONEMPTY_SQL}) ORDER BY count DESC, word LIMIT 100
"""

WORD_COUNT_PER_FILE_SQL = f"""
WITH c AS (SELECT file_name, word, count(*)::BIGINT AS count FROM ({TOKENS_SQL}) GROUP BY file_name, word)
SELECT file_name, word, count, count / sum(count) OVER (PARTITION BY word) AS share FROM c
"""

TEXT_LINE_PROFILE_SQL = """
WITH g AS (SELECT file_name, line, count(*) AS c FROM text_lines GROUP BY file_name, line)
SELECT file_name,
       sum(c)::BIGINT AS n_lines,
       sum(CASE WHEN line IS NULL THEN c ELSE 0 END)::BIGINT AS n_null,
       sum(CASE WHEN line = '' THEN c ELSE 0 END)::BIGINT AS n_empty,
       sum(CASE WHEN line <> '' AND rtrim(line, ' ' || chr(9) || ',:.!') = '' THEN c ELSE 0 END)::BIGINT AS n_delim_only,
       sum(CASE WHEN line IS NOT NULL THEN c - 1 ELSE 0 END)::BIGINT AS n_repeated,
       sum(CASE WHEN line IS NULL THEN 0
                WHEN line = '' THEN c
                WHEN rtrim(line, ' ' || chr(9) || ',:.!') = '' THEN 0
                ELSE c * len(string_split_regex(rtrim(line, ' ' || chr(9) || ',:.!'), '[ \\t,:.!]')) END)::BIGINT AS n_tokens,
       max(length(line))::INTEGER AS max_chars
FROM g GROUP BY file_name
"""


def merge_word_counts(spark: SparkSession, lines: DataFrame, store_dir: str) -> DataFrame:
    """Merge the token counts of volumes not merged before into the stored counts at ``store_dir``.

    ``lines`` has ``file_name`` and ``line``. The store keeps two parts per version: ``counts``
    (word, count) and ``volumes`` (the file names merged so far). Volumes already recorded are
    skipped, so repeating a merge changes nothing; new words are inserted and known words added
    to. Returns the stored counts after the merge.
    """
    latest = store.latest_version(spark, store_dir)
    volumes = lines.select("file_name").distinct()
    if latest is not None:
        done = store.read_part(spark, store_dir, "volumes", latest)
        volumes = volumes.join(done, "file_name", "left_anti")
    volumes = volumes.persist()
    if volumes.isEmpty():
        volumes.unpersist()
        return store.read_part(spark, store_dir, "counts", latest)
    new_counts = ops.word_count(lines.join(volumes, "file_name", "left_semi").select("line"))
    if latest is None:
        merged, recorded, version = new_counts, volumes, 0
    else:
        old = store.read_part(spark, store_dir, "counts", latest)
        merged = old.unionByName(new_counts).groupBy("word").agg(F.sum("count").alias("count"))
        recorded, version = done.unionByName(volumes), latest + 1
    store.commit_version(store_dir, version, {"counts": merged, "volumes": recorded}, note="merge")
    volumes.unpersist()
    return store.read_part(spark, store_dir, "counts", version)
