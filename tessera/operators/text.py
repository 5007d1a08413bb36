"""Word counting over lines of text.

Tokens follow ``tessera.functions.tokens.word_tokens``: case, accents and Unicode spelling are
kept, and empty tokens count unless a caller drops them. Counting is a hash aggregation whose
partial phase runs before the shuffle, so a hot token (the empty token, a stop word) is combined
inside each map task and never lands whole on one reducer.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.tokens import WORD_DELIMITERS, only_delimiters, word_tokens


def tokenize(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None,
             drop_empty: bool = False) -> DataFrame:
    """One row per token: the ``keep`` columns, ``position`` (0-based within the line) and ``word``.

    NULL lines give no rows. With ``drop_empty`` the empty tokens are removed; positions then
    still refer to the full token list of the line.
    """
    keep = keep or []
    out = lines.select(*keep, F.posexplode(word_tokens(F.col(line_col))).alias("position", "word"))
    if drop_empty:
        out = out.filter(F.col("word") != "")
    return out


def count_words(tokens: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences of each word (within each group of the ``by`` columns): ``count`` BIGINT."""
    by = by or []
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame, line_col: str = "line", drop_empty: bool = False) -> DataFrame:
    """``word, count`` over all lines: the word-count job's result."""
    return count_words(tokenize(lines, line_col, drop_empty=drop_empty))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words: ``rank, word, count``, ties broken by word in code point order.

    The limit runs as a per-partition top-n merged once (TakeOrderedAndProject); only ``n`` rows
    reach the final numbering.
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "count")


def word_share_per_group(lines: DataFrame, group_col: str, line_col: str = "line") -> DataFrame:
    """Per group and word: ``count`` in the group and ``share`` of the word's total over all groups."""
    per_group = count_words(tokenize(lines, line_col, keep=[group_col]), by=[group_col])
    totals = per_group.groupBy("word").agg(F.sum("count").alias("_total"))
    return per_group.join(totals, "word").select(group_col, "word", "count", (F.col("count") / F.col("_total")).alias("share"))


def line_profile(lines: DataFrame, group_col: str = "file_name", line_col: str = "line",
                 delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """Profile of raw lines per group (volume).

    Columns: n_lines, n_null, n_empty, n_delim_only (non-empty lines of only delimiters),
    n_repeated (lines equal to an earlier line of the group), n_tokens, max_chars (code points).
    Lines are first collapsed to distinct (group, line) with their multiplicity, so each distinct
    line is tokenised once and repeats are counted without ordering the lines.
    """
    line = F.col(line_col)
    distinct_lines = lines.groupBy(group_col, line_col).agg(F.count(F.lit(1)).alias("c"))
    c = F.col("c")
    zero = F.lit(0).cast("bigint")
    return distinct_lines.groupBy(group_col).agg(
        F.sum(c).alias("n_lines"),
        F.sum(F.when(line.isNull(), c).otherwise(zero)).alias("n_null"),
        F.sum(F.when(line == "", c).otherwise(zero)).alias("n_empty"),
        F.sum(F.when(only_delimiters(line, delimiters), c).otherwise(zero)).alias("n_delim_only"),
        F.sum(F.when(line.isNotNull(), c - 1).otherwise(zero)).alias("n_repeated"),
        F.sum(F.coalesce(F.size(word_tokens(line)).cast("bigint"), zero) * c).alias("n_tokens"),
        F.max(F.length(line)).cast("int").alias("max_chars"),
    )


def format_word_count_lines(counts: DataFrame) -> DataFrame:
    """``(word,count)`` text lines, one per word, in a ``value`` column for ``write.text``."""
    return counts.select(F.format_string("(%s,%d)", "word", "count").alias("value"))


def parse_word_count_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Read ``(word,count)`` lines back. Words never contain a comma, which is a delimiter."""
    pattern = r"(?s)^\((.*),(-?[0-9]+)\)\z"  # a word may hold a line terminator
    line = F.col(line_col)
    return lines.select(
        F.when(line.rlike(pattern), F.regexp_extract(line, pattern, 1))
        .otherwise(F.raise_error(F.concat(F.lit("not a (word,count) line: "), line))).alias("word"),
        F.regexp_extract(line, pattern, 2).cast("bigint").alias("count"),
    )


def frequent_words(tokens: DataFrame, support: float) -> DataFrame:
    """``word, est_count`` of the words making up about ``support`` of all tokens or more.

    One pass with a frequent-items sketch of at least 10/support words, whatever the number of distinct
    words. An estimate is never below the true count and exceeds it by at most half of ``support``
    of all tokens, so no word above the support is missed and none below half of it is listed.
    """
    k, tracked = math.ceil(2 / support), math.ceil(10 / support)
    found = tokens.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(word, {k}, {tracked})").alias("items"))
    return (found.select("n", F.explode("items").alias("i")).filter(F.col("i.count") >= F.lit(support) * F.col("n"))
            .select(F.col("i.item").alias("word"), F.col("i.count").alias("est_count")))
