"""Word-count jobs: the tokenizer's edge cases and DuckDB agreement on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.tokens import split_pieces, word_tokens
from tessera.operators import text as ops
from tessera.plans import text as plans
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize(
    "line,tokens",
    [
        ("a, b.", ["a", "", "b"]),
        ("", [""]),
        ("...", []),
        (". a", ["", "", "a"]),
        ("a  b", ["a", "", "b"]),
        ("A? a;", ["A?", "a;"]),
        ("\tx\t ", ["", "x"]),
        ("café café", ["café", "café"]),
    ],
)
def test_tokens_follow_java_split(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(word_tokens(F.col("line")).alias("t")).first()["t"] == tokens


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,), ("a",)], "line string")
    assert ops.word_count(df).collect() == [("a", 1)]


def test_link_separators(spark):
    df = spark.createDataFrame([("a: b,c, ",), ("a:",), (":",), ("",)], "line string")
    got = [r["p"] for r in df.select(split_pieces(F.col("line"), ":,").alias("p")).collect()]
    assert got == [["a", " b", "c", " "], ["a"], [], [""]]


def test_counts_sum_to_token_total(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    total = ops.tokenize(lines).count()
    assert ops.word_count(lines).agg(F.sum("count")).first()[0] == total


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("word_count", plans.WORD_COUNT_SQL),
        ("word_count_nonempty", plans.WORD_COUNT_NONEMPTY_SQL),
        ("tokenize_lines", plans.TOKENIZE_LINES_SQL),
        ("top_words", plans.TOP_WORDS_SQL),
        ("word_count_per_file", plans.WORD_COUNT_PER_FILE_SQL),
        ("text_line_profile", plans.TEXT_LINE_PROFILE_SQL),
    ],
)
def test_text_queries_match_duckdb(spark, request, table_set, name, sql):
    tables = request.getfixturevalue(table_set)
    assert_same_rows(getattr(plans, name)(spark, tables), duck(tables, sql))


def test_word_count_job_writes_lines_and_refuses_overwrite(spark, sf0001, tmp_path):
    out = str(tmp_path / "counts")
    got = plans.word_count_job(spark, sf0001, out)
    assert_same_rows(got, duck(sf0001, plans.WORD_COUNT_SQL))
    first = spark.read.text(out).first()["value"]
    assert first.startswith("(") and first.endswith(")")
    with pytest.raises(Exception):
        plans.word_count_job(spark, sf0001, out)


def test_approx_distinct_words_within_bounds(spark, sf001):
    got = {r["file_name"]: r["approx_distinct"] for r in plans.approx_distinct_words(spark, sf001).collect()}
    exact = duck(sf001, f"""
        SELECT file_name, count(DISTINCT word) AS n FROM ({plans.TOKENS_SQL}) WHERE word <> ''
        GROUP BY ROLLUP (file_name)""")
    assert len(got) == len(exact)
    for rec in exact.itertuples(index=False):
        name = None if rec.file_name is None or rec.file_name != rec.file_name else rec.file_name
        est, n = got[name], rec.n
        assert abs(est - n) <= (5 if n < 100 else 0.05 * n), (name, est, n)


def test_frequent_words_keep_every_heavy_word(spark):
    # Made-up tokens: a few heavy words over a long tail of rare ones, spread over many partitions.
    heavy = {"the": 3000, "of": 1200, "and": 700, "x": 101}
    rows = [(w,) for w, c in heavy.items() for _ in range(c)] + [(f"w{i}",) for i in range(95000)]
    tokens = spark.createDataFrame(rows, "word string").repartition(13)
    got = {r["word"]: r["est_count"] for r in ops.frequent_words(tokens, 0.001).collect()}
    n = len(rows)
    assert {w for w, c in heavy.items() if c >= 0.001 * n} <= set(got)
    assert all(heavy.get(w, 1) <= est <= heavy.get(w, 1) + 0.0005 * n for w, est in got.items())


def test_approx_top_words_within_bounds(spark, sf001):
    true = dict(duck(sf001, plans.WORD_COUNT_NONEMPTY_SQL)[["word", "count"]].itertuples(index=False, name=None))
    n = sum(true.values())
    got = {r["word"]: r["est_count"] for r in plans.approx_top_words(spark, sf001).collect()}
    assert {w for w, c in true.items() if c > 0.001 * n} <= set(got)
    assert all(true[w] <= est <= true[w] + 0.0005 * n for w, est in got.items())
