"""Tables in folders, graphs that empty out, odd tokens and late epochs."""

from __future__ import annotations

import pytest

from tessera.functions.ratings import is_valid_rating_line
from tessera.plans import text as text_plans
from tessera.sources.tables import read_table
from tessera.sources.text import read_catalog
from tessera.streaming import text as text_streams


@pytest.fixture(scope="module")
def folder_tables(spark, sf0001, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("text_lines", "rating_feed", "movie_ratings"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [text_streams.streaming_word_count
                                 ])
def test_streams_read_single_files_and_folders_alike(spark, sf0001, folder_tables, job):
    one, many = job(spark, sf0001), job(spark, folder_tables)
    assert one.count() > 0
    assert one.exceptAll(many.select(one.columns)).count() == 0 and many.count() == one.count()


def test_tokens_with_line_terminators_are_counted_and_written(spark, tmp_path):
    tokens = ["a b", "c\u0085d", "e\rf", "g\nh"]
    lines = [(i, "v", i, t) for i, t in enumerate(tokens)]
    spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string").write.parquet(f"{tmp_path}/text_lines.parquet")
    counts = text_plans.word_count_job(spark, str(tmp_path), f"{tmp_path}/out")
    assert {tuple(r) for r in counts.collect()} == {(t, 1) for t in tokens}
    assert spark.read.text(f"{tmp_path}/out").count() >= len(tokens)


def test_a_volume_of_blank_tokens_has_no_distinct_words(spark, tmp_path):
    lines = [(1, "full", 1, "x y"), (2, "blank", 1, " ,, "), (3, "blank", 2, None)]
    spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string").write.parquet(f"{tmp_path}/text_lines.parquet")
    assert {tuple(r) for r in text_plans.approx_distinct_words(spark, str(tmp_path)).collect()} == {("full", 2), ("blank", 0), (None, 2)}


def test_any_epoch_that_a_timestamp_holds_is_valid(spark):
    lines = spark.createDataFrame([("1::2::3::1700000000000",), ("1::2::3::99999999999999",)], "line string")
    assert [r[0] for r in lines.select(is_valid_rating_line(lines.line)).collect()] == [True, False]


def test_catalogue_in_another_encoding(spark, tmp_path):
    (tmp_path / "films.dat").write_bytes("1::Amélie, \"X\" (2001)::Comedy\n".encode("latin-1"))
    assert read_catalog(spark, str(tmp_path / "films.dat"), "ISO-8859-1").first()["title"] == 'Amélie, "X" (2001)'
