"""Rating feed parsing, quarantine, idempotent ingest and upsert."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.ratings import rating_line_problem


# Made-up feed lines for the test, most of them deliberately malformed.
@pytest.mark.parametrize(
    "line,problem",
    [
        ("1::2::3::1700000000", None),
        ("", "empty_line"),
        (" 1::2::3::4", "surrounding_space"),
        ("1::2::3", "field_count"),
        ("1::2::3::4::5", "field_count"),
        ("a::2::3::4", "bad_user"),
        ("1::2::6::4", "bad_rating"),
        ("1::2::3.5::4", "bad_rating"),
        ("1,2,3,4", "field_count"),
        ("1::::3::4", "bad_movie"),
        ("99999999999999999999::2::3::4", "id_out_of_range"),
    ],
)
def test_line_rules(spark, line, problem):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(rating_line_problem(F.col("line"))).first()[0] == problem
