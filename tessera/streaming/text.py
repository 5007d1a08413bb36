"""Running token counts over text lines arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType

from tessera.operators.text import word_count
from tessera.runtime import new_dir
from tessera.sources.tables import table_stream
from tessera.streaming.sinks import current_rows, current_table, run_available, schema

SCHEMA = schema(("word", StringType()), ("count", LongType()))


def run_word_count(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Count the tokens of a stream of lines (column ``line``) into the table at ``out_dir``.

    The per-word totals live in the state store; each batch stores the current table.
    """
    run_available(current_table(word_count(lines.select("line")), ["word"], out_dir, checkpoint_dir))


def word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``word, count``: the current totals of a word-count stream."""
    return current_rows(spark, out_dir, SCHEMA)


def streaming_word_count(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``text_lines`` through the running word count and return the final totals."""
    work_dir = work_dir or new_dir(spark, "stream-word-count")
    lines = table_stream(spark, tables_dir, "text_lines", max_files_per_trigger)
    run_word_count(lines, f"{work_dir}/counts", f"{work_dir}/checkpoint")
    return word_counts(spark, f"{work_dir}/counts")
