"""Input tables stored as parquet, one file or folder per table under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir/name.parquet``.

    Column selection and filters applied afterwards are pushed into the parquet scan by Catalyst.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` as a stream of its parquet files.

    The table may be one file or a folder of part files. Its schema is taken from the stored table
    once, as a file stream source requires it fixed.
    """
    schema = read_table(spark, tables_dir, name).schema
    # Spark streams a plain path only if it is a folder; a pattern may match a file as well
    return folder_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parque[t]", schema, max_files_per_trigger)


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every parquet file arriving in ``folder`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
