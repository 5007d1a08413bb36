"""Stored tables that jobs update in place, kept as numbered versions.

Layout under a table folder ``path``:

* ``path/<part>/v=<n>/`` - the files of part ``<part>`` (for example ``data``) at version ``n``;
* ``path/manifest/v=<n>/`` - one row per committed version.

A version counts only after its manifest row is written, which happens after all of its parts are
complete. A job stopped midway therefore leaves the previous version current, and re-running the
same version overwrites the same folders, so replays are idempotent. Readers always see one whole
version. Old versions stay until an operator removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Number of the newest committed version (older than ``before``, if given) of the table at ``path``, or None."""
    try:
        manifest = spark.read.parquet(f"{path}/manifest")
    except AnalysisException:
        return None
    if before is not None:
        manifest = manifest.filter(F.col("version") < before)
    row = manifest.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def read_part(spark: SparkSession, path: str, part: str = "data", version: int | None = None) -> DataFrame | None:
    """Read part ``part`` of a committed version (the newest by default); None if nothing is committed."""
    if version is None:
        version = latest_version(spark, path)
        if version is None:
            return None
    return spark.read.parquet(f"{path}/{part}/v={version}")


def commit_version(path: str, version: int, parts: dict[str, DataFrame], note: str = "") -> None:
    """Write every part of version ``version``, then record it in the manifest."""
    spark = None
    for name, df in parts.items():
        spark = df.sparkSession
        df.write.mode("overwrite").parquet(f"{path}/{name}/v={version}")
    if spark is None:
        raise ValueError("a version needs at least one part")
    (spark.range(1)
     .select(F.lit(version).cast("bigint").alias("version"),
             F.current_timestamp().alias("committed_at"),
             F.lit(note).alias("note"))
     .coalesce(1)
     .write.mode("overwrite").parquet(f"{path}/manifest/v={version}"))


def read_appended(spark: SparkSession, path: str, part: str) -> DataFrame | None:
    """Rows of part ``part`` over every committed version, for tables where each version appends.

    Folders of a version that was never committed (a run stopped midway) are left out; the rerun
    of that version overwrites them.
    """
    latest = latest_version(spark, path)
    if latest is None:
        return None
    return spark.read.parquet(f"{path}/{part}").filter(F.col("v") <= latest).drop("v")
