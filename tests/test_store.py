"""The shared work folder and versioned stored tables."""

from __future__ import annotations

from tessera.runtime import new_dir, work_root
from tessera.sources import store


def test_work_folder_comes_from_the_session(spark):
    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_dir(spark, "x"), new_dir(spark, "x")
    assert a != b and a.startswith(root)


def test_versions_commit_after_their_parts(spark, tmp_path):
    path = str(tmp_path / "table")
    assert store.latest_version(spark, path) is None and store.read_part(spark, path) is None
    store.commit_version(path, 0, {"data": spark.range(3)})
    store.commit_version(path, 1, {"data": spark.range(5)})
    # A version whose parts were written but never committed (a stopped run) stays invisible.
    spark.range(9).write.parquet(f"{path}/data/v=2")
    assert store.latest_version(spark, path) == 1
    assert store.read_part(spark, path).count() == 5
    assert store.read_part(spark, path, version=0).count() == 3
    assert store.read_appended(spark, path, "data").count() == 8
