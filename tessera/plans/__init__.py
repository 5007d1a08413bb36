"""Runnable jobs over a folder of input tables.

Each public function takes a SparkSession and the folder holding the tables (one
``<name>.parquet`` per table) and returns a DataFrame; jobs that also write outputs take the
output location as an argument or create a fresh folder under the session's work folder
(``tessera.runtime``). Reference SQL kept beside a job states the same result for DuckDB over the
same tables, registered as views under their names; the tests compare the two.
"""
