"""Comparison helpers: run reference SQL in DuckDB and compare result sets."""

from __future__ import annotations

import datetime
import glob
import math
import os
import uuid

import duckdb
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``tables_dir`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        v = pd.Timestamp(v)
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def close(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_=1e-12, sort_cols=None):
    """Multiset equality of a Spark result and a pandas frame, floats within tolerance."""
    columns = list(spark_df.columns)
    got = rows(spark_df.toPandas(), columns)
    exp = rows(expected, columns)
    assert len(got) == len(exp), f"row counts differ: {len(got)} != {len(exp)}"
    idx = [columns.index(c) for c in (sort_cols or columns)]
    def skey(r):
        return _key(tuple(r[i] for i in idx))

    got.sort(key=skey)
    exp.sort(key=skey)
    for g, e in zip(got, exp):
        assert close(g, e, rel, abs_), f"row differs:\n got {g}\n exp {e}"


class Jobs:
    """Counts the Spark jobs that run inside a ``with`` block."""

    def __init__(self, spark):
        self.context, self.group = spark.sparkContext, uuid.uuid4().hex

    def __enter__(self):
        self.context.setJobGroup(self.group, "counted")
        return self

    def __exit__(self, *_):
        self.n = len(self.context.statusTracker().getJobIdsForGroup(self.group))
        self.context.setLocalProperty("spark.jobGroup.id", None)
