"""Comparing a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("observations", "cell_readings", "wave_csv_lines", "labelled_lines", "instruments", "channels",
          "codebook", "coclust_models", "column_clusters", "embeddings", "events", "lineitem")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return pd.DataFrame(result.fetchall(), columns=names)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if math.isnan(float(v)) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _is_float(v):
    return isinstance(v, float) or (isinstance(v, tuple) and v and all(isinstance(x, float) or x is None for x in v))


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in frame[list(columns)].itertuples(index=False, name=None)]


def compare(spark_df, expected: pd.DataFrame, rel: float = 1e-7, abs_tol: float = 1e-6) -> list[str]:
    """Differences between a Spark DataFrame and expected rows, compared as multisets.

    Rows are matched after sorting on their non-float fields; float fields,
    and float arrays, are compared with a tolerance.
    """
    columns = list(spark_df.columns)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(expected, columns)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    sample = got[0] if got else (want[0] if want else ())
    exact_idx = [i for i, v in enumerate(sample) if not _is_float(v)]

    def key(row):
        return tuple((0, "") if row[i] is None else (1, repr(row[i])) for i in exact_idx)

    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        if not _close(g, w, rel, abs_tol):
            problems.append(f"got {str(g)[:300]} want {str(w)[:300]}")
            if len(problems) > 5:
                break
    return problems
