"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("grid_readings", "feed_payloads", "legacy_emissions", "grid_sites", "grid_zones", "feed_fields", "clock_changes",
          "feed_recordings")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime.combine(value, dt.time())
    return value


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_normal(v) for v in row) for row in frame[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(v) if not isinstance(v, (int, float)) else v)
                                           for v in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, rel: float = 1e-9, key: list[str] | None = None):
    """Spark rows equal the SQL rows as multisets, floats within ``rel``.

    With ``key``, rows are matched on those columns, which must be unique.
    """
    columns = spark_df.columns
    got = spark_df.toPandas()
    want = duckdb_over(folder).execute(sql).df()
    assert list(want.columns) == columns, f"columns differ: {list(want.columns)} vs {columns}"
    if key:
        at = [columns.index(k) for k in key]
        g_rows = {tuple(r[i] for i in at): r for r in _rows(got, columns)}
        w_rows = {tuple(r[i] for i in at): r for r in _rows(want, columns)}
        assert len(g_rows) == len(got), "spark result repeats a key"
        assert len(w_rows) == len(want), "sql result repeats a key"
        missing = set(w_rows) - set(g_rows)
        extra = set(g_rows) - set(w_rows)
        assert not missing and not extra, f"keys differ: missing {sorted(missing, key=str)[:5]} extra {sorted(extra, key=str)[:5]}"
        bad = [(k, g_rows[k], w_rows[k]) for k in w_rows if not _close(g_rows[k], w_rows[k], rel)]
        assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
        return
    g, w = _rows(got, columns), _rows(want, columns)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
