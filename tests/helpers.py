"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import duckdb

TABLES = ["dataset_lines", "dataset_files", "model_runs", "task_runs", "submissions",
          "run_outcomes", "delete_requests"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_bag(rows, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in rows), key=repr)


def same_as_sql(df, con, sql, flag_columns=()):
    """True when the DataFrame holds the same multiset of rows as the statement.

    ``flag_columns`` (free-text reasons) are compared only as NULL / not NULL.
    """
    ref = con.execute(sql)
    cols = [d[0] for d in ref.description]
    assert df.columns == cols, (df.columns, cols)
    idx = [cols.index(c) for c in flag_columns]
    got = [list(r) for r in df.collect()]
    exp = [list(r) for r in ref.fetchall()]
    for rows in (got, exp):
        for r in rows:
            for i in idx:
                r[i] = r[i] is not None
    g = sorted((tuple(norm(v) for v in r) for r in got), key=repr)
    e = sorted((tuple(norm(v) for v in r) for r in exp), key=repr)
    return g == e, len(g), len(e)
