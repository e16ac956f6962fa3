"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(rows, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def assert_matches(df, con, sql: str, digits: int = 6):
    got = rows_of(df.collect(), digits)
    exp = rows_of(con.execute(sql).fetchall(), digits)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    if got != exp:
        only_got = [r for r in got if r not in set(exp)][:3]
        only_exp = [r for r in exp if r not in set(got)][:3]
        raise AssertionError(f"rows differ; only in result: {only_got}; only expected: {only_exp}")
