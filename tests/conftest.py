"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from draftwise.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]

PROJECT_TABLES = (
    "pro_player_rows",
    "pro_drafts",
    "ladder_player_rows",
    "ladder_ranks",
    "open_drafts",
    "daily_picks",
    "champion_vocab",
    "champion_aliases",
    "leagues",
    "model_vectors",
    "model_layers",
)


def tables_dir(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the project tables of ``scale`` as views."""
    if scale not in _DUCK:
        con = duckdb.connect()
        for t in PROJECT_TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(tables_dir(scale), t)}.parquet'")
        _DUCK[scale] = con
    return _DUCK[scale]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalized_rows(rows, digits=9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_as_sql(df, sql, scale, digits=9):
    """The Spark result equals the DuckDB result of ``sql`` as a multiset of rows."""
    con = duck(scale)
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got = normalized_rows([tuple(r) for r in df.collect()], digits)
    want = normalized_rows(rel.fetchall(), digits)
    assert len(got) == len(want)
    assert got == want
