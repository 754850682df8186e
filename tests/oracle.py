"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np

TABLES = (
    "web_events",
    "devices",
    "device_registrations",
    "hit_deliveries",
    "actor_films",
    "games",
    "game_details",
    "matches",
    "match_details",
    "medals_matches_players",
    "medals",
    "maps",
)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return "nan"
        return round(float(v), digits)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted(((_norm(k, digits), _norm(x, digits)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_matches_oracle(df, sql: str, source_dir: str, digits: int = 3) -> None:
    """Same columns and the same multiset of rows; floats equal to a tight tolerance."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, source_dir)
    assert s_cols == list(d_cols), f"columns differ: {s_cols} vs {d_cols}"
    full_a, full_b = normalized(s_rows, 12), normalized(d_rows, 12)

    def key(r):
        return repr(tuple(_norm(x, digits) for x in r))

    a, b = sorted(full_a, key=key), sorted(full_b, key=key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if not _close(x, y)][:5]
    if diff:
        raise AssertionError(f"rows differ, first mismatches: {diff}")
