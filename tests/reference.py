"""Run reference SQL in DuckDB over a landing folder and normalise rows for comparison."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

LANDED_TABLES = ["match_docs", "player_docs", "team_docs", "hero_docs", "history_docs"]


def duck_rows(landing: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landing}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def norm(rows, ordered: bool) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=repr)
