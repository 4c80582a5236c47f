"""Compare Spark query results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from pathlib import Path

import duckdb

TABLES = ("build_records", "production_facts", "calendar_days", "machine_registry", "operator_roster", "logged_anomalies")

PLANS_DIR = Path(__file__).resolve().parent.parent / "forgeline" / "plans"


def sql_text(name: str) -> str:
    return (PLANS_DIR / f"{name}.sql").read_text()


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if v != v:
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalized(rows, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=repr)


def assert_matches(spark_df, data_dir: str, sql: str, places: int = 6) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = normalized(got, places), normalized(expected, places)
    for a, b in zip(g, e):
        assert a == b, (a, b)
