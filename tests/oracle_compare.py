"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["taxi_trips", "taxi_zones", "zone_cities", "customer_data", "weather_payloads", "weather_lines",
          "weather_snapshots", "dim_weather"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v + 0.0:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, tables_dir: str, sql: str) -> list[str]:
    """Differences between the Spark frame and the SQL result; empty when they agree."""
    problems = []
    names, expected = duckdb_rows(tables_dir, sql)
    if list(spark_df.columns) != names:
        problems.append(f"columns differ: spark={spark_df.columns} sql={names}")
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(expected)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark={len(got)} sql={len(want)}")
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:3]
        missing = [r for r in want if r not in gs][:3]
        problems.append(f"rows differ; only in spark {extra}; only in sql {missing}")
    return problems
