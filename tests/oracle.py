"""Compare a DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "purchase_log", "play_log", "message_log", "text_log", "update_log", "student_log", "user_log",
    "user_rows", "schema_registry", "purchase_repairs",
]
SQL_DIR = Path(__file__).resolve().parent.parent / "logwright" / "plans"


def sql_files() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000) if v.microsecond == 0 else
                int((v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1)))
    if isinstance(v, float):
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("f", float(f"{float(v):.9g}"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("i", v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def compare(df, con, sql: str) -> tuple[int, int, list, list]:
    """(missing from Spark, extra in Spark, sample missing, sample extra)."""
    cols = df.columns
    rel = con.sql(sql)
    got = rows_of(tuple(r) for r in df.select(*cols).collect())
    names = rel.columns
    idx = [names.index(c) for c in cols]
    exp = rows_of(tuple(r[i] for i in idx) for r in rel.fetchall())
    missing, extra = exp - got, got - exp
    return sum(missing.values()), sum(extra.values()), list(missing)[:3], list(extra)[:3]
