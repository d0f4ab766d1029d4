"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["plays", "players", "season_stats", "form_posts", "matchup_messages", "stat_requests"]
SQL_DIR = Path(__file__).resolve().parent.parent / "plateline" / "plans"


def sql_for(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def canonical(df: pd.DataFrame, columns: list[str]) -> Counter:
    df = df[columns].astype(object).where(df[columns].notna(), None)
    return Counter(tuple(_cell(v) for v in row) for row in df.itertuples(index=False, name=None))


def compare(spark_df, tables_dir: str, sql: str) -> tuple[Counter, Counter]:
    """Rows only in the Spark result and rows only in the SQL result (both empty when equal)."""
    got = spark_df.toPandas()
    want = duckdb_rows(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = canonical(got, list(got.columns)), canonical(want, list(got.columns))
    return g - w, w - g
