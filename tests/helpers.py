"""Result comparison with DuckDB and small frame builders for tests."""

from __future__ import annotations

import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck(base: Path):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(Path(base).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM '{f}'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if hasattr(v, "isoformat"):
        return str(v)[:19]
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def assert_matches_sql(df, con, sql: str) -> None:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    got = rows_of(df)
    assert df.columns == cols
    if got != expected:
        g, e = Counter(got), Counter(expected)
        raise AssertionError(
            f"{len(got)} vs {len(expected)} rows; missing {list((e - g).elements())[:3]}; "
            f"extra {list((g - e).elements())[:3]}"
        )


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
