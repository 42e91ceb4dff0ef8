"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import duckdb

TABLES = (
    "app_users",
    "user_profiles",
    "app_sessions",
    "kyc_checks",
    "investments",
    "referral_invites",
    "channel_budgets",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v, dp: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, dp)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int | bool):
        return round(float(v), dp)
    return v


def assert_same_rows(spark_rows, names, expected, dp: int = 6, ordered: bool = False) -> None:
    got = [tuple(_norm(x, dp) for x in r) for r in spark_rows]
    want = [tuple(_norm(x, dp) for x in r) for r in expected]
    assert list(spark_rows[0].__fields__) == names if spark_rows else True
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
