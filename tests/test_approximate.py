"""Approximate analyses stay within their stated error of the exact values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from growthlens.operators import sessions
from growthlens.plans import activity_jobs
from growthlens.sources import tables
from tests.conftest import data_root


def test_approx_dau_within_bounds(spark):
    root = f"{data_root()}/sf0.01"
    exact = {r["activity_date"]: (r["dau"], r["sessions"]) for r in activity_jobs.daily_active_users(spark, root).collect()}
    approx = activity_jobs.approx_daily_active_users(spark, root).collect()
    assert len(approx) == len(exact) == 365
    for r in approx:
        dau, n = exact[r["activity_date"]]
        assert r["sessions"] == n
        if n == 0:
            assert r["approx_dau"] == 0
        elif dau < 40:
            assert abs(r["approx_dau"] - dau) <= 2
        else:
            assert abs(r["approx_dau"] - dau) <= 0.05 * dau


def rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < estimate)
    hi = sum(1 for v in values if v <= estimate)
    target = q * n
    return estimate in values and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_duration_quantile_ranks(spark):
    root = f"{data_root()}/sf0.01"
    valid = sessions.valid_sessions(tables.app_sessions(spark, root), end=dt.date(2026, 6, 30))
    groups = {}
    for r in valid.filter(F.col("duration_s").isNotNull()).select("app_version", "duration_s").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in activity_jobs.approx_session_duration_quantiles(spark, root).collect():
        vals = groups[r["app_version"]]
        assert r["sessions"] == len(vals)
        for col, q in (("p50_s", 0.5), ("p90_s", 0.9), ("p99_s", 0.99)):
            assert rank_ok(vals, r[col], q), (r["app_version"], col)


def test_ingestion_lag_quantile_ranks(spark):
    root = f"{data_root()}/sf0.01"
    raw = tables.app_sessions(spark, root)
    ok = raw.filter(~sessions.impossible_clock())
    lag = (F.unix_micros("ingested_at") - F.unix_micros("started_at")).cast("double") / 1e6
    groups = {}
    for r in ok.select(F.to_date(F.from_utc_timestamp("ingested_at", "UTC")).alias("d"), lag.alias("lag")).collect():
        groups.setdefault(r["d"], []).append(r["lag"])
    rows = activity_jobs.ingestion_lag_quantiles(spark, root).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[r["ingest_date"]]
        assert r["deliveries"] == len(vals)
        for col, q in (("p50_lag_s", 0.5), ("p95_lag_s", 0.95), ("p99_lag_s", 0.99)):
            assert rank_ok(vals, r[col], q), (r["ingest_date"], col)
