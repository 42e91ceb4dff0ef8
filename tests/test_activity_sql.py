"""The log-based analyses against their SQL statements, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from growthlens.operators.activity_sql import ACTIVITY_SQL
from growthlens.plans import activity_jobs, publish, snapshot_jobs
from growthlens.streaming import jobs as streaming_jobs
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

JOBS = {
    "kyc_status_current": activity_jobs.kyc_status_current_table,
    "segment_kpi_cube": snapshot_jobs.segment_kpi_cube,
}
WRITERS = {
    "build_user_snapshot": publish.build_user_snapshot,
    "current_profiles": publish.current_profiles,
    "profile_history": publish.profile_history,
    "load_users_export": publish.load_users_export,
    "export_snapshot_csv": publish.export_snapshot_csv,
}
STREAMS = {
    "ingest_sessions": streaming_jobs.ingest_sessions,
    "streaming_daily_active_users": streaming_jobs.streaming_daily_active_users,
    "streaming_investment_totals": streaming_jobs.streaming_investment_totals,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ACTIVITY_SQL))
def test_matches_sql(spark, scratch, name, folder):
    root = f"{data_root()}/{folder}"
    if name in STREAMS:
        got = STREAMS[name](spark, root, scratch).collect()
    elif name in WRITERS:
        got = WRITERS[name](spark, root, scratch).collect()
    else:
        job = JOBS.get(name) or getattr(activity_jobs, name)
        got = job(spark, root).collect()
    names, want = duckdb_rows(root, ACTIVITY_SQL[name])
    assert_same_rows(got, names, want, dp=6)
