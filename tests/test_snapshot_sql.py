"""Every snapshot KPI and report against its SQL statement, on clean-ish and odd tables."""

from __future__ import annotations

import pytest

from growthlens.operators.snapshot_sql import SNAPSHOT_SQL
from growthlens.plans import snapshot_jobs
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

JOBS = {
    "kpi_scorecard": snapshot_jobs.kpi_scorecard_table,
    "kyc_distribution": snapshot_jobs.kyc_distribution,
    "derive_retention_days": snapshot_jobs.derive_retention_days,
    "churn_label": snapshot_jobs.churn_label,
    "clamp_last_active": snapshot_jobs.clamp_last_active,
    "tenure_and_session_rate": snapshot_jobs.tenure_and_session_rate,
}

ORDERED = {
    "new_users_by_month",
    "cohort_retention",
    "cac_by_channel",
    "churn_by_channel",
    "funnel_by_channel",
    "channel_breakdown",
    "kyc_distribution",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SNAPSHOT_SQL))
def test_matches_sql(spark, name, folder):
    root = f"{data_root()}/{folder}"
    job = JOBS.get(name) or getattr(snapshot_jobs, name)
    got = job(spark, root).collect()
    names, want = duckdb_rows(root, SNAPSHOT_SQL[name])
    assert_same_rows(got, names, want, ordered=name in ORDERED)
