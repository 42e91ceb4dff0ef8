"""Physical plans: KPIs stay in the JVM, share scans, push filters down and join small sides by broadcast."""

from __future__ import annotations

import contextlib
import io
import re

from growthlens.plans import activity_jobs, snapshot_jobs
from tests.conftest import data_root


def plan(df) -> str:
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_kpis_use_no_python(spark):
    root = f"{data_root()}/sf0.01"
    for job in (snapshot_jobs.funnel_by_channel, snapshot_jobs.overview_cards, snapshot_jobs.cac_by_channel,
                snapshot_jobs.segment_kpi_cube, activity_jobs.rolling_active_users):
        text = plan(job(spark, root))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_overview_cards_scan_once(spark):
    text = plan(snapshot_jobs.overview_cards(spark, f"{data_root()}/sf0.01"))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_cac_broadcasts_the_budgets(spark):
    text = plan(snapshot_jobs.cac_by_channel(spark, f"{data_root()}/sf0.01"))
    assert "BroadcastHashJoin" in text


def test_active_window_reaches_the_scan(spark):
    text = plan(snapshot_jobs.mau(spark, f"{data_root()}/sf0.01"))
    assert "GreaterThanOrEqual(last_active_date,2026-05-17)" in text
    assert "ReadSchema: struct<last_active_date:date>" in text


def test_session_scan_is_pruned_and_filtered(spark):
    text = plan(activity_jobs.daily_active_users(spark, f"{data_root()}/sf0.01"))
    assert "ReadSchema: struct<session_id:bigint,user_key:bigint,started_at:timestamp,ingested_at:timestamp>" in text
    assert "GreaterThanOrEqual(started_at" in text


def test_snapshot_build_normalises_cities_once(spark, scratch):
    from growthlens.operators import snapshot
    from growthlens.sources import tables

    root = f"{data_root()}/sf0.01"
    snap = snapshot.build_snapshot(
        tables.user_profiles(spark, root),
        tables.app_sessions(spark, root),
        tables.kyc_checks(spark, root),
        tables.investments(spark, root),
        tables.referral_invites(spark, root),
    )
    text = plan(snap)
    final_tree = text.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    assert final_tree.count("ArrowEvalPython") == 1
