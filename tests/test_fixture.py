"""Hand-made snapshot rows around every window edge, with ties, nulls, variants and an empty table.

All users, cities and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from growthlens.operators import kpis, profile, reports
from growthlens.sources.schemas import APP_USERS, CHANNEL_BUDGETS

D = dt.date


def users(spark, rows):
    full = []
    for r in rows:
        base = dict(
            user_id=None, signup_date=D(2025, 7, 1), acquisition_channel="Organic", device="Android", city="Karavali",
            city_tier="Tier 1", age_group="25-34", kyc_status="Verified", first_investment="No",
            investment_amount=0.0, referral_status="None", session_count=10, last_active_date=D(2026, 6, 15),
            retention_days=349, revenue=0.0, churn_status="Active",
        )
        base.update(r)
        full.append(tuple(base[f.name] for f in APP_USERS.fields))
    return spark.createDataFrame(full, APP_USERS)


@pytest.fixture()
def nine(spark):
    return users(
        spark,
        [
            dict(user_id="U01", last_active_date=D(2026, 6, 15), first_investment="Yes", investment_amount=1000.0, revenue=93.07),
            dict(user_id="U02", last_active_date=D(2026, 6, 9), acquisition_channel="Referral", referral_status="Was Referred"),
            dict(user_id="U03", last_active_date=D(2026, 6, 8), kyc_status="In Progress", churn_status="Churned"),
            dict(user_id="U04", last_active_date=D(2026, 5, 17), kyc_status="Rejected", revenue=2.5),
            dict(user_id="U05", last_active_date=D(2026, 5, 16), kyc_status="Not Started", churn_status="Churned"),
            dict(user_id="U06", last_active_date=D(2026, 6, 16), acquisition_channel="Google Ads"),
            dict(user_id="U07", last_active_date=None, kyc_status="verified ", revenue=None, retention_days=None),
            dict(user_id="U07", last_active_date=None, kyc_status="verified ", revenue=None, retention_days=None),
            dict(user_id="U09", acquisition_channel=None, churn_status=None, session_count=40, first_investment="Yes",
                 kyc_status="Not Started", investment_amount=60.0, revenue=10.01),
        ],
    )


def one(df):
    return tuple(df.first())


def test_active_user_windows(nine):
    assert one(kpis.dau(nine)) == (2,)
    assert one(kpis.wau(nine)) == (3,)
    assert one(kpis.mau(nine)) == (5,)
    assert one(kpis.dau_mau_stickiness(nine)) == (0.4,)


def test_rates_use_exact_labels(nine):
    assert one(kpis.total_users(nine)) == (9,)
    assert one(kpis.activation_rate(nine)) == (33.33,)
    assert one(kpis.kyc_completion_rate(nine)) == (60.0,)
    assert one(kpis.first_investment_rate(nine)) == (33.33,)
    assert one(kpis.conversion_rate(nine)) == (22.22,)
    assert one(kpis.retention_rate(nine)) == (66.67,)
    assert one(kpis.churn_rate(nine)) == (22.22,)


def test_money(nine):
    assert one(kpis.arpu(nine)) == (round((93.07 + 2.5 + 10.01) / 9, 2),)
    assert one(kpis.arppu(nine)) == (round((93.07 + 10.01) / 2, 2),)
    days = [349] * 6 + [349]
    want = round((93.07 + 2.5 + 10.01) / 9 * (sum(days) / len(days) / 30) * 0.7, 2)
    assert one(kpis.estimated_ltv(nine)) == (want,)


def test_cac_joins_exact_channels_and_breaks_ties(spark, nine):
    spend = spark.createDataFrame([("Organic", 600), ("Referral", 100), ("Google Ads", 100), ("Unused", 5)], CHANNEL_BUDGETS)
    rows = [tuple(r) for r in kpis.cac_by_channel(nine, spend).collect()]
    assert rows == [("Google Ads", 1200.0), ("Organic", 1200.0), ("Referral", 1200.0)]
    spread = one(reports.cac_spread(nine, spend))
    assert spread == ("Google Ads", 1200.0, "Google Ads", 1200.0, 1.0)


def test_empty_table(spark):
    empty = users(spark, [])
    assert one(kpis.total_users(empty)) == (0,)
    assert one(kpis.activation_rate(empty)) == (None,)
    assert one(kpis.arpu(empty)) == (None,)
    assert one(reports.overview_cards(empty)) == (0, 0, None, None, None, None)
    spend = spark.createDataFrame([("Organic", 1)], CHANNEL_BUDGETS)
    assert one(reports.cac_spread(empty, spend)) == (None, None, None, None, None)


def test_funnel_is_not_nested_and_sorted(nine):
    rows = kpis.funnel_by_channel(nine).collect()
    assert [r["acquisition_channel"] for r in rows] == [None, "Organic", "Google Ads", "Referral"]
    organic = [r for r in rows if r["acquisition_channel"] == "Organic"][0]
    assert (organic["signups"], organic["kyc_verified"], organic["invested"], organic["retained"]) == (6, 1, 1, 4)


def test_dropoff_and_distribution(nine):
    steps = [tuple(r) for r in reports.funnel_dropoff(nine).collect()]
    assert steps[0] == (1, "signup", 9, 100.0, None, None)
    assert steps[2][2] == 1
    dist = {r["kyc_status"]: r["share"] for r in profile.kyc_distribution(nine).collect()}
    assert dist["verified "] == round(2 / 9, 3)


def test_audit_counts_each_fault(nine):
    audit = dict(tuple(r) for r in profile.snapshot_audit(nine).collect())
    assert audit["duplicate_user_id"] == 1
    assert audit["investor_not_verified"] == 1
    assert audit["unknown_label"] == 2
    assert audit["date_out_of_range"] == 0


def test_default_budgets_match_the_budget_table(spark):
    from growthlens.sources import tables
    from tests.conftest import data_root

    root = f"{data_root()}/sf0.01"
    u = tables.app_users(spark, root)
    from_table = kpis.cac_by_channel(u, tables.channel_budgets(spark, root)).collect()
    from_defaults = kpis.cac_by_channel(u, tables.channel_spend(spark)).collect()
    assert [tuple(r) for r in from_table] == [tuple(r) for r in from_defaults]
