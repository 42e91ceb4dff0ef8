"""Laws that hold for any snapshot: window nesting, additive breakdowns, partition independence.

The generated snapshots are made up by Hypothesis for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from growthlens.operators import kpis, profile, reports
from growthlens.sources.schemas import APP_USERS

labels = {
    "acquisition_channel": st.sampled_from(["Organic", "Referral", "Google Ads", "organic ", None]),
    "device": st.sampled_from(["Android", "iOS", None]),
    "kyc_status": st.sampled_from(["Verified", "In Progress", "Rejected", "Not Started", "Pending Review", None]),
    "first_investment": st.sampled_from(["Yes", "No", None]),
    "churn_status": st.sampled_from(["Active", "Churned", " active", None]),
    "referral_status": st.sampled_from(["None", "Was Referred", "Referred Others", None]),
}

user_row = st.fixed_dictionaries(
    {
        **labels,
        "last_active_date": st.one_of(st.none(), st.dates(dt.date(2026, 4, 1), dt.date(2026, 6, 30))),
        "session_count": st.one_of(st.none(), st.integers(-1, 80)),
        "revenue": st.one_of(st.none(), st.integers(-100, 100000).map(lambda c: c / 100)),
        "retention_days": st.one_of(st.none(), st.integers(0, 400)),
    }
)


def frame(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {f.name: None for f in APP_USERS.fields}
        base.update(r)
        base["user_id"] = f"U{100000 + i}"
        full.append(tuple(base[f.name] for f in APP_USERS.fields))
    return spark.createDataFrame(full, APP_USERS)


@settings(max_examples=8, deadline=None)
@given(st.lists(user_row, max_size=60))
def test_laws(spark, rows):
    u = frame(spark, rows)
    d, w, m = kpis.dau(u).first()[0], kpis.wau(u).first()[0], kpis.mau(u).first()[0]
    assert d <= w <= m
    n = len(rows)
    assert sum(r["users"] for r in kpis.churn_by_channel(u).collect()) == n
    by_dim = {}
    for r in reports.churn_by_segment(u).collect():
        by_dim[r["dimension"]] = by_dim.get(r["dimension"], 0) + r["users"]
    assert all(v == n for v in by_dim.values())
    ret, churn = kpis.retention_rate(u).first()[0], kpis.churn_rate(u).first()[0]
    if n:
        assert ret + churn <= 100.0 + 0.01
    cards = reports.overview_cards(u).first()
    assert (cards["total_users"], cards["mau"]) == (n, m)
    assert cards["arpu"] == kpis.arpu(u).first()[0]
    cube_total = [r for r in reports.segment_kpi_cube(u).collect() if r["grouped_by"] == ""]
    assert [r["users"] for r in cube_total] == ([n] if n else [])


@settings(max_examples=5, deadline=None)
@given(st.lists(user_row, min_size=1, max_size=60), st.integers(1, 7))
def test_repartitioning_changes_nothing(spark, rows, parts):
    u = frame(spark, rows)
    shuffled = u.repartition(parts)
    for op in (kpis.funnel_by_channel, reports.channel_breakdown, profile.dataset_profile, kpis.estimated_ltv):
        assert sorted(map(tuple, op(u).collect()), key=str) == sorted(map(tuple, op(shuffled).collect()), key=str)
