"""Written tables: export cleaning and quarantine, the CSV round trip, and order-free profile merges.

The export rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from growthlens.operators import snapshot
from growthlens.plans import publish
from growthlens.sources import tables
from growthlens.sources.schemas import APP_USERS
from tests.conftest import data_root

D = dt.date


def row(**kw):
    base = dict(
        user_id="U100001", signup_date=D(2025, 8, 1), acquisition_channel="Organic", device="Android",
        city="Karavali", city_tier="Tier 1", age_group="25-34", kyc_status="Verified", first_investment="No",
        investment_amount=0.0, referral_status="None", session_count=5, last_active_date=D(2026, 6, 1),
        retention_days=304, revenue=1.0, churn_status="Active",
    )
    base.update(kw)
    return tuple(base[f.name] for f in APP_USERS.fields)


def test_cleaning_normalises_quarantines_and_keeps_latest(spark):
    rows = [
        row(user_id="U1", acquisition_channel="  paid  social (META/insta) ", city="  vēlapuram  north"),
        row(user_id="U2", kyc_status="Pending Review"),
        row(user_id="U3", first_investment="Yes", kyc_status="Rejected", investment_amount=100.0),
        row(user_id="U4", first_investment="yes", investment_amount=10.0),
        row(user_id="U5", investment_amount=5.0),
        row(user_id="U6", last_active_date=D(2025, 7, 1)),
        row(user_id="U7", session_count=0),
        row(user_id="U8", revenue=-1.0),
        row(user_id="U9", last_active_date=D(2026, 1, 1), kyc_status="In Progress"),
        row(user_id="U9", last_active_date=D(2026, 3, 1), kyc_status="Verified"),
        row(user_id="U9", last_active_date=None, kyc_status="Rejected"),
        row(user_id="U10", first_investment=None, investment_amount=None, revenue=None),
        row(user_id="U10", first_investment=None, investment_amount=None, revenue=None),
    ]
    clean, bad = snapshot.clean_users_export(spark.createDataFrame(rows, APP_USERS))
    got = {r["user_id"]: r for r in clean.collect()}
    assert sorted(got) == ["U1", "U10", "U9"]
    assert got["U1"]["acquisition_channel"] == "Paid Social (Meta/Insta)"
    assert got["U1"]["city"] == "Vēlapuram North"
    assert got["U9"]["kyc_status"] == "Verified" and got["U9"]["last_active_date"] == D(2026, 3, 1)
    reasons = {r["user_id"]: r["broken_rules"] for r in bad.collect()}
    assert reasons == {
        "U2": ["unknown_label"],
        "U3": ["investor_not_verified"],
        "U4": ["investor_amount_out_of_range"],
        "U5": ["non_investor_amount"],
        "U6": ["last_active_before_signup"],
        "U7": ["sessions_below_one"],
        "U8": ["negative_revenue"],
    }


def test_load_is_repeatable(spark, scratch):
    root = f"{data_root()}/odd"
    first = sorted(map(tuple, publish.load_users_export(spark, root, scratch).collect()))
    second = sorted(map(tuple, publish.load_users_export(spark, root, scratch).collect()))
    assert first == second
    assert len({r[0] for r in first}) == len(first)
    assert spark.read.parquet(f"{scratch}/users_quarantine").count() > 0


def test_csv_round_trip_keeps_values(spark, scratch):
    rows = [
        row(user_id="U1", city='Comma, "Quoted" Town', revenue=12345678.9, investment_amount=0.0),
        row(user_id="U2", referral_status="None", revenue=None, last_active_date=None, session_count=None),
    ]
    snap = spark.createDataFrame(rows, APP_USERS)
    path = f"{scratch}/csv"
    publish.export_csv(snap, path)
    publish.export_csv(snap, path)
    back = publish.read_csv_as_text(spark, path)
    typed = publish.read_users_export(spark, path, "csv")
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, snap.collect()))
    text = {r["user_id"]: r for r in back.collect()}
    assert text["U1"]["revenue"] == "12345678.90"
    assert text["U2"]["referral_status"] == "None" and text["U2"]["revenue"] is None
    for f in spark.sparkContext.wholeTextFiles(path).collect():
        if f[0].endswith(".csv") and f[1]:
            assert f[1].splitlines()[0].startswith("User_ID,Signup_Date,Acquisition_Channel")


def test_profile_merges_are_order_free(spark, scratch):
    root = f"{data_root()}/odd"
    records = tables.user_profiles(spark, root)
    late = records.filter(F.col("updated_at") >= F.lit(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)))
    early = records.subtract(late)
    path = f"{scratch}/current"
    publish.merge_current_profiles(spark, late, path)
    publish.merge_current_profiles(spark, early, path)
    split = sorted(map(tuple, publish.merge_current_profiles(spark, late, path).collect()))
    whole = sorted(map(tuple, publish.current_profiles(spark, root, f"{scratch}/whole").collect()))
    assert split == whole
    hist_path = f"{scratch}/history"
    publish.merge_profile_history(spark, early, hist_path)
    hist = sorted(map(tuple, publish.merge_profile_history(spark, late, hist_path).collect()))
    assert hist == sorted(map(tuple, publish.profile_history(spark, root, f"{scratch}/whole").collect()))


def test_dashboard_refresh_writes_every_page(spark, scratch):
    from growthlens.operators import reports
    from growthlens.plans.snapshot_jobs import STANDARD_FILTERS

    root = f"{data_root()}/sf0.01"
    listing = {r["dataset"]: r for r in publish.refresh_dashboard_tables(spark, root, scratch).collect()}
    assert set(listing) == set(publish.DASHBOARD_DATASETS)
    filtered = reports.filter_users(tables.app_users(spark, root), **STANDARD_FILTERS)
    cards = spark.read.parquet(listing["overview/cards"]["path"]).collect()
    assert [tuple(r) for r in cards] == [tuple(r) for r in reports.overview_cards(filtered).collect()]
    funnel = spark.read.parquet(listing["acquisition/channel_breakdown"]["path"])
    assert sorted(map(tuple, funnel.collect())) == sorted(map(tuple, reports.channel_breakdown(filtered).collect()))


def test_activity_refresh_equals_direct_queries(spark, scratch):
    from growthlens.plans import activity_jobs

    root = f"{data_root()}/odd"
    listing = {r["dataset"]: r["path"] for r in publish.refresh_activity_tables(spark, root, scratch).collect()}
    for name, path in listing.items():
        direct = getattr(activity_jobs, name)(spark, root)
        written = spark.read.parquet(path)
        assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str), name
