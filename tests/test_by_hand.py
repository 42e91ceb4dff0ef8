"""Small cases whose results are worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from growthlens.functions.exact import ratio_round_wide
from growthlens.operators import models, money, profile, reports, sessions, snapshot
from growthlens.plans import publish
from growthlens.sources.schemas import SCHEMAS
from growthlens.streaming import jobs
from growthlens.streaming.versions import VersionedTable


def day(month: int, d: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, month, d, hour, tzinfo=dt.timezone.utc)


def rows(spark, name: str, *values: dict):
    """Rows of a source table; columns that are not given are null."""
    names = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(v.get(c) for c in names) for v in values], SCHEMAS[name])


def check(i, user, status, ts, doc="passport", reason=None):
    return {"check_id": i, "user_key": user, "status": status, "event_ts": ts, "doc_type": doc, "reason": reason}


def test_earlier_snapshot_shows_nothing_later(spark):
    profile = lambda u, ts, city: {"user_key": u, "updated_at": ts, "signup_ts": ts, "acquisition_channel": "Organic", "city": city}
    profiles = rows(spark, "user_profiles", profile(1, day(1, 5), "Karavali"), profile(2, day(3, 5), "Karavali"))
    sessions = rows(spark, "app_sessions", {"session_id": 1, "user_key": 1, "started_at": day(1, 6), "ingested_at": day(1, 6)})
    checks = rows(spark, "kyc_checks", check(1, 1, "Verified", day(3, 1)))
    money = rows(spark, "investments", {"txn_id": 1, "user_key": 1, "txn_ts": day(3, 2), "kind": "deposit", "status": "success", "amount_inr": 50.0, "fee_inr": 1.0})
    invites = rows(spark, "referral_invites", {"invite_id": 1, "inviter_key": 1, "invitee_key": 2, "sent_at": day(3, 3)})
    got = snapshot.build_snapshot(profiles, sessions, checks, money, invites, as_of=dt.date(2026, 1, 31)).collect()
    assert len(got) == 1
    assert (got[0].kyc_status, got[0].first_investment, got[0].referral_status, got[0].session_count) == ("Not Started", "No", "None", 1)


def test_ratio_of_very_large_counts(spark):
    n = F.lit(10**9).cast("decimal(19,0)")
    assert spark.range(1).select(ratio_round_wide(n * n * 3, n * n * 2)).first()[0] == 1.5


def test_model_that_cannot_converge_fails(spark):
    data = spark.range(200).select((F.col("id") % 2).alias("x"), F.when(F.col("id") % 5 < 2 + F.col("id") % 2, 1.0).otherwise(0.0).alias("y"))
    with pytest.raises(RuntimeError, match="did not converge"):
        models.fit_logistic(data, "y", ["x"], max_iter=1)
    assert models.fit_logistic(data, "y", ["x"]).groupBy("x").agg(F.avg("y") - F.avg("_p")).where("abs(`(avg(y) - avg(_p))`) > 1e-9").count() == 0


def test_live_days_survive_a_stop_between_writes(spark, scratch, monkeypatch):
    made = [{"session_id": i, "user_key": i % 3, "started_at": day(1, 1 + i % 4), "ingested_at": day(1, 1 + i % 4)} for i in range(20)]
    rows(spark, "app_sessions", *made).write.parquet(f"{scratch}/app_sessions.parquet")
    clean = jobs.streaming_daily_active_users(spark, scratch, f"{scratch}/clean").collect()

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(jobs, "upsert", stop)
        with pytest.raises(Exception, match="stopped for the test"):
            jobs.streaming_daily_active_users(spark, scratch, f"{scratch}/stopped")
    assert jobs.streaming_daily_active_users(spark, scratch, f"{scratch}/stopped").collect() == clean
    assert [(r.dau, r.sessions) for r in clean] == [(3, 5)] * 4


def test_a_stopped_merge_leaves_the_earlier_table(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.append_version(spark.range(3))
    with pytest.raises(Exception):
        table.append_version(table.read().select(F.raise_error(F.lit("stopped for the test")).cast("long").alias("id")))
    assert table.read().count() == 3


def test_months_of_a_date_filter():
    assert publish.months_between(dt.date(2025, 11, 3), dt.date(2026, 4, 30)) == 6


def test_sessions_count_once_without_sorting_the_log(spark):
    def session(i, user, started, ingested):
        return {"session_id": i, "user_key": user, "started_at": started, "ingested_at": ingested, "device": "Android"}

    log = rows(
        spark, "app_sessions",
        session(1, 1, day(1, 1), day(1, 1)), session(1, 1, day(1, 1), day(1, 1)), session(1, 1, day(1, 1), day(1, 3)),
        session(2, 1, day(1, 1, 15), day(1, 1, 16)), session(3, 2, day(1, 1), day(1, 2)), session(4, 2, day(1, 3), day(1, 2)), session(5, 3, day(1, 3), day(1, 3)),
    )
    days = sessions.daily_active_users(spark, log, dt.date(2026, 1, 1), dt.date(2026, 1, 3))
    assert [tuple(r) for r in days.collect()] == [(dt.date(2026, 1, 1), 2, 3), (dt.date(2026, 1, 2), 0, 0), (dt.date(2026, 1, 3), 1, 1)]
    assert "SortAggregate" not in days._jdf.queryExecution().toString()
    first = {r.session_id: r for r in sessions.earliest_deliveries(log).collect()}
    assert (first[1].ingested_at, first[1].device, first[1].app_version) == (log.first().ingested_at, "Android", None)


def test_transactions_count_once(spark):
    def moved(i, user, status, fee, kind="deposit"):
        return {"txn_id": i, "user_key": user, "txn_ts": day(1, i), "kind": kind, "status": status, "amount_inr": 100.0, "fee_inr": fee}

    log = rows(spark, "investments", moved(1, 1, " SUCCESS", 1.5), moved(1, 1, " SUCCESS", 1.5), moved(2, 1, "failed", 9.0), moved(3, 2, "success", None, "withdrawal"))
    channels = spark.createDataFrame([(1, "Organic"), (2, "Organic")], "user_key long, channel string")
    got = money.monthly_revenue_by_channel(log, channels).first().asDict()
    assert money.successful(log).count() == 2
    assert (got["revenue_month"], got["acquisition_channel"], got["fee_revenue"]) == ("2026-01", "Organic", 1.5)


def test_churn_by_crossed_segments_and_chosen_mix(spark):
    made = [("Organic", "iOS", "Churned", "18-24"), ("Organic", "iOS", "Active", "18-24"), ("Organic", None, "Churned", "45+"), ("Referral", "iOS", "Active", None)]
    users = spark.createDataFrame(made, "acquisition_channel string, device string, churn_status string, age_group string")
    got = [tuple(r) for r in reports.churn_by_segment(users, (("acquisition_channel", "device"), "device")).collect()]
    assert got == [
        ("acquisition_channel x device", "Organic x iOS", 2, 50.0), ("acquisition_channel x device", "Organic x none", 1, 100.0),
        ("acquisition_channel x device", "Referral x iOS", 1, 0.0), ("device", None, 1, 100.0), ("device", "iOS", 3, 33.33),
    ]
    assert [tuple(r)[:3] for r in profile.segment_mix(users, ("age_group",)).collect()] == [("age_group", "18-24", 2), ("age_group", "45+", 1)]
