"""The event log, KPI history, campaigns and revenue forecast: against SQL, and on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from growthlens.operators import event_log, forecast, history
from growthlens.operators.numbering import numbered
from growthlens.plans import activity_jobs, publish
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root
from tests.test_by_hand import check, day, rows

QUERIES = {
    "user_event_log": (publish.user_event_log, event_log.USER_EVENT_LOG_SQL),
    "kpi_history": (publish.kpi_history, history.KPI_HISTORY_SQL),
    "ltv_forecast_by_cohort": (activity_jobs.ltv_forecast_by_cohort, forecast.LTV_FORECAST_BY_COHORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, name, folder):
    job, sql = QUERIES[name]
    root = f"{data_root()}/{folder}"
    got = job(spark, root).collect()
    names, want = duckdb_rows(root, sql)
    assert_same_rows(got, names, want)


def deposit(i, user, ts, fee, kind="deposit", status="success"):
    return {"txn_id": i, "user_key": user, "txn_ts": ts, "kind": kind, "status": status, "amount_inr": 10.0, "fee_inr": fee}


def profile(user, signup, referrer=None, updated=None):
    return {"user_key": user, "updated_at": updated or signup, "signup_ts": signup, "install_referrer": referrer}


def test_numbers_a_group_that_spans_many_tasks(spark):
    made = spark.range(3000).select(F.when(F.col("id") % 3 > 0, 7).when(F.col("id") % 2 == 0, F.col("id") % 50).alias("user"), ((F.col("id") * 7919) % 3001).alias("at"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = numbered(made.repartition(5), ["user"], [F.col("at")], "place").toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = got.groupby("user", dropna=False)["at"].rank().astype(int)
    assert len(got) == 3000 and (got["place"] == want).all()
    assert numbered(made.limit(0), ["user"], [F.col("at")], "place").count() == 0


def test_events_of_one_instant(spark):
    log = event_log.user_event_log(
        rows(spark, "user_profiles", profile(1, day(1, 1)), profile(3, None, updated=day(1, 1))),
        rows(spark, "app_sessions", *[{"session_id": s, "user_key": 1, "started_at": day(1, 1), "ingested_at": day(1, 2)} for s in (9, 8, 8)]),
        rows(spark, "kyc_checks", check(4, 1, " verified", day(1, 1)), check(5, 1, "In  Progress", day(1, 1)), check(5, 1, "In  Progress", day(1, 1))),
        rows(spark, "investments", deposit(2, 1, day(1, 1, 11), 1.0, status=" Failed ")),
        rows(spark, "referral_invites", {"invite_id": 6, "inviter_key": 2, "sent_at": day(1, 1)}),
    )
    got = [(r.user_key, r.event_no, r.event_type, r.source_id, r.status) for r in log.orderBy("user_key", "event_no").collect()]
    assert got == [
        (1, 1, "money", 2, "failed"), (1, 2, "signup", None, None), (1, 3, "session", 8, None), (1, 4, "session", 9, None),
        (1, 5, "kyc", 4, "Verified"), (1, 6, "kyc", 5, None), (2, 1, "invite", 6, None),
    ]


def test_history_follows_each_change(spark):
    got = history.kpi_history(
        spark,
        rows(spark, "user_profiles", profile(1, day(1, 5)), profile(2, day(2, 10))),
        rows(spark, "app_sessions", *[{"session_id": i, "user_key": u, "started_at": t, "ingested_at": day(6, 1)} for i, u, t in ((1, 1, day(1, 30)), (2, 1, day(3, 1)), (3, 2, day(2, 1)))]),
        rows(spark, "kyc_checks", check(1, 1, "Verified", day(1, 6)), check(2, 1, "Rejected", day(3, 6)), check(3, 2, "Verified", day(1, 1))),
        rows(spark, "investments", deposit(1, 2, day(1, 3), 3.0), deposit(2, 1, day(3, 31), 0.05), deposit(2, 1, day(3, 31), 0.05)),
        start=dt.date(2026, 1, 1), end=dt.date(2026, 4, 30),
    ).collect()
    assert [tuple(r)[:6] for r in got] == [
        (dt.date(2026, 1, 31), 1, 1, 0, 1, 0.0),
        (dt.date(2026, 2, 28), 2, 2, 1, 2, 3.0),  # 30 January is within 30 days of both month-ends
        (dt.date(2026, 3, 31), 2, 1, 2, 0, 3.05),  # 1 March is the day before the window
        (dt.date(2026, 4, 30), 2, 1, 2, 0, 3.05),
    ]
    assert (got[0].arpu, got[2].arpu, got[2].activation_pct) == (0.0, 1.53, 50.0)


def test_forecast_from_a_triangle(spark):
    month = lambda m: dt.date(2026, m, 1)
    users = spark.createDataFrame([(1, month(1), "a"), (2, month(1), None), (3, month(2), "a"), (4, month(3), "a"), (5, month(3), "a")], "user_key long, cohort_start date, channel string")
    paid = rows(
        spark, "investments",
        deposit(1, 1, day(1, 2), 10.0), deposit(2, 2, day(2, 2), 10.0), deposit(3, 1, day(3, 2), 20.0),
        deposit(4, 3, day(2, 2), 10.0), deposit(5, 3, day(3, 2), 30.0), deposit(6, 4, day(3, 2), 4.0), deposit(7, 5, day(4, 2), 99.0),
    )
    got = forecast.ltv_forecast_by_cohort(users, paid, month(1), dt.date(2026, 3, 31), months=3).collect()
    # From month 0 to 1 revenue grew from 20 to 60, and from month 1 to 2 from 20 to 40.
    assert [tuple(r) for r in got] == [("2026-01", None, 1, 2, 10.0, 10.0), ("2026-01", "a", 1, 2, 30.0, 30.0), ("2026-02", "a", 1, 1, 40.0, 80.0), ("2026-03", "a", 2, 0, 2.0, 12.0)]
    none = forecast.ltv_forecast_by_cohort(users, paid.where("txn_id = 6"), month(1), dt.date(2026, 3, 31), months=3).collect()
    assert [r.forecast_per_user for r in none] == [0.0, 0.0, None, None]
