"""Conversion drivers, lifespans, referrer value, saving streaks and stalled users: against SQL, and on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from growthlens.operators import drivers, habits, lifespans, referrer_value, referrals
from growthlens.plans import activity_jobs, publish
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root
from tests.test_by_hand import day, rows
from tests.test_journeys import deposit

QUERIES = {
    "conversion_change_drivers": (activity_jobs.conversion_change_drivers, drivers.CONVERSION_CHANGE_DRIVERS_SQL),
    "lifespan_by_channel": (publish.lifespan_by_channel, lifespans.LIFESPAN_BY_CHANNEL_SQL),
    "referrer_value": (activity_jobs.referrer_revenue, referrer_value.REFERRER_VALUE_SQL),
    "saving_streaks": (activity_jobs.saving_streaks, habits.SAVING_STREAKS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, name, folder):
    job, sql = QUERIES[name]
    root = f"{data_root()}/{folder}"
    got = job(spark, root).collect()
    names, want = duckdb_rows(root, sql)
    assert got
    assert_same_rows(got, names, want)


def members(spark, *values):
    made = [(u, ts, ts.date().replace(day=1), channel) for u, ts, channel in values]
    return spark.createDataFrame(made, "user_key long, signup_ts timestamp, cohort_start date, channel string")


def test_drivers_add_up_to_the_change(spark):
    users = members(
        spark, *[(i, day(1, 1), "a") for i in range(4)], *[(i, day(2, 1), "a") for i in range(4, 6)], *[(i, day(2, 1), None) for i in range(6, 8)],
        (8, day(4, 1), "a"), (9, day(6, 1), "a"),
    )
    paid = rows(
        spark, "investments", deposit(1, 0, day(1, 31), 1.0), deposit(2, 1, day(1, 31, 13), 1.0), deposit(3, 4, day(2, 1), 1.0),
        deposit(4, 6, day(2, 2), 1.0), deposit(5, 7, day(1, 2), 1.0), deposit(6, 5, day(2, 2), 1.0, status="failed"),
    )
    got = drivers.conversion_change_drivers(users, paid, dt.date(2026, 1, 1), dt.date(2026, 6, 30)).collect()
    # January converts 1 of 4, as 13 hours past noon is too late; February 1 of 2 in each channel.
    assert [tuple(r) for r in got[:2]] == [("2026-02", None, 2, 1, 6.25, 0.0), ("2026-02", "a", 2, 1, 0.0, 18.75)]
    assert [(r.cohort_month, r.acquisition_channel, r.users, r.mix_effect_pp) for r in got[2:]] == [
        ("2026-03", None, 0, None), ("2026-03", "a", 0, None), ("2026-04", "a", 1, None), ("2026-05", "a", 0, None),
    ]


def snapshot(spark, *values):
    return spark.createDataFrame(values, "acquisition_channel string, retention_days int, churn_status string")


def test_lifespans_count_active_users_as_unfinished(spark):
    users = snapshot(
        spark, ("a", 10, "Churned"), ("a", 10, "Active"), ("a", 20, "Churned"), ("a", 30, "Active"), ("a", None, "Churned"), ("a", 5, None),
        (None, -3, "Churned"), (None, 4, "Churned"), ("b", 9, "Active"),
    )
    got = [tuple(r) for r in lifespans.lifespan_by_channel(users).collect()]
    assert got == [(None, 0, 2, 1, 0.5, 0.0), (None, 4, 1, 1, 0.0, 2.0), ("a", 10, 4, 1, 0.75, 10.0), ("a", 20, 2, 1, 0.375, 17.5)]
    assert lifespans.lifespan_by_channel(users.limit(0)).count() == 0


def test_referrer_value_on_long_chains(spark):
    """A chain of 11 users, a random forest, a cycle with a user below it: against a walk up from every user."""
    rng = random.Random(5)
    parent = {i: i - 1 for i in range(1, 11)} | {i: rng.randrange(11, i) for i in range(12, 60)} | {60: 61, 61: 60, 62: 60}
    invite = lambda i, u, p: {"invite_id": i, "inviter_key": p, "invitee_key": u, "sent_at": day(1, 1), "accepted_at": day(1, 2)}
    invites = rows(spark, "referral_invites", *[invite(u, u, p) for u, p in parent.items()])
    fee = {u: rng.randrange(1, 500) for u in range(0, 63, 2)}
    paid = rows(spark, "investments", *[deposit(u, u, day(1, 3), f / 100) for u, f in fee.items()], deposit(99, 1, day(1, 3), None))
    want: dict[int, list[int]] = {}
    for user in range(60):
        at, steps = user, 0
        while at in parent:
            at, steps = parent[at], steps + 1
            sums = want.setdefault(at, [0, 0, 0, 0])
            for k, v in enumerate([steps == 1, 1, (steps == 1) * fee.get(user, 0), fee.get(user, 0)]):
                sums[k] += v
    got = referrer_value.referrer_value(referrals.referral_chain_depth(invites), paid).collect()
    assert {r.user_key: [r.direct_invitees, r.descendants, round(r.direct_revenue * 100), round(r.total_revenue * 100)] for r in got} == want
    assert referrer_value.referrer_value(referrals.referral_chain_depth(invites.limit(0)), paid).count() == 0


def test_streaks_cross_the_year_and_break_on_a_gap(spark):
    december = dt.datetime(2025, 12, 31, 23, 59, tzinfo=dt.timezone.utc)
    paid = rows(
        spark, "investments",
        deposit(1, 1, december, None), deposit(2, 1, day(1, 1, 0), None, "auto_save"), deposit(2, 1, day(1, 1, 0), None, "auto_save"), deposit(3, 1, day(1, 2), None, status=" SUCCESS "),
        deposit(4, 1, day(2, 1), None, "withdrawal"), deposit(5, 1, day(2, 1), None, status="failed"), {**deposit(6, 1, day(2, 1), None), "amount_inr": 0.0},
        deposit(7, 1, day(6, 1), None), deposit(8, 2, day(7, 1), None),
    )
    got = habits.saving_streaks(paid).orderBy("user_key", "streak_no").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, "2025-12", "2026-01", 2, 3, 30.0, False), (1, 2, "2026-06", "2026-06", 1, 1, 10.0, True), (2, 1, "2026-07", "2026-07", 1, 1, 10.0, False),
    ]
