"""The referral forest against a direct walk of parents, on made-up invites with cycles and repeats."""

from __future__ import annotations

import datetime as dt

from growthlens.operators import referrals

T0 = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)


def invites_df(spark, rows):
    return spark.createDataFrame(
        rows, "invite_id long, inviter_key long, invitee_key long, sent_at timestamp, accepted_at timestamp, medium string"
    )


def walk(rows):
    once = {r[0]: r for r in rows}
    best = {}
    for iid, inviter, invitee, _, acc, _ in once.values():
        if invitee is None or invitee == inviter:
            continue
        key = (acc is None, acc or T0, iid)
        if invitee not in best or key < best[invitee][0]:
            best[invitee] = (key, inviter)
    parent = {k: v[1] for k, v in best.items()}
    users = {r[1] for r in once.values()} | {r[2] for r in once.values() if r[2] is not None}
    out = {}
    for u in users:
        seen, cur, d = set(), u, 0
        while cur in parent and cur not in seen:
            seen.add(cur)
            cur, d = parent[cur], d + 1
        out[u] = (parent.get(u), None, None) if cur in parent else (parent.get(u), cur, d)
    return out


def test_chain_depth_matches_walk(spark):
    h = dt.timedelta(hours=1)
    rows = [
        (1, 10, 11, T0, T0 + h, "sms"),
        (2, 11, 12, T0, T0 + 2 * h, "sms"),
        (3, 12, 13, T0, T0 + 3 * h, None),
        (3, 12, 13, T0, T0 + 3 * h, None),  # repeated delivery of invite 3
        (4, 13, 14, T0, T0 + 4 * h, "email"),
        (5, 99, 14, T0, T0 + 9 * h, "email"),  # a later second claim on user 14
        (6, 20, 20, T0, T0, "sms"),  # self-invite
        (7, 30, 31, T0, T0 + h, "sms"),  # a cycle 30 -> 31 -> 30 with a tail 32
        (8, 31, 30, T0, T0 + 2 * h, "sms"),
        (9, 31, 32, T0, T0 + 3 * h, "sms"),
        (10, 40, None, T0, None, "sms"),  # unanswered invite
    ]
    rows += [(100 + i, 200 + i, 201 + i, T0, T0 + i * h, "copy_link") for i in range(40)]
    got = {r["user_key"]: (r["parent_key"], r["root_key"], r["depth"]) for r in referrals.referral_chain_depth(invites_df(spark, rows)).collect()}
    assert got == walk(rows)
    assert got[240] == (239, 200, 40)
    assert got[30][1] is None and got[32][1] is None and got[20] == (None, 20, 0)


def test_tree_sizes(spark):
    h = dt.timedelta(hours=1)
    rows = [(1, 1, 2, T0, T0 + h, "sms"), (2, 1, 3, T0, T0 + h, "sms"), (3, 3, 4, T0, T0 + h, "sms"), (4, 5, 5, T0, T0, "sms")]
    chain = referrals.referral_chain_depth(invites_df(spark, rows))
    got = [tuple(r) for r in referrals.referral_tree_sizes(chain).collect()]
    assert got == [(1, 2, 3, 2)]
