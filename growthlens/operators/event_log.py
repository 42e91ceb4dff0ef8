"""One ordered log of everything that happened to each user."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.constants import KYC_EVENT_STATUSES, PERIOD_START
from growthlens.functions.labels import canonical_label, trimmed
from growthlens.operators.numbering import numbered
from growthlens.operators.sessions import signups, valid_sessions

#: Events of one instant stand in this order.
EVENT_TYPES = ("signup", "session", "kyc", "money", "invite")


def _events(rows: DataFrame, kind: str, ts: str, source: Column, status: Column | None = None, money: bool = False) -> DataFrame:
    none = F.lit(None).cast("string")
    return rows.select(
        "user_key",
        F.col(ts).alias("event_ts"),
        F.lit(kind).alias("event_type"),
        source.cast("long").alias("source_id"),
        (none if status is None else status).alias("status"),
        (F.col("kind") if money else none).alias("kind"),
        (F.col("amount_inr") if money else F.lit(None).cast("double")).alias("amount_inr"),
    )


def user_event_log(
    profiles: DataFrame, sessions: DataFrame, checks: DataFrame, investments: DataFrame, invites: DataFrame, start: _dt.date = PERIOD_START
) -> DataFrame:
    """Signups, sessions, identity checks, money movements and invites, numbered per user in order of time.

    Repeated rows count once. Sessions are those of the clean sessions table;
    an invite belongs to its inviter. Users without a profile are kept. A user
    with very many events is numbered by many tasks.
    """
    joined = signups(profiles).where("signup_ts IS NOT NULL")
    log = [
        _events(joined, "signup", "signup_ts", F.lit(None)),
        _events(valid_sessions(sessions, start, columns=("user_key",)), "session", "started_at", F.col("session_id")),
        _events(checks.select("check_id", "user_key", "event_ts", "status").distinct(), "kyc", "event_ts", F.col("check_id"), canonical_label(F.col("status"), KYC_EVENT_STATUSES, collapse=False)),
        _events(investments.select("txn_id", "user_key", "txn_ts", "status", "kind", "amount_inr").distinct(), "money", "txn_ts", F.col("txn_id"), F.lower(trimmed(F.col("status"))), money=True),
        _events(invites.select("invite_id", F.col("inviter_key").alias("user_key"), "sent_at").distinct(), "invite", "sent_at", F.col("invite_id")),
    ]
    merged = log[0].union(log[1]).union(log[2]).union(log[3]).union(log[4])
    place = F.array_position(F.array(*map(F.lit, EVENT_TYPES)), F.col("event_type"))
    return numbered(merged, ["user_key"], [F.col("event_ts"), place, F.col("source_id")], "event_no").select(
        "user_key", "event_no", "event_ts", "event_type", "source_id", "status", "kind", "amount_inr"
    )


USER_EVENT_LOG_SQL = """
WITH first_delivery AS (
  SELECT session_id, min(ingested_at) AS ingested_at, arg_min(user_key, ingested_at) AS user_key,
         arg_min(started_at, ingested_at) AS started_at
  FROM app_sessions GROUP BY session_id),
events AS (
  SELECT user_key, min(signup_ts) AS event_ts, 'signup' AS event_type, 1 AS place, CAST(NULL AS BIGINT) AS source_id,
         CAST(NULL AS VARCHAR) AS status, CAST(NULL AS VARCHAR) AS kind, CAST(NULL AS DOUBLE) AS amount_inr
  FROM user_profiles GROUP BY user_key HAVING min(signup_ts) IS NOT NULL
  UNION ALL
  SELECT user_key, started_at, 'session', 2, session_id, NULL, NULL, NULL FROM first_delivery
  WHERE started_at <= ingested_at AND started_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  UNION ALL
  SELECT DISTINCT user_key, event_ts, 'kyc', 3, check_id,
         CASE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g'))
           WHEN 'in progress' THEN 'In Progress' WHEN 'verified' THEN 'Verified' WHEN 'rejected' THEN 'Rejected' END, NULL, NULL
  FROM kyc_checks
  UNION ALL
  SELECT DISTINCT user_key, txn_ts, 'money', 4, txn_id, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')), kind, amount_inr
  FROM investments
  UNION ALL
  SELECT DISTINCT inviter_key, sent_at, 'invite', 5, invite_id, NULL, NULL, NULL FROM referral_invites)
SELECT user_key, row_number() OVER (PARTITION BY user_key ORDER BY event_ts, place, source_id) AS event_no,
       event_ts, event_type, source_id, status, kind, amount_inr
FROM events
"""
