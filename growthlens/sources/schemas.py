"""Declared schemas of the input tables; tables are never read with inferred types."""

from __future__ import annotations

from pyspark.sql import types as T

APP_USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("city_tier", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("kyc_status", T.StringType()),
        T.StructField("first_investment", T.StringType()),
        T.StructField("investment_amount", T.DoubleType()),
        T.StructField("referral_status", T.StringType()),
        T.StructField("session_count", T.LongType()),
        T.StructField("last_active_date", T.DateType()),
        T.StructField("retention_days", T.IntegerType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("churn_status", T.StringType()),
    ]
)

USER_PROFILES = T.StructType(
    [
        T.StructField("user_key", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("signup_ts", T.TimestampType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("referrer_key", T.LongType()),
        T.StructField("install_referrer", T.StringType()),
    ]
)

APP_SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("user_key", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("device", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("duration_s", T.IntegerType()),
        T.StructField("screens", T.IntegerType()),
    ]
)

KYC_CHECKS = T.StructType(
    [
        T.StructField("check_id", T.LongType()),
        T.StructField("user_key", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

INVESTMENTS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("user_key", T.LongType()),
        T.StructField("txn_ts", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount_inr", T.DoubleType()),
        T.StructField("fee_inr", T.DoubleType()),
    ]
)

REFERRAL_INVITES = T.StructType(
    [
        T.StructField("invite_id", T.LongType()),
        T.StructField("inviter_key", T.LongType()),
        T.StructField("invitee_key", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("accepted_at", T.TimestampType()),
        T.StructField("medium", T.StringType()),
    ]
)

CHANNEL_BUDGETS = T.StructType(
    [
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("monthly_spend", T.LongType()),
    ]
)

SCHEMAS = {
    "app_users": APP_USERS,
    "user_profiles": USER_PROFILES,
    "app_sessions": APP_SESSIONS,
    "kyc_checks": KYC_CHECKS,
    "investments": INVESTMENTS,
    "referral_invites": REFERRAL_INVITES,
    "channel_budgets": CHANNEL_BUDGETS,
}
