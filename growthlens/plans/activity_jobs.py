"""Jobs over the raw logs: sessions, profiles, identity checks, money movements and invites.

Each job takes (spark, root), reads the tables it needs under root and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators import campaigns, drivers, forecast, habits, identity, money, profiles, referrals, referrer_value, sessions, stalled
from growthlens.sources import tables


def _channels(spark: SparkSession, root: str) -> DataFrame:
    return profiles.cleaned_current_profiles(tables.user_profiles(spark, root)).select("user_key", "channel")


def _cohort_users_with_channel(spark: SparkSession, root: str) -> DataFrame:
    """Users with a signup, with their cleaned current channel."""
    users = sessions.cohort_users(tables.user_profiles(spark, root))
    return users.join(_channels(spark, root), "user_key", "left")


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return sessions.daily_active_users(spark, tables.app_sessions(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return sessions.approx_daily_active_users(spark, tables.app_sessions(spark, root))


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    return sessions.rolling_active_users(spark, tables.app_sessions(spark, root))


def cohort_retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    return sessions.cohort_retention_matrix(
        spark, tables.user_profiles(spark, root), tables.app_sessions(spark, root)
    )


def day_n_retention(spark: SparkSession, root: str) -> DataFrame:
    return sessions.day_n_retention(tables.user_profiles(spark, root), tables.app_sessions(spark, root))


def growth_accounting(spark: SparkSession, root: str) -> DataFrame:
    return sessions.growth_accounting(spark, tables.user_profiles(spark, root), tables.app_sessions(spark, root))


def retention_by_activity_band(spark: SparkSession, root: str) -> DataFrame:
    return sessions.retention_by_activity_band(tables.user_profiles(spark, root), tables.app_sessions(spark, root))


def activity_churn_by_channel(spark: SparkSession, root: str) -> DataFrame:
    p = tables.user_profiles(spark, root)
    return sessions.activity_churn_by_channel(
        profiles.cleaned_current_profiles(p), p, tables.app_sessions(spark, root)
    )


def top_users_by_sessions(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return sessions.top_users_by_sessions(tables.app_sessions(spark, root), k)


def app_version_adoption(spark: SparkSession, root: str) -> DataFrame:
    return sessions.app_version_adoption(tables.app_sessions(spark, root))


def sessions_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessions_quality_report(tables.app_sessions(spark, root), tables.user_profiles(spark, root))


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sessions.approx_session_duration_quantiles(tables.app_sessions(spark, root))


def ingestion_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sessions.ingestion_lag_quantiles(tables.app_sessions(spark, root))


def current_profiles_table(spark: SparkSession, root: str) -> DataFrame:
    """The current profile of every user, unwritten."""
    return profiles.current_profiles(tables.user_profiles(spark, root))


def profile_history_table(spark: SparkSession, root: str) -> DataFrame:
    """The versioned profile history, unwritten."""
    return profiles.profile_history(tables.user_profiles(spark, root))


def kyc_status_current_table(spark: SparkSession, root: str) -> DataFrame:
    """Each user's current identity-check status, computed in one batch."""
    return identity.kyc_status_current(tables.kyc_checks(spark, root))


def kyc_funnel_timing(spark: SparkSession, root: str) -> DataFrame:
    users = _cohort_users_with_channel(spark, root).select("user_key", "signup_ts", "channel")
    return identity.kyc_funnel_timing(users, identity.kyc_status_current(tables.kyc_checks(spark, root)))


def first_investments(spark: SparkSession, root: str) -> DataFrame:
    return money.first_investments(
        tables.investments(spark, root), identity.kyc_status_current(tables.kyc_checks(spark, root))
    )


def time_to_first_investment(spark: SparkSession, root: str) -> DataFrame:
    users = _cohort_users_with_channel(spark, root).select("user_key", "signup_ts", "channel")
    return money.time_to_first_investment(users, tables.investments(spark, root))


def monthly_revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return money.monthly_revenue_by_channel(tables.investments(spark, root), _channels(spark, root))


def cumulative_ltv_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    users = sessions.cohort_users(tables.user_profiles(spark, root))
    return money.cumulative_ltv_by_cohort(users, tables.investments(spark, root))


def monthly_cac_by_channel(spark: SparkSession, root: str) -> DataFrame:
    users = _cohort_users_with_channel(spark, root).select("user_key", "signup_date", "channel")
    return money.monthly_cac_by_channel(spark, users, tables.channel_budgets(spark, root))


def referral_funnel(spark: SparkSession, root: str) -> DataFrame:
    verified = identity.verified_users(tables.kyc_checks(spark, root))
    investors = money.first_deposits(tables.investments(spark, root)).select("user_key")
    return referrals.referral_funnel(tables.referral_invites(spark, root), verified, investors)


def viral_coefficient(spark: SparkSession, root: str) -> DataFrame:
    users = sessions.cohort_users(tables.user_profiles(spark, root))
    return referrals.viral_coefficient(users, tables.referral_invites(spark, root))


def referral_chain_depth(spark: SparkSession, root: str) -> DataFrame:
    return referrals.referral_chain_depth(tables.referral_invites(spark, root))


def referral_tree_sizes(spark: SparkSession, root: str) -> DataFrame:
    return referrals.referral_tree_sizes(referrals.referral_chain_depth(tables.referral_invites(spark, root)))


def snapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    from growthlens.operators import snapshot

    return snapshot.reconcile_snapshot(
        tables.app_users(spark, root), tables.user_profiles(spark, root), tables.app_sessions(spark, root)
    )


def channel_payback(spark: SparkSession, root: str) -> DataFrame:
    users = _cohort_users_with_channel(spark, root).select("user_key", "signup_date", "channel")
    return money.channel_payback(spark, users, tables.investments(spark, root), tables.channel_budgets(spark, root))


def kyc_rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    return identity.kyc_rejection_reasons(tables.kyc_checks(spark, root))


def kyc_recovery_by_document(spark: SparkSession, root: str) -> DataFrame:
    return identity.kyc_recovery_by_document(tables.kyc_checks(spark, root))


def engagement_by_version(spark: SparkSession, root: str) -> DataFrame:
    return sessions.engagement_by_version(tables.app_sessions(spark, root))


def weekly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return sessions.weekly_cohort_retention(tables.user_profiles(spark, root), tables.app_sessions(spark, root))


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.campaign_performance(tables.user_profiles(spark, root), tables.kyc_checks(spark, root), tables.investments(spark, root))


def ltv_forecast_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return forecast.ltv_forecast_by_cohort(_cohort_users_with_channel(spark, root), tables.investments(spark, root))


def conversion_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return drivers.conversion_change_drivers(_cohort_users_with_channel(spark, root), tables.investments(spark, root))


def referrer_revenue(spark: SparkSession, root: str) -> DataFrame:
    """What each referrer's invitations brought in, directly and through later generations."""
    return referrer_value.referrer_value(referral_chain_depth(spark, root), tables.investments(spark, root))


def saving_streaks(spark: SparkSession, root: str) -> DataFrame:
    return habits.saving_streaks(tables.investments(spark, root))


def stalled_users_table(spark: SparkSession, root: str) -> DataFrame:
    """The users who have not invested yet, unwritten."""
    names = ("kyc_checks", "investments", "app_sessions")
    return stalled.stalled_users(_cohort_users_with_channel(spark, root), *(tables.read_table(spark, root, n) for n in names))
