"""Jobs over the exported per-user snapshot: read the tables under a root folder, run one operator.

Each job takes (spark, root) and returns a lazy DataFrame; parameters default
to the dashboard's standard reference dates and business assumptions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from growthlens.constants import AS_OF, REF_DATE
from growthlens.operators import enrich, kpis, profile, reports
from growthlens.sources import tables


def _users(spark: SparkSession, root: str) -> DataFrame:
    return tables.app_users(spark, root)


def total_users(spark: SparkSession, root: str) -> DataFrame:
    return kpis.total_users(_users(spark, root))


def new_users_by_month(spark: SparkSession, root: str) -> DataFrame:
    return kpis.new_users_by_month(_users(spark, root))


def dau(spark: SparkSession, root: str, ref_date: _dt.date = REF_DATE) -> DataFrame:
    return kpis.dau(_users(spark, root), ref_date)


def wau(spark: SparkSession, root: str, ref_date: _dt.date = REF_DATE) -> DataFrame:
    return kpis.wau(_users(spark, root), ref_date)


def mau(spark: SparkSession, root: str, ref_date: _dt.date = REF_DATE) -> DataFrame:
    return kpis.mau(_users(spark, root), ref_date)


def dau_mau_stickiness(spark: SparkSession, root: str, ref_date: _dt.date = REF_DATE) -> DataFrame:
    return kpis.dau_mau_stickiness(_users(spark, root), ref_date)


def activation_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.activation_rate(_users(spark, root))


def conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.conversion_rate(_users(spark, root))


def kyc_completion_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kyc_completion_rate(_users(spark, root))


def first_investment_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.first_investment_rate(_users(spark, root))


def arpu(spark: SparkSession, root: str) -> DataFrame:
    return kpis.arpu(_users(spark, root))


def arppu(spark: SparkSession, root: str) -> DataFrame:
    return kpis.arppu(_users(spark, root))


def estimated_ltv(spark: SparkSession, root: str) -> DataFrame:
    return kpis.estimated_ltv(_users(spark, root))


def cac_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return kpis.cac_by_channel(_users(spark, root), tables.channel_budgets(spark, root))


def retention_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.retention_rate(_users(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return kpis.cohort_retention(_users(spark, root))


def churn_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.churn_rate(_users(spark, root))


def churn_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return kpis.churn_by_channel(_users(spark, root))


def referral_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.referral_rate(_users(spark, root))


def funnel_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return kpis.funnel_by_channel(_users(spark, root))


# The standard filter set of the dashboard's shared filter bar.
STANDARD_FILTERS = {
    "date_range": (_dt.date(2025, 10, 1), _dt.date(2026, 3, 31)),
    "channels": ("Organic", "Referral"),
    "city_tiers": ("Tier 1",),
    "age_groups": ("25-34", "35-44"),
    "devices": None,
    "kyc_statuses": None,
}


def filter_users(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    return reports.filter_users(_users(spark, root), **(STANDARD_FILTERS if filters is None else filters))


def overview_cards(spark: SparkSession, root: str, ref_date: _dt.date = REF_DATE) -> DataFrame:
    return reports.overview_cards(_users(spark, root), ref_date)


def funnel_dropoff(spark: SparkSession, root: str) -> DataFrame:
    return reports.funnel_dropoff(_users(spark, root))


def channel_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_breakdown(_users(spark, root))


def churn_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return reports.churn_by_segment(_users(spark, root))


def monetization_cards(spark: SparkSession, root: str) -> DataFrame:
    return reports.monetization_cards(_users(spark, root))


def ltv_vs_cac(spark: SparkSession, root: str) -> DataFrame:
    return reports.ltv_vs_cac(_users(spark, root), tables.channel_budgets(spark, root))


def cac_spread(spark: SparkSession, root: str) -> DataFrame:
    return reports.cac_spread(_users(spark, root), tables.channel_budgets(spark, root))


def retention_by_referral(spark: SparkSession, root: str) -> DataFrame:
    return reports.retention_by_referral(_users(spark, root))


def retention_by_session_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.retention_by_session_band(_users(spark, root))


def kpi_scorecard_table(spark: SparkSession, root: str, ref_date: _dt.date = REF_DATE) -> DataFrame:
    """The long-form headline KPI table, unwritten."""
    return reports.kpi_scorecard(_users(spark, root), tables.channel_budgets(spark, root), ref_date)


def derive_city_tier(spark: SparkSession, root: str) -> DataFrame:
    return enrich.derive_city_tier(_users(spark, root))


def propensity_score(spark: SparkSession, root: str) -> DataFrame:
    return enrich.propensity_score(_users(spark, root))


def stage_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    return enrich.stage_likelihoods(_users(spark, root))


def gate_investment(spark: SparkSession, root: str) -> DataFrame:
    return enrich.gate_investment(_users(spark, root))


def derive_referral_status(spark: SparkSession, root: str) -> DataFrame:
    return enrich.derive_referral_status(_users(spark, root), tables.referral_invites(spark, root))


def tenure_and_session_rate(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return enrich.tenure_and_session_rate(_users(spark, root), as_of)


def clamp_last_active(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return enrich.clamp_last_active(_users(spark, root), as_of)


def churn_label(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return enrich.churn_label(_users(spark, root), as_of)


def derive_retention_days(spark: SparkSession, root: str) -> DataFrame:
    return enrich.derive_retention_days(_users(spark, root))


def fee_revenue(spark: SparkSession, root: str) -> DataFrame:
    return enrich.fee_revenue(_users(spark, root))


def engaged_non_investors(spark: SparkSession, root: str) -> DataFrame:
    return enrich.engaged_non_investors(_users(spark, root))


def kyc_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.kyc_distribution(_users(spark, root))


def segment_mix(spark: SparkSession, root: str) -> DataFrame:
    return profile.segment_mix(_users(spark, root))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.dataset_profile(_users(spark, root))


def snapshot_audit(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return profile.snapshot_audit(_users(spark, root), as_of)


def segment_kpi_cube(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_kpi_cube(_users(spark, root))
