"""Headline KPIs of the per-user snapshot.

Every function takes a snapshot DataFrame with the 16 snapshot columns and
returns a lazy DataFrame. Every row counts, repeated rows included, and label
tests compare the exact stored text. Rates are percentages rounded half away
from zero from the exact quotient; money is summed exactly in cents.

Scalar KPIs are single global aggregates, so each is one scan with a partial
aggregate per task and a one-row final merge. Grouped KPIs group by a label
column with only a handful of distinct values; partial aggregation leaves one
row per group per task before the shuffle, so a channel holding a third of
all users costs no more than any other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.constants import CAC_WINDOW_MONTHS, DAYS_PER_MONTH, GROSS_MARGIN, REF_DATE
from growthlens.functions.dates import year_month
from growthlens.functions.exact import pct, ratio_round
from growthlens.operators.measures import (
    arpu_of,
    count_where,
    is_active,
    is_churned,
    is_investor,
    is_verified,
    ltv_of,
    ltv_parts,
    revenue_cents,
    rows,
    seen_within,
    started_kyc,
)


def total_users(u: DataFrame) -> DataFrame:
    """Number of snapshot rows."""
    return u.agg(rows().alias("total_users"))


def new_users_by_month(u: DataFrame) -> DataFrame:
    """Signups per calendar month of signup_date (yyyy-MM), ascending."""
    return (
        u.groupBy(year_month(F.col("signup_date")).alias("signup_month"))
        .agg(rows().alias("new_users"))
        .orderBy("signup_month")
    )


def _active_within(u: DataFrame, ref_date: _dt.date, days: int, name: str) -> DataFrame:
    """Rows last active in the days-long window ending at ref_date.

    The window is a plain filter, so its bounds reach the Parquet scan and
    row groups outside the window are skipped.
    """
    return u.filter(seen_within(ref_date, days)).agg(rows().alias(name))


def dau(u: DataFrame, ref_date: _dt.date = REF_DATE) -> DataFrame:
    """Rows whose last active date is ref_date (the last-active proxy of DAU)."""
    return _active_within(u, ref_date, 1, "dau")


def wau(u: DataFrame, ref_date: _dt.date = REF_DATE) -> DataFrame:
    """Rows last active in the 7 days ending at ref_date."""
    return _active_within(u, ref_date, 7, "wau")


def mau(u: DataFrame, ref_date: _dt.date = REF_DATE) -> DataFrame:
    """Rows last active in the 30 days ending at ref_date."""
    return _active_within(u, ref_date, 30, "mau")


def dau_mau_stickiness(u: DataFrame, ref_date: _dt.date = REF_DATE) -> DataFrame:
    """DAU over MAU as an unrounded fraction, from one filtered scan; null when MAU is 0."""
    monthly = u.filter(seen_within(ref_date, 30))
    d = count_where(F.col("last_active_date") == F.lit(ref_date))
    return monthly.agg(F.try_divide(d.cast("double"), rows()).alias("dau_mau_stickiness"))


def activation_rate(u: DataFrame) -> DataFrame:
    """Verified identity checks as a percentage of all signups."""
    return u.agg(pct(count_where(is_verified()), rows()).alias("activation_rate_pct"))


def conversion_rate(u: DataFrame) -> DataFrame:
    """First investments as a percentage of all signups."""
    return u.agg(pct(count_where(is_investor()), rows()).alias("conversion_rate_pct"))


def kyc_completion_rate(u: DataFrame) -> DataFrame:
    """Verified as a percentage of users who started the identity check."""
    return u.agg(
        pct(count_where(is_verified()), count_where(started_kyc())).alias("kyc_completion_rate_pct")
    )


def first_investment_rate(u: DataFrame) -> DataFrame:
    """Investors among Verified users as a percentage of Verified users."""
    return u.agg(
        pct(count_where(is_verified() & is_investor()), count_where(is_verified())).alias(
            "first_investment_rate_pct"
        )
    )


def arpu(u: DataFrame) -> DataFrame:
    """Exact revenue total over all rows (null revenue stays in the denominator)."""
    return u.agg(arpu_of(revenue_cents(), rows()).alias("arpu"))


def arppu(u: DataFrame) -> DataFrame:
    """Revenue per paying user, paying meaning first_investment is Yes."""
    return u.agg(arpu_of(revenue_cents(is_investor()), count_where(is_investor())).alias("arppu"))


def estimated_ltv(
    u: DataFrame, margin: float = GROSS_MARGIN, days_per_month: int = DAYS_PER_MONTH
) -> DataFrame:
    """ARPU x mean lifespan in months x margin: a product of means, rounded once."""
    p = ltv_parts()
    return u.agg(*[v.alias(k) for k, v in p.items()]).select(
        ltv_of(F.col("_rev_cents"), F.col("_n"), F.col("_ret_sum"), F.col("_ret_n"), margin, days_per_month).alias(
            "estimated_ltv"
        )
    )


def signups_by_channel(u: DataFrame) -> DataFrame:
    """Rows per exact acquisition_channel text."""
    return u.groupBy("acquisition_channel").agg(rows().alias("signups"))


def cac_by_channel(u: DataFrame, spend: DataFrame, months: int = CAC_WINDOW_MONTHS) -> DataFrame:
    """Monthly spend over average monthly signups, for channels present in both tables.

    The users are aggregated to one row per channel before the join, so the
    join sees two tiny relations whatever the size of the snapshot; the
    planner broadcasts them by their measured size.
    """
    joined = signups_by_channel(u).join(spend, "acquisition_channel", "inner")
    return joined.select(
        "acquisition_channel",
        ratio_round(F.col("monthly_spend") * months, F.col("signups"), 0).alias("cac_inr"),
    ).orderBy("cac_inr", "acquisition_channel")


def retention_rate(u: DataFrame) -> DataFrame:
    """Rows labelled Active as a percentage of all rows."""
    return u.agg(pct(count_where(is_active()), rows()).alias("retention_rate_pct"))


def cohort_retention(u: DataFrame) -> DataFrame:
    """Retention per signup-month cohort at the snapshot, one number per cohort."""
    return (
        u.groupBy(year_month(F.col("signup_date")).alias("signup_month"))
        .agg(rows().alias("cohort_size"), count_where(is_active()).alias("_active"))
        .select(
            "signup_month",
            "cohort_size",
            pct(F.col("_active"), F.col("cohort_size")).alias("retention_rate_pct"),
        )
        .orderBy("signup_month")
    )


def churn_rate(u: DataFrame) -> DataFrame:
    """Rows labelled Churned as a percentage of all rows, counted directly."""
    return u.agg(pct(count_where(is_churned()), rows()).alias("churn_rate_pct"))


def churn_by_channel(u: DataFrame) -> DataFrame:
    """Churn rate per exact channel text, worst first."""
    return (
        u.groupBy("acquisition_channel")
        .agg(rows().alias("users"), count_where(is_churned()).alias("_churned"))
        .select(
            "acquisition_channel",
            "users",
            pct(F.col("_churned"), F.col("users")).alias("churn_rate_pct"),
        )
        .orderBy(F.desc("churn_rate_pct"), F.asc("acquisition_channel"))
    )


def referral_rate(u: DataFrame) -> DataFrame:
    """Rows that referred others as a percentage of all rows."""
    return u.agg(
        pct(count_where(F.col("referral_status") == "Referred Others"), rows()).alias("referral_rate_pct")
    )


def funnel_counts(u: DataFrame) -> DataFrame:
    """Per-channel signups, verified, invested and retained counts (stages are not nested)."""
    return u.groupBy("acquisition_channel").agg(
        rows().alias("signups"),
        count_where(is_verified()).alias("kyc_verified"),
        count_where(is_investor()).alias("invested"),
        count_where(is_active()).alias("retained"),
    )


def funnel_by_channel(u: DataFrame) -> DataFrame:
    """Funnel counts and 1-decimal rates per channel, best conversion first."""
    return _funnel_rates(funnel_counts(u)).orderBy(F.desc("conversion_pct"), F.asc("acquisition_channel"))


def _funnel_rates(counts: DataFrame) -> DataFrame:
    s = F.col("signups")
    return counts.select(
        "acquisition_channel",
        "signups",
        "kyc_verified",
        "invested",
        "retained",
        pct(F.col("kyc_verified"), s, 1).alias("activation_pct"),
        pct(F.col("invested"), s, 1).alias("conversion_pct"),
        pct(F.col("retained"), s, 1).alias("retention_pct"),
    )
