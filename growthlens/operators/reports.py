"""Datasets behind the four dashboard pages, built from the KPI measures.

The dashboard applies six shared filters to the snapshot before any KPI
(filter_users), then draws cards, funnels and channel tables. Each dataset
is one aggregation over the filtered rows; windows are used only on the few
aggregated rows, never on user rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.constants import (
    CAC_WINDOW_MONTHS,
    DAYS_PER_MONTH,
    GROSS_MARGIN,
    REF_DATE,
    SESSION_BAND_EDGES,
)
from growthlens.functions.exact import pct, ratio_round, ratio_round_wide
from growthlens.operators import kpis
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


def filter_users(
    u: DataFrame,
    date_range: tuple[_dt.date, _dt.date] | None = None,
    channels: Iterable[str] | None = None,
    city_tiers: Iterable[str] | None = None,
    devices: Iterable[str] | None = None,
    age_groups: Iterable[str] | None = None,
    kyc_statuses: Iterable[str] | None = None,
    date_column: str = "signup_date",
) -> DataFrame:
    """The dashboard's six shared filters: AND across filters, OR within one.

    An unset filter keeps every row; a set filter drops rows whose column is
    null. Values compare as exact text. The predicate is one conjunction of
    range and IN tests, so it is pushed into the Parquet scan.
    """
    cond: Column = F.lit(True)
    if date_range is not None:
        lo, hi = date_range
        cond = cond & F.col(date_column).between(F.lit(lo), F.lit(hi))
    for column, values in (
        ("acquisition_channel", channels),
        ("city_tier", city_tiers),
        ("device", devices),
        ("age_group", age_groups),
        ("kyc_status", kyc_statuses),
    ):
        if values is not None:
            cond = cond & F.col(column).isin(*list(values))
    return u.filter(F.coalesce(cond, F.lit(False)))


def overview_cards(u: DataFrame, ref_date: _dt.date = REF_DATE) -> DataFrame:
    """Total users, MAU, activation, conversion, retention and ARPU in one scan."""
    n = rows()
    return u.agg(
        n.alias("total_users"),
        count_where(seen_within(ref_date, 30)).alias("mau"),
        pct(count_where(is_verified()), n).alias("activation_rate_pct"),
        pct(count_where(is_investor()), n).alias("conversion_rate_pct"),
        pct(count_where(is_active()), n).alias("retention_rate_pct"),
        arpu_of(revenue_cents(), n).alias("arpu"),
    )


def funnel_dropoff(u: DataFrame) -> DataFrame:
    """Signup -> verified -> verified and invested, with users lost at each step."""
    counts = u.agg(
        rows().alias("s1"),
        count_where(is_verified()).alias("s2"),
        count_where(is_verified() & is_investor()).alias("s3"),
    )

    def step(i: int, name: str) -> Column:
        users = F.col(f"s{i}")
        prev = F.col(f"s{i - 1}") if i > 1 else None
        lost = (prev - users) if prev is not None else F.lit(None).cast("long")
        drop = pct(lost, prev) if prev is not None else F.lit(None).cast("double")
        return F.struct(
            F.lit(i).alias("step"),
            F.lit(name).alias("stage"),
            users.alias("users"),
            pct(users, F.col("s1")).alias("pct_of_signups"),
            lost.alias("lost_users"),
            drop.alias("dropoff_pct"),
        )

    return counts.select(
        F.inline(F.array(step(1, "signup"), step(2, "kyc_verified"), step(3, "invested")))
    )


def channel_breakdown(u: DataFrame) -> DataFrame:
    """The channel funnel plus share of signups and conversion against the worst channel."""
    counts = kpis.funnel_counts(u)

    def wide(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    everything = Window.partitionBy()
    worst = F.min(
        F.struct(
            F.try_divide(F.col("invested").cast("double"), F.col("signups")).alias("r"),
            F.col("invested").alias("i"),
            F.col("signups").alias("s"),
        )
    ).over(everything)
    enriched = counts.withColumn("_total", F.sum("signups").over(everything)).withColumn("_worst", worst)
    return enriched.select(
        "acquisition_channel",
        "signups",
        "kyc_verified",
        "invested",
        "retained",
        pct(F.col("kyc_verified"), F.col("signups"), 1).alias("activation_pct"),
        pct(F.col("invested"), F.col("signups"), 1).alias("conversion_pct"),
        pct(F.col("retained"), F.col("signups"), 1).alias("retention_pct"),
        pct(F.col("signups"), F.col("_total")).alias("signup_share_pct"),
        ratio_round_wide(wide("invested") * wide("_worst.s"), wide("signups") * wide("_worst.i")).alias(
            "conversion_vs_worst"
        ),
    ).orderBy(F.desc("conversion_pct"), F.asc("acquisition_channel"))


def churn_by_segment(u: DataFrame, dims: tuple[str | tuple[str, ...], ...] = ("acquisition_channel", "device")) -> DataFrame:
    """Churn rate per value of each dimension, the breakdowns side by side from one scan.

    A tuple of columns is one crossed dimension: its names and its values are
    joined by " x ", a null value being "none".
    """
    sets = [(d,) if isinstance(d, str) else tuple(d) for d in dims]
    columns = list(dict.fromkeys(c for s in sets for c in s))
    grouped = u.groupingSets([list(s) for s in sets], *columns).agg(
        F.grouping_id().alias("_gid"),
        rows().alias("users"),
        count_where(is_churned()).alias("_churned"),
    )
    dimension = F.lit(None).cast("string")
    segment = F.lit(None).cast("string")
    for s in sets:
        # A column that a grouping set leaves out sets its bit, the first column the highest.
        gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in s)
        value = F.col(s[0]).cast("string") if len(s) == 1 else F.concat_ws(" x ", *(F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in s))
        dimension = F.when(F.col("_gid") == gid, F.lit(" x ".join(s))).otherwise(dimension)
        segment = F.when(F.col("_gid") == gid, value).otherwise(segment)
    return grouped.select(
        dimension.alias("dimension"),
        segment.alias("segment"),
        "users",
        pct(F.col("_churned"), F.col("users")).alias("churn_rate_pct"),
    ).orderBy("dimension", "segment")


def monetization_cards(
    u: DataFrame, margin: float = GROSS_MARGIN, days_per_month: int = DAYS_PER_MONTH
) -> DataFrame:
    """ARPPU and estimated lifetime value in one scan."""
    parts = ltv_parts()
    return u.agg(
        revenue_cents(is_investor()).alias("_paid_cents"),
        count_where(is_investor()).alias("_payers"),
        *[v.alias(k) for k, v in parts.items()],
    ).select(
        arpu_of(F.col("_paid_cents"), F.col("_payers")).alias("arppu"),
        ltv_of(F.col("_rev_cents"), F.col("_n"), F.col("_ret_sum"), F.col("_ret_n"), margin, days_per_month).alias(
            "estimated_ltv"
        ),
    )


def ltv_vs_cac(
    u: DataFrame,
    spend: DataFrame,
    months: int = CAC_WINDOW_MONTHS,
    margin: float = GROSS_MARGIN,
    days_per_month: int = DAYS_PER_MONTH,
    acquired: DataFrame | None = None,
) -> DataFrame:
    """Per-channel lifetime value (over the channel's own rows) against its acquisition cost.

    acquired holds all users that the spending of these months brought in,
    where u is only a part of them.
    """
    parts = ltv_parts()
    per_channel = u.groupBy("acquisition_channel").agg(*[v.alias(k) for k, v in parts.items()])
    joined = per_channel.join(spend, "acquisition_channel", "inner").withColumn("_signups", F.col("_n"))
    if acquired is not None:
        signups = kpis.signups_by_channel(acquired).select("acquisition_channel", F.col("signups").alias("_signups"))
        joined = joined.drop("_signups").join(signups, "acquisition_channel")
    ltv = ltv_of(F.col("_rev_cents"), F.col("_n"), F.col("_ret_sum"), F.col("_ret_n"), margin, days_per_month)
    cac = ratio_round(F.col("monthly_spend") * months, F.col("_signups"), 0)
    return (
        joined.select("acquisition_channel", ltv.alias("estimated_ltv"), cac.alias("cac_inr"))
        .select(
            "acquisition_channel",
            "estimated_ltv",
            "cac_inr",
            F.when(F.col("cac_inr") != 0, F.col("estimated_ltv") / F.col("cac_inr")).alias("ltv_cac_ratio"),
            (F.col("estimated_ltv") > F.col("cac_inr")).alias("profitable"),
        )
        .orderBy("acquisition_channel")
    )


def cac_spread(u: DataFrame, spend: DataFrame, months: int = CAC_WINDOW_MONTHS) -> DataFrame:
    """Cheapest and costliest channel by CAC and how many times costlier; ties by channel name."""
    cac = kpis.cac_by_channel(u, spend, months)
    lo = F.min(F.struct(F.col("cac_inr").alias("v"), F.col("acquisition_channel").alias("c")))
    hi = F.min(F.struct((-F.col("cac_inr")).alias("v"), F.col("acquisition_channel").alias("c")))
    return cac.agg(lo.alias("_lo"), hi.alias("_hi")).select(
        F.col("_lo.c").alias("cheapest_channel"),
        F.col("_lo.v").alias("min_cac"),
        F.col("_hi.c").alias("costliest_channel"),
        (-F.col("_hi.v")).alias("max_cac"),
        F.when(F.col("_lo.v") != 0, -F.col("_hi.v") / F.col("_lo.v")).alias("cac_multiple"),
    )


def retention_by_referral(u: DataFrame) -> DataFrame:
    """Retention per referral status against the platform average, as point lift."""
    everything = Window.partitionBy()
    g = u.groupBy("referral_status").agg(rows().alias("users"), count_where(is_active()).alias("_active"))
    g = g.withColumn("_all", F.sum("users").over(everything)).withColumn(
        "_all_active", F.sum("_active").over(everything)
    )
    out = g.select(
        "referral_status",
        "users",
        pct(F.col("_active"), F.col("users")).alias("retention_rate_pct"),
        pct(F.col("_all_active"), F.col("_all")).alias("overall_pct"),
    )
    return out.withColumn("lift_pts", F.round(F.col("retention_rate_pct") - F.col("overall_pct"), 2)).orderBy(
        "referral_status"
    )


def session_band(col: Column, edges: tuple[int, int] = SESSION_BAND_EDGES) -> Column:
    """'<lo', 'lo-(hi-1)' or 'hi+' for a session count; null stays null."""
    lo, hi = edges
    return (
        F.when(col < lo, F.lit(f"<{lo}"))
        .when(col < hi, F.lit(f"{lo}-{hi - 1}"))
        .when(col >= hi, F.lit(f"{hi}+"))
    )


def retention_by_session_band(u: DataFrame, edges: tuple[int, int] = SESSION_BAND_EDGES) -> DataFrame:
    """Retention by lifetime session band: the habit threshold."""
    return (
        u.groupBy(session_band(F.col("session_count"), edges).alias("session_band"))
        .agg(rows().alias("users"), count_where(is_active()).alias("_active"))
        .select("session_band", "users", pct(F.col("_active"), F.col("users")).alias("retention_rate_pct"))
        .orderBy("session_band")
    )


SCORECARD_KPIS = (
    "total_users",
    "mau",
    "activation_rate_pct",
    "conversion_rate_pct",
    "kyc_completion_rate_pct",
    "first_investment_rate_pct",
    "retention_rate_pct",
    "churn_rate_pct",
    "arpu",
    "arppu",
    "estimated_ltv",
    "referral_rate_pct",
    "cac_min_inr",
    "cac_max_inr",
)


def kpi_scorecard(
    u: DataFrame,
    spend: DataFrame,
    ref_date: _dt.date = REF_DATE,
    months: int = CAC_WINDOW_MONTHS,
    margin: float = GROSS_MARGIN,
    days_per_month: int = DAYS_PER_MONTH,
) -> DataFrame:
    """The headline KPI table in long form, one row per KPI.

    The twelve snapshot KPIs come from one aggregation; the CAC range comes
    from the per-channel counts. Both are single rows, crossed and unpivoted.
    """
    n = rows()
    parts = ltv_parts()
    scalars = u.agg(
        n.alias("total_users"),
        count_where(seen_within(ref_date, 30)).alias("mau"),
        pct(count_where(is_verified()), n).alias("activation_rate_pct"),
        pct(count_where(is_investor()), n).alias("conversion_rate_pct"),
        pct(count_where(is_verified()), count_where(started_kyc())).alias("kyc_completion_rate_pct"),
        pct(count_where(is_verified() & is_investor()), count_where(is_verified())).alias(
            "first_investment_rate_pct"
        ),
        pct(count_where(is_active()), n).alias("retention_rate_pct"),
        pct(count_where(is_churned()), n).alias("churn_rate_pct"),
        arpu_of(revenue_cents(), n).alias("arpu"),
        arpu_of(revenue_cents(is_investor()), count_where(is_investor())).alias("arppu"),
        pct(count_where(F.col("referral_status") == "Referred Others"), n).alias("referral_rate_pct"),
        *[v.alias(k) for k, v in parts.items()],
    ).withColumn(
        "estimated_ltv",
        ltv_of(F.col("_rev_cents"), F.col("_n"), F.col("_ret_sum"), F.col("_ret_n"), margin, days_per_month),
    )
    spread = cac_spread(u, spend, months).select(
        F.col("min_cac").alias("cac_min_inr"), F.col("max_cac").alias("cac_max_inr")
    )
    wide = scalars.crossJoin(spread)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("value"))
                    for k in SCORECARD_KPIS
                ]
            )
        )
    )


CUBE_DIMENSIONS = ("acquisition_channel", "device", "city_tier", "age_group")


def segment_kpi_cube(u: DataFrame, dims: tuple[str, ...] = CUBE_DIMENSIONS) -> DataFrame:
    """Core KPIs for every subset of the dimensions and every combination of their stored values.

    grouped_by names the dimensions of the subset, so a rolled-up column
    (null because it is outside the subset) is told apart from a stored null.
    One scan: the cube expands each row once per subset before the partial
    aggregation, so the shuffle carries only one row per group per task.
    """
    n = len(dims)
    gid = F.grouping_id()
    g = u.cube(*dims).agg(
        gid.alias("_gid"),
        rows().alias("users"),
        count_where(is_verified()).alias("_v"),
        count_where(is_investor()).alias("_i"),
        count_where(is_active()).alias("_a"),
        revenue_cents().alias("_rev"),
    )
    names = F.lit("")
    parts = []
    for i, d in enumerate(dims):
        bit = 1 << (n - 1 - i)
        parts.append(F.when((F.col("_gid").bitwiseAND(F.lit(bit))) == 0, F.lit(d)))
    names = F.concat_ws(",", *parts)
    return g.select(
        names.alias("grouped_by"),
        *dims,
        "users",
        pct(F.col("_v"), F.col("users")).alias("activation_pct"),
        pct(F.col("_i"), F.col("users")).alias("conversion_pct"),
        pct(F.col("_a"), F.col("users")).alias("retention_pct"),
        arpu_of(F.col("_rev"), F.col("users")).alias("arpu"),
    ).orderBy("grouped_by", *dims)
