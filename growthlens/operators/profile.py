"""Profiling and auditing of the snapshot: status mix, segment mix, sanity stats, rule checks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.constants import AS_OF, CHANNELS, LABEL_DOMAINS, SNAPSHOT_COLUMNS, TIER1_CITIES, INVESTMENT_BOUNDS
from growthlens.functions.exact import cents, ratio_bround, half_even_quotient
from growthlens.operators.enrich import churn_label_of, city_tier_of
from growthlens.operators.measures import count_where, rows


def kyc_distribution(u: DataFrame) -> DataFrame:
    """Share of rows per exact identity-check status (nulls left out), largest first."""
    g = u.filter(F.col("kyc_status").isNotNull()).groupBy("kyc_status").agg(rows().alias("users"))
    total = F.sum("users").over(Window.partitionBy())
    return (
        g.withColumn("_total", total)
        .select("kyc_status", "users", ratio_bround(F.col("users"), F.col("_total"), 3).alias("share"))
        .orderBy(F.desc("users"), F.asc("kyc_status"))
    )


SEGMENT_DIMENSIONS = ("signup_month_of_year", "acquisition_channel", "device", "city", "age_group")


def segment_mix(u: DataFrame, dims: tuple[str, ...] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Users and share per value of each dimension, one scan through grouping sets.

    A dimension is a column of the snapshot, or signup_month_of_year.
    """
    derived = {"signup_month_of_year": F.month("signup_date")}
    base = u.select(*((derived[d] if d in derived else F.col(d)).cast("string").alias(d) for d in dims))
    grouped = base.groupingSets([[d] for d in dims], *dims).agg(
        F.grouping_id().alias("_gid"), rows().alias("users")
    )
    n = len(dims)
    dimension = F.lit(None).cast("string")
    segment = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        gid = (2**n - 1) ^ (1 << (n - 1 - i))
        dimension = F.when(F.col("_gid") == gid, F.lit(d)).otherwise(dimension)
        segment = F.when(F.col("_gid") == gid, F.col(d)).otherwise(segment)
    tidy = grouped.select(dimension.alias("dimension"), segment.alias("segment"), "users").filter(
        F.col("segment").isNotNull()
    )
    share = F.col("users") / F.sum("users").over(Window.partitionBy("dimension"))
    return tidy.withColumn("share", share).orderBy("dimension", "segment")


def dataset_profile(u: DataFrame) -> DataFrame:
    """Row count, investment and churn rates as 3-dp fractions, mean revenues at 2 dp (half-even)."""
    inv = F.col("first_investment") == "Yes"
    rev = cents(F.col("revenue"))
    agg = u.agg(
        rows().alias("row_count"),
        count_where(inv).alias("_inv"),
        count_where(F.col("churn_status") == "Churned").alias("_churned"),
        F.sum(rev).alias("_rev"),
        F.count(rev).alias("_rev_n"),
        F.sum(F.when(inv, rev)).alias("_inv_rev"),
        F.count(F.when(inv, rev)).alias("_inv_rev_n"),
    )
    return agg.select(
        "row_count",
        ratio_bround(F.col("_inv"), F.col("row_count"), 3).alias("investment_rate"),
        ratio_bround(F.col("_churned"), F.col("row_count"), 3).alias("churn_rate"),
        (half_even_quotient(F.col("_rev"), F.col("_rev_n")).cast("double") / 100.0).alias("avg_revenue"),
        (half_even_quotient(F.col("_inv_rev"), F.col("_inv_rev_n")).cast("double") / 100.0).alias(
            "avg_investor_revenue"
        ),
    )


AUDIT_RULES = (
    "duplicate_user_id",
    "null_value",
    "unknown_label",
    "tier_mismatch",
    "investor_not_verified",
    "amount_out_of_range",
    "referral_mismatch",
    "sessions_below_one",
    "negative_revenue",
    "date_out_of_range",
    "retention_days_mismatch",
    "churn_label_mismatch",
)


def _fires(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def audit_conditions(as_of: _dt.date = AS_OF) -> dict[str, Column]:
    """Row-level rule checks; a rule with a null operand does not fire (except null_value)."""
    c = F.col
    any_null = F.lit(False)
    for name in SNAPSHOT_COLUMNS:
        any_null = any_null | c(name).isNull()
    unknown = F.lit(False)
    for name, domain in LABEL_DOMAINS.items():
        allowed = CHANNELS if name == "acquisition_channel" else domain
        unknown = unknown | _fires(c(name).isNotNull() & ~c(name).isin(*allowed))
    in_tier1 = city_tier_of(c("city"), TIER1_CITIES) == "Tier 1"
    lo, hi = INVESTMENT_BOUNDS
    investor = c("first_investment") == "Yes"
    amount = c("investment_amount")
    as_of_lit = F.lit(as_of)
    return {
        "null_value": any_null,
        "unknown_label": unknown,
        "tier_mismatch": _fires((c("city_tier") == "Tier 1") != in_tier1),
        "investor_not_verified": _fires(investor & (c("kyc_status") != "Verified")),
        "amount_out_of_range": _fires(investor & ((amount < lo) | (amount > hi)))
        | _fires((c("first_investment") != "Yes") & (amount != 0)),
        "referral_mismatch": _fires(
            (c("referral_status") == "Was Referred") != (c("acquisition_channel") == "Referral")
        ),
        "sessions_below_one": _fires(c("session_count") < 1),
        "negative_revenue": _fires(c("revenue") < 0),
        "date_out_of_range": _fires(c("last_active_date") < c("signup_date"))
        | _fires(c("signup_date") > as_of_lit)
        | _fires(c("last_active_date") > as_of_lit),
        "retention_days_mismatch": _fires(
            c("retention_days") != F.datediff(c("last_active_date"), c("signup_date"))
        ),
        "churn_label_mismatch": _fires(c("churn_status") != churn_label_of(c("last_active_date"), as_of)),
    }


def snapshot_audit(u: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Rows breaking each rule the KPIs rely on, in one scan, as (rule, violations)."""
    conds = audit_conditions(as_of)
    agg = u.agg(
        rows().alias("_rows"),
        F.count_distinct("user_id").alias("_ids"),
        *[F.count_if(v).alias(k) for k, v in conds.items()],
    ).withColumn("duplicate_user_id", F.col("_rows") - F.col("_ids"))
    return agg.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in AUDIT_RULES]
            )
        )
    )
