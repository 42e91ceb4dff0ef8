"""Per-user derived columns of the snapshot: tiers, scores, gates and labels.

These rules define how the snapshot's derived columns follow from its base
columns (tier from city, churn from recency, revenue from amount and
lifespan, ...). Each operator is a projection over the input rows, one output
row per input row, with no shuffle; the two that need table-wide context
(the engagement percentile and the invite records) join a one-row aggregate
or a de-duplicated key set.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.constants import (
    AGE_MULTIPLIER,
    AS_OF,
    CHANNEL_MULTIPLIER,
    CHURN_WINDOW_DAYS,
    DAYS_PER_MONTH,
    DEFAULT_FEE_RATE,
    ENGAGED_CREDIT,
    ENGAGED_QUANTILE,
    INVESTMENT_BOUNDS,
    IOS_MULTIPLIER,
    OTHER_DEVICE_MULTIPLIER,
    OTHER_TIER_MULTIPLIER,
    PROPENSITY_BOUNDS,
    TIER1_CITIES,
    TIER1_MULTIPLIER,
    USER_ID_OFFSET,
    USER_ID_PREFIX,
)
from growthlens.functions.exact import half_even_quotient
from growthlens.functions.labels import city_key


def clamp(x: Column, lo: float, hi: float) -> Column:
    """x limited to [lo, hi]; null stays null (least/greatest alone would skip it)."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def user_key_of(user_id: Column, prefix: str = USER_ID_PREFIX, offset: int = USER_ID_OFFSET) -> Column:
    """The integer user key encoded in an export user_id (prefix + digits); else null."""
    digits = F.regexp_extract(user_id, rf"^{prefix}(\d+)$", 1)
    return F.when(digits != "", digits.try_cast("long") - offset)


def user_id_of(user_key: Column, prefix: str = USER_ID_PREFIX, offset: int = USER_ID_OFFSET) -> Column:
    """The export user_id of an integer user key."""
    return F.concat(F.lit(prefix), (user_key + offset).cast("string"))


def city_tier_of(city: Column, tier1: Iterable[str] = TIER1_CITIES, cleaned: bool = False) -> Column:
    """Tier 1 for a city in tier1 (ignoring case, spacing and Unicode form), else Tier 2/3.

    With cleaned=True the city is known to be cleaned already (spacing
    squashed, NFC), so only case is folded.
    """
    keys = [c.lower() for c in tier1]
    key = F.lower(city) if cleaned else city_key(city)
    return F.when(city.isNull(), F.lit(None).cast("string")).when(key.isin(*keys), F.lit("Tier 1")).otherwise(
        F.lit("Tier 2/3")
    )


def derive_city_tier(u: DataFrame, tier1: Iterable[str] = TIER1_CITIES) -> DataFrame:
    return u.select("user_id", "city", city_tier_of(F.col("city"), tier1).alias("city_tier_derived"))


def _lookup(col: Column, table: dict[str, float]) -> Column:
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.try_element_at(F.create_map(*pairs), col)


def propensity(
    base: Column | float = 0.5,
    channel_multiplier: dict[str, float] = CHANNEL_MULTIPLIER,
    age_multiplier: dict[str, float] = AGE_MULTIPLIER,
) -> Column:
    """clamp(base x channel x age x tier x device multipliers, 0.02, 0.98).

    Unknown or null channel or age group gives null.
    """
    base_col = base if isinstance(base, Column) else F.lit(float(base))
    c = _lookup(F.col("acquisition_channel"), channel_multiplier)
    a = _lookup(F.col("age_group"), age_multiplier)
    t = F.when(F.col("city_tier") == "Tier 1", F.lit(TIER1_MULTIPLIER)).otherwise(F.lit(OTHER_TIER_MULTIPLIER))
    d = F.when(F.col("device") == "iOS", F.lit(IOS_MULTIPLIER)).otherwise(F.lit(OTHER_DEVICE_MULTIPLIER))
    lo, hi = PROPENSITY_BOUNDS
    return clamp(base_col * c * a * t * d, lo, hi)


def propensity_score(u: DataFrame, base: Column | float = 0.5) -> DataFrame:
    return u.select("user_id", propensity(base).alias("propensity"))


def stage_likelihoods(u: DataFrame, base: Column | float = 0.5) -> DataFrame:
    """Likelihoods to verify, invest (once verified), refer and churn from the propensity."""
    p = propensity(base)
    inv = F.when(F.col("first_investment") == "Yes", F.lit(1.0)).otherwise(F.lit(0.0))
    return u.select(
        "user_id",
        (F.lit(0.35) + F.lit(0.4) * p).alias("p_verify"),
        F.when(F.col("kyc_status") == "Verified", clamp(F.lit(0.85) * p, 0.03, 0.95))
        .otherwise(F.lit(0.0))
        .alias("p_invest"),
        F.when(F.col("acquisition_channel") == "Referral", F.lit(0.0))
        .otherwise(F.lit(0.10) + F.lit(0.25) * inv)
        .alias("p_refer"),
        clamp(F.lit(0.75) - F.lit(0.55) * p - F.lit(0.15) * inv, 0.03, 0.95).alias("p_churn"),
    )


def gate_investment(
    u: DataFrame, lo: float = INVESTMENT_BOUNDS[0], hi: float = INVESTMENT_BOUNDS[1]
) -> DataFrame:
    """Only Verified users with a positive amount invest; amounts clamped and rounded half-even."""
    amount = F.col("investment_amount")
    invests = F.coalesce((F.col("kyc_status") == "Verified") & (amount > 0), F.lit(False))
    gated = F.bround(clamp(amount, float(lo), float(hi)), 2)
    return u.select(
        "user_id",
        F.when(invests, F.lit("Yes")).otherwise(F.lit("No")).alias("first_investment_gated"),
        F.when(invests, gated).otherwise(F.lit(0.0)).alias("investment_amount_gated"),
    )


def referrer_keys(invites: DataFrame) -> DataFrame:
    """Distinct user keys that invited someone else who signed up."""
    accepted = invites.filter(
        F.col("invitee_key").isNotNull() & (F.col("invitee_key") != F.col("inviter_key"))
    )
    return accepted.select(F.col("inviter_key").alias("_referrer_key")).distinct()


def derive_referral_status(u: DataFrame, invites: DataFrame) -> DataFrame:
    """Was Referred for the Referral channel, else Referred Others for referrers, else 'None'.

    The referrer set is de-duplicated before the join, so each user row
    matches at most one key and the row count is kept.
    """
    keyed = u.withColumn("_key", user_key_of(F.col("user_id")))
    refs = referrer_keys(invites)
    joined = keyed.join(refs, keyed["_key"] == refs["_referrer_key"], "left")
    status = (
        F.when(F.col("acquisition_channel") == "Referral", F.lit("Was Referred"))
        .when(F.col("_referrer_key").isNotNull(), F.lit("Referred Others"))
        .otherwise(F.lit("None"))
    )
    return joined.select("user_id", "acquisition_channel", status.alias("referral_status_derived"))


def tenure_days_of(as_of: _dt.date = AS_OF) -> Column:
    """max(as_of - signup_date, 1) in days; null without a signup date."""
    days = F.datediff(F.lit(as_of), F.col("signup_date"))
    return F.when(days.isNotNull(), F.greatest(days, F.lit(1)))


def tenure_and_session_rate(u: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    tenure = tenure_days_of(as_of)
    return u.select(
        "user_id",
        tenure.alias("tenure_days"),
        (F.col("session_count").cast("double") / (tenure.cast("double") / 7.0)).alias("sessions_per_week"),
    )


def clamp_last_active(u: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """last_active_date kept within [signup_date, as_of]; null stays null."""
    la = F.col("last_active_date")
    clamped = F.when(la.isNotNull(), F.least(F.greatest(la, F.col("signup_date")), F.lit(as_of)))
    return u.select("user_id", "last_active_date", clamped.alias("last_active_clamped"))


def churn_label_of(
    last_active: Column, as_of: _dt.date = AS_OF, window_days: int = CHURN_WINDOW_DAYS
) -> Column:
    """Active when seen less than window_days before as_of (later dates included), else Churned."""
    idle = F.datediff(F.lit(as_of), last_active)
    return F.when(idle < window_days, F.lit("Active")).when(idle >= window_days, F.lit("Churned"))


def churn_label(u: DataFrame, as_of: _dt.date = AS_OF, window_days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    return u.select(
        "user_id",
        "last_active_date",
        churn_label_of(F.col("last_active_date"), as_of, window_days).alias("churn_status_derived"),
    )


def retention_days_of(last_active: Column, signup: Column) -> Column:
    """max(last_active - signup, 0) in days; null if either is null."""
    days = F.datediff(last_active, signup)
    return F.when(days.isNotNull(), F.greatest(days, F.lit(0)))


def derive_retention_days(u: DataFrame) -> DataFrame:
    return u.select(
        "user_id",
        "retention_days",
        retention_days_of(F.col("last_active_date"), F.col("signup_date")).alias("retention_days_derived"),
    )


def fee_revenue_of(
    amount: Column,
    retention_days: Column,
    fee_rate: float = DEFAULT_FEE_RATE,
    days_per_month: int = DAYS_PER_MONTH,
) -> Column:
    """amount x fee_rate x max(retention_days / 30, 0.5), rounded half-even to cents, exactly.

    max(d / 30, 0.5) is max(d, 15) / 30, so the value is the rational
    amount_cents x rate x max(d, 15) / 30 cents, rounded once.
    """
    rate = Fraction(str(fee_rate)).limit_denominator(10**9)
    floor_days = days_per_month / 2
    if floor_days != int(floor_days):
        raise ValueError("days_per_month must be even for an exact half-month floor")
    amount_cents = (amount.cast("decimal(18,2)") * 100).cast("decimal(38,0)")
    d = F.greatest(retention_days.cast("long"), F.lit(int(floor_days)))
    num = amount_cents * d.cast("decimal(38,0)") * rate.numerator
    den = F.lit(rate.denominator * days_per_month).cast("decimal(38,0)")
    k = half_even_quotient(num, den)
    return F.when(amount.isNotNull() & retention_days.isNotNull(), k.cast("double") / 100.0)


def fee_revenue(u: DataFrame, fee_rate: float = DEFAULT_FEE_RATE) -> DataFrame:
    """Fee revenue of investors (first_investment exactly Yes); 0 for everyone else."""
    value = fee_revenue_of(F.col("investment_amount"), F.col("retention_days"), fee_rate)
    return u.select(
        "user_id",
        F.when(F.col("first_investment") == "Yes", value).otherwise(F.lit(0.0)).alias("revenue_derived"),
    )


def engaged_non_investors(
    u: DataFrame, q: float = ENGAGED_QUANTILE, credit: float = ENGAGED_CREDIT
) -> DataFrame:
    """Flag non-investors above the table-wide session-count quantile and credit them.

    The exact interpolated quantile is one global aggregate (Spark keeps a
    count per distinct value, small for session counts); its one-row result
    is crossed with the rows as a broadcast.
    """
    threshold = u.agg(F.percentile(F.col("session_count").cast("double"), q).alias("_threshold"))
    joined = u.crossJoin(F.broadcast(threshold))
    not_investor = F.coalesce(F.col("first_investment") != "Yes", F.lit(True))
    engaged = F.coalesce(not_investor & (F.col("session_count") > F.col("_threshold")), F.lit(False))
    credited = (F.col("revenue").cast("decimal(18,2)") + F.lit(credit).cast("decimal(18,2)")).cast("double")
    return joined.select(
        "user_id",
        "session_count",
        engaged.alias("engaged"),
        F.when(engaged, credited).otherwise(F.col("revenue")).alias("revenue_credited"),
    )
