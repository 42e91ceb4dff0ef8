"""The per-user snapshot: cleaning an exported snapshot, and assembling one from the raw logs.

clean_users_export normalises an export's labels, quarantines rows that break
the snapshot rules and keeps one row per user (the latest). build_snapshot
derives the same 16 columns from profiles, sessions, identity checks, money
movements and invites: every source is reduced to one row per user first,
then the per-user rows are joined on user_key, which Spark plans as joins
over one shared hash partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.constants import (
    AS_OF,
    INVESTMENT_BOUNDS,
    LABEL_DOMAINS,
    PERIOD_START,
    SNAPSHOT_COLUMNS,
    TIER1_CITIES,
)
from growthlens.functions.dates import utc_date
from growthlens.functions.exact import cents, cents_to_amount
from growthlens.functions.labels import canonical_label, clean_city
from growthlens.operators import identity, money, profiles, sessions
from growthlens.operators.enrich import city_tier_of, referrer_keys, retention_days_of, user_id_of

QUARANTINE_RULES = (
    "unknown_label",
    "investor_not_verified",
    "investor_amount_out_of_range",
    "non_investor_amount",
    "last_active_before_signup",
    "sessions_below_one",
    "negative_revenue",
)


def normalise_labels(u: DataFrame) -> DataFrame:
    """Labels mapped onto their canonical spelling (unknown ones kept as stored), city cleaned.

    Adds _unknown, true when a non-null label matches no canonical value.
    """
    unknown: Column = F.lit(False)
    cols = []
    for name in SNAPSHOT_COLUMNS:
        if name in LABEL_DOMAINS:
            canon = canonical_label(F.col(name), LABEL_DOMAINS[name])
            bad = F.col(name).isNotNull() & canon.isNull()
            unknown = unknown | bad
            cols.append(F.coalesce(canon, F.col(name)).alias(name))
        elif name == "city":
            cols.append(clean_city(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return u.select(*cols, unknown.alias("_unknown"))


def quarantine_reasons(lo: float = INVESTMENT_BOUNDS[0], hi: float = INVESTMENT_BOUNDS[1]) -> Column:
    """Array of the snapshot rules a normalised row breaks; a rule with a null operand does not fire."""
    c = F.col
    investor = c("first_investment") == "Yes"
    rules = {
        "unknown_label": c("_unknown"),
        "investor_not_verified": investor & (c("kyc_status") != "Verified"),
        "investor_amount_out_of_range": investor & ((c("investment_amount") < lo) | (c("investment_amount") > hi)),
        "non_investor_amount": (c("first_investment") == "No") & (c("investment_amount") != 0),
        "last_active_before_signup": c("last_active_date") < c("signup_date"),
        "sessions_below_one": c("session_count") < 1,
        "negative_revenue": c("revenue") < 0,
    }
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def flag_users_export(u: DataFrame) -> DataFrame:
    """The export with labels normalised and broken_rules, the snapshot rules each row breaks."""
    return normalise_labels(u).withColumn("broken_rules", quarantine_reasons()).drop("_unknown")


def split_users_export(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean snapshot, quarantined rows) of a flagged export.

    The clean snapshot keeps, per user_id, the row with the latest
    last_active_date (nulls last); ties between different rows resolve
    deterministically by the remaining columns. The reduction is a max over a
    struct, an associative aggregate that combines map-side.
    """
    bad = flagged.filter(F.size("broken_rules") > 0).select(*SNAPSHOT_COLUMNS, "broken_rules")
    good = flagged.filter(F.size("broken_rules") == 0)
    rest = [c for c in SNAPSHOT_COLUMNS if c not in ("user_id", "last_active_date")]
    best = F.max(
        F.struct(
            F.col("last_active_date").isNotNull().alias("_has"),
            F.col("last_active_date"),
            *[F.col(c) for c in rest],
        )
    ).alias("_b")
    clean = good.groupBy("user_id").agg(best).select(
        "user_id", *[F.col(f"_b.{c}").alias(c) for c in SNAPSHOT_COLUMNS if c != "user_id"]
    ).select(*SNAPSHOT_COLUMNS)
    return clean, bad


def clean_users_export(u: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean snapshot, quarantined rows) of a raw export: normalise, flag, quarantine, keep the latest."""
    return split_users_export(flag_users_export(u))


def build_snapshot(
    user_profiles: DataFrame,
    app_sessions: DataFrame,
    kyc_checks: DataFrame,
    investments: DataFrame,
    referral_invites: DataFrame,
    as_of: _dt.date = AS_OF,
    start: _dt.date = PERIOD_START,
    churn_window_days: int = 30,
    tier1: tuple[str, ...] = TIER1_CITIES,
) -> DataFrame:
    """The 16-column snapshot as of a date, one row per profiled user.

    A date before the last day of the records shows nothing that happened
    later: no later signup, profile change, check, payment or invite.
    """
    if as_of < AS_OF:
        after = F.lit(sessions.utc_midnight(as_of + _dt.timedelta(days=1)))
        user_profiles, kyc_checks, investments, referral_invites = (
            t.filter(F.col(c) < after)
            for t, c in ((user_profiles, "updated_at"), (kyc_checks, "event_ts"), (investments, "txn_ts"), (referral_invites, "sent_at"))
        )
    current = profiles.cleaned_current_profiles(user_profiles)
    signup = sessions.signups(user_profiles).select("user_key", utc_date(F.col("signup_ts")).alias("signup_date"))
    activity = (
        sessions.with_day(sessions.valid_sessions(app_sessions, start, as_of, ("user_key",)))
        .groupBy("user_key")
        .agg(F.count(F.lit(1)).alias("session_count"), F.max("activity_date").alias("last_active_date"))
    )
    kyc = identity.kyc_status_current(kyc_checks, collapse=True).select("user_key", "kyc_status")
    first = money.first_deposits(investments).select("user_key", "first_amount_inr")
    revenue = (
        money.successful(investments)
        .groupBy("user_key")
        .agg(F.sum(cents(F.col("fee_inr"))).alias("_fee_cents"))
    )
    refs = referrer_keys(referral_invites).select(F.col("_referrer_key").alias("user_key"), F.lit(True).alias("_refers"))

    j = (
        current.join(signup, "user_key", "left")
        .join(activity, "user_key", "left")
        .join(kyc, "user_key", "left")
        .join(first, "user_key", "left")
        .join(revenue, "user_key", "left")
        .join(refs, "user_key", "left")
    )
    invested = F.col("first_amount_inr").isNotNull()
    recent_from = as_of - _dt.timedelta(days=churn_window_days - 1)
    referral = (
        F.when(F.col("channel") == "Referral", F.lit("Was Referred"))
        .when(F.coalesce(F.col("_refers"), F.lit(False)), F.lit("Referred Others"))
        .otherwise(F.lit("None"))
    )
    return j.select(
        user_id_of(F.col("user_key")).alias("user_id"),
        "signup_date",
        F.col("channel").alias("acquisition_channel"),
        "device",
        "city",
        city_tier_of(F.col("city"), tier1, cleaned=True).alias("city_tier"),
        "age_group",
        F.coalesce(F.col("kyc_status"), F.lit("Not Started")).alias("kyc_status"),
        F.when(invested, F.lit("Yes")).otherwise(F.lit("No")).alias("first_investment"),
        F.when(invested, F.col("first_amount_inr")).otherwise(F.lit(0.0)).alias("investment_amount"),
        referral.alias("referral_status"),
        F.coalesce(F.col("session_count"), F.lit(0)).cast("long").alias("session_count"),
        "last_active_date",
        retention_days_of(F.col("last_active_date"), F.col("signup_date")).cast("int").alias("retention_days"),
        F.coalesce(cents_to_amount(F.col("_fee_cents")), F.lit(0.0)).alias("revenue"),
        F.when(F.col("last_active_date") >= F.lit(recent_from), F.lit("Active"))
        .otherwise(F.lit("Churned"))
        .alias("churn_status"),
    )


def reconcile_snapshot(
    export: DataFrame,
    user_profiles: DataFrame,
    app_sessions: DataFrame,
    as_of: _dt.date = AS_OF,
    start: _dt.date = PERIOD_START,
) -> DataFrame:
    """Counts of export rows that disagree with the session log and profiles, and users missing on either side."""
    from growthlens.operators.enrich import user_key_of

    exp = export.withColumn("_key", user_key_of(F.col("user_id"))).withColumn(
        "_channel", canonical_label(F.col("acquisition_channel"), LABEL_DOMAINS["acquisition_channel"])
    )
    current = profiles.cleaned_current_profiles(user_profiles).select(
        F.col("user_key").alias("_key"), F.col("channel").alias("_profile_channel"), F.lit(True).alias("_known")
    )
    activity = (
        sessions.with_day(sessions.valid_sessions(app_sessions, start, as_of, ("user_key",)))
        .groupBy(F.col("user_key").alias("_key"))
        .agg(F.count(F.lit(1)).alias("_sessions"), F.max("activity_date").alias("_last"))
    )
    j = exp.join(current, "_key", "left").join(activity, "_key", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    log_sessions = F.coalesce(F.col("_sessions"), F.lit(0))
    row_metrics = j.agg(
        F.count_if(known).alias("rows_compared"),
        F.count_if(~known).alias("missing_in_profiles"),
        F.count_if(known & ~F.col("session_count").eqNullSafe(log_sessions)).alias("session_count_mismatch"),
        F.count_if(known & ~F.col("last_active_date").eqNullSafe(F.col("_last"))).alias("last_active_mismatch"),
        F.count_if(known & ~F.col("_channel").eqNullSafe(F.col("_profile_channel"))).alias("channel_mismatch"),
    )
    exported = exp.select("_key").filter(F.col("_key").isNotNull()).distinct()
    missing = current.join(exported, "_key", "left_anti").agg(F.count(F.lit(1)).alias("missing_in_export"))
    metrics = (
        "rows_compared",
        "missing_in_profiles",
        "missing_in_export",
        "session_count_mismatch",
        "last_active_mismatch",
        "channel_mismatch",
    )
    return row_metrics.crossJoin(missing).select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value")) for m in metrics]))
    )
