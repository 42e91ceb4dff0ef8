"""Money movements: first investments, fee revenue, savings and acquisition cost over time.

Repeated deliveries of a transaction share its txn_id and are counted once.
Status labels are compared after trimming and ignoring case. Sums of money
are exact: amounts are added as whole cents.

Transactions are pre-aggregated per (user, month) before they meet the
profile table, so a user with very many transactions never inflates a join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.constants import AS_OF, PERIOD_START
from growthlens.functions.dates import months_between_starts, utc_date, year_month
from growthlens.functions.exact import cents, cents_to_amount, ratio_round
from growthlens.functions.labels import canonical_label
from growthlens.operators.quantiles import exact_quantiles, null_safe_join
from growthlens.operators.sessions import cohort_grid

TXN_STATUSES = ("success", "failed", "pending")
SAVING_KINDS = ("deposit", "auto_save")


def successful(investments: DataFrame) -> DataFrame:
    """Successful transactions, each once: rows of one txn_id are copies, so equal rows collapse by hash."""
    ok = investments.filter(canonical_label(F.col("status"), TXN_STATUSES) == "success")
    return ok.select("txn_id", "user_key", "txn_ts", "kind", "amount_inr", "fee_inr").distinct()


def first_deposits(investments: DataFrame) -> DataFrame:
    """Each user's first successful deposit: earliest txn_ts, then smallest txn_id.

    A min over a struct is an associative aggregate, so repeats change
    nothing and no de-duplication shuffle is needed.
    """
    status = canonical_label(F.col("status"), TXN_STATUSES)
    candidates = investments.filter((F.col("kind") == "deposit") & (status == "success"))
    return candidates.groupBy("user_key").agg(
        F.min(F.struct("txn_ts", "txn_id", "amount_inr")).alias("_f")
    ).select(
        "user_key",
        F.col("_f.txn_id").alias("first_txn_id"),
        F.col("_f.txn_ts").alias("first_txn_ts"),
        F.col("_f.amount_inr").alias("first_amount_inr"),
    )


def first_investments(investments: DataFrame, kyc_status: DataFrame) -> DataFrame:
    """First successful deposit per user and the days since the user's first Verified event."""
    first = first_deposits(investments)
    joined = first.join(kyc_status.select("user_key", "first_verified_ts"), "user_key", "left")
    days = (F.unix_micros("first_txn_ts") - F.unix_micros("first_verified_ts")).cast("double") / 8.64e10
    return joined.select(
        "user_key", "first_txn_id", "first_txn_ts", "first_amount_inr", days.alias("days_from_verified")
    )


def time_to_first_investment(users: DataFrame, investments: DataFrame) -> DataFrame:
    """Per channel: users, investors and exact median and p90 days from signup to first deposit.

    users has user_key, signup_ts and channel; keys without a profile are ignored.
    """
    first = first_deposits(investments)
    joined = users.join(first.select("user_key", "first_txn_ts"), "user_key", "left").withColumn(
        "days", (F.unix_micros("first_txn_ts") - F.unix_micros("signup_ts")).cast("double") / 8.64e10
    )
    counts = joined.groupBy("channel").agg(
        F.count(F.lit(1)).alias("users"), F.count("first_txn_ts").alias("investors")
    )
    q = exact_quantiles(joined.filter(F.col("days").isNotNull()), ["channel"], "days", (0.5, 0.9))
    return (
        null_safe_join(counts, q, ["channel"], "left")
        .select(
            F.col("channel").alias("acquisition_channel"),
            "users",
            "investors",
            F.col("q0").alias("median_days"),
            F.col("q1").alias("p90_days"),
        )
        .orderBy("acquisition_channel")
    )


def monthly_revenue_by_channel(investments: DataFrame, channels: DataFrame) -> DataFrame:
    """Monthly fee revenue, paying users and money saved per cleaned acquisition channel.

    channels has user_key and channel (one row per user); transactions of
    unknown keys fall into the null channel.
    """
    ok = successful(investments).withColumn("revenue_month", year_month(utc_date(F.col("txn_ts"))))
    per_user = ok.groupBy("user_key", "revenue_month").agg(
        F.sum(cents(F.col("fee_inr"))).alias("_fee"),
        F.max(F.col("fee_inr") > 0).alias("_paid"),
        F.sum(F.when(F.col("kind").isin(*SAVING_KINDS), cents(F.col("amount_inr")))).alias("_saved"),
    )
    joined = per_user.join(channels.select("user_key", "channel"), "user_key", "left")
    return (
        joined.groupBy("revenue_month", F.col("channel").alias("acquisition_channel"))
        .agg(
            F.sum("_fee").alias("_fee"),
            F.count_if(F.coalesce(F.col("_paid"), F.lit(False))).alias("paying_users"),
            F.sum("_saved").alias("_saved"),
        )
        .select(
            "revenue_month",
            "acquisition_channel",
            F.coalesce(cents_to_amount(F.col("_fee")), F.lit(0.0)).alias("fee_revenue"),
            "paying_users",
            F.coalesce(cents_to_amount(F.col("_saved")), F.lit(0.0)).alias("saved_inr"),
        )
        .orderBy("revenue_month", "acquisition_channel")
    )


def cumulative_ltv_by_cohort(users: DataFrame, investments: DataFrame, end: _dt.date = AS_OF) -> DataFrame:
    """Cumulative fee revenue per cohort user by months since the cohort month.

    users is cohort_users (user_key, cohort_start). Revenue in months before
    the cohort month counts from offset 0 on.
    """
    fees = (
        successful(investments)
        .filter(F.col("fee_inr").isNotNull())
        .withColumn("_month", F.trunc(utc_date(F.col("txn_ts")), "month"))
        .groupBy("user_key", "_month")
        .agg(F.sum(cents(F.col("fee_inr"))).alias("_fee"))
    )
    per_offset = (
        fees.join(users.select("user_key", "cohort_start"), "user_key")
        .withColumn("month_offset", F.greatest(months_between_starts(F.col("_month"), F.col("cohort_start")), F.lit(0)))
        .groupBy("cohort_start", "month_offset")
        .agg(F.sum("_fee").alias("_fee"))
    )
    grid = cohort_grid(users, end)
    running = Window.partitionBy("cohort_start").orderBy("month_offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = grid.join(per_offset, ["cohort_start", "month_offset"], "left").withColumn(
        "_cum", F.sum(F.coalesce(F.col("_fee"), F.lit(0))).over(running)
    )
    return out.select(
        year_month(F.col("cohort_start")).alias("cohort_month"),
        F.col("month_offset").cast("int").alias("month_offset"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        cents_to_amount(F.col("_cum")).alias("cumulative_revenue"),
        (cents_to_amount(F.col("_cum")) / F.col("cohort_size")).alias("revenue_per_user"),
    ).orderBy("cohort_month", "month_offset")


def monthly_cac_by_channel(
    spark: SparkSession,
    users: DataFrame,
    budgets: DataFrame,
    start: _dt.date = PERIOD_START,
    end: _dt.date = AS_OF,
) -> DataFrame:
    """Each month's budget per channel over that month's new users of the channel.

    users has user_key, signup_date and channel (cleaned). Every month and
    every budget channel has a row; the cost is null for a month without
    new users.
    """
    new = users.groupBy(F.trunc("signup_date", "month").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("new_users")
    )
    months = F.sequence(F.trunc(F.lit(start), "month"), F.trunc(F.lit(end), "month"), F.expr("interval 1 month"))
    grid = budgets.select("acquisition_channel", "monthly_spend", F.explode(months).alias("month"))
    joined = grid.join(
        new, (grid["month"] == new["month"]) & (grid["acquisition_channel"] == new["channel"]), "left"
    ).select(grid["month"], "acquisition_channel", "monthly_spend", "new_users")
    n = F.coalesce(F.col("new_users"), F.lit(0)).cast("long")
    return joined.select(
        year_month(F.col("month")).alias("signup_month"),
        "acquisition_channel",
        n.alias("new_users"),
        ratio_round(F.col("monthly_spend"), n, 0).alias("cac_inr"),
    ).orderBy("signup_month", "acquisition_channel")


def channel_payback(
    spark: SparkSession,
    users: DataFrame,
    investments: DataFrame,
    budgets: DataFrame,
    start: _dt.date = PERIOD_START,
    end: _dt.date = AS_OF,
) -> DataFrame:
    """Months until each channel's monthly signup cohort pays back its acquisition cost.

    users has user_key, signup_date and channel. Per signup month and budget
    channel: new users, the month's cost per new user (budget / new users),
    the cohort's observed fee revenue per user up to end, and payback_months,
    the first month offset at which cumulative revenue per user reaches the
    cost (null if it has not yet).
    """
    cac = monthly_cac_by_channel(spark, users, budgets, start, end).withColumn(
        "_cohort_start", F.to_date(F.concat(F.col("signup_month"), F.lit("-01")))
    )
    fees = (
        successful(investments)
        .filter(F.col("fee_inr").isNotNull())
        .withColumn("_month", F.trunc(utc_date(F.col("txn_ts")), "month"))
        .groupBy("user_key", "_month")
        .agg(F.sum(cents(F.col("fee_inr"))).alias("_fee"))
    )
    cohort = users.select("user_key", "channel", F.trunc("signup_date", "month").alias("_cohort_start"))
    per_offset = (
        fees.join(cohort, "user_key")
        .withColumn("month_offset", F.greatest(months_between_starts(F.col("_month"), F.col("_cohort_start")), F.lit(0)))
        .groupBy("_cohort_start", "channel", "month_offset")
        .agg(F.sum("_fee").alias("_fee"))
    )
    last = months_between_starts(F.lit(end), F.col("_cohort_start"))
    grid = cac.filter(F.col("new_users") > 0).select(
        "_cohort_start", "signup_month", "acquisition_channel", "new_users", "cac_inr",
        F.explode(F.sequence(F.lit(0), last)).alias("month_offset"),
    )
    joined = grid.join(
        per_offset,
        (grid["_cohort_start"] == per_offset["_cohort_start"])
        & (grid["acquisition_channel"] == per_offset["channel"])
        & (grid["month_offset"] == per_offset["month_offset"]),
        "left",
    ).select(grid["*"], per_offset["_fee"])
    running = Window.partitionBy("signup_month", "acquisition_channel").orderBy("month_offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    curve = joined.withColumn("_cum", F.sum(F.coalesce(F.col("_fee"), F.lit(0))).over(running)).withColumn(
        "_per_user", cents_to_amount(F.col("_cum")) / F.col("new_users")
    )
    return (
        curve.groupBy("signup_month", "acquisition_channel", "new_users", "cac_inr")
        .agg(
            F.max("_per_user").alias("revenue_per_user_to_date"),
            F.min(F.when(F.col("_per_user") >= F.col("cac_inr"), F.col("month_offset"))).cast("int").alias("payback_months"),
        )
        .orderBy("signup_month", "acquisition_channel")
    )
