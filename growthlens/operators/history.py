"""The headline KPIs as they stood at the end of each month."""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.constants import AS_OF, PERIOD_START
from growthlens.functions.dates import utc_date
from growthlens.functions.exact import cents, cents_mean, cents_to_amount, pct
from growthlens.operators.activity_sql import _CHECK_STATUS, _VALID, _pct, _utc
from growthlens.operators.identity import clean_kyc_events
from growthlens.operators.money import first_deposits, successful
from growthlens.operators.sessions import cohort_users, valid_sessions, with_day

MEASURES = ("users", "verified_users", "investors", "active_users", "revenue")


def month_ends(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """The last day of each month from first's month on, up to last."""
    starts = [_dt.date(first.year + (first.month + k) // 12, (first.month + k) % 12 + 1, 1) for k in range((last.year - first.year) * 12 + last.month - first.month + 1)]
    return [d for d in (s - _dt.timedelta(days=1) for s in starts) if d <= last]


def kpi_history(
    spark: SparkSession, profiles: DataFrame, sessions: DataFrame, checks: DataFrame, investments: DataFrame,
    start: _dt.date = PERIOD_START, end: _dt.date = AS_OF, active_days: int = 30,
) -> DataFrame:
    """Users, verified, investing and active users, revenue and their rates per user, as of every month-end.

    Each log is read once. What it says of a user becomes spans of month-ends
    (verified from the second to the fifth, say), at most one per month, which
    start no earlier than the user's signup. Sums of what begins and ends at
    each month-end then add up to the history.
    """
    dates = month_ends(start, end)

    def reached(day: Column) -> Column:
        """Number, from 0, of the first month-end on or after the day."""
        return reduce(add, ((day > F.lit(d)).cast("int") for d in dates))

    def spans(rows: DataFrame, measure: str, since: Column, until: Column | None = None, amount: Column | None = None) -> DataFrame:
        return rows.select("user_key", F.lit(measure).alias("measure"), since.alias("since"), (F.lit(len(dates)) if until is None else until).alias("until"), (F.lit(1) if amount is None else amount).cast("long").alias("amount"))

    latest = clean_kyc_events(checks).groupBy("user_key", reached(utc_date(F.col("event_ts"))).alias("since")).agg(F.max(F.struct("event_ts", "check_id", "status"))["status"].alias("status"))
    next_change = F.lead("since", 1, len(dates)).over(Window.partitionBy("user_key").orderBy("since"))
    verified = latest.withColumn("until", next_change).where("status = 'Verified'")
    fees = successful(investments).where("fee_inr IS NOT NULL").groupBy("user_key", reached(utc_date(F.col("txn_ts"))).alias("since")).agg(F.sum(cents(F.col("fee_inr"))).alias("fee"))
    day = F.col("activity_date")
    seen = with_day(valid_sessions(sessions, start, end, ("user_key",))).select("user_key", reached(day).alias("first"), reached(F.date_add(day, active_days)).alias("after"))
    seen = seen.where("first < after").distinct().select("user_key", F.explode(F.sequence("first", F.col("after") - 1)).alias("since")).distinct()

    users = cohort_users(profiles).select("user_key", reached(F.col("signup_date")).alias("joined"))
    facts = reduce(DataFrame.union, [
        spans(verified, "verified_users", F.col("since"), F.col("until")),
        spans(first_deposits(investments), "investors", reached(utc_date(F.col("first_txn_ts")))),
        spans(seen, "active_users", F.col("since"), F.col("since") + 1),
        spans(fees, "revenue", F.col("since"), amount=F.col("fee")),
    ])
    facts = facts.join(users, "user_key").withColumn("since", F.greatest("since", "joined")).drop("joined")
    both = facts.where("since < until").union(spans(users, "users", F.col("joined")))
    steps = both.select("measure", F.inline(F.array(F.struct(F.col("since").alias("place"), F.col("amount").alias("step")), F.struct(F.col("until").alias("place"), (-F.col("amount")).alias("step")))))
    steps = steps.groupBy("place").agg(*(F.sum(F.when(F.col("measure") == m, F.col("step"))).alias(m) for m in MEASURES))

    calendar = spark.range(1).select(F.posexplode(F.array(*map(F.lit, dates))).alias("place", "as_of"))
    so_far = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = calendar.join(steps, "place", "left").select("as_of", *(F.coalesce(F.sum(m).over(so_far), F.lit(0)).alias(m) for m in MEASURES))
    n = F.col("users")
    return totals.select(
        "as_of", "users", "verified_users", "investors", "active_users", cents_to_amount(F.col("revenue")).alias("revenue"),
        pct(F.col("verified_users"), n).alias("activation_pct"), pct(F.col("investors"), n).alias("conversion_pct"),
        pct(F.col("active_users"), n).alias("retention_pct"), cents_mean(F.col("revenue"), n).alias("arpu"),
    ).orderBy("as_of")


KPI_HISTORY_SQL = f"""
WITH {_VALID},
ends AS (SELECT CAST(unnest(generate_series(DATE '2025-08-01', DATE '2026-07-01', INTERVAL 1 MONTH)) - INTERVAL 1 DAY AS DATE) AS as_of),
signup AS (SELECT user_key, {_utc("min(signup_ts)")} AS sd FROM user_profiles GROUP BY user_key HAVING min(signup_ts) IS NOT NULL),
u AS (SELECT as_of, user_key FROM ends JOIN signup ON sd <= as_of),
ev AS (SELECT user_key, check_id, event_ts, {_utc("event_ts")} AS d, {_CHECK_STATUS} AS st FROM kyc_checks),
kyc_by AS (
  SELECT as_of, user_key, arg_max(st, (event_ts, check_id)) AS status FROM ends JOIN ev ON d <= as_of
  WHERE st IS NOT NULL GROUP BY 1, 2),
dep AS (SELECT user_key, {_utc("min(txn_ts)")} AS d FROM investments WHERE kind = 'deposit' AND lower(trim(status)) = 'success' GROUP BY 1),
fee AS (
  SELECT user_key, {_utc("txn_ts")} AS d, CAST(round(fee_inr * 100) AS HUGEINT) AS fee_cents
  FROM (SELECT DISTINCT txn_id, user_key, txn_ts, status, fee_inr FROM investments)
  WHERE lower(trim(status)) = 'success' AND fee_inr IS NOT NULL),
paid AS (SELECT as_of, sum(fee_cents) AS total FROM u JOIN fee USING (user_key) WHERE d <= as_of GROUP BY 1),
act AS (SELECT as_of, count(DISTINCT user_key) AS n FROM u JOIN valid v USING (user_key) WHERE v.d BETWEEN as_of - 29 AND as_of GROUP BY 1),
c AS (
  SELECT as_of, count(u.user_key) AS users, count(*) FILTER (WHERE k.status = 'Verified') AS verified, count(*) FILTER (WHERE dep.d <= as_of) AS investors
  FROM ends LEFT JOIN u USING (as_of) LEFT JOIN kyc_by k USING (as_of, user_key) LEFT JOIN dep USING (user_key) GROUP BY 1)
SELECT as_of, users, verified AS verified_users, investors, coalesce(n, 0) AS active_users,
       CAST(coalesce(total, 0) AS DOUBLE) / 100 AS revenue,
       {_pct("verified", "users")} AS activation_pct, {_pct("investors", "users")} AS conversion_pct,
       {_pct("coalesce(n, 0)", "users")} AS retention_pct,
       CASE WHEN users > 0 THEN CAST((coalesce(total, 0) * 2 + users) // (2 * users) AS DOUBLE) / 100 END AS arpu
FROM c LEFT JOIN act USING (as_of) LEFT JOIN paid USING (as_of) ORDER BY as_of
"""
