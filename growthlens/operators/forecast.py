"""First-year fee revenue per user, forecast for cohorts that are younger than a year."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.constants import AS_OF, PERIOD_START
from growthlens.functions.dates import months_between_starts, utc_date, year_month
from growthlens.functions.exact import cents, cents_to_amount
from growthlens.operators.activity_sql import _PROFILES, _utc
from growthlens.operators.money import successful


def ltv_forecast_by_cohort(users: DataFrame, investments: DataFrame, start: _dt.date = PERIOD_START, end: _dt.date = AS_OF, months: int = 12) -> DataFrame:
    """Observed and forecast fee revenue per user for each signup month and channel (chain ladder).

    users has user_key, cohort_start and channel. How much revenue grew from one
    month since signup to the next is measured over all cohorts old enough to
    show both. A cohort's revenue so far times the growth of the months it has
    yet to reach is its forecast after `months` months. A month that no revenue
    preceded has no growth factor, and forecasts that need it are null.
    """
    users = users.where((F.col("cohort_start") >= F.trunc(F.lit(start), "month")) & (F.col("cohort_start") <= F.lit(end)))
    observed = months_between_starts(F.lit(end), F.col("cohort_start"))
    sizes = users.groupBy("cohort_start", "channel").agg(F.count("*").alias("cohort_size")).withColumn("observed", observed)
    fees = successful(investments).where("fee_inr IS NOT NULL").groupBy("user_key", F.trunc(utc_date(F.col("txn_ts")), "month").alias("month")).agg(F.sum(cents(F.col("fee_inr"))).alias("fee"))
    offset = F.greatest(months_between_starts(F.col("month"), F.col("cohort_start")), F.lit(0))
    paid = fees.join(users, "user_key").groupBy("cohort_start", "channel", offset.alias("offset")).agg(F.sum("fee").alias("fee"))

    # From here on there is one row per cohort, channel and month since signup.
    grid = sizes.withColumn("offset", F.explode(F.sequence(F.lit(0), "observed"))).withColumn("fee", F.lit(0).cast("long"))
    filled = grid.unionByName(paid.where("fee IS NOT NULL"), allowMissingColumns=True)
    cells = filled.groupBy("cohort_start", "channel", "offset").agg(F.max("cohort_size").alias("cohort_size"), F.max("observed").alias("observed"), F.sum("fee").alias("fee"))
    so_far = Window.partitionBy("cohort_start", "channel").orderBy("offset")
    curve = cells.withColumn("total", F.sum("fee").over(so_far)).where("cohort_size IS NOT NULL")

    # Each total is the later one of a month's growth, and the earlier one of the next month's if that is over too.
    later = curve.where("offset > 0").select((F.col("offset") - 1).alias("k"), F.col("total").alias("after"), F.lit(0).alias("before"))
    earlier = curve.where("offset < observed").select(F.col("offset").alias("k"), F.lit(0).alias("after"), F.col("total").alias("before"))
    shown = later.union(earlier)
    growth = shown.groupBy("k").agg((F.sum("after").cast("double") / F.nullif(F.sum("before"), F.lit(0))).alias("g"))
    factors = growth.agg(F.map_from_entries(F.collect_list(F.struct("k", "g"))).alias("factors"))
    now = cents_to_amount(F.col("total")) / F.col("cohort_size")
    ahead = F.when(F.col("observed") < months - 1, F.sequence("observed", F.lit(months - 2))).otherwise(F.array().cast("array<int>"))
    forecast = F.aggregate(ahead, F.col("observed_per_user"), lambda x, k: x * F.try_element_at("factors", k))
    last = curve.where("offset = observed").withColumn("observed_per_user", now)
    # The factors are one row.
    return last.crossJoin(factors).select(
        year_month(F.col("cohort_start")).alias("cohort_month"), F.col("channel").alias("acquisition_channel"), "cohort_size",
        F.col("observed").alias("months_observed"), "observed_per_user", forecast.alias("forecast_per_user"),
    ).orderBy("cohort_month", "acquisition_channel")


LTV_FORECAST_BY_COHORT_SQL = f"""
WITH {_PROFILES},
u AS (
  SELECT user_key, cm, channel, (2026 - year(cm)) * 12 + 6 - month(cm) AS m FROM cohort LEFT JOIN chan USING (user_key)
  WHERE cm BETWEEN DATE '2025-07-01' AND DATE '2026-06-01'),
fee AS (
  SELECT DISTINCT txn_id, user_key, {_utc("txn_ts")} AS d, CAST(round(fee_inr * 100) AS HUGEINT) AS fee_cents
  FROM investments WHERE lower(trim(status)) = 'success' AND fee_inr IS NOT NULL),
f AS (SELECT u.*, fee_cents, greatest((year(d) - year(cm)) * 12 + month(d) - month(cm), 0) AS k FROM u JOIN fee USING (user_key)),
g AS (
  SELECT t.k, (SELECT sum(fee_cents) FROM f WHERE f.m > t.k AND f.k <= t.k + 1) / CAST(nullif((SELECT sum(fee_cents) FROM f WHERE f.m > t.k AND f.k <= t.k), 0) AS DOUBLE) AS g
  FROM (SELECT unnest(range(11)) AS k) t),
now AS (
  SELECT cm, channel, m, count(DISTINCT u.user_key) AS n, coalesce(sum(fee_cents) FILTER (WHERE k <= m), 0) / 100.0 AS total
  FROM u LEFT JOIN (SELECT user_key, fee_cents, k FROM f) USING (user_key) GROUP BY ALL)
SELECT strftime(cm, '%Y-%m') AS cohort_month, channel AS acquisition_channel, n AS cohort_size, CAST(m AS INTEGER) AS months_observed,
       total / n AS observed_per_user,
       CASE WHEN m = 11 THEN total / n ELSE total / n * (SELECT CASE WHEN count(g) = 11 - m THEN product(g) END FROM g WHERE g.k >= m) END AS forecast_per_user
FROM now
"""
