"""What moved the conversion rate: which channels users came from, or how well each channel converts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.constants import AS_OF, PERIOD_START
from growthlens.functions.dates import year_month
from growthlens.operators.activity_sql import _PROFILES
from growthlens.operators.money import first_deposits


def conversion_change_drivers(users: DataFrame, investments: DataFrame, start: _dt.date = PERIOD_START, end: _dt.date = AS_OF, within_days: int = 30) -> DataFrame:
    """Each signup month's change in conversion since the month before, split by channel into mix and rate.

    users has user_key, signup_ts, cohort_start and channel. A user converts by
    a first deposit within within_days of signup. The mix effect is what a
    channel's new share of signups changed, the rate effect what its own
    conversion changed, in percentage points; together they add up to the whole
    change. Months run from the one after start's to the last whose users have
    all had within_days by end. Effects are null where either month has no users.
    """
    last = F.date_add(F.last_day("cohort_start"), within_days) <= F.lit(end)
    waited = F.unix_micros("first_txn_ts") - F.unix_micros("signup_ts")
    converted = F.count_if((waited >= 0) & (waited <= within_days * 86_400_000_000))
    counts = users.join(first_deposits(investments), "user_key", "left").groupBy("cohort_start", "channel").agg(F.count("*").alias("n"), converted.alias("c"))

    # From here on there is one row per month and channel. Each month counts once for itself and once as the month before the next.
    none = F.lit(0).cast("long")
    this = counts.select("cohort_start", "channel", F.col("n").alias("n1"), F.col("c").alias("c1"), none.alias("n0"), none.alias("c0"))
    before = counts.select(F.add_months("cohort_start", 1).alias("cohort_start"), "channel", none, none, "n", "c")
    pairs = this.union(before).groupBy("cohort_start", "channel").agg(*(F.sum(c).alias(c) for c in ("n1", "c1", "n0", "c0")))
    pairs = pairs.where(last & (F.col("cohort_start") > F.trunc(F.lit(start), "month")))

    month = Window.partitionBy("cohort_start")
    ratio = lambda a, b: a / F.nullif(b, F.lit(0))
    own = {k: ratio(F.col(f"c{k}"), F.col(f"n{k}")) for k in (0, 1)}
    rates = {
        **{f"s{k}": ratio(F.col(f"n{k}"), F.sum(f"n{k}").over(month)) for k in (0, 1)},
        **{f"all{k}": ratio(F.sum(f"c{k}").over(month), F.sum(f"n{k}").over(month)) for k in (0, 1)},
        "r0": F.coalesce(own[0], own[1]),
        "r1": F.coalesce(own[1], own[0]),
    }
    mix = 100 * (F.col("s1") - F.col("s0")) * (F.col("r0") + F.col("r1") - F.col("all0") - F.col("all1")) / 2
    rate = 100 * (F.col("r1") - F.col("r0")) * (F.col("s0") + F.col("s1")) / 2
    return pairs.withColumns(rates).select(
        year_month(F.col("cohort_start")).alias("cohort_month"), F.col("channel").alias("acquisition_channel"), F.col("n1").alias("users"), F.col("c1").alias("converted"),
        mix.alias("mix_effect_pp"), rate.alias("rate_effect_pp"),
    ).orderBy("cohort_month", "acquisition_channel")


CONVERSION_CHANGE_DRIVERS_SQL = f"""
WITH {_PROFILES},
dep AS (SELECT user_key, min(txn_ts) AS ts FROM investments WHERE kind = 'deposit' AND lower(trim(status)) = 'success' GROUP BY 1),
u AS (
  SELECT CAST(cm AS DATE) AS m, channel AS ch, coalesce(epoch_us(ts) - epoch_us(signup_ts) BETWEEN 0 AND 2592000000000, false) AS conv
  FROM cohort LEFT JOIN chan USING (user_key) LEFT JOIN dep USING (user_key)),
months AS (SELECT CAST(unnest(generate_series(DATE '2025-08-01', DATE '2026-05-01', INTERVAL 1 MONTH)) AS DATE) AS m),
cells AS (
  SELECT months.m, ch, count(*) FILTER (WHERE u.m = months.m) AS n1, count(*) FILTER (WHERE u.m < months.m) AS n0,
         count(*) FILTER (WHERE conv AND u.m = months.m) AS c1, count(*) FILTER (WHERE conv AND u.m < months.m) AS c0
  FROM months JOIN u ON u.m IN (months.m, months.m - INTERVAL 1 MONTH) GROUP BY ALL),
totals AS (SELECT m, nullif(sum(n1), 0) AS t1, nullif(sum(n0), 0) AS t0, sum(c1) / t1 AS a1, sum(c0) / t0 AS a0 FROM cells GROUP BY m),
r AS (SELECT *, coalesce(c1 / nullif(n1, 0), c0 / n0) AS r1, coalesce(c0 / nullif(n0, 0), c1 / n1) AS r0 FROM cells JOIN totals USING (m))
SELECT strftime(m, '%Y-%m') AS cohort_month, ch AS acquisition_channel, n1 AS users, c1 AS converted,
       100 * (n1 / t1 - n0 / t0) * (r0 + r1 - a0 - a1) / 2 AS mix_effect_pp, 100 * (r1 - r0) * (n0 / t0 + n1 / t1) / 2 AS rate_effect_pp
FROM r
"""
