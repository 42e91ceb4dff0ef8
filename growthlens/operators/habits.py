"""The savings habit: runs of months in which a user saves."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.constants import AS_OF
from growthlens.functions.dates import month_start, months_between_starts, utc_date, year_month
from growthlens.functions.exact import cents, cents_to_amount
from growthlens.operators.activity_sql import _utc
from growthlens.operators.money import SAVING_KINDS, successful


def saving_streaks(investments: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Each user's longest possible runs of consecutive calendar months with a saving, numbered by time.

    A saving is a successful deposit or automatic saving of more than nothing.
    A streak is ongoing if it includes the month of as_of. Savings are added up
    per user and month first, so a user has at most one row per month when
    the runs are found.
    """
    savings = successful(investments).where(F.col("kind").isin(*SAVING_KINDS) & (F.col("amount_inr") > 0))
    months = savings.groupBy("user_key", month_start(utc_date(F.col("txn_ts"))).alias("month")).agg(F.count("*").alias("savings"), F.sum(cents(F.col("amount_inr"))).alias("saved"))
    by_time = Window.partitionBy("user_key").orderBy("month")
    gap = months_between_starts(F.col("month"), F.lag("month").over(by_time))
    begins = F.when(gap == 1, 0).otherwise(1)
    streaks = months.withColumn("begins", begins).withColumn("streak_no", F.sum("begins").over(by_time).cast("int"))
    snapshot_month = F.trunc(F.lit(as_of), "month")
    return streaks.groupBy("user_key", "streak_no").agg(
        year_month(F.min("month")).alias("first_month"), year_month(F.max("month")).alias("last_month"), F.count("*").cast("int").alias("months"),
        F.sum("savings").alias("savings"), cents_to_amount(F.sum("saved")).alias("saved_inr"), F.max(F.col("month") == snapshot_month).alias("ongoing"),
    )


SAVING_STREAKS_SQL = f"""
WITH saving AS (
  SELECT DISTINCT txn_id, user_key, CAST(date_trunc('month', {_utc("txn_ts")}) AS DATE) AS m, CAST(round(amount_inr * 100) AS HUGEINT) AS saved
  FROM investments WHERE kind IN ('deposit', 'auto_save') AND lower(trim(status)) = 'success' AND amount_inr > 0),
active AS (SELECT DISTINCT user_key, m FROM saving),
firsts AS (SELECT a.* FROM active a ANTI JOIN active b ON a.user_key = b.user_key AND b.m = a.m - INTERVAL 1 MONTH),
placed AS (
  SELECT s.*, (SELECT max(f.m) FROM firsts f WHERE f.user_key = s.user_key AND f.m <= s.m) AS first_m FROM saving s)
SELECT user_key, CAST(row_number() OVER (PARTITION BY user_key ORDER BY first_m) AS INTEGER) AS streak_no,
       strftime(first_m, '%Y-%m') AS first_month, strftime(max(m), '%Y-%m') AS last_month, CAST(count(DISTINCT m) AS INTEGER) AS months,
       count(*) AS savings, CAST(sum(saved) AS DOUBLE) / 100 AS saved_inr, bool_or(m = DATE '2026-06-01') AS ongoing
FROM placed GROUP BY user_key, first_m
"""
