"""What each referrer's invitations brought in, over all generations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.checkpoints import cut
from growthlens.functions.exact import cents, cents_to_amount
from growthlens.operators.activity_sql import _FOREST
from growthlens.operators.money import successful

SUMS = ("direct_invitees", "direct_fee", "descendants", "fee")


def referrer_value(chain: DataFrame, investments: DataFrame) -> DataFrame:
    """Per user who brought in others: their direct invitees and all descendants, and the fee revenue of both.

    chain is referral_chain_depth; users on a cycle take no part. After k rounds
    each user's sums cover the next 2**k generations: those of the users exactly
    that far below are added to their own. So the number of rounds is the
    logarithm of the longest chain, and each round adds up before it shuffles,
    however many users one referrer brought in.
    """
    fees = successful(investments).groupBy("user_key").agg(F.sum(cents(F.col("fee_inr"))).alias("fee"))
    below = chain.where("depth >= 1").select("user_key", F.col("parent_key").alias("above"))
    fee = F.coalesce(F.sum("fee"), F.lit(0)).alias("fee")
    direct = below.join(fees, "user_key", "left").groupBy(F.col("above").alias("user_key")).agg(F.count("*").alias("descendants"), fee)
    totals = cut(direct.select("user_key", F.col("descendants").alias("direct_invitees"), F.col("fee").alias("direct_fee"), "descendants", "fee"))
    longest = chain.agg(F.max("depth")).first()[0] or 0
    for _ in range(max(longest - 1, 0).bit_length()):
        none = F.lit(0).cast("long")
        gained = below.join(totals, "user_key").groupBy("above").agg(F.sum("descendants").alias("descendants"), F.sum("fee").alias("fee"))
        gained = gained.select(F.col("above").alias("user_key"), none.alias("direct_invitees"), none.alias("direct_fee"), "descendants", "fee")
        totals = cut(totals.union(gained).groupBy("user_key").agg(*(F.sum(c).alias(c) for c in SUMS)))
        below = cut(below.join(below.select(F.col("user_key").alias("above"), F.col("above").alias("next")), "above").select("user_key", F.col("next").alias("above")))
    return totals.select(
        "user_key", "direct_invitees", "descendants", cents_to_amount(F.col("direct_fee")).alias("direct_revenue"), cents_to_amount(F.col("fee")).alias("total_revenue")
    )


REFERRER_VALUE_SQL = f"""
WITH RECURSIVE {_FOREST},
placed AS (SELECT user_key, parent_key FROM chain WHERE root_key IS NOT NULL AND parent_key IS NOT NULL),
above AS (
  SELECT user_key, parent_key AS up, 1 AS steps FROM placed
  UNION ALL SELECT a.user_key, p.parent_key, steps + 1 FROM above a JOIN placed p ON p.user_key = a.up),
fee AS (
  SELECT user_key, sum(CAST(round(fee_inr * 100) AS HUGEINT)) AS fee
  FROM (SELECT DISTINCT txn_id, user_key, fee_inr FROM investments WHERE lower(trim(status)) = 'success') GROUP BY 1)
SELECT up AS user_key, count(*) FILTER (WHERE steps = 1) AS direct_invitees, count(*) AS descendants,
       CAST(coalesce(sum(fee) FILTER (WHERE steps = 1), 0) AS DOUBLE) / 100 AS direct_revenue, CAST(coalesce(sum(fee), 0) AS DOUBLE) / 100 AS total_revenue
FROM above LEFT JOIN fee USING (user_key) GROUP BY 1
"""
