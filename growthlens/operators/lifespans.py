"""How long users stay, when many of them have not left yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.operators.activity_sql import _CLEAN_EXPORT


def lifespan_by_channel(users: DataFrame) -> DataFrame:
    """Per channel and day of life on which users left: the share that stays longer, and the mean days lived so far.

    This is the Kaplan-Meier estimate. A Churned user's lifespan ended after
    retention_days; an Active user counts among those at risk up to that day and
    then drops out. Users without either value take no part. Each channel is
    reduced to one row per day of life before any of it is ordered.
    """
    known = users.where("retention_days IS NOT NULL AND churn_status IS NOT NULL")
    days = known.groupBy("acquisition_channel", F.greatest("retention_days", F.lit(0)).alias("lifespan_days")).agg(
        F.count("*").alias("users"), F.count_if(F.col("churn_status") == "Churned").alias("ended")
    )
    channel = Window.partitionBy("acquisition_channel")
    at_risk = F.sum("users").over(channel.orderBy(F.desc("lifespan_days")))
    by_day = channel.orderBy("lifespan_days")
    ends = days.withColumn("at_risk", at_risk).where("ended > 0")
    ends = ends.withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(by_day))
    area = F.lag("survival", 1, 1.0).over(by_day) * (F.col("lifespan_days") - F.lag("lifespan_days", 1, 0).over(by_day))
    return (
        ends.withColumn("area", area)
        .select("acquisition_channel", "lifespan_days", "at_risk", "ended", "survival", F.sum("area").over(by_day).alias("expected_days"))
        .orderBy("acquisition_channel", "lifespan_days")
    )


LIFESPAN_BY_CHANNEL_SQL = f"""
WITH {_CLEAN_EXPORT},
u AS (
  SELECT acquisition_channel AS ch, greatest(retention_days, 0) AS t, churn_status = 'Churned' AS gone
  FROM clean WHERE retention_days IS NOT NULL AND churn_status IS NOT NULL),
ends AS (SELECT ch, t, count(*) AS ended FROM u WHERE gone GROUP BY ALL),
risk AS (SELECT e.ch, e.t, e.ended, count(*) AS at_risk FROM ends e JOIN u ON u.ch IS NOT DISTINCT FROM e.ch AND u.t >= e.t GROUP BY ALL),
curve AS (
  SELECT a.ch, a.t, a.at_risk, a.ended, product(1 - b.ended / b.at_risk) AS survival
  FROM risk a JOIN risk b ON b.ch IS NOT DISTINCT FROM a.ch AND b.t <= a.t GROUP BY ALL),
steps AS (
  SELECT *, t - coalesce(lag(t) OVER w, 0) AS width, coalesce(lag(survival) OVER w, 1) AS height
  FROM curve WINDOW w AS (PARTITION BY ch ORDER BY t))
SELECT ch AS acquisition_channel, t AS lifespan_days, at_risk, ended, survival,
       sum(width * height) OVER (PARTITION BY ch ORDER BY t) AS expected_days
FROM steps
"""
