"""growthlens: growth and product analytics for a consumer savings app, on Spark.

The library turns per-user snapshots and raw activity logs (profiles, sessions,
identity checks, money movements, referral invites) into the KPIs a growth team
watches: signups, active users, activation and conversion funnels, cohort
retention, churn, referral spread and unit economics by acquisition channel.

Every operator takes and returns lazy DataFrames built from Spark's own
expressions, so a plan runs the same on a laptop and on a cluster.
"""

__version__ = "0.1.0"
