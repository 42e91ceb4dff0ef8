"""Plain SQL statements of the snapshot KPIs and reports, for cross-checking in any SQL engine.

Each constant states, over a table app_users (and channel_budgets), what the
same-named operator returns. They are written for DuckDB: rounding is spelled
out with integer division so that ties resolve exactly as the operators do.
"""

from __future__ import annotations


def _pct(a: str, b: str, dp: int = 2) -> str:
    """100 * a / b rounded half away from zero to dp decimals, exactly, for counts."""
    return (
        f"CASE WHEN ({b}) > 0 THEN CAST((CAST({a} AS HUGEINT) * {2 * 10 ** (dp + 2)} + ({b})) "
        f"// (2 * CAST({b} AS HUGEINT)) AS DOUBLE) / {10 ** dp} END"
    )


def _ratio0(a: str, b: str) -> str:
    """a / b rounded half away from zero to an integer, for non-negative integers."""
    return f"CASE WHEN ({b}) > 0 THEN CAST((2 * CAST({a} AS HUGEINT) + ({b})) // (2 * CAST({b} AS HUGEINT)) AS DOUBLE) END"


_CENTS = "CAST(ROUND(revenue * 100) AS HUGEINT)"


def _money_mean(total: str, n: str) -> str:
    """total cents / n rounded half away from zero to cents, as currency."""
    return (
        f"CASE WHEN ({n}) > 0 AND ({total}) IS NOT NULL THEN "
        f"CAST(SIGN({total}) * ((2 * ABS({total}) + ({n})) // (2 * ({n}))) AS DOUBLE) / 100 END"
    )


def _ltv(total: str, n: str, rsum: str, rn: str) -> str:
    num = f"(({total}) * ({rsum}) * 7)"
    den = f"(({n}) * ({rn}) * 300)"
    return (
        f"CASE WHEN ({n}) > 0 AND ({rn}) > 0 AND ({total}) IS NOT NULL THEN "
        f"CAST(SIGN({num}) * ((2 * ABS({num}) + {den}) // (2 * {den})) AS DOUBLE) / 100 END"
    )


TOTAL_USERS_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS total_users FROM app_users"

NEW_USERS_BY_MONTH_SQL = """
SELECT strftime(signup_date, '%Y-%m') AS signup_month, CAST(COUNT(*) AS BIGINT) AS new_users
FROM app_users GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

DAU_SQL = "SELECT CAST(COUNT(*) FILTER (WHERE last_active_date = DATE '2026-06-15') AS BIGINT) AS dau FROM app_users"

WAU_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE last_active_date BETWEEN DATE '2026-06-09' AND DATE '2026-06-15') AS BIGINT) AS wau
FROM app_users
"""

MAU_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE last_active_date BETWEEN DATE '2026-05-17' AND DATE '2026-06-15') AS BIGINT) AS mau
FROM app_users
"""

DAU_MAU_STICKINESS_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE last_active_date = DATE '2026-06-15') AS DOUBLE)
       / NULLIF(COUNT(*) FILTER (WHERE last_active_date BETWEEN DATE '2026-05-17' AND DATE '2026-06-15'), 0)
       AS dau_mau_stickiness
FROM app_users
"""

ACTIVATION_RATE_SQL = f"""
SELECT {_pct("COUNT(*) FILTER (WHERE kyc_status = 'Verified')", "COUNT(*)")} AS activation_rate_pct FROM app_users
"""

CONVERSION_RATE_SQL = f"""
SELECT {_pct("COUNT(*) FILTER (WHERE first_investment = 'Yes')", "COUNT(*)")} AS conversion_rate_pct FROM app_users
"""

KYC_COMPLETION_RATE_SQL = f"""
SELECT {_pct("COUNT(*) FILTER (WHERE kyc_status = 'Verified')",
             "COUNT(*) FILTER (WHERE kyc_status IN ('Verified', 'In Progress', 'Rejected'))")}
       AS kyc_completion_rate_pct
FROM app_users
"""

FIRST_INVESTMENT_RATE_SQL = f"""
SELECT {_pct("COUNT(*) FILTER (WHERE first_investment = 'Yes')", "COUNT(*)")} AS first_investment_rate_pct
FROM app_users WHERE kyc_status = 'Verified'
"""

ARPU_SQL = f"SELECT {_money_mean(f'SUM({_CENTS})', 'COUNT(*)')} AS arpu FROM app_users"

ARPPU_SQL = f"SELECT {_money_mean(f'SUM({_CENTS})', 'COUNT(*)')} AS arppu FROM app_users WHERE first_investment = 'Yes'"

ESTIMATED_LTV_SQL = f"""
SELECT {_ltv(f"SUM({_CENTS})", "COUNT(*)", "SUM(retention_days)", "COUNT(retention_days)")} AS estimated_ltv
FROM app_users
"""

CAC_BY_CHANNEL_SQL = f"""
WITH n AS (SELECT acquisition_channel, COUNT(*) AS signups FROM app_users GROUP BY 1)
SELECT b.acquisition_channel, {_ratio0("b.monthly_spend * 12", "n.signups")} AS cac_inr
FROM channel_budgets b JOIN n ON b.acquisition_channel = n.acquisition_channel
ORDER BY cac_inr, b.acquisition_channel
"""

RETENTION_RATE_SQL = f"""
SELECT {_pct("COUNT(*) FILTER (WHERE churn_status = 'Active')", "COUNT(*)")} AS retention_rate_pct FROM app_users
"""

COHORT_RETENTION_SQL = f"""
SELECT strftime(signup_date, '%Y-%m') AS signup_month, CAST(COUNT(*) AS BIGINT) AS cohort_size,
       {_pct("COUNT(*) FILTER (WHERE churn_status = 'Active')", "COUNT(*)")} AS retention_rate_pct
FROM app_users GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

CHURN_RATE_SQL = f"""
SELECT {_pct("COUNT(*) FILTER (WHERE churn_status = 'Churned')", "COUNT(*)")} AS churn_rate_pct FROM app_users
"""

CHURN_BY_CHANNEL_SQL = f"""
SELECT acquisition_channel, CAST(COUNT(*) AS BIGINT) AS users,
       {_pct("COUNT(*) FILTER (WHERE churn_status = 'Churned')", "COUNT(*)")} AS churn_rate_pct
FROM app_users GROUP BY 1 ORDER BY churn_rate_pct DESC, acquisition_channel NULLS FIRST
"""

REFERRAL_RATE_SQL = f"""
SELECT {_pct("COUNT(*) FILTER (WHERE referral_status = 'Referred Others')", "COUNT(*)")} AS referral_rate_pct
FROM app_users
"""

_FUNNEL_COUNTS = """
SELECT acquisition_channel,
       CAST(COUNT(*) AS BIGINT) AS signups,
       CAST(COUNT(*) FILTER (WHERE kyc_status = 'Verified') AS BIGINT) AS kyc_verified,
       CAST(COUNT(*) FILTER (WHERE first_investment = 'Yes') AS BIGINT) AS invested,
       CAST(COUNT(*) FILTER (WHERE churn_status = 'Active') AS BIGINT) AS retained
FROM app_users GROUP BY 1
"""

FUNNEL_BY_CHANNEL_SQL = f"""
WITH c AS ({_FUNNEL_COUNTS})
SELECT acquisition_channel, signups, kyc_verified, invested, retained,
       {_pct("kyc_verified", "signups", 1)} AS activation_pct,
       {_pct("invested", "signups", 1)} AS conversion_pct,
       {_pct("retained", "signups", 1)} AS retention_pct
FROM c ORDER BY conversion_pct DESC, acquisition_channel NULLS FIRST
"""

FILTER_USERS_SQL = """
SELECT * FROM app_users
WHERE signup_date BETWEEN DATE '2025-10-01' AND DATE '2026-03-31'
  AND acquisition_channel IN ('Organic', 'Referral')
  AND city_tier IN ('Tier 1')
  AND age_group IN ('25-34', '35-44')
"""

OVERVIEW_CARDS_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_users,
       CAST(COUNT(*) FILTER (WHERE last_active_date BETWEEN DATE '2026-05-17' AND DATE '2026-06-15') AS BIGINT) AS mau,
       {_pct("COUNT(*) FILTER (WHERE kyc_status = 'Verified')", "COUNT(*)")} AS activation_rate_pct,
       {_pct("COUNT(*) FILTER (WHERE first_investment = 'Yes')", "COUNT(*)")} AS conversion_rate_pct,
       {_pct("COUNT(*) FILTER (WHERE churn_status = 'Active')", "COUNT(*)")} AS retention_rate_pct,
       {_money_mean(f"SUM({_CENTS})", "COUNT(*)")} AS arpu
FROM app_users
"""

FUNNEL_DROPOFF_SQL = f"""
WITH c AS (
  SELECT COUNT(*) AS s1,
         COUNT(*) FILTER (WHERE kyc_status = 'Verified') AS s2,
         COUNT(*) FILTER (WHERE kyc_status = 'Verified' AND first_investment = 'Yes') AS s3
  FROM app_users)
SELECT 1 AS step, 'signup' AS stage, CAST(s1 AS BIGINT) AS users, {_pct("s1", "s1")} AS pct_of_signups,
       CAST(NULL AS BIGINT) AS lost_users, CAST(NULL AS DOUBLE) AS dropoff_pct FROM c
UNION ALL
SELECT 2, 'kyc_verified', CAST(s2 AS BIGINT), {_pct("s2", "s1")}, CAST(s1 - s2 AS BIGINT), {_pct("s1 - s2", "s1")} FROM c
UNION ALL
SELECT 3, 'invested', CAST(s3 AS BIGINT), {_pct("s3", "s1")}, CAST(s2 - s3 AS BIGINT), {_pct("s2 - s3", "s2")} FROM c
ORDER BY step
"""

CHANNEL_BREAKDOWN_SQL = f"""
WITH c AS ({_FUNNEL_COUNTS}),
w AS (SELECT arg_min(invested, CAST(invested AS DOUBLE) / signups) AS wi,
             arg_min(signups, CAST(invested AS DOUBLE) / signups) AS ws,
             SUM(signups) AS total FROM c)
SELECT acquisition_channel, signups, kyc_verified, invested, retained,
       {_pct("kyc_verified", "signups", 1)} AS activation_pct,
       {_pct("invested", "signups", 1)} AS conversion_pct,
       {_pct("retained", "signups", 1)} AS retention_pct,
       {_pct("signups", "total")} AS signup_share_pct,
       CASE WHEN wi > 0 THEN CAST((CAST(invested * ws AS HUGEINT) * 200 + signups * wi)
            // (2 * CAST(signups * wi AS HUGEINT)) AS DOUBLE) / 100 END AS conversion_vs_worst
FROM c, w ORDER BY conversion_pct DESC, acquisition_channel NULLS FIRST
"""

CHURN_BY_SEGMENT_SQL = f"""
SELECT 'acquisition_channel' AS dimension, acquisition_channel AS segment, CAST(COUNT(*) AS BIGINT) AS users,
       {_pct("COUNT(*) FILTER (WHERE churn_status = 'Churned')", "COUNT(*)")} AS churn_rate_pct
FROM app_users GROUP BY 2
UNION ALL
SELECT 'device', device, CAST(COUNT(*) AS BIGINT),
       {_pct("COUNT(*) FILTER (WHERE churn_status = 'Churned')", "COUNT(*)")}
FROM app_users GROUP BY 2
"""

MONETIZATION_CARDS_SQL = f"""
SELECT {_money_mean(f"SUM({_CENTS}) FILTER (WHERE first_investment = 'Yes')",
                    "COUNT(*) FILTER (WHERE first_investment = 'Yes')")} AS arppu,
       {_ltv(f"SUM({_CENTS})", "COUNT(*)", "SUM(retention_days)", "COUNT(retention_days)")} AS estimated_ltv
FROM app_users
"""

LTV_VS_CAC_SQL = f"""
WITH g AS (
  SELECT acquisition_channel,
         {_ltv(f"SUM({_CENTS})", "COUNT(*)", "SUM(retention_days)", "COUNT(retention_days)")} AS estimated_ltv,
         COUNT(*) AS n
  FROM app_users GROUP BY 1),
j AS (
  SELECT g.acquisition_channel, g.estimated_ltv, {_ratio0("b.monthly_spend * 12", "g.n")} AS cac_inr
  FROM g JOIN channel_budgets b ON g.acquisition_channel = b.acquisition_channel)
SELECT acquisition_channel, estimated_ltv, cac_inr,
       CASE WHEN cac_inr <> 0 THEN estimated_ltv / cac_inr END AS ltv_cac_ratio,
       estimated_ltv > cac_inr AS profitable
FROM j ORDER BY acquisition_channel
"""

CAC_SPREAD_SQL = f"""
WITH n AS (SELECT acquisition_channel, COUNT(*) AS signups FROM app_users GROUP BY 1),
c AS (SELECT b.acquisition_channel AS ch, {_ratio0("b.monthly_spend * 12", "n.signups")} AS cac
      FROM channel_budgets b JOIN n ON b.acquisition_channel = n.acquisition_channel)
SELECT (SELECT ch FROM c ORDER BY cac, ch LIMIT 1) AS cheapest_channel,
       (SELECT MIN(cac) FROM c) AS min_cac,
       (SELECT ch FROM c ORDER BY cac DESC, ch LIMIT 1) AS costliest_channel,
       (SELECT MAX(cac) FROM c) AS max_cac,
       (SELECT MAX(cac) / NULLIF(MIN(cac), 0) FROM c) AS cac_multiple
"""

RETENTION_BY_REFERRAL_SQL = f"""
WITH g AS (
  SELECT referral_status, COUNT(*) AS users, COUNT(*) FILTER (WHERE churn_status = 'Active') AS act
  FROM app_users GROUP BY 1),
o AS (SELECT SUM(users) AS n, SUM(act) AS a FROM g),
r AS (SELECT referral_status, CAST(users AS BIGINT) AS users, {_pct("act", "users")} AS retention_rate_pct,
             {_pct("o.a", "o.n")} AS overall_pct FROM g, o)
SELECT referral_status, users, retention_rate_pct, overall_pct,
       ROUND(retention_rate_pct - overall_pct, 2) AS lift_pts
FROM r ORDER BY referral_status NULLS FIRST
"""

RETENTION_BY_SESSION_BAND_SQL = f"""
SELECT CASE WHEN session_count < 15 THEN '<15' WHEN session_count < 40 THEN '15-39'
            WHEN session_count >= 40 THEN '40+' END AS session_band,
       CAST(COUNT(*) AS BIGINT) AS users,
       {_pct("COUNT(*) FILTER (WHERE churn_status = 'Active')", "COUNT(*)")} AS retention_rate_pct
FROM app_users GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

KYC_DISTRIBUTION_SQL = """
WITH g AS (SELECT kyc_status, COUNT(*) AS users FROM app_users WHERE kyc_status IS NOT NULL GROUP BY 1),
t AS (SELECT SUM(users) AS total FROM g)
SELECT kyc_status, CAST(users AS BIGINT) AS users,
       CAST((users * 1000) // total
            + CASE WHEN 2 * ((users * 1000) % total) > total
                     OR (2 * ((users * 1000) % total) = total AND ((users * 1000) // total) % 2 = 1)
                   THEN 1 ELSE 0 END AS DOUBLE) / 1000 AS share
FROM g, t ORDER BY users DESC, kyc_status
"""

DERIVE_RETENTION_DAYS_SQL = """
SELECT user_id, retention_days,
       CASE WHEN signup_date IS NOT NULL AND last_active_date IS NOT NULL THEN
         CAST(GREATEST(date_diff('day', signup_date, last_active_date), 0) AS INTEGER) END AS retention_days_derived
FROM app_users
"""

CHURN_LABEL_SQL = """
SELECT user_id, last_active_date,
       CASE WHEN date_diff('day', last_active_date, DATE '2026-06-30') < 30 THEN 'Active'
            WHEN date_diff('day', last_active_date, DATE '2026-06-30') >= 30 THEN 'Churned' END
       AS churn_status_derived
FROM app_users
"""

CLAMP_LAST_ACTIVE_SQL = """
SELECT user_id, last_active_date,
       CASE WHEN last_active_date IS NOT NULL THEN
         LEAST(CASE WHEN signup_date IS NOT NULL AND signup_date > last_active_date THEN signup_date
                    ELSE last_active_date END, DATE '2026-06-30') END AS last_active_clamped
FROM app_users
"""

TENURE_AND_SESSION_RATE_SQL = """
WITH t AS (SELECT user_id, session_count,
                  CASE WHEN signup_date IS NOT NULL THEN
                    CAST(GREATEST(date_diff('day', signup_date, DATE '2026-06-30'), 1) AS INTEGER) END AS tenure_days
           FROM app_users)
SELECT user_id, tenure_days, CAST(session_count AS DOUBLE) / (CAST(tenure_days AS DOUBLE) / 7.0) AS sessions_per_week
FROM t
"""

SNAPSHOT_SQL = {
    "total_users": TOTAL_USERS_SQL,
    "new_users_by_month": NEW_USERS_BY_MONTH_SQL,
    "dau": DAU_SQL,
    "wau": WAU_SQL,
    "mau": MAU_SQL,
    "dau_mau_stickiness": DAU_MAU_STICKINESS_SQL,
    "activation_rate": ACTIVATION_RATE_SQL,
    "conversion_rate": CONVERSION_RATE_SQL,
    "kyc_completion_rate": KYC_COMPLETION_RATE_SQL,
    "first_investment_rate": FIRST_INVESTMENT_RATE_SQL,
    "arpu": ARPU_SQL,
    "arppu": ARPPU_SQL,
    "estimated_ltv": ESTIMATED_LTV_SQL,
    "cac_by_channel": CAC_BY_CHANNEL_SQL,
    "retention_rate": RETENTION_RATE_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "churn_rate": CHURN_RATE_SQL,
    "churn_by_channel": CHURN_BY_CHANNEL_SQL,
    "referral_rate": REFERRAL_RATE_SQL,
    "funnel_by_channel": FUNNEL_BY_CHANNEL_SQL,
    "filter_users": FILTER_USERS_SQL,
    "overview_cards": OVERVIEW_CARDS_SQL,
    "funnel_dropoff": FUNNEL_DROPOFF_SQL,
    "channel_breakdown": CHANNEL_BREAKDOWN_SQL,
    "churn_by_segment": CHURN_BY_SEGMENT_SQL,
    "monetization_cards": MONETIZATION_CARDS_SQL,
    "ltv_vs_cac": LTV_VS_CAC_SQL,
    "cac_spread": CAC_SPREAD_SQL,
    "retention_by_referral": RETENTION_BY_REFERRAL_SQL,
    "retention_by_session_band": RETENTION_BY_SESSION_BAND_SQL,
    "kyc_distribution": KYC_DISTRIBUTION_SQL,
    "derive_retention_days": DERIVE_RETENTION_DAYS_SQL,
    "churn_label": CHURN_LABEL_SQL,
    "clamp_last_active": CLAMP_LAST_ACTIVE_SQL,
    "tenure_and_session_rate": TENURE_AND_SESSION_RATE_SQL,
}

_TIER1 = "('karavali', 'sundarpur', 'nilgaon', 'ravipuram', 'meghnagar', 'tarakonda')"
_CITY_KEY = "lower(nfc_normalize(regexp_replace(regexp_replace(city, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')))"

DERIVE_CITY_TIER_SQL = f"""
SELECT user_id, city,
       CASE WHEN city IS NULL THEN NULL WHEN {_CITY_KEY} IN {_TIER1} THEN 'Tier 1' ELSE 'Tier 2/3' END
       AS city_tier_derived
FROM app_users
"""

_PROPENSITY = """
CASE WHEN c IS NULL OR a IS NULL THEN NULL ELSE LEAST(GREATEST(0.5 * c * a * t * d, 0.02), 0.98) END
"""

_SCORED = """
scored AS (
  SELECT *,
    CASE acquisition_channel WHEN 'Organic' THEN 1.25 WHEN 'Referral' THEN 1.35
      WHEN 'Paid Social (Meta/Insta)' THEN 0.75 WHEN 'Influencer' THEN 0.85 WHEN 'Google Ads' THEN 1.05
      WHEN 'App Store Search' THEN 1.10 END::DOUBLE AS c,
    CASE age_group WHEN '18-24' THEN 0.9 WHEN '25-34' THEN 1.15 WHEN '35-44' THEN 1.05 WHEN '45+' THEN 0.85 END::DOUBLE AS a,
    CASE WHEN city_tier = 'Tier 1' THEN 1.1 ELSE 0.95 END::DOUBLE AS t,
    CASE WHEN device = 'iOS' THEN 1.08 ELSE 1.0 END::DOUBLE AS d
  FROM app_users)
"""

PROPENSITY_SCORE_SQL = f"""
WITH {_SCORED}
SELECT user_id, {_PROPENSITY} AS propensity FROM scored
"""

STAGE_LIKELIHOODS_SQL = f"""
WITH {_SCORED}, p AS (
  SELECT user_id, kyc_status, acquisition_channel, {_PROPENSITY} AS p,
         CASE WHEN first_investment = 'Yes' THEN 1.0 ELSE 0.0 END AS inv
  FROM scored)
SELECT user_id, 0.35 + 0.4 * p AS p_verify,
       CASE WHEN kyc_status = 'Verified' THEN CASE WHEN p IS NOT NULL THEN LEAST(GREATEST(0.85 * p, 0.03), 0.95) END
            ELSE 0.0 END AS p_invest,
       CASE WHEN acquisition_channel = 'Referral' THEN 0.0 ELSE 0.10 + 0.25 * inv END AS p_refer,
       CASE WHEN p IS NOT NULL THEN LEAST(GREATEST(0.75 - 0.55 * p - 0.15 * inv, 0.03), 0.95) END AS p_churn
FROM p
"""

GATE_INVESTMENT_SQL = """
SELECT user_id,
       CASE WHEN kyc_status = 'Verified' AND investment_amount > 0 THEN 'Yes' ELSE 'No' END AS first_investment_gated,
       CASE WHEN kyc_status = 'Verified' AND investment_amount > 0
            THEN round_even(LEAST(GREATEST(investment_amount, 50.0), 250000.0), 2) ELSE 0.0 END AS investment_amount_gated
FROM app_users
"""

DERIVE_REFERRAL_STATUS_SQL = """
WITH refs AS (
  SELECT DISTINCT inviter_key FROM referral_invites
  WHERE invitee_key IS NOT NULL AND invitee_key <> inviter_key),
u AS (
  SELECT *, CASE WHEN regexp_matches(user_id, '^U[0-9]+$') THEN CAST(substr(user_id, 2) AS BIGINT) - 100000 END AS k
  FROM app_users)
SELECT u.user_id, u.acquisition_channel,
       CASE WHEN u.acquisition_channel = 'Referral' THEN 'Was Referred'
            WHEN r.inviter_key IS NOT NULL THEN 'Referred Others' ELSE 'None' END AS referral_status_derived
FROM u LEFT JOIN refs r ON r.inviter_key = u.k
"""

FEE_REVENUE_SQL = """
WITH x AS (
  SELECT user_id, first_investment,
         CASE WHEN retention_days IS NOT NULL
              THEN CAST(round(investment_amount * 100) AS HUGEINT) * GREATEST(retention_days, 15) END AS num
  FROM app_users),
q AS (SELECT *, abs(num) // 3750 AS fq, abs(num) % 3750 AS r FROM x)
SELECT user_id,
       CASE WHEN first_investment = 'Yes' THEN
         CASE WHEN num IS NULL THEN NULL ELSE
           CAST(sign(num) * (fq + CASE WHEN 2 * r > 3750 OR (2 * r = 3750 AND fq % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 100
         END
       ELSE 0.0 END AS revenue_derived
FROM q
"""

ENGAGED_NON_INVESTORS_SQL = """
WITH t AS (SELECT quantile_cont(session_count, 0.7) AS th FROM app_users),
e AS (
  SELECT user_id, session_count, revenue,
         coalesce((first_investment IS NULL OR first_investment <> 'Yes') AND session_count > t.th, false) AS engaged
  FROM app_users, t)
SELECT user_id, session_count, engaged,
       CASE WHEN engaged THEN CAST(CAST(revenue AS DECIMAL(18, 2)) + 13.50 AS DOUBLE) ELSE revenue END AS revenue_credited
FROM e
"""

SEGMENT_MIX_SQL = """
WITH l AS (
  SELECT 'signup_month_of_year' AS dimension, CAST(month(signup_date) AS VARCHAR) AS segment FROM app_users
  UNION ALL SELECT 'acquisition_channel', acquisition_channel FROM app_users
  UNION ALL SELECT 'device', device FROM app_users
  UNION ALL SELECT 'city', city FROM app_users
  UNION ALL SELECT 'age_group', age_group FROM app_users),
g AS (SELECT dimension, segment, count(*) AS users FROM l WHERE segment IS NOT NULL GROUP BY 1, 2)
SELECT dimension, segment, CAST(users AS BIGINT) AS users,
       CAST(users AS DOUBLE) / sum(users) OVER (PARTITION BY dimension) AS share
FROM g
"""


def _bround3(a: str, b: str) -> str:
    n = f"(CAST({a} AS HUGEINT) * 1000)"
    return (
        f"CASE WHEN ({b}) > 0 THEN CAST({n} // ({b}) + CASE WHEN 2 * ({n} % ({b})) > ({b}) "
        f"OR (2 * ({n} % ({b})) = ({b}) AND ({n} // ({b})) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 1000 END"
    )


def _mean_even(total: str, n: str) -> str:
    return (
        f"CASE WHEN ({n}) > 0 THEN CAST(sign({total}) * (abs({total}) // ({n}) + CASE WHEN 2 * (abs({total}) % ({n})) > ({n}) "
        f"OR (2 * (abs({total}) % ({n})) = ({n}) AND (abs({total}) // ({n})) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 100 END"
    )


DATASET_PROFILE_SQL = f"""
WITH a AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE first_investment = 'Yes') AS inv,
         count(*) FILTER (WHERE churn_status = 'Churned') AS ch,
         sum({_CENTS}) AS rev, count(revenue) AS rn,
         sum({_CENTS}) FILTER (WHERE first_investment = 'Yes') AS irev,
         count(revenue) FILTER (WHERE first_investment = 'Yes') AS irn
  FROM app_users)
SELECT CAST(n AS BIGINT) AS row_count, {_bround3("inv", "n")} AS investment_rate, {_bround3("ch", "n")} AS churn_rate,
       {_mean_even("rev", "rn")} AS avg_revenue, {_mean_even("irev", "irn")} AS avg_investor_revenue
FROM a
"""

SNAPSHOT_AUDIT_SQL = f"""
WITH a AS (
  SELECT count(*) - count(DISTINCT user_id) AS duplicate_user_id,
    count(*) FILTER (WHERE user_id IS NULL OR signup_date IS NULL OR acquisition_channel IS NULL OR device IS NULL
      OR city IS NULL OR city_tier IS NULL OR age_group IS NULL OR kyc_status IS NULL OR first_investment IS NULL
      OR investment_amount IS NULL OR referral_status IS NULL OR session_count IS NULL OR last_active_date IS NULL
      OR retention_days IS NULL OR revenue IS NULL OR churn_status IS NULL) AS null_value,
    count(*) FILTER (WHERE coalesce(acquisition_channel NOT IN ('Organic', 'Referral', 'Paid Social (Meta/Insta)',
        'Influencer', 'Google Ads', 'App Store Search'), false)
      OR coalesce(device NOT IN ('Android', 'iOS'), false)
      OR coalesce(city_tier NOT IN ('Tier 1', 'Tier 2/3'), false)
      OR coalesce(age_group NOT IN ('18-24', '25-34', '35-44', '45+'), false)
      OR coalesce(kyc_status NOT IN ('Verified', 'In Progress', 'Rejected', 'Not Started'), false)
      OR coalesce(first_investment NOT IN ('Yes', 'No'), false)
      OR coalesce(referral_status NOT IN ('Was Referred', 'Referred Others', 'None'), false)
      OR coalesce(churn_status NOT IN ('Active', 'Churned'), false)) AS unknown_label,
    count(*) FILTER (WHERE coalesce((city_tier = 'Tier 1') <> ({_CITY_KEY} IN {_TIER1}), false)) AS tier_mismatch,
    count(*) FILTER (WHERE coalesce(first_investment = 'Yes' AND kyc_status <> 'Verified', false)) AS investor_not_verified,
    count(*) FILTER (WHERE coalesce(first_investment = 'Yes' AND (investment_amount < 50 OR investment_amount > 250000), false)
      OR coalesce(first_investment <> 'Yes' AND investment_amount <> 0, false)) AS amount_out_of_range,
    count(*) FILTER (WHERE coalesce((referral_status = 'Was Referred') <> (acquisition_channel = 'Referral'), false))
      AS referral_mismatch,
    count(*) FILTER (WHERE coalesce(session_count < 1, false)) AS sessions_below_one,
    count(*) FILTER (WHERE coalesce(revenue < 0, false)) AS negative_revenue,
    count(*) FILTER (WHERE coalesce(last_active_date < signup_date, false) OR coalesce(signup_date > DATE '2026-06-30', false)
      OR coalesce(last_active_date > DATE '2026-06-30', false)) AS date_out_of_range,
    count(*) FILTER (WHERE coalesce(retention_days <> date_diff('day', signup_date, last_active_date), false))
      AS retention_days_mismatch,
    count(*) FILTER (WHERE coalesce(churn_status <> CASE WHEN date_diff('day', last_active_date, DATE '2026-06-30') < 30
      THEN 'Active' WHEN date_diff('day', last_active_date, DATE '2026-06-30') >= 30 THEN 'Churned' END, false))
      AS churn_label_mismatch
  FROM app_users)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM a
UNPIVOT (violations FOR rule IN (duplicate_user_id, null_value, unknown_label, tier_mismatch, investor_not_verified,
  amount_out_of_range, referral_mismatch, sessions_below_one, negative_revenue, date_out_of_range,
  retention_days_mismatch, churn_label_mismatch))
"""

SEGMENT_SQL = {
    "derive_city_tier": DERIVE_CITY_TIER_SQL,
    "propensity_score": PROPENSITY_SCORE_SQL,
    "stage_likelihoods": STAGE_LIKELIHOODS_SQL,
    "gate_investment": GATE_INVESTMENT_SQL,
    "derive_referral_status": DERIVE_REFERRAL_STATUS_SQL,
    "fee_revenue": FEE_REVENUE_SQL,
    "engaged_non_investors": ENGAGED_NON_INVESTORS_SQL,
    "segment_mix": SEGMENT_MIX_SQL,
    "dataset_profile": DATASET_PROFILE_SQL,
    "snapshot_audit": SNAPSHOT_AUDIT_SQL,
}
SNAPSHOT_SQL.update(SEGMENT_SQL)

_SCORECARD_PARTS = (
    ("total_users", "total_users", TOTAL_USERS_SQL),
    ("mau", "mau", MAU_SQL),
    ("activation_rate_pct", "activation_rate_pct", ACTIVATION_RATE_SQL),
    ("conversion_rate_pct", "conversion_rate_pct", CONVERSION_RATE_SQL),
    ("kyc_completion_rate_pct", "kyc_completion_rate_pct", KYC_COMPLETION_RATE_SQL),
    ("first_investment_rate_pct", "first_investment_rate_pct", FIRST_INVESTMENT_RATE_SQL),
    ("retention_rate_pct", "retention_rate_pct", RETENTION_RATE_SQL),
    ("churn_rate_pct", "churn_rate_pct", CHURN_RATE_SQL),
    ("arpu", "arpu", ARPU_SQL),
    ("arppu", "arppu", ARPPU_SQL),
    ("estimated_ltv", "estimated_ltv", ESTIMATED_LTV_SQL),
    ("referral_rate_pct", "referral_rate_pct", REFERRAL_RATE_SQL),
    ("cac_min_inr", "min_cac", CAC_SPREAD_SQL),
    ("cac_max_inr", "max_cac", CAC_SPREAD_SQL),
)

KPI_SCORECARD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{kpi}' AS kpi, CAST({col} AS DOUBLE) AS value FROM ({sql.strip()})" for kpi, col, sql in _SCORECARD_PARTS
)
SNAPSHOT_SQL["kpi_scorecard"] = KPI_SCORECARD_SQL
