"""Plain SQL statements of the log-based analyses, for cross-checking in DuckDB.

Each constant states, over the raw tables (app_sessions, user_profiles,
kyc_checks, investments, referral_invites, channel_budgets, app_users), what
the same-named job returns. They favour the most direct formulation over
speed: windows of days are joins against a calendar, chains are recursive
walks, and rounding is spelled out with integer division.
"""

from __future__ import annotations

from growthlens.operators.snapshot_sql import _pct, _ratio0

_UTC_DATE = "CAST(timezone('UTC', {c}) AS DATE)"


def _utc(c: str) -> str:
    return _UTC_DATE.format(c=c)


# Sessions kept once with their earliest delivery, impossible clocks removed, with their UTC day.
_VALID = f"""
first_delivery AS (
  SELECT session_id,
         min(ingested_at) AS ingested_at,
         arg_min(user_key, ingested_at) AS user_key,
         arg_min(started_at, ingested_at) AS started_at,
         arg_min_null(app_version, ingested_at) AS app_version,
         arg_min_null(duration_s, ingested_at) AS duration_s
  FROM app_sessions GROUP BY session_id),
valid AS (
  SELECT *, {_utc("started_at")} AS d FROM first_delivery
  WHERE started_at <= ingested_at AND started_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    AND {_utc("started_at")} <= DATE '2026-06-30'),
cal AS (SELECT CAST(unnest(generate_series(DATE '2025-07-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS d)
"""

_CLEAN = "lower(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"


def _channel(c: str) -> str:
    k = _CLEAN.format(c=c)
    return (
        f"CASE {k} WHEN 'organic' THEN 'Organic' WHEN 'referral' THEN 'Referral' "
        f"WHEN 'paid social (meta/insta)' THEN 'Paid Social (Meta/Insta)' WHEN 'influencer' THEN 'Influencer' "
        f"WHEN 'google ads' THEN 'Google Ads' WHEN 'app store search' THEN 'App Store Search' END"
    )


def _status(c: str, values: tuple[str, ...]) -> str:
    k = _CLEAN.format(c=c)
    whens = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values)
    return f"CASE {k} {whens} END"


_PROFILES = f"""
signup AS (SELECT user_key, min(signup_ts) AS signup_ts FROM user_profiles GROUP BY user_key),
latest AS (
  SELECT * FROM user_profiles
  QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY updated_at DESC, signup_ts DESC NULLS LAST,
    acquisition_channel DESC NULLS LAST, device DESC NULLS LAST, city DESC NULLS LAST, age_group DESC NULLS LAST,
    referrer_key DESC NULLS LAST, install_referrer DESC NULLS LAST) = 1),
current AS (SELECT user_key, acquisition_channel AS raw_channel FROM latest),
chan AS (SELECT user_key, {_channel("raw_channel")} AS channel FROM current),
cohort AS (
  SELECT s.user_key, s.signup_ts, {_utc("s.signup_ts")} AS sd,
         date_trunc('month', {_utc("s.signup_ts")}) AS cm
  FROM signup s WHERE s.signup_ts IS NOT NULL)
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH {_VALID}
SELECT cal.d AS activity_date,
       CAST(count(DISTINCT v.user_key) AS BIGINT) AS dau,
       CAST(count(v.session_id) AS BIGINT) AS sessions
FROM cal LEFT JOIN valid v ON v.d = cal.d GROUP BY cal.d ORDER BY cal.d
"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH {_VALID},
pairs AS (SELECT DISTINCT user_key, d FROM valid),
w AS (
  SELECT cal.d AS activity_date,
         count(DISTINCT p.user_key) FILTER (WHERE p.d = cal.d) AS dau,
         count(DISTINCT p.user_key) FILTER (WHERE p.d > cal.d - 7) AS wau,
         count(DISTINCT p.user_key) AS mau
  FROM cal LEFT JOIN pairs p ON p.d BETWEEN cal.d - 29 AND cal.d
  GROUP BY cal.d)
SELECT activity_date, CAST(dau AS BIGINT) AS dau, CAST(wau AS BIGINT) AS wau, CAST(mau AS BIGINT) AS mau,
       CASE WHEN mau > 0 THEN CAST(dau AS DOUBLE) / mau END AS stickiness
FROM w ORDER BY activity_date
"""

COHORT_RETENTION_MATRIX_SQL = f"""
WITH {_VALID}, {_PROFILES},
sizes AS (SELECT cm, count(*) AS cohort_size FROM cohort GROUP BY cm),
grid AS (
  SELECT cm, cohort_size, CAST(unnest(generate_series(0, (2026 - year(cm)) * 12 + 6 - month(cm))) AS INTEGER) AS k
  FROM sizes WHERE cm <= DATE '2026-06-01'),
act AS (
  SELECT c.cm, (year(v.d) - year(c.cm)) * 12 + month(v.d) - month(c.cm) AS k, count(DISTINCT c.user_key) AS n
  FROM cohort c JOIN valid v ON v.user_key = c.user_key GROUP BY 1, 2)
SELECT strftime(g.cm, '%Y-%m') AS cohort_month, g.k AS month_offset, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.n, 0) AS BIGINT) AS active_users,
       {_pct("coalesce(a.n, 0)", "g.cohort_size")} AS retention_pct
FROM grid g LEFT JOIN act a ON a.cm = g.cm AND a.k = g.k
ORDER BY 1, 2
"""

DAY_N_RETENTION_SQL = f"""
WITH {_VALID}, {_PROFILES},
u AS (SELECT user_key, sd, CAST(date_trunc('week', sd) AS DATE) AS wk FROM cohort),
hit AS (
  SELECT u.user_key,
         bool_or(v.d = u.sd + 1) AS h1, bool_or(v.d = u.sd + 7) AS h7, bool_or(v.d = u.sd + 30) AS h30
  FROM u JOIN valid v ON v.user_key = u.user_key GROUP BY u.user_key),
g AS (
  SELECT u.wk, count(*) AS n,
         count(*) FILTER (WHERE hit.h1) AS n1, count(*) FILTER (WHERE u.sd + 1 <= DATE '2026-06-30') AS e1,
         count(*) FILTER (WHERE hit.h7) AS n7, count(*) FILTER (WHERE u.sd + 7 <= DATE '2026-06-30') AS e7,
         count(*) FILTER (WHERE hit.h30) AS n30, count(*) FILTER (WHERE u.sd + 30 <= DATE '2026-06-30') AS e30
  FROM u LEFT JOIN hit ON hit.user_key = u.user_key GROUP BY u.wk)
SELECT wk AS cohort_week, CAST(n AS BIGINT) AS cohort_size,
       {_pct("n1", "e1")} AS d1_pct, {_pct("n7", "e7")} AS d7_pct, {_pct("n30", "e30")} AS d30_pct
FROM g ORDER BY 1
"""

GROWTH_ACCOUNTING_SQL = f"""
WITH {_VALID}, {_PROFILES},
months AS (SELECT CAST(unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS m),
act AS (SELECT DISTINCT user_key, CAST(date_trunc('month', d) AS DATE) AS m FROM valid),
sm AS (SELECT user_key, CAST(date_trunc('month', {_utc("signup_ts")}) AS DATE) AS m FROM signup),
per AS (
  SELECT a.m,
         count(*) AS active_users,
         count(*) FILTER (WHERE sm.m = a.m) AS new_users,
         count(*) FILTER (WHERE (sm.m IS NULL OR sm.m <> a.m) AND p.user_key IS NOT NULL) AS retained,
         count(*) FILTER (WHERE (sm.m IS NULL OR sm.m <> a.m) AND p.user_key IS NULL) AS resurrected
  FROM act a
  LEFT JOIN sm ON sm.user_key = a.user_key
  LEFT JOIN act p ON p.user_key = a.user_key AND p.m = CAST(a.m - INTERVAL 1 MONTH AS DATE)
  GROUP BY a.m),
lost AS (
  SELECT CAST(a.m + INTERVAL 1 MONTH AS DATE) AS m, count(*) AS churned
  FROM act a LEFT JOIN act n ON n.user_key = a.user_key AND n.m = CAST(a.m + INTERVAL 1 MONTH AS DATE)
  WHERE n.user_key IS NULL GROUP BY 1)
SELECT strftime(months.m, '%Y-%m') AS activity_month,
       CAST(coalesce(active_users, 0) AS BIGINT) AS active_users, CAST(coalesce(new_users, 0) AS BIGINT) AS new_users,
       CAST(coalesce(retained, 0) AS BIGINT) AS retained, CAST(coalesce(resurrected, 0) AS BIGINT) AS resurrected,
       CAST(coalesce(churned, 0) AS BIGINT) AS churned,
       CASE WHEN coalesce(churned, 0) > 0 THEN CAST(coalesce(new_users, 0) + coalesce(resurrected, 0) AS DOUBLE) / churned END
         AS quick_ratio
FROM months LEFT JOIN per ON per.m = months.m LEFT JOIN lost ON lost.m = months.m
ORDER BY 1
"""

_PER_USER = f"""
users AS (SELECT DISTINCT user_key FROM user_profiles),
counts AS (
  SELECT user_key, count(*) AS n, bool_or(d >= DATE '2026-06-01') AS recent FROM valid GROUP BY user_key),
pu AS (
  SELECT u.user_key, coalesce(c.n, 0) AS n, coalesce(c.recent, false) AS recent
  FROM users u LEFT JOIN counts c ON c.user_key = u.user_key)
"""

RETENTION_BY_ACTIVITY_BAND_SQL = f"""
WITH {_VALID}, {_PER_USER}
SELECT CASE WHEN n < 15 THEN '<15' WHEN n < 40 THEN '15-39' ELSE '40+' END AS session_band,
       CAST(count(*) AS BIGINT) AS users,
       {_pct("count(*) FILTER (WHERE recent)", "count(*)")} AS retention_rate_pct
FROM pu GROUP BY 1 ORDER BY 1
"""

ACTIVITY_CHURN_BY_CHANNEL_SQL = f"""
WITH {_VALID}, {_PROFILES}, {_PER_USER}
SELECT chan.channel AS acquisition_channel, CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE NOT recent) AS BIGINT) AS churned_users,
       {_pct("count(*) FILTER (WHERE NOT recent)", "count(*)")} AS churn_rate_pct
FROM pu LEFT JOIN chan ON chan.user_key = pu.user_key GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

TOP_USERS_BY_SESSIONS_SQL = f"""
WITH {_VALID},
c AS (SELECT user_key, count(*) AS sessions FROM valid GROUP BY user_key)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, user_key) AS INTEGER) AS rank, user_key,
       CAST(sessions AS BIGINT) AS sessions
FROM c ORDER BY rank LIMIT 100
"""

APP_VERSION_ADOPTION_SQL = f"""
WITH {_VALID},
g AS (SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, app_version, count(*) AS sessions
      FROM valid GROUP BY 1, 2)
SELECT week_start, app_version, CAST(sessions AS BIGINT) AS sessions,
       CAST(sessions AS DOUBLE) / sum(sessions) OVER (PARTITION BY week_start) AS share
FROM g ORDER BY 1, 2 NULLS FIRST
"""

SESSIONS_QUALITY_REPORT_SQL = """
WITH s AS (SELECT * FROM app_sessions),
k AS (SELECT DISTINCT user_key FROM user_profiles),
m AS (
  SELECT count(*) AS rows_, count(DISTINCT session_id) AS ds,
         count(*) FILTER (WHERE started_at <= ingested_at
                          AND epoch_us(ingested_at) - epoch_us(started_at) > 86400000000) AS late_rows,
         count(*) FILTER (WHERE started_at > ingested_at OR started_at < TIMESTAMPTZ '2025-07-01 00:00:00+00') AS clock_errors,
         count(*) FILTER (WHERE user_key NOT IN (SELECT user_key FROM k)) AS orphan_rows,
         count(*) FILTER (WHERE device IS NULL) AS null_device,
         count(*) FILTER (WHERE app_version IS NULL) AS null_app_version,
         count(*) FILTER (WHERE duration_s IS NULL) AS null_duration
  FROM s)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'rows' AS metric, rows_ AS value FROM m UNION ALL
  SELECT 'distinct_sessions', ds FROM m UNION ALL
  SELECT 'repeated_deliveries', rows_ - ds FROM m UNION ALL
  SELECT 'late_rows', late_rows FROM m UNION ALL
  SELECT 'clock_errors', clock_errors FROM m UNION ALL
  SELECT 'orphan_rows', orphan_rows FROM m UNION ALL
  SELECT 'null_device', null_device FROM m UNION ALL
  SELECT 'null_app_version', null_app_version FROM m UNION ALL
  SELECT 'null_duration', null_duration FROM m)
"""

_CHECK_STATUS = """CASE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g'))
  WHEN 'in progress' THEN 'In Progress' WHEN 'verified' THEN 'Verified' WHEN 'rejected' THEN 'Rejected' END"""


def _kyc(status: str) -> str:
    """Each user's current identity-check status, where status reads an event's label."""
    return f"""
ev AS (SELECT user_key, check_id, event_ts, {status} AS st FROM kyc_checks),
kyc AS (
  SELECT user_key, arg_max(st, (event_ts, check_id)) AS kyc_status, max(event_ts) AS status_ts,
         arg_max(check_id, (event_ts, check_id)) AS check_id,
         min(event_ts) FILTER (WHERE st = 'Verified') AS first_verified_ts
  FROM ev WHERE st IS NOT NULL GROUP BY user_key)
"""


_KYC = _kyc(_CHECK_STATUS)

KYC_STATUS_CURRENT_SQL = f"""
WITH {_KYC}
SELECT user_key, kyc_status, status_ts, check_id, first_verified_ts FROM kyc
"""

_FIRST = f"""
ok AS (
  SELECT * FROM investments
  WHERE kind = 'deposit' AND {_status("status", ("success", "failed", "pending"))} = 'success'),
fi AS (
  SELECT user_key, arg_min(txn_id, (txn_ts, txn_id)) AS first_txn_id, min(txn_ts) AS first_txn_ts,
         arg_min(amount_inr, (txn_ts, txn_id)) AS first_amount_inr
  FROM ok GROUP BY user_key)
"""

FIRST_INVESTMENTS_SQL = f"""
WITH {_KYC}, {_FIRST}
SELECT fi.user_key, fi.first_txn_id, fi.first_txn_ts, fi.first_amount_inr,
       CAST(epoch_us(fi.first_txn_ts) - epoch_us(kyc.first_verified_ts) AS DOUBLE) / 86400000000 AS days_from_verified
FROM fi LEFT JOIN kyc ON kyc.user_key = fi.user_key
"""

KYC_FUNNEL_TIMING_SQL = f"""
WITH {_PROFILES}, {_KYC},
j AS (
  SELECT chan.channel, c.user_key,
         CAST(epoch_us(kyc.first_verified_ts) - epoch_us(c.signup_ts) AS DOUBLE) / 3600000000 AS hours
  FROM cohort c LEFT JOIN chan ON chan.user_key = c.user_key LEFT JOIN kyc ON kyc.user_key = c.user_key)
SELECT channel AS acquisition_channel, CAST(count(*) AS BIGINT) AS users, CAST(count(hours) AS BIGINT) AS verified_users,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM j GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

TIME_TO_FIRST_INVESTMENT_SQL = f"""
WITH {_PROFILES}, {_FIRST},
j AS (
  SELECT chan.channel, c.user_key,
         CAST(epoch_us(fi.first_txn_ts) - epoch_us(c.signup_ts) AS DOUBLE) / 86400000000 AS days
  FROM cohort c LEFT JOIN chan ON chan.user_key = c.user_key LEFT JOIN fi ON fi.user_key = c.user_key)
SELECT channel AS acquisition_channel, CAST(count(*) AS BIGINT) AS users, CAST(count(days) AS BIGINT) AS investors,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM j GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

_SUCCESS = f"""
once AS (SELECT DISTINCT ON (txn_id) * FROM investments ORDER BY txn_id),
succ AS (SELECT * FROM once WHERE {_status("status", ("success", "failed", "pending"))} = 'success')
"""

MONTHLY_REVENUE_BY_CHANNEL_SQL = f"""
WITH {_PROFILES}, {_SUCCESS}
SELECT strftime({_utc("s.txn_ts")}, '%Y-%m') AS revenue_month, chan.channel AS acquisition_channel,
       CAST(coalesce(sum(CAST(round(s.fee_inr * 100) AS HUGEINT)), 0) AS DOUBLE) / 100 AS fee_revenue,
       CAST(count(DISTINCT s.user_key) FILTER (WHERE s.fee_inr > 0) AS BIGINT) AS paying_users,
       CAST(coalesce(sum(CAST(round(s.amount_inr * 100) AS HUGEINT)) FILTER (WHERE s.kind IN ('deposit', 'auto_save')), 0)
            AS DOUBLE) / 100 AS saved_inr
FROM succ s LEFT JOIN chan ON chan.user_key = s.user_key
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""

CUMULATIVE_LTV_BY_COHORT_SQL = f"""
WITH {_PROFILES}, {_SUCCESS},
sizes AS (SELECT cm, count(*) AS cohort_size FROM cohort GROUP BY cm),
grid AS (
  SELECT cm, cohort_size, CAST(unnest(generate_series(0, (2026 - year(cm)) * 12 + 6 - month(cm))) AS INTEGER) AS k
  FROM sizes WHERE cm <= DATE '2026-06-01'),
fees AS (
  SELECT c.cm, date_trunc('month', {_utc("s.txn_ts")}) AS tm, CAST(round(s.fee_inr * 100) AS HUGEINT) AS cents
  FROM succ s JOIN cohort c ON c.user_key = s.user_key WHERE s.fee_inr IS NOT NULL)
SELECT strftime(g.cm, '%Y-%m') AS cohort_month, g.k AS month_offset, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(sum(f.cents), 0) AS DOUBLE) / 100 AS cumulative_revenue,
       CAST(coalesce(sum(f.cents), 0) AS DOUBLE) / 100 / g.cohort_size AS revenue_per_user
FROM grid g LEFT JOIN fees f ON f.cm = g.cm AND f.tm <= g.cm + to_months(g.k)
GROUP BY g.cm, g.k, g.cohort_size ORDER BY 1, 2
"""

MONTHLY_CAC_BY_CHANNEL_SQL = f"""
WITH {_PROFILES},
months AS (SELECT CAST(unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS m),
nu AS (
  SELECT CAST(c.cm AS DATE) AS m, chan.channel, count(*) AS n
  FROM cohort c LEFT JOIN chan ON chan.user_key = c.user_key GROUP BY 1, 2)
SELECT strftime(months.m, '%Y-%m') AS signup_month, b.acquisition_channel,
       CAST(coalesce(nu.n, 0) AS BIGINT) AS new_users,
       {_ratio0("b.monthly_spend", "coalesce(nu.n, 0)")} AS cac_inr
FROM months CROSS JOIN channel_budgets b
LEFT JOIN nu ON nu.m = months.m AND nu.channel = b.acquisition_channel
ORDER BY 1, 2
"""

REFERRAL_FUNNEL_SQL = f"""
WITH {_FIRST},
inv AS (SELECT DISTINCT ON (invite_id) * FROM referral_invites ORDER BY invite_id),
acc AS (SELECT * FROM inv WHERE invitee_key IS NOT NULL AND invitee_key <> inviter_key),
ver AS (
  SELECT DISTINCT user_key FROM kyc_checks
  WHERE {_status("status", ("In Progress", "Verified", "Rejected"))} = 'Verified'),
m AS (SELECT strftime({_utc("sent_at")}, '%Y-%m') AS sent_month, count(*) AS sent FROM inv GROUP BY 1),
a AS (
  SELECT strftime({_utc("sent_at")}, '%Y-%m') AS sent_month, count(*) AS accepted,
         count(DISTINCT invitee_key) AS invitees,
         count(DISTINCT invitee_key) FILTER (WHERE invitee_key IN (SELECT user_key FROM ver)) AS verified,
         count(DISTINCT invitee_key) FILTER (WHERE invitee_key IN (SELECT user_key FROM fi)) AS invested
  FROM acc GROUP BY 1)
SELECT m.sent_month, CAST(m.sent AS BIGINT) AS invites_sent, CAST(coalesce(a.accepted, 0) AS BIGINT) AS accepted,
       CAST(coalesce(a.invitees, 0) AS BIGINT) AS accepted_invitees,
       CAST(coalesce(a.verified, 0) AS BIGINT) AS verified_invitees,
       CAST(coalesce(a.invested, 0) AS BIGINT) AS invested_invitees
FROM m LEFT JOIN a ON a.sent_month = m.sent_month ORDER BY 1
"""

VIRAL_COEFFICIENT_SQL = f"""
WITH {_PROFILES},
inv AS (SELECT DISTINCT ON (invite_id) * FROM referral_invites ORDER BY invite_id),
acc AS (SELECT * FROM inv WHERE invitee_key IS NOT NULL AND invitee_key <> inviter_key),
b AS (
  SELECT c.cm, count(DISTINCT a.invitee_key) AS n
  FROM acc a JOIN cohort c ON c.user_key = a.inviter_key
  WHERE epoch_us(a.accepted_at) - epoch_us(c.signup_ts) BETWEEN 0 AND 2592000000000
  GROUP BY c.cm),
s AS (SELECT cm, count(*) AS cohort_size FROM cohort GROUP BY cm)
SELECT strftime(s.cm, '%Y-%m') AS cohort_month, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(b.n, 0) AS BIGINT) AS invited_signups, CAST(coalesce(b.n, 0) AS DOUBLE) / s.cohort_size AS k_factor
FROM s LEFT JOIN b ON b.cm = s.cm ORDER BY 1
"""

_FOREST = """
inv AS (SELECT DISTINCT ON (invite_id) * FROM referral_invites ORDER BY invite_id),
acc AS (SELECT * FROM inv WHERE invitee_key IS NOT NULL AND invitee_key <> inviter_key),
par AS (
  SELECT invitee_key AS user_key,
         arg_min(inviter_key, (accepted_at IS NULL, accepted_at, invite_id)) AS parent_key
  FROM acc GROUP BY invitee_key),
users AS (
  SELECT inviter_key AS user_key FROM inv UNION SELECT invitee_key FROM inv WHERE invitee_key IS NOT NULL),
node AS (SELECT u.user_key, p.parent_key FROM users u LEFT JOIN par p ON p.user_key = u.user_key),
total AS (SELECT count(*) AS n FROM node),
walk AS (
  SELECT user_key, user_key AS at, 0 AS steps FROM node
  UNION ALL
  SELECT w.user_key, n.parent_key, w.steps + 1
  FROM walk w JOIN node n ON n.user_key = w.at
  WHERE n.parent_key IS NOT NULL AND w.steps <= (SELECT n FROM total)),
ends AS (
  SELECT w.user_key, w.at AS root_key, w.steps AS depth
  FROM walk w JOIN node n ON n.user_key = w.at WHERE n.parent_key IS NULL),
chain AS (
  SELECT node.user_key, node.parent_key, ends.root_key, CAST(ends.depth AS INTEGER) AS depth
  FROM node LEFT JOIN ends ON ends.user_key = node.user_key)
"""

REFERRAL_CHAIN_DEPTH_SQL = f"""
WITH RECURSIVE {_FOREST}
SELECT user_key, parent_key, root_key, depth FROM chain
"""

REFERRAL_TREE_SIZES_SQL = f"""
WITH RECURSIVE {_FOREST}
SELECT root_key, CAST(count(*) FILTER (WHERE depth = 1) AS BIGINT) AS direct_invitees,
       CAST(count(*) AS BIGINT) AS tree_size, CAST(max(depth) AS INTEGER) AS max_depth
FROM chain WHERE root_key IS NOT NULL AND depth >= 1
GROUP BY root_key HAVING count(*) FILTER (WHERE depth = 1) >= 1 ORDER BY 1
"""

INGEST_SESSIONS_SQL = """
WITH f AS (
  SELECT session_id, arg_min(user_key, ingested_at) AS user_key, arg_min(started_at, ingested_at) AS started_at,
         min(ingested_at) AS ingested_at, arg_min_null(device, ingested_at) AS device,
         arg_min_null(app_version, ingested_at) AS app_version, arg_min_null(duration_s, ingested_at) AS duration_s,
         arg_min_null(screens, ingested_at) AS screens
  FROM app_sessions GROUP BY session_id)
SELECT * FROM f WHERE started_at <= ingested_at AND started_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""

STREAMING_DAILY_ACTIVE_USERS_SQL = """
WITH f AS (
  SELECT session_id, arg_min(user_key, ingested_at) AS user_key, arg_min(started_at, ingested_at) AS started_at,
         min(ingested_at) AS ingested_at
  FROM app_sessions GROUP BY session_id),
ok AS (
  SELECT *, CAST(timezone('UTC', started_at) AS DATE) AS d FROM f
  WHERE started_at <= ingested_at AND started_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    AND epoch_us(ingested_at) - epoch_us(started_at) <= 259200000000)
SELECT d AS activity_date, CAST(count(DISTINCT user_key) AS BIGINT) AS dau, CAST(count(*) AS BIGINT) AS sessions
FROM ok WHERE d <= DATE '2026-06-30' GROUP BY d ORDER BY d
"""

STREAMING_INVESTMENT_TOTALS_SQL = f"""
WITH {_SUCCESS}
SELECT user_key, CAST(count(*) AS BIGINT) AS successful_txns,
       CAST(sum(CAST(round(amount_inr * 100) AS HUGEINT)) AS DOUBLE) / 100 AS net_saved_inr,
       CAST(coalesce(sum(CAST(round(fee_inr * 100) AS HUGEINT)), 0) AS DOUBLE) / 100 AS fee_inr,
       max(txn_ts) AS last_txn_ts
FROM succ GROUP BY user_key
"""

SEGMENT_KPI_CUBE_SQL = f"""
SELECT concat_ws(',',
         CASE WHEN grouping(acquisition_channel) = 0 THEN 'acquisition_channel' END,
         CASE WHEN grouping(device) = 0 THEN 'device' END,
         CASE WHEN grouping(city_tier) = 0 THEN 'city_tier' END,
         CASE WHEN grouping(age_group) = 0 THEN 'age_group' END) AS grouped_by,
       acquisition_channel, device, city_tier, age_group, CAST(count(*) AS BIGINT) AS users,
       {_pct("count(*) FILTER (WHERE kyc_status = 'Verified')", "count(*)")} AS activation_pct,
       {_pct("count(*) FILTER (WHERE first_investment = 'Yes')", "count(*)")} AS conversion_pct,
       {_pct("count(*) FILTER (WHERE churn_status = 'Active')", "count(*)")} AS retention_pct,
       CASE WHEN sum(CAST(round(revenue * 100) AS HUGEINT)) IS NOT NULL THEN
         CAST(sign(sum(CAST(round(revenue * 100) AS HUGEINT)))
              * ((2 * abs(sum(CAST(round(revenue * 100) AS HUGEINT))) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS arpu
FROM app_users GROUP BY CUBE (acquisition_channel, device, city_tier, age_group)
"""

ACTIVITY_SQL = {
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "rolling_active_users": ROLLING_ACTIVE_USERS_SQL,
    "cohort_retention_matrix": COHORT_RETENTION_MATRIX_SQL,
    "day_n_retention": DAY_N_RETENTION_SQL,
    "growth_accounting": GROWTH_ACCOUNTING_SQL,
    "retention_by_activity_band": RETENTION_BY_ACTIVITY_BAND_SQL,
    "activity_churn_by_channel": ACTIVITY_CHURN_BY_CHANNEL_SQL,
    "top_users_by_sessions": TOP_USERS_BY_SESSIONS_SQL,
    "app_version_adoption": APP_VERSION_ADOPTION_SQL,
    "sessions_quality_report": SESSIONS_QUALITY_REPORT_SQL,
    "kyc_status_current": KYC_STATUS_CURRENT_SQL,
    "first_investments": FIRST_INVESTMENTS_SQL,
    "kyc_funnel_timing": KYC_FUNNEL_TIMING_SQL,
    "time_to_first_investment": TIME_TO_FIRST_INVESTMENT_SQL,
    "monthly_revenue_by_channel": MONTHLY_REVENUE_BY_CHANNEL_SQL,
    "cumulative_ltv_by_cohort": CUMULATIVE_LTV_BY_COHORT_SQL,
    "monthly_cac_by_channel": MONTHLY_CAC_BY_CHANNEL_SQL,
    "referral_funnel": REFERRAL_FUNNEL_SQL,
    "viral_coefficient": VIRAL_COEFFICIENT_SQL,
    "referral_chain_depth": REFERRAL_CHAIN_DEPTH_SQL,
    "referral_tree_sizes": REFERRAL_TREE_SIZES_SQL,
    "ingest_sessions": INGEST_SESSIONS_SQL,
    "streaming_daily_active_users": STREAMING_DAILY_ACTIVE_USERS_SQL,
    "streaming_investment_totals": STREAMING_INVESTMENT_TOTALS_SQL,
    "segment_kpi_cube": SEGMENT_KPI_CUBE_SQL,
}


def _label(c: str, values: tuple[str, ...]) -> str:
    return _status(c, values)


_CITY_CLEAN = (
    "array_to_string(list_transform(string_split(nfc_normalize(regexp_replace(regexp_replace({c}, "
    "'^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"
)

BUILD_USER_SNAPSHOT_SQL = f"""
WITH {_VALID}, {_kyc(_status("status", ("In Progress", "Verified", "Rejected")))},
latest AS (
  SELECT * FROM user_profiles
  QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY updated_at DESC, signup_ts DESC NULLS LAST,
    acquisition_channel DESC NULLS LAST, device DESC NULLS LAST, city DESC NULLS LAST, age_group DESC NULLS LAST,
    referrer_key DESC NULLS LAST, install_referrer DESC NULLS LAST) = 1),
cur AS (
  SELECT l.user_key, l.acquisition_channel AS ch, l.device AS dv, l.city AS ct, l.age_group AS ag, s.signup_ts
  FROM latest l JOIN (SELECT user_key, min(signup_ts) AS signup_ts FROM user_profiles GROUP BY user_key) s
    ON s.user_key = l.user_key),
clean AS (
  SELECT user_key, {_channel("ch")} AS acquisition_channel, {_label("dv", ("Android", "iOS"))} AS device,
         CASE WHEN ct IS NOT NULL THEN {_CITY_CLEAN.format(c="ct")} END AS city,
         {_label("ag", ("18-24", "25-34", "35-44", "45+"))} AS age_group,
         {_utc("signup_ts")} AS signup_date
  FROM cur),
act AS (SELECT user_key, count(*) AS n, max(d) AS last_d FROM valid GROUP BY user_key),
dep AS (
  SELECT user_key, arg_min(amount_inr, (txn_ts, txn_id)) AS amount FROM investments
  WHERE kind = 'deposit' AND {_status("status", ("success", "failed", "pending"))} = 'success' GROUP BY user_key),
once AS (SELECT DISTINCT ON (txn_id) * FROM investments ORDER BY txn_id),
rev AS (
  SELECT user_key, sum(CAST(round(fee_inr * 100) AS HUGEINT)) AS cents FROM once
  WHERE {_status("status", ("success", "failed", "pending"))} = 'success' GROUP BY user_key),
refs AS (SELECT DISTINCT inviter_key FROM referral_invites WHERE invitee_key IS NOT NULL AND invitee_key <> inviter_key)
SELECT 'U' || CAST(c.user_key + 100000 AS VARCHAR) AS user_id, c.signup_date, c.acquisition_channel, c.device, c.city,
       CASE WHEN c.city IS NULL THEN NULL
            WHEN lower(c.city) IN ('karavali', 'sundarpur', 'nilgaon', 'ravipuram', 'meghnagar', 'tarakonda')
            THEN 'Tier 1' ELSE 'Tier 2/3' END AS city_tier,
       c.age_group, coalesce(kyc.kyc_status, 'Not Started') AS kyc_status,
       CASE WHEN dep.amount IS NOT NULL THEN 'Yes' ELSE 'No' END AS first_investment,
       coalesce(dep.amount, 0.0) AS investment_amount,
       CASE WHEN c.acquisition_channel = 'Referral' THEN 'Was Referred'
            WHEN refs.inviter_key IS NOT NULL THEN 'Referred Others' ELSE 'None' END AS referral_status,
       CAST(coalesce(act.n, 0) AS BIGINT) AS session_count, act.last_d AS last_active_date,
       CAST(CASE WHEN act.last_d IS NOT NULL AND c.signup_date IS NOT NULL
                 THEN GREATEST(date_diff('day', c.signup_date, act.last_d), 0) END AS INTEGER) AS retention_days,
       CAST(coalesce(rev.cents, 0) AS DOUBLE) / 100 AS revenue,
       CASE WHEN act.last_d >= DATE '2026-06-01' THEN 'Active' ELSE 'Churned' END AS churn_status
FROM clean c
LEFT JOIN act ON act.user_key = c.user_key
LEFT JOIN kyc ON kyc.user_key = c.user_key
LEFT JOIN dep ON dep.user_key = c.user_key
LEFT JOIN rev ON rev.user_key = c.user_key
LEFT JOIN refs ON refs.inviter_key = c.user_key
"""

SNAPSHOT_RECONCILIATION_SQL = f"""
WITH {_VALID},
latest AS (
  SELECT * FROM user_profiles
  QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY updated_at DESC, signup_ts DESC NULLS LAST,
    acquisition_channel DESC NULLS LAST, device DESC NULLS LAST, city DESC NULLS LAST, age_group DESC NULLS LAST,
    referrer_key DESC NULLS LAST, install_referrer DESC NULLS LAST) = 1),
cur AS (SELECT user_key, {_channel("acquisition_channel")} AS ch FROM latest),
act AS (SELECT user_key, count(*) AS n, max(d) AS last_d FROM valid GROUP BY user_key),
exp AS (
  SELECT *, CASE WHEN regexp_matches(user_id, '^U[0-9]+$') THEN CAST(substr(user_id, 2) AS BIGINT) - 100000 END AS k,
         {_channel("acquisition_channel")} AS ech
  FROM app_users),
j AS (
  SELECT exp.*, cur.user_key AS known, cur.ch, coalesce(act.n, 0) AS n, act.last_d
  FROM exp LEFT JOIN cur ON cur.user_key = exp.k LEFT JOIN act ON act.user_key = exp.k),
m AS (
  SELECT count(*) FILTER (WHERE known IS NOT NULL) AS rows_compared,
         count(*) FILTER (WHERE known IS NULL) AS missing_in_profiles,
         count(*) FILTER (WHERE known IS NOT NULL AND session_count IS DISTINCT FROM n) AS session_count_mismatch,
         count(*) FILTER (WHERE known IS NOT NULL AND last_active_date IS DISTINCT FROM last_d) AS last_active_mismatch,
         count(*) FILTER (WHERE known IS NOT NULL AND ech IS DISTINCT FROM ch) AS channel_mismatch
  FROM j),
miss AS (SELECT count(*) AS missing_in_export FROM cur WHERE user_key NOT IN (SELECT k FROM exp WHERE k IS NOT NULL))
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'rows_compared' AS metric, rows_compared AS value FROM m UNION ALL
  SELECT 'missing_in_profiles', missing_in_profiles FROM m UNION ALL
  SELECT 'missing_in_export', missing_in_export FROM miss UNION ALL
  SELECT 'session_count_mismatch', session_count_mismatch FROM m UNION ALL
  SELECT 'last_active_mismatch', last_active_mismatch FROM m UNION ALL
  SELECT 'channel_mismatch', channel_mismatch FROM m)
"""

ACTIVITY_SQL["build_user_snapshot"] = BUILD_USER_SNAPSHOT_SQL
ACTIVITY_SQL["snapshot_reconciliation"] = SNAPSHOT_RECONCILIATION_SQL

_LATEST = """latest AS (
  SELECT * FROM user_profiles
  QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY updated_at DESC, signup_ts DESC NULLS LAST,
    acquisition_channel DESC NULLS LAST, device DESC NULLS LAST, city DESC NULLS LAST, age_group DESC NULLS LAST,
    referrer_key DESC NULLS LAST, install_referrer DESC NULLS LAST) = 1)"""

CURRENT_PROFILES_SQL = f"""
WITH {_LATEST}
SELECT user_key, updated_at, signup_ts, acquisition_channel, device, city, age_group, referrer_key, install_referrer
FROM latest
"""

PROFILE_HISTORY_SQL = """
WITH v AS (
  SELECT * FROM user_profiles
  QUALIFY row_number() OVER (PARTITION BY user_key, updated_at ORDER BY signup_ts DESC NULLS LAST,
    acquisition_channel DESC NULLS LAST, device DESC NULLS LAST, city DESC NULLS LAST, age_group DESC NULLS LAST,
    referrer_key DESC NULLS LAST, install_referrer DESC NULLS LAST) = 1)
SELECT user_key, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY user_key ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY user_key ORDER BY updated_at) IS NULL AS is_current,
       signup_ts, acquisition_channel, device, city, age_group, referrer_key, install_referrer
FROM v
"""


def _norm(c: str, values: tuple[str, ...]) -> str:
    return f"coalesce({_status(c, values)}, {c})"


_DOMAINS = {
    "acquisition_channel": ("Organic", "Referral", "Paid Social (Meta/Insta)", "Influencer", "Google Ads", "App Store Search"),
    "device": ("Android", "iOS"),
    "city_tier": ("Tier 1", "Tier 2/3"),
    "age_group": ("18-24", "25-34", "35-44", "45+"),
    "kyc_status": ("Verified", "In Progress", "Rejected", "Not Started"),
    "first_investment": ("Yes", "No"),
    "referral_status": ("Was Referred", "Referred Others", "None"),
    "churn_status": ("Active", "Churned"),
}

_UNKNOWN = " OR ".join(f"({c} IS NOT NULL AND {_status(c, v)} IS NULL)" for c, v in _DOMAINS.items())

_CLEAN_EXPORT = f"""
n AS (
  SELECT user_id, signup_date,
         {_norm("acquisition_channel", _DOMAINS["acquisition_channel"])} AS acquisition_channel,
         {_norm("device", _DOMAINS["device"])} AS device,
         CASE WHEN city IS NOT NULL THEN {_CITY_CLEAN.format(c="city")} END AS city,
         {_norm("city_tier", _DOMAINS["city_tier"])} AS city_tier,
         {_norm("age_group", _DOMAINS["age_group"])} AS age_group,
         {_norm("kyc_status", _DOMAINS["kyc_status"])} AS kyc_status,
         {_norm("first_investment", _DOMAINS["first_investment"])} AS first_investment,
         investment_amount,
         {_norm("referral_status", _DOMAINS["referral_status"])} AS referral_status,
         session_count, last_active_date, retention_days, revenue,
         {_norm("churn_status", _DOMAINS["churn_status"])} AS churn_status,
         coalesce({_UNKNOWN}, false) AS unknown
  FROM app_users),
ok AS (
  SELECT * FROM n
  WHERE NOT unknown
    AND NOT coalesce(first_investment = 'Yes' AND kyc_status <> 'Verified', false)
    AND NOT coalesce(first_investment = 'Yes' AND (investment_amount < 50 OR investment_amount > 250000), false)
    AND NOT coalesce(first_investment = 'No' AND investment_amount <> 0, false)
    AND NOT coalesce(last_active_date < signup_date, false)
    AND NOT coalesce(session_count < 1, false)
    AND NOT coalesce(revenue < 0, false)),
clean AS (
  SELECT * EXCLUDE (unknown) FROM ok
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_active_date IS NOT NULL DESC,
    last_active_date DESC NULLS LAST, signup_date DESC NULLS LAST, acquisition_channel DESC NULLS LAST,
    device DESC NULLS LAST, city DESC NULLS LAST, city_tier DESC NULLS LAST, age_group DESC NULLS LAST,
    kyc_status DESC NULLS LAST, first_investment DESC NULLS LAST, investment_amount DESC NULLS LAST,
    referral_status DESC NULLS LAST, session_count DESC NULLS LAST, retention_days DESC NULLS LAST,
    revenue DESC NULLS LAST, churn_status DESC NULLS LAST) = 1)
"""

LOAD_USERS_EXPORT_SQL = f"""
WITH {_CLEAN_EXPORT}
SELECT * FROM clean
"""

EXPORT_SNAPSHOT_CSV_SQL = f"""
WITH {_CLEAN_EXPORT}
SELECT user_id, strftime(signup_date, '%Y-%m-%d') AS signup_date, acquisition_channel, device, city, city_tier,
       age_group, kyc_status, first_investment, CAST(CAST(investment_amount AS DECIMAL(18, 2)) AS VARCHAR) AS investment_amount,
       referral_status, CAST(session_count AS VARCHAR) AS session_count,
       strftime(last_active_date, '%Y-%m-%d') AS last_active_date, CAST(retention_days AS VARCHAR) AS retention_days,
       CAST(CAST(revenue AS DECIMAL(18, 2)) AS VARCHAR) AS revenue, churn_status
FROM clean
"""

ACTIVITY_SQL["current_profiles"] = CURRENT_PROFILES_SQL
ACTIVITY_SQL["profile_history"] = PROFILE_HISTORY_SQL
ACTIVITY_SQL["load_users_export"] = LOAD_USERS_EXPORT_SQL
ACTIVITY_SQL["export_snapshot_csv"] = EXPORT_SNAPSHOT_CSV_SQL

CHANNEL_PAYBACK_SQL = f"""
WITH {_PROFILES}, {_SUCCESS},
months AS (SELECT CAST(unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS m),
nu AS (
  SELECT CAST(c.cm AS DATE) AS m, chan.channel, count(*) AS n
  FROM cohort c LEFT JOIN chan ON chan.user_key = c.user_key GROUP BY 1, 2),
cac AS (
  SELECT months.m, b.acquisition_channel AS ch, nu.n, {_ratio0("b.monthly_spend", "nu.n")} AS cac_inr
  FROM months CROSS JOIN channel_budgets b
  JOIN nu ON nu.m = months.m AND nu.channel = b.acquisition_channel WHERE nu.n > 0),
grid AS (
  SELECT *, CAST(unnest(generate_series(0, (2026 - year(m)) * 12 + 6 - month(m))) AS INTEGER) AS k FROM cac),
fees AS (
  SELECT CAST(c.cm AS DATE) AS m, chan.channel AS ch,
         GREATEST((year(s.txn_ts AT TIME ZONE 'UTC') - year(c.cm)) * 12 + month(s.txn_ts AT TIME ZONE 'UTC') - month(c.cm), 0) AS k,
         CAST(round(s.fee_inr * 100) AS HUGEINT) AS cents
  FROM succ s JOIN cohort c ON c.user_key = s.user_key LEFT JOIN chan ON chan.user_key = s.user_key
  WHERE s.fee_inr IS NOT NULL),
curve AS (
  SELECT g.m, g.ch, g.n, g.cac_inr, g.k,
         CAST(coalesce((SELECT sum(f.cents) FROM fees f WHERE f.m = g.m AND f.ch = g.ch AND f.k <= g.k), 0) AS DOUBLE)
           / 100 / g.n AS per_user
  FROM grid g)
SELECT strftime(m, '%Y-%m') AS signup_month, ch AS acquisition_channel, CAST(n AS BIGINT) AS new_users, cac_inr,
       max(per_user) AS revenue_per_user_to_date,
       CAST(min(k) FILTER (WHERE per_user >= cac_inr) AS INTEGER) AS payback_months
FROM curve GROUP BY m, ch, n, cac_inr ORDER BY 1, 2
"""

KYC_RECOVERY_BY_DOCUMENT_SQL = f"""
WITH ev AS (
  SELECT user_key, doc_type, event_ts, {_CHECK_STATUS} AS st FROM kyc_checks),
pu AS (
  SELECT doc_type, user_key, min(event_ts) FILTER (WHERE st = 'Rejected') AS rj,
         max(event_ts) FILTER (WHERE st = 'Verified') AS vf
  FROM ev WHERE st IS NOT NULL GROUP BY 1, 2),
anyv AS (SELECT user_key, max(event_ts) AS av FROM ev WHERE st = 'Verified' GROUP BY 1)
SELECT doc_type, CAST(count(*) AS BIGINT) AS users, CAST(count(rj) AS BIGINT) AS rejected_users,
       CAST(count(*) FILTER (WHERE av > rj) AS BIGINT) AS recovered_users,
       CAST(count(*) FILTER (WHERE vf > rj) AS BIGINT) AS recovered_same_document,
       {_pct("count(*) FILTER (WHERE av > rj)", "count(rj)")} AS recovery_rate_pct
FROM pu LEFT JOIN anyv USING (user_key) GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

ENGAGEMENT_BY_VERSION_SQL = f"""
WITH f AS (
  SELECT session_id, min(ingested_at) AS ingested_at, arg_min(started_at, ingested_at) AS started_at,
         arg_min_null(app_version, ingested_at) AS app_version, arg_min_null(device, ingested_at) AS device,
         arg_min_null(duration_s, ingested_at) AS duration_s, arg_min_null(screens, ingested_at) AS screens
  FROM app_sessions GROUP BY session_id),
v AS (
  SELECT *, {_status("device", ("Android", "iOS"))} AS dev FROM f
  WHERE started_at <= ingested_at AND started_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    AND {_utc("started_at")} <= DATE '2026-06-30')
SELECT app_version, dev AS device, CAST(count(*) AS BIGINT) AS sessions, avg(duration_s) AS avg_duration_s,
       avg(screens) AS avg_screens, {_pct("count(*) FILTER (WHERE screens = 1)", "count(screens)")} AS bounce_rate_pct
FROM v GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

ACTIVITY_SQL["channel_payback"] = CHANNEL_PAYBACK_SQL
ACTIVITY_SQL["kyc_recovery_by_document"] = KYC_RECOVERY_BY_DOCUMENT_SQL
ACTIVITY_SQL["engagement_by_version"] = ENGAGEMENT_BY_VERSION_SQL

WEEKLY_COHORT_RETENTION_SQL = f"""
WITH {_VALID}, {_PROFILES},
u AS (SELECT user_key, CAST(date_trunc('week', sd) AS DATE) AS cw FROM cohort),
sizes AS (SELECT cw, count(*) AS n FROM u GROUP BY cw),
grid AS (
  SELECT cw, n, CAST(unnest(generate_series(0, CAST(date_diff('day', cw, CAST(date_trunc('week', DATE '2026-06-30') AS DATE)) / 7 AS BIGINT))) AS INTEGER) AS k
  FROM sizes WHERE cw <= DATE '2026-06-30'),
act AS (
  SELECT u.cw, CAST(date_diff('day', u.cw, CAST(date_trunc('week', v.d) AS DATE)) / 7 AS INTEGER) AS k,
         count(DISTINCT u.user_key) AS a
  FROM u JOIN valid v ON v.user_key = u.user_key GROUP BY 1, 2)
SELECT g.cw AS cohort_week, g.k AS week_offset, CAST(g.n AS BIGINT) AS cohort_size,
       CAST(coalesce(a.a, 0) AS BIGINT) AS active_users, {_pct("coalesce(a.a, 0)", "g.n")} AS retention_pct
FROM grid g LEFT JOIN act a ON a.cw = g.cw AND a.k = g.k ORDER BY 1, 2
"""

ACTIVITY_SQL["weekly_cohort_retention"] = WEEKLY_COHORT_RETENTION_SQL
