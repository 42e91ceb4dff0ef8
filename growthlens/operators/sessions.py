"""Analyses of the raw app-session log: true active users, cohorts, habits and data quality.

Clients deliver sessions late, twice, or with broken clocks. A session is
kept once, with the values of its earliest delivery, and quarantined when
that delivery claims to start after it arrived or before the period began.

Scale notes. The log is the largest table and one internal account holds a
tenth of it, so every per-user step first reduces the log to distinct
(user, day) or (user, month) pairs, at most one per user per day, before
anything is joined or windowed by user. Copies of a session share started_at,
so date-range filters run before the de-duplication shuffle and reach the
Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.constants import AS_OF, PERIOD_START, SESSION_BAND_EDGES
from growthlens.functions.dates import months_between_starts, seconds_between, utc_date, week_monday, year_month
from growthlens.functions.exact import pct
from growthlens.operators.reports import session_band

SESSION_COLUMNS = (
    "session_id",
    "user_key",
    "started_at",
    "ingested_at",
    "device",
    "app_version",
    "duration_s",
    "screens",
)


def utc_midnight(d: _dt.date) -> _dt.datetime:
    """The instant a UTC calendar day begins."""
    return _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)


def impossible_clock(start: _dt.date = PERIOD_START) -> Column:
    """A delivery that starts after it arrived, or before the period began."""
    return (F.col("started_at") > F.col("ingested_at")) | (F.col("started_at") < F.lit(utc_midnight(start)))


def earliest_deliveries(sessions: DataFrame, columns: tuple[str, ...] = SESSION_COLUMNS) -> DataFrame:
    """One row per session_id: its earliest delivery (smallest ingested_at).

    Only the named columns are carried (session_id, started_at and
    ingested_at always are), so a query that needs three columns reads three.
    Rows of one session with the same ingested_at are copies, so each column
    can be picked on its own; without text columns Spark then aggregates by
    hash and does not sort the log.
    """
    keep = [c for c in SESSION_COLUMNS if c in set(columns) | {"session_id", "started_at", "ingested_at"}]
    first = [F.min_by(c, "ingested_at").alias(c) for c in keep if c not in ("session_id", "ingested_at")]
    return sessions.groupBy("session_id").agg(F.min("ingested_at").alias("ingested_at"), *first).select(*keep)


def valid_sessions(
    sessions: DataFrame,
    start: _dt.date = PERIOD_START,
    end: _dt.date | None = None,
    columns: tuple[str, ...] = SESSION_COLUMNS,
    deduplicated: bool = False,
) -> DataFrame:
    """Sessions kept once with their earliest delivery, impossible clocks removed.

    With end given, only sessions whose UTC start date is at most end are
    kept; both bounds are applied before the de-duplication shuffle and reach
    the Parquet scan, as copies of a session share started_at. With
    deduplicated=True the input is already such a table (for example one
    written by refresh_activity_tables) and only the date bounds apply.
    """
    s = sessions.filter(F.col("started_at") >= F.lit(utc_midnight(start)))
    if end is not None:
        s = s.filter(F.col("started_at") < F.lit(utc_midnight(end + _dt.timedelta(days=1))))
    if deduplicated:
        keep = [c for c in SESSION_COLUMNS if c in set(columns) | {"session_id", "started_at", "ingested_at"}]
        return s.select(*keep)
    first = earliest_deliveries(s, columns)
    return first.filter(F.col("started_at") <= F.col("ingested_at"))


def with_day(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("activity_date", utc_date(F.col("started_at")))


def active_days(valid: DataFrame) -> DataFrame:
    """Distinct (user_key, activity_date) pairs: at most one row per user per day."""
    return with_day(valid).select("user_key", "activity_date").distinct()


def calendar(spark: SparkSession, start: _dt.date, end: _dt.date, name: str = "activity_date") -> DataFrame:
    """One row per day from start to end (a few hundred rows per year)."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def month_calendar(spark: SparkSession, start: _dt.date, end: _dt.date, name: str = "month") -> DataFrame:
    """One row per month start from start's month to end's month."""
    return spark.range(1).select(
        F.explode(F.sequence(F.trunc(F.lit(start), "month"), F.trunc(F.lit(end), "month"), F.expr("interval 1 month"))).alias(name)
    )


def daily_active_users(
    spark: SparkSession, sessions: DataFrame, start: _dt.date = PERIOD_START, end: _dt.date = AS_OF,
    deduplicated: bool = False,
) -> DataFrame:
    """True DAU and sessions per UTC day of started_at, zeros on days without sessions."""
    per_day = (
        with_day(valid_sessions(sessions, start, end, ("user_key",), deduplicated))
        .groupBy("activity_date")
        .agg(F.count_distinct("user_key").alias("dau"), F.count(F.lit(1)).alias("sessions"))
    )
    return (
        calendar(spark, start, end)
        .join(per_day, "activity_date", "left")
        .select(
            "activity_date",
            F.coalesce(F.col("dau"), F.lit(0)).cast("long").alias("dau"),
            F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        )
        .orderBy("activity_date")
    )


def approx_daily_active_users(
    spark: SparkSession,
    sessions: DataFrame,
    start: _dt.date = PERIOD_START,
    end: _dt.date = AS_OF,
    lg_k: int = 14,
    deduplicated: bool = False,
) -> DataFrame:
    """DAU estimated with HyperLogLog sketches of 2**lg_k registers (mergeable, order-independent); exact sessions."""
    per_day = (
        with_day(valid_sessions(sessions, start, end, ("user_key",), deduplicated))
        .groupBy("activity_date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_key", lg_k)).alias("approx_dau"), F.count(F.lit(1)).alias("sessions"))
    )
    return (
        calendar(spark, start, end)
        .join(per_day, "activity_date", "left")
        .select(
            "activity_date",
            F.coalesce(F.col("approx_dau"), F.lit(0)).cast("long").alias("approx_dau"),
            F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        )
        .orderBy("activity_date")
    )


def rolling_active_users(
    spark: SparkSession,
    sessions: DataFrame,
    start: _dt.date = PERIOD_START,
    end: _dt.date = AS_OF,
    windows: tuple[int, int, int] = (1, 7, 30),
    deduplicated: bool = False,
) -> DataFrame:
    """Daily DAU, WAU and MAU as distinct users over trailing windows, plus stickiness.

    A user active on day d is counted on days d .. d + w - 1. Per user, the
    gap to the previous active day tells which of those days are newly
    covered, so each active day emits one interval per window instead of w
    rows. Intervals become +1/-1 events summed per day, and a running sum
    over the few hundred calendar days gives the distinct counts.
    """
    pairs = active_days(valid_sessions(sessions, start, end, ("user_key",), deduplicated))
    prev = F.lag("activity_date").over(Window.partitionBy("user_key").orderBy("activity_date"))
    pairs = pairs.withColumn("_prev", prev)
    events = []
    for i, w in enumerate(windows):
        begin = F.when(
            F.col("_prev").isNull(), F.col("activity_date")
        ).otherwise(F.greatest(F.col("activity_date"), F.date_add(F.col("_prev"), w)))
        stop = F.date_add(F.col("activity_date"), w)
        events.append(F.struct(begin.alias("d"), F.lit(i).alias("w"), F.lit(1).alias("delta")))
        events.append(F.struct(stop.alias("d"), F.lit(i).alias("w"), F.lit(-1).alias("delta")))
    deltas = (
        pairs.select(F.inline(F.array(*events)))
        .filter(F.col("d") <= F.lit(end))
        .groupBy(F.col("d").alias("activity_date"))
        .agg(*[F.sum(F.when(F.col("w") == i, F.col("delta")).otherwise(0)).alias(f"_d{i}") for i in range(len(windows))])
    )
    running = Window.orderBy("activity_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = calendar(spark, start, end).join(deltas, "activity_date", "left")
    counts = days.select(
        "activity_date",
        *[F.sum(F.coalesce(F.col(f"_d{i}"), F.lit(0))).over(running).cast("long").alias(n)
          for i, n in enumerate(("dau", "wau", "mau"))],
    )
    return counts.withColumn(
        "stickiness", F.when(F.col("mau") > 0, F.col("dau").cast("double") / F.col("mau"))
    ).orderBy("activity_date")


def signups(profiles: DataFrame) -> DataFrame:
    """Each profiled user's signup instant: the earliest non-null signup_ts (null if none)."""
    return profiles.groupBy("user_key").agg(F.min("signup_ts").alias("signup_ts"))


def cohort_users(profiles: DataFrame) -> DataFrame:
    """Users with a signup, their UTC signup date and signup month start."""
    s = signups(profiles).filter(F.col("signup_ts").isNotNull())
    return s.withColumn("signup_date", utc_date(F.col("signup_ts"))).withColumn(
        "cohort_start", F.trunc(F.col("signup_date"), "month")
    )


def cohort_grid(users: DataFrame, end: _dt.date = AS_OF) -> DataFrame:
    """Cohort sizes and every month offset from the cohort month to end's month."""
    sizes = users.groupBy("cohort_start").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = months_between_starts(F.lit(end), F.col("cohort_start"))
    return sizes.filter(last >= 0).select(
        "cohort_start", "cohort_size", F.explode(F.sequence(F.lit(0), last)).alias("month_offset")
    )


def cohort_retention_matrix(
    spark: SparkSession, profiles: DataFrame, sessions: DataFrame, start: _dt.date = PERIOD_START, end: _dt.date = AS_OF,
    deduplicated: bool = False,
) -> DataFrame:
    """Share of each signup-month cohort active in each later calendar month, zeros included."""
    users = cohort_users(profiles).select("user_key", "cohort_start")
    months = (
        with_day(valid_sessions(sessions, start, end, ("user_key",), deduplicated))
        .select("user_key", F.trunc("activity_date", "month").alias("month"))
        .distinct()
    )
    active = (
        months.join(users, "user_key")
        .withColumn("month_offset", months_between_starts(F.col("month"), F.col("cohort_start")))
        .filter(F.col("month_offset") >= 0)
        .groupBy("cohort_start", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    grid = cohort_grid(users, end)
    out = grid.join(active, ["cohort_start", "month_offset"], "left").select(
        year_month(F.col("cohort_start")).alias("cohort_month"),
        F.col("month_offset").cast("int").alias("month_offset"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.coalesce(F.col("active_users"), F.lit(0)).cast("long").alias("active_users"),
    )
    return out.withColumn("retention_pct", pct(F.col("active_users"), F.col("cohort_size"))).orderBy(
        "cohort_month", "month_offset"
    )


def day_n_retention(
    profiles: DataFrame,
    sessions: DataFrame,
    days: tuple[int, ...] = (1, 7, 30),
    start: _dt.date = PERIOD_START,
    end: _dt.date = AS_OF,
    deduplicated: bool = False,
) -> DataFrame:
    """Day-N retention per weekly signup cohort (Monday weeks), for N in days."""
    users = cohort_users(profiles).select("user_key", "signup_date").withColumn(
        "cohort_week", week_monday(F.col("signup_date"))
    )
    pairs = active_days(valid_sessions(sessions, start, end, ("user_key",), deduplicated))
    hits = (
        pairs.join(users.select("user_key", "signup_date"), "user_key")
        .withColumn("_n", F.datediff("activity_date", "signup_date"))
        .filter(F.col("_n").isin(*days))
        .groupBy("user_key")
        .agg(*[F.max(F.col("_n") == n).alias(f"_hit{n}") for n in days])
    )
    per_user = users.join(hits, "user_key", "left")
    aggs = [F.count(F.lit(1)).alias("cohort_size")]
    for n in days:
        eligible = F.date_add(F.col("signup_date"), n) <= F.lit(end)
        aggs.append(F.count_if(F.coalesce(F.col(f"_hit{n}"), F.lit(False))).alias(f"_num{n}"))
        aggs.append(F.count_if(eligible).alias(f"_den{n}"))
    g = per_user.groupBy("cohort_week").agg(*aggs)
    return g.select(
        "cohort_week",
        "cohort_size",
        *[pct(F.col(f"_num{n}"), F.col(f"_den{n}")).alias(f"d{n}_pct") for n in days],
    ).orderBy("cohort_week")


def growth_accounting(
    spark: SparkSession, profiles: DataFrame, sessions: DataFrame, start: _dt.date = PERIOD_START, end: _dt.date = AS_OF,
    deduplicated: bool = False,
) -> DataFrame:
    """Monthly active users split into new, retained and resurrected, with churned and quick ratio."""
    months = (
        with_day(valid_sessions(sessions, start, end, ("user_key",), deduplicated))
        .select("user_key", F.trunc("activity_date", "month").alias("month"))
        .distinct()
    )
    signup_month = signups(profiles).select(
        "user_key", F.trunc(utc_date(F.col("signup_ts")), "month").alias("signup_month")
    )
    by_user = Window.partitionBy("user_key").orderBy("month")
    tagged = (
        months.join(signup_month, "user_key", "left")
        .withColumn("_prev", F.lag("month").over(by_user))
        .withColumn("_next", F.lead("month").over(by_user))
    )
    is_new = F.coalesce(F.col("signup_month") == F.col("month"), F.lit(False))
    was_active = F.coalesce(F.col("_prev") == F.add_months(F.col("month"), -1), F.lit(False))
    per_month = tagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(is_new).alias("new_users"),
        F.count_if(~is_new & was_active).alias("retained"),
        F.count_if(~is_new & ~was_active).alias("resurrected"),
    )
    lost = (
        tagged.filter(F.coalesce(F.col("_next") != F.add_months(F.col("month"), 1), F.lit(True)))
        .groupBy(F.add_months(F.col("month"), 1).alias("month"))
        .agg(F.count(F.lit(1)).alias("churned"))
    )
    out = (
        month_calendar(spark, start, end)
        .join(per_month, "month", "left")
        .join(lost, "month", "left")
        .select(
            year_month(F.col("month")).alias("activity_month"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("active_users", "new_users", "retained", "resurrected", "churned")],
        )
    )
    return out.withColumn(
        "quick_ratio",
        F.when(F.col("churned") > 0, (F.col("new_users") + F.col("resurrected")).cast("double") / F.col("churned")),
    ).orderBy("activity_month")


def per_user_activity(
    profiles: DataFrame,
    sessions: DataFrame,
    start: _dt.date = PERIOD_START,
    end: _dt.date = AS_OF,
    window_days: int = 30,
    deduplicated: bool = False,
) -> DataFrame:
    """Each profiled user's valid session count up to end and whether they were active recently.

    Sessions are counted per user with a partial aggregate before the join,
    so the heavy internal account becomes one row like everyone else.
    """
    recent_from = end - _dt.timedelta(days=window_days - 1)
    counts = (
        with_day(valid_sessions(sessions, start, end, ("user_key",), deduplicated))
        .groupBy("user_key")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.max(F.col("activity_date") >= F.lit(recent_from)).alias("active"),
            F.max("activity_date").alias("last_active_date"),
        )
    )
    users = profiles.select("user_key").distinct()
    return users.join(counts, "user_key", "left").select(
        "user_key",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.col("active"), F.lit(False)).alias("active"),
        "last_active_date",
    )


def retention_by_activity_band(
    profiles: DataFrame,
    sessions: DataFrame,
    edges: tuple[int, int] = SESSION_BAND_EDGES,
    end: _dt.date = AS_OF,
    deduplicated: bool = False,
) -> DataFrame:
    """30-day retention by lifetime session band, from true session counts."""
    act = per_user_activity(profiles, sessions, end=end, deduplicated=deduplicated)
    return (
        act.groupBy(session_band(F.col("sessions"), edges).alias("session_band"))
        .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("active")).alias("_active"))
        .select("session_band", "users", pct(F.col("_active"), F.col("users")).alias("retention_rate_pct"))
        .orderBy("session_band")
    )


def activity_churn_by_channel(
    profiles_current: DataFrame,
    profiles: DataFrame,
    sessions: DataFrame,
    end: _dt.date = AS_OF,
    deduplicated: bool = False,
) -> DataFrame:
    """Churn per cleaned acquisition channel, churn meaning no valid session in the last 30 days."""
    act = per_user_activity(profiles, sessions, end=end, deduplicated=deduplicated)
    joined = act.join(profiles_current.select("user_key", "channel"), "user_key", "left")
    return (
        joined.groupBy(F.col("channel").alias("acquisition_channel"))
        .agg(F.count(F.lit(1)).alias("users"), F.count_if(~F.col("active")).alias("churned_users"))
        .withColumn("churn_rate_pct", pct(F.col("churned_users"), F.col("users")))
        .orderBy("acquisition_channel")
    )


def top_users_by_sessions(
    sessions: DataFrame,
    k: int = 100,
    start: _dt.date = PERIOD_START,
    end: _dt.date = AS_OF,
    deduplicated: bool = False,
) -> DataFrame:
    """The k users with most valid sessions; the ranking is a bounded top-k, not a global sort."""
    valid = valid_sessions(sessions, start, end, ("user_key",), deduplicated)
    counts = valid.groupBy("user_key").agg(F.count(F.lit(1)).alias("sessions"))
    top = counts.orderBy(F.desc("sessions"), F.asc("user_key")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("sessions"), F.asc("user_key")))
    return top.select(rank.cast("int").alias("rank"), "user_key", "sessions").orderBy("rank")


def app_version_adoption(
    sessions: DataFrame, start: _dt.date = PERIOD_START, end: _dt.date = AS_OF, deduplicated: bool = False
) -> DataFrame:
    """Weekly share of valid sessions per app version."""
    g = (
        with_day(valid_sessions(sessions, start, end, ("app_version",), deduplicated))
        .groupBy(week_monday(F.col("activity_date")).alias("week_start"), "app_version")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    share = F.col("sessions") / F.sum("sessions").over(Window.partitionBy("week_start"))
    return g.withColumn("share", share).orderBy("week_start", "app_version")


def sessions_quality_report(sessions: DataFrame, profiles: DataFrame, start: _dt.date = PERIOD_START) -> DataFrame:
    """Data-quality counts of the raw log: repeats, late rows, clock errors, orphans, nulls.

    Orphan rows are found by first counting rows per user_key and joining
    those counts to the profiled keys, so the join never sees raw rows.
    """
    late = (F.col("started_at") <= F.col("ingested_at")) & (
        F.unix_micros("ingested_at") - F.unix_micros("started_at") > 24 * 3600 * 1_000_000
    )
    totals = sessions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("session_id").alias("distinct_sessions"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.count_if(F.coalesce(impossible_clock(start), F.lit(False))).alias("clock_errors"),
        F.count_if(F.col("device").isNull()).alias("null_device"),
        F.count_if(F.col("app_version").isNull()).alias("null_app_version"),
        F.count_if(F.col("duration_s").isNull()).alias("null_duration"),
    ).withColumn("repeated_deliveries", F.col("rows") - F.col("distinct_sessions"))
    per_key = sessions.groupBy("user_key").agg(F.count(F.lit(1)).alias("_n"))
    known = profiles.select(F.col("user_key").alias("_known")).distinct()
    orphans = (
        per_key.join(known, per_key["user_key"] == known["_known"], "left_anti")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_rows"))
    )
    metrics = (
        "rows",
        "distinct_sessions",
        "repeated_deliveries",
        "late_rows",
        "clock_errors",
        "orphan_rows",
        "null_device",
        "null_app_version",
        "null_duration",
    )
    wide = totals.crossJoin(orphans)
    return wide.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value")) for m in metrics]))
    )


def approx_session_duration_quantiles(
    sessions: DataFrame, start: _dt.date = PERIOD_START, end: _dt.date = AS_OF, accuracy: int = 10000,
    deduplicated: bool = False,
) -> DataFrame:
    """Approximate p50, p90 and p99 session duration per app version from mergeable sketches."""
    v = valid_sessions(sessions, start, end, ("app_version", "duration_s"), deduplicated).filter(F.col("duration_s").isNotNull())
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return (
        v.groupBy("app_version")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
        .select(
            "app_version",
            "sessions",
            *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50_s", "p90_s", "p99_s"))],
        )
        .orderBy("app_version")
    )


def ingestion_lag_quantiles(sessions: DataFrame, start: _dt.date = PERIOD_START, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 arrival lag per UTC ingestion day, every delivery counting."""
    ok = sessions.filter(~impossible_clock(start))
    lag = seconds_between(F.col("ingested_at"), F.col("started_at"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (
        ok.groupBy(utc_date(F.col("ingested_at")).alias("ingest_date"))
        .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
        .select(
            "ingest_date",
            "deliveries",
            *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50_lag_s", "p95_lag_s", "p99_lag_s"))],
        )
        .orderBy("ingest_date")
    )


def engagement_by_version(
    sessions: DataFrame, start: _dt.date = PERIOD_START, end: _dt.date = AS_OF, deduplicated: bool = False
) -> DataFrame:
    """Per app version and cleaned device: sessions, mean duration and screens, and the bounce rate.

    A bounce is a session with a single screen; sessions without a screen
    count stay in the session count but not in the screen statistics.
    """
    from growthlens.constants import DEVICES
    from growthlens.functions.labels import canonical_label

    v = valid_sessions(sessions, start, end, ("app_version", "device", "duration_s", "screens"), deduplicated)
    return (
        v.groupBy("app_version", canonical_label(F.col("device"), DEVICES).alias("device"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.avg("duration_s").alias("avg_duration_s"),
            F.avg("screens").alias("avg_screens"),
            pct(F.count_if(F.col("screens") == 1), F.count("screens")).alias("bounce_rate_pct"),
        )
        .orderBy("app_version", "device")
    )


def weekly_cohort_retention(
    profiles: DataFrame,
    sessions: DataFrame,
    start: _dt.date = PERIOD_START,
    end: _dt.date = AS_OF,
    deduplicated: bool = False,
) -> DataFrame:
    """Share of each signup-week cohort active in each later week (Monday weeks), zeros included.

    Like the monthly matrix, activity is first reduced to distinct
    (user, week) pairs, and the grid of week offsets is generated per cohort.
    """
    users = cohort_users(profiles).select("user_key", week_monday(F.col("signup_date")).alias("cohort_week"))
    weeks = (
        with_day(valid_sessions(sessions, start, end, ("user_key",), deduplicated))
        .select("user_key", week_monday(F.col("activity_date")).alias("week"))
        .distinct()
    )
    offset = (F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int")
    active = (
        weeks.join(users, "user_key")
        .withColumn("week_offset", offset)
        .filter(F.col("week_offset") >= 0)
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    last_week = F.next_day(F.date_sub(F.lit(end), 7), "Mon")
    last = (F.datediff(last_week, F.col("cohort_week")) / 7).cast("int")
    grid = (
        users.groupBy("cohort_week")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
        .filter(last >= 0)
        .select("cohort_week", "cohort_size", F.explode(F.sequence(F.lit(0), last)).alias("week_offset"))
    )
    out = grid.join(active, ["cohort_week", "week_offset"], "left").select(
        "cohort_week",
        F.col("week_offset").cast("int").alias("week_offset"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.coalesce(F.col("active_users"), F.lit(0)).cast("long").alias("active_users"),
    )
    return out.withColumn("retention_pct", pct(F.col("active_users"), F.col("cohort_size"))).orderBy(
        "cohort_week", "week_offset"
    )
