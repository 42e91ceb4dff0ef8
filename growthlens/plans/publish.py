"""Jobs that write tables: the clean snapshot, its CSV export, profile tables and dashboard data.

Every job replaces its previous output, so a rerun on the same input gives the
same tables. Each returns the written table read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens.checkpoints import cut
from growthlens.constants import AS_OF, CAC_WINDOW_MONTHS, CSV_HEADER, REF_DATE, SNAPSHOT_COLUMNS
from growthlens.functions.dates import utc_date
from growthlens.operators import event_log, history, kpis, lifespans, profile, profiles, reports, sessions, snapshot
from growthlens.plans import activity_jobs, storage
from growthlens.plans.snapshot_jobs import STANDARD_FILTERS
from growthlens.sources import tables
from growthlens.sources.schemas import APP_USERS
from growthlens.streaming.versions import BucketedTable


def read_users_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a per-user export with the declared 16-column schema, never inferred.

    CSV exports carry the header spelling of CSV_HEADER; they are read in
    FAILFAST mode so a malformed field stops the load instead of becoming null.
    """
    if fmt == "parquet":
        return spark.read.schema(APP_USERS).parquet(path)
    if fmt == "csv":
        csv_schema = T.StructType(
            [T.StructField(h, f.dataType) for h, f in zip(CSV_HEADER, APP_USERS.fields, strict=True)]
        )
        raw = spark.read.schema(csv_schema).option("header", True).option("mode", "FAILFAST").option(
            "enforceSchema", False
        ).option("dateFormat", "yyyy-MM-dd").option("escape", '"').csv(path)
        return raw.toDF(*SNAPSHOT_COLUMNS)
    raise ValueError(f"unsupported export format {fmt!r}")


def load_users_export(
    spark: SparkSession, root: str, out: str | None = None, fmt: str = "parquet", source: str | None = None
) -> DataFrame:
    """Clean an export: normalise labels, quarantine broken rows, keep one row per user.

    Writes out/users_clean and out/users_quarantine, replacing earlier output.
    The normalised rows are checkpointed once, so both tables come from one
    scan and one pass of the Unicode normalisation.
    """
    base = storage.output_root(spark, out, root)
    src = source or tables.table_path(root, "app_users")
    flagged = cut(snapshot.flag_users_export(read_users_export(spark, src, fmt)))
    clean, bad = snapshot.split_users_export(flagged)
    storage.write_table(bad, f"{base}/users_quarantine")
    storage.write_table(clean, f"{base}/users_clean")
    return spark.read.parquet(f"{base}/users_clean")


def clean_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The clean snapshot of the export under root, unwritten."""
    return snapshot.clean_users_export(tables.app_users(spark, root))[0]


def lifespan_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """How long each channel's users stay, from the clean snapshot."""
    return lifespans.lifespan_by_channel(clean_snapshot(spark, root))


def build_user_snapshot(
    spark: SparkSession, root: str, out: str | None = None, as_of: _dt.date = AS_OF
) -> DataFrame:
    """Assemble the snapshot from the raw logs and write it for its as-of date."""
    base = storage.output_root(spark, out, root)
    snap = snapshot.build_snapshot(
        tables.user_profiles(spark, root),
        tables.app_sessions(spark, root),
        tables.kyc_checks(spark, root),
        tables.investments(spark, root),
        tables.referral_invites(spark, root),
        as_of,
    )
    path = f"{base}/user_snapshot/as_of={as_of.isoformat()}"
    storage.write_table(snap, path)
    return spark.read.parquet(path)


def export_csv(snap: DataFrame, path: str) -> None:
    """Write a snapshot as a folder of headed CSV part files in the export column order.

    Money is written as plain decimal text (never exponent notation), dates as
    yyyy-MM-dd, null as an empty field; fields holding a comma or a quote are
    quoted, with quotes doubled.
    """
    money = {"investment_amount", "revenue"}
    cols = []
    for name, header in zip(SNAPSHOT_COLUMNS, CSV_HEADER, strict=True):
        c = F.col(name)
        if name in money:
            c = c.cast("decimal(18,2)").cast("string")
        elif name in ("signup_date", "last_active_date"):
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        cols.append(c.alias(header))
    (
        snap.select(*cols)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export folder read back as 16 text columns, header lines removed."""
    schema = T.StructType([T.StructField(h, T.StringType()) for h in CSV_HEADER])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.toDF(*SNAPSHOT_COLUMNS)


def export_snapshot_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the clean snapshot to out/users_csv and return the folder read back as text."""
    base = storage.output_root(spark, out, root)
    path = f"{base}/users_csv"
    export_csv(clean_snapshot(spark, root), path)
    return read_csv_as_text(spark, path)


def kpi_scorecard(spark: SparkSession, root: str, out: str | None = None, ref_date: _dt.date = REF_DATE) -> DataFrame:
    """Write the long-form headline KPI table, replacing the previous one."""
    base = storage.output_root(spark, out, root)
    card = reports.kpi_scorecard(tables.app_users(spark, root), tables.channel_budgets(spark, root), ref_date)
    storage.write_table(card.coalesce(1), f"{base}/kpi_scorecard")
    return spark.read.parquet(f"{base}/kpi_scorecard")


def user_event_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every user's numbered events to out/user_event_log, replacing the previous log."""
    path = f"{storage.output_root(spark, out, root)}/user_event_log"
    names = ("user_profiles", "app_sessions", "kyc_checks", "investments", "referral_invites")
    storage.write_table(event_log.user_event_log(*(tables.read_table(spark, root, n) for n in names)), path)
    return spark.read.parquet(path)


def kpi_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the month-end KPI table to out/kpi_history, replacing the previous one."""
    path = f"{storage.output_root(spark, out, root)}/kpi_history"
    names = ("user_profiles", "app_sessions", "kyc_checks", "investments")
    storage.write_table(history.kpi_history(spark, *(tables.read_table(spark, root, n) for n in names)).coalesce(1), path)
    return spark.read.parquet(path)


def stalled_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the users who have not invested yet to out/stalled_users, replacing the previous list."""
    path = f"{storage.output_root(spark, out, root)}/stalled_users"
    storage.write_table(activity_jobs.stalled_users_table(spark, root), path)
    return spark.read.parquet(path)


def merge_current_profiles(spark: SparkSession, updates: DataFrame, path: str) -> DataFrame:
    """Upsert change records into the current-profile table at path."""
    table = BucketedTable(spark, path, "user_key")
    table.merge(updates, profiles.merge_current_profiles)
    found = table.read()
    return profiles.current_profiles(updates) if found is None else found


def current_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge all profile records into out/current_profiles (re-applying them changes nothing)."""
    path = f"{storage.output_root(spark, out, root)}/current_profiles"
    return merge_current_profiles(spark, tables.user_profiles(spark, root), path)


def merge_profile_history(spark: SparkSession, updates: DataFrame, path: str) -> DataFrame:
    """Merge change records into the history table at path."""
    table = BucketedTable(spark, path, "user_key")
    table.merge(updates, profiles.merge_profile_history)
    found = table.read()
    return profiles.profile_history(updates) if found is None else found


def profile_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge all profile records into the history table at out/profile_history."""
    path = f"{storage.output_root(spark, out, root)}/profile_history"
    return merge_profile_history(spark, tables.user_profiles(spark, root), path)


def months_between(first: _dt.date, last: _dt.date) -> int:
    """Calendar months that a range of days touches."""
    return (last.year - first.year) * 12 + last.month - first.month + 1


DASHBOARD_DATASETS = {
    "overview/cards": lambda u, by_channel, spend, ref, months: reports.overview_cards(u, ref),
    "acquisition/funnel_dropoff": lambda u, by_channel, spend, ref, months: reports.funnel_dropoff(u),
    "acquisition/channel_breakdown": lambda u, by_channel, spend, ref, months: reports.channel_breakdown(u),
    "acquisition/kyc_distribution": lambda u, by_channel, spend, ref, months: profile.kyc_distribution(u),
    "engagement/new_users_by_month": lambda u, by_channel, spend, ref, months: kpis.new_users_by_month(u),
    "engagement/churn_by_segment": lambda u, by_channel, spend, ref, months: reports.churn_by_segment(u),
    "engagement/cohort_retention": lambda u, by_channel, spend, ref, months: kpis.cohort_retention(u),
    "monetization/cards": lambda u, by_channel, spend, ref, months: reports.monetization_cards(u),
    "monetization/ltv_vs_cac": lambda u, by_channel, spend, ref, months: reports.ltv_vs_cac(u, spend, months, acquired=by_channel),
    "monetization/cac_spread": lambda u, by_channel, spend, ref, months: reports.cac_spread(by_channel, spend, months),
}


def refresh_dashboard_tables(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    filters: dict | None = None,
    ref_date: _dt.date = REF_DATE,
) -> DataFrame:
    """Recompute every dataset behind the four dashboard pages for one filter set.

    The filtered snapshot is written once and every dataset reads that copy,
    so the source is scanned once however many pages there are. Spending is
    known per channel and month only, so acquisition costs count the months of
    the date filter and all users who signed up in them, whatever the other
    filters say. Returns one row per written dataset with its path and row count.
    """
    base = f"{storage.output_root(spark, out, root)}/dashboard"
    chosen = STANDARD_FILTERS if filters is None else filters
    filtered_path = f"{base}/filtered_users"
    storage.write_table(reports.filter_users(tables.app_users(spark, root), **chosen), filtered_path)
    u = spark.read.parquet(filtered_path)
    spend = tables.channel_budgets(spark, root)
    dates = chosen.get("date_range")
    months = months_between(*dates) if dates else CAC_WINDOW_MONTHS
    acquired = {k: v for k, v in chosen.items() if k in ("date_range", "channels", "date_column")}
    by_channel = reports.filter_users(tables.app_users(spark, root), **acquired)
    written = []
    for name, build in DASHBOARD_DATASETS.items():
        path = f"{base}/{name}"
        storage.write_table(build(u, by_channel, spend, ref_date, months).coalesce(1), path)
        written.append((name, path))
    parts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("dataset"), F.lit(p).alias("path"), "rows"
        )
        for n, p in written
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.orderBy("dataset")


def _activity_datasets(spark: SparkSession, clean: DataFrame, user_profiles: DataFrame) -> dict[str, DataFrame]:
    current = profiles.cleaned_current_profiles(user_profiles)
    return {
        "daily_active_users": sessions.daily_active_users(spark, clean, deduplicated=True),
        "rolling_active_users": sessions.rolling_active_users(spark, clean, deduplicated=True),
        "cohort_retention_matrix": sessions.cohort_retention_matrix(spark, user_profiles, clean, deduplicated=True),
        "weekly_cohort_retention": sessions.weekly_cohort_retention(user_profiles, clean, deduplicated=True),
        "growth_accounting": sessions.growth_accounting(spark, user_profiles, clean, deduplicated=True),
        "retention_by_activity_band": sessions.retention_by_activity_band(user_profiles, clean, deduplicated=True),
        "activity_churn_by_channel": sessions.activity_churn_by_channel(
            current, user_profiles, clean, deduplicated=True
        ),
        "app_version_adoption": sessions.app_version_adoption(clean, deduplicated=True),
        "engagement_by_version": sessions.engagement_by_version(clean, deduplicated=True),
        "top_users_by_sessions": sessions.top_users_by_sessions(clean, deduplicated=True),
    }


def refresh_activity_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recompute the session-log dashboard tables from one clean copy of the log.

    The raw log is de-duplicated and validated once and written partitioned
    by UTC month of started_at; every dataset then reads only the columns and
    months it needs from that copy instead of de-duplicating the raw log
    again. Returns one row per written dataset with its path and row count.
    """
    base = f"{storage.output_root(spark, out, root)}/activity"
    clean_path = f"{base}/sessions_valid"
    valid = sessions.valid_sessions(tables.app_sessions(spark, root), end=AS_OF)
    month = F.date_format(utc_date(F.col("started_at")), "yyyy-MM")
    # Small months share tasks, and a large one is split among as many as its size needs.
    dealt = valid.withColumn("activity_month", month).hint("rebalance", "activity_month")
    dealt.write.mode("overwrite").partitionBy("activity_month").parquet(clean_path)
    clean = spark.read.parquet(clean_path).drop("activity_month")
    written = []
    for name, df in _activity_datasets(spark, clean, tables.user_profiles(spark, root)).items():
        path = f"{base}/{name}"
        storage.write_table(df.coalesce(1), path)
        written.append((name, path))
    parts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("dataset"), F.lit(p).alias("path"), "rows"
        )
        for n, p in written
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.orderBy("dataset")
