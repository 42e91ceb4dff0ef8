"""Structured Streaming jobs: session ingestion, identity-check status, live DAU and money totals.

Every job reads its table as a stream and writes through foreachBatch. Each
micro-batch is first reduced on its own (earliest delivery per session, one
status per user, one total per user), then merged into the result tables by
key. The merges are idempotent: a batch replayed after a failure, or a
repeated row in a later batch, finds its keys already present and changes
nothing, so a restarted query (same checkpoint location) neither loses nor
doubles rows. Merged tables are versioned per micro-batch (see versions.py),
so even a failure while a table is being rewritten leaves its base intact.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.checkpoints import cut
from growthlens.constants import AS_OF, PERIOD_START
from growthlens.functions.dates import utc_date
from growthlens.functions.exact import cents, cents_to_amount
from growthlens.operators import identity, money, sessions
from growthlens.plans import storage
from growthlens.streaming.sources import stream_table
from growthlens.streaming.versions import BucketedTable, VersionedTable

THREE_DAYS_MICROS = 3 * 86_400 * 1_000_000


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop; rerunning resumes from the checkpoint."""
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    q.awaitTermination()


def with_session_day(batch: DataFrame) -> DataFrame:
    """A batch's sessions with their UTC day, checkpointed, as several steps read them."""
    return cut(batch.withColumn("day", utc_date(F.col("started_at"))))


def unseen(spark: SparkSession, batch: DataFrame, *paths: str) -> DataFrame:
    """The rows of with_session_day whose session ids are in none of the tables at paths.

    Copies of a session share started_at, and the tables are partitioned by its
    day, so only the days in the batch are read.
    """
    stored = [table for table in (storage.read_if_exists(spark, path) for path in paths) if table is not None]
    days = days_of(batch) if stored else []
    for table in stored:
        batch = batch.join(table.filter(F.col("day").isin(days)).select("session_id"), "session_id", "left_anti")
    return batch


def days_of(batch: DataFrame) -> list[_dt.date]:
    """The days in a batch; no more than the calendar has."""
    return [r[0] for r in batch.select("day").distinct().collect()]


def append_by_day(rows: DataFrame, path: str) -> None:
    """Append rows to the table partitioned by day. Small days share tasks, and a large one is split among several."""
    rows.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def upsert(table: VersionedTable, batch: DataFrame, batch_id: int, keys: list[str], combine) -> None:
    """Write version batch_id: the previous version with the touched keys replaced by combine(old, new)."""
    existing = table.read(before=batch_id)
    if existing is None:
        table.write(combine(None, batch), batch_id)
        return
    touched = batch.select(*keys).distinct()
    kept = existing.join(touched, keys, "left_anti")
    old = existing.join(touched, keys, "left_semi")
    table.write(kept.unionByName(combine(old, batch)), batch_id)


def identity_schema() -> str:
    return "user_key bigint, kyc_status string, status_ts timestamp, check_id bigint, first_verified_ts timestamp"


def ingest_sessions(spark: SparkSession, root: str, out: str | None = None, start: _dt.date = PERIOD_START) -> DataFrame:
    """Keep every session once, with its earliest delivery; quarantine impossible clocks.

    Tables: out/sessions (clean) and out/sessions_quarantine. A session whose
    earliest delivery is quarantined stays out of the clean table even when
    later copies look fine, because both tables are checked before inserting.
    """
    base = f"{storage.output_root(spark, out, root)}/ingest_sessions"
    clean_path, bad_path = f"{base}/sessions", f"{base}/sessions_quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = unseen(spark, with_session_day(sessions.earliest_deliveries(batch)), clean_path, bad_path)
        bad = first.filter(sessions.impossible_clock(start))
        good = first.filter(~sessions.impossible_clock(start))
        append_by_day(bad, bad_path)
        append_by_day(good, clean_path)

    _run(stream_table(spark, root, "app_sessions"), handle, f"{base}/_checkpoint")
    return spark.read.parquet(clean_path).drop("day")


def kyc_status_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep out/kyc_status_current up to date from the identity-check event stream."""
    base = f"{storage.output_root(spark, out, root)}/kyc_status_stream"
    table = BucketedTable(spark, f"{base}/kyc_status_current", "user_key")

    def combine(old: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if old is None else identity.merge_kyc_status(old, new)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(cut(identity.kyc_status_current(batch)), combine, batch_id)

    _run(stream_table(spark, root, "kyc_checks"), handle, f"{base}/_checkpoint")
    result = table.read()
    if result is None:
        return spark.createDataFrame([], identity_schema())
    return result


def streaming_daily_active_users(
    spark: SparkSession, root: str, out: str | None = None, start: _dt.date = PERIOD_START, end: _dt.date | None = None
) -> DataFrame:
    """Daily active users from the session stream, dropping sessions first delivered over 3 days late.

    Per batch, earliest deliveries are reduced and inserted once per
    session_id; the days they touch are recounted from the stored sessions
    and upserted into out/daily_active_users.
    """
    end = AS_OF if end is None else end
    base = f"{storage.output_root(spark, out, root)}/streaming_dau"
    seen_path = f"{base}/first_deliveries"
    days = VersionedTable(spark, f"{base}/daily_active_users")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lag = F.unix_micros("ingested_at") - F.unix_micros("started_at")
        counts = ~sessions.impossible_clock(start) & (lag <= THREE_DAYS_MICROS) & (utc_date(F.col("started_at")) <= F.lit(end))
        first = with_session_day(sessions.earliest_deliveries(batch, ("user_key",)))
        # All days of the batch count anew, also those whose sessions a stopped attempt has stored already.
        touched = days_of(first.filter(counts))
        append_by_day(unseen(spark, first, seen_path), seen_path)
        valid = spark.read.parquet(seen_path).filter(F.col("day").isin(touched) & counts).withColumnRenamed("day", "activity_date")
        recount = (
            valid.groupBy("activity_date")
            .agg(F.count_distinct("user_key").alias("dau"), F.count(F.lit(1)).alias("sessions"))
        )
        upsert(days, recount, batch_id, ["activity_date"], lambda old, new: new)

    _run(stream_table(spark, root, "app_sessions"), handle, f"{base}/_checkpoint")
    result = days.read()
    if result is None:
        return spark.createDataFrame([], "activity_date date, dau bigint, sessions bigint")
    return result.select("activity_date", "dau", "sessions").orderBy("activity_date")


def streaming_investment_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-user savings and fee totals from the money-movement stream, each transaction counted once.

    Transactions and totals are stored by user, so a batch reads and writes only what its users' buckets hold.
    """
    base = f"{storage.output_root(spark, out, root)}/investment_totals"
    stored = BucketedTable(spark, f"{base}/successful_transactions", "user_key")
    totals = BucketedTable(spark, f"{base}/user_totals", "user_key")

    def with_new(old: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if old is None else old.unionByName(new).distinct()

    def summed(old: DataFrame | None, new: DataFrame) -> DataFrame:
        fresh = new.groupBy("user_key").agg(
            F.count(F.lit(1)).alias("successful_txns"),
            F.sum(cents(F.col("amount_inr"))).alias("_saved_cents"),
            F.sum(cents(F.col("fee_inr"))).alias("_fee_cents"),
            F.max("txn_ts").alias("last_txn_ts"),
        )
        return fresh if old is None else old.join(fresh, "user_key", "left_anti").unionByName(fresh)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = cut(money.successful(batch).select("txn_id", "user_key", "txn_ts", "amount_inr", "fee_inr"))
        stored.merge(ok, with_new, batch_id)
        touched = stored.read(batch_id + 1, {r[0] for r in ok.select(stored.bucket).distinct().collect()})
        if touched is not None:
            totals.merge(touched.join(ok.select("user_key").distinct(), "user_key", "left_semi"), summed, batch_id)

    _run(stream_table(spark, root, "investments"), handle, f"{base}/_checkpoint")
    t = totals.read()
    if t is None:
        return spark.createDataFrame(
            [], "user_key bigint, successful_txns bigint, net_saved_inr double, fee_inr double, last_txn_ts timestamp"
        )
    return t.select(
        "user_key",
        F.col("successful_txns").cast("long").alias("successful_txns"),
        F.coalesce(cents_to_amount(F.col("_saved_cents")), F.lit(0.0)).alias("net_saved_inr"),
        F.coalesce(cents_to_amount(F.col("_fee_cents")), F.lit(0.0)).alias("fee_inr"),
        "last_txn_ts",
    )
