"""Referral invites: funnel, virality and the referral forest.

An invite is accepted when its invitee signed up and is not the inviter.
A user's parent is the inviter of their earliest accepted invite, which makes
the invite graph a forest of referral trees (plus rare cycles from
conflicting claims). Roots and depths are found by pointer doubling: each
round joins every unresolved user's current ancestor with that ancestor's
own pointer, so a chain of length L resolves in about log2(L) rounds, each a
plain equi-join. Lineage is cut with a reliable checkpoint after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.checkpoints import cut
from growthlens.functions.dates import utc_date, year_month

THIRTY_DAYS_MICROS = 30 * 86_400 * 1_000_000


def distinct_invites(invites: DataFrame) -> DataFrame:
    """One row per invite_id (copies share it)."""
    cols = [c for c in invites.columns if c != "invite_id"]
    return invites.groupBy("invite_id").agg(*[F.first(c).alias(c) for c in cols])


def accepted_invites(invites: DataFrame) -> DataFrame:
    return distinct_invites(invites).filter(
        F.col("invitee_key").isNotNull() & (F.col("invitee_key") != F.col("inviter_key"))
    )


def referral_funnel(invites: DataFrame, verified: DataFrame, investors: DataFrame) -> DataFrame:
    """Per month of sending: invites sent and accepted, invitees who verified and who invested.

    verified and investors are one-column tables of distinct user keys.
    """
    inv = distinct_invites(invites).withColumn("sent_month", year_month(utc_date(F.col("sent_at"))))
    is_acc = F.col("invitee_key").isNotNull() & (F.col("invitee_key") != F.col("inviter_key"))
    counts = inv.groupBy("sent_month").agg(
        F.count(F.lit(1)).alias("invites_sent"), F.count_if(F.coalesce(is_acc, F.lit(False))).alias("accepted")
    )
    invitees = inv.filter(is_acc).select("sent_month", F.col("invitee_key").alias("user_key")).distinct()
    flagged = (
        invitees.join(verified.select("user_key").withColumn("_v", F.lit(True)), "user_key", "left")
        .join(investors.select("user_key").withColumn("_i", F.lit(True)), "user_key", "left")
        .groupBy("sent_month")
        .agg(
            F.count(F.lit(1)).alias("accepted_invitees"),
            F.count_if(F.coalesce(F.col("_v"), F.lit(False))).alias("verified_invitees"),
            F.count_if(F.coalesce(F.col("_i"), F.lit(False))).alias("invested_invitees"),
        )
    )
    return (
        counts.join(flagged, "sent_month", "left")
        .select(
            "sent_month",
            "invites_sent",
            "accepted",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("accepted_invitees", "verified_invitees", "invested_invitees")],
        )
        .orderBy("sent_month")
    )


def viral_coefficient(users: DataFrame, invites: DataFrame, window_micros: int = THIRTY_DAYS_MICROS) -> DataFrame:
    """New users each signup cohort brought in within 30 days of signing up, per cohort user.

    users is cohort_users (user_key, signup_ts, cohort_start).
    """
    acc = accepted_invites(invites).select("inviter_key", "invitee_key", "accepted_at")
    inviters = users.select(F.col("user_key").alias("inviter_key"), "signup_ts", "cohort_start")
    lag = F.unix_micros("accepted_at") - F.unix_micros("signup_ts")
    brought = (
        acc.join(inviters, "inviter_key")
        .filter((lag >= 0) & (lag <= window_micros))
        .select("cohort_start", "invitee_key")
        .distinct()
        .groupBy("cohort_start")
        .agg(F.count(F.lit(1)).alias("invited_signups"))
    )
    sizes = users.groupBy("cohort_start").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = sizes.join(brought, "cohort_start", "left").select(
        year_month(F.col("cohort_start")).alias("cohort_month"),
        "cohort_size",
        F.coalesce(F.col("invited_signups"), F.lit(0)).cast("long").alias("invited_signups"),
    )
    return out.withColumn("k_factor", F.col("invited_signups") / F.col("cohort_size")).orderBy("cohort_month")


def referral_parents(invites: DataFrame) -> DataFrame:
    """Every user in the invite graph with their parent (null for users without one)."""
    inv = distinct_invites(invites)
    acc = inv.filter(F.col("invitee_key").isNotNull() & (F.col("invitee_key") != F.col("inviter_key")))
    parents = acc.groupBy(F.col("invitee_key").alias("user_key")).agg(
        F.min(
            F.struct(
                F.col("accepted_at").isNull().alias("_late"),
                F.col("accepted_at"),
                F.col("invite_id"),
                F.col("inviter_key"),
            )
        ).alias("_p")
    ).select("user_key", F.col("_p.inviter_key").alias("parent_key"))
    users = (
        inv.select(F.col("inviter_key").alias("user_key"))
        .unionByName(inv.filter(F.col("invitee_key").isNotNull()).select(F.col("invitee_key").alias("user_key")))
        .distinct()
    )
    return users.join(parents, "user_key", "left")


def referral_chain_depth(invites: DataFrame) -> DataFrame:
    """Parent, root and depth of every user in the referral forest; users on cycles get nulls.

    State per user: the furthest known ancestor (anc), the steps to it (dist)
    and whether anc is a root. Each round replaces anc by anc's own ancestor
    for unresolved users. A round that resolves nobody means the remaining
    users lead into a cycle, since any finite chain resolves one more level
    every round.
    """
    parents = referral_parents(invites)
    state = cut(parents.select(
        "user_key",
        "parent_key",
        F.coalesce(F.col("parent_key"), F.col("user_key")).alias("anc"),
        F.when(F.col("parent_key").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.col("parent_key").isNull().alias("done"),
    ))
    pointers = state.select("user_key", "parent_key")
    roots = pointers.filter(F.col("parent_key").isNull()).select(F.col("user_key").alias("anc")).withColumn(
        "_root", F.lit(True)
    )
    state = cut(state.join(roots, "anc", "left").select(
        "user_key", "parent_key", "anc", "dist", (F.col("done") | F.coalesce(F.col("_root"), F.lit(False))).alias("done")
    ))
    unresolved = state.filter(~F.col("done")).count()
    rounds = 0
    while unresolved > 0:
        hop = state.select(
            F.col("user_key").alias("anc"),
            F.col("anc").alias("_anc2"),
            F.col("dist").alias("_d2"),
            F.col("done").alias("_done2"),
        )
        pending = state.filter(~F.col("done")).join(hop, "anc", "left").select(
            "user_key",
            "parent_key",
            F.col("_anc2").alias("anc"),
            (F.col("dist") + F.col("_d2")).alias("dist"),
            F.col("_done2").alias("done"),
        )
        state = cut(state.filter(F.col("done")).unionByName(pending))
        left = state.filter(~F.col("done")).count()
        rounds += 1
        if left == unresolved:
            break
        unresolved = left
    return state.select(
        "user_key",
        "parent_key",
        F.when(F.col("done"), F.col("anc")).alias("root_key"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )


def referral_tree_sizes(chain: DataFrame) -> DataFrame:
    """Per root with direct invitees: direct invitees, all descendants and the deepest level."""
    members = chain.filter(F.col("root_key").isNotNull() & (F.col("depth") >= 1))
    return (
        members.groupBy("root_key")
        .agg(
            F.count_if(F.col("depth") == 1).alias("direct_invitees"),
            F.count(F.lit(1)).alias("tree_size"),
            F.max("depth").cast("int").alias("max_depth"),
        )
        .filter(F.col("direct_invitees") >= 1)
        .orderBy("root_key")
    )
