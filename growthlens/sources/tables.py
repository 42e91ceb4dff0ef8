"""Readers for the app's tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.constants import DEFAULT_MONTHLY_SPEND
from growthlens.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table name under root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; filters and projections reach the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def app_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_users")


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_profiles")


def app_sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_sessions")


def kyc_checks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kyc_checks")


def investments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "investments")


def referral_invites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "referral_invites")


def channel_budgets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "channel_budgets")


def channel_spend(spark: SparkSession, budgets: dict[str, int] | None = None) -> DataFrame:
    """A budget table from a channel -> monthly spend mapping (default: the assumed budgets)."""
    budgets = DEFAULT_MONTHLY_SPEND if budgets is None else budgets
    return spark.createDataFrame(
        [(k, int(v)) for k, v in budgets.items()], SCHEMAS["channel_budgets"]
    )
