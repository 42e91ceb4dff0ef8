"""Model jobs: fit and score the conversion and churn models on the clean snapshot of an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.checkpoints import cut
from growthlens.operators import models, snapshot
from growthlens.sources import tables


def _clean(spark: SparkSession, root: str) -> DataFrame:
    clean, _ = snapshot.clean_users_export(tables.app_users(spark, root))
    return cut(clean)


def conversion_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Each clean-snapshot user's fitted probability of making a first investment."""
    return models.conversion_propensity(_clean(spark, root))


def churn_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Each clean-snapshot user's fitted probability of being churned."""
    return models.churn_risk(_clean(spark, root))
