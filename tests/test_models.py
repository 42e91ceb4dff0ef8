"""Fitted logistic models satisfy the maximum-likelihood calibration law per category."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from growthlens.plans import model_jobs, publish
from tests.conftest import data_root


def worst_gap(scored, clean, prob, label, cats):
    j = scored.join(clean.withColumn("_y", label), "user_id")
    gap = 0.0
    for c in cats:
        for r in j.groupBy(c).agg(F.avg(prob).alias("p"), F.avg("_y").alias("y")).collect():
            gap = max(gap, abs(r["p"] - r["y"]))
    return gap


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_conversion_model_is_calibrated(spark, folder):
    root = f"{data_root()}/{folder}"
    clean = publish.clean_snapshot(spark, root)
    scored = model_jobs.conversion_propensity_model(spark, root)
    assert scored.count() == clean.count()
    label = F.when(F.col("first_investment") == "Yes", 1.0).otherwise(0.0)
    cats = ["acquisition_channel", "device", "city_tier", "age_group"]
    assert worst_gap(scored, clean, "p_invest", label, cats) < 1e-6
    same = scored.join(clean, "user_id").groupBy(*cats).agg(F.countDistinct(F.round("p_invest", 12)).alias("k"))
    assert same.filter(F.col("k") > 1).count() == 0


def test_churn_model_is_calibrated(spark):
    root = f"{data_root()}/odd"
    clean = publish.clean_snapshot(spark, root).filter(
        F.col("signup_date").isNotNull() & F.col("session_count").isNotNull()
    )
    scored = model_jobs.churn_risk_model(spark, root)
    label = F.when(F.col("churn_status") == "Churned", 1.0).otherwise(0.0)
    cats = ["acquisition_channel", "device", "city_tier", "age_group", "first_investment"]
    assert worst_gap(scored, clean, "p_churn", label, cats) < 1e-6
