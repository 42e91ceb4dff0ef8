"""Logistic models of conversion and churn, fitted by Newton's method on the whole snapshot.

Categorical features become one indicator column per category (null is its
own category), with the first category in text order dropped so the design
has full rank; numeric features enter as they are. The model is fitted by
unpenalised maximum likelihood. Every Newton iteration is one distributed
aggregation over all rows that sums the gradient and the Hessian, so only a
matrix the size of the feature count reaches the driver. Where the optimum
lies at infinity (a category whose users all convert, say), the iterations
keep pushing that coefficient outwards until its probabilities reach their
limit within tolerance.

The per-row work of an iteration runs in NumPy inside each task (Arrow
batches via mapInPandas); only one gradient and one Hessian per partition
are added up by Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.checkpoints import cut
from growthlens.operators.enrich import tenure_days_of


def category_levels(df: DataFrame, column: str) -> list:
    """Distinct values of a categorical column, nulls first, then in text order.

    Categorical features here are cleaned labels, so the list is as short as
    the label domain.
    """
    values = [r[0] for r in df.select(F.col(column).cast("string")).distinct().collect()]
    return sorted(values, key=lambda v: (v is not None, v or ""))


def design_columns(df: DataFrame, categorical: list[str], numeric: list[str]) -> list[Column]:
    """Indicator columns (first level dropped) and numeric columns, as doubles."""
    cols: list[Column] = []
    for c in categorical:
        for level in category_levels(df, c)[1:]:
            cols.append(F.when(F.col(c).cast("string").eqNullSafe(F.lit(level)), 1.0).otherwise(0.0))
    cols += [F.col(n).cast("double") for n in numeric]
    return cols


def _partial_sums(beta: np.ndarray):
    """A mapInPandas function: per-partition gradient, Hessian and value of the log-likelihood at beta."""
    d = len(beta)

    def run(batches):
        g = np.zeros(d)
        h = np.zeros((d, d))
        value = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["_x"].to_numpy())
            n = pdf["_n"].to_numpy()
            ys = pdf["_ys"].to_numpy()
            eta = x @ beta
            p = 1.0 / (1.0 + np.exp(-eta))
            value += float(ys @ eta - n @ np.logaddexp(0.0, eta))
            g += x.T @ (ys - n * p)
            h += (x * (n * p * (1.0 - p))[:, None]).T @ x
        yield pd.DataFrame({"g": [g.tolist()], "h": [h.ravel().tolist()], "value": [value]})

    return run


def fit_logistic(
    df: DataFrame,
    label: str,
    categorical: list[str],
    numeric: list[str] | None = None,
    max_iter: int = 60,
    grad_tol: float = 1e-11,
) -> DataFrame:
    """Fit label ~ intercept + features; return df with _p, the fitted probability.

    Rows with equal features are first collapsed into one weighted row
    (count and label sum), which leaves the likelihood unchanged. Each
    iteration sums the gradient and the Hessian: every partition computes
    its partial sums with NumPy, and Spark adds the per-partition vectors.
    Stops when every score equation is within grad_tol of zero per row. A step
    that lowers the likelihood is halved. Fails when max_iter evaluations do
    not suffice.
    """
    numeric = numeric or []
    cols = design_columns(df, categorical, numeric)
    x = F.array(F.lit(1.0), *cols)
    d = len(cols) + 1
    rows = df.select(x.alias("_x"), F.col(label).cast("double").alias("_y"))
    grouped = cut(rows.groupBy("_x").agg(F.count(F.lit(1)).cast("double").alias("_n"), F.sum("_y").alias("_ys")))
    stats = grouped.agg(F.sum("_n"), F.sum("_ys")).first()
    total, positives = (stats[0] or 0.0), (stats[1] or 0.0)
    beta = np.zeros(d)
    if 0.0 < positives < total:
        beta[0] = float(np.log(positives / (total - positives)))
    schema = "g array<double>, h array<double>, value double"
    base, best, largest = beta, -np.inf, 0.0
    for _ in range(max_iter):
        parts = grouped.mapInPandas(_partial_sums(beta.copy()), schema)
        sums = parts.select(
            Summarizer.sum(array_to_vector(F.col("g"))).alias("g"),
            Summarizer.sum(array_to_vector(F.col("h"))).alias("h"),
            F.sum("value").alias("value"),
        ).first()
        if sums["g"] is None:
            break
        if sums["value"] < best - 1e-9 * abs(best):
            beta = (base + beta) / 2
            continue
        base, best = beta, sums["value"]
        g = np.asarray(sums["g"].toArray())
        h = np.asarray(sums["h"].toArray()).reshape(d, d)
        largest = float(np.max(np.abs(g)))
        if largest <= grad_tol * max(total, 1.0):
            break
        beta = beta + np.linalg.lstsq(h, g, rcond=None)[0]
    else:
        raise RuntimeError(f"the model did not converge in {max_iter} steps; the largest gradient left is {largest:g}")
    eta = F.lit(float(beta[0]))
    for weight, column in zip(beta[1:], cols, strict=True):
        eta = eta + float(weight) * column
    return df.withColumn("_p", F.lit(1.0) / (F.lit(1.0) + F.exp(-eta)))


def conversion_propensity(clean: DataFrame) -> DataFrame:
    """Fitted probability of a first investment from channel, device, city tier and age group."""
    rows = clean.withColumn("_label", F.when(F.col("first_investment") == "Yes", 1.0).otherwise(0.0))
    scored = fit_logistic(rows, "_label", ["acquisition_channel", "device", "city_tier", "age_group"])
    return scored.select("user_id", F.col("_p").alias("p_invest"))


def churn_risk(clean: DataFrame) -> DataFrame:
    """Fitted probability of being churned from segment, investment, engagement and tenure."""
    rows = (
        clean.filter(F.col("signup_date").isNotNull() & F.col("session_count").isNotNull())
        .withColumn("_label", F.when(F.col("churn_status") == "Churned", 1.0).otherwise(0.0))
        .withColumn("_log_sessions", F.log1p(F.col("session_count").cast("double")))
        .withColumn("_tenure_months", tenure_days_of().cast("double") / 30.0)
    )
    scored = fit_logistic(
        rows,
        "_label",
        ["acquisition_channel", "device", "city_tier", "age_group", "first_investment"],
        ["_log_sessions", "_tenure_months"],
    )
    return scored.select("user_id", F.col("_p").alias("p_churn"))
