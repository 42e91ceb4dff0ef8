"""Aggregate measures shared by the KPI operators.

Each measure is one aggregate Column, so any set of KPIs over the same rows is
computed in a single scan and a single partial-then-final aggregation.
Label tests compare the exact stored text: a variant spelling or a null never
passes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from growthlens.constants import DAYS_PER_MONTH, GROSS_MARGIN, KYC_STARTED
from growthlens.functions.exact import cents, cents_mean, floor_div_decimal


def is_verified() -> Column:
    return F.col("kyc_status") == "Verified"


def is_investor() -> Column:
    return F.col("first_investment") == "Yes"


def is_active() -> Column:
    return F.col("churn_status") == "Active"


def is_churned() -> Column:
    return F.col("churn_status") == "Churned"


def rows() -> Column:
    return F.count(F.lit(1))


def count_where(cond: Column) -> Column:
    """Rows where cond is true; null counts as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def seen_within(ref_date: _dt.date, days: int) -> Column:
    """last_active_date within the days-long window ending at ref_date, both ends included."""
    ref = F.lit(ref_date)
    return F.col("last_active_date").between(F.date_sub(ref, days - 1), ref)


def started_kyc() -> Column:
    return F.col("kyc_status").isin(*KYC_STARTED)


def revenue_cents(cond: Column | None = None) -> Column:
    """Exact sum of revenue in cents over rows with non-null revenue (and cond)."""
    value = cents(F.col("revenue"))
    if cond is not None:
        value = F.when(cond, value)
    return F.sum(value)


def arpu_of(total_cents: Column, n: Column) -> Column:
    """Revenue per user, 2 decimals half away from zero, from an exact cent total."""
    return cents_mean(total_cents, n, 2)


def ltv_of(
    total_cents: Column,
    n: Column,
    retention_sum: Column,
    retention_n: Column,
    margin: float = GROSS_MARGIN,
    days_per_month: int = DAYS_PER_MONTH,
) -> Column:
    """(revenue / users) * (mean retention days / days_per_month) * margin, rounded at the end.

    All parts are exact integers, so the product of means is one rational
    number rounded half away from zero to whole cents.
    """
    margin_num, margin_den = _as_fraction(margin)
    num = total_cents.cast("decimal(38,0)") * retention_sum.cast("decimal(38,0)") * margin_num
    den = n.cast("decimal(38,0)") * retention_n.cast("decimal(38,0)") * (days_per_month * margin_den)
    mag = floor_div_decimal(F.abs(num) * 2 + den, den * 2)
    signed = F.when(num < 0, -mag).otherwise(mag)
    return F.when((n > 0) & (retention_n > 0), signed.cast("double") / 100.0)


def ltv_parts(cond: Column | None = None) -> dict[str, Column]:
    """The four exact aggregates the lifetime-value formula needs."""
    days = F.col("retention_days")
    if cond is None:
        return {
            "_rev_cents": revenue_cents(),
            "_n": rows(),
            "_ret_sum": F.sum(days.cast("long")),
            "_ret_n": F.count(days),
        }
    return {
        "_rev_cents": revenue_cents(cond),
        "_n": count_where(cond),
        "_ret_sum": F.sum(F.when(cond, days.cast("long"))),
        "_ret_n": F.count(F.when(cond, days)),
    }


def _as_fraction(x: float) -> tuple[int, int]:
    """A short decimal parameter such as 0.70 as an exact integer fraction."""
    from fractions import Fraction

    f = Fraction(str(x)).limit_denominator(10**9)
    return f.numerator, f.denominator
