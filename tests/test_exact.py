"""Exact rounding helpers against Python's fractions, including ties and negative totals."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from growthlens.functions.exact import cents_mean, pct, ratio_bround, ratio_round


def half_up(q: Fraction, dp: int) -> float:
    d = Decimal(q.numerator) / Decimal(q.denominator)
    return float(d.quantize(Decimal(1).scaleb(-dp), rounding=ROUND_HALF_UP))


def exact_decimal(q: Fraction, dp: int, mode) -> float:
    scaled = q * 10**dp
    whole, rest = divmod(abs(scaled.numerator), scaled.denominator)
    twice = 2 * rest
    up = twice > scaled.denominator or (
        twice == scaled.denominator and (mode == ROUND_HALF_UP or whole % 2 == 1)
    )
    k = whole + (1 if up else 0)
    return (-k if q < 0 else k) / 10**dp


pairs = st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1, max_size=40)


@settings(max_examples=10, deadline=None)
@given(pairs)
def test_percentages_round_half_away_from_exact_quotient(spark, rows):
    rows = [(min(a, b * 3), b) for a, b in rows] + [(23, 4000), (1, 8), (5, 8)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = df.select(pct(F.col("a"), F.col("b")).alias("p2"), pct(F.col("a"), F.col("b"), 1).alias("p1")).collect()
    for (a, b), r in zip(rows, got, strict=True):
        assert r["p2"] == exact_decimal(Fraction(100 * a, b), 2, ROUND_HALF_UP)
        assert r["p1"] == exact_decimal(Fraction(100 * a, b), 1, ROUND_HALF_UP)


def test_known_ties(spark):
    df = spark.createDataFrame([(23, 4000), (0, 5), (3, 0)], "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    assert got == [0.58, 0.0, None]
    r0 = df.select(ratio_round(F.lit(5), F.lit(2), 0)).first()[0]
    assert r0 == 3.0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_money_means(spark, rows):
    rows = rows + [(5, 2), (-5, 2), (1, 200)]
    df = spark.createDataFrame(rows, "s long, n long")
    got = df.select(cents_mean(F.col("s"), F.col("n")).alias("m")).collect()
    for (s, n), r in zip(rows, got, strict=True):
        assert r["m"] == exact_decimal(Fraction(s, 100 * n), 2, ROUND_HALF_UP)


def test_half_even_shares(spark):
    rows = [(1, 8), (3, 8), (5, 16), (2, 3), (0, 7)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r[0] for r in df.select(ratio_bround(F.col("a"), F.col("b"), 3)).collect()]
    want = [exact_decimal(Fraction(a, b), 3, ROUND_HALF_EVEN) for a, b in rows]
    assert got == want == [0.125, 0.375, 0.312, 0.667, 0.0]
