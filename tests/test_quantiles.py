"""Exact grouped quantiles against NumPy's linear interpolation, with heavy ties and a hot group."""

from __future__ import annotations

import random

import numpy as np

from growthlens.operators.quantiles import exact_quantiles


def test_matches_numpy_with_ties_and_skew(spark):
    rng = random.Random(7)
    rows = []
    sizes = {"hot": 20000, "small": 3, "one": 1, None: 500, "ties": 900}
    for g, n in sizes.items():
        for _ in range(n):
            if g == "ties":
                v = float(rng.choice([1.0, 2.0, 2.0, 2.0]))
            else:
                v = rng.choice([rng.gauss(50, 20), 7.25, -3.0])
            rows.append((g, v))
    rows.append(("hot", None))
    df = spark.createDataFrame(rows, "g string, x double").repartition(13)
    got = {r["g"]: (r["q0"], r["q1"], r["q2"]) for r in exact_quantiles(df, ["g"], "x", (0.5, 0.9, 0.0)).collect()}
    assert set(got) == set(sizes)
    for g in sizes:
        xs = [x for gg, x in rows if gg == g and x is not None]
        want = np.quantile(xs, [0.5, 0.9, 0.0])
        assert np.allclose(got[g], want, rtol=1e-12, atol=1e-12), g


def test_without_keys(spark):
    df = spark.createDataFrame([(float(i),) for i in range(101)], "x double")
    got = exact_quantiles(df, [], "x", (0.25, 0.99)).first()
    assert (got["q0"], got["q1"]) == (25.0, 99.0)


def test_groups_spread_over_many_partitions(spark):
    rng = random.Random(11)
    rows = [("hot", rng.choice([rng.gauss(0, 1), 5.0])) for _ in range(3000)]
    rows += [("ties", float(rng.choice([1.0, 2.0, 2.0]))) for _ in range(400)] + [(None, 3.5)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["g"]: (r["q0"], r["q1"]) for r in exact_quantiles(df, ["g"], "x", (0.5, 0.9)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for g in ("hot", "ties", None):
        want = np.quantile([x for gg, x in rows if gg == g], [0.5, 0.9])
        assert np.allclose(got[g], want, rtol=1e-12, atol=1e-12), g
