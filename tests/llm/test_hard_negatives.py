"""Hard negatives against scoring every row, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthlens.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def by_hand(rows, is_anchor, positives=5, negatives=10):
    sound = [(i, np.floor(256 * np.array(v, np.float32).astype(float)), y) for i, v, y, _ in rows if v is not None and y is not None and None not in v and np.isfinite(v).all()]
    width = max((len(v) for _, v, _ in sound), default=0)
    sound = [(i, np.pad(v, (0, width - len(v))), y) for i, v, y in sound]
    for a, v, y in sound:
        if is_anchor(a):
            scored = sorted((-int(v @ w), j, z) for j, w, z in sound if j != a)
            for p, j, _ in [s for s in scored if s[2] == y][:positives]:
                fits = [s for s in scored if s[2] != y and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
                yield from ((a, j, r, k, -p, -n) for r, (n, k, _) in enumerate(fits, 1))


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(3)
    centres = r.normal(size=(6, 8))
    made = [(i, (r.choice([0.1, 1, 3]) * (centres[i % 6] + r.normal(size=8) * 0.4)).tolist(), int(r.integers(4)), "x") for i in range(900)]
    made += [(i, made[5][1], i % 3, "x") for i in range(900, 1000)]
    return made + [(1000, None, 1, "x"), (1001, [1.0, None], 1, "x"), (1002, [float("nan")] * 8, 1, "x"), (1003, [0.0] * 8, 1, "x"), (1010, [2.0, 1.0], 1, "x"), (1020, made[0][1], None, "x")]


@pytest.mark.parametrize("bucket", [1 << 22, 1000])
def test_equals_scoring_every_row(spark, rows, monkeypatch, bucket):
    monkeypatch.setattr(mining, "BUCKET", bucket)
    monkeypatch.setattr(mining, "BLOCK", 40 if bucket == 1000 else 1 << 13)
    got = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == sorted(by_hand(rows, lambda i: i % 10 == 0))


def test_ranges_of_coordinates_lose_nothing():
    r = np.random.default_rng(5)
    directions = r.normal(size=(500, 6))
    directions /= np.linalg.norm(directions, axis=1)[:, None]
    order, narrowed = np.argsort(directions, axis=0), 0
    for query in directions[:100]:
        for least in (0.2, 0.8, 0.97, 1.0):
            near = mining.within_reach(query, least, directions, order)
            if near is not None:
                narrowed += 1
                assert set(np.flatnonzero(directions @ query >= least)) <= set(near)
    assert narrowed > 200


def test_one_pass_tells_which_queries_have_narrow_ranges():
    r = np.random.default_rng(7)
    directions = r.normal(size=(500, 6))
    directions /= np.linalg.norm(directions, axis=1)[:, None]
    order = np.argsort(directions, axis=0)
    queries, least = directions[:300], r.choice([-np.inf, -0.5, 0, 0.2, 0.6, 0.8, 0.97, 1, 1.1], 300)
    alone = [mining.within_reach(q, x, directions, order) is not None for q, x in zip(queries, least, strict=True)]
    assert mining.can_narrow(queries, least, directions, order).tolist() == alone
    assert 0 < sum(alone) < 300


def test_repeated_and_missing_ids(spark):
    rows = [(10, [1.0, 0.0], 0, "x")] * 2 + [(1, [1.0, 0.5], 0, "x"), (None, [1.0, 0.0], 0, "x")] + [(2, [0.5, 1.0], 1, "x")] * 2 + [(None, [0.5, 0.0], 1, "x")]
    got = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 10)
    assert sorted(tuple(r) for r in got.collect()) == [(10, 1, 1, 2, 65536, 32768), (10, 1, 2, 2, 65536, 32768)]


def test_no_vectors(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
