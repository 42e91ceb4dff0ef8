"""The exact similarity join against all pairs, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from growthlens.llm import shingle_join
from growthlens.llm.texts import Texts, distinct, mixed, shingles

SCHEMA = "doc_id long, text string, part string, component string"


def all_pairs(texts: list[str | None], width: int, percent: int) -> list[tuple[int, int]]:
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(11)
    word = lambda: f"w{r.randrange(30000)}"
    passage = [word() for _ in range(40)]
    made = []
    for n in (4, 5, 7, 9, 12, 20, 33, 60, 110, 200, 400, 1500):
        for _ in range(6):
            base = [word() for _ in range(n)]
            made.append(base)
            for share in (0.01, 0.02, 0.04, 0.06):
                edited = list(base)
                for k in r.sample(range(n), max(1, int(share * n))):
                    edited[k] = word()
                made += [edited, base[: int(n * (1 - 2 * share))] or base]
    made += [passage + [word() for _ in range(r.randrange(4, 60))] for _ in range(150)]
    common = [word() for _ in range(120)]
    for _ in range(120):
        edited = list(common)
        edited[r.randrange(120)] = word()
        edited[r.randrange(120)] = word()
        made.append(edited)
    # Exactly 85 of 100 and 80 of 100 shingles in common.
    for kept in (85, 80):
        base = [word() for _ in range(103)]
        made += [base, base[: kept + 3]]
    r.shuffle(made)
    return [" ".join(m) for m in made] + [None, "", " \n", "One", "one", " ".join(made[0]).upper()]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_equals_all_pairs(spark, texts, width, percent, monkeypatch):
    monkeypatch.setattr(shingle_join, "LONG", 16)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs, width, percent).collect()}
    assert [got[i] for i in range(len(texts))] == all_pairs(texts, width, percent)


@pytest.mark.parametrize("percent", [80, 85])
def test_close_sets_share_a_part_whatever_two_sets_leave_out(percent):
    r = np.random.default_rng(1)
    for size in [*range(5, 60), 99, 100, 101, 150, 400, 1000, 3000]:
        values = distinct(mixed(r.integers(1, 2**62, size).astype(np.uint64)))
        for other in {size * percent // 100 + 1, (size * percent + 99) // 100, size - 1}:
            near = distinct(r.choice(values, other, replace=False))
            if len(near) == size or 100 * len(near) < percent * size:
                continue
            sides = []
            for s in (values, near):
                spare = sum(shingle_join.allocation(shingle_join.band_of(len(s))[2], percent)) // 2
                sides.append((shingle_join.parts(s, percent), spare))
            (a, spare_a), (b, spare_b) = sides
            shared = set((a >> np.uint64(3)).tolist()) & set((b >> np.uint64(3)).tolist())
            assert len(shared) > 0 and sum(2 if k & np.uint64(3) == 1 else 1 for k in a if int(k >> np.uint64(3)) in shared) > spare_a + spare_b


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_sets_posted_together_get_the_postings_of_each_alone(percent):
    r = np.random.default_rng(2)
    sets = [distinct(mixed(r.integers(1, 2**62, size).astype(np.uint64))) for size in (0, 1, 2, 700, 0, 0, 3, 12, 12, 99, 5000, 40, 0)]
    keys, bounds = shingle_join.parts(np.concatenate(sets), percent, np.append(0, np.cumsum([len(s) for s in sets])))
    assert len(bounds) == len(sets) + 1 and bounds[-1] == len(keys)
    for s, a, b in zip(sets, bounds[:-1], bounds[1:], strict=True):
        assert sorted(keys[a:b]) == sorted(shingle_join.parts(s, percent))


@pytest.mark.parametrize("texts", [["a b c d e", "", "a b", None, "a b c d", "b c d e f a b c d e", "d", "a b c"], ["a", None, "b"], ["", " "]])
def test_no_shingle_reaches_into_the_next_text(texts, monkeypatch):
    alone = [distinct(shingles(Texts(pa.array([t], pa.string())).word_hashes(fold=True), 4)).tolist() for t in texts]
    hashed = []
    monkeypatch.setattr(shingle_join, "shingles", lambda words, width: hashed.append(len(words)) or shingles(words, width))
    assert [s.tolist() for s in shingle_join._sets(Texts(pa.array(texts, pa.string())), 4)] == alone
    assert all(n < 4 for n in hashed[1:])


def test_no_documents(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
