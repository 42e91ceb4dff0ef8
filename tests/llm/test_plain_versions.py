"""Corpus operators against plain Python versions of the same definitions, on rows made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthlens.llm import language, mixing, pseudo_likelihood, quality, sketches

WORD = re.compile("[^\x20\x09-\x0d]+")


def odd_texts(n: int = 150) -> list[str | None]:
    """Texts of few different words, lines and symbols, so that lines and runs of words repeat; some with other white space and long characters."""
    r = random.Random(11)
    parts = ["a", "b", "Ab", "#x", "$|$", "ä", "𝒳y", " ", " ", "<&>", "%*"]
    gaps = [" ", " ", "  ", "\n", "\n", "\n\n", "\t", "\r\n", "\x0b"]
    made = ["".join(r.choice(parts) + r.choice(gaps) for _ in range(r.randrange(1, 60))) for _ in range(n)]
    return [*made, None, "", "\n", " \n ", "a", "a\na", "a\na\n", "a b c a b c", "a a a a", "\na", "a b"]


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics(spark):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in quality.text_statistics(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(text), repr(text)


def test_small_texts_have_exact_likeness(spark):
    """Texts with fewer shingles than a fingerprint holds are compared exactly."""
    r = random.Random(2)
    pairs = []
    for _ in range(80):
        a = [r.choice("abc") for _ in range(r.randrange(0, 60))]
        at = r.randrange(len(a) + 1)
        pairs.append((" ".join(a), " ".join([*a[:at], *(r.choice("abc") for _ in range(r.randrange(0, 9))), *a[at:]])))

    def shingles(text: str) -> set:
        w = text.split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i long, a string, b string")
    rows = rows.select("i", sketches.fingerprint("a").alias("a"), sketches.fingerprint("b").alias("b"))
    got = rows.select("i", sketches.resemblance("a", "b").alias("near"), sketches.containment("a", "b").alias("inside"), sketches.shingle_count("a").alias("n"))
    for r in got.collect():
        a, b = map(shingles, pairs[r.i])
        assert r.n == len(a)
        assert r.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert r.inside == pytest.approx(len(a & b) / len(a) if a else 1)


@pytest.mark.parametrize("penalty", [0.5, 3.0])
def test_language_paths_are_the_best_of_all(penalty):
    r = np.random.default_rng(4)
    lengths = r.integers(1, 8, 60)
    scores = -r.exponential(2, (lengths.sum(), 3)).astype(np.float32)
    firsts = np.append(0, np.cumsum(lengths))
    path = np.zeros(len(scores), np.int64)
    language._best_paths(scores, firsts[:-1], lengths, penalty, path)
    single, plain = language._one_language(scores, firsts, penalty)
    assert plain.any() and not plain.all()
    for i, (a, b) in enumerate(itertools.pairwise(firsts)):
        value = lambda p, a=a: sum(scores[a + k, x] for k, x in enumerate(p)) - penalty * sum(x != y for x, y in itertools.pairwise(p))
        best = max(map(value, itertools.product(range(3), repeat=b - a)))
        assert value(path[a:b]) == pytest.approx(best, abs=1e-4)
        if plain[i]:
            assert value([single[i]] * (b - a)) == pytest.approx(best, abs=1e-4)


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares of one and a half times all words; a source whose share exceeds twice its words keeps that much, and the others share anew."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), {s for s in names if sizes[s]}, dict.fromkeys(names, 0.0)
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2.0 * sizes[s] if full else share[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def test_mix_targets(spark):
    sizes = {"B": 40, "a": 900, "é": 5, "z": 3000, "": 70, None: 200, "empty": 0}
    made = [(i, s, n) for i, (s, total) in enumerate(sizes.items()) for n in ([total // 5] * 5 if total else [0])]
    sized = spark.createDataFrame([(i * 100 + k, s, n) for k, (i, s, n) in enumerate(made)], "doc_id long, source string, size long")
    plan = mixing.plan_mix(sized, mixing.repeating_weights(sized))
    got = {r.source: r.target for r in plan.collect()}
    want = plain_targets(sizes)
    assert {s: got.get(s, 0.0) for s in sizes} == pytest.approx(want)
    copies = mixing.with_copies(sized, plan).agg(F.max("copies"), F.min("copies")).first()
    assert copies[0] <= 2 and copies[1] >= 0


def random_network() -> pseudo_likelihood.WordNetwork:
    r = np.random.default_rng(9)
    around = r.normal(0, 0.5, (4, pseudo_likelihood.WORDS + 1, pseudo_likelihood.WIDTH))
    classes = r.normal(0, 0.5, (pseudo_likelihood.CLASSES, pseudo_likelihood.WIDTH + 1))
    words = r.normal(0, 0.5, (pseudo_likelihood.CLASSES, pseudo_likelihood.CLASSES, pseudo_likelihood.WIDTH + 1))
    return pseudo_likelihood.WordNetwork(np.zeros(0, np.uint64), np.zeros(0, np.int64), around, classes, words)


def plain_log_probability(net: pseudo_likelihood.WordNetwork, context: np.ndarray, target: int) -> float:
    hidden = np.append(np.tanh(sum(net.around[k][c] for k, c in enumerate(context))), 1)
    group, within = divmod(target, pseudo_likelihood.CLASSES)
    chance = np.exp(net.classes @ hidden)
    inside = np.exp(net.words[group] @ hidden)
    return np.log(chance[group] / chance.sum() * inside[within] / inside.sum())


def test_network_probabilities_and_slopes():
    net, r = random_network(), np.random.default_rng(3)
    context, target = r.integers(0, pseudo_likelihood.WORDS + 1, (4, 50)), r.integers(0, pseudo_likelihood.WORDS, 50)
    found, *slopes = pseudo_likelihood.log_probabilities(net, context, target, slopes=True)
    assert found == pytest.approx([plain_log_probability(net, context[:, i], target[i]) for i in range(50)], abs=1e-3)

    everything = np.arange(pseudo_likelihood.WORDS)
    same = np.repeat(context[:, :1], len(everything), 1)
    assert np.exp(pseudo_likelihood.log_probabilities(net, same, everything)[0]).sum() == pytest.approx(1, abs=1e-3)

    places = [(2, context[2, 7], 5), (target[7] // pseudo_likelihood.CLASSES, 3), (*divmod(target[7], pseudo_likelihood.CLASSES), 16)]
    for weights, slope, at in zip((net.around, net.classes, net.words), slopes, places, strict=True):
        sums, old = [], weights[at]
        for step in (1e-3, -1e-3):
            weights[at] = old + step
            sums.append(-sum(plain_log_probability(net, context[:, i], target[i]) for i in range(50)))
        weights[at] = old
        assert slope[at] == pytest.approx((sums[0] - sums[1]) / 2e-3, abs=2e-3)
