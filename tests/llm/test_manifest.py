"""The Merkle manifest against a plain walk over all levels, on rows made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthlens.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(level: list[str], ways: list[list[tuple[str, str]]]) -> str:
    """The root over a list of digests; ways gets each one's siblings per level."""
    spans = [[i] for i in range(len(level))]
    while len(level) > 1:
        for i, below in enumerate(spans):
            run = level[i // 16 * 16 : i // 16 * 16 + 16]
            for leaf_number in below:
                ways[leaf_number].append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        spans = [sum(spans[i : i + 16], []) for i in range(0, len(level), 16)]
        level = [h("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
    return level[0]


@pytest.mark.parametrize("levels", [1, 2, 3, 5])
def test_positions_are_distinct(levels):
    found = np.concatenate([manifest.position(levels, d, np.arange(16**d)) for d in range(levels)])
    assert sorted(found.tolist()) == list(range(manifest.nodes_in(levels)))


@pytest.mark.parametrize("steps", [4, 1])
def test_proofs_equal_a_plain_walk(spark, monkeypatch, steps):
    # With one level to a block, 300 documents need blocks over block roots.
    monkeypatch.setattr(manifest, "STEPS", steps)
    monkeypatch.setattr(manifest, "BLOCK", 16**steps)
    made = [(i * 7 % 701, None if i % 50 == 3 else "Text é" * (i % 9), "en" if i % 2 else None, [None, "", "b", "é"][min(i % 40, 3)], i) for i in range(300)]
    made += [(1000, "alone", "en", "zz", 5), (1000, "alone", "en", "zz", 5)]
    docs = spark.createDataFrame(made, SCHEMA).withColumns({"back": F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")), "place": F.lit(1), "digest": F.lit("x")})
    if steps == 1:
        got = blocks_of_one_run(docs, monkeypatch)
    else:
        got = manifest.document_proofs(docs, "back").collect()
    by_source: dict = {}
    for doc_id, text, lang, source, n in sorted(made, key=lambda r: r[0]):
        by_source.setdefault(source, []).append((leaf(doc_id, source, lang, n, text), doc_id, leaf(doc_id, source, lang, n, text.lower() if text and doc_id % 5 == 0 else text)))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    inner = {s: [[] for _ in by_source[s]] for s in names}
    subroots = [climb([x[0] for x in by_source[s]], inner[s]) for s in names]
    outer: list = [[] for _ in names]
    root = climb(subroots, outer)
    want = []
    for s, subroot, rest in zip(names, subroots, outer, strict=True):
        for (digest, doc_id, node), way in zip(by_source[s], inner[s], strict=True):
            for a, b in way + rest:
                node = h(a + node + b)
            want.append((doc_id, digest, subroot, root, h("".join(a + b for a, b in way + rest)), node, node == root))
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert 0 < sum(not r.verified for r in got) < 100


def blocks_of_one_run(docs, monkeypatch):
    """The proofs with blocks of 16; the functions that tasks run carry the smaller size with them."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[manifest.__name__])
    try:
        return manifest.document_proofs(docs, "back").collect()
    finally:
        cloudpickle.unregister_pickle_by_value(sys.modules[manifest.__name__])


def test_no_documents(spark):
    assert manifest.document_proofs(spark.createDataFrame([], SCHEMA)).collect() == []
