"""The corpus pipeline: all stages in sequence, and a run that resumes. All documents are made up for the tests."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus import SCHEMA, prose


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(["en", "de", "el"][i % 3], 120 + i, i) for i in range(80)]
    made = [(i, t, ["en", "de", "el"][i % 3], "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    made += [(80, texts[0] + " more", "en", "a", 0), (81, "too short", "en", "a", 9), (82, None, None, None, 0), (83, "# 1 " * 80, None, "b", 320)]
    spark.createDataFrame(made, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 80), 0) for i in range(0, 84, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_in_sequence(spark, root, monkeypatch):
    kept = {}
    watched = [(n, lambda s, d, r, n=n, f=f: (kept.update({n: {x[0] for x in d.select("doc_id").collect()}}), f(s, d, r))[1]) for n, f in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", watched)
    packed = corpus_pipeline.run(spark, root)
    assert packed.count() > 0
    assert kept["quality rules"] == set(range(84))
    assert not kept["language ID"] & {81, 82}
    assert kept["near duplicates"] == kept["language ID"] - {83} and len(kept["source mix"] & {0, 80}) == 1
    assert len(kept["source mix"]) >= 75


def test_a_stopped_run_resumes(spark, root, monkeypatch):
    ran = []

    def stage(name, stops=False):
        def work(spark, docs, root):
            ran.append(name)
            return docs.withColumn("n_chars", F.raise_error(F.lit("stopped for the test")).cast("long") if stops else F.col("n_chars") + 1)

        return name, work

    name = uuid.uuid4().hex
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two"), stage("three", stops=True), stage("four")])
    with pytest.raises(Exception, match="stopped for the test"):
        corpus_pipeline.run(spark, root, name)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two"), stage("three"), stage("four")])
    done = corpus_pipeline.run(spark, root, name)
    assert ran == ["one", "two", "three", "three", "four"]
    assert done.where("doc_id = 81").first().n_chars == 13
