"""Operators on documents, with rows made up for the tests: nulls, empty and repeated texts, other columns."""

from __future__ import annotations

import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from growthlens.llm import language, mixing, near_duplicates, packing, pseudo_likelihood, quality, sketches, toxicity
from growthlens.llm.texts import Texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "the and ing er th on wh ly".split(), "de": "sch ung ich ein ver keit pf der".split(), "el": "και του ση μα λο πα να ρι".split()}


def prose(lang: str, n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = [prose(["en", "de", "el"][i % 3], 80 + 7 * i, i) for i in range(60)]
    near = [t.replace(" ", " ", 1) + " one more word" for t in base[:12]]
    return [*base, *near, base[0], base[0].upper(), None, "", " \n\t", "ein", "... !!", base[1][: len(base[1]) // 2], prose("en", 5000, 99), "# $ % & " * 60]


@pytest.fixture(scope="module")
def docs(spark, texts):
    made = [(i, t, ["en", "de", "el"][i % 3] if i < 60 else None, [None, "a", "b", "c"][i % 4], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(made, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = []
    for t in texts:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(sets)))
    for _ in range(3):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, width=4).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_packing_is_a_round_trip(docs, texts):
    path = packing.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_sequences(docs, path, window=256).toPandas()
    for i, t in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        want = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(own.ids) == want.tobytes() and (own.doc_tokens == len(want)).all()
    filled = pieces.groupby("sequence_id").length.sum()
    assert all(n == 256 or n < 256 and n & (n - 1) == 0 for n in filled)


def test_word_tokens_take_the_same_memory_for_any_vocabulary():
    tokens = packing.WordTokens(packing.tokenizer_file())
    held = []
    tracemalloc.start()
    for k in range(4):  # made-up words, none of them twice
        tokens.encoded(Texts(pa.array([" ".join(f"w{i}" for i in range(k * 20_000, (k + 1) * 20_000))])))
        held.append(tracemalloc.get_traced_memory()[0])
    tracemalloc.stop()
    assert held[-1] - held[0] < 1 << 20


def test_word_tokens_when_words_displace_each_other(texts):
    path = packing.tokenizer_file()
    tokenizer, tokens = Tokenizer.from_file(path), packing.WordTokens(path, places=16)
    texts = [*texts, "made-up_word." * 40]
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    for _ in range(2):
        ids, bounds = tokens.encoded(Texts(pa.array(texts)))
        assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == want


def test_mix_meets_its_targets(docs):
    sized = docs.select("doc_id", "source", mixing.document_size().alias("size"))
    rows = mixing.with_copies(sized, mixing.plan_mix(sized, mixing.repeating_weights(sized))).toPandas()
    assert len(rows) == docs.count() and rows.copies.between(0, 2).all()
    taken = (rows.copies * rows["size"]).groupby(rows.source.fillna("none")).sum()
    target = rows[rows["size"] > 0].groupby(rows.source.fillna("none")).target.first()
    assert abs(target.sum() - 1.5 * rows["size"].sum()) < 1
    assert (abs(taken - target) < 0.05 * target + 20).all()


def test_languages_and_spans(docs, texts):
    model = language.fit_languages(docs)
    got = {r.doc_id: r for r in language.label_spans(docs, model).collect()}
    assert all(got[i].lang_pred == ["en", "de", "el"][i % 3] for i in range(60))
    assert [got[i].lang_pred for i, t in enumerate(texts) if not re.search(r"[^\W\d_]", t or "")] == ["und"] * 5
    both = docs.limit(1).withColumn("text", F.lit(f"{prose('en', 60, 1)} {prose('de', 40, 2)}"))
    row = language.label_spans(both, model).first()
    assert [s.lang for s in row.spans] == ["en", "de"] and abs(row.spans[0].n_words - 60) <= 3


def test_rules_find_the_bad_kind():
    r = np.random.default_rng(1)
    bad = r.random(600) < 0.3
    rows = {"words": r.integers(50, 900, 600).astype(float), "symbol_share": np.where(bad, r.uniform(0.2, 0.4, 600), r.uniform(0, 0.05, 600))}
    rules = quality.learn_rules(rows, bad)
    assert {t.feature for rule in rules for t in rule} == {"symbol_share"}
    found = np.any([np.all([t.holds(rows) for t in rule], axis=0) for rule in rules], axis=0)
    assert not found[~bad].any() and found[bad].mean() > 0.97
    assert quality.learn_rules(rows, np.zeros(600, bool)) == []


def test_fingerprints_estimate_likeness(spark, texts):
    a, b = prose("en", 3000, 5), prose("en", 3000, 6)
    f = spark.createDataFrame([(a, a + " " + b, None)], "a string, b string, c string").select(*(sketches.fingerprint(x).alias(x) for x in "abc"))
    row = f.select(sketches.resemblance("a", "b"), sketches.containment("a", "b"), sketches.shingle_count("b"), sketches.resemblance("a", "c"), sketches.resemblance("c", "c")).first()
    assert abs(row[0] - 0.5) < 0.09 and row[1] > 0.85 and abs(row[2] / 6000 - 1) < 0.2 and row[3] == 0 and row[4] == 1
    other = spark.createDataFrame([(a, b)], "a string, b string").select(sketches.merged(sketches.fingerprint("a"), sketches.fingerprint("b")).alias("m"))
    assert other.select(sketches.shingle_count("m")).first()[0] == pytest.approx(row[2], rel=0.05)


def test_neutral_mentions_are_not_toxic(spark):
    r = random.Random(3)
    made = []
    for i in range(400):
        toxic = i % 4 == 0
        extra = ["idiot"] * toxic + ["muslims"] * (toxic and i % 8 == 0 or i % 40 == 1) + ["christians"] * (i % 40 == 2)
        w = [*prose("en", 40, i).split(), *extra]
        r.shuffle(w)
        made.append((i, " ".join(w), int(toxic)))
    rows = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(rows, rows.select("doc_id", "toxic"))
    tests = spark.createDataFrame([(1, "the muslims and the others"), (2, "you idiot"), (3, None)], "doc_id long, text string")
    score = {x.doc_id: x.score for x in toxicity.score_toxicity(tests, model).collect()}
    assert score[2] > 0.7 > 0.5 > score[1] and score[3] < 0.5


def test_order_raises_the_pseudo_likelihood(spark):
    line = "alpha beta gamma delta epsilon zeta eta theta"
    rows = spark.createDataFrame([(i, " ".join([line] * 60)) for i in range(40)], "doc_id long, text string")
    net = pseudo_likelihood.fit_network(rows, rounds=3)
    mixed = line.split() * 60
    random.Random(1).shuffle(mixed)
    tests = spark.createDataFrame([(1, " ".join([line] * 60)), (2, " ".join(mixed)), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudo_likelihood.score_texts(tests, net).collect()}
    assert got[1].log_likelihood > got[2].log_likelihood + 50 and got[1].n_words == 480
    assert (got[3].n_words, got[3].log_likelihood) == (0, 0.0)


def test_training_predicts_every_word(spark):
    """Eight words in a fixed order: each is learned, so all of them together beat their plain frequencies."""
    text = " ".join(["alpha beta gamma delta epsilon zeta eta theta"] * 60)
    rows = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string")
    got = pseudo_likelihood.score_texts(rows.limit(1), pseudo_likelihood.fit_network(rows)).first()
    assert got.word_log_likelihood > np.log(1 / 8)


def test_rare_words_divide_a_shared_place(spark):
    """8,000 made-up words, more than have a place of their own: the model's probabilities of all words add up to one."""
    counts = {f"w{i}": 3 if i < 4000 else 2 if i < 5000 else 1 for i in range(8000)}
    rows = spark.createDataFrame([(i, w) for i, w in enumerate(w for w, n in counts.items() for _ in range(n))], "doc_id long, text string").repartition(3)
    model = pseudo_likelihood.fit_network(rows)
    tests = spark.createDataFrame([*((w,) for w in counts), ("never-seen",), ("w7999 never-seen",)], "text string")
    got = {r.text: r.log_likelihood for r in pseudo_likelihood.score_texts(tests, model).collect()}
    assert len(got) == 8002 and 0.9 < sum(np.exp(got[w]) for w in counts) < 1
    frequent, rare = (np.mean([np.exp(got[w]) for w, n in counts.items() if n == k]) for k in (3, 1))
    assert 2 < frequent / rare < 4 and np.exp(got["never-seen"]) < rare


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert language.label_spans(nothing, language.fit_languages(nothing)).count() == 0
    assert quality.fit_rules(quality.text_statistics(nothing), labels) == []
    assert toxicity.score_toxicity(nothing, toxicity.fit_toxicity(nothing, labels)).count() == 0
    assert pseudo_likelihood.score_texts(nothing, pseudo_likelihood.fit_network(nothing)).count() == 0
    assert packing.pack_sequences(nothing, packing.tokenizer_file()).count() == 0
    sized = nothing.select("doc_id", "source", mixing.document_size().alias("size"))
    assert mixing.with_copies(sized, mixing.plan_mix(sized, mixing.repeating_weights(sized))).count() == 0


def test_pipeline_stages_keep_columns(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).schema.names == docs.schema.names
    assert zlib.crc32(b"1") % 3 == spark.range(1).select(F.crc32(F.lit("1")) % 3).first()[0]


def test_letters_of_rare_scripts_count(spark):
    rows = [(1, "ⵜⴰⵎⴰⵣⵉⵖⵜ ⵜⴰⵎⴰⵣⵉⵖⵜ", "zgh"), (2, "the thing and the other", "en"), (3, "ⲁⲛⲟⲕ ⲡⲉ", None), (4, "12 ... ⸮ 〈〉", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.label_spans(docs, language.fit_languages(docs)).collect()}
    assert (got[1], got[2], got[4]) == ("zgh", "en", "und") and got[3] != "und"
