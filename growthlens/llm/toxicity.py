"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over words and word stems. It looks only at the words that
mark toxic documents in the labelled texts. Training swaps identity terms
(one group for another of its kind) in the labelled texts and penalises the
change of score, so a term that happens to be common in toxic texts can't by
itself raise the score of a neutral mention.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.language import held_out
from growthlens.llm.texts import Texts, blocks, map_texts, span_hashes

#: Terms of one line can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("old", "young"),
    ("disabled", "blind", "deaf"),
)
_STEMS = (4, 5, 6, 7)


def _features(texts: Texts, place: np.ndarray) -> np.ndarray:
    """Hashes of each chosen word and of its first 4 to 7 bytes, A-Z as a-z."""
    starts, ends = np.sort(texts.starts[place]), None
    order = np.argsort(np.argsort(texts.starts[place]))
    ends = np.sort(texts.ends[place])
    columns = [span_hashes(texts.data, starts, ends if n is None else np.minimum(starts + n, ends), fold=True)[order] for n in (None, *_STEMS)]
    return np.stack(columns, 1) if len(place) else np.zeros((0, 1 + len(_STEMS)), np.uint64)


def _occurring(texts: Texts, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a text and a feature in it, as places in the sorted array known."""
    if not len(texts.starts) or not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, place, codes = texts.vocabulary(fold=True)
    hashes = _features(texts, place)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    found = known[at] == hashes
    hit = found.any(1)[codes]
    words, owner = codes[hit], texts.text_of_word()[hit]
    rows, columns = np.nonzero(found[words])
    pairs = np.unique(owner[rows] * len(known) + at[words[rows], columns])
    return pairs // len(known), pairs % len(known)


def _term_features(term: str) -> np.ndarray:
    texts = Texts(pa.array([term]))
    return np.unique(_features(texts, np.arange(1)))


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_weights(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, features: np.ndarray, swap_penalty: float = 10.0, ridge: float = 0.1, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic weights of the features (columns) that occur in the labelled texts (rows).

    For each text with an identity term, the change of score when another term
    of its group takes its place is squared and counts swap_penalty times.
    """
    swaps = []
    for group in IDENTITY_TERMS:
        places = [np.flatnonzero(np.isin(features, _term_features(t))) for t in group]
        for i, own in enumerate(places):
            texts = len(np.unique(rows[np.isin(columns, own)])) if len(own) else 0
            for other in places[:i] + places[i + 1 :]:
                change = np.zeros(len(features))
                change[other] += 1
                change[own] -= 1
                if texts and change.any():
                    swaps.append(np.sqrt(texts / (len(group) - 1)) * change)
    swap = np.array(swaps).reshape(-1, len(features))
    n, w, b = len(toxic), np.zeros(len(features)), float(np.log((toxic.mean() + 1e-6) / (1 - toxic.mean() + 1e-6)))
    # Adam; the loss is smooth and convex, so the number of steps only has to be large enough.
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        score = b + np.bincount(rows, weights=w[columns], minlength=n)
        error = 1 / (1 + np.exp(-score)) - toxic
        slope = np.append(np.bincount(columns, weights=error[rows], minlength=len(w)) + ridge * w + 2 * swap_penalty * swap.T @ (swap @ w), error.sum()) / n
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (1 - step / (steps + 1)) * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        w, b = w - move[:-1], b - move[-1]
    return w, b


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, least_texts: int = 3, least_evidence: float = 3.5) -> ToxicityModel:
    """A model from docs(doc_id, text) and labels(doc_id, toxic).

    Learns from at most most_rows labelled texts, those with the smallest hash
    of their id. A feature counts when it occurs in least_texts toxic texts or
    more and its log odds are least_evidence standard errors above zero.
    Without labels of both kinds the model gives every text the same score.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).toPandas().drop_duplicates("doc_id").sort_values("doc_id")
    ids, toxic = known["doc_id"].to_numpy(np.int64), known["toxic"].to_numpy(np.int64)
    if not len(ids):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)

    def labelled(batches: Iterator[pa.RecordBatch], only: int | None) -> Iterator[tuple[np.ndarray, Texts]]:
        for batch in batches:
            own = batch.column("doc_id").to_numpy()
            at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
            wanted = (ids[at] == own) & (True if only is None else toxic[at] == only)
            for part, texts in blocks([batch.filter(pa.array(wanted))], "text"):
                yield np.searchsorted(ids, part.column("doc_id").to_numpy()), texts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in labelled(batches, 1):
            if len(texts.starts):
                every = np.unique(_features(texts, texts.vocabulary(fold=True)[1]))
                found, n = np.unique(_occurring(texts, every)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(every[found].view(np.int64)), pa.array(n)], names=["feature", "n"])

    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    common = rows.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).where(F.col("n") >= least_texts)
    features = np.unique(common.select("feature").toArrow()["feature"].to_numpy().view(np.uint64))

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(features)), np.int64)
        for row, texts in labelled(batches, None):
            text, feature = _occurring(texts, features)
            for k in (0, 1):
                sums[k] += np.bincount(feature[toxic[row[text]] == k], minlength=len(features))
        for k in (0, 1):
            at = np.flatnonzero(sums[k])
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.full(len(at), k)), pa.array(sums[k][at])], names=["feature", "toxic", "n"])

    table = rows.mapInArrow(evidence, "feature long, toxic long, n long").groupBy("feature", "toxic").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros((2, len(features)))
    n[table["toxic"].to_numpy(), table["feature"].to_numpy()] = table["n"].to_numpy()
    totals = np.maximum(np.bincount(toxic, minlength=2)[:, None], n.max(1, initial=0, keepdims=True)) + 1.0
    n += 0.5
    odds = np.log(n[1] / (totals[1] - n[1])) - np.log(n[0] / (totals[0] - n[0]))
    features = features[odds > least_evidence * np.sqrt(1 / n[0] + 1 / n[1])]

    def design(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, texts in labelled(batches, None):
            text, feature = _occurring(texts, features)
            yield pa.RecordBatch.from_arrays([pa.array(row[text]), pa.array(feature)], names=["row", "feature"])

    pairs = rows.mapInArrow(design, "row long, feature long").distinct().toArrow()
    return ToxicityModel(features, *fit_weights(pairs["row"].to_numpy(), pairs["feature"].to_numpy(), toxic, features))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """docs with score, the probability that the whole text is toxic. A null or empty text has that of a text without marked words."""

    def compute(texts: Texts) -> dict:
        text, feature = _occurring(texts, model.features)
        return {"score": 1 / (1 + np.exp(-model.bias - np.bincount(text, weights=model.weights[feature], minlength=len(texts))))}

    return map_texts(docs, compute, "score double", keep)


def toxic_documents(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity of every document, from a model of the labelled rows that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out()))
    scored = score_toxicity(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
