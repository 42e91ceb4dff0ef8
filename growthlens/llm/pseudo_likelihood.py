"""Masked pseudo-likelihood: how well a text's words fit between their neighbours.

A small network predicts each word from the two words on either side. Its hidden
layer adds one vector per neighbour; a softmax over classes of words and another
over the words of the class give the probability. A text's score is the sum of
the log-probabilities of all its words.

The frequent words of the corpus have their own place in the vocabulary, and the
others share places by hash. A shared place's probability is divided among its
words by their counts in the whole corpus, with half a count for unseen words.
These counts stay a distributed table, as it grows with the corpus.

Every task trains a copy of the network on its own documents, and the copies are
averaged by the number of words behind them. This happens in several rounds,
which take turns in the words they predict, so that each word is predicted once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens.checkpoints import cut
from growthlens.llm.texts import Texts, blocks, map_texts

CLASSES = 64
WORDS = CLASSES * CLASSES
SHARED = 512
WIDTH = 16
NEIGHBOURS = (-2, -1, 1, 2)
_BATCH = 1 << 14
_SCORED = 1 << 13
_ROW = 4096
_UNSEEN = 0.5
_RANGE_WORDS = 1 << 22


@dataclass
class WordNetwork:
    """known: sorted hashes of the frequent words, and places: theirs in the vocabulary.

    around: a vector per neighbour position and word (the last stands for a
    text's edge). classes and words: output vectors with their biases last.
    """

    known: np.ndarray
    places: np.ndarray
    around: np.ndarray
    classes: np.ndarray
    words: np.ndarray

    def placed(self, hashes: np.ndarray) -> np.ndarray:
        """The vocabulary place of each hashed word."""
        out = (WORDS - SHARED + hashes % np.uint64(SHARED)).astype(np.int64)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            out = np.where(self.known[at] == hashes, self.places[at], out)
        return out

    def hidden(self, context: np.ndarray) -> np.ndarray:
        total = self.around[0][context[0]]
        for k in range(1, len(NEIGHBOURS)):
            total = total + self.around[k][context[k]]
        out = np.ones((len(total), WIDTH + 1), np.float32)
        np.tanh(total, out=out[:, :WIDTH])
        return out


@dataclass
class WordModel:
    """A network, and what divides its shared places among their words.

    counts: word (its hash) and n, for every word of the corpus. totals: how
    often the words of each shared place occur. n_words: of the whole corpus.
    """

    net: WordNetwork
    counts: DataFrame
    totals: np.ndarray
    n_words: int


def _contexts(words: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The neighbours of the words at the given places; beyond a text's ends, the edge."""
    out = np.full((len(NEIGHBOURS), len(at)), WORDS)
    for k, step in enumerate(NEIGHBOURS):
        near = np.clip(at + step, 0, len(words) - 1)
        inside = (at + step == near) & (owner[near] == owner[at])
        out[k][inside] = words[near[inside]]
    return out


def _chosen(scores: np.ndarray, target: np.ndarray, slopes: bool) -> np.ndarray:
    """The log-probability of each column's target under a softmax over the rows. With slopes, scores become the gradients of its negative."""
    columns = np.arange(len(target))
    own, top = scores[target, columns], scores.max(0)
    np.exp(np.subtract(scores, top, out=scores), out=scores)
    total = scores.sum(0)
    if slopes:
        scores /= total
        scores[target, columns] -= 1
    return own - top - np.log(total)


def log_probabilities(net: WordNetwork, context: np.ndarray, target: np.ndarray, slopes: bool = False) -> tuple:
    """The log-probability of each target; with slopes, also the gradients of their negative sum."""
    order = np.argsort((target // CLASSES).astype(np.uint8), kind="stable")
    context, (group, within) = context[:, order], np.divmod(target[order], CLASSES)
    hidden = net.hidden(context)
    scores = net.classes @ hidden.T
    found = _chosen(scores, group, slopes)
    bounds = np.searchsorted(group, np.arange(CLASSES + 1))
    if slopes:
        back, on_classes, on_words = scores.T @ net.classes, scores @ hidden, np.zeros_like(net.words)
    for c in np.flatnonzero(np.diff(bounds)):
        a, b = bounds[c : c + 2]
        scores = net.words[c] @ hidden[a:b].T
        found[a:b] += _chosen(scores, within[a:b], slopes)
        if slopes:
            back[a:b] += scores.T @ net.words[c]
            on_words[c] = scores @ hidden[a:b]
    out = np.empty(len(found))
    out[order] = found
    if not slopes:
        return (out,)
    back = back[:, :WIDTH] * (1 - hidden[:, :WIDTH] ** 2)
    on_around = np.stack([np.stack([np.bincount(c, weights=back[:, k], minlength=WORDS + 1) for k in range(WIDTH)], 1) for c in context])
    return out, on_around, on_classes, on_words


def _initial(counts: np.ndarray, hashes: np.ndarray) -> WordNetwork:
    """A network that predicts every word by its frequency, whatever stands around it."""
    random = np.random.default_rng(7)
    around = random.normal(0, 0.1, (len(NEIGHBOURS), WORDS + 1, WIDTH)).astype(np.float32)
    outputs = random.normal(0, 0.1, (CLASSES + WORDS, WIDTH + 1)).astype(np.float32)
    by_class = counts.reshape(CLASSES, CLASSES)
    outputs[:CLASSES, -1] = np.log(by_class.sum(1) / counts.sum())
    outputs[CLASSES:, -1] = np.log(by_class / by_class.sum(1, keepdims=True)).ravel()
    order = np.argsort(hashes)
    return WordNetwork(hashes[order], order, around, outputs[:CLASSES], outputs[CLASSES:].reshape(CLASSES, CLASSES, WIDTH + 1))


def _train(net: WordNetwork, words: np.ndarray, owner: np.ndarray, first: int, stride: int, memory: list[np.ndarray], rate: float) -> int:
    """Steps of gradient descent (Adagrad) that predict every stride-th word from the given one."""
    at = np.arange(first, len(words), stride)
    for i in range(0, len(at), _BATCH):
        part = at[i : i + _BATCH]
        _, *slopes = log_probabilities(net, _contexts(words, owner, part), words[part], slopes=True)
        for weights, slope, seen in zip((net.around, net.classes, net.words), slopes, memory, strict=True):
            slope = slope / len(part)
            seen += slope**2
            weights -= (rate * slope / np.sqrt(seen + 1e-10)).astype(np.float32)
    return len(at)


def fit_network(docs: DataFrame, rounds: int = 2, rate: float = 0.05) -> WordModel:
    """A model trained to predict every word of docs, each in one of the rounds. Without any word it predicts all words alike."""
    rows = docs.select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in blocks(batches, "text"):
            hashes, _, codes = texts.vocabulary(fold=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.bincount(codes, minlength=len(hashes)))], names=["word", "n"])

    counted = cut(rows.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    shared = counted.groupBy(F.col("word").bitwiseAND(SHARED - 1).alias("place")).agg(F.sum("n").alias("n")).toPandas()
    top = counted.orderBy(F.desc("n"), "word").limit(WORDS - SHARED).toPandas()
    totals = np.bincount(shared["place"].to_numpy(np.int64), weights=shared["n"].to_numpy(float), minlength=SHARED)
    n_words = int(totals.sum())
    totals -= np.bincount(top["word"].to_numpy(np.int64) & (SHARED - 1), weights=top["n"].to_numpy(float), minlength=SHARED)
    counts = np.ones(WORDS)
    counts[: len(top)] += top["n"]
    counts[-SHARED:] += totals
    net = _initial(counts, top["word"].to_numpy(np.int64).view(np.uint64))
    shapes = [net.around.shape, net.classes.shape, net.words.shape]

    for turn in range(rounds):

        def train(batches: Iterator[pa.RecordBatch], start: WordNetwork = net, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own = WordNetwork(start.known, start.places, start.around.copy(), start.classes.copy(), start.words.copy())
            memory, seen = [np.zeros(s) for s in shapes], 0
            for _, texts in blocks(batches, "text"):
                hashes, _, codes = texts.vocabulary(fold=True)
                seen += _train(own, own.placed(hashes)[codes], texts.text_of_word(), turn, rounds, memory, rate)
            if seen:
                flat = np.concatenate([own.around.ravel(), own.classes.ravel(), own.words.ravel()])
                flat = np.append(flat, np.zeros(-len(flat) % _ROW, np.float32)).reshape(-1, _ROW)
                values = pa.FixedSizeListArray.from_arrays(pa.array(flat.ravel()), _ROW).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(np.full(len(flat), seen)), values], names=["part", "n", "weights"])

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for part, n, w in zip(batch.column("part").to_pylist(), batch.column("n").to_pylist(), batch.column("weights"), strict=True):
                    sums[part] = sums.get(part, 0) + n * np.append(w.values.to_numpy().astype(float), 1.0)
            for part, total in sums.items():
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([total[:-1] / total[-1]])], names=["part", "weights"])

        trained = rows.mapInArrow(train, "part long, n long, weights array<float>")
        parts = trained.repartition("part").mapInArrow(add_up, "part long, weights array<double>").toPandas().sort_values("part")
        if len(parts):
            flat = np.concatenate(parts["weights"].to_list()).astype(np.float32)
            ends = np.cumsum([int(np.prod(s)) for s in shapes])
            around, classes, words = (flat[a:b].reshape(s) for a, b, s in zip([0, *ends[:-1]], ends, shapes, strict=True))
            net = WordNetwork(net.known, net.places, around, classes, words)
    return WordModel(net, counted, totals, n_words)


def _log_shares(blocks_words: DataFrame, model: WordModel) -> DataFrame:
    """For each block's ascending word hashes (block, words), the logs of the words' shares of their places, in runs: block, start, shares.

    Words and counts meet by ranges of the hash, whose number grows with the corpus.
    """
    bits, totals = max(5, (model.n_words // _RANGE_WORDS).bit_length()), model.totals

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(batch.column("block").to_pylist(), batch.column("words").to_pylist(), strict=True):
                words = np.frombuffer(words, np.uint64)
                ranges, starts = np.unique((words >> np.uint64(64 - bits)).astype(np.int64), return_index=True)
                runs = [run.tobytes() for run in np.split(words, starts[1:])] if len(words) else []
                yield pa.RecordBatch.from_arrays([pa.array(ranges), pa.array(np.full(len(runs), block)), pa.array(starts), pa.array(runs, pa.binary())], names=["range", "block", "start", "words"])

    def look_up(asked: pa.Table, counted: pa.Table) -> pa.Table:
        known, n = counted["word"].to_numpy().view(np.uint64), counted["n"].to_numpy()
        order = np.argsort(known)
        known, n = known[order], np.append(n[order], 0)
        shares = []
        for words in asked["words"].to_pylist():
            words = np.frombuffer(words, np.uint64)
            at = np.searchsorted(known, words)
            seen = at < len(known)
            seen[seen] = known[at[seen]] == words[seen]
            shares.append(np.log(np.where(seen, n[at], _UNSEEN) / (totals[words % np.uint64(SHARED)] + _UNSEEN)).tobytes())
        return pa.table({"block": asked["block"], "start": asked["start"], "shares": pa.array(shares, pa.binary())})

    asked = blocks_words.mapInArrow(split, "range long, block long, start long, words binary")
    counts = model.counts.select(F.shiftrightunsigned("word", 64 - bits).alias("range"), "word", "n")
    return asked.groupBy("range").cogroup(counts.groupBy("range")).applyInArrow(look_up, "block long, start long, shares binary")


def score_texts(docs: DataFrame, model: WordModel, keep: list[str] | None = None) -> DataFrame:
    """docs with n_words, log_likelihood (the sum over all words of the whole text) and word_log_likelihood, its mean.

    A text without words, or a null one, has 0 in each.
    """
    net = model.net

    def compute(texts: Texts) -> dict:
        hashes, _, codes = texts.vocabulary(fold=True)
        places = net.placed(hashes)
        words, owner = places[codes], texts.text_of_word()
        parts = [log_probabilities(net, _contexts(words, owner, at), words[at])[0] for at in np.split(np.arange(len(words)), range(_SCORED, len(words), _SCORED)) if len(at)]
        total = np.bincount(owner, weights=np.concatenate(parts) if parts else None, minlength=len(texts)).astype(float)
        # The block's words in shared places, ascending, stand in its first row; each text has their numbers.
        sharing = np.flatnonzero(places >= WORDS - SHARED)
        sharing = sharing[np.argsort(hashes[sharing])]
        numbers = np.full(len(hashes), -1, np.int32)
        numbers[sharing] = np.arange(len(sharing))
        numbers = numbers[codes]
        bounds = np.append(0, np.cumsum(numbers >= 0))[texts.firsts]
        numbers = numbers[numbers >= 0]
        return {
            "n_words": np.diff(texts.firsts),
            "log_likelihood": total,
            "_block": np.full(len(texts), uuid.uuid4().int >> 65),
            "_words": [hashes[sharing].tobytes()] + [None] * (len(texts) - 1),
            "_numbers": [numbers[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
        }

    scored = cut(map_texts(docs, compute, "n_words long, log_likelihood double, _block long, _words binary, _numbers binary", keep))
    shares = _log_shares(scored.where("_words is not null").select(F.col("_block").alias("block"), F.col("_words").alias("words")), model)
    rows = scored.drop("_words")
    kept = [f for f in rows.schema if f.name not in ("log_likelihood", "_block", "_numbers")]

    def add(texts: pa.Table, shares: pa.Table) -> pa.Table:
        runs = sorted(zip(shares["start"].to_pylist(), shares["shares"].to_pylist(), strict=True))
        logs = np.frombuffer(b"".join(run for _, run in runs))
        total = texts["log_likelihood"].to_numpy() + [logs[np.frombuffer(x, np.int32)].sum() for x in texts["_numbers"].to_pylist()]
        columns = [*(texts[f.name] for f in kept), pa.array(total), pa.array(total / np.maximum(texts["n_words"].to_numpy(), 1))]
        return pa.table(columns, names=[*(f.name for f in kept), "log_likelihood", "word_log_likelihood"])

    schema = T.StructType([*kept, *T.StructType.fromDDL("log_likelihood double, word_log_likelihood double")])
    return rows.groupBy("_block").cogroup(shares.groupBy("block")).applyInArrow(add, schema)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The pseudo-likelihood of every document under a network trained on all of them; the score per word comes first."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_texts(docs, fit_network(docs), ["doc_id"]).select("doc_id", "word_log_likelihood", "log_likelihood", "n_words")
