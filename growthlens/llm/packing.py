"""Packing tokenised documents into training sequences with little padding.

A document longer than the window fills whole sequences first; what is left of
each document is a piece. Pieces are packed in three steps: enumerate the pairs
and triples of piece lengths that fill a window exactly, find by non-negative
least squares how often to use each so that together they use up the histogram
of lengths, and round that to whole sequences. The few pieces left over are
packed greedily, longest first, and cut where a window ends. A task packs the
documents it reads, block by block, so nothing is shuffled and no step grows
with the corpus. What its last sequence holds is cut into powers of two, which
trainers take without padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from growthlens.llm.texts import Texts, blocks

WINDOW = 2048
END_OF_DOCUMENT = 1
_KEPT_IDS = 8
_WORDS_AT_ONCE = 4096
_PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordTokens:
    """Token ids of words. For tokenizers that drop white space, so that words are independent.

    Words met lately are not encoded again. Each has one place in a table of
    fixed size, by its hash, where the next word with that place replaces it, so
    memory does not grow with the vocabulary. Words of more than _KEPT_IDS ids
    are encoded anew in every block.
    """

    def __init__(self, path: str, places: int = 1 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.hashes, self.lengths = np.zeros(places, np.uint64), np.zeros(places, np.uint8)
        self.hashes[0] = 1  # an empty place holds a hash that belongs elsewhere
        self.ids = np.zeros((places, _KEPT_IDS), np.uint32)

    def _encoded_words(self, words: Iterator[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for some in batched(words, _WORDS_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, lengths[-1].sum()))
        return np.concatenate(ids), np.concatenate(lengths)

    def _keep(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        begins, short = np.cumsum(lengths) - lengths, lengths <= _KEPT_IDS
        hashes, begins, lengths = hashes[short], begins[short], lengths[short]
        places = hashes % np.uint64(len(self.hashes))
        self.hashes[places] = hashes
        last = self.hashes[places] == hashes  # of the new words with the same place
        places, begins, lengths = places[last], begins[last], lengths[last]
        self.lengths[places] = lengths
        for k in range(_KEPT_IDS):
            longer = lengths > k
            self.ids[places[longer], k] = ids[begins[longer] + k]

    def encoded(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end of document behind it, and the bounds of the texts in them."""
        hashes, place, codes = texts.vocabulary()
        places = hashes % np.uint64(len(self.hashes))
        new = self.hashes[places] != hashes
        raw, spans = texts.data.tobytes(), zip(texts.starts[place[new]].tolist(), texts.ends[place[new]].tolist(), strict=True)
        new_ids, new_lengths = self._encoded_words(raw[a:b].decode() for a, b in spans)
        lengths = self.lengths[places].astype(np.int64)
        known = self.ids[places[~new]][np.arange(_KEPT_IDS) < lengths[~new, None]]
        lengths[new] = new_lengths
        of_new = np.repeat(new, lengths)
        by_word = np.empty(len(of_new), np.uint32)
        by_word[of_new], by_word[~of_new] = new_ids, known
        self._keep(hashes[new], new_ids, new_lengths)

        begins, lengths = (np.cumsum(lengths) - lengths)[codes], lengths[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(begins - ends[:-1], lengths)
        bounds = ends[texts.firsts]
        ids = np.insert(by_word[at], bounds[1:], END_OF_DOCUMENT)
        return ids, bounds + np.arange(len(bounds))


@cache
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


def fitting_lengths(histogram: np.ndarray, window: int) -> np.ndarray:
    """Rows of three ascending piece lengths that fill the window and occur in the histogram; 0 for none, so pairs begin with 0."""
    present = histogram > 0
    lengths = np.append(0, np.flatnonzero(present))
    a, b = (x.ravel() for x in np.meshgrid(lengths, lengths[1:], indexing="ij"))
    c = window - a - b
    fits = (a <= b) & (b <= c)
    fits[fits] = present[c[fits]]
    return np.stack([a[fits], b[fits], c[fits]], 1)


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray, steps: int = 60) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the histogram, by multiplicative updates."""
    target = histogram.astype(float)
    target[0] = 0

    def gathered(x: np.ndarray) -> np.ndarray:
        return x[combinations].sum(1)

    def spread(x: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(combinations[:, k], weights=x, minlength=len(target)) for k in range(3))
        out[0] = 0
        return out

    wanted, x = gathered(target), np.ones(len(combinations))
    for _ in range(steps):
        x *= wanted / np.maximum(gathered(spread(x)), 1e-12)
    return x


def whole_sequences(lengths: np.ndarray, window: int) -> list[tuple[int, ...]]:
    """Sets of pieces (by place in lengths) that fill a window exactly: the counts of repeat_counts, rounded, most used first."""
    histogram = np.bincount(lengths, minlength=window + 1)
    combinations = fitting_lengths(histogram, window)
    if not len(combinations):
        return []
    counts = repeat_counts(combinations, histogram)
    order = np.argsort(lengths, kind="stable").tolist()
    last = np.cumsum(histogram).tolist()
    first = [0, *last[:-1]]
    out, left = [], len(lengths)
    best = np.argsort(-counts, kind="stable")
    for (a, b, c), times in zip(combinations[best].tolist(), np.ceil(counts[best]).tolist(), strict=True):
        while times > 0 and left:
            need = [x for x in (a, b, c) if x]
            if any(last[x] - first[x] < need.count(x) for x in need):
                break
            pieces = []
            for x in need:
                pieces.append(order[first[x]])
                first[x] += 1
            out.append(tuple(pieces))
            left -= len(need)
            times -= 1
        if not left:
            break
    return out


class _Packer:
    """Packs pieces (row, start, ids) of one task. Sequence ids are unique over tasks."""

    def __init__(self, window: int):
        self.window, self.next_id = window, TaskContext.get().partitionId() << 32
        self.open: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> list[tuple]:
        offset, out = 0, []
        for doc, total, start, ids in pieces:
            out.append((doc, start, len(ids), total, self.next_id, offset, ids.tobytes()))
            offset += len(ids)
        self.next_id += 1
        return out

    def _cut(self, pieces: list[tuple], room: int) -> tuple[list[tuple], list[tuple]]:
        """The first room tokens of pieces, and the rest."""
        for i, (doc, total, start, ids) in enumerate(pieces):
            if len(ids) > room:
                return [*pieces[:i], *([(doc, total, start, ids[:room])] if room else [])], [(doc, total, start + room, ids[room:]), *pieces[i + 1 :]]
            room -= len(ids)
        return pieces, []

    def add(self, docs: list, ids: np.ndarray, bounds: np.ndarray) -> list[tuple]:
        out, pieces = [], []
        for doc, a, b in zip(docs, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            for start in range(a, b, self.window):
                piece = (doc, b - a, start - a, ids[start : min(start + self.window, b)])
                if len(piece[3]) == self.window:
                    out += self._emit([piece])
                else:
                    pieces.append(piece)
        lengths = np.array([len(p[3]) for p in pieces], np.int64)
        used = np.zeros(len(pieces), bool)
        for chosen in whole_sequences(lengths, self.window) if len(pieces) else []:
            out += self._emit([pieces[i] for i in chosen])
            used[list(chosen)] = True
        for i in sorted(np.flatnonzero(~used).tolist(), key=lambda i: -lengths[i]):
            self.open.append(pieces[i])
            if sum(len(p[3]) for p in self.open) >= self.window:
                full, self.open = self._cut(self.open, self.window)
                out += self._emit(full)
        return out

    def close(self) -> list[tuple]:
        """The last sequence in parts whose lengths are powers of two."""
        out, left = [], sum(len(p[3]) for p in self.open)
        while left:
            size = 1 << (left.bit_length() - 1)
            part, self.open = self._cut(self.open, size)
            out += self._emit(part)
            left -= size
        return out


def pack_sequences(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Every token of docs(doc_id, text) in exactly one piece of a sequence.

    Per piece: doc_id; start: the document's tokens before it; length; doc_tokens:
    all tokens of the document with the end-of-document id 1 behind its text;
    sequence_id; offset: its place in the sequence, without gaps; ids: the
    tokens as little-endian unsigned 32-bit numbers. A sequence holds window
    tokens or a smaller power of two, so none needs padding. A null or empty
    text is one token. Repeated rows are packed as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(window)

        def table(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces, strict=True)) or [[]] * 7
            kinds = (id_type, *[pa.int64()] * 5, pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        id_type, names = pa.int64(), ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch, texts in blocks(batches, "text"):
            yield table(packer.add(batch.column("doc_id").to_pylist(), *_tokens(tokenizer).encoded(texts)))
        yield table(packer.close())

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, {_PIECES}")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens, with a checksum in place of each piece's ids."""
    return packed_corpus(spark, spark.read.parquet(f"{root}/documents.parquet"), root).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def packed_corpus(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """docs packed into windows of 2048 tokens, ids included."""
    return pack_sequences(docs, tokenizer_file())
