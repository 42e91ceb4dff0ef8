"""Whole texts as numpy arrays inside Spark tasks: words, their hashes, shingles.

A task reads Arrow batches, cuts them into blocks of a few megabytes and sees
each block as one byte array with the bounds of its texts and words. A word is
a run of characters other than space, tab and the line breaks (9 to 13). Hashes
are 64 bits wide and depend on the bytes alone, so they agree between tasks,
runs and machines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20
_SEGMENT = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15 | 5


def mixed(x: np.ndarray) -> np.ndarray:
    """x with its bits spread, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


class _Powers:
    """Powers of the hash base and of its inverse, as many as were needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def first(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = max(n, _SEGMENT + 1)
            steps = [np.full(size, b % 2**64, np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64))]
            for s in steps:
                s[0] = 1
            cls.up, cls.down = (np.multiply.accumulate(s) for s in steps)
        return cls.up[:n], cls.down[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """Hash of data[start:end] for each of the ascending, disjoint spans. fold: A-Z count as a-z."""
    codes, out, i = _FOLDED_CODES if fold else _BYTE_CODES, np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + _SEGMENT, "right")))
        part = codes[data[base : int(ends[j - 1])]]
        up, down = _Powers.first(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:-1], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mixed(out)


class Texts:
    """Some texts as one array of UTF-8 bytes. Null texts are empty.

    bounds: where each text begins in data, and the end of the last.
    starts, ends: of each word in data. firsts: each text's first word, and
    the number of all words.
    """

    def __init__(self, column: pa.Array):
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int32)
        raw = column.buffers()[2]
        whole = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.data = whole[offsets[0] : offsets[-1]]
        self.bounds = offsets.astype(np.int64) - int(offsets[0])
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.firsts = np.searchsorted(self.starts, self.bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def word_hashes(self, fold: bool = False) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, fold)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.firsts))

    def counted(self, per_byte: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        sums = np.zeros(len(per_byte) + 1, np.int64)
        np.cumsum(per_byte, out=sums[1:])
        return np.diff(sums[self.bounds])

    def vocabulary(self, fold: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct words: their hashes, a place (word number) of each, and each word's number among them."""
        coded = pa.array(self.word_hashes(fold)).dictionary_encode()
        codes = coded.indices.to_numpy()
        place = np.empty(len(coded.dictionary), np.int64)
        place[codes[::-1]] = np.arange(len(codes))[::-1]
        return coded.dictionary.to_numpy(), place, codes


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of width words of one text; with fewer words, of the whole text; none without words."""
    width = min(width, len(words))
    if not width:
        return words
    n = len(words) - width + 1
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + words[k : k + n]
    return mixed(out + np.uint64(width))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The rows in blocks of about BLOCK_BYTES of text, each with its texts. A longer text is a block of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, "right")) - 1)
            part = batch.slice(i, min(j, batch.num_rows) - i)
            yield part, Texts(part.column(column))
            i += part.num_rows


def map_texts(docs: DataFrame, compute: Callable[[Texts], dict], schema: str, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """docs with new columns computed from each whole text.

    compute gets a block of texts and returns one array for each column of
    schema. keep names the columns to carry along, all by default; a column
    that has the name of a new one is replaced.
    """
    added = T.StructType.fromDDL(schema)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    source = docs.select(*kept, docs[text].cast("string").alias("_whole_text"))
    types = {f.name: f.dataType for f in added}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        for batch, texts in blocks(batches, "_whole_text"):
            new = compute(texts)
            columns = [pa.array(new[n], to_arrow_type(t)) if not isinstance(new[n], pa.Array) else new[n] for n, t in types.items()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], names=[*kept, *types])

    return source.mapInArrow(run, T.StructType([*(source.schema[c] for c in kept), *added]))
