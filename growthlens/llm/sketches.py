"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint holds the SIZE smallest distinct shingle hashes as base64 text
(little-endian 32-bit numbers, ascending). Fingerprints of parts merge into that
of the whole, and any two give estimates of resemblance and containment. A text
with fewer shingles than SIZE has all of them, and its estimates are exact.
All functions here are Spark column functions. Nulls count as empty texts.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens.llm.texts import Texts, distinct, shingles

SIZE = 512
WIDTH = 5


def _text(values: np.ndarray) -> str:
    return base64.b64encode(values.astype("<u4").tobytes()).decode()


def _values(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(base64.b64decode(x or ""), "<u4") for x in column.to_pylist()]


def _smallest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hashes of both sets together, and whether each is in both."""
    values = np.sort(np.concatenate([a, b]))
    twice = np.append(values[1:] == values[:-1], False)[: len(values)]
    first = np.append(True, values[1:] != values[:-1])[: len(values)]
    return values[first][:SIZE], twice[first][:SIZE]


def _count(values: np.ndarray) -> float:
    return float(len(values)) if len(values) < SIZE else (SIZE - 1) * 2.0**32 / max(1, int(values[-1]))


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of each whole text. Equal texts have equal ones; that of a text without words is empty."""
    out = []
    step = 256
    for i in range(0, len(text), step):
        texts = Texts(text[i : i + step])
        words = texts.word_hashes()
        for a, b in zip(texts.firsts[:-1], texts.firsts[1:], strict=True):
            out.append(_text(distinct(distinct(shingles(words[a:b], WIDTH))[: 2 * SIZE] >> np.uint64(32))[:SIZE]))
    return pa.array(out, pa.string())


@F.arrow_udf(T.StringType())
def merged(a: pa.Array, b: pa.Array) -> pa.Array:
    """The fingerprint of two parts' shingles together."""
    return pa.array([_text(_smallest(x, y)[0]) for x, y in zip(_values(a), _values(b), strict=True)], pa.string())


@F.arrow_udf(T.DoubleType())
def resemblance(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated share of all distinct shingles that both texts have; 1 for two texts without words."""
    both = (_smallest(x, y)[1] for x, y in zip(_values(a), _values(b), strict=True))
    return pa.array([float(x.mean()) if len(x) else 1.0 for x in both], pa.float64())


@F.arrow_udf(T.DoubleType())
def containment(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated share of a's distinct shingles that b has too; 1 if a has none."""
    out = []
    for x, y in zip(_values(a), _values(b), strict=True):
        union, both = _smallest(x, y)
        out.append(min(1.0, float(both.mean()) * _count(union) / _count(x)) if len(x) else 1.0)
    return pa.array(out, pa.float64())


@F.arrow_udf(T.DoubleType())
def shingle_count(a: pa.Array) -> pa.Array:
    """Estimated number of distinct shingles."""
    return pa.array([_count(x) for x in _values(a)], pa.float64())
