"""Hard negatives of anchor vectors: rows of another label that score almost as high as the anchor's positives.

Both searches are for the largest inner products. Rows are dealt by length into
buckets, and anchors into blocks; each bucket meets each block once. A bucket is
searched in slices from its longest vectors on. A slice keeps, for every
coordinate, its directions sorted by that coordinate. The score an anchor must
beat bounds the angle to any row of the slice that can reach it, and so the
values such a row can have in the anchor's largest coordinates: those ranges
of the sorted lists are intersected, and what is left is scored exactly. Where
the ranges hold most of a slice, the slice is scored as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from growthlens.checkpoints import cut

#: Components of the vectors of one bucket, and anchors of one block.
BUCKET, BLOCK = 1 << 22, 1 << 13
#: Buckets are cut at this many lengths at most; vectors of about one length are dealt by hash.
LENGTHS = 16
#: Rows of a slice, queries compared with it at once, and coordinates that narrow its rows down.
SLICE, TOGETHER, FOCUS = 2048, 256, 4


def whole_components(column: pa.ChunkedArray, scale: float, dimensions: int) -> np.ndarray:
    """The vectors as rows of floor(scale * component); a shorter vector ends in zeros."""
    lists = column.combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), dimensions))
    out[np.arange(dimensions) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy().astype(np.float64))
    return out


def _axis_ranges(queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's largest coordinates, and the least and greatest value there of a direction with a cosine of at least `least`."""
    focus = np.argsort(-np.abs(queries), axis=1)[:, :FOCUS]
    to_axis = np.arccos(np.clip(np.take_along_axis(queries, focus, 1), -1, 1))
    apart = np.arccos(np.clip(least, -1, 1))[:, None] + 1e-7
    return focus, np.cos(np.minimum(np.pi, to_axis + apart)) - 1e-9, np.cos(np.maximum(0, to_axis - apart)) + 1e-9


def can_narrow(queries: np.ndarray, least: np.ndarray, directions: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For which queries within_reach finds rows. One pass over the coordinates decides it for all of them."""
    focus, low, high = _axis_ranges(queries, least)
    fewest = np.full(len(queries), len(directions))
    for f in np.unique(focus):
        q, i = np.nonzero(focus == f)
        begin, end = np.searchsorted(directions[order[:, f], f], (low[q, i], high[q, i]))
        fewest[q] = np.minimum(fewest[q], end - begin)
    return (least > 0) & (2 * fewest <= len(directions))


def within_reach(query: np.ndarray, least: float, directions: np.ndarray, order: np.ndarray) -> np.ndarray | None:
    """Rows whose direction can have a cosine of at least `least` with the query's; None if that may be most of them.

    order holds, per coordinate, the rows sorted by it.
    """
    if least <= 0:
        return None
    focus, low, high = (x[0] for x in _axis_ranges(query[None], np.array([least])))
    ends = [np.searchsorted(directions[:, f], (a, b), sorter=order[:, f]) for f, a, b in zip(focus, low, high, strict=True)]
    n, narrowest = min((b - a, i) for i, (a, b) in enumerate(ends))
    if 2 * n > len(directions):
        return None
    rows = order[ends[narrowest][0] : ends[narrowest][1], focus[narrowest]]
    values = directions[rows][:, focus]
    return rows[((values >= low) & (values <= high)).all(1)]


def _first(k: int, query: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> np.ndarray:
    """Places of each query's k best scores, ties by the smaller id."""
    order = np.lexsort((row_id, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < k]


def _search(k: int, same: bool, scale: float, dimensions: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that finds each query's k best rows of the same (or another) label in a bucket, with scores from low to high."""

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        vectors = whole_components(rows["vector"], scale, dimensions) if len(rows) and len(queries) else np.zeros((0, dimensions))
        lengths = np.linalg.norm(vectors, axis=1)
        longest_first = np.argsort(-lengths, kind="stable")
        ids, labels = (rows[c].to_numpy()[longest_first] if len(vectors) else np.zeros(0, np.int64) for c in ("vec_id", "label"))
        vectors, lengths = vectors[longest_first], lengths[longest_first]
        asked = whole_components(queries["vector"], scale, dimensions) if len(vectors) else np.zeros((len(queries), dimensions))
        norms = np.linalg.norm(asked, axis=1)
        anchor, label, high = (queries[c].to_numpy() for c in ("anchor_id", "label", "high"))
        floor = queries["low"].to_numpy().copy()
        query, score, row_id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        for at in range(0, len(vectors), SLICE):
            part, longest = vectors[at : at + SLICE], lengths[at]
            directions = part / np.maximum(lengths[at : at + SLICE, None], 1e-300)
            order = np.argsort(directions, axis=0)
            for begin in range(0, len(asked), TOGETHER):
                block = np.arange(begin, min(begin + TOGETHER, len(asked)))
                block = block[floor[block] <= norms[block] * longest * (1 + 1e-9)]
                reach = norms[block] * longest
                least = np.divide(floor[block], reach, out=np.zeros(len(block)), where=reach > 0)
                units = asked[block] / np.maximum(norms[block, None], 1e-300)
                narrow = can_narrow(units, least, directions, order)
                dense, found = block[~narrow], []
                for q, unit, cosine in zip(block[narrow], units[narrow], least[narrow], strict=True):
                    near = within_reach(unit, cosine, directions, order)
                    found.append((np.full(len(near), q), near, part[near] @ asked[q]))
                scores = asked[dense] @ part.T
                fits = ((labels[at : at + SLICE] == label[dense][:, None]) == same) & (scores >= floor[dense][:, None]) & (scores <= high[dense][:, None])
                scores[~fits | (ids[at : at + SLICE] == anchor[dense][:, None])] = -np.inf
                many = np.flatnonzero(fits.sum(1) > k)
                if len(many):
                    rivals = scores[many]
                    rivals[rivals < np.partition(rivals, -k, axis=1)[:, -k:].min(1)[:, None]] = -np.inf
                    scores[many] = rivals
                i, j = np.nonzero(scores > -np.inf)
                found.append((dense[i], j, scores[i, j]))
                q, j, s = (np.concatenate(x) for x in zip(*found, strict=True))
                fits = ((labels[at + j] == label[q]) == same) & (s >= floor[q]) & (s <= high[q]) & (ids[at + j] != anchor[q])
                query, score, row_id = (np.concatenate(x) for x in ((query, q[fits]), (score, s[fits]), (row_id, ids[at + j[fits]])))
            best = _first(k, query, score, row_id)
            query, score, row_id = query[best], score[best], row_id[best]
            full = np.flatnonzero(np.bincount(query, minlength=len(asked)) == k)
            floor[full] = score[np.searchsorted(query, full, "right") - 1]
        columns = {c: queries[c].take(pa.array(query)) for c in ("anchor_id", "positive_id", "positive_score")}
        top = np.float64(2**63 - 1024)
        return pa.table(columns | {"vec_id": row_id, "score": np.clip(score, -top, top).astype(np.int64)})

    return search


def _best(rows: DataFrame, queries: DataFrame, buckets: int, k: int, same: bool, scale: float, dimensions: int) -> DataFrame:
    """The k best rows for each query over all buckets, with their rank."""
    blocks = -(-queries.count() // BLOCK) or 1
    dealt = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("bucket", "block")
    asked = queries.withColumns({"block": F.pmod(F.hash("anchor_id", "positive_id"), F.lit(blocks)), "bucket": F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))})
    found = dealt.cogroup(asked.groupBy("bucket", "block")).applyInArrow(_search(k, same, scale, dimensions), "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: float = 256.0
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of another label within low to high % of the positive's score.

    vectors has vec_id, embedding and label; anchors tells which of its rows are
    anchors. Components count as floor(scale * component), so scores are
    integers: exact up to 2^53 / 100, beyond that rounded like doubles. Higher
    scores come first, ties by the smaller vec_id. Rows with a null id, label,
    vector or component, or one that is not finite, take no part. Of anchor rows
    that repeat an id the least one counts; a repeated id is never its own
    neighbour. A shorter vector counts as if it ended in zeros. Other columns are
    ignored. Anchors without a positive or a fitting negative have no rows.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(sound)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda n, x: n + x.cast("double") * x))
    rows = cut(rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), length.alias("length"), anchors.alias("anchor")))
    count, dimensions = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    dimensions = max(dimensions or 1, 1)
    size = max(1, BUCKET // dimensions)
    n = min(LENGTHS, -(-count // size) or 1)
    bounds = rows.approxQuantile("length", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    band = sum(((F.col("length") >= b).cast("int") for b in bounds), F.lit(0))
    rows = rows.withColumn("band", band)
    first, splits, buckets = {}, {}, 0
    for r in sorted(rows.groupBy("band").count().collect()):
        first[r.band], splits[r.band] = buckets, -(-r["count"] // size)
        buckets += splits[r.band]
    if not buckets:
        first, splits, buckets = {0: 0}, {0: 1}, 1

    def of(values: dict) -> Column:
        return F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[F.col("band")]

    rows = rows.withColumn("bucket", of(first) + F.pmod(F.hash("vec_id"), of(splits)))
    chosen = rows.where("anchor").groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("row")).select("anchor_id", "row.*")
    none = F.lit(None).cast("long")
    asked = cut(chosen.withColumns({"positive_id": none, "positive_score": none, "low": F.lit(-math.inf), "high": F.lit(math.inf)}))
    data = rows.select("vec_id", "label", "vector", "bucket")
    best = cut(_best(data, asked, buckets, positives, True, scale, dimensions).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))

    share = F.col("positive_score").cast("double")
    asked = cut(best.join(chosen, "anchor_id").withColumns({"low": F.ceil(share * low / 100).cast("double"), "high": F.floor(share * high / 100).cast("double")}).where("low <= high"))
    found = _best(data, asked, buckets, negatives, False, scale, dimensions)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
