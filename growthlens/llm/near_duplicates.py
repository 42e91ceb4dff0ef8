"""Near-duplicate documents by an inverted join on MinHash coordinates.

Every distinct set of shingles gets a signature of coordinates and is posted
under each pair of coordinate and value. Two sets of similarity s agree on a
share s of the coordinates, so the join looks for pairs that collide often
enough and confirms each on the full sets. A short signature finds the
documents that can have a partner at all, and only those get a long one. Three
things keep the work in bounds:

- Equal sets are one node, however many copies there are.
- Each node is first compared with the one node that leads most of its posting
  lists: the node with the longest lists, which is the closest to what a group
  has in common. This joins large groups of near copies without listing their
  pairs.
- Links between the groups that remain are sought only where nodes meet in each
  other's rarest postings, block by block. A pair with m agreeing coordinates
  out of n must share one of the n - m + 1 rarest, so lists that many documents
  share through a common passage are skipped without losing a pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from growthlens.checkpoints import cut
from growthlens.llm.components import connected_components
from growthlens.llm.texts import Texts, distinct, map_texts, mixed, shingles

#: Coordinates of the signature that every document has, and of the finer one of those that may have a partner.
COARSE, FINE = 32, 256
#: Documents of a cluster that are compared with as many others in one task.
BLOCK = 512


def _sets(texts: Texts, width: int) -> list[np.ndarray]:
    words = texts.word_hashes(fold=True)
    return [distinct(shingles(words[a:b], width)) for a, b in zip(texts.firsts[:-1], texts.firsts[1:], strict=True)]


def _as_lists(arrays: list[np.ndarray], kind: np.dtype) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, kind), *arrays])))


def signature(values: np.ndarray, coordinates: int) -> np.ndarray:
    """The MinHash signature of a set of hashes; none for an empty set."""
    if not len(values):
        return np.zeros(0, np.int32)
    factors = mixed(np.arange(1, coordinates + 1, dtype=np.uint64))[:, None] | np.uint64(1)
    least = np.full(coordinates, 2**64 - 1, np.uint64)
    for i in range(0, len(values), 4096):
        np.minimum(least, (values[i : i + 4096] * factors).min(1), out=least)
    return (mixed(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, n_shingles, two hashes of the whole set, and its coarse signature."""

    def compute(texts: Texts) -> dict:
        sets = _sets(texts, width)
        return {
            "n_shingles": np.array([len(s) for s in sets], np.int64),
            "set_hash": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            "set_hash_2": np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            "signature": _as_lists([signature(s, COARSE) for s in sets], np.int32),
        }

    return map_texts(docs, compute, "n_shingles long, set_hash long, set_hash_2 long, signature array<int>", ["doc_id"])


def _with_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, n_shingles, shingles (the whole set) and its fine signature."""

    def compute(texts: Texts) -> dict:
        sets = _sets(texts, width)
        return {
            "n_shingles": np.array([len(s) for s in sets], np.int64),
            "shingles": _as_lists([s.view(np.int64) for s in sets], np.int64),
            "signature": _as_lists([signature(s, FINE) for s in sets], np.int32),
        }

    return map_texts(docs, compute, "n_shingles long, shingles array<long>, signature array<int>", ["doc_id"])


def least_agreement(coordinates: int, percent: int) -> int:
    """Coordinates on which a pair of the least similarity agrees, but for about one case in a million."""
    expected = coordinates * percent / 100
    return max(1, math.floor(expected - 5 * math.sqrt(expected * (1 - percent / 100))))


def _shared_postings(signed: DataFrame, agree: int) -> DataFrame:
    """The postings with company of each document that has at least agree of them.

    Columns: doc_id, n_shingles, posting, length (of its list), n_shared (such
    postings of the document) and weight (the sum of their lengths).
    """
    key = F.expr("shiftleft(CAST(coordinate AS BIGINT), 32) | (CAST(value AS BIGINT) & 4294967295)")
    postings = signed.select("doc_id", "n_shingles", F.posexplode("signature").alias("coordinate", "value")).select("doc_id", "n_shingles", key.alias("posting"))
    lists = postings.groupBy("posting").agg(F.count("*").alias("length")).where("length > 1")
    shared = postings.join(lists, "posting")
    enough = shared.groupBy("doc_id").agg(F.count("*").alias("n_shared"), F.sum("length").alias("weight")).where(F.col("n_shared") >= agree)
    return shared.join(enough, "doc_id")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of pairs(a, b) whose full sets have at least percent % of their union in common."""

    def of(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))

    both = pairs.join(of("a"), "a").join(of("b"), "b")
    shared = F.size(F.array_intersect("a_set", "b_set")).cast("long")
    union = F.size("a_set") + F.size("b_set") - shared
    return both.where(100 * shared >= percent * union).select("a", "b")


def _led_pairs(shared: DataFrame, agree: int) -> DataFrame:
    """Each document with the leader of most of its posting lists."""
    leaders = shared.groupBy("posting").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("minus"))).alias("first"))
    led = shared.join(leaders.select("posting", (-F.col("first.minus")).alias("leader")), "posting").where("doc_id <> leader")
    return led.groupBy(F.col("doc_id").alias("a"), F.col("leader").alias("b")).count().where(F.col("count") >= agree).select("a", "b")


def _compared(agree: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """A function that finds the links within one block of documents, or between two."""

    def links(rows: pa.Table) -> pa.Table:
        ids, component, block, size = (rows.column(c).to_numpy() for c in ("doc_id", "component", "block", "n_shingles"))
        signed = np.stack(rows.column("signature").to_numpy())
        sets = rows.column("shingles").to_numpy()
        between, found = len(np.unique(block)) > 1, []
        for i in range(len(ids)):
            near = (component > component[i]) & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i]))
            near = np.flatnonzero(near & (block != block[i]) if between else near)
            for j in near[np.count_nonzero(signed[near] == signed[i], axis=1) >= agree]:
                shared = size[i] + size[j] - len(distinct(np.concatenate([sets[i], sets[j]])))
                if 100 * shared >= percent * (size[i] + size[j] - shared):
                    found.append((ids[i], ids[j]))
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return links


def _links_between(groups: DataFrame, shared: DataFrame, sets: DataFrame, agree: int, percent: int) -> DataFrame:
    """Links between documents of different groups.

    Documents that meet in each other's rarest postings form clusters. A
    cluster is dealt into blocks, and each two blocks are compared in one task,
    which holds BLOCK documents of each and returns the confirmed links alone.
    """
    rarest = Window.partitionBy("doc_id").orderBy("length", "posting")
    prefix = shared.withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= F.col("n_shared") - agree + 1)
    prefix = prefix.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    prefix = cut(prefix.select("posting", "doc_id", "component"))
    lists = prefix.groupBy("posting").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("doc_id").alias("b")).where("low < high")
    clusters = cut(connected_components(prefix.join(lists, "posting").select(F.col("doc_id").alias("a"), "b")).withColumnRenamed("component", "cluster"))
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(blocks, "cluster").withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    members = members.join(groups, "node", "left").select(F.col("node").alias("doc_id"), "cluster", "block", "blocks", F.coalesce("component", "node").alias("component"))
    rows = members.join(sets, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return rows.groupBy("cluster", "low", "high").applyInArrow(_compared(agree, percent), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Shingles are runs of width words, with A-Z as a-z; a shorter text is one
    shingle, and a text without words has none and is linked with nothing.
    Documents are linked when 100 * intersection >= percent * union. A
    component's id is its smallest doc_id, and only that document is kept. A
    row without doc_id is kept by itself.
    """
    signed = cut(_signed(docs, width))
    by_set = ["n_shingles", "set_hash", "set_hash_2"]
    classes = cut(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*by_set).agg(F.min("doc_id").alias("node")))
    nodes = signed.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").where("n_shingles > 0")
    hopeful = _shared_postings(nodes, least_agreement(COARSE, percent)).select("doc_id").distinct()
    sets = cut(_with_sets(docs.join(hopeful, "doc_id", "left_semi"), width))

    agree = least_agreement(FINE, percent)
    shared = cut(_shared_postings(sets, agree))
    links = cut(_confirmed(_led_pairs(shared, agree), sets, percent))
    groups = cut(connected_components(links))
    components = connected_components(links.union(_links_between(groups, shared, sets, agree, percent)))

    named = signed.select("doc_id", *by_set).join(classes, by_set, "left").join(components, "node", "left")
    component = F.coalesce("component", "node", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=4)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group, on five-word shingles, with its own columns."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
