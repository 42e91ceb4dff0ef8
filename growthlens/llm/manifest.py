"""A Merkle manifest of a dataset: one root digest, and for each document the proof that it is part of it.

Every run of 16 digests has a digest, level by level, until one is left. Four
levels over up to 65,536 digests are one block, which one task builds and which
is stored as one row. The roots of a source's blocks are then numbered and built
upon in the same way, and so are the roots of all sources.

Inside a block the digests lie in van Emde Boas order: a tree is split at half
its height, the upper half comes first, then each lower subtree as a whole, and
all of them are split again. The nodes on the way from a leaf to the root so lie
in few places of memory, whatever the size of its pages. Positions are computed,
so a block holds digests alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.checkpoints import cut
from growthlens.operators.numbering import numbered

RUN, STEPS = 16, 4
BLOCK = RUN**STEPS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_FLOOR = "owner string, place long, total long, digest string, tree binary"


def nodes_in(levels: int) -> int:
    return (RUN**levels - 1) // (RUN - 1)


def position(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes with these numbers at this depth lie in a tree of so many levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return position(upper, depth, index)
    subtree, inner = np.divmod(index, RUN ** (depth - upper))
    return nodes_in(upper) + subtree * nodes_in(levels - upper) + position(levels - upper, depth - upper, inner)


def levels_over(leaves: int) -> int:
    """Levels of the block that a leaf of a tree with so many leaves is in."""
    levels = 1
    while levels <= STEPS and RUN ** (levels - 1) < leaves:
        levels += 1
    return levels


def planted(digests: list[str], levels: int) -> np.ndarray:
    """The tree over the digests, in van Emde Boas order; places without a node are zero."""
    tree = np.zeros((nodes_in(levels), 32), np.uint8)
    row = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(-1, 32)
    for depth in range(levels - 1, -1, -1):
        tree[position(levels, depth, np.arange(len(row)))] = row
        if depth:
            runs = (row[i : i + RUN].tobytes().hex() for i in range(0, len(row), RUN))
            row = np.frombuffer(b"".join(sha256(r.encode()).digest() for r in runs), np.uint8).reshape(-1, 32)
    return tree


def siblings(tree: np.ndarray, leaves: int, places: list[int]) -> Iterator[list[str]]:
    """For each leaf: what stands left and right of its node in the run, level by level up to the root."""
    levels = next(n for n in range(1, STEPS + 2) if nodes_in(n) == len(tree))
    runs, count = [], leaves
    for depth in range(levels - 1, 0, -1):
        row = tree[position(levels, depth, np.arange(count))].tobytes().hex()
        runs.append([row[i : i + 64 * RUN] for i in range(0, len(row), 64 * RUN)])
        count = -(-count // RUN)
    for place in places:
        found = []
        for level in runs:
            place, at = divmod(place, RUN)
            found += [level[place][: 64 * at], level[place][64 * (at + 1) :]]
        yield found


def _build(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    total, block = nodes["total"][0].as_py(), nodes["place"][0].as_py() // BLOCK
    tree = planted(nodes["digest"].to_pylist(), levels_over(total))
    row = {"owner": nodes["owner"][:1], "place": [block], "total": [-(-total // BLOCK)], "digest": [tree[0].tobytes().hex()], "tree": [tree.tobytes()]}
    return pa.table({k: pa.array(v, pa.binary()) if k == "tree" else v for k, v in row.items()})


def _floors(nodes: DataFrame) -> list[DataFrame]:
    """The blocks over nodes(owner, place, digest), the blocks over their roots, and so on until each owner has one root.

    place counts from 0 within an owner. A floor's rows are the nodes of the next one, with the block's tree.
    """
    totals = nodes.groupBy(F.col("owner").alias("of")).agg(F.count("*").alias("total"))
    nodes = nodes.join(totals, F.col("owner").eqNullSafe(F.col("of"))).drop("of")
    most, floors = totals.agg(F.max("total")).first()[0] or 0, []
    while not floors or most > 1:
        nodes = nodes.select("owner", "place", "total", "digest", F.floor(F.col("place") / BLOCK).alias("block"))
        floors.append(cut(nodes.groupBy("owner", "block").applyInArrow(_build, _FLOOR)))
        nodes, most = floors[-1].where("total > 1"), -(-most // BLOCK)
    return floors


def _in_blocks(nodes: DataFrame, blocks: DataFrame, compute: Callable[[pa.Table, np.ndarray, int, list[str]], dict], schema: str) -> DataFrame:
    """nodes(owner, place, ...) next to the block they are in; compute gets them, its tree, its leaves and the steps above it."""

    def run(found: pa.Table, block: pa.Table) -> pa.Table:
        tree = np.frombuffer(block["tree"][0].as_py(), np.uint8).reshape(-1, 32)
        return pa.table(compute(found, tree, block["leaves"][0].as_py(), block["steps"][0].as_py()))

    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("owner", "block").cogroup(blocks.groupBy("owner", "place")).applyInArrow(run, schema)


def _located(nodes: pa.Table, tree: np.ndarray, leaves: int, steps: list[str]) -> dict:
    own = siblings(tree, leaves, [p % BLOCK for p in nodes["place"].to_pylist()])
    return {"owner": nodes["owner"], "place": nodes["place"], "steps": pa.array([s + steps for s in own], pa.list_(pa.string()))}


def _with_steps(floors: list[DataFrame], leaves: DataFrame, above: DataFrame) -> DataFrame:
    """The lowest blocks with their number of leaves and the siblings on the way from their root to the root of all.

    above(of, steps): the way on from each owner's root.
    """
    steps = None
    for k in range(len(floors) - 1, -1, -1):
        sizes = (floors[k - 1] if k else leaves).groupBy(F.col("owner").alias("of"), F.floor(F.col("place") / BLOCK).alias("at")).agg(F.count("*").alias("leaves"))
        floor = floors[k].join(sizes, F.col("owner").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at"))).drop("of", "at")
        blocks = floor.where("total = 1").join(above, F.col("owner").eqNullSafe(F.col("of"))).drop("of")
        if steps is not None:
            inner = steps.withColumnsRenamed({"owner": "of", "place": "at"})
            blocks = blocks.unionByName(floor.where("total > 1").join(inner, F.col("owner").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at"))).drop("of", "at"))
        if k:
            steps = _in_blocks(floors[k - 1].where("total > 1").select("owner", "place"), blocks, _located, "owner string, place long, steps array<string>")
    return blocks


def _proved(root: str) -> Callable[[pa.Table, np.ndarray, int, list[str]], dict]:
    def compute(docs: pa.Table, tree: np.ndarray, leaves: int, steps: list[str]) -> dict:
        proofs, folded = [], []
        for own, node in zip(siblings(tree, leaves, [p % BLOCK for p in docs["place"].to_pylist()]), docs["received"].to_pylist(), strict=True):
            way = own + steps
            proofs.append(sha256("".join(way).encode()).hexdigest())
            for left, right in zip(way[::2], way[1::2], strict=True):
                node = sha256((left + node + right).encode()).hexdigest()
            folded.append(node)
        return {"doc_id": docs["doc_id"], "source": docs["owner"], "leaf": docs["digest"], "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]}

    return compute


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as text after its length in bytes, or a dash for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def document_proofs(docs: DataFrame, received: str = "text") -> DataFrame:
    """Per document: its leaf, the roots of its source and of all, its proof's digest, and whether the received text fits.

    docs has the columns in FIELDS; received names the column with the text as
    it came back, to be checked against the manifest of docs. folded_root is the
    root that follows from the received row and the proof. A source's documents
    stand in order of doc_id (null first, then by digest), and sources in order
    of their name's bytes (null first). Null and empty values differ, repeated
    rows are leaves of their own, other columns are ignored, and an empty table
    has no rows.
    """
    fields = [F.col(c) for c in FIELDS]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").alias("owner"), leaf_digest(*fields).alias("digest"), leaf_digest(*fields[:-1], F.col(received)).alias("received"))
    leaves = numbered(rows, ["owner"], [F.col("doc_id"), F.col("digest")], "place").withColumn("place", F.col("place") - 1)
    floors = _floors(leaves)
    subroots = floors[0].where("total = 1")
    for floor in floors[1:]:
        subroots = subroots.unionByName(floor.where("total = 1"))
    subroots = subroots.select(F.col("owner").alias("source"), F.lit("").alias("owner"), "digest")
    subroots = cut(numbered(subroots, ["owner"], [F.col("source")], "place").withColumn("place", F.col("place") - 1))
    top = _floors(subroots)
    last = top[-1].where("total = 1").select("digest").first()
    root = last[0] if last else ""

    end = top[-1].where("total = 1").select(F.col("owner").alias("of"), F.array().cast("array<string>").alias("steps"))
    ways = _in_blocks(subroots, _with_steps(top, subroots, end), _located, "owner string, place long, steps array<string>")
    above = cut(ways.join(subroots.drop("owner"), "place").select(F.col("source").alias("of"), "steps", F.col("digest").alias("subroot")))
    schema = "doc_id long, source string, leaf string, proof_sha256 string, folded_root string, verified boolean"
    proved = _in_blocks(leaves, _with_steps(floors, leaves, above.drop("subroot")), _proved(root), schema)
    named = proved.join(above, F.col("source").eqNullSafe(F.col("of")))
    return named.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", "verified")
