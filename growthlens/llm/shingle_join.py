"""Exact similarity join on shingle sets by universe partition and pigeonhole.

The range of shingle hashes is cut into segments, so a set falls into one part
per segment. Two sets that differ in at most d shingles cannot differ in all of
d + 1 segments, so an inverted index on parts finds every pair that is similar
enough. How far such a pair can differ depends on its sizes: sets are dealt into
size bands with as many segments as the band needs, and a set near the top of
its band is also posted in the one above.

Some parts say little, such as those inside a passage that thousands of texts
share. A band therefore has more than it needs: extra segments, and wide ones,
in which a set also posts its part with each one shingle deleted, so that parts
which differ in one shingle meet as well. A wide segment counts twice in the
pigeonhole argument. Each set of a pair may leave out half of what there is too
much, and it leaves out its longest lists.

What meets in a list is compared by bitmaps, which never differ in more bits
than the sets do in shingles, and then on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from growthlens.checkpoints import cut
from growthlens.llm.components import connected_components
from growthlens.llm.texts import Texts, distinct, map_texts, mixed, shingles

#: Upper size of a band over its lower size.
BAND = 1.5
#: Segments that a band has beyond those it needs, and wide ones: one for so many needed.
EXTRA, WIDE = 8, 48
#: A list with more sets than this is compared in blocks, of so many shingles each, and not pair by pair.
LONG, BLOCK = 64, 1 << 18
#: Kinds of postings: a part of a plain segment, of a wide one, and one with a shingle deleted.
PLAIN, WHOLE, DELETED = 0, 1, 2
#: Added to the kind of postings in the band above the set's own.
ABOVE = 4


def difference(a: int, b: int, percent: int) -> int:
    """In how many shingles sets of these sizes differ at most, if they are similar enough."""
    return (a + b) * (100 - percent) // (100 + percent)


def _band_edges() -> np.ndarray:
    """The least set size of every band."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND)))
    return np.array(edges)


_EDGES = _band_edges()


def band_of(size: int | np.ndarray) -> tuple[int | np.ndarray, int | np.ndarray, int | np.ndarray]:
    """Number, least and greatest size of the band of a set, or of each of many."""
    number = np.maximum(np.searchsorted(_EDGES, size, "right") - 1, 0)
    return number, _EDGES[number], _EDGES[number + 1] - 1


def allocation(top: int, percent: int) -> tuple[int, int]:
    """Extra and wide segments of the band whose greatest set size is top."""
    needed = 1 + difference(top, top, percent)
    return needed // EXTRA, 1 + needed // WIDE


def parts(values: np.ndarray, percent: int, bounds: np.ndarray | None = None) -> np.ndarray | tuple[np.ndarray, np.ndarray]:
    """The postings of one set of ascending hashes: a key each, whose last three bits are the kind.

    With bounds, values holds many sets, each from one bound to the next. Their
    keys come set by set, together with the bounds between them.
    """
    limits = np.array([0, len(values)]) if bounds is None else bounds
    size = np.diff(limits)
    number, _, top = band_of(size)
    partner = 100 * size // percent
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mixed(values), out=sums[1:])
    keys, owners = [], []
    for above, ceiling in enumerate((top, band_of(top + 1)[2])):
        apart = difference(size, np.minimum(partner, ceiling), percent)
        extra, wide = allocation(ceiling, percent)
        segments = difference(ceiling, ceiling, percent) + 1 + extra
        n = np.where((apart > 0) & ((partner > top) | (above == 0)), np.minimum(apart + 1 + extra, segments), 0)

        # n segments have n + 1 edges. The segments are of one width, so the few hashes that division leaves over at the top are in none.
        first = np.append(0, np.cumsum(n + 1))
        owner = np.arange(len(size)).repeat(n + 1)
        at = np.arange(len(owner)) - first[owner]
        cuts = at.astype(np.uint64) * (np.uint64(2**64 - 1) // segments.astype(np.uint64))[owner]
        edges = np.concatenate([a + np.searchsorted(values[a:b], cuts[i:j]) for a, b, i, j in zip(limits[:-1], limits[1:], first[:-1], first[1:], strict=True)])
        begins = np.flatnonzero(at < n[owner])
        start, end, owner, at = edges[begins], edges[begins + 1], owner[begins], at[begins]

        whole = sums[end] - sums[start]
        salt = mixed((at + ((number + above + 1) << 32)[owner]).astype(np.uint64))
        is_wide = at < wide[owner]
        length = np.where(is_wide, end - start, 0)
        inside = np.arange(len(at)).repeat(length)
        deleted = values[np.arange(len(inside)) + (start - np.cumsum(length) + length)[inside]]
        less = mixed(whole[inside] - mixed(deleted) + salt[inside])
        kinds = np.append(np.where(is_wide, WHOLE, PLAIN), np.full(len(less), DELETED)) + ABOVE * above
        keys.append(np.append(mixed(whole + salt), less) & np.uint64(2**64 - 8) | kinds.astype(np.uint64))
        owners += [owner, owner[inside]]
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    if bounds is None:
        return keys
    return keys[np.argsort(owners, kind="stable")], np.append(0, np.cumsum(np.bincount(owners, minlength=len(size))))


def _sets(texts: Texts, width: int) -> list[np.ndarray]:
    words = texts.word_hashes(fold=True)
    # One call hashes the runs of all texts; those that reach into the next text are left out. A text shorter than a run is one shingle.
    runs = shingles(words, width)
    return [distinct(runs[a : b - width + 1] if b - a >= width else shingles(words[a:b], width)) for a, b in zip(texts.firsts[:-1], texts.firsts[1:], strict=True)]


def _joined(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The arrays in one, and the bounds between them."""
    return np.concatenate([np.zeros(0, np.uint64), *arrays]), np.append(0, np.cumsum([len(a) for a in arrays], dtype=np.int64))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _posted(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: doc_id, n_shingles, two hashes of the whole set, how many units it may leave out, and its postings."""

    def compute(texts: Texts) -> dict:
        values, bounds = _joined(_sets(texts, width))
        size = np.diff(bounds)
        sums = [np.diff(np.append(np.uint64(0), np.cumsum(v))[bounds]).view(np.int64) for v in (values, mixed(values))]
        return {
            "n_shingles": size,
            "set_hash": sums[0],
            "set_hash_2": sums[1],
            "spare": (sum(allocation(band_of(size)[2], percent)) // 2).astype(np.int32),
            "parts": _lists(*parts(values, percent, bounds)),
        }

    return map_texts(docs, compute, "n_shingles long, set_hash long, set_hash_2 long, spare int, parts array<long>", ["doc_id"])


def _shared_parts(nodes: DataFrame) -> DataFrame:
    """The postings that can show a pair, without the longest lists of each set.

    Columns: doc_id, n_shingles, part, length (of its list), above and whole (not with a shingle deleted).
    """
    # Only two numbers per posting travel to its list; what else is known of a set joins the few that have company.
    posted = nodes.select("doc_id", F.explode("parts").alias("key")).repartition(F.shiftrightunsigned("key", 3))
    posted = posted.select("doc_id", F.shiftrightunsigned("key", 3).alias("part"), F.col("key").bitwiseAND(7).cast("int").alias("kind"))
    company = Window.partitionBy("part")
    posted = posted.withColumns({"above": F.col("kind") >= ABOVE, "whole": F.col("kind").bitwiseAND(3) < DELETED})
    lists = posted.withColumns({"length": F.count("*").over(company), "shows": F.max("whole").over(company) & ~F.min("above").over(company)}).where("length > 1 AND shows")
    lists = cut(lists.drop("shows")).join(nodes.select("doc_id", "n_shingles", "spare"), "doc_id")
    units = F.when(F.col("kind").bitwiseAND(3) == WHOLE, 2).otherwise(1)
    dearest = Window.partitionBy("doc_id", "above").orderBy(F.desc("length"), "part", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return lists.withColumn("left_out", F.sum(units).over(dearest)).where("left_out > spare").select("doc_id", "n_shingles", "part", "length", "above", "whole")


def bitmap(values: np.ndarray, greatest: int) -> np.ndarray:
    """About two bits for each shingle of a set of the greatest size: whether an odd number of this set's falls on the bit."""
    bits = 64 * (1 + greatest // 32)
    odd = np.bincount((mixed(values) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, its shingles, and its bitmaps for its own band and for the one above."""

    def compute(texts: Texts) -> dict:
        sets = _sets(texts, width)
        tops = [band_of(len(s))[2] for s in sets]
        return {
            "shingles": _lists(*_joined(sets)),
            "own_bits": _lists(*_joined([bitmap(s, t) for s, t in zip(sets, tops, strict=True)])),
            "above_bits": _lists(*_joined([bitmap(s, band_of(t + 1)[2]) for s, t in zip(sets, tops, strict=True)])),
        }

    return map_texts(docs, compute, "shingles array<long>, own_bits array<long>, above_bits array<long>", ["doc_id"])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b, a_above, b_above) that are similar enough. Full sets travel only for pairs whose bitmaps are close."""

    def with_bits(rows: DataFrame, name: str) -> DataFrame:
        bits = F.when(F.col(f"{name}_above"), F.col("above_bits")).otherwise(F.col("own_bits"))
        known = sets.select(F.col("doc_id").alias(name), "own_bits", "above_bits", F.size("shingles").cast("long").alias(f"{name}_size"))
        return rows.join(known, name).withColumn(f"{name}_bits", bits).drop("own_bits", "above_bits")

    near = with_bits(with_bits(pairs, "a"), "b")
    apart = F.aggregate(F.zip_with("a_bits", "b_bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    near = near.where(apart * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent)).select("a", "b").distinct()
    both = near.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set")), "a").join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set")), "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return both.where(100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b")


def _pairs(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Postings of left and right that meet in a list, as distinct pairs that their sizes allow."""
    a, b = left.alias("a"), right.alias("b")
    met = a.join(b, "part").where("a.component <> b.component AND (a.whole OR b.whole) AND NOT (a.above AND b.above)")
    met = met.where(F.least("a.n_shingles", "b.n_shingles") * 100 >= F.greatest("a.n_shingles", "b.n_shingles") * percent)
    return met.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), F.col("a.above").alias("a_above"), F.col("b.above").alias("b_above")).distinct()


def _compared(percent: int) -> Callable[[pa.Table], pa.Table]:
    """A function that joins the components within one block of sets, or between two."""

    def links(rows: pa.Table) -> pa.Table:
        ids, group, block = (rows.column(c).to_numpy().copy() for c in ("doc_id", "component", "block"))
        sets = [s.view(np.uint64) for s in rows.column("shingles").to_numpy()]
        size = np.array([len(s) for s in sets])
        bits = np.stack([bitmap(s, int(size.max())) for s in sets])
        between, found = len(np.unique(block)) > 1, []
        for i in range(len(ids)):
            near = (group != group[i]) & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i]))
            near = np.flatnonzero(near & (block > block[i]) if between else near)
            apart = np.bitwise_count(bits[near] ^ bits[i]).sum(1, dtype=np.int64)
            for j in near[apart * (100 + percent) <= (size[near] + size[i]) * (100 - percent)]:
                shared = size[i] + size[j] - len(distinct(np.concatenate([sets[i], sets[j]])))
                if group[i] != group[j] and 100 * shared >= percent * (size[i] + size[j] - shared):
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return links


def _links_in_blocks(long: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components whose sets meet in long lists: each two blocks of such a cluster are compared in one task."""
    lists = long.groupBy("part").agg(F.min("doc_id").alias("b"))
    clusters = connected_components(long.join(lists, "part").select(F.col("doc_id").alias("a"), "b")).withColumnsRenamed({"node": "doc_id", "component": "cluster"})
    members = cut(clusters.join(long.select("doc_id", "component", "n_shingles").distinct(), "doc_id"))
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    rows = members.join(blocks, "cluster").withColumn("block", F.pmod(F.hash("doc_id"), F.col("blocks"))).join(sets.select("doc_id", "shingles"), "doc_id")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return rows.groupBy("cluster", "low", "high").applyInArrow(_compared(percent), "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Documents are linked when 100 * intersection >= percent * union of their
    sets of shingles: runs of width words, with A-Z as a-z; a shorter text is
    one shingle, and a null, empty or blank one has none and is linked with
    nothing. Equal sets are one node of the join, however many copies there are.
    A row without doc_id has no component; rows that repeat an id are one
    document, which any of their texts can link. Other columns are ignored.
    """
    posted = cut(_posted(docs, width, percent))
    by_set = ["n_shingles", "set_hash", "set_hash_2"]
    classes = cut(posted.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*by_set).agg(F.min("doc_id").alias("node")))
    nodes = posted.join(classes.withColumnRenamed("node", "doc_id"), ["doc_id", *by_set], "left_semi")
    shared = cut(_shared_parts(nodes)).withColumn("component", F.col("doc_id"))
    sets = cut(_full_sets(docs.join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), width))

    # Each set is first compared with the one that leads its list, which joins large groups without listing their pairs.
    weights = shared.groupBy("doc_id").agg(F.sum("length").alias("weight"))
    leaders = shared.join(weights, "doc_id").groupBy("part").agg(F.max_by(F.struct("doc_id", "component", "n_shingles", "above", "whole"), F.struct("weight", "doc_id")).alias("leader"))
    links = cut(_linked(_pairs(shared, leaders.select("part", "leader.*"), percent), sets, percent))

    groups = connected_components(links).withColumnsRenamed({"node": "doc_id", "component": "group"})
    rest = shared.join(groups, "doc_id", "left").withColumn("component", F.coalesce("group", "doc_id")).drop("group")
    open_lists = rest.groupBy("part").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = cut(rest.join(open_lists.select("part"), "part"))
    short = rest.where(f"length <= {LONG}")
    links = links.union(_linked(_pairs(short, short, percent).where("a < b"), sets, percent)).union(_links_in_blocks(rest.where(f"length > {LONG}"), sets, percent))

    named = posted.select("doc_id", *by_set).join(classes, by_set, "left").join(connected_components(links), "node", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of documents that share at least 85 % of their four-word shingles, directly or through others."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), width=4, percent=85)
