"""Mixing sources to target weights with Pareto order sampling.

Each source gets a target number of words. A document's expected number of
copies follows from it; the whole part of that number is certain, and the rest
is its inclusion probability. Pareto sampling then ranks the source's documents
by random odds over inclusion odds and takes them in this order until the
target is met. Longer documents get a slightly greater probability.

The ranking never gathers a source in one task: documents are counted by bins
of their rank, the bin in which the target falls is found from these counts,
and only that bin is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from growthlens.checkpoints import cut

BINS = 1 << 16
MOST_COPIES = 2.0
WORDS = r"[^\x20\x09-\x0D]+"


def shares(parts: DataFrame, group: list[str], total: Column, weight: Column, cap: Column) -> DataFrame:
    """parts with a column target: total dealt by weight, no part above its cap, the excess dealt anew among the others.

    Parts are filled in the order of cap over weight: those before the level
    reach their cap, and those behind it share what is left.
    """
    order = Window.partitionBy(*group).orderBy(cap / weight)
    upto = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy(*group)
    rows = parts.withColumns({"_w": weight.cast("double"), "_cap": cap.cast("double"), "_total": total.cast("double")})
    rows = rows.withColumns({"_before": F.sum("_cap").over(upto) - F.sum("_cap").over(order.rangeBetween(0, 0)), "_behind": F.sum("_w").over(every) - F.sum("_w").over(upto) + F.sum("_w").over(order.rangeBetween(0, 0))})
    level = (F.col("_total") - F.col("_before")) / F.col("_behind")
    rows = rows.withColumn("_level", F.max(F.when(level <= F.col("_cap") / F.col("_w"), level)).over(every))
    target = F.least(F.col("_cap"), F.coalesce(F.col("_level") * F.col("_w"), F.col("_cap")))
    return rows.withColumn("target", target).drop("_w", "_cap", "_total", "_before", "_behind", "_level")


def document_size() -> Column:
    """Words of the whole text; 0 if it is null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")


def _octave() -> Column:
    """Documents of the same number of binary digits of size share one number of expected copies."""
    return F.length(F.bin("size"))


def _random() -> Column:
    """A number between 0 and 1 that depends on the document alone."""
    return (F.pmod(F.xxhash64(F.lit("mix"), "doc_id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def plan_mix(sized: DataFrame, weights: DataFrame, volume: float = 1.5) -> DataFrame:
    """What each source contributes, from sized(doc_id, source, size) and weights(source, weight).

    Per source: source_size, target in words, copies (expected copies by octave
    of size), cutoff (the greatest rank taken in addition) and filler (the rank
    of one more document that brings the total nearest to the target). volume
    is the size of the mix as a multiple of all words. No source or document is
    repeated more than MOST_COPIES times.
    """
    octaves = sized.where("size > 0").groupBy("source", _octave().alias("octave")).agg(F.sum("size").alias("words"))
    sources = octaves.groupBy("source").agg(F.sum("words").alias("source_size")).join(weights.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    sources = sources.withColumn("_all", F.sum("source_size").over(Window.partitionBy(F.lit(1))))
    sources = shares(sources, ["_all"], F.col("_all") * volume, F.col("weight"), F.col("source_size") * MOST_COPIES).select("source", "source_size", "target")
    parts = octaves.join(sources.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s").withColumnRenamed("target", "source_target")
    parts = shares(parts, ["source"], F.col("source_target"), F.col("words") * (1 + F.col("octave") / 50), F.col("words") * MOST_COPIES)
    copies = F.map_from_entries(F.collect_list(F.struct("octave", F.col("target") / F.col("words"))))
    plan = cut(parts.groupBy("source", "source_size", F.col("source_target").alias("target")).agg(copies.alias("copies")))

    ranked = cut(with_plan(sized.where("size > 0"), plan).select("source", "target", "size", "rank", "certain"))
    bins = ranked.groupBy("source", "target", F.floor(F.col("rank") * BINS).alias("bin")).agg(F.sum("size").alias("words"), F.sum(F.col("certain") * F.col("size")).alias("sure"))
    by_bin = Window.partitionBy("source").orderBy("bin")
    open_words = F.col("target") - F.sum("sure").over(Window.partitionBy("source"))
    bins = bins.withColumns({"open": open_words, "taken": F.sum("words").over(by_bin)})
    last = bins.where("taken > open").groupBy("source").agg(F.min("bin").alias("bin"), F.min(F.struct("bin", F.col("taken") - F.col("words"), "open")).alias("_at"))
    last = last.select(F.col("source").alias("_s"), F.col("bin").alias("_bin"), F.col("_at.col2").alias("_before"), F.col("_at.open").alias("_open"))
    same = F.col("source").eqNullSafe(F.col("_s"))
    inside = ranked.join(last, same & (F.floor(F.col("rank") * BINS) == F.col("_bin"))).drop("_s")
    by_rank = Window.partitionBy("source").orderBy("rank")
    inside = inside.withColumn("taken", F.col("_before") + F.sum("size").over(by_rank.rangeBetween(Window.unboundedPreceding, 0)))
    fits = F.col("taken") <= F.col("_open")
    lower = F.col("_bin") / float(BINS)
    cutoffs = inside.groupBy("source").agg(F.max(F.when(fits, F.col("rank"))).alias("cutoff"), F.max(F.when(fits, F.col("taken"))).alias("taken"), F.first("_before").alias("_before"), F.first("_open").alias("_open"), F.first(lower).alias("lower"))
    cutoffs = cut(cutoffs.select(F.col("source").alias("_s"), F.coalesce("cutoff", "lower").alias("cutoff"), (F.col("_open") - F.coalesce("taken", "_before")).alias("gap")))
    spare = ranked.join(cutoffs, same).where((F.col("rank") > F.col("cutoff")) & (F.abs(F.col("size") - F.col("gap")) < F.col("gap")))
    filler = spare.groupBy("source").agg(F.min_by("rank", F.struct(F.abs(F.col("size") - F.col("gap")), "rank")).alias("filler"))
    ends = cutoffs.join(filler, same, "left").select("_s", "cutoff", "filler")
    return cut(plan.join(ends, same, "left").drop("_s"))


def with_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """sized with its source's plan, certain: whole copies, and rank: random odds over inclusion odds, brought between 0 and 1."""
    rows = sized.join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    expected = F.coalesce(F.element_at("copies", _octave()), F.lit(0.0))
    rows = rows.withColumns({"certain": F.floor(expected + 1e-9), "_p": F.greatest(expected - F.floor(expected + 1e-9), F.lit(1e-9)), "_u": _random()})
    odds = F.col("_u") / (1 - F.col("_u")) / (F.col("_p") / (1 - F.col("_p")))
    return rows.withColumn("rank", odds / (1 + odds)).drop("_p", "_u")


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """sized with source_size, target and copies, the times that the mix takes each document.

    A document without words is never taken. Repeated rows share one fate.
    """
    more = (F.col("rank") <= F.col("cutoff")) | F.coalesce(F.col("rank") == F.col("filler"), F.lit(False))
    # A source without a cutoff takes all of its documents once more, unless all their copies are certain.
    rows = with_plan(sized, plan)
    copies = F.when(F.col("size") == 0, 0).otherwise(F.least(F.lit(int(MOST_COPIES)), F.col("certain") + F.coalesce(more, F.lit(True)).cast("long"))).cast("long")
    return rows.withColumns({"copies": copies, "source_size": F.coalesce("source_size", F.lit(0)).cast("long"), "target": F.coalesce("target", F.lit(0.0))}).drop("certain", "rank", "cutoff", "filler")


def repeating_weights(sized: DataFrame, pattern: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Weights that repeat pattern over the sources in the order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sized.select("source").distinct().withColumn("weight", F.element_at(F.array(*map(F.lit, pattern)), (place % len(pattern) + 1).cast("int")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    sized = cut(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", document_size().alias("size")))
    rows = with_copies(sized, plan_mix(sized, repeating_weights(sized)))
    return rows.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_corpus(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """docs in the proportions of the mix, each document as often as the mix takes it, with its own columns."""
    sized = cut(docs.select("doc_id", "source", document_size().alias("size")))
    plan = plan_mix(sized, repeating_weights(sized))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "source", document_size().alias("size"))
    rows = with_copies(rows, plan).where("copies > 0")
    return rows.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")
