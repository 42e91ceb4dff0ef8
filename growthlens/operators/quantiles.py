"""Exact, linearly interpolated quantiles per group that scale past one task's memory.

Spark's exact percentile keeps every distinct value of a group in one
aggregation buffer, which breaks when one group holds a third of a large
table. Here the rows collapse to one per group and distinct value, and are
sorted into partitions by range. Counts per partition tell which partition
holds a wanted rank, and only those partitions are ranked. The number of passes
is the same for every input, and no task holds more than one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.checkpoints import cut


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys where null matches null, keeping one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond: Column | None = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how) if keys else left.crossJoin(r)
    return joined.drop(*[f"_r_{k}" for k in keys])


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float]) -> DataFrame:
    """Per group of keys, the q-quantiles of value at position q * (n - 1), linearly interpolated.

    Returns the key columns and q0, q1, ... (doubles), one row per group with
    at least one non-null value.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    values = values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_k"))
    values = cut(values.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()))

    group = Window.partitionBy(*keys)
    parts = values.groupBy(*keys, "_part").agg(F.sum("_k").alias("_c"))
    parts = parts.withColumns({"_n": F.sum("_c").over(group), "_end": F.sum("_c").over(group.orderBy("_part"))})
    wanted = []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("_n") - 1).cast("double")
        lo = F.floor(pos).cast("long")
        for side, rank in enumerate((lo, F.least(lo + 1, F.col("_n") - 1))):
            wanted.append(F.struct(F.lit(i).alias("_i"), F.lit(side).alias("_side"), rank.alias("_rank"), (pos - lo).alias("_f")))
    start = (F.col("_end") - F.col("_c")).alias("_start")
    targets = parts.select(*keys, "_part", start, "_end", F.inline(F.array(*wanted)))
    targets = targets.filter((F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_end"))).drop("_end")

    place = [*keys, "_part"]
    ranked = null_safe_join(values, targets.select(*place, "_start").distinct(), place)
    upto = F.col("_start") + F.sum("_k").over(Window.partitionBy(*place).orderBy("_v"))
    ranked = ranked.select(*place, "_v", "_k", upto.alias("_upto"))
    picked = null_safe_join(targets, ranked, place).filter(
        (F.col("_rank") >= F.col("_upto") - F.col("_k")) & (F.col("_rank") < F.col("_upto"))
    )
    per_q = picked.groupBy(*keys, "_i").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_lo_v"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_hi_v"),
        F.max("_f").alias("_f"),
    )
    per_q = per_q.withColumn("_q", F.col("_lo_v") + (F.col("_hi_v") - F.col("_lo_v")) * F.col("_f"))
    return per_q.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"q{i}") for i in range(len(qs))]
    )
