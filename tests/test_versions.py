"""Versioned state tables: an unfinished rewrite never hides the last committed version."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from growthlens.streaming import jobs
from growthlens.streaming.versions import BucketedTable, VersionedTable


def test_unfinished_version_is_ignored_and_old_ones_pruned(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/state")
    assert table.read() is None
    table.write(spark.createDataFrame([(1, "a")], "k long, v string"), 0)
    table.write(spark.createDataFrame([(1, "b")], "k long, v string"), 1)
    os.makedirs(f"{scratch}/state/v=2")
    with open(f"{scratch}/state/v=2/part-0.parquet", "w") as f:
        f.write("half-written")
    assert table.committed() == [0, 1]
    assert [tuple(r) for r in table.read().collect()] == [(1, "b")]
    assert [tuple(r) for r in table.read(before=1).collect()] == [(1, "a")]
    table.write(spark.createDataFrame([(1, "c")], "k long, v string"), 2)
    table.write(spark.createDataFrame([(1, "d")], "k long, v string"), 3)
    assert table.committed() == [2, 3]
    assert [tuple(r) for r in table.read().collect()] == [(1, "d")]


def test_a_small_merge_leaves_other_buckets_alone(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/t", "k", buckets=16)
    newest = lambda old, new: new if old is None else old.join(new, "k", "left_anti").unionByName(new)
    table.merge(spark.range(200).selectExpr("id AS k", "0 AS v"), newest)
    before = table.places()
    seen = []
    update = spark.range(5, 6).selectExpr("id AS k", "1 AS v")
    table.merge(update, lambda old, new: (seen.append(old.count()), newest(old, new))[1])
    after = table.places()
    assert len(before) == 16 and sum(before[b] != after[b] for b in before) == 1
    assert seen[0] < 40 and table.read().count() == 200
    assert [r.k for r in table.read().where("v = 1").collect()] == [5]
    table.merge(update.withColumn("v", F.lit(2)), newest, version=1)
    assert [tuple(r) for r in table.read().where("v > 0").collect()] == [(5, 2)]
    table.merge(update.withColumn("v", F.lit(3)), newest)
    table.merge(update.withColumn("v", F.lit(4)), newest)
    assert [tuple(r) for r in table.read().where("v > 0").collect()] == [(5, 4)]
    table.merge(update.limit(0), newest)
    assert table.places().keys() == after.keys()


def test_a_hot_day_is_written_by_many_tasks(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        jobs.append_by_day(spark.range(200_000).repartition(8).selectExpr("id", "uuid() AS text", "DATE '2026-01-01' AS day"), f"{scratch}/days")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(spark.read.parquet(f"{scratch}/days").inputFiles()) > 4
