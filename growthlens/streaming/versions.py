"""Versioned state tables for streaming merges.

A merged table is never overwritten in place. Micro-batch N writes version
v=N from the newest committed version before N, and a version counts as
committed once its _SUCCESS marker exists. A batch replayed after any
failure, even one in the middle of writing, therefore rebuilds v=N from the
same intact base. Versions written earlier in the same run are removed once
two newer ones exist; versions from earlier runs are left alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._made: list[int] = []
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def committed(self) -> list[int]:
        root = self._Path(self.path)
        if not self._fs.exists(root):
            return []
        out = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                if self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                    out.append(int(name[2:]))
        return sorted(out)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest committed version (older than before, if given)."""
        versions = [v for v in self.committed() if before is None or v < before]
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/v={versions[-1]}")

    def append_version(self, df: DataFrame) -> None:
        """Write df, which may read the newest version, as the next one. A stop meanwhile leaves the newest as it is."""
        self.write(df, max(self.committed(), default=-1) + 1)

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        self._made.append(version)
        for old in [v for v in self._made if v < version - 1]:
            self._fs.delete(self._Path(f"{self.path}/v={old}"), True)
            self._made.remove(old)


class BucketedTable(VersionedTable):
    """A versioned table dealt by a hash of its key, of which a merge reads and writes only the buckets it touches.

    Version N holds the buckets that micro-batch N touched. The table is each
    bucket's newest version. Of the versions that one run makes of a bucket, the
    last two are kept; what earlier runs left stays. buckets must stay the same for the life of a table:
    the more there are, the less a small batch rewrites.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 64) -> None:
        super().__init__(spark, path)
        self._made_of: dict[int, list[int]] = {}
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def places(self, before: int | None = None) -> dict[int, str]:
        """The folder of each bucket's newest committed version."""
        found = {}
        for version in self.committed():
            if before is None or version < before:
                for status in self._fs.listStatus(self._Path(f"{self.path}/v={version}")):
                    name = status.getPath().getName()
                    if name.startswith("_key_bucket="):
                        found[int(name.split("=")[1])] = f"{self.path}/v={version}/{name}"
        return found

    def read(self, before: int | None = None, buckets: set[int] | None = None) -> DataFrame | None:
        """The table, or only some of its buckets; None if there is nothing of them."""
        paths = [p for b, p in self.places(before).items() if buckets is None or b in buckets]
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, updates: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame], version: int | None = None) -> None:
        """Write a version in which combine(stored rows, updates) replaces every bucket with a key in updates.

        Large buckets are written by several tasks. A replayed version starts from the same base.
        """
        version = max(self.committed(), default=-1) + 1 if version is None else version
        touched = {r[0] for r in updates.select(self.bucket).distinct().collect()}
        if not touched:
            return
        rows = combine(self.read(version, touched), updates).withColumn("_key_bucket", self.bucket)
        rows.hint("rebalance", "_key_bucket").write.mode("overwrite").partitionBy("_key_bucket").parquet(f"{self.path}/v={version}")
        for bucket in touched:
            made = self._made_of.setdefault(bucket, [])
            made += [version] if version not in made else []
            while len(made) > 2:
                self._fs.delete(self._Path(f"{self.path}/v={made.pop(0)}/_key_bucket={bucket}"), True)
