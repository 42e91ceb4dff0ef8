"""Streaming reads of the app's tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.sources.schemas import SCHEMAS
from growthlens.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table under root as a stream of its Parquet files, with its declared schema.

    A table stored as a single file is named by a one-alternative glob, since
    the streaming file source lists paths as folders or globs.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(stored).isFile():
        path = f"{path.rpartition('/')[0]}/{{{name}}}.parquet"
    return reader.parquet(path)
