"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root), where docs has the columns of the
documents table and root is the folder of all tables, and returns what it keeps.
Its result is written as Parquet and read again as the next stage's docs. A run
that has a name resumes after the last stage that it finished.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from growthlens.checkpoints import checkpoint_root
from growthlens.llm.language import single_language_documents
from growthlens.llm.mixing import mixed_corpus
from growthlens.llm.near_duplicates import distinct_documents
from growthlens.llm.packing import packed_corpus
from growthlens.llm.quality import good_documents

STAGES = [
    ("quality rules", good_documents),
    ("language ID", single_language_documents),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_corpus),
    ("packing", packed_corpus),
]


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end, which Spark marks with a file."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def run(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """The documents under root after all stages.

    Each stage's rows stay in the run's folder under the checkpoint folder. A
    run with the name of an earlier one skips the stages which that one
    finished; it must be given the same documents. Without a name every stage runs.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{name or uuid.uuid4().hex}"
    for title, stage in STAGES:
        path = f"{folder}/{title.replace(' ', '_')}"
        if not is_finished(spark, path):
            stage(spark, docs, root).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
