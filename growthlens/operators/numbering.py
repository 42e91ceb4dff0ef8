"""Numbering the rows of each group, also of a group that is too large for one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens.checkpoints import cut

_PART, _GROUP = "_numbering_part", "_numbering_group"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch with the places in it where a group begins, and its groups."""
    for batch in batches:
        if batch.num_rows:
            groups = batch.column(_GROUP).to_numpy()
            yield batch, np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])), groups


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per partition: its first and last group, and how many rows the last one has in it."""
    first = last = part = None
    n = 0
    for batch, starts, groups in _runs(batches):
        first, part = (groups[0], batch.column(_PART)[0].as_py()) if first is None else (first, part)
        n = len(groups) - starts[-1] + (n if len(starts) == 1 and groups[0] == last else 0)
        last = groups[-1]
    if first is not None:
        yield pa.RecordBatch.from_pydict({"part": [part], "first": [first], "last": [last], "n": [n]})


def numbered(rows: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """rows with a new column: each row's place, from 1, among the rows that agree in group.

    The rows are sorted across ranges of group and order, so a group with most
    of the rows spans many tasks. Only the first group of a range can have begun
    earlier; how many rows it had by then comes from one small row per range.
    order must tell the rows of a group apart for reruns to agree. The sorted
    rows are checkpointed, as both passes need the same ranges.
    """
    keys = [*(F.col(c) for c in group), *order]
    marked = rows.withColumn(_GROUP, F.xxhash64(*group) if group else F.lit(0).cast("long"))
    spread = marked.repartitionByRange(*keys).sortWithinPartitions(*keys)
    spread = cut(spread.withColumn(_PART, F.spark_partition_id()))
    before, open_group, open_rows = {}, None, 0
    for edge in sorted(spread.select(_PART, _GROUP).mapInArrow(_edges, "part long, first long, last long, n long").collect()):
        before[edge.part] = open_rows if edge.first == open_group else 0
        open_rows = edge.n + (before[edge.part] if edge.first == edge.last else 0)
        open_group = edge.last

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, n = None, 0
        for batch, starts, groups in _runs(batches):
            n = before[batch.column(_PART)[0].as_py()] if last is None else n if groups[0] == last else 0
            sizes = np.diff(np.append(starts, len(groups)))
            places = np.arange(1, len(groups) + 1) - np.repeat(starts, sizes)
            places[: sizes[0]] += n
            last, n = groups[-1], int(places[-1])
            kept = batch.drop_columns([_PART, _GROUP])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(places)], names=[*kept.schema.names, name])

    return spread.mapInArrow(number, T.StructType([*rows.schema, T.StructField(name, T.LongType())]))
