"""Reduce a DataFrame to a few mergeable summaries using tree aggregation on the executors."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import fields
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.operators.partitioning import coalesce_batches

FAN_IN = 32

Summary = TypeVar("Summary")
Key = tuple[int, ...]

_PARTIALS_SCHEMA = "key array<bigint>, task bigint, summary binary"


def summarise(
    rows: DataFrame,
    summarise_chunk: Callable[[pa.RecordBatch], Iterable[tuple[Key, Summary]]],
    kind: type[Summary],
) -> dict[Key, Summary]:
    """Apply `summarise_chunk` to every chunk of rows and merge the summaries by key.

    `kind` must be a dataclass of arrays that supports `+`. Only one summary per key is collected to the
    driver, regardless of the number of tasks.
    """

    def deserialise(
        partials: pa.RecordBatch | pa.Table,
    ) -> Iterator[tuple[Key, Summary]]:
        for key, summary in zip(partials["key"].to_pylist(), partials["summary"]):
            yield tuple(key), kind(*pickle.loads(summary.as_buffer()))

    def merge_by_key(
        summaries: Iterable[tuple[Key, Summary]],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[Key, Summary] = {}
        for key, summary in summaries:
            totals[key] = totals[key] + summary if key in totals else summary
        if totals:
            pickled = [
                pickle.dumps([getattr(total, field.name) for field in fields(kind)])
                for total in totals.values()
            ]
            tasks = [TaskContext.get().partitionId()] * len(totals)
            yield pa.record_batch(
                {
                    "key": [list(map(int, key)) for key in totals],
                    "task": tasks,
                    "summary": pickled,
                }
            )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_by_key(
            pair
            for chunk in coalesce_batches(batches)
            for pair in summarise_chunk(chunk)
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_by_key(pair for batch in batches for pair in deserialise(batch))

    partials, n_buckets = rows.mapInArrow(summarise_partition, _PARTIALS_SCHEMA), max(
        rows.sparkSession.sparkContext.defaultParallelism, 2
    )
    while n_buckets > 1:
        n_buckets = -(-n_buckets // FAN_IN)
        partials = partials.repartition("key", F.col("task") % n_buckets).mapInArrow(
            merge_partials, _PARTIALS_SCHEMA
        )
    return dict(deserialise(partials.toArrow()))
