"""Helpers for reading a growing table as a stream and running queries over the available data."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tabfit.roles import require_columns
from tabfit.session import STATE_SETTINGS, default_settings
from tabfit.sources.tables import read_table

# Approximate input size per core for each micro-batch. Splitting up a backlog limits the work lost on interruption.
BATCH_BYTES_PER_CORE = 512 << 20


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str,
    needed: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read `name.parquet`, a single file or a directory of incoming files, as a stream with an explicit schema.

    Schema columns missing from the files would be read as null, so the `needed` columns are validated first.
    """
    require_columns(read_table(spark, folder, name), needed, name)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    # The file source treats a plain path as a directory, whereas a glob can also match a single file.
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit)
        .parquet(f"{folder}/{{{name}.parquet}}")
    )


def deduplicate_stream(
    stream: DataFrame, key: str, watermark: tuple[str, timedelta] | None = None
) -> DataFrame:
    """Deduplicate a stream by `key`, regardless of how late the duplicates arrive.

    The optional `watermark` is a timestamp column, which must be equal across duplicates, and a delay. Once any
    other message is newer by that delay, the key is evicted from state and its messages are dropped.
    """
    deduplicated_df = deduplicate_within_partitions(stream, key)
    if watermark is None:
        return deduplicated_df.dropDuplicates([key])
    time_col, delay = watermark
    return deduplicated_df.withWatermark(
        time_col, f"{seconds(delay)} seconds"
    ).dropDuplicates([key, time_col])


def deduplicate_within_partitions(
    stream: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each Arrow batch by `key` without a shuffle, keeping the row with the highest `order_by` values.

    Spark shuffles rows before a stateful operator, so this stops a hot key from overloading one partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = (
                batch.sort_by([(name, "descending") for name in order_by])
                if order_by
                else batch
            )
            yield ordered.take(pc.index_in(pc.unique(ordered[key]), ordered[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def seconds(duration: timedelta) -> int:
    """Convert a duration to whole seconds, rounding down."""
    return duration // timedelta(seconds=1)


def append_to_table(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append the available data to a Parquet table with exactly-once semantics and return the full table."""
    _run(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", path),
        checkpoint,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
) -> list[StreamingQueryProgress]:
    """Call `process_batch` with each available micro-batch and its ID, and return the query's recent progress.

    A batch may be replayed after a restart.
    """
    return _run(
        stream.sparkSession,
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        checkpoint,
    )


def _run(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> list[StreamingQueryProgress]:
    # A query captures the session config when it starts.
    with default_settings(spark, STATE_SETTINGS):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
        return query.recentProgress
    finally:
        query.stop()
