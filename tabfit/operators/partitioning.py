"""Partitioning and join helpers that balance work for small inputs and skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.frames import aggregate, cached, extend, project
from tabfit.functions.sql import ident
from tabfit.sources.scratch import stored

MAX_BROADCAST_BYTES = 32 << 20
# Salting this many of the most frequent keys leaves every other key with less than 0.1% of the rows.
SALTED_KEYS = 1000
ROWS_PER_SALT = 1 << 20
STREAM_SALTS = 32
ROWS_PER_RUN = 1 << 16
CHUNK_BYTES = 8 << 20
MAX_PARTITION_BYTES = 256 << 20


def spread(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core if the input has fewer; otherwise return it unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism)
    )


def repartition_if_oversized(rows: DataFrame) -> DataFrame:
    """Repartition only if a partition's estimated size exceeds `MAX_PARTITION_BYTES`. Assumes numeric columns."""
    sizes_df = aggregate(
        project(rows, task="spark_partition_id()"),
        ["task"],
        size=f"{8 * len(rows.columns)} * count(*)",
    )
    max_bytes, total_bytes = aggregate(
        sizes_df, largest="nvl(max(size), 0)", total="sum(size)"
    ).first()
    return (
        rows
        if max_bytes <= MAX_PARTITION_BYTES
        else rows.repartition(-(-2 * total_bytes // MAX_PARTITION_BYTES))
    )


def fits_in_broadcast(table: DataFrame) -> bool:
    """Measure whether a table fits into `MAX_BROADCAST_BYTES`. Columns of fixed width are not read."""
    size_exprs = [str(8 * (len(table.columns) + 1))]
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({ident(name)}), 0)")
        elif "<" in dtype:
            size_exprs.append(f"coalesce(4L * octet_length(to_json({ident(name)})), 0)")
    return (
        aggregate(table, size=f"sum({' + '.join(size_exprs)})").first()["size"] or 0
    ) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to `table` if it is small enough.

    Otherwise the join is shuffled, and adaptive query execution splits skewed partitions.
    """
    return F.broadcast(table) if fits_in_broadcast(table) else table


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed on `key`, to a lookup table with one row per key.

    The lookup table is broadcast if its estimated size is small enough. Otherwise a shuffle join is used, with
    hot keys salted in proportion to their row counts. A stream cannot be counted, so all its keys are salted.
    """
    if fits_in_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    if rows.isStreaming:
        salted_df = extend(rows, _salt=f"pmod(spark_partition_id(), {STREAM_SALTS})")
        replicated_lookup = extend(
            lookup_df, _salt=f"explode(sequence(0, {STREAM_SALTS - 1}))"
        )
        return salted_df.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
    salted_df, replicated_lookup = _salt_join_keys(rows, key)
    return salted_df.join(replicated_lookup(lookup_df), [key, "_salt"], how).drop(
        "_salt"
    )


@contextmanager
def repeated_lookups(
    rows: DataFrame, like: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that performs an inner `join_lookup` against any table no larger than `like`.

    `rows` is counted and shuffled at most once across all calls.
    """
    if fits_in_broadcast(like):
        yield lambda lookup_df: rows.join(F.broadcast(lookup_df), key)
        return
    salted_df, replicate_lookup = _salt_join_keys(rows, key)
    with cached(salted_df.repartition(key, "_salt")) as partitioned_df:
        yield lambda lookup_df: partitioned_df.join(
            replicate_lookup(lookup_df), [key, "_salt"]
        ).drop("_salt")


def repeat_rows(rows: DataFrame, count_expr: str, index: str) -> DataFrame:
    """Repeat each row `count_expr` times (must be at least 1), numbering the copies from 0 in the `index` column.

    Large counts are first split into chunks so that no single task has to generate every copy of a row.
    """
    chunks_df = extend(
        rows, _run=f"explode(sequence(0L, {count_expr} - 1, {ROWS_PER_RUN}L))"
    )
    partitioned_df = chunks_df.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "_run"
    )
    index_expr = (
        f"explode(sequence(_run, least(_run + {ROWS_PER_RUN}, {count_expr}) - 1))"
    )
    return extend(partitioned_df, **{index: index_expr}).drop("_run")


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's Arrow batches into chunks large enough to amortise per-group overhead."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= (chunk_bytes or CHUNK_BYTES):
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _salt_join_keys(
    rows: DataFrame, key: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return `rows` with a `_salt` column, and a function that replicates each lookup row once per salt of its key."""
    salt_counts_df = aggregate(
        rows, [key], _salts=f"int(ceil(count(*) / {ROWS_PER_SALT}))"
    )
    hot_keys_df = F.broadcast(
        stored(salt_counts_df.orderBy(F.desc("_salts")).limit(SALTED_KEYS))
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return project(df.join(hot_keys_df, key, "left"), *df.columns, _salt=salt_expr)

    salted_df = add_salt(rows, "pmod(spark_partition_id(), coalesce(_salts, 1))")
    return salted_df, lambda lookup_df: add_salt(
        lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
