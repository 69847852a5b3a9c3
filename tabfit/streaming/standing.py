"""Track the latest message per key in Spark's state store, with optional expiry.

Each batch looks up only its own keys, so its cost does not grow with the history. Keys that differ only in
their last two bytes share a state entry, which bounds the entry size and avoids most calls for sequential IDs.
Every entry a batch touches costs a Python call, so large batches should hash keys into a fixed number of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BinaryType, BooleanType, StructField, StructType

from tabfit.frames import extend
from tabfit.functions.sql import ident
from tabfit.streaming.feeds import deduplicate_within_partitions, seconds


def build_changelog(
    stream: DataFrame,
    key: str,
    order_by: Sequence[str],
    ttl: timedelta | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Return a changelog of the latest message per key, with `stands` true for inserts and false for retractions.

    The latest message is the one with the highest `order_by` values, so redelivered and older messages are
    ignored. The first `order_by` column must be a timestamp. With a `ttl`, a message is also retracted, and its
    key evicted, once any other message is newer by that duration; without one, nothing is dropped as late.
    The `key` column, the `order_by` columns and all other integer columns must be non-null.

    With `num_buckets`, keys of any format are hashed into that many state entries. This caps the Python calls
    per batch regardless of batch size, but each modified entry is rewritten with all of its current messages.
    With a `ttl`, entries that are touched but unchanged are also rewritten, since their timeouts must be reset.
    """
    time_col = order_by[0]
    micros_df = extend(stream, **{time_col: f"unix_micros({ident(time_col)})"}).select(
        *map(ident, stream.columns)
    )
    columns = micros_df.columns
    fields = micros_df.schema.toNullable().fields

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = (
            [pa.ipc.deserialize_pandas(state.get[0], use_threads=False)]
            if state.exists
            else []
        )
        combined = pd.concat(
            [*previous, *(pdf[columns] for pdf in batches if len(pdf))],
            ignore_index=True,
        )
        latest = combined.sort_values(
            list(order_by), ascending=False, kind="stable"
        ).drop_duplicates(key)
        if ttl:
            latest = latest[latest[time_col] // 1000 > state.getCurrentWatermarkMs()]
        was_current = combined.index < sum(map(len, previous))
        is_current = combined.index.isin(latest.index)
        changed = was_current != is_current
        if not len(latest):
            state.remove()
        elif changed.any():
            state.update(
                (
                    pa.ipc.serialize_pandas(
                        latest, nthreads=1, preserve_index=False
                    ).to_pybytes(),
                )
            )
        if ttl and len(latest):
            state.setTimeoutTimestamp(int(latest[time_col].min()) // 1000 - 1)
        if changed.any():
            yield combined.assign(stands=is_current)[changed]

    key_bytes = f"binary(string({ident(key)}))"
    bucket = (
        f"pmod(xxhash64({key_bytes}), {num_buckets})"
        if num_buckets
        else f"substring({key_bytes}, 1, length({key_bytes}) - 2)"
    )
    bucketed_df = extend(
        deduplicate_within_partitions(micros_df, key, order_by), _entry=bucket
    )
    if ttl:
        bucketed_df = extend(bucketed_df, _clock=f"timestamp_micros({ident(time_col)})")
        bucketed_df = bucketed_df.withWatermark("_clock", f"{seconds(ttl)} seconds")
    changes_df = bucketed_df.groupBy("_entry").applyInPandasWithState(
        update_state,
        StructType([*fields, StructField("stands", BooleanType())]),
        StructType([StructField("messages", BinaryType())]),
        "append",
        GroupStateTimeout.EventTimeTimeout if ttl else GroupStateTimeout.NoTimeout,
    )
    return extend(changes_df, **{time_col: f"timestamp_micros({ident(time_col)})"})
