"""Global row numbering using only DataFrame functions, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabfit.frames import aggregate, extend, project
from tabfit.functions.sql import array, ident
from tabfit.sources.scratch import Store, stored

BYTES_PER_FILLER = 2048


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_col: str, store: Store = stored
) -> tuple[DataFrame, int]:
    """Return `df` with a zero-based index ordered by `order_by`, and the row count. Ties are broken arbitrarily.

    The sorted range partitions are materialised and only their sizes are collected. The source partition id
    is a tie-breaker, so even a heavily skewed key spreads over many partitions. Spark balances ranges by row
    count, so large rows are padded with empty filler rows during the sort to balance them by bytes instead.
    """
    payload_types = {
        column: dtype for column, dtype in df.dtypes if column not in order_by
    }
    size_exprs = [
        f"nvl(octet_length({ident(column)}), 0L)"
        for column in payload_types
        if payload_types[column] in ("string", "binary")
    ]
    padded = extend(
        df,
        _filler=f"explode(sequence(0, ({' + '.join(size_exprs) or 0}) DIV {BYTES_PER_FILLER}))",
    )
    payload_exprs = {
        column: f"if(_filler = 0, {ident(column)}, NULL)" for column in payload_types
    }
    sort_keys = [*map(ident, order_by), "_origin"]
    partitioned = extend(
        padded, **payload_exprs, _origin="spark_partition_id()"
    ).repartitionByRange(*sort_keys)
    sorted_df = extend(
        partitioned.sortWithinPartitions(*sort_keys), _block="spark_partition_id()"
    ).filter("_filler = 0")
    sorted_df = store(
        project(
            sorted_df, *df.columns, "_block", _serial="monotonically_increasing_id()"
        )
    )
    offsets, row_count = {}, 0
    for partition_id, size, min_id in sorted(
        aggregate(
            sorted_df, ["_block"], size="count(*)", first="min(_serial)"
        ).collect()
    ):
        offsets[partition_id] = row_count - min_id
        row_count += size
    offsets_expr = array(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return (
        project(
            sorted_df, *df.columns, **{index_col: f"_serial + {offsets_expr}[_block]"}
        ),
        row_count,
    )
