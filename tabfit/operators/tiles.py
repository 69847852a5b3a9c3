"""Cogroup two DataFrames by key in tiles of bounded size, without materialising every pair of rows."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tabfit.frames import aggregate, extend
from tabfit.functions.sql import idents
from tabfit.operators.partitioning import join_lookup
from tabfit.sources.scratch import Store


def meet_in_tiles(
    sides: tuple[DataFrame, DataFrame],
    sizes: tuple[int, int],
    key: str,
    meet: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    store: Store,
) -> DataFrame:
    """For each `key`, split the two sides into blocks of about `sizes` rows and call `meet` on every pair of blocks.

    Each left-right pair of rows with the same key is processed exactly once. Blocks are assigned by row hash, so
    rows within a side should be distinct. Both sides are read twice, and a block may be empty.
    """
    left, right = (
        aggregate(side, [key], **{f"_blocks{side_index}": f"ceil(count(*) / {size})"})
        for side_index, (side, size) in enumerate(zip(sides, sizes))
    )
    block_counts = store(left.join(right, key))

    def group_by_tile(side_index: int) -> GroupedData:
        block_exprs = {
            f"_block{side_index}": f"pmod(xxhash64({idents(sides[side_index].columns)}), _blocks{side_index})",
            f"_block{1 - side_index}": f"explode(sequence(0L, _blocks{1 - side_index} - 1))",
        }
        tiled_df = extend(
            join_lookup(sides[side_index], block_counts, key), **block_exprs
        ).drop("_blocks0", "_blocks1")
        return tiled_df.groupBy(key, "_block0", "_block1")

    return group_by_tile(0).cogroup(group_by_tile(1)).applyInArrow(meet, schema)
