"""Sum one row from each of many small lookup tables, merging tables to reduce the number of lookups."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# Keep merged tables small enough to fit in the CPU cache.
MAX_MERGED_ROWS = 256


class LookupTables:
    """Equal-width lookup tables. Adjacent small tables are merged by precomputing the sum of every row combination."""

    def __init__(self, tables: Iterable[np.ndarray]) -> None:
        self.tables: list[np.ndarray] = []
        self._members: list[tuple[int, int]] = []
        for table in tables:
            if (
                self.tables
                and (merged_size := len(self.tables[-1]) * len(table))
                <= MAX_MERGED_ROWS
            ):
                self.tables[-1] = (self.tables[-1][:, None] + table).reshape(
                    merged_size, table.shape[1]
                )
            else:
                self.tables.append(np.ascontiguousarray(table))
            self._members.append((len(self.tables) - 1, len(table)))

    def places(self, source_indices: np.ndarray) -> np.ndarray:
        """Map row indices in the original tables to row indices in the merged tables."""
        merged_indices = np.zeros((len(self.tables), source_indices.shape[1]), np.intp)
        for (table_id, size), row_indices in zip(self._members, source_indices):
            merged_indices[table_id] = merged_indices[table_id] * size + row_indices
        return merged_indices

    def add_to(self, totals: np.ndarray, merged_indices: np.ndarray) -> np.ndarray:
        """Add the rows at `merged_indices` to `totals` in place."""
        for table, row_indices in zip(self.tables, merged_indices):
            totals += table.take(row_indices, axis=0)
        return totals
