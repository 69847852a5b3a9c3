"""Exact k-nearest-neighbour imputation over a whole table, without an all-pairs comparison.

A sample of the complete rows (donors) partitions the feature space into cells. Each incomplete row (query)
first searches one nearby cell to bound the distance to its neighbours, then searches every cell within that
radius. Queries and donors are both deduplicated. The sample affects the partitioning but not the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabfit.algebra.cells import CellTree
from tabfit.frames import aggregate, extend, project, lists_to_matrix, matrix_to_lists
from tabfit.functions import aggregates
from tabfit.functions.sql import array, numbers
from tabfit.functions.values import finite
from tabfit.operators.partitioning import join_lookup
from tabfit.operators.tiles import meet_in_tiles
from tabfit.roles import require_columns
from tabfit.session import run_concurrently
from tabfit.sources.scratch import Store, scratch_tables, stored

# Tolerances for a tie with the k-th neighbour's distance, and for rounding a mean to 0.
TIE, ZERO = 1e-9, 1e-12
DONORS_PER_CELL = 2048
# Once this cap is reached, cells hold more donors and are searched in multiple tiles.
MAX_CELLS = 1 << 15
ROWS_PER_TILE = 1 << 14
_SAMPLE_PER_CELL = 32
_ROWS_PER_SLICE = 64


def impute_from_neighbours(
    rows: DataFrame, columns: Sequence[str], k: int = 5
) -> DataFrame:
    """Impute null or non-finite values in `columns` with the mean of the `k` nearest donors, including ties.

    Donors are the complete rows, with duplicates counted once per occurrence. Distances are Euclidean over a
    row's non-missing columns, each scaled by the donors' population standard deviation. A row with all values
    missing uses every donor as a neighbour. If there are no donors, missing values become 0. All rows and other
    columns are preserved, and `n_filled` and `n_neighbours` are appended (both 0 for donors).
    """
    spark = require_columns(rows, columns).sparkSession
    indices = range(len(columns))
    missing_count = " + ".join(f"int({finite(name)} IS NULL)" for name in columns)
    vectors_df = extend(
        rows, _values=array(map(finite, columns)), n_filled=missing_count
    )
    complete_df = vectors_df.filter("n_filled = 0")
    values = [f"_values[{i}]" for i in indices]
    stat_exprs = (
        array(f"nvl({agg(value)}, 0)" for value in values)
        for agg in (aggregates.mean, aggregates.variance)
    )
    with scratch_tables(spark) as store:
        distinct_df = (
            vectors_df.filter(f"n_filled BETWEEN 1 AND {len(columns) - 1}")
            .select("_values")
            .distinct()
        )
        (n_donors, means, variances), donors_df, queries_df = run_concurrently(
            spark,
            complete_df.selectExpr("count(*)", *stat_exprs).first,
            lambda: store(aggregate(complete_df, ["_values"], copies="count(*)")),
            lambda: store(extend(distinct_df, seeker="monotonically_increasing_id()")),
        )
        donor_index = _DonorIndex(
            donors_df,
            np.array(means),
            np.sqrt(np.where(variances, variances, 1)),
            k,
            store,
        )
        bounds_df = donor_index.nearest(
            extend(queries_df, radius="double('inf')"), at_home=True
        ).select("seeker", "radius")
        neighbours_df = donor_index.nearest(
            queries_df.join(store(bounds_df), "seeker"), at_home=False
        )
        fill_values_df = stored(
            project(
                queries_df.join(neighbours_df, "seeker"),
                "_values",
                _neighbours="copies",
                _means="means",
            )
        )

    incomplete_df = join_lookup(
        vectors_df.filter("n_filled > 0"), fill_values_df, "_values", "left"
    )
    incomplete_df = extend(
        incomplete_df,
        n_neighbours=f"nvl(_neighbours, {n_donors})",
        _means=f"nvl(_means, {numbers(means)})",
    )
    combined_df = incomplete_df.unionByName(
        extend(complete_df, n_neighbours="0L"), allowMissingColumns=True
    )
    fill_template = (
        f"nvl(_values[{{0}}], if(abs(_means[{{0}}]) < {ZERO}, 0D, _means[{{0}}]))"
    )
    fill_exprs = {name: fill_template.format(i) for i, name in enumerate(columns)}
    return project(
        extend(combined_df, **fill_exprs),
        *dict.fromkeys([*rows.columns, "n_filled", "n_neighbours"]),
    )


class _DonorIndex:
    """A spatial index of the distinct donors, materialised with their cell IDs."""

    def __init__(
        self,
        donors_df: DataFrame,
        means: np.ndarray,
        scales: np.ndarray,
        k: int,
        store: Store,
    ) -> None:
        def standardise(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
            return (lists_to_matrix(rows["_values"], len(means)) - means) / scales

        n_donors = donors_df.count()
        sample_size = _SAMPLE_PER_CELL * min(n_donors // DONORS_PER_CELL, MAX_CELLS)
        sample = (
            donors_df.filter(
                f"pmod(xxhash64(_values), {max(n_donors, 1)}) < {sample_size}"
            )
            .limit(2 * sample_size)
            .toArrow()
        )
        tree = CellTree.of(np.unique(standardise(sample), axis=0), _SAMPLE_PER_CELL)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column("cell", pa.array(tree.cells_of(standardise(batch))))
                for batch in batches
            )

        self._donors = store(
            donors_df.mapInArrow(
                assign_cells, "_values array<double>, copies bigint, cell bigint"
            )
        )
        self._tree = tree
        self._scaled = standardise
        self._width = len(means)
        self._k = k
        self._store = store

    def nearest(self, queries_df: DataFrame, at_home: bool) -> DataFrame:
        """Search each query's own cell if `at_home`, otherwise every cell within its `radius`.

        Returns the `radius` covering the neighbours found (infinite if there are fewer than `k`), their count
        as `copies`, and their `means`.
        """
        tree = self._tree
        standardise = self._scaled
        width = self._width
        k = self._k

        def route_to_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[i:][:_ROWS_PER_SLICE]
                for batch in batches
                for i in range(0, len(batch), _ROWS_PER_SLICE)
            ):
                if at_home:
                    row_indices = np.arange(len(chunk))
                    cells = tree.cells_of(np.nan_to_num(standardise(chunk)))
                else:
                    row_indices, cells = tree.cells_near(
                        standardise(chunk), chunk["radius"].to_numpy()
                    )
                yield chunk.take(row_indices).append_column("cell", pa.array(cells))

        def search_tile(queries: pa.Table, donors: pa.Table) -> pa.Table:
            counts = donors["copies"].to_numpy()
            values = lists_to_matrix(donors["_values"], width)
            weighted_values = counts[:, None] * np.insert(values, 0, 1, axis=1)
            matches = _sum_nearest_donors(
                standardise(queries),
                queries["radius"].to_numpy(),
                standardise(donors),
                weighted_values,
                k,
            )
            query_indices, distances, counts = matches[:, :3].T
            columns = (
                queries["seeker"].take(np.int64(query_indices)),
                distances,
                np.int64(counts),
                matrix_to_lists(matches[:, 3:]),
            )
            return pa.table(columns, ["seeker", "distance", "copies", "sums"])

        routed_df = self._store(
            queries_df.mapInArrow(
                route_to_cells,
                extend(queries_df, cell="bigint(NULL)").schema.toNullable(),
            )
        )
        schema = "seeker bigint, distance double, copies bigint, sums array<double>"
        candidates_df = meet_in_tiles(
            (routed_df, self._donors),
            (ROWS_PER_TILE,) * 2,
            "cell",
            search_tile,
            schema,
            self._store,
        )
        cumulative_df = extend(
            candidates_df,
            reached="sum(copies) OVER (PARTITION BY seeker ORDER BY distance)",
        )
        radius = f"min(if(reached >= {k}, distance + {TIE}, double('inf'))) OVER (PARTITION BY seeker)"
        means = array(f"sum(sums[{i}]) / sum(copies)" for i in range(width))
        neighbours_df = extend(cumulative_df, radius=radius).filter(
            "distance <= radius"
        )
        return aggregate(
            neighbours_df,
            ["seeker"],
            means=means,
            radius="max(radius)",
            copies="sum(copies)",
        )


def _sum_nearest_donors(
    points: np.ndarray,
    radii: np.ndarray,
    donors: np.ndarray,
    weighted_values: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return one row per point and candidate distance: point index, distance and summed donor `weighted_values`.

    A third of all donors can tie, so ties are pre-aggregated within the tile instead of emitted individually.
    """
    results = [np.zeros((0, 2 + weighted_values.shape[1]))]
    for start in range(0, len(points) if len(donors) else 0, _ROWS_PER_SLICE):
        chunk = slice(start, start + _ROWS_PER_SLICE)
        # `fmax` turns the NaN of a missing coordinate into 0.
        squared_diffs = (
            np.fmax((x[:, None] - y) ** 2, 0) for x, y in zip(points[chunk].T, donors.T)
        )
        distances = np.sqrt(sum(squared_diffs))
        kth_distance = (
            np.partition(distances, k - 1)[:, k - 1] if len(donors) >= k else np.inf
        )
        point_indices, donor_indices = np.nonzero(
            distances <= np.minimum(kth_distance + TIE, radii[chunk])[:, None]
        )
        keys, group_ids = np.unique(
            start + point_indices + 1j * distances[point_indices, donor_indices],
            return_inverse=True,
        )
        sums = [
            np.bincount(group_ids, column[donor_indices], len(keys))
            for column in weighted_values.T
        ]
        results.append(np.column_stack([keys.real, keys.imag, *sums]))
    return np.vstack(results)
