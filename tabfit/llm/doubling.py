"""Find repeated word sequences by doubling the window length (based on Karp, Miller and Rosenberg, 1972).

A window can only be repeated if all shorter windows inside it are. Each iteration therefore keeps only the
passages covered by repeated windows, and the next searches those for windows twice as long, until none remain.
Passages are held as token ids in compressed blocks of whole documents, materialised after every iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabfit.frames import aggregate, extend, project
from tabfit.llm import window_counts
from tabfit.llm.columns import ROW_KEY
from tabfit.llm.passages import Passages
from tabfit.llm.texts import (
    SLICE_BYTES,
    SMALL_BATCH_CONF,
    VALID_TEXT,
    iter_slice_bounds,
)
from tabfit.llm.tokens import GOLDEN_RATIO_64
from tabfit.llm.window_counts import (
    PRECEDED,
    REQUEST_SCHEMA,
    REPEATED,
    OccurrenceGroups,
)
from tabfit.session import default_settings
from tabfit.sources.scratch import Store, stored, successive_tables

INITIAL_WINDOW_WORDS = 4
WINDOWS_PER_BUCKET = 1 << 20

# Each iteration's output is materialised, so its shuffle files can be deleted immediately instead of accumulating.
_SETTINGS = {
    **SMALL_BATCH_CONF,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_RUN_SCHEMA = "row_key string, first_word bigint, end_word bigint, preceded boolean"
_BLOCK_SCHEMA = f"block bigint, candidates bigint, passages binary, runs array<struct<{_RUN_SCHEMA}>>"
# Two odd multipliers give two independent hashes: one selects a window's bucket, the other is its key in that bucket.
_MULTIPLIERS = (GOLDEN_RATIO_64, GOLDEN_RATIO_64 >> np.uint64(2))


def find_repeated_runs(
    docs: DataFrame,
    min_words: int,
    max_words: int | None = None,
    first_words: int = INITIAL_WINDOW_WORDS,
    block_bytes: int = SLICE_BYTES,
    store: Store = stored,
) -> DataFrame:
    """Find runs of repeated windows of length `min_words`, twice that, and so on, up to `max_words` if set.

    Lengths double from `first_words`, with one step shortened to reach `min_words` exactly. Returns the
    `row_key`, `window_words`, `first_word` and exclusive `end_word` of each run. At `min_words`, runs of
    windows that also occur under a smaller `doc_id` are returned as additional rows, flagged as `preceded`.
    """
    if min(min_words, first_words) < 1 or (
        max_words is not None and max_words < min_words
    ):
        raise ValueError(
            "windows need at least one word, and max_words cannot be below min_words"
        )
    spark = docs.sparkSession
    length = min(first_words, min_words)
    runs = spark.createDataFrame([], f"{_RUN_SCHEMA}, window_words bigint").limit(0)
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))
    with default_settings(spark, _SETTINGS), successive_tables(spark) as checkpoint:
        blocks = checkpoint(_build_initial_blocks(docs, length, block_bytes, schema))
        while max_words is None or length <= max_words:
            blocks = blocks.where("candidates > 0").drop("runs")
            n_blocks, n_candidates = aggregate(
                blocks, askers="count(*)", candidates="sum(candidates)"
            ).first()
            if not n_blocks:
                break
            next_length = (
                min(2 * length, min_words) if length < min_words else 2 * length
            )
            step = _DoublingStep(
                length,
                next_length,
                min_words,
                -(-n_candidates // WINDOWS_PER_BUCKET),
                schema,
            )
            blocks = checkpoint(step.searched(blocks, n_blocks))
            if length >= min_words:
                runs = runs.union(
                    store(
                        extend(
                            blocks.selectExpr("inline(runs)"), window_words=f"{length}L"
                        )
                    )
                )
            length = next_length
    return runs


@dataclass(frozen=True)
class _DoublingStep:
    """One iteration: find repeated windows of `length` and prune blocks to candidates for the next length, `longer`."""

    length: int
    longer: int
    min_words: int
    buckets: int
    schema: pa.Schema

    @property
    def key_type(self) -> type:
        """The hash key dtype. Below `min_words`, a collision only adds a false candidate, so 32 bits are enough."""
        return np.uint32 if self.length < self.min_words else np.uint64

    def searched(self, blocks: DataFrame, askers: int) -> DataFrame:
        responses = window_counts.answer(
            blocks.mapInArrow(self._ask, REQUEST_SCHEMA), askers, self.key_type
        )
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("asker"))
        return cogrouped.applyInArrow(
            lambda block, flags: self._cut(block, flags), _BLOCK_SCHEMA
        )

    def _ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, serialised in zip(
                batch["block"].to_pylist(), batch["passages"]
            ):
                _, groups = self._windows(Passages.opened(serialised))
                yield from groups.questions(block_id).to_batches()

    def _cut(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        passages = Passages.opened(block["passages"][0])
        starts, groups = self._windows(passages)
        flags = groups.settled(responses)
        repeated, preceded = (
            passages.runs(starts[flags & flag > 0], self.length)
            for flag in (REPEATED, PRECEDED)
        )

        runs = []
        if self.length >= self.min_words:
            run_table = passages.placed(*np.hstack([repeated, preceded])).drop_columns(
                "holder"
            )
            runs = run_table.append_column(
                "preceded", [np.arange(len(run_table)) >= len(repeated[0])]
            ).to_pylist()

        remaining = passages.cut(
            *np.compress(repeated[1] - repeated[0] >= self.longer, repeated, axis=1)
        )
        n_candidates = remaining.window_counts(self.longer).sum()
        return pa.table(
            [block["block"], [n_candidates], [remaining.closed()], [runs]],
            schema=self.schema,
        )

    def _windows(self, passages: Passages) -> tuple[np.ndarray, OccurrenceGroups]:
        """Return each window's start offset and the window occurrences grouped by hash."""
        starts = passages.window_starts(self.length)
        bucket_hashes, keys = (
            passages.window_hashes(self.length, multiplier).take(starts)
            for multiplier in _MULTIPLIERS
        )
        windows_per_passage = (
            passages.window_counts(self.length) if self.length == self.min_words else 0
        )
        doc_ids = passages.places["holder"].to_numpy().repeat(windows_per_passage)
        return starts, OccurrenceGroups.routed(
            keys.astype(self.key_type, copy=False), doc_ids, bucket_hashes, self.buckets
        )


def _build_initial_blocks(
    docs: DataFrame, length: int, block_bytes: int, schema: pa.Schema
) -> DataFrame:
    """Build blocks with one passage per document. A null id becomes the maximum int64, so it never precedes another."""
    doc_id_expr = f"coalesce(bigint(doc_id), {np.iinfo(np.int64).max}L)"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for start, stop in iter_slice_bounds(batch["text"], block_bytes):
                passages = Passages.of(batch[start:stop])
                n_candidates = passages.window_counts(length).sum()
                yield pa.record_batch(
                    [[next(block_ids)], [n_candidates], [passages.closed()], [[]]],
                    schema=schema,
                )

    return project(
        docs, row_key=ROW_KEY, holder=doc_id_expr, first_word="0L", text=VALID_TEXT
    ).mapInArrow(pack, _BLOCK_SCHEMA)
