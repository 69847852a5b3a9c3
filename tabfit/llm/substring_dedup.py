"""Exact substring deduplication across documents (Lee et al., 2022), using window-length doubling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabfit.frames import aggregate, extend
from tabfit.llm.columns import ROW_KEY, set_aside
from tabfit.llm.doubling import INITIAL_WINDOW_WORDS, find_repeated_runs
from tabfit.llm.texts import SLICE_BYTES, map_texts
from tabfit.llm.tokens import NON_WHITESPACE, group_into_lists, merge_ranges, tokenise
from tabfit.operators.partitioning import join_lookup
from tabfit.sources.scratch import scratch_tables, stored

MIN_WORDS = 13

_DEDUP_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<first_word: bigint, end_word: bigint>>"


def drop_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_words: int | None = None,
    first_words: int = INITIAL_WINDOW_WORDS,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Remove every window of `min_words` words that also occurs in a document with a smaller integer `doc_id`.

    Words are split on ASCII whitespace and matched exactly. Windows are compared by hash on the original input,
    with an error rate of 1 in 10^13 regardless of corpus size. All rows are retained and the remaining `text` is
    unchanged. The following columns are added, replacing any existing columns with the same names:

    - `n_words` (before deduplication) and `n_removed`.
    - `removed`: the merged ranges of removed words, each with a `first_word` and an exclusive `end_word`.
    - `longest_repeat`: the largest window size (`min_words`, twice that, and so on) at which part of the text
      is duplicated anywhere, or 0. Useful for distinguishing boilerplate from copied documents. `max_words`
      caps this search and has no other effect.

    Null and empty texts have no words and pass through unchanged; long texts are searched in full. Rows that
    share an id are not deduplicated against each other, so duplicate rows get identical results. Rows with a
    null id neither lose words nor cause removals from other rows. Empty input returns an empty DataFrame.
    """
    input_df, restore = set_aside(docs, "doc_id", "text")
    with scratch_tables(docs.sparkSession) as store:
        runs_df = find_repeated_runs(
            input_df, min_words, max_words, first_words, block_bytes, store
        )
        removed_expr = "collect_set(if(preceded, struct(first_word, end_word), NULL))"
        repeats_df = stored(
            aggregate(
                runs_df,
                ["row_key"],
                longest_repeat="max(window_words)",
                removed=removed_expr,
            )
        )
    annotated_df = extend(
        join_lookup(
            extend(input_df, row_key=ROW_KEY), repeats_df, "row_key", "left"
        ).drop("row_key"),
        longest_repeat="coalesce(longest_repeat, 0)",
        removed="if(doc_id IS NULL OR removed IS NULL, array(), removed)",
        has_text="text IS NOT NULL",
    )
    deduped_df = extend(
        map_texts(annotated_df, _remove_word_ranges, _DEDUP_SCHEMA, using=["removed"]),
        text="if(has_text, text, NULL)",
    )
    return restore(deduped_df, "n_words", "n_removed", "removed", "longest_repeat")


def _remove_word_ranges(texts: pa.Array, removed: pa.Array) -> tuple:
    words = tokenise(texts, NON_WHITESPACE)
    ranges = removed.flatten()
    # Leave a one-position gap after each text so that ranges from adjacent texts are not merged.
    doc_offsets = words.firsts + np.arange(len(texts) + 1)
    shift = np.repeat(doc_offsets[:-1], pc.list_value_length(removed).to_numpy())
    starts, ends = merge_ranges(
        *(bound.to_numpy() + shift for bound in ranges.flatten())
    )
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1

    # Retained segments start at a text's start or after a removed range, and end at the next range or the text's end.
    byte_starts = np.sort(np.append(words.offsets[:-1], words.ends[ends - doc_idx - 1]))
    byte_ends = np.sort(
        np.append(words.offsets[1:] - 1, words.starts[starts - doc_idx])
    )
    segments = pa.array(
        [words.data[start:end] for start, end in zip(byte_starts, byte_ends)],
        pa.string(),
    )
    deduped = pc.binary_join(
        group_into_lists(
            segments,
            np.searchsorted(words.offsets, byte_starts, "right") - 1,
            len(texts),
        ),
        "",
    )
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets[doc_idx], ends - doc_offsets[doc_idx]],
        ["first_word", "end_word"],
    )
    n_removed = np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64)
    return (
        deduped,
        words.counts(),
        n_removed,
        group_into_lists(spans, doc_idx, len(texts)),
    )
