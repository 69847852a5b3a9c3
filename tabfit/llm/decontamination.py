"""Detect benchmark contamination in a corpus, using one FM-index per shard of training text.

A shard is a few megabytes of whole documents, indexed by the task that reads them, so the search needs
no shuffle. The benchmark is partitioned into size-bounded blocks. A single block is sent in the task
closure; multiple blocks are written to shared storage and streamed against each shard's index.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tabfit.frames import aggregate, extend, project
from tabfit.functions.sql import number
from tabfit.llm.columns import set_aside
from tabfit.llm.fm_index import FMIndex
from tabfit.llm.storage import located
from tabfit.llm.texts import SLICE_BYTES, map_texts, replace_spans
from tabfit.llm.tokens import (
    ALPHANUMERIC,
    Tokens,
    continuation_bytes,
    expand_ranges,
    group_into_lists,
    merge_ranges,
    tokenise,
)
from tabfit.sources.scratch import stored

WINDOW_WORDS = 10
BLOCK_BYTES = 4 << 20

_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)
_MATCH_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, item_ids array<string>"
)
_SEPARATOR, _FIRST_WORD = 1, 2


class BenchmarkNgrams(NamedTuple):
    """The distinct n-grams in a block of benchmark items, with an inverted index from n-gram to items.

    N-gram `i` is `codes[starts[i]:starts[i] + lengths[i]]`. The indices of the items that contain it are
    `holders[first_holders[i]:first_holders[i + 1]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    first_holders: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> BenchmarkNgrams:
        tokens = tokenise(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        widths = np.minimum(tokens.counts(), window_words)
        item_idx, starts = expand_ranges(
            tokens.firsts[:-1], tokens.firsts[1:] - np.maximum(widths - 1, 0)
        )
        offsets = np.arange(window_words)
        codes = np.pad(tokens.codes, (0, window_words))[starts[:, None] + offsets]
        _, first_idx, ngram_ids = np.unique(
            np.where(offsets < widths[item_idx, None], codes, -1), True, True, axis=0
        )
        posting_offsets = np.searchsorted(
            np.sort(ngram_ids), np.arange(len(first_idx) + 1)
        )
        arrays = (
            starts[first_idx],
            widths[item_idx[first_idx]],
            item_idx[np.argsort(ngram_ids)],
            posting_offsets,
        )
        return cls(
            tokens.vocabulary,
            tokens.codes,
            *map(np.int32, arrays),
            items["item_id"].to_pylist(),
        )

    def find(self, index: FMIndex, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram id and position of every match in a shard. Skip n-grams with words not in the shard."""
        symbols = (
            pc.index_in(self.vocabulary, tokens.vocabulary)
            .fill_null(-1)
            .to_numpy()[self.codes]
        )
        missing_cumsum = np.append(0, np.cumsum(symbols < 0))
        candidates = np.flatnonzero(
            missing_cumsum[self.starts + self.lengths] == missing_cumsum[self.starts]
        )
        patterns = symbols.take(
            self.starts[candidates, None] + np.arange(self.lengths.max(initial=0)),
            mode="clip",
        )
        pattern_idx, positions = index.find(
            patterns + _FIRST_WORD, self.lengths[candidates]
        )
        return candidates[pattern_idx], positions

    def items(
        self, docs: np.ndarray, ngram_ids: np.ndarray
    ) -> Iterator[tuple[int, str | None]]:
        """Yield (document index, item id) pairs, given the document index and n-gram id of every match."""
        docs, ngram_ids = np.divmod(
            np.unique(docs * len(self.starts) + ngram_ids), len(self.starts)
        )
        pair_idx, posting_idx = expand_ranges(
            self.first_holders[ngram_ids], self.first_holders[ngram_ids + 1]
        )
        n_items = len(self.item_ids)
        for key in np.unique(
            docs[pair_idx] * n_items + self.holders[posting_idx]
        ).tolist():
            yield key // n_items, self.item_ids[key % n_items]


BlockReader = Callable[[], Iterable[BenchmarkNgrams]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str] | None = None,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find every occurrence in `docs` of a benchmark n-gram of `window_words` words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An item shorter
    than the window is a single n-gram. Each row of `docs`, including duplicates, produces one row with the
    `keep` columns (all by default) plus the following, which replace columns of the same name:

    - `n_words`, and `n_hit`, the number of words covered by a match. Null or empty text has no words.
    - `spans`, the merged runs of matched words: `start` and `end` in code points, `first_word` and `end_word`.
    - `item_ids`, the `item_id`s of the matched items, as sorted strings.

    Items without words are ignored, duplicates count once, and items without an id match but are not listed.
    An empty benchmark matches nothing, and an empty corpus returns an empty DataFrame. Texts are never
    truncated. The corpus is read and indexed once. A benchmark block exceeds `block_bytes` by at most one
    item; every shard is searched for every block, so use larger shards when there are many blocks.
    """
    search = partial(
        _search_shard, _partition_benchmark(benchmark, window_words, block_bytes)
    )
    return map_texts(docs, search, _MATCH_SCHEMA, keep, slice_bytes=shard_bytes)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, max_hit_share: float = 0.0
) -> DataFrame:
    """Drop documents whose fraction of matched words exceeds `max_hit_share`; remove matched spans from the rest.

    By default any match drops a document, since a quoted question tends to have its answer nearby. Clean
    rows are preserved, including null, empty and duplicate ones, and only `text` is ever modified.
    """
    aliased_docs, restore = set_aside(docs, "text")
    filtered_docs = find_contamination(aliased_docs, benchmark).filter(
        f"n_hit <= {number(max_hit_share)} * n_words"
    )
    return restore(replace_spans(filtered_docs) if max_hit_share else filtered_docs)


def _partition_benchmark(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> BlockReader:
    """Hash-partition the items, raising the block count until each block fits. Return a reader to call in tasks."""
    items = project(
        benchmark, item_id="string(item_id)", text="coalesce(text, '')"
    ).distinct()
    size_expr = "octet_length(concat_ws(' ', item_id, text)) + 16"
    n_blocks = 1
    while True:
        bucketed_items = extend(
            items, block=f"pmod(xxhash64(item_id, text), {n_blocks})"
        )
        block_sizes = aggregate(
            bucketed_items, ["block"], size=f"sum({size_expr}) - max({size_expr})"
        )
        max_size = aggregate(block_sizes, largest="coalesce(max(size), 0)").first()[
            "largest"
        ]
        if max_size <= block_bytes:
            break
        n_blocks = n_blocks * max_size // block_bytes + 1
    if n_blocks == 1:
        return partial(iter, [BenchmarkNgrams.of(items.toArrow(), window_words)])

    def serialise(block: pa.Table) -> pa.Table:
        return pa.table(
            {"phrases": [pickle.dumps(tuple(BenchmarkNgrams.of(block, window_words)))]}
        )

    return partial(
        _read_blocks,
        stored(
            bucketed_items.groupBy("block").applyInArrow(serialise, "phrases binary")
        ).inputFiles(),
    )


def _read_blocks(uris: Sequence[str]) -> Iterator[BenchmarkNgrams]:
    for filesystem, path in map(located, map(unquote, uris)):
        with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
            for block in parquet_file.iter_batches(batch_size=1, use_threads=False):
                yield BenchmarkNgrams(*pickle.loads(block["phrases"][0].as_buffer()))


def _search_shard(blocks: BlockReader, texts: pa.Array) -> tuple:
    """Index one shard, search it for the n-grams of every block, and merge the matches."""
    tokens = tokenise(texts, ALPHANUMERIC, lower=True)
    index = FMIndex(
        np.insert(tokens.codes + _FIRST_WORD, tokens.firsts[1:], _SEPARATOR)
    )
    doc_offsets = tokens.firsts + np.arange(len(texts) + 1)

    (starts, ends), item_ids_by_doc = np.zeros((2, 0), np.int64), [
        [] for _ in range(len(texts))
    ]
    for ngrams in blocks():
        ngram_ids, positions = ngrams.find(index, tokens)
        for doc, item_id in ngrams.items(
            np.searchsorted(doc_offsets, positions, "right") - 1, ngram_ids
        ):
            item_ids_by_doc[doc].append(item_id)
        starts, ends = merge_ranges(
            np.append(starts, positions),
            np.append(ends, positions + ngrams.lengths[ngram_ids]),
        )
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    hit_counts = np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64)
    spans = group_into_lists(
        _to_document_spans(tokens, doc_idx, starts - doc_idx, ends - doc_idx),
        doc_idx,
        len(texts),
    )
    return (
        tokens.counts(),
        hit_counts,
        spans,
        [sorted(set(ids) - {None}) for ids in item_ids_by_doc],
    )


def _to_document_spans(
    tokens: Tokens, docs: np.ndarray, word_starts: np.ndarray, word_ends: np.ndarray
) -> pa.Array:
    """Convert shard-level word ranges to document-relative code point and word offsets."""
    byte_offsets = np.stack(
        [tokens.offsets[docs], tokens.starts[word_starts], tokens.ends[word_ends - 1]]
    )
    doc_start, start, end = byte_offsets - np.searchsorted(
        continuation_bytes(tokens.data), byte_offsets
    )
    fields = [
        start - doc_start,
        end - doc_start,
        word_starts - tokens.firsts[docs],
        word_ends - tokens.firsts[docs],
    ]
    return pa.StructArray.from_arrays(
        fields, ["start", "end", "first_word", "end_word"]
    )
