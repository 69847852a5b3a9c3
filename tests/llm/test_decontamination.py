import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabfit.llm.decontamination import decontaminate, find_contamination
from tabfit.llm.fm_index import FMIndex, WaveletTree, suffix_array
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_multiset,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

SYMBOLS = st.lists(st.integers(1, 3), max_size=200)
ITEM = generate_text("item", 25, "west")
OTHER = generate_text("other", 12, "south")
ITEMS = [(2, ITEM), (10, OTHER), (10, OTHER), (11, f"{OTHER} more"), (3, "Short ONE")]
ITEMS += [(None, "no id"), (4, None), (5, "?")]
fast_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def make_benchmark(spark, items=ITEMS):
    return spark.createDataFrame(items, "item_id bigint, text string")


def tokenize(text):
    return [
        word.encode().lower()
        for word in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")
    ]


def brute_force_scan(text, items=ITEMS):
    """Return the word count, matched word positions and matched item IDs from an exhaustive n-gram scan."""
    tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        n = min(len(tokenize(item)), 10)
        ngrams = {
            tuple(tokenize(item)[i : i + n]) for i in range(len(tokenize(item)) - n + 1)
        } - {()}
        for i in range(len(tokens)):
            if tuple(tokens[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return len(tokens), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@fast_settings
@given(SYMBOLS, st.integers(1, 4))
def test_suffix_array_is_sorted_including_periodic_text(symbols, repeats):
    text = [*symbols * repeats, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@fast_settings
@given(st.lists(st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_tree_access_and_rank(symbols):
    tree = WaveletTree(np.array(symbols))
    positions = np.arange(len(symbols))
    expected_ranks = [symbols[:i].count(symbol) for i, symbol in enumerate(symbols)]
    assert [array.tolist() for array in tree.access(positions)] == [
        symbols,
        expected_ranks,
    ]
    assert tree.rank(np.array(symbols), positions * 0 + len(symbols)).tolist() == list(
        map(symbols.count, symbols)
    )


@fast_settings
@given(
    SYMBOLS,
    st.lists(st.lists(st.integers(0, 4), min_size=1, max_size=5), min_size=1),
    st.integers(1, 20),
)
def test_fm_index_finds_all_occurrences(symbols, patterns, sample_rate):
    padded = np.array([pattern + [9] * (5 - len(pattern)) for pattern in patterns])
    matches = FMIndex(np.array(symbols), sample_rate).find(
        padded, np.array(list(map(len, patterns)))
    )
    assert sorted(zip(*matches)) == [
        (pattern_idx, start)
        for pattern_idx, pattern in enumerate(patterns)
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 300, "block_bytes": 200}])
def test_hits_match_brute_force_across_shard_and_block_sizes(spark, limits):
    prefix = " ".join(ITEM.split()[:9])
    continuation = " ".join(ITEM.split()[9:14])
    texts = [
        *ODD_TEXTS,
        ITEM,
        prefix,
        continuation,
        f"é {OTHER.upper()}, {ITEM.replace(' ', '-')}!",
        "no ID; short one",
        ITEM,
    ]
    texts.append(f"{generate_text(0, 60_000)} {OTHER}")
    rows = collect_sorted_by_id(
        find_contamination(
            make_documents(spark, texts), make_benchmark(spark), **limits
        )
    )
    for row, text in zip(rows, texts, strict=True):
        hit_positions = [
            i for span in row.spans for i in range(span.first_word, span.end_word)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_scan(
            text
        ) and row.n_hit == len(hit_positions)
        for span in row.spans:
            assert (
                tokenize(text[span.start : span.end])
                == tokenize(text)[span.first_word : span.end_word]
            )
    assert [len(row.spans) for row in rows[-7:]] == [1, 0, 0, 1, 1, 1, 1]


def test_multi_block_benchmark_matches_all_duplicates_in_single_corpus_scan(spark):
    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    texts = [*ODD_TEXTS, *[f"{ITEM} short one {OTHER}"] * 12]
    rows_scanned = spark.sparkContext.accumulator(0)
    docs = with_conflicting_columns(
        make_documents(spark, texts, doc_id=[None, 1] * 10), "digest", "_salt"
    ).drop("odd.name")
    multi_block_df = find_contamination(
        docs.mapInArrow(count_rows, docs.schema), make_benchmark(spark), block_bytes=100
    )
    assert collect_multiset(
        multi_block_df.selectExpr("to_json(struct(*))")
    ) == collect_multiset(
        find_contamination(docs, make_benchmark(spark)).selectExpr("to_json(struct(*))")
    )
    assert rows_scanned.value == len(texts)


def test_preserves_clean_rows_and_removes_contaminated_rows_or_spans(spark):
    texts = [None, "", "clean", "clean", f"Sé {OTHER}. {generate_text(1, 20)}", ITEM]
    docs = with_conflicting_columns(
        make_documents(spark, texts, doc_id=[None, 1, 2, 2, 4, 5]),
        "spans",
        "n_hit",
        "item_ids",
    )
    assert collect_multiset(
        decontaminate(docs, make_benchmark(spark))
    ) == collect_multiset(docs.filter("doc_id IS NULL OR doc_id < 4"))
    cleaned_df = decontaminate(docs, make_benchmark(spark), max_hit_share=0.5)
    assert cleaned_df.columns == docs.columns
    assert [row.text for row in collect_sorted_by_id(cleaned_df)] == [
        *texts[:4],
        f"Sé . {generate_text(1, 20)}",
    ]


def test_empty_corpus_or_benchmark_has_no_hits(spark):
    assert (
        find_contamination(make_documents(spark, []), make_benchmark(spark)).count()
        == 0
    )
    result = find_contamination(
        make_documents(spark, [ITEM, None]), make_benchmark(spark, []), keep=["doc_id"]
    )
    assert list(map(tuple, collect_sorted_by_id(result))) == [
        (0, 25, 0, [], []),
        (1, 0, 0, [], []),
    ]
