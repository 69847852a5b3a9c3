import hashlib
import random
from collections import Counter
from itertools import product

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabfit.llm import doubling, jobs, sql, window_counts
from tabfit.llm.passages import Passages
from tabfit.llm.substring_dedup import drop_repeated_passages
from tabfit.llm.tokens import GOLDEN_RATIO_64
from tabfit.llm.window_counts import PRECEDED, REPEATED, OccurrenceGroups
from tabfit.operators import partitioning
from tests.compare import assert_same
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_multiset,
    collect_sorted_by_id,
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def tokenize(text):
    return tuple((text or "").encode().split())


def word_ngrams(text, length):
    words = tokenize(text)
    return [words[i : i + length] for i in range(len(words) - length + 1)]


def brute_force_dedup(ids, texts, length):
    """Yield each text's words after removing n-grams that also occur in a document with a lower ID."""
    min_doc_ids = {}
    for doc_id, text in sorted(
        (pair for pair in zip(ids, texts) if pair[0] is not None),
        key=lambda pair: -pair[0],
    ):
        min_doc_ids |= dict.fromkeys(word_ngrams(text, length), doc_id)
    for doc_id, text in zip(ids, texts):
        starts = [
            i
            for i, ngram in enumerate(word_ngrams(text, length))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        yield tuple(word for i, word in enumerate(tokenize(text)) if i not in removed)


def longest_repeats(texts, length):
    longest = [0] * len(texts)
    while counts := Counter(
        ngram for text in texts for ngram in word_ngrams(text, length)
    ):
        repeated = [
            any(counts[ngram] > 1 for ngram in word_ngrams(text, length))
            for text in texts
        ]
        longest, length = [
            length if has_repeat else prev
            for has_repeat, prev in zip(repeated, longest)
        ], 2 * length
    return longest


def assert_matches_brute_force(spark, ids, texts, length, **options):
    rows = drop_repeated_passages(
        make_documents(spark, texts, doc_id=ids), length, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, tokenize(row.text), row.longest_repeat)
        for row in rows
    )
    word_counts = [len(tokenize(text)) for text in texts]
    assert actual == Counter(
        zip(
            ids,
            word_counts,
            brute_force_dedup(ids, texts, length),
            longest_repeats(texts, length),
        )
    )
    for row in rows:
        assert (
            row.n_removed
            == row.n_words - len(tokenize(row.text))
            == sum(end - start for start, end in row.removed)
        )


def test_removed_words_and_longest_repeats_match_brute_force(spark):
    base = generate_text("base", 120, "west")
    passage = generate_text("passage", 13)
    short_passage = generate_text("twelve", 12, "south")
    prefix = " ".join(passage.split()[:10])
    suffix = " ".join(passage.split()[3:])
    texts = [
        *ODD_TEXTS * 2,
        base,
        replace_random_words(base, 0, 3),
        base.upper(),
        base.replace(" ", "\n\t"),
        f"{prefix} | {suffix}",
    ]
    texts += [
        f"{generate_text(seed, seed)} {passage if seed % 2 else short_passage} {seed}"
        for seed in range(20)
    ] + [passage] * 30
    ids = random.Random(0).sample(range(-50, 50), len(texts))
    assert_matches_brute_force(
        spark,
        [*ids, None, None, 70, 70, 70],
        [*texts, base, "x", base, base, passage],
        13,
    )


@pytest.mark.parametrize("length, first_words", [(1, 4), (7, 2)])
def test_finds_random_repeats_across_small_blocks_buckets_and_relays(
    spark, monkeypatch, length, first_words
):
    monkeypatch.setattr(doubling, "WINDOWS_PER_BUCKET", 200)
    monkeypatch.setattr(window_counts, "MAX_ASKERS", 4)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(length)
    texts = [
        " ".join(
            rng.choices(["a", "b", "é", str(i)], [9, 9, 9, 1], k=rng.randrange(40))
        )
        for i in range(60)
    ]
    assert_matches_brute_force(
        spark,
        rng.sample(range(60), 60),
        texts,
        length,
        first_words=first_words,
        block_bytes=150,
    )


def test_each_level_searches_only_repeats_from_previous_level(spark, monkeypatch):
    def spy_answer(queries, num_requesters, key_type):
        key_counts.append(
            queries.selectExpr("sum(octet_length(keys))").first()[0]
            // key_type().itemsize
        )
        return original_answer(queries, num_requesters, key_type)

    key_counts = []
    original_answer = window_counts.answer
    monkeypatch.setattr(window_counts, "answer", spy_answer)
    texts = [
        " ".join(map(str, [*range(start, start + 100), *range(30)]))
        for start in (1000, 2000)
    ]
    runs = doubling.find_repeated_runs(
        make_documents(spark, texts), 13, block_bytes=1
    ).drop("row_key")
    assert key_counts == [2 * (130 - 3), 2 * (30 - 7), 2 * (30 - 12), 2 * (30 - 25)]
    assert collect_multiset(runs) == {
        (100, 130, False, 13): 2,
        (100, 130, True, 13): 1,
        (100, 130, False, 26): 2,
    }


def round_trip_passages(texts):
    metadata = {
        "row_key": list(map(str, range(len(texts)))),
        "holder": range(len(texts)),
        "first_word": [0] * len(texts),
    }
    return Passages.opened(
        pa.scalar(Passages.of(pa.record_batch(metadata | {"text": texts})).closed())
    )


def test_distinguishes_keys_that_differ_only_in_low_bits():
    keys = np.array([2**63 + 1, 2**63, 7, 2**63 + 1, 2**63 + 2, 2**63], np.uint64)
    flags = OccurrenceGroups.of(keys, np.array([5, 1, 0, 2, 9, 1]), bucket=3).settled()
    assert flags.tolist() == [REPEATED | PRECEDED, REPEATED, 0, REPEATED, 0, REPEATED]


def test_bucket_merges_key_group_split_by_routing_collision():
    groups = OccurrenceGroups.routed(
        np.array([8, 9, 8], np.uint64),
        np.array([2, 0, 1]),
        np.zeros(3, np.uint64),
        buckets=4,
    )
    assert groups.keys.tolist() == [8, 9, 8]
    responses = pa.table(
        {
            "bucket": [0],
            "flags": [
                OccurrenceGroups.of(groups.keys, groups.holders, 0).settled().tobytes()
            ],
        }
    )
    assert groups.settled(responses).tolist() == [REPEATED | PRECEDED, 0, REPEATED]


@pytest.mark.parametrize("words, length", [("ab", 13), ("abcd", 8), ("abcdefgh", 4)])
def test_window_hashes_do_not_collide_on_small_vocabularies(words, length):
    passages = round_trip_passages(list(map(" ".join, product(words, repeat=length))))
    hashes = passages.window_hashes(length, GOLDEN_RATIO_64)[
        passages.window_starts(length)
    ]
    assert len(np.unique(hashes)) == len(words) ** length


def test_slicing_passages_preserves_positions_and_hashes_and_prunes_vocabulary():
    original = round_trip_passages(["a b c d", "", "x c d e"])
    sliced = Passages.opened(
        pa.scalar(original.cut(np.array([2, 5]), np.array([4, 8])).closed())
    )
    assert sliced.places.to_pydict() == {
        "row_key": ["0", "2"],
        "holder": [0, 2],
        "first_word": [2, 1],
    }
    assert len(sliced.vocabulary) == 3
    hashes = sliced.window_hashes(2, GOLDEN_RATIO_64)[sliced.window_starts(2)]
    assert (
        hashes.tolist()
        == original.window_hashes(2, GOLDEN_RATIO_64)[[2, 2, 6]].tolist()
    )


def test_dedup_of_long_text_preserves_whitespace_and_other_columns(spark):
    long_text = "\n".join(map(str, range(200_000)))
    passage = generate_text("passage", 40, "west")
    texts = [passage, f"{long_text}\t{passage}  end\n", None, ""]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "removed", "row_key", "has_text"
    )
    deduped = drop_repeated_passages(docs, max_words=13)
    assert [
        (row.text, row.removed, row.longest_repeat)
        for row in collect_sorted_by_id(deduped)
    ] == [
        (passage, [], 13),
        (f"{long_text}\t  end\n", [(200_000, 200_040)], 13),
        (None, [], 0),
        ("", [], 0),
    ]
    output_columns = ("text", "n_words", "n_removed", "removed", "longest_repeat")
    assert collect_multiset(deduped.drop(*output_columns)) == collect_multiset(
        docs.drop(*output_columns)
    )
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_report_matches_reference_sql_and_brute_force(spark, given_tables):
    data_dir = given_tables / "sf0.001"
    docs = pd.read_parquet(data_dir / "documents.parquet")
    report = jobs.repeated_passage_report(spark, str(data_dir)).toPandas()
    expected = (
        duckdb.connect()
        .register("documents", docs)
        .sql(sql.get_job_sql("repeated_passage_report"))
        .df()
    )
    assert_same(report.drop(columns="longest_repeat"), expected, ["doc_id"])
    digests = [
        hashlib.sha256(b" ".join(words)).hexdigest()
        for words in brute_force_dedup(docs["doc_id"], docs["text"], 13)
    ]
    assert_same(
        report,
        {"doc_id": docs["doc_id"], "kept_sha256": digests},
        ["doc_id"],
        all_columns=False,
    )
