import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabfit.llm.quality import QualityModel, fit_quality
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def junk(seed):
    """Generate low-quality text by inserting symbols between words."""
    return generate_text(seed, 80).replace(" ", [" | ", "$$$ ", "!! "][seed % 3])


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b\t", "é", "\n", "\r\n", " ", "<*>", "a b c d e ", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    threshold_text = f"a b c d e {' '.join(map(str, range(40)))} a b c d e"
    texts += [*ODD_TEXTS, generate_text(0, 100_000), threshold_text, threshold_text]
    docs = with_conflicting_columns(make_documents(spark, texts), "kept", "N_WORDS")
    rows = collect_sorted_by_id(QualityModel(np.zeros(8)).assess(docs, min_score=0))
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == list(
        map(counted, texts)
    )
    assert all(row.kept != row.base_failed for row in rows) and rows[-1].kept


def test_scores_equal_mean_multinomial_log_likelihood_ratio(spark):
    trusted = ["a b, a", "b a"]
    raw = ["a b, a", "b a", "$$ a", "$$ a", None]
    n_buckets = 1 << 20
    smoothing = 1e-6

    def count_ngrams(*texts):
        tokenised = [re.findall(r"\w+|[^\w\s]+", text or "") for text in texts]
        return Counter(
            ngram
            for tokens in tokenised
            for ngram in [*tokens, *zip(tokens, tokens[1:])]
        )

    def log_ratio(ngram):
        raw_prob = (count_ngrams(*raw)[ngram] + 1) / (
            count_ngrams(*raw).total() + n_buckets
        )
        prior = smoothing * n_buckets
        return math.log(
            (count_ngrams(*trusted)[ngram] + prior * raw_prob)
            / (count_ngrams(*trusted).total() + prior)
            / raw_prob
        )

    model = fit_quality(
        make_documents(spark, trusted), make_documents(spark, raw), n_buckets, smoothing
    )
    texts = ["a b", "$$ a a", "new"]
    expected = [
        np.mean(list(map(log_ratio, count_ngrams(text).elements()))) for text in texts
    ]
    assert model.scores(pa.array([*texts, ""])).tolist() == pytest.approx(
        [*expected, 0]
    )


def test_keeps_unseen_prose_of_any_length_and_rejects_corrupted_text(spark):
    clean_texts = [generate_text(seed, 300) for seed in range(400)]
    model = fit_quality(
        make_documents(spark, clean_texts[:300]),
        make_documents(spark, clean_texts + list(map(junk, range(90)))),
    )
    unseen_texts = [
        generate_text(f"new {n}", n, "north") for n in (15, 40, 400, 4000)
    ] + list(map(junk, range(900, 906)))
    assert [
        row.kept
        for row in collect_sorted_by_id(
            model.assess(make_documents(spark, unseen_texts))
        )
    ] == [True] * 4 + [False] * 6


def test_applies_only_heuristic_filters_without_trusted_text(spark):
    empty_df = make_documents(spark, [])
    assert fit_quality(empty_df, empty_df).assess(empty_df).count() == 0
    docs = make_documents(spark, [junk(1), None], doc_id=[None, 1])
    assert [
        row.kept
        for row in collect_sorted_by_id(fit_quality(empty_df, docs).assess(docs))
    ] == [True, False]
