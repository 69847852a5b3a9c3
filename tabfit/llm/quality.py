"""Quality filtering by the likelihood ratio of hashed n-grams (Xie, Santurkar, Ma and Liang, 2023).

One multinomial models trusted text and another the raw corpus. A document's score is the mean log ratio
between the two over its unigrams and bigrams of words and punctuation. Length and repetition metrics
are computed in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabfit.frames import aggregate, collect_to_pandas
from tabfit.llm.texts import map_texts
from tabfit.llm.tokens import (
    NON_WHITESPACE,
    GOLDEN_RATIO_64,
    LINES,
    WORDS_AND_PUNCTUATION,
    Tokens,
    continuation_bytes,
    tokenise,
)

BUCKETS = 1 << 13
MIN_SCORE = -0.15
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

_QUALITY_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, score double"
)


@dataclass(frozen=True)
class QualityModel:
    """The log ratio of each hash bucket's probability in trusted text to that in the raw corpus."""

    log_ratios: np.ndarray

    def assess(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the `keep` columns (all by default) plus the following, overwriting columns of the same name:

        - `n_words`, `word_chars`, `n_symbols`: counts of words (split on ASCII whitespace), their code points and symbols.
        - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
        - `n_repeat_words`: the number of words covered by 5-grams that occur more than once in the text.
        - `base_failed`: true if the text has fewer than ten words or more than 20% of them are repeats.
        - `score` and `kept`: `kept` is true if `base_failed` is false and `score >= min_score`.

        Texts are never truncated, and identical texts get identical results. A null or empty text gets 0 for
        every count and the score, and fails. Empty input returns an empty DataFrame.
        """

        def compute_metrics(texts: pa.Array) -> tuple:
            words = tokenise(texts, NON_WHITESPACE)
            n_words = words.counts()
            n_repeats = _count_repeated_words(words)
            scores = self.scores(texts)
            failed = (n_words < MIN_WORDS) | (
                100 * n_repeats > MAX_REPEAT_PERCENT * n_words
            )
            counts = (
                n_words,
                _count_word_characters(words),
                _count_symbols(words),
                _count_duplicate_lines(texts, words),
                n_repeats,
            )
            return *counts, failed, ~failed & (scores >= min_score), scores

        return map_texts(docs, compute_metrics, _QUALITY_SCHEMA, keep)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log ratio of each text's n-grams."""
        text_ids, buckets = _hash_ngrams(texts, len(self.log_ratios))
        sums = np.bincount(text_ids, self.log_ratios[buckets], len(texts))
        return sums / np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)


def fit_quality(
    trusted: DataFrame, raw: DataFrame, buckets: int = BUCKETS, smoothing: float = 10.0
) -> QualityModel:
    """Fit a quality model on the n-gram counts of both tables' `text` columns, without deduplicating rows.

    The trusted counts are smoothed with an average of `smoothing` pseudocounts per bucket, following the raw
    distribution. Scores therefore shrink towards 0 when trusted text is scarce, and are 0 when there is none.
    """
    trusted_counts, raw_counts = (
        _bucket_counts(docs, buckets) for docs in (trusted, raw)
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed = trusted_counts + smoothing * buckets * raw_probs
    return QualityModel(np.log(smoothed / smoothed.sum() / raw_probs))


def _bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_ngrams(texts: pa.Array) -> tuple:
        counts = np.bincount(_hash_ngrams(texts, buckets)[1], minlength=buckets)
        return np.flatnonzero(counts), counts[counts > 0]

    totals = collect_to_pandas(
        aggregate(
            map_texts(docs, count_ngrams, "bucket bigint, n bigint", keep=()),
            ["bucket"],
            n="sum(n)",
        )
    )
    return np.bincount(totals["bucket"], totals["n"], buckets)


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    tokens = tokenise(texts, WORDS_AND_PUNCTUATION)
    text_ids, ((unigrams, _), (bigrams, is_complete)) = tokens.owners(), tokens.windows(
        1, 2
    )
    high_bits = np.concatenate([unigrams, bigrams[is_complete]]) >> np.uint64(32)
    return (
        np.concatenate([text_ids, text_ids[is_complete]]),
        high_bits.view(np.int64) * buckets >> 32,
    )


def _count_word_characters(words: Tokens) -> np.ndarray:
    word_bytes = np.bincount(
        words.owners(), words.ends - words.starts, len(words.counts())
    ).astype(np.int64)
    return word_bytes - np.diff(
        np.searchsorted(continuation_bytes(words.data), words.offsets)
    )


def _count_symbols(words: Tokens) -> np.ndarray:
    is_symbol = np.frombuffer(
        words.data.translate(bytes(byte in SYMBOLS for byte in range(256))), bool
    )
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol), words.offsets))


def _count_duplicate_lines(texts: pa.Array, words: Tokens) -> np.ndarray:
    lines = tokenise(texts, LINES)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    keys = np.sort((lines.owners() << 32 | lines.codes)[has_words])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Tokens) -> np.ndarray:
    text_ids, ((hashes, is_complete),) = words.owners(), words.windows(REPEAT_WINDOW)
    keys = hashes + text_ids.view(np.uint64) * GOLDEN_RATIO_64
    sorted_keys = np.sort(keys[is_complete])
    duplicates = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    if not len(duplicates):
        return np.zeros(len(words.counts()), np.int64)
    starts = np.flatnonzero(
        is_complete
        & (duplicates.take(np.searchsorted(duplicates, keys), mode="clip") == keys)
    )
    covered = np.minimum(np.diff(starts, append=len(keys)), REPEAT_WINDOW)
    return np.bincount(text_ids[starts], covered, len(words.counts())).astype(np.int64)
