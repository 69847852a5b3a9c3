"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's reference text. The phrase
count times the bits needed to encode an offset into that reference estimates the cross-entropy, and the
language with the lowest estimate is predicted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabfit.frames import aggregate, extend, project
from tabfit.llm.suffix_automaton import Lanes, build_automaton, count_phrases
from tabfit.llm.texts import map_texts
from tabfit.llm.tokens import joined
from tabfit.operators.partitioning import broadcast_if_small
from tabfit.sources.scratch import scratch_tables

UNDETERMINED = "und"
REFERENCE_BYTES = 128 << 10
TOTAL_REFERENCE_BYTES = 4 << 20
PASSAGE_CHARACTERS = 256

_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, with the length and suffix automaton of each language's reference text."""

    languages: tuple[str, ...]
    lengths: tuple[int, ...]
    automata: tuple[np.ndarray, ...]

    def identify(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Return the `keep` columns (all by default) plus `lang_pred` and `score`, overwriting those if present.

        Predictions use the full text and nothing else, so duplicate rows get the same result. The score,
        from 0 to 1, is the relative reduction in cross-entropy over the second-best language. Ties resolve
        to the first language and score 0; a single-language model scores 1. Null texts and texts without
        letters get `und` with score 0, as do all texts if the model has no languages. Empty input returns
        an empty DataFrame.
        """
        return map_texts(
            docs,
            self.predict,
            "lang_pred string, score double",
            keep,
            slice_bytes=8 << 20,
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Pad with two rows of infinite cost in case the model has fewer than two languages.
        costs = np.vstack([self.costs(texts), np.full((2, len(texts)), np.inf)])
        best, second_best = np.sort(costs, axis=0)[:2]
        is_identified = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & np.isfinite(best)
        predictions = np.array([*self.languages, UNDETERMINED], object)[
            np.where(is_identified, costs.argmin(axis=0), -1)
        ]
        return predictions, 1 - np.divide(
            best, second_best, out=np.ones(len(texts)), where=is_identified
        )

    def costs(self, texts: pa.Array) -> np.ndarray:
        """Return the encoding costs in bits, with one row per language and one column per text."""
        lanes = Lanes(*_normalise_texts(texts))
        costs = np.zeros((len(self.languages), len(texts)))
        for cost, length, automaton in zip(costs, self.lengths, self.automata):
            cost += np.log2(length + 256) * count_phrases(automaton, lanes)
        return costs


def fit_languages(
    examples: DataFrame,
    reference_bytes: int = REFERENCE_BYTES,
    total_bytes: int = TOTAL_REFERENCE_BYTES,
) -> LanguageModel:
    """Build a suffix automaton per `lang` on the executors, from a sample of that language's `text`.

    Each reference holds up to `reference_bytes` of distinct passages plus one extra passage, sampled by
    hash from anywhere in the texts. With many languages the limit is lowered so that they share `total_bytes`.
    Rows with a null language or no letters are ignored, and duplicate texts count once.
    """
    labelled = project(examples, "text", lang="string(lang)").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    with scratch_tables(examples.sparkSession) as store:
        stats = store(
            aggregate(
                labelled,
                ["lang"],
                texts="approx_count_distinct(text)",
                mean="avg(octet_length(text))",
            )
        )
        budget = min(reference_bytes, total_bytes // max(stats.count(), 1))
        sample_size = f"{2 * budget} / least(mean, {PASSAGE_CHARACTERS}) + 64"
        sampled = labelled.join(broadcast_if_small(stats), "lang").filter(
            f"pmod(xxhash64(text), texts) < {sample_size}"
        )
        passage_expr = f"explode(regexp_extract_all(make_valid_utf8(text), '(?s).{{1,{PASSAGE_CHARACTERS}}}', 0))"
        passages = (
            project(sampled, "lang", passage=passage_expr)
            .filter(r"passage RLIKE r'\p{L}'")
            .distinct()
        )
        references = _sample_passages(store(passages), budget).groupBy("lang")
        model_rows = references.applyInArrow(
            _build_language_automaton, "lang string, length bigint, moves binary"
        ).collect()
    languages, lengths, transitions = (
        zip(*sorted(model_rows)) if model_rows else ((), (), ())
    )
    return LanguageModel(
        languages,
        lengths,
        tuple(np.frombuffer(data, np.int32).reshape(-1, 3) for data in transitions),
    )


def _sample_passages(passages: DataFrame, budget: int) -> DataFrame:
    """Take each language's passages in hash order until the byte budget is filled, downsampling before the sort."""
    stride = f"greatest(sum(octet_length(passage)) DIV {4 * budget + (1 << 16)}, 1)"
    strides = broadcast_if_small(aggregate(passages, ["lang"], stride=stride))
    downsampled = passages.join(strides, "lang").filter(
        "pmod(xxhash64(lang, passage), stride) = 0"
    )
    window = (
        "PARTITION BY lang ORDER BY xxhash64(passage), passage ROWS UNBOUNDED PRECEDING"
    )
    with_offsets = extend(
        downsampled,
        before=f"sum(octet_length(passage)) OVER ({window}) - octet_length(passage)",
    )
    return with_offsets.filter(f"before <= {budget}")


def _build_language_automaton(passages: pa.Table) -> pa.Table:
    reference = _normalise_texts(
        passages.sort_by("before")["passage"].combine_chunks()
    )[0].tobytes()
    transitions = build_automaton(reference).tobytes()
    return pa.table(
        {
            "lang": passages["lang"][:1],
            "length": [len(reference)],
            "moves": [transitions],
        }
    )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased bytes and text offsets, collapsing each run of ASCII non-letters after a word to one space."""
    data, offsets = joined(pc.utf8_lower(texts))
    translated = np.frombuffer(b" " + data.translate(_LETTERS_ONLY), np.uint8)
    is_extra_space = (translated[1:] == _SPACE) & (translated[:-1] == _SPACE)
    return translated[1:][~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
