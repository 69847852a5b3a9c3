"""Multi-label toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2009).

Each link is a logistic regression on words, word stems and the probabilities predicted by earlier links.
It is trained on their out-of-fold probabilities, which are as uncertain as those it will see at inference
time. Word weights are non-negative, so benign words cannot offset toxic ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.frames import aggregate, extend, project
from tabfit.functions.sql import array, ident, number
from tabfit.llm.columns import set_aside
from tabfit.llm.logistic import LogisticModel, CscMatrix, fit_logistic
from tabfit.llm.texts import map_texts
from tabfit.llm.tokens import ALPHANUMERIC, Tokens, group_into_lists, tokenise
from tabfit.operators.partitioning import broadcast_if_small
from tabfit.sources.scratch import Store, scratch_tables

MAX_EXAMPLES = 20_000
FOLDS = 3
STEM_BYTES = (4, 5, 6, 7, 8)
# Feature selection thresholds: the minimum z-score for association with the positive class, and the minimum
# odds ratio. Common words in the language of the positive examples pass only the first test.
MIN_ASSOCIATION = 3.5
MIN_ODDS_RATIO = 3
MAX_CLUSTERING_STEPS = 50


@dataclass(frozen=True)
class ClassifierChain:
    """A chain of logistic models, one per category, over the sorted feature hashes in `features`."""

    categories: tuple[str, ...]
    features: np.ndarray
    links: tuple[LogisticModel, ...]

    def score(
        self, docs: DataFrame, threshold: float = 0.5, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the `keep` columns (default: all), a `<category>_probability` per category, and `rejected`.

        A document is rejected if the last category's probability exceeds `threshold`. Every row, including
        duplicates, is scored on its full text. Null texts and texts without words have probability 0.
        New columns replace existing ones with the same names. Empty input returns an empty DataFrame.
        """
        prob_cols = [ident(f"{category}_probability") for category in self.categories]
        schema = (
            ", ".join(f"{name} double" for name in prob_cols) + ", rejected boolean"
        )

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            probs = self.predict(texts)
            return [*probs, probs[-1] > threshold]

        return map_texts(docs, score_batch, schema, keep)

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the predicted probabilities for the texts, one array per category."""
        lengths, *entries = _encode(texts, self.features)
        counts = CscMatrix.of(*entries, (len(texts), len(self.features)))
        probs = []
        for link in self.links:
            probs.append(
                link.predict(_dense_features(lengths, probs), counts) * (lengths > 0)
            )
        return probs


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to `max_examples` rows of `labels` by a hash of `doc_id` and join them to their `text`."""
    labels_df = labels.drop("text").filter("doc_id IS NOT NULL")
    labels_df = labels_df.orderBy(
        F.xxhash64("doc_id"), *map(ident, labels_df.columns)
    ).limit(max_examples)
    return docs.select("doc_id", "text").join(F.broadcast(labels_df), "doc_id")


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    n_folds: int = FOLDS,
    penalty: float = 0.5,
    kinds: int = 0,
) -> ClassifierChain:
    """Fit a classifier chain on `text` and one binary label column per category, in the order given.

    If only the last category is labelled, `kinds` extra links (`kind_1`, `kind_2`, ...) can be prepended.
    Their pseudo-labels come from clustering its positive examples by their predictive words.

    Up to `max_examples` distinct texts are sampled by hash. Feature selection runs in Spark, and the counts
    of all selected features are collected to the driver. Duplicate texts are merged into one example with
    the maximum of each label. Null texts are dropped, and a null label excludes the example from that link only.
    A link with no positive examples predicts a probability near 0 for every text.
    """
    labelled_df = project(
        examples,
        "text",
        labels=array(f"int(boolean({ident(name)}))" for name in categories),
    )
    max_labels = array(f"max(labels[{i}])" for i in range(len(categories)))
    deduped_df = aggregate(
        labelled_df.filter("text IS NOT NULL"), ["text"], labels=max_labels
    )
    with scratch_tables(examples.sparkSession) as store:
        keyed_df = store(extend(deduped_df, key="xxhash64(text)"))
        sample_keys_df = F.broadcast(
            keyed_df.select("key").orderBy("key").limit(max_examples)
        )
        sample_df = extend(
            keyed_df.join(sample_keys_df, "key", "semi"), fold=f"pmod(key, {n_folds})"
        )
        features = _select_features(sample_df, len(categories), n_folds, store)

        def encode_batch(texts: pa.Array) -> tuple:
            lengths, rows, columns, values = _encode(texts, features)
            return (
                lengths,
                group_into_lists(columns, rows, len(texts)),
                group_into_lists(values, rows, len(texts)),
            )

        schema = "length bigint, columns array<int>, values array<float>"
        encoded = (
            map_texts(sample_df, encode_batch, schema, ["key", "fold", "labels"])
            .toArrow()
            .sort_by("key")
        )
    links = _fit_links(encoded, len(categories), len(features), penalty, kinds)
    return ClassifierChain(
        (*(f"kind_{i + 1}" for i in range(kinds)), *categories), features, links
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out rows that the chain rejects, leaving all columns unchanged. Null and empty texts are retained."""
    input_df, restore = set_aside(docs, "text")
    return restore(chain.score(input_df, threshold).filter("NOT rejected"))


def _fit_links(
    encoded: pa.Table, categories: int, width: int, penalty: float, kinds: int = 0
) -> tuple[LogisticModel, ...]:
    flat = {
        name: pc.list_flatten(encoded[name]).to_numpy()
        for name in ("labels", "columns", "values")
    }
    rows = np.repeat(
        np.arange(len(encoded), dtype=np.int32),
        pc.list_value_length(encoded["columns"]).to_numpy(),
    )
    counts = CscMatrix.of(rows, flat["columns"], flat["values"], (len(encoded), width))
    lengths = encoded["length"].to_numpy()
    fold_ids = encoded["fold"].to_numpy()
    links = []
    oof_probs = []
    targets = list(flat["labels"].astype(float).reshape(-1, categories).T)
    if kinds:
        base_model = _fit_link(
            _dense_features(lengths, []), counts, targets[-1], penalty
        )
        targets = [
            *_cluster_positives(counts, targets[-1], base_model.sparse, kinds),
            *targets,
        ]
    for labels in targets:
        dense = _dense_features(lengths, oof_probs)
        links.append(_fit_link(dense, counts, labels, penalty))
        if len(links) < len(targets):
            probs = np.zeros(len(labels))
            for fold in np.unique(fold_ids):
                link = _fit_link(
                    dense, counts, np.where(fold_ids == fold, np.nan, labels), penalty
                )
                probs[fold_ids == fold] = link.predict(dense, counts)[fold_ids == fold]
            oof_probs.append(probs)
    return tuple(links)


def _cluster_positives(
    counts: CscMatrix, labels: np.ndarray, weights: np.ndarray, kinds: int
) -> np.ndarray:
    """Cluster positive examples by their weighted features and return one row of pseudo-labels per cluster.

    Uses spherical k-means, initialised along the first principal component.
    """
    vectors = (
        counts.only_rows(labels == 1).dense_columns(weights > 0) * weights[weights > 0]
    )
    pseudo_labels = np.tile(labels, (kinds, 1))
    cluster_ids = np.zeros(len(vectors), int)
    if vectors.size:
        vectors = _normalise_rows(vectors)
        projection = np.linalg.svd(
            vectors - vectors.mean(axis=0), full_matrices=False
        ).U[:, 0]
        cluster_ids = (
            np.argsort(np.argsort(projection, kind="stable")) * kinds // len(projection)
        )
        for _ in range(MAX_CLUSTERING_STEPS):
            prev_ids = cluster_ids
            cluster_ids = (
                vectors @ _normalise_rows(np.eye(kinds)[cluster_ids].T @ vectors).T
            ).argmax(axis=1)
            if (cluster_ids == prev_ids).all():
                break
    pseudo_labels[:, labels == 1] = np.eye(kinds)[cluster_ids].T
    return pseudo_labels


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(
        np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _fit_link(
    dense: np.ndarray, counts: CscMatrix, labels: np.ndarray, penalty: float
) -> LogisticModel:
    """Select features and fit a logistic model, ignoring examples with a NaN label."""
    has_label = ~np.isnan(labels)
    dense = dense[has_label]
    counts = counts.only_rows(has_label)
    labels = labels[has_label]
    if not labels.any():
        return LogisticModel(
            -20 * np.eye(dense.shape[1])[0], np.zeros(counts.n_columns)
        )
    presence = counts._replace(values=np.sign(counts.values))
    base_rate = labels.mean()
    n = presence.column_sums(np.ones(len(labels)))
    n_pos = presence.column_sums(labels)
    is_significant = n_pos - n * base_rate > MIN_ASSOCIATION * np.sqrt(
        n * base_rate * (1 - base_rate)
    )
    meets_odds_ratio = n_pos * (1 - base_rate) >= MIN_ODDS_RATIO * base_rate * (
        n - n_pos
    )
    return fit_logistic(
        dense, counts, labels, is_significant & meets_odds_ratio & (n_pos >= 2), penalty
    )


def _select_features(
    sample: DataFrame, categories: int, n_folds: int, store: Store
) -> np.ndarray:
    """Return the features that meet the `_fit_link` criteria for any category, on all folds or with one held out."""
    agg_exprs = {}
    splits = [
        (category, fold)
        for category in range(categories)
        for fold in range(n_folds + 1)
    ]
    for i, (category, fold) in enumerate(splits):
        agg_exprs[f"n{i}"] = f"count_if(labels[{category}] >= 0 AND fold != {fold})"
        agg_exprs[f"p{i}"] = f"count_if(labels[{category}] = 1 AND fold != {fold})"
    totals = aggregate(sample, **agg_exprs).first()
    z_scores = []
    for n, n_pos in ((f"n{i}", f"p{i}") for i in range(len(splits))):
        base_rate = number(totals[n_pos] / max(totals[n], 1))
        meets_odds_ratio = f"{n_pos} * (1 - {base_rate}) >= {MIN_ODDS_RATIO} * {base_rate} * ({n} - {n_pos})"
        z_scores.append(
            f"if({meets_odds_ratio}, try_divide({n_pos} - {n} * {base_rate}, sqrt({n} * {base_rate} * (1 - {base_rate}))), 0)"
        )

    def explode_features(rows: DataFrame) -> DataFrame:
        features_df = map_texts(
            rows, _distinct_features, "features array<bigint>", ["fold", "labels"]
        )
        return project(features_df, "fold", "labels", feature="explode(features)")

    positive_counts_df = (
        explode_features(sample.filter("array_contains(labels, 1)"))
        .groupBy("feature")
        .count()
    )
    candidates_df = broadcast_if_small(
        store(positive_counts_df.filter("count >= 2").select("feature"))
    )
    counts_df = aggregate(
        explode_features(sample).join(candidates_df, "feature", "semi"),
        ["feature"],
        **agg_exprs,
    )
    selected_df = project(
        counts_df, "feature", score=f"array_max({array(z_scores)})"
    ).filter(f"score > {MIN_ASSOCIATION}")
    return np.sort(selected_df.toArrow()["feature"].to_numpy())


def _word_features(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Return the tokens, plus each distinct word's hash and prefix stems (0 if the word is too short for a stem)."""
    words = tokenise(pc.utf8_lower(texts), ALPHANUMERIC)
    prefixes = words.vocabulary.to_numpy(zero_copy_only=False).astype("S8").view("<u8")
    sizes = pc.binary_length(words.vocabulary).to_numpy()
    stems = [
        (prefixes & np.uint64(256**size - 1)) * (sizes >= size) for size in STEM_BYTES
    ]
    return words, np.column_stack([words.vocabulary_hashes(), *stems]).view(np.int64)


def _distinct_features(texts: pa.Array) -> list[list[np.ndarray]]:
    """Return each text's distinct features. A repeated feature also adds its bitwise complement as a feature."""
    (words, features), features_per_text = _word_features(texts), []
    for start, end in pairwise(words.firsts):
        text_features = features[words.codes[start:end]]
        distinct, counts = np.unique(
            text_features[text_features != 0], return_counts=True
        )
        features_per_text.append(np.append(distinct, ~distinct[counts > 1]))
    return [features_per_text]


def _encode(texts: pa.Array, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each text's word count, then the COO rows, columns and log-scaled counts of the `chosen` features."""
    words, features = _word_features(texts)
    doc_idx, entries = words.owners(), []
    for feature_ids, pseudocount in ((chosen, 1), (~chosen, 0)):
        columns = (
            pc.index_in(features.ravel(), pa.array(feature_ids))
            .fill_null(-1)
            .to_numpy()
            .reshape(features.shape)
        )
        matched = np.flatnonzero((columns >= 0).any(axis=1)[words.codes])
        columns = columns[words.codes[matched]]
        flat_idx, counts = np.unique(
            (doc_idx[matched, None] * len(chosen) + columns)[columns >= 0],
            return_counts=True,
        )
        entries.append(
            np.stack([flat_idx, counts + pseudocount])[:, counts + pseudocount > 1]
        )
    flat_idx, counts = np.hstack(entries)
    return (
        words.counts(),
        *np.divmod(np.sort(flat_idx), len(chosen)),
        np.log2(counts[np.argsort(flat_idx)]),
    )


def _dense_features(lengths: np.ndarray, earlier: Sequence[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.ones(len(lengths)), np.log1p(lengths), *earlier])
