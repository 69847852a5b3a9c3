import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tabfit.llm import near_duplicates
from tabfit.llm.components import connected_components
from tabfit.llm.minhash import MinHash
from tabfit.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tabfit.operators import partitioning
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_multiset,
    collect_sorted_by_id,
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def smallest_reachable(n_nodes, edges):
    labels = np.arange(n_nodes)
    for edge in edges:
        labels[np.isin(labels, labels[list(edge)])] = labels[list(edge)].min()
    return labels.tolist()


def brute_force_clusters(texts):
    tokenised = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}
        for tokens in tokenised
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 185 * len(a & b) >= 85 * (len(a) + len(b))
    ]
    labels = smallest_reachable(len(texts), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def texts():
    base_text = generate_text("base", 150)
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 30_000)
    edit_chain = [generate_text("chain", 120)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 1))
    threshold_cases = [
        " ".join(map(str, range(start, end)))
        for start, end in [(0, 104), (0, 89), (200, 304), (200, 288)]
    ]
    texts = [
        *ODD_TEXTS * 2,
        "ONE",
        "é",
        "É",
        "a b",
        "a  B",
        "b a",
        *threshold_cases,
        long_text,
        replace_random_words(long_text, 0, 100),
        *edit_chain,
    ]
    texts += [
        replace_random_words(base_text, f"copy {seed}", 1 + seed % 3)
        for seed in range(70)
    ] + [generate_text("exact", 40)] * 90
    texts += [f"{passage} {generate_text(seed, 4 + seed)}" for seed in range(40)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("block_docs, broadcast_bytes", [(192, 1 << 20), (3, 0)])
def test_groups_match_brute_force_across_block_sizes(
    spark, texts, monkeypatch, block_docs, broadcast_bytes
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs = with_conflicting_columns(
        make_documents(spark, texts), "kept", "label", "hub"
    )
    assert list(
        map(
            tuple,
            collect_sorted_by_id(near_duplicate_groups(docs, block_docs=block_docs)),
        )
    ) == brute_force_clusters(texts)


def test_keeps_one_row_per_group_and_preserves_rows_without_id_or_words(spark):
    text = generate_text(0, 200)
    texts = [
        text,
        text,
        replace_random_words(text, 0, 1),
        text,
        text,
        None,
        None,
        "one id",
        "for two texts",
    ]
    ids = [3, 3, 9, None, None, 4, 5, 6, 6]
    docs = with_conflicting_columns(
        make_documents(spark, texts, doc_id=ids), "kept", "rows"
    )
    deduped_df = drop_near_duplicates(docs)
    assert [row.doc_id for row in collect_sorted_by_id(deduped_df)] == [
        None,
        None,
        3,
        4,
        5,
        6,
        6,
    ] and collect_multiset(deduped_df) <= collect_multiset(docs)
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_supports_string_ids_and_keeps_distinct_text_sharing_id_with_duplicate(spark):
    rows = [
        ("a", generate_text(0, 200)),
        ("b", replace_random_words(generate_text(0, 200), 0, 1)),
        ("b", generate_text(1, 200)),
        ("c", generate_text(1, 200)),
    ]
    deduped_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id string, text string").coalesce(1)
    )
    assert collect_sorted_by_id(deduped_df) == [rows[0], rows[2]]


def make_templated_texts(n_texts, n_values):
    """Fill a five-field template with `n_values` choices per field. Two matching fields make texts near-duplicates."""
    rng = random.Random(0)
    template = " ".join("{}" if i % 40 == 20 else f"word{i}" for i in range(200))
    return [template.format(*rng.choices(range(n_values), k=5)) for _ in range(n_texts)]


def test_templated_texts_match_brute_force_and_shuffle_scales_linearly(
    spark, monkeypatch
):
    def links_spy(self, tiles):
        shuffled_rows[-1] += tiles.count()
        return original_links(self, tiles)

    shuffled_rows = []
    original_links = near_duplicates._ComponentFinder._links
    monkeypatch.setattr(near_duplicates._ComponentFinder, "_links", links_spy)
    for templated_texts in (
        make_templated_texts(2400, 40),
        make_templated_texts(600, 40),
    ):
        shuffled_rows.append(0)
        groups_df = near_duplicate_groups(
            make_documents(spark, templated_texts), block_docs=24
        )
    assert list(map(tuple, collect_sorted_by_id(groups_df))) == brute_force_clusters(
        templated_texts
    )
    assert shuffled_rows[0] < 5 * shuffled_rows[1]


def test_minhash_signatures_approximate_jaccard_similarity():
    minhash = MinHash(bands=400)
    text = generate_text(0, 3000)
    original, edited = shingle_sets = minhash.shingle_sets(
        pa.array([text, replace_random_words(text, 0, 100)])
    )
    jaccard = len(np.intersect1d(original, edited)) / len(np.union1d(original, edited))
    assert np.equal(*minhash.signatures(shingle_sets)).mean() == pytest.approx(
        jaccard, abs=0.03
    )
    assert np.equal(
        *minhash.band_keys(minhash.signatures(shingle_sets))
    ).mean() == pytest.approx(jaccard**5, abs=0.06)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((149, leaf) for leaf in range(60, 150))]
    edges += [(rng.randrange(150, 300), rng.randrange(150, 300)) for _ in range(90)] * 2
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "node bigint, parent bigint")
    )
    expected = [
        (node, label)
        for node, label in enumerate(smallest_reachable(300, edges))
        if node != label
    ]
    assert list(map(tuple, collect_sorted_by_id(components_df))) == expected
