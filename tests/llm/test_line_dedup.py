import random
from collections import Counter, defaultdict

import pytest

from tabfit.llm.line_dedup import drop_shared_lines
from tabfit.operators import partitioning
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_multiset,
    collect_sorted_by_id,
    make_documents,
    with_conflicting_columns,
)

MENU = "Home | About | Contact"


def key(line):
    return line.encode().strip().lower().decode()


def deduplicate_lines(ids, texts):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in zip(ids, texts):
        for line in (text or "").split("\n"):
            doc_ids_by_line[key(line)].add(-1 if doc_id is None else doc_id)
    max_id_by_line = {
        line: max(doc_ids)
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(doc_ids) >= 3
    }
    for doc_id, text in zip(ids, texts):
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if max_id_by_line.get(key(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_keeps_occurrences_in_last_document_and_lines_shared_by_only_two(spark):
    rare_line = "only two documents have this line"
    texts = [
        f"{MENU}\nfirst\n{rare_line}\n{rare_line}",
        f"\t{MENU.upper()}\r",
        f"{MENU}\n{rare_line}\n{MENU}\n",
    ]
    rows = collect_sorted_by_id(drop_shared_lines(make_documents(spark, texts)))
    assert [row.text for row in rows] == [
        f"first\n{rare_line}\n{rare_line}",
        "",
        texts[2],
    ]
    assert [(row.n_lines, row.n_dropped) for row in rows] == [(4, 1), (1, 1), (4, 0)]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30])
def test_matches_reference_on_edge_case_duplicate_and_long_documents(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    lines = [
        MENU,
        f" {MENU}\v\f",
        f" {MENU}",
        "É" * 20,
        "é" * 20,
        "é" * 19 + " ",
        "\U0001f600" * 19,
        "",
        "short",
    ]
    lines += [
        f"{prefix} rare line number {i}"
        for i in range(25)
        for prefix in ("é THE", "é the")
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(6))) for _ in range(70)]
    texts += [*ODD_TEXTS, "\n".join(f"{MENU}\n{i}" for i in range(30_000)), *[MENU] * 4]
    ids = [None, None, 2, 2, *range(4, len(texts) - 4), 900, 900, 901, 901]
    docs = with_conflicting_columns(
        make_documents(spark, texts, doc_id=ids),
        "n_lines",
        "lines",
        "dropped",
        "holder",
        "version",
    )
    result = drop_shared_lines(docs)
    assert collect_multiset(
        result.select("doc_id", "text", "n_lines", "n_dropped")
    ) == Counter(deduplicate_lines(ids, texts))
    assert collect_multiset(
        result.drop("text", "n_lines", "n_dropped")
    ) == collect_multiset(docs.drop("text", "n_lines"))


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(make_documents(spark, [])).count() == 0


def test_salts_skewed_line_when_broadcast_is_disabled(spark, monkeypatch):
    monkeypatch.setattr("tabfit.operators.partitioning.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("tabfit.operators.partitioning.ROWS_PER_SALT", 10)
    footer = "\nthe same footer on every single page"
    docs = spark.createDataFrame(
        [(i, f"page {i}{footer}") for i in range(60)], "doc_id bigint, text string"
    )
    text_by_id = dict(drop_shared_lines(docs).select("doc_id", "text").collect())
    assert text_by_id == {i: f"page {i}{footer * (i == 59)}" for i in range(60)}
