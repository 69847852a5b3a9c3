"""Helpers for building small test corpora. All text, insults and credentials in this directory are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "ka ko ki tu ta ri ru ne mi sa lo va".split(),
    "south": "bel gor ash umb ed og ul ib zan ek wy fy".split(),
    "west": "é qui ça où je plu oi eau gne ê che xo".split(),
}
ODD_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "É é x y \U0001f600 K \x00 \x1c z",
    "a " * 30,
    "\n\n",
    "12 %%",
]
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(seed: object, n_words: int, lang: str = "north") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with new tokens."""
    rng = random.Random(str(seed))
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(texts: Sequence[str | None], **columns: Sequence) -> pa.Table:
    """Build an Arrow table of documents, with sequential IDs from 0 unless `columns` provides `doc_id`."""
    n = len(texts)
    defaults = {"doc_id": range(n), "lang": ["north"] * n, "source": ["web"] * n}
    lengths = [None if text is None else len(text) for text in texts]
    return pa.table(
        {"text": texts, "n_chars": lengths, **defaults, **columns}, DOCUMENT_SCHEMA
    )


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    return spark.createDataFrame(table(texts, **columns)).coalesce(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add `names` and other columns that may collide with internal ones, each filled with its own name."""
    names = (*names, "_0", "_aside_0", "_block", "odd.name")
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0]))


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
