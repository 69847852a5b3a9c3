"""Line-level deduplication of boilerplate such as menus and licences, using only DataFrame functions.

Only 128-bit line hashes and positions are aggregated. Each text is then rebuilt from the positions
of its retained lines.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.frames import aggregate, extend, with_column_once, project
from tabfit.functions.sql import text
from tabfit.llm.columns import set_aside
from tabfit.operators.partitioning import broadcast_if_small, join_lookup
from tabfit.sources.scratch import scratch_tables, stored

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3

_LINES = "split(coalesce(text, ''), char(10))"
_HASH_COLUMNS = ["high", "low"]


def drop_shared_lines(
    docs: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Drop lines whose key occurs in at least `min_documents` documents, except in the one with the largest `doc_id`.

    The key is the line with ASCII whitespace trimmed and A to Z lowercased; lines with keys shorter than
    `min_characters` code points are never dropped. Every row is returned with its remaining lines as `text`,
    plus `n_lines` (the original count) and `n_dropped`, which overwrite existing columns of the same name.

    A null or empty text counts as one empty line and is unchanged; a text that loses all lines becomes empty.
    Rows with the same id count as one document, as do all rows with a null id, which sorts lowest.
    Texts and lines are never truncated. Empty input returns an empty DataFrame.
    """
    rows, restore = set_aside(docs, "doc_id", "text")
    with scratch_tables(docs.sparkSession) as store:
        lines = store(_hash_lines(rows, min_characters))
        doc_hashes = lines.select(*_HASH_COLUMNS, "holder").distinct()
        doc_counts = aggregate(
            doc_hashes, _HASH_COLUMNS, documents="count(*)", keeper="max(holder)"
        )
        shared_hashes = store(
            project(
                doc_counts.filter(f"documents >= {min_documents}"),
                "high",
                "keeper",
                shared_low="low",
            )
        )
        duplicate_lines = join_lookup(lines, shared_hashes, "high").filter(
            "low = shared_low AND NOT holder <=> keeper"
        )
        drop_positions = stored(
            aggregate(
                duplicate_lines, ["holder", "version"], dropped="collect_set(position)"
            )
        )

    joined = rows.join(
        broadcast_if_small(drop_positions),
        F.expr("doc_id <=> holder AND xxhash64(text) = version"),
        "left",
    )
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), dropped), position -> lines[position])"
    rebuilt = extend(
        with_column_once(joined, "lines", _LINES),
        text=f"if(dropped IS NULL, text, array_join({retained_lines}, char(10)))",
        n_lines="bigint(size(lines))",
        n_dropped="bigint(coalesce(array_size(dropped), 0))",
    )
    return restore(rebuilt, "n_lines", "n_dropped")


def _hash_lines(docs: DataFrame, min_characters: int) -> DataFrame:
    """Return the position and key hash of each long enough line. `version` distinguishes texts with the same id."""
    versioned = project(docs, holder="doc_id", version="xxhash64(text)", lines=_LINES)
    lines = versioned.selectExpr(
        "holder", "version", "posexplode_outer(lines) AS (position, line)"
    )
    stripped = with_column_once(
        lines, "stripped", f"btrim(line, {text(string.whitespace)})"
    )
    # `lower` is much faster than `translate`, but it also changes non-ASCII letters, so use it only on ASCII text.
    translated = (
        f"translate(stripped, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    key = (
        f"if(length(stripped) = octet_length(stripped), lower(stripped), {translated})"
    )
    keyed = extend(stripped.filter(f"length(stripped) >= {min_characters}"), key=key)
    return project(
        keyed,
        "holder",
        "version",
        "position",
        high="xxhash64(key)",
        low="xxhash64(1, key)",
    )
