"""Vocabularies that map the levels of categorical columns to integer codes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import NumericType

from tabfit.frames import aggregate, extend, create_dataframe, project
from tabfit.functions.sql import array, ident, texts
from tabfit.functions.values import UNKNOWN, level
from tabfit.operators.ordering import with_running_totals
from tabfit.operators.partitioning import join_lookup
from tabfit.session import CODEGEN_SETTINGS, apply_defaults, checkpoint

# Vocabularies with up to this many levels are collected to the driver; larger ones stay distributed.
MAX_LOCAL_LEVELS = 2048
# Lookup in an array literal is a linear scan, so columns with more levels use a join instead.
MAX_INLINE_LEVELS = 256
UNSEEN = -1

_ENTRIES_SCHEMA = "category int, level string, n_rows bigint, code int"


def code_column(category: int) -> str:
    """Return the name of the code column that `Vocabulary.encode` adds for a category."""
    return f"_code{category}"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from each categorical column's exact string values to zero-based codes.

    Levels are sorted by code point, except in numeric columns, which are sorted by value with nulls last.
    Exactly one of `local` (ordered level counts per category) and `stored` (the same data as a DataFrame)
    is set.
    """

    columns: tuple[str, ...]
    sizes: tuple[int, ...]
    local: tuple[dict[str, int], ...] | None = None
    stored: DataFrame | None = None

    @classmethod
    def from_entries(cls, columns: Sequence[str], entries_df: DataFrame) -> Vocabulary:
        """Build a vocabulary from a DataFrame returned by `entries`."""
        head = entries_df.limit(MAX_LOCAL_LEVELS + 1).collect()
        if len(head) <= MAX_LOCAL_LEVELS:
            return _from_rows(
                columns, sorted(head, key=lambda row: row["code"]), "n_rows"
            )
        sizes = dict(aggregate(entries_df, ["category"], size="count(*)").collect())
        return cls(
            tuple(columns),
            tuple(sizes[i] for i in range(len(columns))),
            stored=entries_df,
        )

    @property
    def counts(self) -> tuple[dict[str, int], ...]:
        """Level counts per category, in code order. Collects a distributed vocabulary; use `entries` to avoid that."""
        if self.local is None:
            return _from_rows(
                self.columns, self.stored.orderBy("code").collect(), "n_rows"
            ).local
        return self.local

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return one row per level with `category` (the column index), `level`, `n_rows` and `code`."""
        if self.stored is not None:
            return self.stored
        entries = [
            {"category": category, "level": name, "n_rows": n_rows, "code": code}
            for category, level_counts in enumerate(self.counts)
            for code, (name, n_rows) in enumerate(level_counts.items())
        ]
        return create_dataframe(spark, entries, _ENTRIES_SCHEMA)

    def counted_in(self, rows: DataFrame) -> Vocabulary:
        """Return a distributed vocabulary with the same levels and codes, and counts recomputed from `rows`."""
        vocab = self.entries(rows.sparkSession)
        joined = vocab.join(
            count_levels(rows, self.columns), ["category", "level"], "left"
        )
        return Vocabulary(
            self.columns,
            self.sizes,
            stored=extend(joined, n_rows="nvl(n0, 0)").select(vocab.columns),
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Append a code column per category, using `UNSEEN` for out-of-vocabulary levels. Supports streaming.

        Evaluation is lazy, so `CODEGEN_SETTINGS` stays applied to the session unless it sets its own limit.
        """
        apply_defaults(rows.sparkSession, CODEGEN_SETTINGS)
        code_exprs = {}
        for category, column in enumerate(self.columns):
            output_column = code_column(category)
            if self.sizes[category] <= MAX_INLINE_LEVELS:
                code_exprs[output_column] = _inline_code_expr(
                    column, self._narrow_counts[category]
                )
                continue
            entries_df = self.entries(rows.sparkSession).filter(
                f"category = {category}"
            )
            lookup_df = project(entries_df, _level="level", **{output_column: "code"})
            rows = join_lookup(
                extend(rows, _level=level(column)), lookup_df, "_level", "left"
            ).drop("_level")
            code_exprs[output_column] = f"coalesce({output_column}, {UNSEEN})"
        return extend(rows, **code_exprs)

    @cached_property
    def _narrow_counts(self) -> tuple[dict[str, int], ...]:
        """Like `counts`, but only guaranteed to cover the categories that are encoded inline."""
        if self.stored is None:
            return self.local
        inline_entries = self.stored.filter(
            f"{array(self.sizes)}[category] <= {MAX_INLINE_LEVELS}"
        ).collect()
        return _from_rows(
            self.columns, sorted(inline_entries, key=lambda row: row["code"]), "n_rows"
        ).local


def count_levels(
    rows: DataFrame, columns: Sequence[str], predicates: Sequence[str] = ("true",)
) -> DataFrame:
    """Count the rows matching each predicate as `n0`, `n1`, ..., by `category` (index in `columns`) and `level`."""
    flagged_df = project(rows, *columns, _populations=array(predicates))
    values_expr = array((f"string({ident(column)})" for column in columns), "STRING")
    exploded_df = flagged_df.selectExpr(
        "_populations", f"posexplode({values_expr}) AS (category, written)"
    )
    count_exprs = {
        f"n{index}": f"count_if(_populations[{index}])"
        for index in range(len(predicates))
    }
    return aggregate(
        extend(exploded_df, level=level("written")),
        ["category", "level"],
        **count_exprs,
    )


def fit_vocabulary(rows: DataFrame, columns: Sequence[str]) -> Vocabulary:
    """Fit a vocabulary for `columns` on all of `rows`."""
    return fit_vocabularies(rows, columns, ["true"])[0]


def fit_vocabularies(
    rows: DataFrame, columns: Sequence[str], predicates: Sequence[str]
) -> list[Vocabulary]:
    """Fit one vocabulary per SQL predicate in a single pass."""
    is_numeric = array(
        (isinstance(rows.schema[column].dataType, NumericType) for column in columns),
        "BOOLEAN",
    )
    sort_key = f"if({is_numeric}[category], nanvl(double(replace(level, '{UNKNOWN}', 'NaN')), double('inf')), 0D)"
    counts_df = extend(count_levels(rows, columns, predicates), value=sort_key)
    head = counts_df.limit(MAX_LOCAL_LEVELS + 1).collect() if columns else []
    count_columns = [f"n{index}" for index in range(len(predicates))]
    if len(head) <= MAX_LOCAL_LEVELS:
        head.sort(key=lambda row: (row["value"], row["level"]))
        return [_from_rows(columns, head, name) for name in count_columns]
    counts_df = checkpoint(counts_df)
    return [
        Vocabulary.from_entries(columns, _assign_codes(counts_df, name))
        for name in count_columns
    ]


def find_unseen_levels(
    train: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the levels in `new_df` that are missing from `train`, with their row counts and percentages."""
    combined_df = project(train, *columns, _new="false").unionByName(
        project(new_df, *columns, _new="true")
    )
    unseen_df = count_levels(combined_df, columns, ["NOT _new", "_new"]).filter(
        "n0 = 0"
    )
    return project(
        unseen_df,
        column_name=f"{texts(columns)}[category]",
        level="level",
        n_rows="n1",
        pct=f"100D * n1 / {new_df.count()}",
    )


def _from_rows(
    columns: Sequence[str], rows: Sequence[Row], count_column: str
) -> Vocabulary:
    """Build a local vocabulary from rows already sorted in code order."""
    counts: list[dict[str, int]] = [{} for _ in columns]
    for row in rows:
        if row[count_column]:
            counts[row["category"]][row["level"]] = row[count_column]
    return Vocabulary(tuple(columns), tuple(map(len, counts)), tuple(counts))


def _assign_codes(counts: DataFrame, count_column: str) -> DataFrame:
    observed_df = project(
        counts.filter(f"{count_column} > 0"),
        "category",
        "value",
        "level",
        n_rows=count_column,
    )
    ranked_df = with_running_totals(
        observed_df, "category", ["value", "level"], {"rank": "1"}
    )
    return checkpoint(
        project(ranked_df, "category", "level", "n_rows", code="int(rank - 1)")
    )


def _inline_code_expr(column: str, counts: dict[str, int]) -> str:
    levels_by_frequency = sorted(enumerate(counts), key=lambda entry: -counts[entry[1]])
    position_expr = f"array_position({texts(name for _, name in levels_by_frequency)}, {level(column)})"
    return f"{array([UNSEEN, *(code for code, _ in levels_by_frequency)])}[{position_expr}]"
