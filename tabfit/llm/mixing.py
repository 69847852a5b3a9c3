"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame functions.

The sampling rates that meet every source's target word count while minimising relative entropy to one copy
per document are `min(max_copies, exp(tilt * size))`, with one Lagrange multiplier `tilt` per source. Newton's
method finds the multipliers on the convex dual. Long documents deviate most from one copy, since they
contribute most towards a target.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tabfit.frames import aggregate, extend, with_column_once, project
from tabfit.functions.sql import array, number, numbers, struct
from tabfit.llm.columns import set_aside
from tabfit.llm.positions import with_row_index
from tabfit.operators.ordering import with_running_totals
from tabfit.operators.partitioning import join_lookup
from tabfit.sources.scratch import Store, scratch_tables, stored

MAX_NEWTON_STEPS = 100
TOLERANCE = 1e-5
LANE_CELLS = 512
BEAM_WIDTH = 32

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_COUNT = r"bigint(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0))"
_ZERO_RATE_TILT = -1000


def repeating_weights(pattern: Sequence[float]) -> WeightFunction:
    """Assign the weights in `pattern` to sources round-robin, in code-point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        indexed, _ = with_row_index(
            extend(sources, unnamed="source IS NULL"), ["unnamed", "source"], "place"
        )
        return project(
            indexed,
            *sources.columns,
            weight=f"{numbers(pattern)}[int(place % {len(pattern)})]",
        )

    return add_weights


def listed_weights(weights: DataFrame) -> WeightFunction:
    """Look up each source's maximum `weight` in a table. Missing or negative weights become 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        joined = _join_on_source(
            sources,
            aggregate(weights, ["source"], weight="max(double(weight))"),
            "left",
        )
        return extend(joined, weight="greatest(weight, 0D)")

    return add_weights


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    budget: float = 1,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's copy count for a mix of `budget` times the corpus word count.

    The budget is allocated to sources by weight. Each source is capped at `max_copies` times its word count,
    and the excess is redistributed. Every row, including duplicates, keeps its columns and gains the following,
    overwriting any of the same name: `size` (words delimited by ASCII whitespace), `source_size`, `target`,
    `rate` (expected copies), and `copies` (the rate rounded up or down to bring the source close to its target).

    A null source is treated as a separate source, null ids are allowed, and a null or empty text has size 0
    and no copies. Empty input returns an empty DataFrame. Results are deterministic for a given input and
    `seed`; rows with the same source, id and text are interchangeable. Very long texts are never split, and
    shorter texts from the same source offset the resulting rounding error where possible.
    """
    if max_copies < 1 or budget < 0:
        raise ValueError(
            "max_copies must be at least 1, and the budget cannot be negative"
        )
    rows, restore = set_aside(docs, "doc_id", "text", "source")
    with_sizes = with_column_once(rows, "size", _WORD_COUNT)
    rows = extend(
        with_sizes,
        cell="concat_ws(':', size, source)",
        draw=f"xxhash64(doc_id, text, {seed})",
    )
    with scratch_tables(docs.sparkSession) as store:
        draws = store(
            aggregate(rows, ["cell", "source", "size", "draw"], tied="count(*)")
        )
        cells = store(aggregate(draws, ["cell", "source", "size"], docs="sum(tied)"))
        agg_exprs = {
            "source_cells": "count(*)",
            "source_size": "sum(docs * size)",
            "squares": "sum(docs * pow(size, 2))",
        }
        sources = _with_targets(
            store(weights(aggregate(cells, ["source"], **agg_exprs))),
            budget,
            max_copies,
        )
        cell_rates = extend(
            _join_on_source(cells, _solve_tilts(cells, sources, max_copies, store)),
            rate=_sampling_rate(max_copies),
        )
        cutoffs = stored(_compute_cutoffs(draws, store(_round_copy_counts(cell_rates))))
    return restore(
        _with_copy_counts(rows, cutoffs),
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    )


def resample(
    docs: DataFrame,
    weights: WeightFunction,
    budget: float = 1,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its copy count from `mix_sources`, leaving all columns unchanged."""
    rows, restore = set_aside(docs, "doc_id", "text", "source")
    mixed = mix_sources(rows, weights, budget, max_copies, seed)
    return restore(extend(mixed, copy="explode(array_repeat(0, copies))"))


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until the uncapped sources exhaust the budget."""
    level, cap = 0.0, f"{max_copies}D * source_size"
    while True:
        is_capped = f"weight * {number(level)} >= {cap}"
        remaining = (
            f"{number(budget)} * sum(source_size) - sum(if({is_capped}, {cap}, 0))"
        )
        next_level = aggregate(
            sources, level=f"try_divide({remaining}, sum(if({is_capped}, 0, weight)))"
        ).first()["level"]
        if next_level is None or next_level <= level:
            return extend(sources, target=f"least(weight * {number(level)}, {cap})")
        level = next_level


def _solve_tilts(
    cells: DataFrame, sources: DataFrame, max_copies: int, store: Store
) -> DataFrame:
    """Solve for each source's tilt. Each Newton step sums the dual's gradient and diagonal Hessian over the size counts.

    A step that would leave the bracketing interval falls back to bisection. The result is rounded to
    single precision so that it does not depend on the order in which partial sums are merged.
    """
    source_cols = ["source", "source_cells", "source_size", "target"]
    max_tilt = number(math.log(max_copies) + 1)
    log_ratio = "ln(try_divide(target, source_size))"
    initial_tilt = f"""CASE WHEN target = 0 THEN {_ZERO_RATE_TILT}
        WHEN target >= {max_copies} * source_size THEN {max_tilt} ELSE {log_ratio} * source_size / squares END"""
    state = project(
        sources,
        *source_cols,
        tilt=initial_tilt,
        low=f"least({log_ratio}, 0D) - 1",
        high=max_tilt,
    )
    rate = _sampling_rate(max_copies)
    for _ in range(MAX_NEWTON_STEPS):
        derivatives = aggregate(
            _join_on_source(cells, state),
            [*source_cols, "tilt", "low", "high"],
            gradient=f"sum(docs * size * {rate}) - target",
            hessian=f"sum(if({rate} < {max_copies}, docs * pow(size, 2) * {rate}, 0))",
        )
        bracketed = extend(
            derivatives,
            met=f"abs(gradient) <= {TOLERANCE} * target",
            newton="tilt - try_divide(gradient, hessian)",
            low="if(gradient < 0, tilt, low)",
            high="if(gradient > 0, tilt, high)",
        )
        next_tilt = "CASE WHEN met THEN tilt WHEN newton > low AND newton < high THEN newton ELSE (low + high) / 2 END"
        state = store(
            project(bracketed, *source_cols, "low", "high", "met", tilt=next_tilt)
        )
        if not state.filter("NOT met").count():
            return project(state, *source_cols, tilt="double(float(tilt))")
    raise ArithmeticError(
        f"the sources are not balanced after {MAX_NEWTON_STEPS} steps"
    )


def _round_copy_counts(cell_rates: DataFrame) -> DataFrame:
    """Compute the integer copy count `taken` for each cell (the documents with the same source and size).

    Cells are rounded in descending size order, each offsetting the accumulated word count error. A beam search
    tries rounding both up and down, and keeps the candidates whose error the shorter cells can best correct.
    Cells are bucketed by `lane` to bound the length of each search.
    """
    preceding_window = "OVER (PARTITION BY source, lane ORDER BY size ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    rates = {"expected": "rate", "least": "floor(rate)", "most": "ceil(rate)"}
    bucketed = extend(
        cell_rates, lane=f"pmod(xxhash64(size), ceil(source_cells / {LANE_CELLS}))"
    )
    bucketed = extend(
        bucketed,
        **{
            name: f"nvl(sum(docs * size * {rate}) {preceding_window}, 0)"
            for name, rate in rates.items()
        },
    )
    sorted_cells = "sort_array(collect_list(struct(size, cell, docs, rate, expected, least, most)), false)"
    buckets = aggregate(
        bucketed, ["source", "lane", "source_size", "target"], cells=sorted_cells
    )

    ideal_copies = "(done.missing - own.expected) / greatest(own.size, 1)"
    clamp_template = (
        "least(greatest({}({}), own.docs * floor(own.rate)), own.docs * ceil(own.rate))"
    )
    candidates = f"array_distinct({array(clamp_template.format(round_fn, ideal_copies) for round_fn in ('floor', 'ceil'))})"
    residual = "(done.missing - own.size * copies)"
    next_state = struct(
        beyond_repair=f"greatest(own.least - {residual}, {residual} - own.most, 0D)",
        carried=f"abs({residual} - own.expected)",
        missing=residual,
        taken="array_append(done.taken, copies)",
    )
    next_beam = f"slice(sort_array(flatten(transform(beam, done -> transform({candidates}, copies -> {next_state})))), 1, {BEAM_WIDTH})"
    expected_words = "cells[0].expected + cells[0].docs * cells[0].size * cells[0].rate"
    initial_beam = array(
        [
            struct(
                beyond_repair="0D",
                carried="0D",
                missing=expected_words,
                taken=array([], "BIGINT"),
            )
        ]
    )
    buckets = with_column_once(
        buckets,
        "taken",
        f"aggregate(cells, {initial_beam}, (beam, own) -> {next_beam})[0].taken",
    )
    exploded = buckets.selectExpr(
        "source_size", "target", "inline(arrays_zip(cells, taken))"
    )
    return exploded.select(
        "cells.cell", "source_size", "target", "cells.rate", "cells.docs", "taken"
    )


def _compute_cutoffs(draws: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Compute each cell's `base` copies per document and the cutoff `border` below which a draw gets an extra copy.

    Of the `tied` rows whose draw equals the cutoff, `tied_up` also get an extra copy.
    """
    ranked = with_running_totals(
        draws.select("cell", "draw", "tied"), "cell", ["draw"], {"reached": "tied"}
    )
    joined = extend(
        join_lookup(ranked, copy_counts, "cell"),
        tied_up="taken % docs - (reached - tied)",
    )
    at_cutoff = joined.filter("tied_up >= 0 AND tied_up < tied")
    output_cols = ("cell", "source_size", "target", "rate", "tied", "tied_up")
    return project(at_cutoff, *output_cols, base="int(taken DIV docs)", border="draw")


def _with_copy_counts(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `copies`. The join avoids shuffling texts if `cutoffs` is small; only duplicates split by a cutoff are indexed."""
    joined = join_lookup(rows, cutoffs, "cell")
    needs_tiebreak = "draw = border AND tied_up > 0"
    with_copies = extend(joined, copies="base + int(draw < border)")
    if cutoffs.filter("tied_up > 0").isEmpty():
        return with_copies
    indexed_ties, _ = with_row_index(joined.filter(needs_tiebreak), ["cell"], "nth")
    resolved_ties = extend(
        indexed_ties, copies="base + int(nth % tied < tied_up)"
    ).drop("nth")
    return with_copies.filter(f"NOT ({needs_tiebreak})").unionByName(resolved_ties)


def _sampling_rate(max_copies: int) -> str:
    return f"if(size = 0, 0D, least({max_copies}D, exp(tilt * size)))"


def _join_on_source(
    rows: DataFrame, sources: DataFrame, how: str = "inner"
) -> DataFrame:
    renamed = sources.withColumnRenamed("source", "_source")
    return rows.join(renamed, rows["source"].eqNullSafe(renamed["_source"]), how).drop(
        "_source"
    )
