"""Permutation importance: the increase in a linear model's error when one feature's values are permuted.

A fitted value is a sum of per-feature contributions. Rows are therefore reduced to those contributions,
ranked once per permutation and joined on rank, so a single join covers all features.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tabfit.frames import aggregate, extend, collect_to_pandas, project
from tabfit.functions.sql import array, number
from tabfit.operators.models import LinearModel
from tabfit.operators.ordering import choose_block_count, with_row_number
from tabfit.operators.packed import pack
from tabfit.operators.scoring import predict_columns
from tabfit.operators.splits import SEED, order_key
from tabfit.sources.scratch import scratch_tables

# Changes below this fraction of the baseline error are floating-point noise.
NEGLIGIBLE_CHANGE = 1e-9


def compute_permutation_importance(
    model: LinearModel, df: DataFrame, id_column: str, seeds: Sequence[int]
) -> pd.DataFrame:
    """Return each feature's mean `importance`, its standard deviation across permutations, and the `baseline_mae`.

    Each seed defines a permutation: the i-th row in the default order takes the value of the i-th row in the
    seed's order. The model's design must have no product terms.
    """
    design = model.design
    packed = pack(model.design, df, model.target, keep=[id_column]).labelled()
    if design.products:
        raise ValueError(
            "a feature has no contribution of its own in a design with products"
        )
    features = [*design.numerics, *design.vocabulary.columns]
    weights = np.zeros((design.n_terms, len(features)))
    for i, terms in enumerate(
        [*range(1, len(design.monomials)), *packed.layout.indicators]
    ):
        weights[terms, i] = model.fit.coefficients[terms]
    contribution_columns = [f"_part{i}" for i in range(len(features))]
    contributions_df = predict_columns(
        packed,
        lambda block: block.times(weights),
        contribution_columns,
        [id_column, "_actual"],
    )
    fitted_expr = " + ".join([number(model.fit.coefficients[0]), *contribution_columns])
    sort_keys_expr = array(order_key(id_column, seed) for seed in (SEED, *seeds))

    with scratch_tables(df.sparkSession) as materialize:
        scored_df = materialize(
            project(
                contributions_df,
                id_column,
                "_actual",
                _fitted=fitted_expr,
                _parts=array(contribution_columns),
            )
        )
        exploded_df = scored_df.selectExpr(
            f"posexplode({sort_keys_expr}) AS (shuffle, key)",
            "_actual",
            "_fitted",
            "_parts",
        )
        numbered_df, n_rows = with_row_number(exploded_df, ["shuffle", "key"], "number")
    ranked_df = extend(
        numbered_df, place=f"number - shuffle * {n_rows // (len(seeds) + 1)}L"
    )
    permuted_df = project(
        ranked_df.where("shuffle > 0"), "place", "shuffle", donated="_parts"
    )
    baseline_df = ranked_df.where("shuffle = 0").drop("shuffle")
    n_blocks = choose_block_count(ranked_df, n_rows)
    joined_df = baseline_df.repartition(n_blocks, "place").join(
        permuted_df.repartition(n_blocks, "place"), "place"
    )

    def abs_error_expr(fitted_expr: str) -> str:
        return f"abs({model.target.prediction(fitted_expr)} - _actual)"

    permuted_errors = (
        abs_error_expr(f"(_fitted + (donated[{i}] - _parts[{i}]))")
        for i in range(len(features))
    )
    agg_exprs = {
        column: f"avg({error_expr} - before)"
        for column, error_expr in zip(contribution_columns, permuted_errors)
    }
    metrics = collect_to_pandas(
        aggregate(
            extend(joined_df, before=abs_error_expr("_fitted")),
            ["shuffle"],
            mae="avg(before)",
            **agg_exprs,
        )
    )

    mae_increases = metrics[contribution_columns]
    baseline_mae = metrics["mae"].mean()
    summary = pd.DataFrame(
        {
            "importance": mae_increases.mean(),
            "importance_std": mae_increases.std(ddof=0),
        }
    )
    summary = summary.mask(
        summary.abs() < NEGLIGIBLE_CHANGE * baseline_mae, 0.0
    ).reset_index(drop=True)
    return summary.assign(feature=features, baseline_mae=baseline_mae)
