"""Pass a caller's columns through an operator without name collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tabfit.functions.sql import ident
from tabfit.roles import require_columns

# Duplicate rows share a key; rows with the same id but different text do not.
ROW_KEY = "concat_ws(':', doc_id, xxhash64(text))"


def set_aside(
    df: DataFrame, *input_cols: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Give all columns except `input_cols` temporary aliases to avoid collisions with intermediate columns.

    Also returns `restore(result_df, *new_cols)`, which selects the original columns still in `result_df`, under
    their original names, followed by `new_cols`. New columns replace original columns of the same name.
    """
    require_columns(df, input_cols)
    aliases = [
        (name, name if name in input_cols else f"_aside_{i}")
        for i, name in enumerate(df.columns)
    ]

    def restore(result_df: DataFrame, *new_cols: str) -> DataFrame:
        replaced = {name.lower() for name in new_cols}
        retained = [
            (name, alias)
            for name, alias in aliases
            if alias in result_df.columns and name.lower() not in replaced
        ]
        return result_df.selectExpr(
            *(f"{ident(alias)} AS {ident(name)}" for name, alias in retained),
            *map(ident, new_cols),
        )

    return df.toDF(*(alias for _, alias in aliases)), restore
