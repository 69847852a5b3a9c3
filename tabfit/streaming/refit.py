"""Incremental refitting of a linear model as training rows are inserted, updated, deleted or expired."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tabfit.algebra.estimators import Estimator
from tabfit.algebra.moments import SufficientStats
from tabfit.frames import extend, collect_to_pandas, create_dataframe
from tabfit.functions.values import is_finite
from tabfit.operators.cross_products import (
    design_moments,
    moments_by_part,
    moments_from_entries,
)
from tabfit.operators.design import Design
from tabfit.operators.packed import Target, pack
from tabfit.session import run_concurrently
from tabfit.streaming.standing import build_changelog
from tabfit.streaming.upserts import INITIAL_BATCH_ID, UpsertTable

STATE_ENTRIES = 2048

_SUMS_SCHEMA = "i int, j int, total double"
_COEFFICIENTS_SCHEMA = "term string, coefficient double, n_rows bigint"
# Sentinel value of `i` for the rows that store the origin of the moments.
_ORIGIN = -1


class RunningFit:
    """Fits a model on the latest message per key, excluding those with no target or past the optional `horizon`.

    Moments are additive, so each batch needs only its own `changes`: retracted rows are subtracted and
    inserted rows are added. Each update reads the sums as of the previous batch and writes under its own
    batch ID, so replays are idempotent. See `build_changelog` for `num_buckets`, which must not change
    when resuming from a checkpoint.
    """

    def __init__(
        self,
        folder: str,
        stream: DataFrame,
        design: Design,
        target: Target,
        estimator: Estimator,
        key: str,
        order_by: Sequence[str],
        horizon: timedelta | None = None,
        num_buckets: int | None = STATE_ENTRIES,
    ) -> None:
        self._spark = spark = stream.sparkSession
        self._design, self._estimator = design, estimator
        self._packed = pack(design, stream, target, keep=[key, *order_by])
        self.changes = build_changelog(
            self._packed.frame, key, order_by, horizon, num_buckets
        )
        self.sums = UpsertTable(
            spark, f"{folder}/sums", StructType.fromDDL(_SUMS_SCHEMA), ["i", "j"]
        )
        self.coefficients = UpsertTable(
            spark,
            f"{folder}/coefficients",
            StructType.fromDDL(_COEFFICIENTS_SCHEMA),
            ["term"],
        )

    def start_from(self, train_df: DataFrame) -> None:
        """Initialise the sums from a training table, unless they already exist. These rows never expire."""
        if not self.sums.exists():
            target = self._packed.target
            labelled_df = train_df.where(is_finite(target.column))
            self._store_sums(
                design_moments(pack(self._design, labelled_df, target)),
                INITIAL_BATCH_ID,
            )

    def update(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of `self.changes` and write the updated coefficients."""
        packed = (
            replace(self._packed, frame=extend(changes_df, stands="int(stands)"))
            .labelled()
            .only(["stands"])
        )
        previous_moments, deltas = run_concurrently(
            self._spark,
            lambda: self._stored_sums(before=batch_id),
            lambda: moments_by_part(packed, ["stands"]),
        )
        retracted, inserted = (
            deltas.get(("stands", flag), moments_from_entries(packed.layout))
            for flag in (0, 1)
        )
        moments = previous_moments + inserted - retracted
        columns = {
            "coefficient": self._estimator.fit(moments).coefficients,
            "n_rows": moments.n,
        }
        coefficients_df = self._design.per_term(
            self._spark, columns, "coefficient double, n_rows bigint"
        )
        run_concurrently(
            self._spark,
            lambda: self._store_sums(moments, batch_id),
            lambda: self.coefficients.replace(coefficients_df.coalesce(1), batch_id),
        )

    def _store_sums(self, moments: SufficientStats, batch_id: int) -> None:
        origin = {"i": _ORIGIN, "j": range(moments.n_terms), "total": moments.origin}
        sums_pdf = pd.concat(map(pd.DataFrame, [origin, moments.entries()]))
        self.sums.replace(
            create_dataframe(self._spark, sums_pdf, _SUMS_SCHEMA).coalesce(1), batch_id
        )

    def _stored_sums(self, before: int) -> SufficientStats:
        sums_pdf = collect_to_pandas(self.sums.read(before))
        layout = self._packed.layout
        origin = sums_pdf[sums_pdf["i"] == _ORIGIN]
        entries = sums_pdf[sums_pdf["i"] != _ORIGIN]
        return moments_from_entries(
            layout, entries, np.bincount(origin["j"], origin["total"], layout.n_terms)
        )
