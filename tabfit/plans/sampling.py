"""Jobs that split and sample the training trips. Assignment is deterministic and based only on trip ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfit.frames import project
from tabfit.operators.splits import (
    SplitSpec,
    balanced_folds,
    assign_splits,
    fractional_split,
    folds_with_remainder_last,
    sample_rows,
)
from tabfit.plans.settings import (
    DEV_FRACTION,
    FOLDS,
    KERNEL_SUPPORT,
    VALIDATION_FRACTION,
)
from tabfit.session import run_concurrently
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.trips import ID, read_train


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the trips into exactly 80% `dev` and 20% `holdout`, and write both tables.

    `is_validation` flags the 20% held out by jobs that use a validation set instead.
    """
    outputs = OutputFolder(spark, output_dir, "holdout_split")
    specs = {
        "_side": SplitSpec(fractional_split(DEV_FRACTION)),
        "_validation": SplitSpec(fractional_split(VALIDATION_FRACTION)),
    }
    trips = assign_splits(read_train(spark, data_dir), ID, specs)
    run_concurrently(
        spark,
        lambda: outputs.table("dev", trips.filter("_side = 0").drop(*specs)),
        lambda: outputs.table("holdout", trips.filter("_side = 1").drop(*specs)),
    )
    return project(
        trips,
        ID,
        split="if(_side = 0, 'dev', 'holdout')",
        is_validation="_validation = 0",
    )


def kfold_assign(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """Assign each trip to a fold, with the remainder spread over the first folds or put in the last."""
    specs = {
        "fold": SplitSpec(balanced_folds(folds)),
        "fold_rest_last": SplitSpec(folds_with_remainder_last(folds)),
    }
    return assign_splits(read_train(spark, data_dir).select(ID), ID, specs)


def bounded_sample(
    spark: SparkSession, data_dir: str, size: int = KERNEL_SUPPORT
) -> DataFrame:
    """Sample at most `size` trips without replacement. A smaller sample is a prefix of a larger one."""
    return sample_rows(read_train(spark, data_dir), ID, size)
