"""Tests for the partitioning of cached design matrix rows."""

from tabfit.operators import partitioning
from tabfit.operators.design import Design
from tabfit.operators.packed import Target, pack


def test_cached_partition_size_is_bounded_for_unsplittable_input(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_PARTITION_BYTES", 16 * 300)
    df = spark.range(1000, numPartitions=1).selectExpr("double(id) AS x", "1D AS y")
    with pack(Design(("x",), {"x": "x"}), df, Target("y")).cached() as packed:
        pdf = (
            packed.frame.selectExpr("spark_partition_id() AS task", "_x0")
            .toArrow()
            .to_pandas()
        )
    assert pdf["task"].value_counts().max() <= 300 and sorted(pdf["_x0"]) == list(
        range(1000)
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
