"""Tests for selecting waterfall examples from persisted SHAP contributions."""

import pandas as pd
import pytest

from tabfit.operators.explain import Explanation


@pytest.mark.parametrize(
    "n, key, prediction",
    [
        (90, "id", "id"),
        (90, "nullif(id % 7, 3)", "id % 4"),
        (90, "'one'", "1"),
        (0, "id", "id"),
    ],
)
def test_persisted_contributions_produce_the_same_waterfalls(
    spark, out, n, key, prediction
):
    explanation, df = write_explanation(spark, out, n, key, prediction)
    expected = explanation.waterfalls(df, "id").orderBy("example", "step").collect()
    assert (
        explanation.waterfalls(df, "id", written=True)
        .orderBy("example", "step")
        .collect()
        == expected
    )
    assert len(expected) == (6 if n else 0)


def test_reads_contributions_only_from_files_containing_an_example(
    spark, tmp_path, out
):
    explanation, df = write_explanation(spark, out, 90, "id", "id")
    waterfalls = explanation.waterfalls(df, "id", written=True)
    for partition_id, file in enumerate(sorted(tmp_path.glob("out/part-*"))):
        if partition_id not in (0, 4, 8):
            # Deliberately corrupt the file so that any attempt to read it fails.
            file.write_bytes(bytes(file.stat().st_size))
    assert {(row["example"], row["id"]) for row in waterfalls.collect()} == {
        ("low", 0),
        ("median", 44),
        ("high", 89),
    }


def write_explanation(spark, path, n, key_expr, prediction_expr):
    columns = (
        f"{key_expr} AS id",
        f"double({prediction_expr}) AS prediction",
        "-double(id) AS shap_1",
        "id % 5D AS shap_2",
    )
    spark.range(n, numPartitions=9).selectExpr(*columns).write.parquet(path)
    df = spark.read.parquet(path)
    top_terms = pd.DataFrame({"rank": [1, 2], "position": [2, 1], "term": ["b", "a"]})
    return Explanation(None, df, 10.0, top_terms), df
