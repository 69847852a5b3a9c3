from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tabfit.llm import jobs
from tabfit.llm.hilbert import hilbert_index
from tabfit.llm.positions import with_row_index
from tabfit.llm.sharding import assign_shards, read_shards, write_shards
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_multiset,
    make_documents,
    with_conflicting_columns,
)


def assert_balanced_contiguous_shards(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(num_shards)]
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert max(sizes) - min(sizes) <= 1
    assert [row.slot for row in sorted_rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    axes = [f"x{axis}" for axis in range(dimensions)]
    grid = spark.range(1 << dimensions * bits)
    grid = grid.selectExpr(
        *(
            f"shiftright(id, {i * bits}) % {1 << bits} AS {axis}"
            for i, axis in enumerate(axes)
        )
    )
    curve = (
        grid.selectExpr("*", f"{hilbert_index(axes, bits)} AS place")
        .toPandas()
        .sort_values("place")
    )
    assert curve["place"].tolist() == list(range(len(curve)))
    assert (np.abs(np.diff(curve[axes], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_any_dimension_prunes_most_files(spark, out):
    dimensions = ["site", "weight", "day"]
    df = spark.range(8000).selectExpr(
        "id AS doc_id",
        "md5(string(id)) AS site",
        "exp(pmod(hash(id, 2), 1000) / 100) AS weight",
        "date_add(DATE'2024-01-01', pmod(hash(id, 3), 365)) AS day",
    )
    manifest = write_shards(
        assign_shards(df, dimensions, 64), dimensions, out
    ).toPandas()
    assert manifest.groupby("shard")["rows"].sum().tolist() == [125] * 64
    for name in dimensions:
        mins, maxs = manifest[f"least_{name}"], manifest[f"greatest_{name}"]
        assert (
            np.mean(
                [
                    ((mins <= row[name]) & (row[name] <= maxs)).mean()
                    for row in df.take(50)
                ]
            )
            < 0.45
        )
    actual = read_shards(
        spark,
        out,
        {"site": ("3", "6"), "weight": (None, 10), "day": (date(2024, 7, 1), None)},
    )
    expected = df.where(
        "site BETWEEN '3' AND '6' AND weight <= 10 AND day >= '2024-07-01'"
    )
    assert collect_multiset(actual.select(df.columns)) == collect_multiset(expected)
    assert 0 < len(actual.inputFiles()) < len(manifest) / 4


def test_large_shard_respects_rows_per_file_and_round_trips(spark, out):
    texts = ODD_TEXTS * 10
    docs = with_conflicting_columns(
        make_documents(spark, texts, doc_id=[None, 1] * 40), "file", "rows", "_metadata"
    )
    sharded = assign_shards(docs, ["n_chars", "odd.name"], 2)
    manifest = write_shards(
        sharded, ["n_chars", "odd.name"], out, rows_per_file=15
    ).collect()
    for entry in manifest:
        slots = pd.read_parquet(f"{out}/shards/{entry.file}")["slot"].tolist()
        assert slots == sorted(slots) and len(slots) == entry.rows <= 15
        assert (slots[0], slots[-1]) == (entry.least_slot, entry.greatest_slot)
    assert collect_multiset(read_shards(spark, out, {})) == collect_multiset(sharded)
    assert collect_multiset(
        read_shards(spark, out, {"n_chars": (None, None)})
    ) == collect_multiset(sharded.where("text IS NOT NULL"))
    empty_df = read_shards(spark, out, {"odd.name": ("x", "y")})
    assert empty_df.dtypes == sharded.dtypes and empty_df.count() == 0


def test_shards_are_balanced_with_nulls_ties_and_skew(spark):
    texts = [*ODD_TEXTS * 20, "x" * 1_000_000, *["same"] * 80]
    ids = [None, *range(160), *[7] * 80]
    sources = [None, "é", "'", "b" * 500] * 40 + ["hot"] * 81
    docs = with_conflicting_columns(
        make_documents(spark, texts, doc_id=ids, source=sources, lang=[None] * 241),
        "shard",
        "position",
    )
    sharded = assign_shards(docs, ["source", "lang", "n_chars"], 16)
    assert_balanced_contiguous_shards(sharded.collect(), 16)
    assert collect_multiset(
        sharded.drop("curve_index", "shard", "slot")
    ) == collect_multiset(docs.drop("shard"))
    assert collect_multiset(
        assign_shards(docs.repartition(7), ["source", "lang", "n_chars"], 16)
    ) == collect_multiset(sharded)


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(spark, out, count):
    sharded = assign_shards(
        make_documents(spark, ["a"] * count), ["source", "n_chars"], 16
    )
    assert write_shards(sharded, ["source", "n_chars"], out).count() == count
    rows = read_shards(spark, out, {}).collect()
    assert len(rows) == count
    assert_balanced_contiguous_shards(rows, 16)


def test_cells_are_balanced_with_outlier_shared_prefix_and_long_tail(spark):
    columns = {
        "time": "timestamp_seconds(if(id = 0, 0, 1700000000 + id * 300))",
        "url": "concat(repeat('x', 500), md5(string(id)))",
        "tail": "if(id < 9000, id DIV 2, id)",
    }
    df = spark.range(16_384).selectExpr(
        "id AS doc_id", *(f"{expr} AS {name}" for name, expr in columns.items())
    )
    for name in columns:
        sharded = assign_shards(df, [name], 16).toPandas()
        assert sharded["curve_index"].value_counts().tolist() == [64] * 256
        assert (
            sharded.sort_values(["shard", "slot"])
            .groupby("shard")[name]
            .max()
            .is_monotonic_increasing
        )


def test_range_partitions_are_balanced_by_bytes_when_large_rows_sort_together(spark):
    df = spark.range(2000).selectExpr(
        "id", "repeat('x', if(id < 1800, 10, 100000)) AS text"
    )
    indexed, row_count = with_row_index(df, ["id"], "place")
    sizes = (
        indexed.selectExpr("input_file_name() AS file", "length(text) AS size")
        .groupBy("file")
        .sum()
        .collect()
    )
    assert max(size for _, size in sizes) < 0.3 * 200 * 100_000
    assert indexed.where("id = place AND text IS NOT NULL").count() == row_count == 2000


def test_shard_layout_job_matches_in_memory_reference(spark, given_tables):
    docs = pd.read_parquet(given_tables / "sf0.001" / "documents.parquet")
    docs["size"] = [len(text.encode()) + 1 for text in docs["text"]]
    cells = ((docs[["source", "lang", "size"]].rank() - 0.5) * 256 // len(docs)).astype(
        int
    )
    docs["place"] = (
        spark.createDataFrame(cells).selectExpr(hilbert_index([*cells], 8)).toPandas()
    )
    docs = docs.sort_values(["place", "doc_id"]).assign(
        shard=np.arange(len(docs)) * 16 // len(docs)
    )
    expected = zip(docs["doc_id"], docs["shard"], docs.groupby("shard").cumcount())
    layout = jobs.shard_layout(spark, str(given_tables / "sf0.001"))
    assert collect_multiset(layout.select("doc_id", "shard", "slot")) == Counter(
        expected
    )
