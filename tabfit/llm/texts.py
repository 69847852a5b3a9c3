"""Apply vectorised functions to the `text` column in size-bounded slices, without splitting any text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabfit.functions.sql import ident

SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_CONF = {_BATCH_BYTES_SETTING: str(SLICE_BYTES)}
VALID_TEXT = "make_valid_utf8(coalesce(string(text), ''))"


def configure_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to `SLICE_BYTES`, unless a batch size is already configured.

    Spark defaults to 64 MB, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def map_texts(
    docs: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    using: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to `text` and return the `keep` columns (default: all) plus the columns in `schema`.

    `func` receives an Arrow array of texts, with nulls as empty strings, and one array per column in
    `using`. It returns one array per new column; these replace existing columns with the same names.
    Each call receives at most `slice_bytes` of text plus one additional text.
    """
    added_schema = StructType.fromDDL(schema)
    replaced_cols = {name.lower() for name in added_schema.names}
    keep_cols = [
        name
        for name in (docs.columns if keep is None else keep)
        if name.lower() not in replaced_cols
    ]
    input_df = docs.selectExpr(*map(ident, keep_cols), VALID_TEXT, *map(ident, using))
    input_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    output_schema = StructType(
        input_df.schema.fields[: len(keep_cols)] + added_schema.fields
    )
    arrow_types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_slice_bounds(
                batch.column(len(keep_cols)), slice_bytes
            ):
                columns = batch.slice(start, stop - start).columns
                results = map(pa.array, func(*columns[len(keep_cols) :]), arrow_types)
                yield pa.record_batch(
                    [*columns[: len(keep_cols)], *results], names=output_schema.names
                )

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *keep_cols, *added_schema.names
    )


def replace_spans(docs: DataFrame, replacement: str = "") -> DataFrame:
    """Replace each of a text's `spans` with `replacement`, merging overlapping spans. Null texts stay null.

    Spans are sorted structs with a `start` and an exclusive `end`, measured in code points.
    """

    def replace(
        valid_texts: pa.Array, texts: pa.Array, spans: pa.Array
    ) -> list[pa.Array]:
        has_spans = pc.greater(pc.list_value_length(spans), 0).fill_null(False)
        pairs = zip(
            valid_texts.filter(has_spans).to_pylist(),
            spans.filter(has_spans).to_pylist(),
        )
        updated = pa.array(
            [replacement.join(_iter_text_between_spans(*pair)) for pair in pairs],
            texts.type,
        )
        return [pc.replace_with_mask(texts, has_spans, updated)]

    replaced_df = map_texts(docs, replace, "text string", using=["text", "spans"])
    return replaced_df.selectExpr(*map(ident, docs.columns))


def iter_slice_bounds(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    """Return (start, stop) indices of slices that each hold at most `slice_bytes` plus one additional text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // slice_bytes, prepend=-1)
    )
    return pairwise([*starts, len(texts)])


def _iter_text_between_spans(text: str, spans: list[dict]) -> Iterator[str]:
    cursor = 0
    for span in spans:
        if span["start"] >= cursor:
            yield text[cursor : span["start"]]
        cursor = max(cursor, span["end"])
    yield text[cursor:]
