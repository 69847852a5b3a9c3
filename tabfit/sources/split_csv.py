"""Parallel reader for CSV files with multiline quoted values.

Spark splits a file into ranges of whole lines, but a task cannot tell whether its range starts inside quotes.
The first pass counts each range's quotes, and its records for both possible starting states. Cumulative quote
parity then determines the actual state, and the second pass parses. Only fragments of the few records that
span a range boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabfit.errors import QuotingError
from tabfit.frames import aggregate, project
from tabfit.session import default_settings
from tabfit.sources.scratch import stored

RECORD_NO, LINE_NO = "_record_no", "_line_no"
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

_QUOTE, _COMMA, _LINE_FEED, _RETURN = b'",\n\r'

_Range = tuple[str, int]


@dataclass(frozen=True)
class _Position:
    """Parser state at a line boundary: the `lines` and complete `records` so far, and whether it is inside quotes."""

    lines: int = 0
    records: int = 0
    quoted: bool = False
    sound: bool = True

    def after(self, delta: _Position) -> _Position:
        """Return this position advanced by the relative position `delta`."""
        return _Position(
            self.lines + delta.lines,
            self.records + delta.records,
            delta.quoted,
            self.sound and delta.sound,
        )


class _LineBuffer:
    """A byte buffer of consecutive lines, where line `i` follows the line feed at offset `feeds[i]`."""

    def __init__(self, lines: pa.Array) -> None:
        self.data = (
            b"\n%b\n"
            % pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[
                0
            ].as_buffer()
        )
        self._bytes = np.frombuffer(self.data, np.uint8)
        self.feeds, self._quotes, self._returns = (
            np.flatnonzero(self._bytes == byte) for byte in b'\n"\r'
        )

    def __len__(self) -> int:
        return len(self.feeds) - 1

    def quoted_at_feeds(self, in_quotes: bool) -> np.ndarray:
        return (np.searchsorted(self._quotes, self.feeds) + in_quotes) % 2 == 1

    def ends_record(self, in_quotes: bool) -> np.ndarray:
        """Return a mask of the lines that end a record. Blank lines never do."""
        non_blank = np.diff(self.feeds) > 1 + (
            self._bytes[self.feeds[1:] - 1] == _RETURN
        )
        return non_blank & ~self.quoted_at_feeds(in_quotes)[1:]

    def step(self, in_quotes: bool) -> _Position:
        """Return the relative position after these lines. A stray quote or carriage return makes `sound` false."""
        opening = self._quotes[int(in_quotes) :: 2]
        closing = self._quotes[1 - in_quotes :: 2]
        unquoted_returns = self._returns[
            (np.searchsorted(self._quotes, self._returns) + in_quotes) % 2 == 0
        ]
        is_valid = (
            np.isin(self._bytes[opening - 1], [_QUOTE, _COMMA, _LINE_FEED]).all()
            and np.isin(
                self._bytes[closing + 1], [_QUOTE, _COMMA, _LINE_FEED, _RETURN]
            ).all()
            and (self._bytes[unquoted_returns + 1] == _LINE_FEED).all()
        )
        return _Position(
            len(self),
            int(self.ends_record(in_quotes).sum()),
            len(self._quotes) % 2 != in_quotes,
            bool(is_valid),
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Parse a CSV file, or a folder of files with the same header, into a materialised table of strings.

    `RECORD_NO` numbers records from 1 across files in name order, and `LINE_NO` is each record's starting
    line in its file. Empty values become null and blank lines are skipped. Quoting that violates RFC 4180
    raises `QuotingError` before parsing, and a record with the wrong number of fields fails the job.
    """
    # If a column name contains a line feed, Spark treats the header's trailing carriage return as data.
    column_names = [
        name.removesuffix("\r") for name in spark.read.csv(path, **CSV_OPTIONS).columns
    ]
    fields = [f"field{i}" for i in range(len(column_names))]
    schema = ", ".join(
        [
            "record bigint, line bigint, piece string",
            *(f"{field} string" for field in fields),
        ]
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_records(
        data: bytes, record_numbers: np.ndarray, lines: np.ndarray
    ) -> list[pa.RecordBatch]:
        table = csv.read_csv(
            pa.py_buffer(data),
            csv.ReadOptions(
                column_names=fields, use_threads=False, block_size=len(data) + 1
            ),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                column_types=dict.fromkeys(fields, "str"),
                null_values=[""],
                strings_can_be_null=True,
            ),
        )
        return pa.table(
            [record_numbers, lines, pa.nulls(len(lines)), *table.columns],
            schema=arrow_schema,
        ).to_batches()

    def parse_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions: dict[_Range, _Position] = {}
        for range_key, lines in _iter_lines_by_range(batches):
            pos, (file_no, record_offset) = (
                positions.get(range_key, range_starts[range_key]),
                file_info[range_key[0]],
            )
            positions[range_key] = pos.after(lines.step(pos.quoted))
            end_mask = lines.ends_record(pos.quoted)
            boundaries = np.flatnonzero(~lines.quoted_at_feeds(pos.quoted))
            # Headers get negative record numbers.
            index_in_file = pos.records + end_mask.cumsum() - end_mask
            record_numbers = np.where(
                index_in_file > 0, record_offset + index_in_file, -file_no
            )
            first, last = (
                boundaries[[0, -1]] if len(boundaries) else (len(lines), len(lines))
            )
            for start, stop in ((0, first), (last, len(lines))):
                if start < stop:
                    fragment = lines.data[
                        lines.feeds[start] : lines.feeds[stop]
                    ].decode()
                    row = {
                        "record": record_numbers[start],
                        "line": pos.lines + start + 1,
                        "piece": fragment,
                    }
                    yield pa.RecordBatch.from_pylist([row], arrow_schema)
            if len(record_starts := boundaries[:-1][end_mask[boundaries[1:] - 1]]):
                data = lines.data[lines.feeds[first] : lines.feeds[last] + 1]
                yield from parse_records(
                    data, record_numbers[record_starts], pos.lines + record_starts + 1
                )

    def parse_reassembled(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from parse_records(
                f"{''.join(batch['text'].to_pylist())}\n".encode(),
                batch["record"],
                batch["line"],
            )

    # Both passes must use the same file splits, even if the cluster is resized between them.
    with default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        range_columns = {
            "file": "_metadata.file_path",
            "start": "_metadata.file_block_start",
        }
        lines_df = project(
            spark.read.text(path, lineSep="\n"),
            **range_columns,
            line="make_valid_utf8(value)",
        )
        range_starts, file_info = _resolve_range_starts(lines_df)
        records_df = stored(lines_df.mapInArrow(parse_ranges, schema))
    concat_expr = "array_join(array_sort(collect_list(struct(line, piece))).piece, '')"
    reassembled_df = aggregate(
        records_df.where("piece IS NOT NULL"),
        ["record"],
        text=concat_expr,
        line="min(line)",
    )
    records_df = records_df.where("piece IS NULL").union(
        stored(reassembled_df.mapInArrow(parse_reassembled, schema))
    )
    if (
        len(file_info) > 1
        and records_df.where("record < 0").select(fields).distinct().count() > 1
    ):
        raise ValueError(f"the files in {path} do not share one header")
    return (
        records_df.where("record > 0")
        .drop("piece")
        .toDF(RECORD_NO, LINE_NO, *column_names)
    )


def _resolve_range_starts(
    lines_df: DataFrame,
) -> tuple[dict[_Range, _Position], dict[str, tuple[int, int]]]:
    """Return each range's start position in its file, and each file's number and count of preceding data records."""

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), chunks in groupby(
            _iter_lines_by_range(batches), key=lambda chunk: chunk[0]
        ):
            deltas = [_Position(quoted=False), _Position(quoted=True)]
            for _, lines in chunks:
                deltas = [delta.after(lines.step(delta.quoted)) for delta in deltas]
            encoded_deltas = [list(map(int, astuple(delta))) for delta in deltas]
            yield pa.record_batch(
                {"file": [file], "start": [start], "steps": [encoded_deltas]}
            )

    range_stats = sorted(
        lines_df.mapInArrow(
            scan_ranges, "file string, start bigint, steps array<array<bigint>>"
        ).collect()
    )
    range_starts, file_info, record_offset = {}, {}, 0
    for file, ranges in groupby(range_stats, key=lambda row: row["file"]):
        file_info[file], pos = (len(file_info) + 1, record_offset), _Position()
        for _, start, deltas in ranges:
            range_starts[file, start], pos = pos, pos.after(
                _Position(*deltas[pos.quoted])
            )
        if pos.quoted or not pos.sound:
            raise QuotingError(
                f"{file} has a stray quote or carriage return, so its records cannot be told apart"
            )
        record_offset += max(pos.records - 1, 0)
    return range_starts, file_info


def _iter_lines_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_Range, _LineBuffer]]:
    for batch in batches:
        run_ends = {
            end
            for name in ("file", "start")
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, stop in pairwise([0, *sorted(run_ends)]):
            yield (
                batch["file"][start].as_py(),
                batch["start"][start].as_py(),
            ), _LineBuffer(batch["line"][start:stop])
