"""Tests for parallel reads of a single CSV file, checked against Python's `csv` module and Spark's whole-file reader."""

import csv
import io
import random

import pytest
from pyspark.errors import PythonException

from tabfit.errors import QuotingError
from tabfit.plans import ingestion
from tabfit.sources import split_csv, tables
from tests.compare import read_parquet

# Synthetic field values, including some that look like complete CSV records.
VALUES = [
    "plain",
    "",
    "NA",
    "a,b",
    '"',
    '""',
    'x"\n"y',
    "\n",
    "1,2,3\n4,5,6\n",
    " é ",
    "\ufeff\U0001f993\uffff",
    "#\\",
]


@pytest.fixture
def splitting(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def to_csv_text(records, ending="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending).writerows(records)
    return buffer.getvalue()


def sample(num_rows, values=VALUES):
    rng = random.Random(num_rows)
    return [
        ["size", "two\nlines", "note"],
        *([str(i / 2), *rng.choices(values, k=2)] for i in range(num_rows)),
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_each_record_exactly_once_with_record_and_line_numbers(
    spark, splitting, tmp_path, ending
):
    records = sample(200, [*VALUES, "a\r\nb"])
    records[50][1] = "longer than several ranges\n" * 100
    text = (
        to_csv_text(records[:90], ending)
        + ending * 2
        + to_csv_text(records[90:], ending).removesuffix(ending)
    )
    (tmp_path / "t.csv").write_bytes(f"\ufeff{text}".encode())
    reader = csv.reader(io.StringIO(text, newline="\n"))
    expected = []
    while (line_no := reader.line_num + 1) and (
        record := next(reader, None)
    ) is not None:
        expected += [
            (len(expected), line_no, *(value or None for value in record))
        ] * bool(record)

    assert splitting.read.text(str(tmp_path / "t.csv")).rdd.getNumPartitions() > 8
    df = split_csv.read_records(splitting, str(tmp_path / "t.csv"))
    assert (
        df.columns[2:] == records[0]
        and sorted(map(tuple, df.collect())) == expected[1:]
    )


def test_split_reader_matches_whole_file_types_values_and_ids(
    spark, splitting, tmp_path, monkeypatch
):
    (tmp_path / "t.csv").mkdir()
    for name, num_rows in {"b": 60, "a": 40, "header only": 0}.items():
        (tmp_path / "t.csv" / name).write_text(to_csv_text(sample(num_rows)))
    whole_file_df = tables.read_table(spark, str(tmp_path), "t", id_column="code")
    monkeypatch.setattr(tables, "MAX_WHOLE_FILE_BYTES", 100)
    split_df = tables.read_table(splitting, str(tmp_path), "t", id_column="code")
    assert split_df.dtypes == whole_file_df.dtypes and sorted(
        split_df.collect()
    ) == sorted(whole_file_df.collect())
    assert not any(str(tmp_path) in file for file in split_df.inputFiles())


def test_unescaped_quote_raises_or_falls_back_to_whole_file_reader(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_WHOLE_FILE_BYTES", 0)
    (tmp_path / "t.csv").write_text('a,b\n5" nail,1\n7" nail,2\n')
    with pytest.raises(QuotingError, match="t.csv"):
        ingestion.load_large_csv(spark, str(tmp_path), file="t.csv")
    assert tables.read_csv(spark, str(tmp_path / "t.csv")).collect() == [
        ('5" nail', 1),
        ('7" nail', 2),
    ]


@pytest.mark.parametrize(
    "files, error",
    [
        (['a,b\n1,"open\n'], QuotingError),
        (["a,b\n1,2,3\n"], PythonException),
        (["a,b\n1,2\n", "b,a\n"], ValueError),
    ],
)
def test_rejects_malformed_files(spark, tmp_path, files, error):
    for i, text in enumerate(files):
        (tmp_path / f"{i}.csv").write_text(text)
    with pytest.raises(error):
        split_csv.read_records(spark, str(tmp_path))


def test_load_large_csv_infers_schema_from_all_values_and_writes_table(
    spark, tmp_path, out
):
    (tmp_path / "trips_test.csv").write_text(
        'id,n,mixed\n007,1.5,2\nNA,"NA","two\nlines"\n9,,"N/A"\n'
    )
    rows = sorted(ingestion.load_large_csv(spark, str(tmp_path), out).collect())
    assert rows == [
        (1, 2, "007", 1.5, "2"),
        (2, 3, "NA", None, "two\nlines"),
        (3, 5, "9", None, None),
    ]
    assert list(read_parquet(out, "table")) == [
        "record_no",
        "line_no",
        "id",
        "n",
        "mixed",
    ]
