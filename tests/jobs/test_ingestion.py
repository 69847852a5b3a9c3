"""Compare the CSV ingestion jobs with a character-by-character reference parser."""

import math
import re
from pathlib import Path

import pandas as pd

from tabfit.operators import ingest, partitioning
from tabfit.plans import ingestion
from tabfit.sources.trips import FEATURES, NUMERICS
from tests import brute_force as brute
from tests import odd_tables
from tests.compare import assert_same, read_csv, read_parquet, to_pandas

NULL_MARKERS = {"", "NA", "N/A", "NaN", "null"}
LINE_KEY = ["file_name", "line_no"]


def parse_fields(line):
    """Split a CSV line into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state == "quoted":
            fields[-1] += character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1], state = fields[-1] + '"' * (state == "closed"), "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


def parse_number(field):
    is_decimal = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", field
    )
    return float(field) if is_decimal and math.isfinite(float(field)) else None


def parse_files(data_dir):
    """Yield the name, header, non-empty data lines and well-formed records of each file."""
    for name, file_df in brute.read(data_dir, "trip_csv_lines").groupby("file_name"):
        lines = dict(sorted(zip(file_df["line_no"], file_df["line"])))
        header = (parse_fields(lines[1]) if lines.get(1) else None) or []
        data = {
            line_no: parse_fields(line)
            for line_no, line in lines.items()
            if line_no > 1 and line
        }
        yield name, header, data, {
            n: fields
            for n, fields in data.items()
            if fields and len(fields) == len(header)
        }


def expected_trips(data_dir):
    rows = []
    for name, header, _, records in parse_files(data_dir):
        for line_no, fields in records.items() if set(FEATURES) <= set(header) else ():
            row = {"file_name": name, "line_no": line_no}
            for column in ("ID", *FEATURES, "total_cost"):
                field = fields[header.index(column)] if column in header else ""
                is_numeric = column in (*NUMERICS, "total_cost")
                row[column.lower()] = (
                    parse_number(field)
                    if is_numeric
                    else None if field in NULL_MARKERS else field
                )
            rows.append(row)
    return pd.DataFrame(rows)


def expected_ids(data_dir):
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "id": (
                fields[header.index("ID")] or None
                if "ID" in header
                else str(row_number)
            ),
            "generated": "ID" not in header,
        }
        for name, header, _, records in parse_files(data_dir)
        for row_number, (line_no, fields) in enumerate(records.items(), start=1)
    ]


def test_each_data_line_is_ingested_or_quarantined_exactly_once_after_rerun(
    spark, data_dir, out
):
    ingestion.ingest_trip_files(spark, data_dir, out)
    trips = to_pandas(ingestion.ingest_trip_files(spark, data_dir, out))
    assert_same(trips, expected_trips(data_dir), LINE_KEY)
    quarantine = read_parquet(out, "quarantine")
    lines = [
        {"file_name": name, "line_no": n}
        for name, _, data, _ in parse_files(data_dir)
        for n in data
    ]
    assert_same(pd.concat([trips[LINE_KEY], quarantine[LINE_KEY]]), lines, LINE_KEY)
    assert quarantine["reason"].notna().all()
    missing_by_file = {
        name: " ".join(sorted(set(FEATURES) - set(header)))
        for name, header, _, _ in parse_files(data_dir)
    }
    rejected = read_csv(out, "rejected_files").set_index("file_name")["missing_columns"]
    assert rejected.to_dict() == {
        name: missing for name, missing in missing_by_file.items() if missing
    }


def test_file_schemas(spark, data_dir):
    expected = [
        {
            "file_name": name,
            "n_lines": len(data),
            "missing_columns": sorted(set(FEATURES) - set(header)),
            "extra_columns": sorted(set(header) - {"ID", *FEATURES, "total_cost"}),
            "has_id": "ID" in header,
            "can_score": set(FEATURES) <= set(header),
            "can_fit": {*FEATURES, "total_cost"} <= set(header),
        }
        for name, header, data, _ in parse_files(data_dir)
    ]
    assert_same(ingestion.check_file_schemas(spark, data_dir), expected, ["file_name"])


def test_column_roles(spark, data_dir):
    documented = set(brute.read(data_dir, "variable_definitions")["column_name"])
    expected = []
    for name, header, _, records in parse_files(data_dir):
        for position, column in enumerate(header):
            values = [
                fields[position]
                for fields in records.values()
                if fields[position] not in NULL_MARKERS
            ]
            n_non_numeric = sum(parse_number(value) is None for value in values)
            role = {"ID": "id", "total_cost": "target"}.get(
                column, "categorical" if n_non_numeric else "numeric"
            )
            expected.append(
                (
                    name,
                    position,
                    column,
                    role,
                    len(values),
                    n_non_numeric,
                    column in documented,
                )
            )
    result = ingestion.infer_column_roles(spark, data_dir)
    assert_same(
        result,
        pd.DataFrame(expected, columns=result.columns),
        ["file_name", "position"],
    )


def test_explicit_roles_override_inference_except_for_id_and_target(spark, odd_dir):
    def get_roles(**overrides):
        result = ingestion.infer_column_roles(spark, odd_dir, **overrides).where(
            "file_name = 'full.csv'"
        )
        return dict(result.select("column_name", "role").collect())

    roles = get_roles(numerics=["total_male", "ID", "total_cost"])
    assert [roles[name] for name in ("total_male", "ID", "total_cost")] == [
        "numeric",
        "id",
        "target",
    ]
    assert roles["country"] == "categorical"
    assert get_roles(numerics=[], categories=["purpose"])["country"] == "ignored"


def test_row_ids(spark, data_dir):
    assert_same(
        ingestion.ensure_row_ids(spark, data_dir), expected_ids(data_dir), LINE_KEY
    )


def test_row_ids_when_files_span_blocks_and_headers_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(ingest, "LINES_PER_BLOCK", 7)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(partitioning, "ROWS_PER_SALT", 20)
    assert_same(
        ingestion.ensure_row_ids(spark, odd_dir), expected_ids(odd_dir), LINE_KEY
    )


def test_every_accepted_record_is_scored_with_its_id(spark, data_dir):
    trips = expected_trips(data_dir)
    predictions = trips[LINE_KEY].assign(
        predicted_cost=brute.predict_ridge_costs(brute.labelled(data_dir), trips)
    )
    expected = predictions.merge(pd.DataFrame(expected_ids(data_dir)))
    assert_same(ingestion.score_trip_files(spark, data_dir), expected, LINE_KEY)


def test_ingesting_raw_files_matches_ingesting_lines_table(spark, odd_dir, tmp_path):
    (tmp_path / "trip_files").mkdir()
    for name, lines in odd_tables.make_csv_files().items():
        (tmp_path / "trip_files" / name).write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300k")
    trips = to_pandas(ingestion.ingest_trip_files(session, str(tmp_path)))
    trips["file_name"] = [Path(path).name for path in trips["file_name"]]
    assert_same(trips, expected_trips(odd_dir), LINE_KEY)
