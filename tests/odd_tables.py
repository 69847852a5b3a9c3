"""Small test tables covering edge cases. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import csv
import io
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tabfit.sources.trips import CATEGORIES, FEATURES, NUMERICS

START = 1_740_960_000 * 10**6
MINUTE = 60 * 10**6
TIMESTAMP = pa.timestamp("us", tz="UTC")

LEVELS = {
    "country": [
        "",
        " Aland",
        "ALAND",
        "Aland",
        "Unknown",
        "Vélo",
        "Vélo",
        "～",
        "\U0001f993",
    ],
    "purpose": ["it's", 'say "hi"', "a,b", "`tick`.dot", "back\\slash", "${env:HOME}"],
    "most_impressing": ["calm", "long " * 500, "null"],
}


def make_all_tables() -> dict[str, pa.Table]:
    return {
        "trips_train": make_train_trips(),
        "trips_test": make_test_trips(),
        "submission_template": pa.table(
            {
                "id": [f"new_{i}" for i in range(3, 64)] + ["NEW_0"],
                "total_cost": [0.0] * 62,
            }
        ),
        "trip_feed": make_feed(),
        "trip_csv_lines": make_csv_lines(),
        "variable_definitions": pa.table(
            {
                "column_name": ["id", "country", "purpose ", "total_cost"],
                "definition": ["a", "b", "c", None],
            }
        ),
        "observations": observations(),
        "design_rows": design_rows(),
        "lineitem": make_line_items(),
    }


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    """Write each table as a directory of three Parquet files so that jobs always read multiple partitions."""
    for name, table in tables.items():
        for part, indices in enumerate(np.array_split(np.arange(len(table)), 3)):
            add_file(data_dir, name, table.take(indices), part)
    return str(data_dir)


def add_file(data_dir: Path, name: str, table: pa.Table, part: int) -> None:
    (Path(data_dir) / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, Path(data_dir) / f"{name}.parquet" / f"part-{part}.parquet")


def with_columns(table: pa.Table, **columns) -> pa.Table:
    """Return `table` with the given columns replaced. Scalar values are repeated for every row."""
    for name, values in columns.items():
        column_values = (
            values if isinstance(values, (list, np.ndarray)) else [values] * len(table)
        )
        field = table.schema.field(name)
        table = table.set_column(
            table.schema.get_field_index(name),
            name,
            pa.array(column_values, field.type),
        )
    return table


def trips(n: int, seed: int, prefix: str, extra_level: str | None = None) -> pa.Table:
    rng = np.random.default_rng(seed)
    columns = {"id": pa.array([f"{prefix}_{i}" for i in range(n)])}
    log_cost = rng.normal(13, 0.5, n)
    for feature_index, name in enumerate(FEATURES):
        if name in NUMERICS:
            values = (
                rng.poisson(3, n) - 1.0
                if name != "night_mainland"
                else rng.lognormal(1, 1, n)
            )
            log_cost += 0.3 * np.log1p(np.maximum(values, 0))
            columns[name] = _inject_invalid_values(values, rng, 0.04)
        else:
            levels = LEVELS.get(name, ["No", "Yes"]) + (
                [extra_level] if extra_level and name in LEVELS else []
            )
            codes = rng.integers(len(levels), size=n)
            log_cost += (
                0.5 * np.sin(codes * (feature_index + 1.0)) / (1 + feature_index / 5)
            )
            columns[name] = pa.array(
                [levels[code] for code in codes], mask=rng.random(n) < 0.02
            )
    cost = np.where(
        rng.random(n) < 0.01, rng.choice([0, -0.5, -700], n), np.exp(log_cost).round(-3)
    )
    return pa.table({**columns, "total_cost": _inject_invalid_values(cost, rng, 0.03)})


def make_train_trips(n: int = 400) -> pa.Table:
    """Build training data where one trip makes up a third of the rows, so its duplicates span fold boundaries."""
    rng = np.random.default_rng(1)
    indices = np.concatenate(
        [np.arange(n), rng.integers(n, size=n // 4), np.full(n * 5 // 8, 7)]
    )
    return trips(n, 2, "trip").take(rng.permutation(indices))


def make_test_trips(n: int = 60) -> pa.Table:
    table = trips(n, 3, "new", extra_level="never seen").drop_columns("total_cost")
    return with_columns(
        table, night_mainland=[99999.0, *table["night_mainland"].to_pylist()[1:]]
    )


def make_feed(n: int = 150) -> pa.Table:
    """Build a feed with corrections, ties, redeliveries and gaps. One trip accounts for a third of the messages."""
    rng = np.random.default_rng(4)
    ids = [
        f"fed_{i}" for i in np.where(rng.random(n) < 1 / 3, 0, rng.integers(70, size=n))
    ]
    payload = with_columns(trips(n, 5, "fed", extra_level="never seen"), id=ids)
    costs = [
        None if rng.random() < 0.3 else cost
        for cost in payload["total_cost"].to_pylist()
    ]
    interviewed_at = START + rng.integers(4 * 1440, size=n) * MINUTE
    interviewed_at[:2], costs[:2] = [START - 1, START + 9 * 1440 * MINUTE], [None, 5e5]
    null_time_mask = (rng.random(n) < 0.05) & (np.arange(n) > 1)
    metadata = {
        "message_id": rng.permutation(n),
        "id": payload["id"],
        "interviewed_at": pa.array(interviewed_at, TIMESTAMP, mask=null_time_mask),
        "sent_at": pa.array(START + rng.integers(6, size=n) * 1440 * MINUTE, TIMESTAMP),
    }
    table = pa.table(
        {**metadata, **{name: payload[name] for name in FEATURES}, "total_cost": costs}
    )
    return table.take(
        rng.permutation(np.concatenate([np.arange(n), rng.integers(n, size=40)]))
    )


def observations(n: int = 360) -> pa.Table:
    """Build series that cover a hot key, too few rows to fit, a constant predictor and a noise-free target."""
    rng = np.random.default_rng(6)
    sizes = {1: n // 3, 2: 3, 3: 7, 4: 8, 5: 9, 6: 30, 2**60 + 1: 25}
    series = np.concatenate(
        [np.repeat(list(sizes), list(sizes.values())), rng.integers(10, 16, size=n)]
    )[:n]
    x = rng.normal(size=(n, 6))
    x[:, 1] = x[:, 0] + 0.1 * x[:, 1]
    x[:, 3] = (np.arange(n) % 2) * (series != 6)
    x[:, 5] = 1e5 + 3e4 * x[:, 5]
    y = 2 + x @ [1.5, -0.5, 0.8, 1, 0, 1e-5] + rng.standard_t(4, n)
    invalid_fraction = np.where(np.isin(series, [3, 4, 5]), 0, 0.01)
    table = pa.table(
        {
            "obs_id": np.arange(n),
            "series_id": pa.array(series, mask=series == 15),
            "observed_at": pa.array(
                START + (rng.exponential(1.2, n) * 12).astype(int) * 120 * MINUTE,
                TIMESTAMP,
                mask=rng.random(n) < 0.1,
            ),
            "given_fold": pa.array(
                rng.choice([0, 1, 2, 7], n, p=[0.5, 0.3, 0.19, 0.01]), pa.int32()
            ),
            **{
                f"x{i + 1}": _inject_invalid_values(x[:, i], rng, invalid_fraction)
                for i in range(6)
            },
            "y": _inject_invalid_values(y, rng, invalid_fraction),
        }
    )
    with_duplicates = table.take(
        rng.permutation(np.concatenate([np.arange(n), np.full(60, 5)]))
    )
    return with_columns(with_duplicates, obs_id=rng.permutation(len(with_duplicates)))


def design_rows() -> pa.Table:
    rng = np.random.default_rng(7)

    def make_matrix(n: int, width: int) -> np.ndarray:
        return np.column_stack([np.ones(n), rng.normal(size=(n, width - 1))])

    base = make_matrix(40, 4)
    matrices = {
        "wide": make_matrix(300, 20),
        "Wide": make_matrix(12, 3),
        "zero column": np.column_stack([base, np.zeros(40)]),
        "tiny column": np.column_stack([base, rng.uniform(-1e-12, 1e-12, 40)]),
        "small column": np.column_stack([base, np.eye(40)[0] * 3e-12]),
        "constant": np.column_stack([base, np.full(40, 0.1)]),
        "dependent": np.column_stack(
            [base[:, :3], base[:, 1] - 3 * base[:, 2], base[:, 3]]
        ),
        "nearly equal": np.column_stack(
            [base, base[:, 1] + 1e-3 * rng.normal(size=40)]
        ),
        "badly scaled": base * [1, 1e6, 1e-6, 1],
        "no intercept": base[:, 1:] + 0.5,
        "zero first": base * [0, 1, 1, 1],
        "short": make_matrix(3, 5),
        "square": make_matrix(4, 4),
        "one spare row": make_matrix(5, 4),
        "one row": make_matrix(1, 2),
        "one column": make_matrix(6, 1),
    }
    rows = [
        (name, list(x), float(x[:3].clip(-3, 3).sum() + rng.normal()))
        for name, values in matrices.items()
        for x in values
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 2.0],
        [1.0, np.nan, 2.0],
        [1.0, 2.0, -np.inf],
        [1.0] * 4,
    ]
    rows += [("Wide", x, 1.0) for x in invalid_vectors] + [
        ("Wide", [1.0, 2.0, 3.0], y) for y in (None, np.nan, np.inf)
    ]
    rows += [("no width", None, 1.0), ("no width", [], 2.0)]
    rows += [
        ("tied widths", x, 1.0 + len(x))
        for x in ([1.0, 2.0], [1.0, 5.0], [1.0] * 3, [1.0, 2.0, 4.0])
    ]
    rows += [("nothing usable", x, None) for x in ([1.0, 2.0], [1.0, 3.0])] + [
        ("nothing usable", [1.0], 1.0)
    ]
    design, x, y = zip(*(rows[i] for i in rng.permutation(len(rows))))
    return pa.table({"row_id": np.arange(len(rows)), "design": design, "x": x, "y": y})


def make_csv_files() -> dict[str, list[str]]:
    full_header = ["ID", *FEATURES, "total_cost"]
    numeric_samples = [
        "2",
        " +2.5e1 ",
        "two",
        "7d",
        "1,200",
        "inf",
        "1e999",
        ".5",
        "5.",
        "-0",
        "NA",
        "",
        "0x1p3",
        "1e",
    ]
    text_samples = [
        "plain",
        "a,b",
        'say "hi"',
        "",
        "NA",
        "N/A",
        "NaN",
        "null",
        "NULL",
        " padded ",
        '"',
        "x" * 20000,
    ]

    def format_line(fields: list[str], quoting: int = csv.QUOTE_MINIMAL) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    def make_file(header: list[str], n: int = 15) -> list[str]:
        pools = [
            text_samples if name in (*CATEGORIES, "ID") else numeric_samples
            for name in header
        ]
        records = [
            [pool[(row + i) % len(pool)] for i, pool in enumerate(pools)]
            for row in range(n)
        ]
        lines = [
            format_line(header),
            *map(format_line, records),
            format_line(records[3], csv.QUOTE_ALL),
        ]
        valid = ",".join(["1"] * len(header))
        malformed = [
            "",
            valid[:-2],
            valid + ",1",
            valid[:-1] + '"open',
            'a"b' + valid,
            '"a"' + valid,
            " ",
        ]
        return [*lines[:5], *malformed, *lines[5:], lines[1], valid]

    return {
        "full.csv": make_file(full_header),
        "reordered.csv": make_file(
            ["note", *reversed(full_header), "country", "ID", "note"]
        ),
        "no_id.csv": make_file(full_header[1:], n=120),
        "no_target.csv": make_file(full_header[:-1]),
        "miscased.csv": make_file(
            [
                name.replace("purpose", "Purpose")
                for name in full_header
                if name != "age_group"
            ]
        ),
        "numbers.csv": ["a,b,c,", "1,,x,", '"2",NA,3,', "4"],
        "only_header.csv": [format_line(full_header, csv.QUOTE_ALL)],
        "broken_header.csv": ['ID,"country', "1,2"],
        "empty_header.csv": ["", "1"],
    }


def make_csv_lines() -> pa.Table:
    rows = [
        (name, line_no, text)
        for name, lines in make_csv_files().items()
        for line_no, text in enumerate(lines, start=1)
    ]
    rows.append(("headless.csv", 2, "1,2"))
    file_names, line_numbers, lines = zip(
        *(rows[i] for i in np.random.default_rng(8).permutation(len(rows)))
    )
    return pa.table({"file_name": file_names, "line_no": line_numbers, "line": lines})


def make_line_items(n: int = 200) -> pa.Table:
    rng = np.random.default_rng(9)
    return pa.table(
        {
            "l_orderkey": rng.integers(50, size=n),
            "a `flag`": pa.array(
                rng.choice(["A", "N", "R"], n), mask=rng.random(n) < 0.1
            ),
            "l.count": pa.array(
                rng.integers(-2, 9, size=n), pa.int32(), mask=rng.random(n) < 0.1
            ),
            "l_extendedprice": _inject_invalid_values(
                rng.lognormal(8, 1, n), rng, 0.05
            ),
            "l_share": pa.array(rng.integers(100, size=n)).cast(pa.decimal128(24, 2)),
            "l_empty": pa.nulls(n, pa.float64()),
            "l_shipdate": pa.array(START + np.arange(n), TIMESTAMP),
            "l_urgent": rng.random(n) < 0.5,
        }
    )


def _inject_invalid_values(
    values: np.ndarray, rng: np.random.Generator, fraction: float | np.ndarray
) -> pa.Array:
    """Return `values` with roughly `fraction` of the entries replaced by null, NaN or infinity."""
    is_invalid = rng.random(len(values)) < fraction
    kind = rng.integers(4, size=len(values))
    corrupted = np.where(
        is_invalid, np.array([np.nan, np.nan, np.inf, -np.inf])[kind], values
    )
    return pa.array(corrupted, pa.float64(), mask=is_invalid & (kind == 0))
