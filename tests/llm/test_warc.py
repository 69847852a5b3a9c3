import base64
import gzip
import hashlib
import json
import random
import zlib

import pytest
from pyspark.errors import PythonException

from tabfit.llm.warc import archive_pages, normalise_archives, read_records, write_pages
from tests.llm.corpus import collect_multiset, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:{record_id}>\r\ncontent-length: {len(block)}"
    return f"{header}\r\n\r\n".encode() + block + b"\r\n\r\n"


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_normalise_losslessly_writes_one_gzip_member_per_record_and_sidecar_index(
    spark, tmp_path
):
    blocks = [
        b"",
        make_warc_record("inner", b"looks like a record"),
        random.Random(0).randbytes(3 << 20),
        b"\r\n\r\n",
    ]
    records = [make_warc_record(i, block) for i, block in enumerate(blocks)]
    source = tmp_path / "as delivered"
    target = tmp_path / "out 100%"
    source.mkdir()
    (source / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(records), 1))

    first_run = collect_multiset(normalise_archives(spark, str(source), str(target)))
    index = normalise_archives(spark, str(source), str(target))
    archive, sidecar = sorted((target / "archives").iterdir())
    data = archive.read_bytes()
    entries = list(map(json.loads, sidecar.read_text().splitlines()))
    assert (
        collect_multiset(index) == first_run
        and list(iter_gzip_members(data)) == records
    )
    assert [
        gzip.decompress(data[entry["offset"] :][: entry["length"]]) for entry in entries
    ] == records
    assert [entry["record_id"] for entry in entries] == [f"<urn:{i}>" for i in range(4)]
    assert [
        row.payload
        for row in read_records(index.filter("record_id = '<urn:1>'")).collect()
    ] == [blocks[1]]


@pytest.mark.parametrize(
    "data",
    [
        gzip.compress(make_warc_record(0, b"cut off")[:-8]),
        gzip.compress(b"<html>"),
        gzip.compress(make_warc_record(0, b"x"))[:-9],
    ],
)
def test_corrupt_archive_raises_error_with_file_name(spark, tmp_path, out, data):
    (tmp_path / "broken.warc.gz").write_bytes(data)
    with pytest.raises(PythonException, match="broken.warc.gz"):
        normalise_archives(spark, str(tmp_path / "broken.warc.gz"), out)
    assert not list(tmp_path.glob("out/archives/*"))


def test_pages_round_trip_and_duplicate_payloads_become_revisits_of_highest_page_id(
    spark, out
):
    long_html = "<p>é</p>" * 300_000
    edge_case_html = "\r\n\r\nWARC/1.1\r\n\x00\U0001f600"
    pages = [
        (1, "http://a/\r\nWARC-Type: x", edge_case_html),
        (7, None, edge_case_html),
        (None, "u", edge_case_html),
        (2, "u", long_html),
    ]
    pages += [(2, "u", long_html), (3, "u", None), (4, "u", "")]
    index = archive_pages(
        with_conflicting_columns(
            spark.createDataFrame(pages, PAGE_SCHEMA), "digest", "original"
        ),
        out,
    )
    rows = sorted(
        read_records(index).collect(), key=lambda row: row.fields["warc-record-id"]
    )
    assert [
        (
            row.fields["warc-type"],
            row.fields.get("warc-refers-to"),
            row.payload.decode(),
        )
        for row in rows
    ] == [
        ("revisit", "<urn:page:7>", ""),
        ("response", None, long_html),
        ("response", None, long_html),
        ("revisit", "<urn:page:4>", ""),
        ("response", None, ""),
        ("response", None, edge_case_html),
        ("revisit", "<urn:page:7>", ""),
    ]
    digest = base64.b32encode(hashlib.sha1(edge_case_html.encode()).digest()).decode()
    assert rows[0].fields["warc-payload-digest"] == f"sha1:{digest}"
    assert [rows[i].fields["warc-target-uri"] for i in (0, 5)] == [
        "http://a/%20%20WARC-Type:%20x",
        "about:blank",
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path, out):
    pages = [(i, "u", html) for i, html in enumerate(["é", "é", "éa", "éa"])]
    write_pages(
        spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(1), out, min_revisit_bytes=3
    )
    (stream,) = iter_gzip_members(next(tmp_path.glob("out/part-*.gz")).read_bytes())
    assert (
        stream.count(b"WARC-Type: response"),
        stream.count(b"WARC-Type: revisit"),
    ) == (3, 1)


def test_empty_input_produces_no_records(spark, out):
    assert (
        read_records(archive_pages(spark.createDataFrame([], PAGE_SCHEMA), out)).count()
        == 0
    )
