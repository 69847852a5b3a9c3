"""Write pages as WARC, make single-stream gzip archives seekable, and read records through an index.

A single-stream gzip archive is not splittable: one task must read it from the start. Compressing each
record as a separate gzip member and indexing its offset lets any task read any record.

Tasks open archives through Arrow filesystems, which support mounted directories, HDFS and object stores.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import string
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabfit.frames import aggregate, extend, project
from tabfit.functions.sql import text
from tabfit.llm.storage import located
from tabfit.llm.warc_records import (
    BLANK_LINE,
    CHUNK_BYTES,
    copy_as_members,
    read_header,
)
from tabfit.operators.partitioning import join_lookup
from tabfit.sources.files import qualify_path
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.scratch import scratch_folder, scratch_tables

# The standard WARC profile for a revisit record whose payload is identical to an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 1
READ_RANGE_BYTES = 2 << 20

_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, target_uri string"
_RECORD_SCHEMA = "fields map<string, string>, http_header string, payload binary"
_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20


def base32(hex_digest: str) -> str:
    """Build a SQL expression that converts a 40-digit hex digest to the uppercase Base32 used for WARC digests."""
    groups = (
        f"lpad(conv(substr({hex_digest}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 40, 10)
    )
    conv_alphabet = string.digits + string.ascii_uppercase[:22]
    base32_alphabet = string.ascii_uppercase + "234567"
    return f"translate(concat({', '.join(groups)}), '{conv_alphabet}', '{base32_alphabet}')"


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new folder, as single-stream gzip files.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is the
    `response`, and the others are `revisit` records that refer to it and omit the payload. Record ids have
    the form `<urn:page:ID>`. Null html becomes an empty payload, a null url becomes `about:blank`, and control
    characters in a url become `%20`. A null id sorts lowest and is written as an empty string. Duplicate rows
    produce identical records, and other columns are ignored. Pages are never split or truncated.
    """
    hashed_df = extend(
        project(pages, "page_id", "url", payload="coalesce(html, '')"),
        digest="sha1(payload)",
    )
    eligible_df = hashed_df.where(f"octet_length(payload) >= {min_revisit_bytes}")
    counts_df = aggregate(
        eligible_df, ["digest"], original="max(page_id)", copies="count(*)"
    )
    with scratch_tables(pages.sparkSession) as store:
        joined_df = join_lookup(
            hashed_df,
            store(counts_df.where("copies > 1").drop("copies")),
            "digest",
            "left",
        )
        flagged_df = extend(
            joined_df, revisit="NOT coalesce(original, page_id) <=> page_id"
        )
        options = {
            "compression": "gzip",
            "zlib.compress.level": "BEST_SPEED",
            "lineSep": BLANK_LINE.decode(),
        }
        _format_records(flagged_df, captured_at or datetime.now(UTC)).write.options(
            **options
        ).text(folder)


def name_by_path(source: str) -> str:
    """Return the file's base name without extensions, suffixed with a hash of its full path for uniqueness."""
    return f"{posixpath.basename(source).partition('.')[0]}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def normalise_archives(
    spark: SparkSession,
    source: str,
    folder: str,
    level: int = COMPRESSION_LEVEL,
    name: Callable[[str], str] = name_by_path,
) -> DataFrame:
    """Rewrite each gzip archive under `source` with one member per record, and return the combined index.

    Each archive is decompressed in one streaming pass, regardless of its member layout. Record bytes and order
    are preserved. Output goes to `archives` in `folder`, with an `.index.jsonl` sidecar listing each record's
    `offset`, `length`, `record_type`, `record_id` and `target_uri`; the `index` table adds an `archive` column.
    Files are written atomically under a deterministic `name`, so task retries are safe. A corrupt archive
    fails the job.
    """
    output = OutputFolder(spark, folder, "archives")
    schema = StructType.fromDDL(_INDEX_SCHEMA)
    target = qualify_path(spark, output.path("archives"))
    arrow_schema = to_arrow_schema(schema)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        entries = (
            entry
            for path in paths
            for entry in _normalise_archive(
                path, f"{target}/{name(path)}.warc.gz", level
            )
        )
        while chunk := list(islice(entries, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return output.table(
        "index",
        spark.read.format("binaryFile")
        .load(source)
        .select("path")
        .mapInArrow(rewrite, schema),
    )


def archive_pages(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write the pages with `write_pages`, make the archives seekable, and return their index.

    Archives are named by partition number, so a rerun overwrites them. If an earlier run had more partitions,
    its extra archives are dropped from the index but not deleted. Empty input returns an empty index.
    """

    def name_by_partition(path: str) -> str:
        _, partition, *_, part = posixpath.basename(path).partition(".")[0].split("-")
        return f"pages-{partition}-{part}"

    with scratch_folder(pages.sparkSession) as scratch:
        write_pages(pages, f"{scratch}/streams", min_revisit_bytes)
        return normalise_archives(
            pages.sparkSession, f"{scratch}/streams", folder, name=name_by_partition
        )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the WARC `fields`, nullable `http_header` and `payload` of each record listed in `index_df`.

    Reads are partitioned by byte range, so multiple tasks can read one large archive in parallel.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for record in _read_members(
            entry for batch in batches for entry in batch.to_pylist()
        ):
            records.append(record)
            buffered_bytes += len(record["payload"])
            if buffered_bytes >= _BATCH_BYTES or len(records) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    ranges_df = project(
        index_df, "archive", "offset", "length", part=f"offset DIV {READ_RANGE_BYTES}"
    )
    # The index is tiny compared with its archives, so set the partition count explicitly to prevent AQE coalescing.
    partitioned_df = ranges_df.repartition(
        int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "archive",
        "part",
    )
    return partitioned_df.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, schema
    )


def _format_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    crlf = text("\r\n")
    blank_line = text(BLANK_LINE.decode())
    http_prefix = text(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    blocks_df = extend(
        pages,
        block=f"concat({http_prefix}, octet_length(payload), {blank_line}, if(revisit, '', payload))",
    )
    fields = {
        "WARC-Type": "if(revisit, 'revisit', 'response')",
        "WARC-Record-ID": "concat_ws('', '<urn:page:', page_id, '>')",
        "WARC-Date": text(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": r"regexp_replace(coalesce(url, 'about:blank'), r'[\x00-\x20\x7F]', '%20')",
        "WARC-Payload-Digest": f"concat('sha1:', {base32('digest')})",
        "WARC-Profile": f"if(revisit, {text(REVISIT_PROFILE)}, NULL)",
        "WARC-Refers-To": "if(revisit, concat('<urn:page:', original, '>'), NULL)",
        "Content-Type": text("application/http; msgtype=response"),
        "Content-Length": "octet_length(block)",
    }
    header_lines = ", ".join(
        f"concat('{name}: ', {value})" for name, value in fields.items()
    )
    return project(
        blocks_df,
        value=f"concat(concat_ws({crlf}, 'WARC/1.1', {header_lines}), {blank_line}, block)",
    )


def _normalise_archive(source: str, archive: str, level: int) -> Iterator[dict]:
    fs, path = located(source)
    with (
        fs.open_input_stream(path, compression="gzip") as decompressed,
        _atomic_write(f"{archive}.index.jsonl") as sidecar,
        _atomic_write(archive) as output,
    ):
        try:
            for offset, length, fields in copy_as_members(
                io.BufferedReader(decompressed, CHUNK_BYTES), output, level
            ):
                entry = {
                    "offset": offset,
                    "length": length,
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "target_uri": fields.get("warc-target-uri"),
                }
                sidecar.write(f"{json.dumps(entry)}\n".encode())
                yield {"archive": archive, **entry}
        except (ValueError, OSError) as exc:
            exc.add_note(f"while normalising {source}")
            raise


def _read_members(entries: Iterator[dict]) -> Iterator[dict]:
    for archive, members in groupby(entries, itemgetter("archive")):
        fs, path = located(archive)
        with io.BufferedReader(fs.open_input_file(path), READ_RANGE_BYTES) as stream:
            for member in members:
                stream.seek(member["offset"])
                record = io.BytesIO(gzip.decompress(stream.read(member["length"])))
                _, fields = read_header(record)
                header, payload = None, record.read(int(fields["content-length"]))
                if fields.get("content-type", "").startswith("application/http"):
                    raw_header, _, payload = payload.partition(BLANK_LINE)
                    header = raw_header.decode("latin-1")
                yield {"fields": fields, "http_header": header, "payload": payload}


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file, then move it to `uri` on success or delete it if the write fails."""
    fs, path = located(uri)
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(posixpath.dirname(path))
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=CHUNK_BYTES)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)
