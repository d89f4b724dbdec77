"""Write pages to WARC files and hash the stored bytes of WARC records.

Tasks stream the files through PyArrow, so archives can be stored on any shared file system it supports.
Files ending in ``.gz`` are assumed to contain one gzip member per record, as the specification recommends.
"""

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, pairwise
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, substr

from funnelmill.llm.words import text_bytes
from funnelmill.sources.files import StoredPath
from funnelmill.sources.scratch import materialize

SPLIT_BYTES = 64 * 2**20
_READ_BYTES = 2**20
_HEADER_BYTES = 4096
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Record start markers: the WARC version line, or the fixed 10-byte gzip member header (RFC 1952).
_PLAIN_START_PATTERN = re.compile(rb"WARC/1\.[01]\r\n[\w-]+:")
_GZIP_START_PATTERN = re.compile(
    rb"\x1f\x8b\x08(?=[\x00-\x1f].{4}[\x00\x02\x04][\x00-\x0d\xff])", re.DOTALL
)

_HEADER_FIELD_PATTERNS = {
    "record_id": re.compile(rb"\r\nWARC-Record-ID: *<?([^>\r]*)", re.IGNORECASE),
    "target_uri": re.compile(rb"\r\nWARC-Target-URI: *<?([^>\r]*)", re.IGNORECASE),
}
_RECORD_SCHEMA = "file string, offset bigint, length bigint, digest string, record_id string, target_uri string"


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a directory location that includes its scheme."""
    return FileSystem.from_uri(quote(location, safe=":/@"))


def write_warc(
    pages: DataFrame, output_dir: str, captured_at: datetime, compress: bool = True
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as resource records to a new directory; return ``file`` and ``records``.

    Each non-empty partition is written to one temporary file that is renamed on completion, so failed tasks are
    safe to retry. Each row becomes a record with the id ``urn:page:<page_id>``. Null HTML becomes an empty
    content block, a null URL becomes ``about:blank``, and invalid URL characters are percent-encoded.
    """
    target = StoredPath(pages.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(output_dir)
    fs, root = resolve_filesystem(target.absolute())
    fs.create_dir(root)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        if (first_row := next(rows, None)) is None:
            return
        name = f"pages-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
        temp_path, count = f"{root}/_{uuid4().hex}", 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_READ_BYTES
        ) as stream:
            for row in chain([first_row], rows):
                record = _build_resource_record(*row, date)
                stream.write(
                    zlib.compress(record, 1, _GZIP_WBITS) if compress else record
                )
                count += 1
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"file": [name], "records": [count]})

    fields = (
        text_bytes(col(name).cast("string")).alias(name)
        for name in ("page_id", "url", "html")
    )
    return materialize(
        pages.select(*fields).mapInArrow(write_partition, "file string, records bigint")
    )


def _build_resource_record(page_id: bytes, url: bytes, html: bytes, date: str) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:page:{quote(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=") or "about:blank",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + html + b"\r\n\r\n"


def hash_records(
    spark: SparkSession, input_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return ``file``, ``offset``, ``length``, SHA-256 ``digest``, ``record_id`` and ``target_uri`` per stored record.

    Declared lengths are ignored because they may be corrupt. A record spans from its start marker to the
    next one, so every byte of a file belongs to exactly one record. A record with a corrupt marker is merged
    into the previous one, and a record embedded in another is counted separately. Unreadable fields are
    null. Large files are read in parallel splits, which does not affect the result.
    """
    location = StoredPath(spark, input_dir).absolute()

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(location)
        string_type, int_type = pa.string(), pa.int64()
        schema = pa.schema(
            dict(file=string_type, offset=int_type, length=int_type, digest=string_type)
            | dict.fromkeys(_HEADER_FIELD_PATTERNS, string_type)
        )
        for split in (split for batch in batches for split in batch.to_pylist()):
            name, start = split["file"], split["start"]
            with fs.open_input_file(f"{root}/{name}") as file:
                records = _iter_records(
                    file, name.endswith(".gz"), start, start + split_bytes
                )
                yield pa.RecordBatch.from_pylist(
                    [record | {"file": name} for record in records], schema
                )

    listing = spark.read.load(
        location,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    split_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = listing.filter("length > 0").select(
        substr("path", lit(len(location) + 2)).alias("file"),
        explode(split_offsets).alias("start"),
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return splits.repartition(num_partitions, "file", "start").mapInArrow(
        scan_splits, _RECORD_SCHEMA
    )


def _iter_record_chunks(
    file: pa.NativeFile, start_pattern: re.Pattern, start: int, end: int
) -> Iterator[tuple[int, bytes]]:
    """Yield (record offset, chunk) pairs for the records that begin in the byte range ``[start, end)``."""
    offset = 0 if start == 0 else None
    for read_offset in range(start, file.size(), _READ_BYTES):
        data = file.read_at(_READ_BYTES + _HEADER_BYTES, read_offset)
        record_starts = {
            match.start()
            for match in start_pattern.finditer(data)
            if match.start() < _READ_BYTES
        }
        for chunk_start, chunk_end in pairwise(
            sorted({0, *record_starts, _READ_BYTES})
        ):
            if read_offset + chunk_start >= end and (
                chunk_start in record_starts or offset is None
            ):
                return
            if chunk_start in record_starts:
                offset = read_offset + chunk_start
            if offset is not None:
                yield offset, data[chunk_start:chunk_end]


def _iter_records(
    file: pa.NativeFile, compressed: bool, start: int, end: int
) -> Iterator[dict]:
    chunks = _iter_record_chunks(
        file, _GZIP_START_PATTERN if compressed else _PLAIN_START_PATTERN, start, end
    )
    for offset, record_chunks in groupby(chunks, lambda chunk: chunk[0]):
        digest, length, prefix = hashlib.sha256(), 0, b""
        for _, data in record_chunks:
            digest.update(data)
            length += len(data)
            prefix += data[: _HEADER_BYTES - len(prefix)]
        yield {
            "offset": offset,
            "length": length,
            "digest": digest.hexdigest(),
        } | _parse_header_fields(prefix, compressed)


def _parse_header_fields(prefix: bytes, compressed: bool) -> dict[str, str]:
    if compressed:
        try:
            prefix = zlib.decompressobj(_GZIP_WBITS).decompress(prefix, _HEADER_BYTES)
        except zlib.error:
            return {}
    header = prefix.partition(b"\r\n\r\n")[0]
    matches = {
        name: pattern.search(header) for name, pattern in _HEADER_FIELD_PATTERNS.items()
    }
    return {
        name: match[1].decode(errors="replace")
        for name, match in matches.items()
        if match
    }
