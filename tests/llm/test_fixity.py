"""Tests that WARC files are well formed and audits report exactly the corrupt records. Corruption is simulated."""

import gzip
import hashlib
import re
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import lit

from funnelmill.llm.fixity import FixityTree, find_corrupt_records
from funnelmill.llm.warc import hash_records, write_warc
from tests.support import make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string, file int"
CAPTURED_AT = datetime(2024, 1, 1, tzinfo=UTC)


def record(number: int, size: int = 30_000) -> bytes:
    header = f"WARC/1.0\r\nWARC-Record-ID: <urn:r:{number:02}>\r\nContent-Length: {size}\r\n\r\n"
    return header.encode() + Random(number).randbytes(size) + b"\r\n\r\n"


def archive(archive_dir: Path, files: dict[str, list[bytes]]) -> str:
    archive_dir.mkdir()
    for name, records in files.items():
        (archive_dir / name).parent.mkdir(exist_ok=True)
        (archive_dir / name).write_bytes(b"".join(records))
    return str(archive_dir)


def tree(spark, archive_dir: Path, files: dict[str, list[bytes]]) -> FixityTree:
    return FixityTree.build(spark, archive(archive_dir, files), f"{archive_dir}-tree")


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_using_content_length(spark, tmp_path, compress):
    long_html = "é\r\n\r\n" * 500_000
    rows = [
        (1, "http://a.test/\r\nX: é", long_html, 0),
        (None, None, None, 0),
        *[(2, "http://b.test", "<p>", 0)] * 2,
    ]
    written_files = write_warc(
        make_df(spark, PAGES_SCHEMA, rows).repartition(2),
        str(tmp_path / "a b"),
        CAPTURED_AT,
        compress,
    )
    data = b"".join(
        (tmp_path / "a b" / name).read_bytes()
        for name, _ in collect_sorted_rows(written_files)
    )
    data = gzip.decompress(data) if compress else data
    actual = []
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        length = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1") and data[length : length + 4] == b"\r\n\r\n"
        )
        actual.append((fields["WARC-Target-URI"], data[:length].decode()))
        data = data[length + 4 :]
    expected = [
        ("about:blank", ""),
        ("http://a.test/%0D%0AX:%20%C3%A9", long_html),
        *[("http://b.test", "<p>")] * 2,
    ]
    assert sorted(actual) == expected
    assert collect_sorted_rows(
        hash_records(spark, str(tmp_path / "a b")), "target_uri"
    ) == [(url,) for url, _ in expected]
    with pytest.raises(FileExistsError):
        write_warc(
            make_df(spark, PAGES_SCHEMA, rows), str(tmp_path / "a b"), CAPTURED_AT
        )


@pytest.mark.parametrize("split_bytes", [len(record(0)), 700_001, 2**26])
def test_record_hashes_are_independent_of_split_size(spark, tmp_path, split_bytes):
    uncompressed = [
        record(0),
        record(1),
        record(2, 3_000_000),
        record(3, 0),
        *map(record, range(4, 60)),
    ]
    files = {
        "a.warc": uncompressed,
        "deep/b.warc.gz": [b"torn", *map(gzip.compress, uncompressed)],
        "empty.warc": [],
    }
    expected = [
        (name, offset, len(data), hashlib.sha256(data).hexdigest())
        for name, records in files.items()
        for offset, data in zip(accumulate(map(len, records), initial=0), records)
    ]
    records = hash_records(spark, archive(tmp_path / "archive", files), split_bytes)
    assert (
        collect_sorted_rows(records, "file", "offset", "length", "digest") == expected
    )


def test_locates_every_corruption_type(spark, tmp_path):
    intact = [record(number) for number in range(30)]
    bit_flipped = intact[17][:999] + bytes([intact[17][999] ^ 1]) + intact[17][1000:]
    originals = dict.fromkeys(
        ["cut.warc", "flip.warc", "gap.warc", "same.warc", "swap.warc"], intact
    )
    copies = {
        "cut.warc": [*intact[:28], intact[28][:500]],
        "flip.warc": [*intact[:17], bit_flipped, *intact[18:]],
        "gap.warc": intact[:27] + intact[28:],
        "new.warc": intact[:1],
        "same.warc": intact,
        "swap.warc": [intact[1], intact[0], *intact[2:]],
    }
    trusted_tree = tree(
        spark, tmp_path / "trusted", originals | {"lost.warc": intact[:1]}
    )
    assert collect_sorted_rows(
        find_corrupt_records(trusted_tree, tree(spark, tmp_path / "copy", copies)),
        "file",
        "record_id",
        "fault",
    ) == [
        ("cut.warc", "urn:r:28", "altered"),
        ("cut.warc", "urn:r:29", "missing"),
        ("flip.warc", "urn:r:17", "altered"),
        ("gap.warc", "urn:r:27", "missing"),
        ("gap.warc", "urn:r:28", "moved"),
        ("gap.warc", "urn:r:29", "moved"),
        ("lost.warc", "urn:r:00", "missing"),
        ("new.warc", "urn:r:00", "extra"),
        ("swap.warc", "urn:r:00", "moved"),
        ("swap.warc", "urn:r:01", "moved"),
    ]
    assert trusted_tree.roots().select("digest").distinct().count() == 2

    class CorruptLeafTree(FixityTree):
        def level(self, bits):
            return (
                super()
                .level(bits)
                .withColumns({} if bits else {"digest": lit("never compared")})
            )

    assert find_corrupt_records(
        trusted_tree, CorruptLeafTree(spark, trusted_tree.folder)
    ).isEmpty()


def test_empty_archive_has_no_corrupt_records(spark, tmp_path):
    assert write_warc(
        make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "none"), CAPTURED_AT
    ).isEmpty()
    empty_tree = FixityTree.build(spark, str(tmp_path / "none"), str(tmp_path / "tree"))
    assert find_corrupt_records(empty_tree, empty_tree).isEmpty()
