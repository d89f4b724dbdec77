"""Test CSV parsing across different headers, quoting, line endings and file sizes.

The file contents are synthetic, and some are intentionally malformed.
"""

import csv
import gzip
import io
from datetime import date
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelmill.plans.landing import audit_table, land_csv
from funnelmill.sources import csv_files, csv_records
from funnelmill.sources.csv_archive import restore_files
from funnelmill.sources.csv_records import read_records
from funnelmill.sources.datasets import FUNNEL_ARCHIVE
from funnelmill.tables import RAW_FUNNEL
from tests.odd_data import csv_line
from tests.support import assert_same_rows, make_df, collect_sorted_rows, spark_settings

SPECIAL_CHARACTERS = 'ab ,"\n\r\\#\tç\U0001f600'


def collect_in_input_order(records_df, columns):
    parsed_df = csv_files.parse_csv_columns(records_df, columns)
    return [tuple(row) for row in parsed_df.orderBy("seq").select(columns).collect()]


def test_fields_are_mapped_to_columns_by_per_file_header(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        '\ufeffa,b\n1,"x,""y""\nz"\n\nNA, NA\nshort\n1,2,\n"",back\\\n \n'.encode()
    )
    (tmp_path / "2.csv").write_bytes(
        b'"b",other,a\r\n2,?,"in\r\nside"\r\n\r\n"null",?,last'
    )
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(b'b\n"zip\nped"\n'))
    (tmp_path / "4.csv").write_bytes(b"")
    assert collect_in_input_order(read_records(spark, str(tmp_path)), ["a", "b"]) == [
        ("1", 'x,"y"\nz'),
        (None, " NA"),
        ("short", None),
        (None, "back\\"),
        (" ", None),
        ("in\r\nside", "2"),
        ("last", None),
        (None, "zip\nped"),
    ]


def test_multiline_quoted_fields_can_span_input_splits(spark, tmp_path):
    rng = Random(1)
    rows = [
        (str(n), "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.choice((1, 9, 900)))))
        for n in range(300)
    ]
    (tmp_path / "large.csv").write_bytes(
        "".join(csv_line(row) + "\r\n" for row in [("n", "text"), *rows]).encode()
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        assert (
            collect_in_input_order(read_records(spark, str(tmp_path)), ["n", "text"])
            == rows
        )


def test_unclosed_quote_spanning_multiple_lines_raises(spark, tmp_path):
    (tmp_path / "torn.csv").write_text('a\nfine\n"torn\nswallowed\n')
    with pytest.raises(ValueError, match="line 3 of .*torn.csv"):
        read_records(spark, str(tmp_path))


@pytest.mark.parametrize(
    "compressed, block_bytes", [(False, 2**20), (True, 2**20), (False, 7)]
)
def test_split_size_and_compression_do_not_affect_rows_or_rejects(
    spark, warehouse, tmp_path, compressed, block_bytes
):
    file_contents = [
        '"two\nlines",id,email\nx,1,a\nx,2,b\n',
        'id,email\n3,5" nail\n4,c\n5,7" nail\n6,d,surplus\n',
        'id,email\n7,5" nail\n8,"e"f\n',
        'id,email\n9,"torn, too',
        "\N{BYTE ORDER MARK}" + '"id",email\n10,g\n',
    ]
    (tmp_path / "export").mkdir()
    for index, text in enumerate(file_contents):
        name, data = (
            (f"{index}.csv.gz", gzip.compress(text.encode()))
            if compressed
            else (f"{index}", text.encode())
        )
        (tmp_path / "export" / name).write_bytes(data)
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        assert land_csv(warehouse, RAW_FUNNEL, str(tmp_path / "export")) == 1
    emails = ["a", "b", '5" nail', "c", '7" nail', '5" nail', "ef", "torn, too", "g"]
    landed_rows = (
        warehouse.read(RAW_FUNNEL).orderBy("seq").select("id", "email").collect()
    )
    assert landed_rows == list(zip("1 2 3 4 5 7 8 9 10".split(), emails))


def test_unescaped_quote_parsing_matches_stdlib_csv(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "_STRETCH_BITS", 2)
    columns = [f"c{index}" for index in range(40)]
    text = "".join(Random(2).choices('ab,,""\n', k=6000)) + 'end"\n'
    (tmp_path / "noise.csv").write_text(",".join(columns) + "\n" + text)
    records = (record for record in csv.reader(io.StringIO(text, newline="")) if record)
    expected = [
        tuple(field or None for field in record + [""] * (40 - len(record)))
        for record in records
    ]
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        assert (
            collect_in_input_order(read_records(spark, str(tmp_path)), columns)
            == expected
        )


def test_byte_order_mark_in_archived_header_is_ignored(spark):
    records_df = make_df(
        spark,
        "csv_header string, csv_record string",
        [("\N{BYTE ORDER MARK}id,email", "7,a")],
    )
    assert collect_sorted_rows(csv_files.parse_csv_columns(records_df, ["id"])) == [
        ("7",)
    ]


def test_seq_gaps_do_not_create_extra_partitions(spark):
    archive = [
        (100_000 * index, date(2024, 4, 1), index % 2, "a", "x") for index in range(99)
    ]
    assert (
        len(
            list(
                Path(restore_files(make_df(spark, FUNNEL_ARCHIVE, archive))).glob(
                    "part=*"
                )
            )
        )
        == 2
    )


def test_long_field_is_not_truncated(spark, tmp_path):
    text = 'say "hi",\n' * 100_000
    (tmp_path / "long.csv").write_text("a,b\n" + csv_line([text, "1"]))
    assert collect_sorted_rows(
        csv_files.read_csv(spark, str(tmp_path), ["a", "b"], infer_types=True)
    ) == [(text, 1)]


def test_headers_beyond_known_layouts_limit_are_parsed(spark):
    header_count = csv_files.KNOWN_LAYOUTS + 10
    records = [
        (",".join([*map(str, range(n)), "a"]), "," * n + f"value {n}")
        for n in range(header_count)
    ]
    parsed_df = csv_files.parse_csv_columns(
        make_df(spark, "csv_header string, csv_record string", records), ["a"]
    )
    assert_same_rows(parsed_df, [(f"value {n}",) for n in range(header_count)])


def test_restored_files_load_in_export_order(spark, many_chunks):
    sort_keys = [
        (-3, 9),
        (2, -8),
        (2, -7),
        (2, 1),
        (2, 2),
        (2, 3),
        (2, 10),
        (2, 2**62),
        (10, 0),
    ]
    headers = ["a,b", "b,a"]
    archive = [
        (seq, date(2024, 4, 1), file_no, headers[index % 2], f"{index},{index}")
        for index, (file_no, seq) in enumerate(sort_keys)
    ]
    restored_dir = restore_files(make_df(spark, FUNNEL_ARCHIVE, archive[::-1]))
    assert collect_in_input_order(read_records(spark, restored_dir), ["a"]) == [
        (str(n),) for n in range(len(sort_keys))
    ]


def test_landing_keeps_unknown_columns_and_reports_rejects(warehouse, tmp_path, caplog):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "id,ID,seq,device.kind\n1,upper,7,phone\n2,,,,surplus\n2,,,,surplus\n"
    )
    assert land_csv(warehouse, RAW_FUNNEL, str(export_path)) == 2
    raw_df = warehouse.read(RAW_FUNNEL)
    assert collect_sorted_rows(
        raw_df, "id", "email", "ID_", "seq_", "`device.kind`"
    ) == [("1", None, "upper", "7", "phone")]
    audit_df = warehouse.read(audit_table(RAW_FUNNEL))
    assert collect_sorted_rows(audit_df, "rejected_record", "records") == [
        (None, 1),
        ("2,,,,surplus", 2),
    ]
    assert "Rejected 2 records" in caplog.text

    export_path.write_text("id\n3\n")
    assert land_csv(warehouse, RAW_FUNNEL, str(export_path)) == 0
    assert warehouse.read(RAW_FUNNEL).columns == ["seq", *RAW_FUNNEL.columns]
    assert collect_sorted_rows(warehouse.read(RAW_FUNNEL), "id") == [("3",)]


texts = (
    st.none()
    | st.sampled_from(["", "None", "null", '""'])
    | st.text(SPECIAL_CHARACTERS, max_size=8)
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(texts, st.none() | st.floats(allow_nan=False), texts),
        min_size=30,
        max_size=60,
    )
)
def test_export_round_trip_is_lossless(spark, tmp_path_factory, rows):
    df = make_df(spark, "a string, b double, c string", rows)
    export_dir = str(tmp_path_factory.mktemp("export"))
    csv_files.write_export(df, export_dir)
    assert sorted(
        map(
            repr,
            collect_sorted_rows(csv_files.read_export(spark, export_dir, df.schema)),
        )
    ) == sorted(map(repr, rows))
