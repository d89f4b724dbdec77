"""Test cleaning, type inference, data contract validation and quarantine."""

from datetime import datetime

import pytest

from funnelmill import CORRECTED, STANDARD
from funnelmill.operators.inference import describe_types, with_inferred_types
from funnelmill.plans import cleaning, contract, queries
from funnelmill.quality.quarantine import QUARANTINE, clean_with_quarantine
from funnelmill.quality.queries import recover_unreadable_times
from funnelmill.sources.datasets import FUNNEL, TARGETS
from funnelmill.steps import checks, storage, values
from funnelmill.tables import CLEAN_FUNNEL
from tests.support import (
    assert_matches_sql,
    create_data_dir,
    make_df,
    lead,
    collect_sorted_rows,
    target,
)


def test_deduplication_keeps_lowest_seq_row_per_non_empty_id(spark):
    duplicates = [lead(9, "a", country="late"), lead(2, "a", country=None)]
    raw_rows = [*duplicates, lead(3, None), lead(4, ""), lead(5, " "), lead(6, "A")]
    clean_df = cleaning.clean_funnel(make_df(spark, FUNNEL, raw_rows))
    assert collect_sorted_rows(clean_df, "id", "country") == [
        (" ", "BR"),
        ("A", "BR"),
        ("a", "None"),
    ]


def test_missing_columns_are_skipped_and_unknown_columns_pass_through(spark):
    raw_df = make_df(
        spark, "qty_conversions double, device string", [(7.0, None), (7.0, None)]
    )
    clean_df = cleaning.clean_funnel(raw_df)
    assert clean_df.dtypes == [("qty_conversions", "int"), ("device", "string")]
    assert collect_sorted_rows(clean_df) == [(7, None), (7, None)]


def test_targets_are_deduplicated_before_casting(spark):
    raw_df = make_df(
        spark,
        TARGETS,
        [target("LEAD", "120"), target("LEAD", "120"), target("LEAD", "120.0")],
    )
    assert collect_sorted_rows(cleaning.clean_targets(raw_df), "meta") == [
        (120,),
        (120,),
    ]


def test_clean_by_convention_casts_columns_by_name(spark):
    schema = "seq bigint, id string, updated string, is_vip string, this_is_text string"
    raw_df = make_df(spark, schema, [(1, "a", "2024-01-01T09:00:00+09:00", None, None)])
    assert collect_sorted_rows(cleaning.clean_by_convention(raw_df)) == [
        (1, "a", datetime(2024, 1, 1), True, None)
    ]


def test_single_value_can_widen_inferred_type(spark):
    max_bigint = str(2**63 - 1)
    schema = "whole string, huge string, pointed string, stray string, blank string, nothing string"
    rows = [
        (max_bigint, max_bigint + "0", "1.0", "1", "", None),
        (f" +{max_bigint} ", "0", "2", "x", "1", None),
    ]
    raw_df = make_df(spark, schema, rows)
    assert collect_sorted_rows(describe_types(with_inferred_types(raw_df))) == [
        ("blank", "string", 2, 2, None),
        ("huge", "double", 2, 2, 10.0 * 2**63),
        ("nothing", "string", 2, 0, None),
        ("pointed", "double", 2, 2, 3.0),
        ("stray", "string", 2, 2, None),
        ("whole", "bigint", 2, 2, 2.0**64),
    ]


def test_type_inference_preserves_all_funnel_values(spark, sample_dir):
    inferred_df = values.infer_numeric_columns(spark, sample_dir).drop("seq")
    assert_matches_sql(describe_types(inferred_df), "inferred_funnel_types", sample_dir)


def test_contract_counts_each_violation_type(spark):
    last_touch = datetime(2024, 1, 1)
    rows = [
        ("a", "e", last_touch, "A"),
        ("a", None, None, None),
        ("a", None, None, "E"),
        (None, None, None, "B"),
    ]
    df = make_df(
        spark,
        "id string, email string, last_touch_date timestamp_ntz, icp_score string",
        rows,
    )
    assert collect_sorted_rows(contract.contract_report(df)) == [
        (1, 3, 3, 1, 2, "FAIL")
    ]
    assert collect_sorted_rows(
        contract.run_column_tests(CLEAN_FUNNEL, df),
        "column_name",
        "test_name",
        "failures",
    ) == [
        ("icp_score", "accepted_values", 1),
        ("id", "not_null", 1),
        ("id", "unique", 2),
        ("last_touch_date", "not_null", 3),
    ]
    with pytest.raises(
        contract.ContractBroken, match="null_email_count=3.*duplicate_id_count=2"
    ):
        contract.enforce_contract(contract.contract_report(df))


@pytest.mark.parametrize(
    ("raw", "standard", "corrected"),
    [
        ([lead(1, "a")], "PASS", "PASS"),
        ([], "PASS", "FAIL"),
        ([lead(1, "a", email=None)], "PASS", "FAIL"),
        ([lead(1, "a", icp_score=None)], "FAIL", "PASS"),
        ([lead(1, "a", "soon")], "FAIL", "FAIL"),
    ],
)
def test_contract_status_depends_on_rule_set(spark, raw, standard, corrected):
    for rules, status in ((STANDARD, standard), (CORRECTED, corrected)):
        clean_df = cleaning.clean_funnel(make_df(spark, FUNNEL, raw), rules)
        assert (
            contract.contract_report(clean_df, rules).first().validation_status
            == status
        )


def test_contract_gate_returns_status_and_error_message(spark, odd_dir, empty_dir):
    assert collect_sorted_rows(
        checks.contract_gate(spark, empty_dir), "validation_status", "error"
    ) == [("PASS", None)]
    [(status, error)] = collect_sorted_rows(
        checks.contract_gate(spark, odd_dir), "validation_status", "error"
    )
    assert status == "FAIL" and "invalid_icp_score_count" in error


def test_quarantine_accepts_or_rejects_every_row(spark, warehouse, odd_dir):
    raw_df = FUNNEL.read(spark, odd_dir)
    for _ in range(2):
        clean_with_quarantine(warehouse, raw_df)
    accepted_df = warehouse.read(CLEAN_FUNNEL)
    rejected_df = warehouse.read(QUARANTINE)
    assert sorted(
        collect_sorted_rows(accepted_df, "seq")
        + collect_sorted_rows(rejected_df, "seq")
    ) == collect_sorted_rows(raw_df, "seq")
    assert rejected_df.drop("reason").exceptAll(raw_df).isEmpty()
    assert (
        contract.enforce_contract(
            contract.contract_report(accepted_df, CORRECTED)
        ).validation_status
        == "PASS"
    )


def test_cleaning_queries_use_stored_schema(spark, tmp_path):
    raw_df = make_df(spark, FUNNEL, [lead(1, "a")]).withColumnRenamed(
        "converted_to_mql", "is_vip"
    )
    raw_df.write.parquet(f"{tmp_path}/funnel_raw.parquet")
    make_df(spark, "meta string, note string", [("7", "x"), ("7", "y")]).write.parquet(
        f"{tmp_path}/metas_raw.parquet"
    )
    assert storage.table_scan(spark, str(tmp_path)).columns == raw_df.columns
    for query, flag in (
        (queries.load_clean_funnel, "0"),
        (queries.clean_funnel_by_convention, False),
    ):
        clean_df = query(spark, str(tmp_path))
        assert (clean_df.columns, collect_sorted_rows(clean_df, "is_vip")) == (
            raw_df.columns[1:],
            [(flag,)],
        )
    assert collect_sorted_rows(queries.load_clean_targets(spark, str(tmp_path))) == [
        (7, "x"),
        (7, "y"),
    ]


def test_fallback_formats_recover_only_valid_timestamps(spark, tmp_path):
    cases = [
        (" 2024-03-10 02:30 ", 1, datetime(2024, 3, 9, 23, 30)),
        ("02/03/2024 10:00", 2, datetime(2024, 2, 3, 7)),
        ("13/02/2024 10:00", 3, datetime(2024, 2, 13, 7)),
        *(
            (text, None, None)
            for text in ("", "2/3/2024 10:00", "30/02/2024 10:00", "2024-01-01 24:00")
        ),
        ("01/01/0000 10:00", None, None),
    ]
    rows = [lead(seq, str(seq), case[0]) for seq, case in enumerate(cases)]
    data_dir = create_data_dir(
        tmp_path,
        funnel_raw=[*rows, lead(20, "0", "a copy"), lead(21, "x"), lead(22, "y", None)],
    )
    expected = [(str(seq), "last_touch_date", *case) for seq, case in enumerate(cases)]
    assert collect_sorted_rows(recover_unreadable_times(spark, data_dir)) == expected
