"""Test that reports match a full recompute after daily updates and erasure, and when queried through SQL."""

from datetime import date

import pyarrow.parquet as pq

from funnelmill import CORRECTED, STANDARD, Warehouse, cli, tables
from funnelmill.incremental import queries
from funnelmill.incremental.daily_update import REJECTED_EXPORTS, UPDATE_LOG
from funnelmill.incremental.erasure import erase
from funnelmill.plans.delivery import build_reports, rebuild_from_raw
from funnelmill.plans.landing import audit_table, land_csv
from funnelmill.sources.datasets import FUNNEL, TARGETS
from tests.support import (
    assert_same_rows,
    create_data_dir,
    make_df,
    lead,
    collect_sorted_rows,
    stopping,
    target,
)

TARGET_ROWS = [target("LEAD", "29")]
FULL_EXPORT = [lead(1, "a"), lead(2, "b"), lead(3, "a", "soon")]
INVALID_UPDATE = [
    lead(1, "c", email=None, export_date=date(2024, 4, 1)),
    lead(2, "d", export_date=date(2024, 4, 1)),
]
VALID_UPDATE = [
    lead(
        3,
        "b",
        "2024-04-01 12:00:00",
        export_date=date(2024, 4, 2),
        converted_to_mql="1",
    ),
    lead(4, "e", "2024-02-11 12:00:00", export_date=date(2024, 4, 2), lead_type="IT"),
    lead(5, "e", None, export_date=date(2024, 4, 2)),
]


def assert_reports_match_raw(warehouse, raw_rows):
    raw_df = make_df(warehouse.spark, FUNNEL, raw_rows)
    targets_df = make_df(warehouse.spark, TARGETS, TARGET_ROWS)
    for table, expected_df in build_reports(raw_df, targets_df, CORRECTED).items():
        assert_same_rows(warehouse.published(table), table.typed(expected_df))


def test_all_exports_are_logged_and_only_valid_exports_are_merged(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path,
        funnel_raw=FULL_EXPORT,
        funnel_updates=INVALID_UPDATE + VALID_UPDATE,
        metas_raw=TARGET_ROWS,
    )
    assert collect_sorted_rows(queries.run_incremental_etl(spark, data_dir)) == [
        (date(2024, 4, 1), "FAIL", 0, 0, 2, 1, 2, 0, 0, 2, 2, 2, 2),
        (date(2024, 4, 2), "PASS", 1, 1, 3, 3, 3, 1, 0, 3, 3, 3, 2),
    ]


def test_update_can_be_retried_after_validation_failure_or_interruption(
    warehouse, tmp_path
):
    def run_update(name, rows):
        export_path = (
            create_data_dir(tmp_path / name, funnel_updates=rows)
            + "/funnel_updates.parquet"
        )
        return cli.main(
            [
                "update",
                export_path,
                "--date",
                str(rows[0]["export_date"]),
                "--warehouse",
                warehouse.location,
            ]
        )

    data_dir = create_data_dir(
        tmp_path / "full", funnel_raw=FULL_EXPORT, metas_raw=TARGET_ROWS
    )
    assert (
        cli.main(
            ["start-updates", "--data", data_dir, "--warehouse", warehouse.location]
        )
        == 0
    )
    assert [
        run_update("broken", INVALID_UPDATE),
        run_update("broken again", INVALID_UPDATE),
    ] == [1, 1]
    with stopping(Warehouse, "amend"):
        run_update("sound", VALID_UPDATE)
    assert run_update("sound again", VALID_UPDATE) == 0
    assert collect_sorted_rows(warehouse.read(REJECTED_EXPORTS), "id") == [
        ("c",),
        ("d",),
    ]
    assert collect_sorted_rows(warehouse.read(UPDATE_LOG), "inserted", "replaced") == [
        (0, 0),
        (1, 1),
    ]
    assert_reports_match_raw(warehouse, [FULL_EXPORT[0], *VALID_UPDATE])


def test_interrupted_erasure_purges_contacts_from_all_files_on_retry(
    spark, warehouse, tmp_path
):
    erased_rows = [
        lead(1, "a", country="secret"),
        lead(2, "a", email=" Secret@x.test"),
        lead(3, " ", email="secret@x.test"),
    ]
    retained_rows = [lead(4, " "), lead(5, "A"), lead(6, None, email=None)]
    for _ in range(2):
        warehouse.replace(
            tables.RAW_FUNNEL, make_df(spark, FUNNEL, erased_rows + retained_rows)
        )
    warehouse.replace(tables.RAW_TARGETS, make_df(spark, TARGETS, TARGET_ROWS))
    rebuild_from_raw(warehouse, STANDARD)
    (tmp_path / "people.txt").write_text("SECRET@x.test \n\n")
    command = ["erase", str(tmp_path / "people.txt"), "--warehouse", warehouse.location]
    with stopping(Warehouse, "replace", on_call=2):
        cli.main(command)
    assert cli.main(command) == 0
    assert collect_sorted_rows(warehouse.read(tables.RAW_FUNNEL), "seq") == [
        (4,),
        (5,),
        (6,),
    ]
    assert_reports_match_raw(warehouse, retained_rows)
    file_contents = [
        pq.ParquetFile(file).read().to_pylist()
        for file in (tmp_path / "warehouse").rglob("*.parquet")
    ]
    assert (
        "example.test" in str(file_contents)
        and "secret" not in str(file_contents).lower()
    )


def test_erasure_removes_matching_rejected_records(spark, warehouse, tmp_path):
    accepted = ["secret@x.test,a", "b@example.test,b"]
    rejected = [
        'shifted,c," Secret@x.test"',
        "old-secret@x.test,a,surplus",
        "d@example.test,d,surplus",
    ]
    (tmp_path / "export.csv").write_text("\n".join(["email,id", *accepted, *rejected]))
    land_csv(warehouse, tables.RAW_FUNNEL, str(tmp_path / "export.csv"))
    warehouse.replace(tables.RAW_TARGETS, make_df(spark, TARGETS, TARGET_ROWS))
    erase(warehouse, make_df(spark, "email string", [("secret@x.test",)]))
    audit_df = warehouse.read(audit_table(tables.RAW_FUNNEL))
    assert collect_sorted_rows(audit_df, "rejected_record", "records") == [
        (None, 2),
        (rejected[2], 1),
    ]
    file_contents = [
        pq.ParquetFile(file).read().to_pylist()
        for file in (tmp_path / "warehouse").rglob("*.parquet")
    ]
    assert "secret" not in str(file_contents).lower()


def test_erasure_reports_before_and_after_counts(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path,
        funnel_raw=[*FULL_EXPORT, lead(4, "a", email="A@Inbox.test ")],
        metas_raw=TARGET_ROWS,
    )
    assert collect_sorted_rows(queries.erase_contacts(spark, data_dir)) == [
        ("clean.clean_funnel", 2, 1, None, None),
        ("delivery.daily_metrics", 1, 1, 2, 1),
        ("delivery.top_campaigns_all", 1, 1, 2, 1),
        ("delivery.top_campaigns_hr", 1, 1, 2, 1),
        ("raw.funnel_raw", 4, 1, None, None),
    ]


def test_sql_queries_reflect_each_run_including_new_months(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path,
        funnel_raw=FULL_EXPORT,
        funnel_updates=VALID_UPDATE,
        metas_raw=TARGET_ROWS,
    )
    rows = collect_sorted_rows(queries.query_warehouse_by_name(spark, data_dir))
    assert [
        row for row in rows if row[1] in ("mkt_daily_metrics", "mkt_clean_funnel")
    ] == [
        (1, "mkt_clean_funnel", None, 2, None),
        (1, "mkt_daily_metrics", "2024-02", 1, 2),
        (2, "mkt_clean_funnel", None, 3, None),
        (2, "mkt_daily_metrics", "2024-02", 3, 4),
        (2, "mkt_daily_metrics", "2024-04", 1, 1),
    ]
    assert len({row[:2] for row in rows}) == 16
