"""Test the daily job end to end: reruns, contract validation, restarts and the CLI. All records are synthetic."""

from dataclasses import replace

import pytest

from funnelmill import CORRECTED, STANDARD, Warehouse, cli, tables
from funnelmill.plans.contract import ContractBroken
from funnelmill.plans.daily_run import STAGE_NAMES, DailyRun
from funnelmill.quality.quarantine import QUARANTINE
from tests.support import collect_sorted_rows, stopping

HEADER = "id,email,last_touch_date,account_last_touch,campaign_last_touch,icp_score,lead_type\n"


def make_csv_record(lead_id, last_touch="2024-02-10 12:00:00", campaign="spring"):
    return f"{lead_id},{lead_id}@example.test,{last_touch},North,{campaign},A,HR\n"


@pytest.fixture
def run(warehouse, tmp_path):
    """Return a run with a two-file export, where the second file duplicates an id from the first."""
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "1.csv").write_text(
        HEADER + make_csv_record("a") + make_csv_record("b", "2024-03-10 12:00:00")
    )
    (export_dir / "2.csv").write_text(HEADER + make_csv_record("a", "soon", "autumn"))
    targets_path = tmp_path / "targets.csv"
    targets_path.write_text(
        "conta,canal_mkt,etapa,perfil,mes,meta,data\nNorth,Email,LEAD,A,2,30,01/02/2024\n"
    )
    return DailyRun(warehouse, str(export_dir), str(targets_path))


@pytest.fixture
def broken_run(run, tmp_path):
    export_path = tmp_path / "broken.csv"
    export_path.write_text(
        HEADER
        + make_csv_record("x", "soon", "autumn")
        + make_csv_record("y", campaign="autumn")
    )
    return replace(run, funnel_csv=str(export_path), run_id="broken")


def summarize_reports(warehouse):
    """Return the daily report's row count and the campaign lead counts from both rankings."""
    return (
        warehouse.read(tables.DAILY_METRICS).count(),
        collect_sorted_rows(
            warehouse.read(tables.TOP_CAMPAIGNS), "campaign_last_touch", "leads"
        ),
        collect_sorted_rows(warehouse.read(tables.TOP_HR_CAMPAIGNS)),
    )


EXPECTED_RANKING = [("spring", 2)]


@pytest.mark.parametrize(
    ("rules", "daily_rows"), [(STANDARD, 4), (CORRECTED, 2)], ids=["appends", "reloads"]
)
def test_second_run_overwrites_rankings(run, rules, daily_rows):
    for run_id in ("monday", "tuesday"):
        replace(run, rules=rules, run_id=run_id).run()
    assert summarize_reports(run.warehouse) == (
        daily_rows,
        EXPECTED_RANKING,
        EXPECTED_RANKING,
    )


def test_invalid_export_is_stored_but_not_published(run, broken_run, caplog):
    run.run()
    for _ in range(2):
        with pytest.raises(ContractBroken):
            broken_run.run()
    assert collect_sorted_rows(run.warehouse.read(tables.CLEAN_FUNNEL), "id") == [
        ("x",),
        ("y",),
    ]
    assert summarize_reports(run.warehouse) == (2, EXPECTED_RANKING, EXPECTED_RANKING)
    assert "null_last_touch_date_count=1" in caplog.text


def test_export_is_published_after_invalid_rows_are_quarantined(broken_run):
    run = replace(broken_run, rules=CORRECTED)
    with pytest.raises(ContractBroken):
        run.run()
    assert cli.main(["quarantine", "--warehouse", run.warehouse.location]) == 0
    assert run.run()[0] == "check_contract"
    assert collect_sorted_rows(run.warehouse.read(QUARANTINE), "id", "reason") == [
        ("x", "bad_last_touch")
    ]
    assert summarize_reports(run.warehouse) == (1, [("autumn", 1)], [("autumn", 1)])


def test_resumed_run_executes_each_stage_once(run):
    assert [run.run(stop_after=stage) for stage in STAGE_NAMES] == [
        [stage] for stage in STAGE_NAMES
    ]
    assert run.run() == []
    assert summarize_reports(run.warehouse) == (2, EXPECTED_RANKING, EXPECTED_RANKING)


def test_retry_after_unrecorded_append_does_not_duplicate_rows(run):
    replace(run, run_id="yesterday").run()
    with stopping(Warehouse, "append", after=True):
        run.run()
    assert run.run() == ["publish_daily_metrics"]
    assert summarize_reports(run.warehouse) == (4, EXPECTED_RANKING, EXPECTED_RANKING)


def test_resumed_run_restarts_if_another_run_overwrote_its_tables(run, broken_run):
    run.run(stop_after="check_contract")
    broken_run.run(stop_after="clean_targets")
    assert run.run() == list(STAGE_NAMES)
    assert summarize_reports(run.warehouse) == (2, EXPECTED_RANKING, EXPECTED_RANKING)


def test_cli_runs_job_and_fails_on_contract_violation(run, broken_run, tmp_path):
    def build_args(job):
        return [
            "daily-run",
            "--funnel",
            job.funnel_csv,
            "--targets",
            job.targets_csv,
            *warehouse_args,
        ]

    warehouse_args = ["--warehouse", run.warehouse.location, "--layer", "delivery=gold"]
    assert cli.main(build_args(run)) == 0
    assert cli.main(build_args(broken_run)) == 1
    assert cli.main(["export", "--csv", str(tmp_path / "out"), *warehouse_args]) == 0
    [ranking_path] = (tmp_path / "out" / "top_campaigns_hr").glob("*.csv")
    assert ranking_path.read_text() == "campaign_last_touch,leads_hr\nspring,2\n"


def test_new_month_is_queryable_under_registered_table_name(spark, run, tmp_path):
    (tmp_path / "april.csv").write_text(
        HEADER + make_csv_record("c", "28/04/2024 14:03")
    )
    options = [
        "--register",
        "--layer",
        "delivery=shown",
        "--table-name",
        "daily_metrics=days",
    ]
    options += ["--time-format", "dd/MM/yyyy HH:mm", "--targets", run.targets_csv]
    for export_path in (run.funnel_csv, str(tmp_path / "april.csv")):
        assert (
            cli.main(
                [
                    "daily-run",
                    "--funnel",
                    export_path,
                    "--warehouse",
                    run.warehouse.location,
                    *options,
                ]
            )
            == 0
        )
    assert collect_sorted_rows(
        spark.sql("SELECT month(data_referencia) FROM shown.days")
    ) == [(2,), (3,), (4,)]
