"""Tests for the Parquet warehouse, scratch storage and the JDBC connector."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from funnelmill import Warehouse
from funnelmill.model import DATE, INTEGER, STRING, Field, Partitioning, Table
from funnelmill.session import run_concurrently
from funnelmill.sources.datasets import FUNNEL
from funnelmill.sources.scratch import materialize, scratch_scope
from funnelmill.tables import RAW_FUNNEL
from tests.support import list_data_files, make_df, collect_sorted_rows, spark_settings

SCORES_TABLE = Table(
    "delivery",
    "scores",
    "Points by day.",
    (Field("day", DATE, "The day."), Field("points", INTEGER, "The day's points.")),
    partitioning=Partitioning("month", "day"),
)
NOTES_TABLE = Table(
    "delivery",
    "notes",
    "Notes.",
    (Field("note", STRING, "A note."), Field("points", INTEGER, "Points.")),
)
JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)
MARCH = date(2024, 3, 5)


@pytest.fixture
def scored(spark, warehouse):
    warehouse.reload(
        SCORES_TABLE,
        make_df(
            spark,
            "day date, points int",
            [(JANUARY, 1), (FEBRUARY, 2), (MARCH, 3), (None, 4)],
        ),
    )
    return warehouse


def test_append_resolves_columns_by_name_and_casts_to_schema(spark, warehouse):
    warehouse.create(SCORES_TABLE)
    for _ in range(2):
        warehouse.append(
            SCORES_TABLE,
            make_df(
                spark,
                "points bigint, unknown string, day string",
                [(1, "x", "2024-01-05")],
            ),
        )
        warehouse.create(SCORES_TABLE)
    assert collect_sorted_rows(warehouse.published(SCORES_TABLE)) == [
        (JANUARY, 1),
        (JANUARY, 1),
    ]


def test_reload_drops_all_existing_partitions(spark, scored):
    with spark_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        scored.reload(
            SCORES_TABLE, make_df(spark, "day date, points int", [(MARCH, 9)])
        )
    assert collect_sorted_rows(scored.published(SCORES_TABLE)) == [(MARCH, 9)]


def test_append_does_not_publish_uncommitted_files_from_killed_job(spark, scored):
    table_path = Path(scored.path(SCORES_TABLE))
    shutil.copytree(
        table_path / "slot=0",
        table_path / "slot=1/_temporary/0/task_202401010000_0001_m_000000",
    )
    scored.append(SCORES_TABLE, make_df(spark, "day date, points int", [(MARCH, 9)]))
    assert collect_sorted_rows(scored.published(SCORES_TABLE), "points") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (9,),
    ]


def test_partition_rewrite_can_read_target_table_and_empty_partition(scored):
    march_files = list_data_files(scored, SCORES_TABLE, "2024-03")
    doubled_df = (
        scored.read(SCORES_TABLE)
        .filter("points != 2")
        .withColumn("points", col("points") * 2)
    )
    scored.rewrite_partitions(SCORES_TABLE, ["2024-01", "2024-02"], doubled_df)
    assert collect_sorted_rows(scored.published(SCORES_TABLE)) == [
        (None, 4),
        (JANUARY, 2),
        (MARCH, 3),
    ]
    assert list_data_files(scored, SCORES_TABLE, "2024-03") == march_files


@pytest.mark.parametrize("write", ["reload", "append", "rewrite_partitions"])
def test_partial_write_failure_preserves_existing_rows(spark, scored, write):
    original_rows = collect_sorted_rows(scored.published(SCORES_TABLE))
    overflow_df = spark.range(0, 2, 1, 2).select(
        lit(JANUARY).alias("day"), (col("id") * 2**40).alias("points")
    )
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        getattr(scored, write)(
            SCORES_TABLE, *[["2024-01"]] * (write == "rewrite_partitions"), overflow_df
        )
    assert collect_sorted_rows(scored.published(SCORES_TABLE)) == original_rows


def test_truncated_version_file_is_ignored(scored):
    scored.rewrite_partitions(
        SCORES_TABLE,
        ["2024-01"],
        scored.read(SCORES_TABLE).withColumn("points", lit(7)),
    )
    latest_version_path = Path(scored.path(SCORES_TABLE), "_version-0.json")
    latest_version_path.write_text(latest_version_path.read_text()[:-5])
    assert collect_sorted_rows(scored.published(SCORES_TABLE), "points") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_upserts_are_consistent_for_all_readers_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("funnelmill.sources.warehouse.MAX_SLOTS", 4)
    warehouse = Warehouse(
        spark, str(tmp_path), {"delivery": "amended"}, in_catalog=True
    )
    table = replace(SCORES_TABLE, key=("day",))
    unchanged_rows = [(date(2023, month, 1), 0) for month in range(1, 6)]
    warehouse.reload(
        table, make_df(spark, "day date, points int", [*unchanged_rows, (JANUARY, 0)])
    )
    for points in (1, 0, 2, 3):
        stale_df = warehouse.locate(table).filter(col("day") == JANUARY)
        warehouse.amend(
            table, make_df(spark, "day date, points int", [(JANUARY, points)]), stale_df
        )
        expected = [*unchanged_rows, (JANUARY, points)]
        assert (
            collect_sorted_rows(warehouse.published(table))
            == collect_sorted_rows(spark.table("amended.scores"))
            == expected
        )
    assert len(list(Path(warehouse.path(table)).glob("slot=*"))) <= 7


def test_registered_tables_can_be_queried_with_sql(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), {"delivery": "gold"})
    for points in (1, 2):
        warehouse.append(
            SCORES_TABLE,
            make_df(spark, "day date, points int", [(date(2024, points, 1), points)]),
        )
        warehouse.register(SCORES_TABLE)
    assert (tmp_path / "gold" / "scores").is_dir()
    assert collect_sorted_rows(spark.sql("SELECT sum(points) FROM gold.scores")) == [
        (3,)
    ]
    assert (
        spark.catalog.listColumns("gold.scores")[1].description == "The day's points."
    )


def test_scratch_scope_deletes_only_its_own_files_from_checkpoint_dir(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        [scoped_df] = run_concurrently(spark, [lambda: materialize(outer_df)])
        scoped_path = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_path.exists()
    assert outer_df.count() == 3
