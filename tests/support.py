"""Helpers for building test inputs and comparing results. All people, addresses and campaigns are fictional."""

import math
import os
import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelmill import Warehouse
from funnelmill.model import Table
from funnelmill.plain_sql import build_sql_query
from funnelmill.sources import datasets
from funnelmill.sources.datasets import Dataset

DATASETS = (
    datasets.FUNNEL,
    datasets.FUNNEL_UPDATES,
    datasets.TARGETS,
    datasets.FUNNEL_ARCHIVE,
    datasets.TARGETS_ARCHIVE,
)


def lead(
    seq: int,
    id: str | None,
    last_touch_date: str | None = "2024-02-10 12:00:00",
    **values,
) -> dict:
    """Build a raw funnel row with defaults that pass the data contract; ``values`` override them."""
    return {
        "seq": seq,
        "id": id,
        "email": f"{id}@example.test",
        "last_touch_date": last_touch_date,
        "account_last_touch": "North",
        "channel_last_touch": "Email",
        "campaign_last_touch": "spring",
        "icp_score": "A",
        "lead_type": "HR",
        "country": "BR",
        "converted_to_mql": "0",
        "converted_to_sal": "0",
    } | values


def target(stage: str, goal: str | None, **values) -> dict:
    """Build a raw target row whose dimensions match the defaults of :func:`lead`."""
    row = {
        "conta": "North",
        "canal_mkt": "Email",
        "perfil": "A",
        "mes": "2",
        "data": "01/02/2024",
    }
    return row | {"etapa": stage, "meta": goal} | values


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: Dataset | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame using a dataset's schema or a DDL string. Columns missing from a row are null."""
    spark_schema = (
        schema.schema if isinstance(schema, Dataset) else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(_to_arrow_table(spark_schema, rows), spark_schema)


def add_file(
    data_dir: Path, dataset: Dataset, rows: Iterable[Mapping], days_old: int = 0
) -> None:
    """Add a Parquet file to a dataset in ``data_dir``, backdating its modification time by ``days_old`` days."""
    dataset_dir = data_dir / f"{dataset.name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary name and rename last, so a running stream never sees a partial file.
    pq.write_table(_to_arrow_table(dataset.schema, rows), dataset_dir / "_arriving")
    os.utime(dataset_dir / "_arriving", (time.time() - days_old * 86_400,) * 2)
    (dataset_dir / "_arriving").rename(
        dataset_dir / f"{len(list(dataset_dir.iterdir())):04d}.parquet"
    )


def create_data_dir(data_dir: Path, **rows_by_dataset: Iterable[Mapping]) -> str:
    """Create a data directory from rows keyed by dataset name. Unspecified datasets are empty."""
    for dataset in DATASETS:
        add_file(data_dir, dataset, rows_by_dataset.get(dataset.name, ()))
    return str(data_dir)


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the datasets in ``data_dir``."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for dataset in DATASETS:
            path = Path(data_dir, f"{dataset.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {dataset.name} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def _to_tuples(table: pa.Table) -> list[tuple]:
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return [tuple(map(strip_timezone, row.values())) for row in table.to_pylist()]


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.6g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first. Timestamps are returned in UTC."""
    return sorted(_to_tuples(df.select(*columns or "*").toArrow()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a relative tolerance of 1e-9."""
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
        expected = _to_tuples(expected)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
        assert len(actual_row) == len(expected_row)


def _same_value(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9)
    return found == wanted


def assert_matches_sql(
    actual: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that ``actual`` matches the result of the named reference SQL query."""
    assert_same_rows(actual, run_sql(build_sql_query(query_name), data_dir))


def list_data_files(warehouse: Warehouse, table: Table, partition: str) -> set[str]:
    """Return a partition's data file paths, which change whenever the partition is rewritten."""
    paths = {
        file for file in warehouse.read(table).inputFiles() if f"={partition}/" in file
    }
    assert paths
    return paths


@contextmanager
def spark_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopping(
    owner: object, method: str, on_call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before (or ``after``) call number ``on_call`` to ``method``, and expect the block to raise it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
