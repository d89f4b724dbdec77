"""Ingest CSV files into the raw layer as strings, preserving input order."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    flatten,
    isnotnull,
    when,
    zeroifnull,
)

from funnelmill.functions.measures import sum_if
from funnelmill.model import BIGINT, STRING, Field, Table
from funnelmill.sources import csv_files
from funnelmill.sources.csv_records import read_records
from funnelmill.sources.scratch import scratch_scope
from funnelmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def audit_table(raw_table: Table) -> Table:
    """Return the definition of the audit table that describes the latest load of ``raw_table``."""
    return Table(
        raw_table.layer,
        f"{raw_table.name}_audit",
        "One row for the accepted records of each file, and one for each rejected record.",
        (
            Field("file", STRING, "Path of the file."),
            Field("csv_header", STRING, "Its header line."),
            Field(
                "rejected_record",
                STRING,
                "A record with more fields than the header; else null.",
            ),
            Field("records", BIGINT, "Number of records that the row stands for."),
        ),
    )


@scratch_scope()
def land_csv(warehouse: Warehouse, table: Table, path: str) -> int:
    """Overwrite a raw table with the CSV files under ``path`` and return the number of rejected records.

    The schema is the table's declared columns (null where a file lacks them), followed by any extra
    columns found in the headers. Rejected records are logged and stored in the :func:`audit_table`.
    """
    records = read_records(warehouse.spark, path)
    audit = audit_table(table)
    warehouse.reload(audit, _audit(records))
    audit_df = warehouse.read(audit)
    header_names, rejected_count = audit_df.agg(
        array_distinct(flatten(collect_set(csv_files.header_names()))),
        zeroifnull(sum_if(isnotnull("rejected_record"), col("records"))),
    ).first()
    warehouse.replace(
        table,
        csv_files.parse_csv_columns(
            records.drop("file"), _map_header_to_columns(table, header_names), audit_df
        ),
    )
    if rejected_count:
        log.warning(
            "Rejected %d records with more fields than their header; see %s",
            rejected_count,
            warehouse.name(audit),
        )
    return rejected_count


def _audit(records: DataFrame) -> DataFrame:
    rejected_record = when(csv_files.has_extra_fields(), col("csv_record")).alias(
        "rejected_record"
    )
    non_blank_df = records.filter(~csv_files.is_blank())
    return non_blank_df.groupBy("file", "csv_header", rejected_record).agg(
        count("*").alias("records")
    )


def _map_header_to_columns(table: Table, header_names: Iterable[str]) -> dict[str, str]:
    """Map header names to column names, adding a suffix on collision. Spark column names are case-insensitive."""
    column_mapping = {name: name for name in table.columns}
    used_names = {"", *table.columns, *table.hidden_columns}
    for name in sorted(set(header_names) - set(table.columns)):
        column_name = name
        while column_name.lower() in used_names:
            column_name += "_"
        used_names.add(column_name.lower())
        column_mapping[name] = column_name
    return column_mapping
