"""Detect schema drift in CSV exports, which the loader accepts silently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    count_distinct,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from funnelmill.functions import csv_text
from funnelmill.sources import csv_files


def _to_sorted_csv(names: Column) -> Column:
    return array_join(sort_array(names), ",")


def detect_schema_drift(
    archive: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    """Report differences from ``expected_columns`` and blank, short and long record counts per export and header."""
    records = archive.select(
        "export_date",
        csv_text.strip_carriage_return(col("csv_header")).alias("header"),
        "file_no",
        when(~csv_files.is_blank(), csv_text.count_fields(col("csv_record"))).alias(
            "fields"
        ),
    )
    record_counts = records.groupBy(*records.columns).count()
    field_count_diff = col("fields") - csv_text.count_fields(col("header"))
    expected = lit(list(expected_columns))
    actual = csv_text.split_fields(col("header"))

    def count_records_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    return record_counts.groupBy("export_date", "header").agg(
        _to_sorted_csv(array_except(expected, actual)).alias("missing_columns"),
        _to_sorted_csv(array_except(actual, expected)).alias("unknown_columns"),
        (array_intersect(actual, expected) != array_intersect(expected, actual)).alias(
            "reordered"
        ),
        count_distinct("file_no").alias("file_count"),
        F.sum("count").alias("record_count"),
        count_records_if(field_count_diff.isNull()).alias("blank_records"),
        count_records_if(field_count_diff < 0).alias("short_records"),
        count_records_if(field_count_diff > 0).alias("long_records"),
    )
