"""Archived CSV exports: tables that store each raw record with its file's header."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    equal_null,
    expr,
    lag,
    lit,
    lpad,
    spark_partition_id,
    when,
)

from funnelmill.operators.rows import collect_distinct_periods
from funnelmill.sources.scratch import scratch_folder


def export_dates(archive_df: DataFrame) -> list[date]:
    """Return the distinct export dates in the archive, oldest first."""
    return collect_distinct_periods(archive_df, "export_date")


def read_latest_export(archive_df: DataFrame) -> DataFrame:
    """Return the records with the latest export date, or no rows if the archive is empty."""
    latest_date = archive_df.agg(F.max("export_date")).first()[0]
    return archive_df.filter(col("export_date") == latest_date)


def _to_sortable_string(number: Column) -> Column:
    """Encode a signed 64-bit integer as a string whose lexicographic order matches numeric order."""
    return lpad(
        (number.cast("decimal(20,0)") + expr(f"{2**63}BD")).cast("string"), 20, "0"
    )


def restore_files(export: DataFrame) -> str:
    """Restore one archived export to CSV files in a new scratch directory and return its path.

    Records are written verbatim and every part file starts with its header. Paths sort by ``file_no`` and
    ``seq``, so records are loaded in their original export order.
    Range partitioning splits large files into task-sized parts, regardless of gaps in ``seq``.
    """
    file_no = col("file_no") if "file_no" in export.columns else lit(0)
    partitioned_df = export.withColumn("file_no", file_no).repartitionByRange(
        "file_no", "seq"
    )
    tagged_df = partitioned_df.withColumn("band", spark_partition_id())
    window = Window.partitionBy("file_no", "band").orderBy("seq")
    flagged_df = tagged_df.withColumn(
        "opens", ~equal_null(lag("csv_header").over(window), col("csv_header"))
    )
    first_seq = F.max(when(col("opens"), col("seq"))).over(window)
    lines_df = flagged_df.select(
        concat_ws(
            "-", _to_sortable_string(col("file_no")), _to_sortable_string(first_seq)
        ).alias("part"),
        "seq",
        concat_ws("\n", when(col("opens"), col("csv_header")), "csv_record").alias(
            "text"
        ),
    )
    output_dir = scratch_folder(export.sparkSession, "csv").location
    lines_df.sortWithinPartitions("part", "seq").drop("seq").write.partitionBy(
        "part"
    ).text(output_dir)
    return output_dir
