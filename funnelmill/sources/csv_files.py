"""Read and write UTF-8 CSV files with headers.

Reading has two steps. ``read_records`` splits files into records, each with its file's header and its
position in the input. :func:`parse_csv_columns` parses records into columns; streams and archives also use it.
"""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    expr,
    inline,
    lit,
    size,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.types import StructType

from funnelmill.functions import csv_text
from funnelmill.operators.inference import with_inferred_types
from funnelmill.sources.csv_records import read_records

KNOWN_LAYOUTS = 64

# Escape quotes by doubling, preserve whitespace, and write nulls as empty fields and empty strings as "".
_EXPORT_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def is_blank() -> Column:
    """Check whether a record is empty apart from its line ending. Such records are skipped."""
    return col("csv_record").isin("", "\r")


def has_extra_fields() -> Column:
    """Check whether a record has more fields than its header. Such records are rejected."""
    record = col("csv_record")
    num_columns = csv_text.count_fields(_header())
    # Counting commas is cheap and short-circuits the check for nearly every record.
    return (csv_text.count_character(record, ",") >= num_columns) & (
        csv_text.count_fields(record) > num_columns
    )


def header_names() -> Column:
    """Return the column names in a record's header as an array."""
    return csv_text.split_fields(_header())


def _header() -> Column:
    return csv_text.strip_byte_order_mark(col("csv_header"))


def parse_csv_columns(
    records_df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    headers_df: DataFrame | None = None,
) -> DataFrame:
    """Replace the CSV text of each valid record with string columns, resolved against the record's own header.

    ``columns`` lists the header names to read, or maps each header name to an output column name.
    ``headers_df`` is an optional source of ``csv_header`` values that is cheaper to scan than ``records_df``.
    """
    aliases = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    other_cols = [
        name for name in records_df.columns if name not in ("csv_header", "csv_record")
    ]
    layout = _layout(records_df if headers_df is None else headers_df, list(aliases))
    values = transform(
        csv_text.split_fields(col("csv_record")), csv_text.null_if_missing
    )
    # A generator expression makes Spark split each record once instead of re-evaluating it for the filter below.
    split_expr = inline(array(struct(layout.alias("_layout"), values.alias("_values"))))
    valid_df = (
        records_df.filter(~is_blank())
        .select(*other_cols, split_expr)
        .filter("size(_values) <= _layout.width")
    )
    parsed_df = valid_df.selectExpr(
        *other_cols,
        *(f"get(_values, get(_layout.positions, {i}))" for i in range(len(aliases))),
    )
    return parsed_df.toDF(*other_cols, *aliases.values())


def _layout(headers_df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a struct of the header's field count (``width``) and the ``positions`` of ``columns`` in it.

    An export has few distinct headers, so up to ``KNOWN_LAYOUTS`` layouts are precomputed into a lookup map.
    Any others are computed per record.
    """
    positions = csv_text.field_positions(header_names(), columns)
    layout = struct(size(header_names()).alias("width"), positions.alias("positions"))
    entries = []
    for header, (width, indices) in (
        headers_df.select("csv_header")
        .distinct()
        .select("*", layout)
        .take(KNOWN_LAYOUTS)
    ):
        indices_sql = ", ".join(map(str, indices))
        entries += [
            lit(header),
            expr(f"struct({width} AS width, array({indices_sql}) AS positions)"),
        ]
    return (
        coalesce(try_element_at(create_map(entries), "csv_header"), layout)
        if entries
        else layout
    )


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], infer_types: bool = False
) -> DataFrame:
    """Read ``columns`` from all valid records under ``path``, as strings or with inferred numeric types."""
    df = parse_csv_columns(read_records(spark, path).drop("file", "seq"), columns)
    return with_inferred_types(df) if infer_types else df


def write_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with headers, overwriting ``path``."""
    df.write.mode("overwrite").options(**_EXPORT_DIALECT).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_export` losslessly. A header that does not match the schema is an error."""
    # Spark reads a quoted empty field as null unless nullValue is set to another string.
    strict_options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    }
    return (
        spark.read.schema(schema).options(**_EXPORT_DIALECT, **strict_options).csv(path)
    )
