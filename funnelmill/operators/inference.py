"""Infer numeric types for string columns by scanning all of their values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct, when

from funnelmill.functions.parsing import NUMBER_PATTERN, matches_pattern
from funnelmill.operators.columns import column

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
_TYPES = ("bigint", "double", "string")


def _narrowest_type_index(text: Column) -> Column:
    """Return the index in ``_TYPES`` of the narrowest type that can represent a value, or null for null input."""
    return (
        when(~matches_pattern(text, NUMBER_PATTERN), _TYPES.index("string"))
        .when(text.contains("."), _TYPES.index("double"))
        .when(text.try_cast("bigint").isNotNull(), _TYPES.index("bigint"))
        .when(text.isNotNull(), _TYPES.index("double"))
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the type of each string column in one pass. A column with any non-numeric value remains a string."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    if not string_columns:
        return {}
    type_indices = df.agg(
        *(F.max(_narrowest_type_index(column(name))) for name in string_columns)
    ).first()
    return {
        name: "string" if index is None else _TYPES[index]
        for name, index in zip(string_columns, type_indices)
    }


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns that contain only numbers to their inferred types, without introducing nulls."""
    numeric_types = {
        name: dtype for name, dtype in infer_types(df).items() if dtype != "string"
    }
    return df.withColumns(
        {name: column(name).cast(dtype) for name, dtype in numeric_types.items()}
    )


def describe_types(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, row count, non-null count and, for bigint and double columns, sum."""

    def summarize_column(name: str, dtype: str) -> Column:
        # Sum integers as decimals, because the total may overflow 64 bits.
        addend = {
            "bigint": column(name).cast("decimal(38,0)"),
            "double": column(name),
        }.get(dtype)
        return struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("inferred_type"),
            count("*").alias("row_count"),
            count(column(name)).alias("value_count"),
            (lit(None) if addend is None else F.sum(addend))
            .cast("double")
            .alias("value_sum"),
        )

    summaries = array(*(summarize_column(name, dtype) for name, dtype in df.dtypes))
    return df.agg(summaries.alias("summaries")).select(inline("summaries"))
