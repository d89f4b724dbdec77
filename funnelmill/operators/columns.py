"""Column conversion helpers for tables whose exact schema is not known in advance."""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

Conversion = Callable[[Column], Column]


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def find_matching_columns(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a match for the regular expression ``pattern``."""
    return [name for name in df.columns if re.search(pattern, name)]


def convert_existing_columns(
    df: DataFrame, conversions: Mapping[str, Conversion]
) -> DataFrame:
    """Cast each listed column, if present, to string and apply its conversion. Other columns are unchanged."""

    def cast_to_string(name: str, dtype: str) -> Column:
        return column(name) if dtype == "string" else column(name).cast("string")

    return df.withColumns(
        {
            name: conversions[name](cast_to_string(name, dtype))
            for name, dtype in df.dtypes
            if name in conversions
        }
    )
