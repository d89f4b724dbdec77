"""Column-level data quality tests for table models. Each counts failures with an aggregate expression."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import count, count_distinct, count_if


@dataclass(frozen=True)
class ColumnTest:
    """A named data quality rule with an aggregate expression that counts violations in a column."""

    name: str
    failures: Callable[[Column], Column]


def is_unaccepted_value(column: Column, accepted: tuple[str, ...]) -> Column:
    """Return whether a value is non-null and not in ``accepted``."""
    return column.isNotNull() & ~column.isin(*accepted)


def accepted_values(accepted: tuple[str, ...]) -> ColumnTest:
    """Build a test that fails for each non-null value with no exact match in ``accepted``."""
    return ColumnTest(
        "accepted_values",
        lambda column: count_if(is_unaccepted_value(column, accepted)),
    )


NOT_NULL = ColumnTest("not_null", lambda column: count_if(column.isNull()))

# Counts duplicates after the first occurrence: three equal values are two failures. Nulls are ignored.
UNIQUE = ColumnTest("unique", lambda column: count(column) - count_distinct(column))
