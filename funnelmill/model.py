"""Declarative table definitions: columns, descriptions, data quality tests and partitioning."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from funnelmill.functions.column_tests import ColumnTest
from funnelmill.functions.dates import month_of

STRING = StringType()
INTEGER = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
BINARY = BinaryType()

# Default partition for rows whose partition value is null.
UNDATED = "undated"


@dataclass(frozen=True)
class Field:
    """A table column definition."""

    name: str
    type: DataType
    description: str
    tests: tuple[ColumnTest, ...] = ()


def to_spark_schema(*fields: Field) -> StructType:
    """Build a Spark schema from the given fields."""
    return StructType([StructField(field.name, field.type) for field in fields])


@dataclass(frozen=True)
class Partitioning:
    """A string partition column derived from the date or timestamp in ``source`` on every write."""

    name: str
    source: str
    derive: Callable[[Column], Column] = month_of

    def value(self) -> Column:
        """Return an expression for each row's partition value, which is never null."""
        return coalesce(self.derive(col(self.source)), lit(UNDATED))


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    Attributes:
        fields: Public columns that consumers can rely on.
        bookkeeping: Internal columns that are stored but only used by jobs.
        key: Non-null columns that uniquely identify rows in a partitioned table with row-level updates.
    """

    layer: str
    name: str
    description: str
    fields: tuple[Field, ...]
    bookkeeping: tuple[Field, ...] = ()
    partitioning: Partitioning | None = None
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The public column names, in order."""
        return [field.name for field in self.fields]

    @property
    def partition_columns(self) -> list[str]:
        """The name of the partition column, if there is one."""
        return [self.partitioning.name] if self.partitioning else []

    @property
    def hidden_columns(self) -> list[str]:
        """The names of the stored columns that are not part of the public schema."""
        return [field.name for field in self.bookkeeping] + self.partition_columns

    @property
    def stored_schema(self) -> StructType:
        """The declared schema, including bookkeeping and partition columns."""
        partition_fields = [
            Field(name, STRING, "Partition.") for name in self.partition_columns
        ]
        return to_spark_schema(*self.fields, *self.bookkeeping, *partition_fields)

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields for reuse in another table definition."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the stored schema."""
        return self.conform(
            spark.range(0).selectExpr(*(f"NULL AS `{name}`" for name in self.columns))
        )

    def typed(self, df: DataFrame, *names: str) -> DataFrame:
        """Select the named columns (all public columns by default) and cast them to their declared types."""
        return _cast_to_schema(df, to_spark_schema(*(self.pick(*names) or self.fields)))

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the stored schema by column name, filling missing bookkeeping columns with null."""
        missing_columns = {
            field.name: lit(None)
            for field in self.bookkeeping
            if field.name not in df.columns
        }
        derived_columns = (
            {self.partitioning.name: self.partitioning.value()}
            if self.partitioning
            else {}
        )
        return _cast_to_schema(
            df.withColumns(missing_columns | derived_columns), self.stored_schema
        )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in schema
        )
    )
