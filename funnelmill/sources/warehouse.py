"""A warehouse of Parquet tables at ``<location>/<layer>/<table>`` with atomic writes.

All state is persisted to storage, so any session can resume where another stopped. Each table supports one writer
at a time. Replaced rows stay readable until the next write, so new rows may be computed from old ones.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from funnelmill.model import INTEGER, Table
from funnelmill.operators.bitmaps import without_keys
from funnelmill.sources.files import StoredPath
from funnelmill.sources.scratch import scratch_folder
from funnelmill.sources.versions import Part, Version

# Once a table uses more slots than this, its newer parts are compacted into one.
MAX_SLOTS = 32

# Deleted keys are broadcast while their files total at most this size; above it, a bitmap is broadcast instead.
MAX_BROADCAST_REMOVAL_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Warehouse:
    """Versioned Parquet tables under one root directory.

    Attributes:
        layer_names: Name overrides for the raw, clean and delivery layers.
        table_names: Table name overrides, keyed by declared name.
        in_catalog: Whether every write also refreshes the table's entry in the Spark catalog.
        compression: The Parquet codec for new files. The default suits tables that are mostly text.
    """

    spark: SparkSession
    location: str
    layer_names: Mapping[str, str] = field(default_factory=dict)
    table_names: Mapping[str, str] = field(default_factory=dict)
    in_catalog: bool = False
    compression: str = "zstd"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, scratch_folder(spark, "warehouse").location)

    def layer(self, table: Table) -> str:
        """Return the table's layer name, applying any override."""
        return self.layer_names.get(table.layer, table.layer)

    def short_name(self, table: Table) -> str:
        """Return the unqualified table name, applying any override."""
        return self.table_names.get(table.name, table.name)

    def name(self, table: Table) -> str:
        """The table's name with its layer, such as ``clean.clean_funnel``."""
        return f"{self.layer(table)}.{self.short_name(table)}"

    def path(self, table: Table) -> str:
        """Return the table's directory."""
        return f"{self.location}/{self.layer(table)}/{self.short_name(table)}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created."""
        return self._version(table).number > 0

    def revision(self, table: Table) -> int:
        """Return the table's version number, which increases with every write."""
        return self._version(table).number

    def create(self, *tables: Table) -> None:
        """Create any missing tables, empty and with their declared schemas. Existing data is unchanged."""
        for table in tables:
            version = self._version(table)
            if not version.number:
                self._switch(table, version)
            elif self.in_catalog:
                self.register(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table, including its bookkeeping columns."""
        df = self.locate(table)
        return df.drop("slot") if table.partitioning else df

    def locate(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but partitioned tables include the ``slot`` column that :meth:`amend` requires."""
        version = self._created_version(table)
        return self._rows(table, version, version.parts)

    def row_addends(self, table: Table) -> DataFrame:
        """Return one column that sums to the table's row count: 1 per stored row and -1 per tombstone.

        Each tombstone matches exactly one row, so no keys are read or joined; the Parquet footers are enough.
        """
        version = self._created_version(table)
        written_df = self._rows(
            table, replace(version, removals=[]), version.parts
        ).selectExpr("1 AS addend")
        return (
            written_df.union(self._removals(table, version).selectExpr("-1"))
            if version.removals
            else written_df
        )

    def read_partitions(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Like :meth:`read`, but scan only the given partitions."""
        return self.read(table).filter(col(table.partitioning.name).isin(*partitions))

    def published(self, table: Table) -> DataFrame:
        """Read the table without its bookkeeping columns."""
        return self.read(table).drop(*table.hidden_columns)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table's data and schema."""
        version = self._version(table)
        parts = self._write(table, df, next(version.free_slots()))
        self._switch(
            table,
            replace(version, schema=df.schema.jsonValue(), parts=parts, removals=[]),
        )

    def reload(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table's data, keeping its declared schema."""
        self.replace(table, table.conform(df))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching columns by name and casting them to the declared types."""
        version = self._version(table)
        new_parts = self._write(table, table.conform(df), next(version.free_slots()))
        self._switch(table, replace(version, parts=version.parts + new_parts))

    def rewrite_partitions(
        self, table: Table, partitions: Collection[str], df: DataFrame
    ) -> None:
        """Overwrite ``partitions`` with the matching rows of ``df``. Those with no matching rows are emptied."""
        if table.key:
            raise ValueError(
                f"The rows of {self.name(table)} are changed by their key, not by partition."
            )
        if not partitions:
            return
        version = self._version(table)
        filtered_df = table.conform(df).filter(
            col(table.partitioning.name).isin(*partitions)
        )
        new_parts = self._write(table, filtered_df, next(version.free_slots()))
        pruned = (
            part._replace(partitions=sorted(set(part.partitions) - set(partitions)))
            for part in version.parts
        )
        self._switch(
            table,
            replace(
                version, parts=[part for part in pruned if part.partitions] + new_parts
            ),
        )

    def amend(self, table: Table, added: DataFrame, removed: DataFrame) -> None:
        """Insert ``added`` into a keyed table and delete ``removed``, which must come from :meth:`locate`.

        Deletes are merge-on-read: only the new rows and tombstones (the keys of deleted rows) are written.
        """
        version = self._version(table)
        free_slots = version.free_slots()
        parts = version.parts + self._write(
            table, table.conform(added), next(free_slots)
        )
        deletes_df = removed.withColumn(
            table.partitioning.name, table.partitioning.value()
        )
        removals = version.removals + self._write_removals(
            table, deletes_df, next(free_slots)
        )
        self._switch(table, replace(version, parts=parts, removals=removals))

    def blank_free_slots(self, table: Table) -> None:
        """Overwrite unused slots with empty data. After a reload, this purges all stale rows."""
        version = self._version(table)
        for slot in (
            set(map(int, StoredPath(self.spark, self.path(table)).partitions("slot")))
            - version.slots()
        ):
            self._write(table, table.empty(self.spark), slot)

    def register(self, *tables: Table) -> None:
        """Register each table's current version as a Spark catalog view, with comments, for use from SQL."""
        for table in tables:
            version, layer = self._version(table), _quote_identifier(self.layer(table))
            columns = [
                c
                for c in StructType.fromJson(version.schema)
                if c.name not in table.hidden_columns
            ]
            comments = {field.name: field.description for field in table.fields}
            column_defs = ", ".join(
                f"{_quote_identifier(c.name)} COMMENT {_quote_literal(comments.get(c.name, ''))}"
                for c in columns
            )
            nulls = ", ".join(
                f"CAST(NULL AS {c.dataType.simpleString()}) AS {_quote_identifier(c.name)}"
                for c in columns
            )
            select_list = ", ".join(
                _quote_identifier(column.name) for column in columns
            )
            selects = [
                f"SELECT {select_list} FROM {self._part_sql(table, version, part)}"
                for part in version.parts
            ]
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {layer}.{_quote_identifier(self.short_name(table))} ({column_defs})"
                f" COMMENT {_quote_literal(table.description)} AS {' UNION ALL '.join(selects) or f'SELECT {nulls} LIMIT 0'}"
            )

    def _version(self, table: Table) -> Version:
        """Return the current version, or version 0 if the table has not been created."""
        if version := Version.load(self.spark, self.path(table)):
            return version
        if StoredPath(self.spark, f"{self.path(table)}/_SUCCESS").exists():
            raise FileExistsError(
                f"{self.path(table)} holds plain Parquet. Append its rows to a new warehouse."
            )
        return Version(0, table.stored_schema.jsonValue(), [], [])

    def _created_version(self, table: Table) -> Version:
        version = self._version(table)
        if not version.number:
            raise FileNotFoundError(f"There is no table at {self.path(table)}.")
        return version

    def _slot(self, table: Table, slot: int) -> str:
        return f"{self.path(table)}/slot={slot}"

    def _rows(self, table: Table, version: Version, parts: Sequence[Part]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read
        paths = [self._slot(table, part.slot) for part in parts]
        if table.partitioning:
            schema = schema.add("slot", INTEGER)
            reader = reader.option("basePath", self.path(table))
            column = table.partitioning.name
            paths = [
                f"{path}/{column}={value}"
                for path, part in zip(paths, parts)
                for value in part.partitions
            ]
        if not paths:
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        df = reader.schema(schema).parquet(*paths)
        if not version.removals:
            return df
        tombstones_df = self._removals(table, version)
        tombstone_bytes = sum(
            StoredPath(self.spark, self._slot(table, slot)).size()
            for slot in version.removals
        )
        if tombstone_bytes > MAX_BROADCAST_REMOVAL_BYTES:
            return without_keys(df, tombstones_df).select(df.columns)
        return df.join(
            broadcast(tombstones_df), _row_key_columns(table), "anti"
        ).select(df.columns)

    def _removals(self, table: Table, version: Version) -> DataFrame:
        schema = StructType(
            [
                table.stored_schema.add("slot", INTEGER)[name]
                for name in _row_key_columns(table)
            ]
        )
        return self.spark.read.schema(schema).parquet(
            *(self._slot(table, slot) for slot in version.removals)
        )

    def _part_sql(self, table: Table, version: Version, part: Part) -> str:
        """Build the ``FROM`` clause equivalent to :meth:`_rows` for one part."""

        def parquet_source(slot: int) -> str:
            return f"parquet.{_quote_identifier(StoredPath(self.spark, self._slot(table, slot)).absolute())}"

        clause = parquet_source(part.slot)
        if version.removals:
            selects = (
                f"SELECT * FROM {parquet_source(slot)} WHERE slot = {part.slot}"
                for slot in version.removals
            )
            clause += f" ANTI JOIN ({' UNION ALL '.join(selects)}) USING ({', '.join(table.key)})"
        if table.partitioning:
            clause += f" WHERE string({table.partitioning.name}) IN ({', '.join(map(_quote_literal, part.partitions))})"
        return clause

    def _write(self, table: Table, df: DataFrame, slot: int) -> list[Part]:
        """Write to a free slot and return its part, or an empty list if a partitioned table gets no rows."""
        writer = df.write.partitionBy(*table.partition_columns).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(
            self._slot(table, slot), compression=self.compression
        )
        slot_path = StoredPath(self.spark, self._slot(table, slot))
        partitions = (
            slot_path.partitions(table.partitioning.name) if table.partitioning else []
        )
        return (
            [Part(slot, partitions, slot_path.size())]
            if partitions or not table.partitioning
            else []
        )

    def _write_removals(
        self, table: Table, deletes_df: DataFrame, slot: int
    ) -> list[int]:
        if deletes_df.isEmpty():
            return []
        deletes_df.select(_row_key_columns(table)).write.mode("overwrite").parquet(
            self._slot(table, slot)
        )
        return [slot]

    def _switch(self, table: Table, pending_version: Version) -> None:
        """Commit a new version. A write is not visible to readers until this point."""
        version = replace(pending_version, number=pending_version.number + 1)
        version.save(self.spark, self.path(table))
        if self.in_catalog:
            self.register(table)
        if len(version.slots()) > MAX_SLOTS:
            self._fold(table, version)

    def _fold(self, table: Table, version: Version) -> None:
        """Compact from the first part no larger than all later ones combined, so a row is copied O(log n) times."""
        sizes = [part.size for part in version.parts]
        free_slots = version.free_slots()
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        start = min(next(candidates, len(sizes)), MAX_SLOTS // 2)
        retained, removals = version.parts[:start], []
        df = self._rows(table, version, version.parts[start:])
        compacted = self._write(
            table, df.drop("slot") if table.partitioning else df, next(free_slots)
        )
        if version.removals:
            tombstones_df = self._removals(table, version).filter(
                col("slot").isin([part.slot for part in retained])
            )
            removals = self._write_removals(table, tombstones_df, next(free_slots))
        self._switch(
            table, replace(version, parts=retained + compacted, removals=removals)
        )


def _row_key_columns(table: Table) -> list[str]:
    """Return the columns that uniquely identify a stored row in a keyed table."""
    return ["slot", table.partitioning.name, *table.key]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
