"""Version metadata that tracks which Parquet directories currently make up a table.

Data is stored in numbered *slots* under the table directory. A write fills an unused slot and then commits a
new version that references it, so the write is atomic for readers. Commits alternate between two small manifest
files; a partially written manifest fails to parse, so the other one remains current.
"""

import json
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import asdict, dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import SparkSession

from funnelmill.sources.files import StoredPath


class Part(NamedTuple):
    """Metadata for one write: its slot, its active partitions and its size in bytes."""

    slot: int
    partitions: list[str]
    size: int


@dataclass(frozen=True)
class Version:
    """A snapshot of a table.

    Attributes:
        schema: The stored schema, in Spark's JSON format.
        parts: The data parts, oldest first.
        removals: Slots holding tombstones, the keys of rows deleted from the parts.
    """

    number: int
    schema: dict
    parts: list[Part]
    removals: list[int]

    @classmethod
    def load(cls, spark: SparkSession, table_dir: str) -> "Version | None":
        """Return the latest fully committed version, or ``None`` if there is none."""
        versions = []
        for index in range(2):
            with suppress(json.JSONDecodeError):
                manifest = json.loads(
                    StoredPath(spark, f"{table_dir}/_version-{index}.json").read_text()
                )
                versions.append(
                    cls(
                        **manifest
                        | {"parts": [Part(*part) for part in manifest["parts"]]}
                    )
                )
        return max(versions, key=lambda version: version.number, default=None)

    def save(self, spark: SparkSession, table_dir: str) -> None:
        """Commit this version. Its number must be one greater than the current version's."""
        StoredPath(spark, f"{table_dir}/_version-{self.number % 2}.json").write_text(
            json.dumps(asdict(self))
        )

    def slots(self) -> set[int]:
        """Return the slots referenced by this version."""
        return {*(part.slot for part in self.parts), *self.removals}

    def free_slots(self) -> Iterator[int]:
        """Return unreferenced slots in ascending order, so that space held by stale data is reused."""
        used_slots = self.slots()
        return (slot for slot in count() if slot not in used_slots)
