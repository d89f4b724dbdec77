"""Start streaming queries that write to the warehouse and resume from their checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from funnelmill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job whose checkpoint and state are stored together in the warehouse.

    Attributes:
        interval: The processing-time trigger interval, such as ``5 minutes``. If unset, the stream processes
            all available input and then stops.
    """

    warehouse: Warehouse
    name: str
    interval: str | None = None

    def folder(self, subdir: str) -> str:
        """Return the path of ``subdir`` within the stream's state directory."""
        return f"{self.warehouse.location}/_streams/{self.name}/{subdir}"

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the stream. Spark may replay the last batch on restart, so ``write_batch`` must be idempotent."""
        writer = df.writeStream.foreachBatch(write_batch).outputMode(output_mode)
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self.folder("checkpoint")).start()
