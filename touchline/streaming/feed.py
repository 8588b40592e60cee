"""Write a stream of updates to a target table using ``foreachBatch``."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.sinks.table import Table, refresh


class StreamingTableWriter:
    """Applies the changed rows in each micro-batch of ``updates`` to ``table``.

    Offsets and state are checkpointed under the table's path. On restart, Spark replays the
    uncommitted micro-batch, so ``process_batch`` must be idempotent.
    """

    def __init__(
        self,
        updates: DataFrame,
        table: Table,
        process_batch: Callable[[DataFrame, int], object],
    ):
        self.updates = updates
        self.table = table
        self._apply = process_batch

    @classmethod
    def upserting(cls, updates: DataFrame, table: Table) -> Self:
        """Create a writer that upserts each micro-batch directly into ``table``."""
        return cls(updates, table, lambda batch, _: table.upsert(batch))

    @classmethod
    def deriving(
        cls,
        updates: DataFrame,
        fact_table: Table,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
    ) -> Self:
        """Create a writer that applies updates to ``fact_table`` and recomputes the affected keys of ``table``."""
        return cls(
            updates,
            table,
            lambda batch, _: refresh(fact_table, batch, table, transform),
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the table, which is empty if no data has ever arrived."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        if not self.table.exists():
            self._apply(self.table.spark.createDataFrame([], self.updates.schema), -1)
        return self.table.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start and return a query that processes new files every ``interval`` until it is stopped."""
        return self._writer().trigger(processingTime=interval).start()

    def _writer(self) -> DataStreamWriter:
        writer = self.updates.writeStream.outputMode("update").foreachBatch(self._apply)
        return writer.option("checkpointLocation", f"{self.table.path}/_checkpoint")
