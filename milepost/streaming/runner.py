"""Run streaming queries that write their micro-batches to tables with ``foreachBatch``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milepost.sources.batch import Batch
from milepost.sources.table import Table


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame (``rows``) with its ``checkpoint`` directory and micro-batch writer (``write``).

    After a failure, Spark replays the unfinished batch. ``write`` is idempotent as long as it passes the ``Batch`` to
    its table writes. A stateful writer must write its state table last, and use ``Batch.keep`` to persist any rows it
    appends that are derived from that state.
    """

    rows: DataFrame
    checkpoint: str
    write: Callable[[DataFrame, Batch], None]
    output_mode: str = "append"

    @classmethod
    def of(
        cls,
        table: Table,
        checkpoint: str,
        write: Callable[[DataFrame, Batch], None],
        *columns: str,
    ) -> "Stream":
        """Create a stream that reads from ``table``, optionally selecting only ``columns``."""
        return cls(table.stream(checkpoint).select(*columns or "*"), checkpoint, write)

    def drain(self) -> None:
        """Process all available data, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    @contextmanager
    def running(self, interval: str = "0 seconds") -> Iterator[StreamingQuery]:
        """Run the query with a processing-time trigger until the ``with`` block exits."""
        query = self._writer().trigger(processingTime=interval).start()
        try:
            yield query
        finally:
            query.stop()

    def _writer(self) -> DataStreamWriter:
        checkpoint, write = self.checkpoint, self.write

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart with a new checkpoint, so they are only unique in combination with the query ID.
            query_id = (
                batch_df.sparkSession.read.json(f"{checkpoint}/metadata", "id STRING")
                .first()
                .id
            )
            write(batch_df, Batch(checkpoint, f"{query_id}-{batch_id}"))

        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            write_batch
        )
        return writer.option("checkpointLocation", checkpoint)
