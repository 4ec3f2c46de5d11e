"""Base class for streaming jobs, providing a common directory layout, checkpointing and execution."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from windfare.schemas import Table
from windfare.session import cached
from windfare.streaming.tables import SinkTable


class StreamJob(ABC):
    """A streaming query whose checkpoint and output tables are stored under ``folder``.

    No watermark is set because all late rows must be processed. Running totals live in Spark's state store, unless
    the job's table already stores them. Spark replays an interrupted batch with the same rows, ``apply`` is
    idempotent, and table partitions are replaced atomically, so a job restarted on the same folder
    neither loses nor duplicates rows.
    """

    inputs: tuple[Table, ...]
    output_mode = "update"
    reads_batch_once = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from one stream per entry in ``inputs``."""

    def reduced(self, batch_df: DataFrame) -> DataFrame:
        """Prepare a micro-batch for ``apply``. Jobs that keep all state in their tables pre-aggregate it here."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the plan's output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"5 minutes"``), or ``availableNow`` by default."""
        process_batch = self.apply if self.reads_batch_once else self._apply_cached
        writer = (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        """Cache the batch during ``apply`` to avoid rereading the source and the state store."""
        with cached(self.reduced(batch_df)) as cached_df:
            self.apply(cached_df, batch_id)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def sink(
        self,
        table: Table,
        key_cols: Sequence[str],
        partition_expr: Column | None = None,
    ) -> SinkTable:
        return SinkTable(self.spark, self.folder, table, key_cols, partition_expr)
