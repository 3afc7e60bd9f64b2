"""Shared streaming job support: file sources, checkpointing and exactly-once table updates."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import timedelta
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions import ColumnOrName
from clickloom.functions.clock import WEEK, time_block
from clickloom.sources.schemas import get_schema_ddl
from clickloom.sources.tables import MergeFunction, VersionedTable

TIME_BLOCK_COLUMN = "time_block"

# By default Spark silently skips a file that is a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_feed(
    spark: SparkSession, folder: str, table: str, **options: str
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of ``table``."""
    return (
        spark.readStream.schema(get_schema_ddl(table))
        .options(**UNLIMITED_FILE_AGE_OPTIONS | options)
        .parquet(folder)
    )


class StreamingJob(ABC):
    """Incrementally updates tables under ``output_dir``, resuming from the checkpoint there.

    A batch writes only the keys it changes. ``block`` is the event-time range per partition of the
    job's tables, and so determines how much a batch reads for deduplication. High-traffic sites
    should use a day or an hour; the value must not change for the lifetime of ``output_dir``.
    """

    # Maps each input table to its required columns, in the order the streams are passed.
    inputs: ClassVar[Mapping[str, Sequence[str]]]

    def __init__(
        self, spark: SparkSession, output_dir: str, block: timedelta = WEEK
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.block = block

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from one stream per table in ``inputs``."""

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Write one prepared micro-batch. A restart may replay it with the same label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Run a batch every ``trigger_interval``, such as ``"5 minutes"``, or until caught up."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                self.apply(batch, f"batch {batch_id}")

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .outputMode("update")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    def table(
        self, name: str, partition_by: str | None = TIME_BLOCK_COLUMN, **options: Any
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.output_dir}/{name}", partition_by, **options
        )

    def block_of(self, event_time: ColumnOrName) -> Column:
        return time_block(event_time, self.block).alias(TIME_BLOCK_COLUMN)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is preserved to recover from executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def make_sum_merge(*keys: str) -> MergeFunction:
    """Build a running-totals merge function that sums all other columns per key and time block."""

    def sum_metrics(rows: DataFrame) -> DataFrame:
        metric_dtypes = rows.drop(*keys, TIME_BLOCK_COLUMN).dtypes
        sums = [F.sum(name).cast(dtype).alias(name) for name, dtype in metric_dtypes]
        return rows.groupBy(*keys, TIME_BLOCK_COLUMN).agg(*sums)

    return sum_metrics
