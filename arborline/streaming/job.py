"""Shared streaming infrastructure: the update source, checkpointing and exactly-once batch processing.

After a restart, Spark replays the in-flight batch with the same batch ID. Every output table records the
last batch ID it merged and skips a replay, so a restart neither loses nor duplicates data.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arborline.schemas import UPDATES, Table
from arborline.session import temporary_defaults
from arborline.sinks.merge_table import MergeFunction, MergeTable
from arborline.storage import Location, PathLike

# Cap the batch size when processing a backlog, so a restart redoes little work and no batch overloads the cluster.
MAX_BYTES_PER_TRIGGER = 8 << 30

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
# Store keyed state on disk rather than on the heap, and checkpoint only each batch's changes. A query retains the
# settings it was started with.
DEFAULT_STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession,
    input_dir: PathLike,
    table: Table,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir``, using the schema of ``table``."""
    # The default maxFileAge would skip files that arrive with a modification time more than a week old.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )
    return reader.schema(table.ddl).parquet(Location.of(input_dir).uri)


def read_update_stream(
    spark: SparkSession, input_dir: PathLike, batch_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    return read_table_stream(spark, input_dir, UPDATES, batch_bytes)


def filter_since_earliest(
    df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Keep rows whose ``column`` is at least its minimum in ``reference_df``. The scan skips files of older rows."""
    return df.where(F.col(column) >= reference_df.select(F.min(column)).scalar())


class StreamJob(ABC):
    """Base class for jobs that write a stream to tables under ``output``. Reuse the same ``output`` to resume."""

    def __init__(self, spark: SparkSession, output: PathLike) -> None:
        self.spark = spark
        self.output = Location.of(output)

    @abstractmethod
    def start(
        self, stream: DataFrame, until_drained: bool = False
    ) -> list[StreamingQuery]:
        """Start the job's queries. With ``until_drained``, they stop after processing all currently available input."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed batch."""

    def drain(self, stream: DataFrame) -> None:
        """Process all available input and return. Intended for scheduled rather than continuous runs."""
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        defaults = {
            # State partitions are never coalesced, so Spark's default of 200 would suit few clusters.
            "spark.sql.shuffle.partitions": parallelism,
            # Otherwise Spark would launch one listing task per new file.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
            # State eviction can wait until the next batch that has data.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
        with temporary_defaults(self.spark, defaults):
            queries = self.start(stream, until_drained=True)
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()

    def _table(
        self,
        name: str,
        merge_fn: MergeFunction | None = None,
        sorted_by: Sequence[str] = (),
    ) -> MergeTable:
        return MergeTable(self.spark, self.output / name, merge_fn, sorted_by)

    def _each_batch(
        self,
        stream: DataFrame,
        checkpoint_name: str,
        process_batch: Callable[[DataFrame, int], None],
        until_drained: bool,
        mode: str = "append",
    ) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(process_batch).outputMode(mode)
        writer = writer.trigger(availableNow=True) if until_drained else writer
        with temporary_defaults(self.spark, DEFAULT_STREAMING_CONF):
            return writer.start(
                checkpointLocation=(self.output / "checkpoints" / checkpoint_name).uri
            )

    def _merge_stateful(
        self,
        stream: DataFrame,
        checkpoint_name: str,
        table: MergeTable,
        until_drained: bool,
    ) -> StreamingQuery:
        """Start a stateful query in update mode and merge each batch's new or changed rows into ``table``."""

        def merge_batch(changes: DataFrame, batch_id: int) -> None:
            if batch_id > table.last_batch:
                table.merge(changes, batch_id)
            else:
                # A replayed batch must still be computed for Spark to commit its state.
                changes.write.save(format="noop", mode="append")

        return self._each_batch(
            stream, checkpoint_name, merge_batch, until_drained, mode="update"
        )


class DeduplicatingStreamJob(StreamJob):
    """Base class for jobs that process each update exactly once, however late or often it is delivered.

    Spark's built-in deduplication either evicts IDs after a watermark or keeps them in state forever. Instead,
    new updates are appended to a Parquet ``journal``. A duplicate is an exact copy of the row, so detecting it
    only requires reading journal files from the batch's earliest ``received_at`` onward.
    """

    def __init__(self, spark: SparkSession, output: PathLike) -> None:
        super().__init__(spark, output)
        self.journal = self._table("journal", sorted_by=["received_at"])

    @abstractmethod
    def relevant(self, updates: DataFrame) -> DataFrame:
        """Select what to journal from a deduplicated batch. Must retain ``update_id`` and ``received_at``."""

    def apply(self, new_updates: DataFrame, batch_id: int) -> None:
        """Update the job's other tables with the rows that this batch added to the journal."""

    def start(
        self, stream: DataFrame, until_drained: bool = False
    ) -> list[StreamingQuery]:
        return [self._each_batch(stream, "journal", self._process, until_drained)]

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_updates = batch_df.dropDuplicates(["update_id"])
        if self.journal.exists:
            recent_updates = filter_since_earliest(
                self.journal.read(), batch_df, "received_at"
            )
            new_updates = new_updates.join(
                recent_updates.select("update_id"), "update_id", "left_anti"
            )
        self.journal.merge(self.relevant(new_updates), batch_id)
        self.apply(self.journal.read_last_batch(), batch_id)
