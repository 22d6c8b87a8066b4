"""Base class for streaming result tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastemesh.settings import configured
from tastemesh.storage.scratch import new_temporary_path, temporary_tables

# State is unbounded without a watermark, so keep it on disk and checkpoint only each batch's changes.
# Values set by the cluster or the caller override these defaults.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(ABC):
    """A result table stored in ``folder``, alongside the checkpoint of its streaming query.

    Restarting with the same folder resumes from the checkpoint. Spark then replays the
    batch that was in progress, so ``apply`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the sink."""

    def finish(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Apply per-micro-batch transformations that streaming DataFrames do not support."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored result."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query with a trigger such as ``processingTime="5 minutes"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        with configured(
            self.spark,
            {
                key: self.spark.conf.get(key, value)
                for key, value in STATE_DEFAULTS.items()
            },
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.current()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialise the batch so it runs exactly once, as stateful operators require, and joins get size statistics.
        with temporary_tables(self.spark):
            batch_df, path = self.finish(batch_df, batch_id), new_temporary_path(
                self.spark
            )
            batch_df.write.parquet(path)
            self.apply(self.spark.read.schema(batch_df.schema).parquet(path), batch_id)
