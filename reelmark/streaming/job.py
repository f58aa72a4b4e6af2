"""Base class and shared transformations for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmark.functions.votes import in_range
from reelmark.operators.cleaning import drop_incomplete
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.sources.scratch import scratch_scope

# Without a watermark, state is unbounded. These settings keep it in RocksDB on executor disks
# instead of the JVM heap, checkpoint only each batch's changelog, and disable the row count
# metric, which costs an extra lookup per write.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job or resume it from its checkpoint.

        By default, the job processes all available data and stops. It keeps running if ``every``
        is set to a trigger interval such as ``"5 minutes"``.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch_df, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Call `start` and block until the query terminates. An interrupt stops the query."""
        query = self.start(*streams, every=every)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, as Spark may replay the last one on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its tables."""


def filter_valid_ratings(stream_df: DataFrame, rules: Rules) -> DataFrame:
    """Return complete rows whose rating is in range, without deduplicating."""
    return drop_incomplete(stream_df).filter(in_range(rules))


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. ``current_timestamp`` is constant within a micro-batch, even
    on replay, so a row is new if its minimum and maximum batch timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    flagged_df = timestamped_df.groupBy(stream_df.columns).agg(is_new.alias("_is_new"))
    return flagged_df.filter("_is_new").select(stream_df.columns)
