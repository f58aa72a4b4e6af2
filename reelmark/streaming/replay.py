"""Replay recorded feeds through a streaming job, e.g. to rebuild its output from an archive.

Each feed is written to a landing directory in batches. After each batch, the job starts, processes
the new files and stops, as it would under a scheduler.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.operators.joins import estimate_size_in_bytes
from reelmark.session import get_core_count, create_isolated_session
from reelmark.sources.csv_files import CsvLayout
from reelmark.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob

N_BATCHES = 3

# The state partition count is fixed when a query first starts, so derive it from the input size.
INPUT_BYTES_PER_PARTITION = 256 * 1024 * 1024


def split_by_range(df: DataFrame, column: str, n_splits: int) -> list[DataFrame]:
    """Split a DataFrame into ``n_splits`` consecutive, roughly equal-sized ranges of a column.

    Every row belongs to exactly one split; nulls go to the first.
    """
    if n_splits == 1:
        return [df]
    probabilities = [index / n_splits for index in range(1, n_splits)]
    is_timestamp = df.schema[column].dataType.typeName() == "timestamp"
    numeric_col = F.unix_micros(column) if is_timestamp else F.col(column)
    quantiles = df.agg(F.percentile_approx(numeric_col, probabilities)).first()[0] or [
        0
    ] * len(probabilities)
    bounds = [
        F.timestamp_micros(F.lit(q)) if is_timestamp else F.lit(q) for q in quantiles
    ]
    split_col = F.col(column)
    predicates = [
        split_col.isNull() | (split_col <= bounds[0]),
        *((split_col > low) & (split_col <= high) for low, high in pairwise(bounds)),
        split_col > bounds[-1],
    ]
    return [df.filter(predicate) for predicate in predicates]


class ReplaySource(Protocol):
    """A recorded feed that can be replayed as files, batched by its ``order`` column."""

    rows: DataFrame
    order: str

    def deliver(self, batch_df: DataFrame, landing_dir: str) -> None:
        """Append a batch of rows to the landing directory."""

    def open(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Read the landing directory as a streaming DataFrame."""


@dataclass(frozen=True)
class ParquetReplaySource:
    """Replays a feed as Parquet files."""

    rows: DataFrame
    order: str = "arrived_at"

    def deliver(self, batch_df: DataFrame, landing_dir: str) -> None:
        batch_df.write.mode("append").parquet(landing_dir)

    def open(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        return spark.readStream.schema(self.rows.schema).parquet(landing_dir)


@dataclass(frozen=True)
class CsvReplaySource:
    """Replays a table of archived CSV lines as CSV files."""

    rows: DataFrame
    layout: CsvLayout
    order: str = "line_no"

    def deliver(self, batch_df: DataFrame, landing_dir: str) -> None:
        self.layout.restore(batch_df, landing_dir)

    def open(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        return self.layout.read_stream(spark, landing_dir)


def replay(
    job: StreamJob, *sources: ReplaySource, n_deliveries: int = N_BATCHES
) -> DataFrame:
    """Replay the sources through a new ``job`` and return its result.

    The job stops after each delivery and resumes from its checkpoint for the next.
    """
    n_bytes = sum(estimate_size_in_bytes(source.rows) for source in sources)
    n_partitions = max(
        get_core_count(job.spark), math.ceil(n_bytes / INPUT_BYTES_PER_PARTITION)
    )
    settings = {**ROCKSDB_STATE_SETTINGS, "spark.sql.shuffle.partitions": n_partitions}
    session = create_isolated_session(job.spark, settings)

    landing_dirs = [f"{job.folder}/landing/{index}" for index in range(len(sources))]
    source_batches = [
        split_by_range(source.rows, source.order, n_deliveries) for source in sources
    ]
    for batches in zip(*source_batches):
        streams = []
        for source, batch_df, landing_dir in zip(sources, batches, landing_dirs):
            source.deliver(batch_df, landing_dir)
            streams.append(source.open(session, landing_dir))
        job.run(*streams)
    return job.result()
