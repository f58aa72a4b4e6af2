"""Parquet layouts for jobs that process numbered batches and may have to retry one."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.sources import files
from reelmark.sources.tables import create_empty_df

SEGMENT_COLUMN = "segment"
N_HASH_SEGMENTS = 64

# Minimum number of batches that a CompactingLog compacts into its base table at a time.
BATCHES_PER_FOLD = 8


@dataclass(frozen=True)
class BatchLog:
    """An output table with one folder per batch. A retried batch overwrites its own folder."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch and return a DataFrame backed by the written files."""
        folder = f"{self.path}/batch={batch_id}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(folder)
        return files.read_table(self.spark, self.schema, folder)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        markers = files.glob_paths(self.spark, self.path, "batch=*/_SUCCESS")
        folders = [marker.removesuffix("/_SUCCESS") for marker in markers]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return files.read_table(self.spark, self.schema, *folders)


@dataclass(frozen=True)
class Snapshot:
    """A versioned table whose next version is computed from the current one.

    Versions alternate between two folders and are committed with a marker file, so an interrupted
    write leaves the previous version current and storage does not grow with the version count.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    @property
    def version(self) -> int | None:
        """The latest committed version number, or None if there is none."""
        return max(self._versions(), default=None)

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        version_folders = self._versions()
        return self._read(
            version_folders[max(version_folders)] if version_folders else None
        )

    def has_reached(self, version: int) -> bool:
        """Return whether ``version`` or a later one has been committed."""
        return any(committed >= version for committed in self._versions())

    def update(
        self, transform: Callable[[DataFrame], DataFrame], version: int | None = None
    ) -> None:
        """Apply ``transform`` to the current rows and write the result as the next version.

        Pass ``version`` to make the update idempotent. Retrying the latest version recomputes
        it from the previous one, and retrying an older version is a no-op.
        """
        version_folders = self._versions()
        if version is None:
            version = max(version_folders, default=-1) + 1
        if any(committed > version for committed in version_folders):
            return
        earlier_versions = [
            committed for committed in version_folders if committed < version
        ]
        source = version_folders[max(earlier_versions)] if earlier_versions else None
        target = "b" if source == "a" else "a"
        writer = transform(self._read(source)).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(f"{self.path}/{target}", "overwrite", self.partition_by)
        files.write_note(self.spark, f"{self.path}/{target}/_version_{version}")

    def _versions(self) -> dict[int, str]:
        markers = files.glob_paths(self.spark, self.path, "[ab]/_version_*")
        return {
            _parse_numeric_suffix(marker): marker.split("/")[-2] for marker in markers
        }

    def _read(self, folder: str | None) -> DataFrame:
        if folder is None:
            return create_empty_df(self.spark, self.schema)
        return files.read_table(self.spark, self.schema, f"{self.path}/{folder}")


class CompactingLog:
    """A batch log that is compacted so that read cost does not grow with the batch count.

    Recent batches each have a folder. Older ones are compacted into a base table partitioned by
    ``segment``, an integer expression, so that a lookup reads only the partitions of its keys.
    During compaction, ``reduce`` drops or merges superseded rows. The folders of compacted
    batches are reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        segment: Column,
        reduce: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._segment = segment.cast("int")
        self._reduce = reduce
        self._base = Snapshot(
            spark, f"{path}/base", f"{schema}, {SEGMENT_COLUMN} int", SEGMENT_COLUMN
        )

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the latest batch, overwriting any earlier attempt, and read it back."""
        slots = self._slots()
        free_slot = next(slot for slot in count() if slot not in slots.values())
        folder = self._folder(slots.get(batch_id, free_slot))
        df.write.mode("overwrite").parquet(folder)
        files.write_note(self._spark, f"{folder}/_batch_{batch_id}")
        return files.read_table(self._spark, self._schema, folder)

    def fold(self, before: int) -> None:
        """Compact the batches with IDs below ``before`` once enough have accumulated.

        Compaction invalidates DataFrames previously read from the log.
        """
        pending_ids = [batch_id for batch_id in self._slots() if batch_id < before]

        def merge_into_base(base_df: DataFrame) -> DataFrame:
            df = self._reduce(
                base_df.drop(SEGMENT_COLUMN).union(self.read_batches(pending_ids))
            )
            return df.withColumn(SEGMENT_COLUMN, self._segment).hint(
                "rebalance", SEGMENT_COLUMN
            )

        if len(pending_ids) >= BATCHES_PER_FOLD:
            self._base.update(merge_into_base, version=max(pending_ids))

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read all batches. Pass the latest batch ID as ``before`` to exclude that batch.

        If ``near``, a materialized table, is given, segments it has no rows in may be pruned.
        """
        batch_ids = [
            batch_id
            for batch_id in self._slots()
            if before is None or batch_id < before
        ]
        if self._base.version is None:
            return self.read_batches(batch_ids)
        base_df = self._base.read()
        if near is not None:
            segments = [
                segment
                for (segment,) in near.select(self._segment).distinct().collect()
            ]
            base_df = base_df.filter(F.col(SEGMENT_COLUMN).isin(segments))
        return base_df.drop(SEGMENT_COLUMN).union(self.read_batches(batch_ids))

    def recent_batches(self) -> list[int]:
        """Return the sorted IDs of the batches that have not been compacted."""
        return sorted(self._slots())

    def read_batches(self, batch_ids: list[int]) -> DataFrame:
        """Read the given batches, which must be among `recent_batches`."""
        if not batch_ids:
            return create_empty_df(self._spark, self._schema)
        slots = self._slots()
        folders = (self._folder(slots[batch_id]) for batch_id in batch_ids)
        return files.read_table(self._spark, self._schema, *folders)

    def _slots(self) -> dict[int, int]:
        base_version = self._base.version
        markers = files.glob_paths(self._spark, self._path, "recent/*/_batch_*")
        slots = {
            _parse_numeric_suffix(marker): int(marker.split("/")[-2])
            for marker in markers
        }
        return {
            batch_id: slot
            for batch_id, slot in slots.items()
            if base_version is None or batch_id > base_version
        }

    def _folder(self, slot: int) -> str:
        return f"{self._path}/recent/{slot}"


def hash_segment(key: str) -> Column:
    """Return a segment expression that hash-partitions a `CompactingLog` by its lookup ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(N_HASH_SEGMENTS))


def _parse_numeric_suffix(path: str) -> int:
    return int(re.search(r"-?\d+$", path).group())
