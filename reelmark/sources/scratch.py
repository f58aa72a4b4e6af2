"""Intermediate tables materialized to shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reelmark.session import (
    create_isolated_session,
    rebind_to_session,
    get_shuffle_partitions,
)
from reelmark.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_temp_folder()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, registered with any active `scratch_scope`."""
    path = f"{get_shared_folder(spark)}/reelmark/{label}-{uuid.uuid4().hex}"
    tracked_paths = _scoped_folders.get()
    if tracked_paths is not None:
        tracked_paths.append(path)
    return path


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a new scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives downstream joins an actual size instead of an estimate.
    """
    spark = frame.sparkSession
    path = new_folder(spark, label)
    frame.write.parquet(path)
    return files.read_table(spark, frame.schema, path)


def materialize_and_release(frame: DataFrame, label: str) -> DataFrame:
    """Like `materialize`, but executors delete the shuffle files as soon as the write finishes.

    Otherwise a long job's shuffle files accumulate on disk until the next garbage collection.
    """
    path = new_folder(frame.sparkSession, label)
    releasing_shuffles(frame).write.parquet(path)
    return files.read_table(frame.sparkSession, frame.schema, path)


def materialize_hashes(frame: DataFrame, label: str) -> DataFrame:
    """Like `materialize_and_release`, with dictionary encoding off for high-cardinality values."""
    path = new_folder(frame.sparkSession, label)
    releasing_shuffles(frame).write.option("parquet.enable.dictionary", False).parquet(
        path
    )
    return files.read_table(frame.sparkSession, frame.schema, path)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build``, then delete its shuffle files and intermediate tables."""
    path = new_folder(spark, label)
    with scratch_scope(spark):
        frame = build()
        releasing_shuffles(frame).write.parquet(path)
    return files.read_table(spark, frame.schema, path)


def materialize_steps(
    frame: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]], label: str
) -> DataFrame:
    """Apply ``steps`` to ``frame``, materializing each result and deleting the previous one.

    As in `materialize_and_clean_up`, each step's shuffle files and intermediate tables are deleted.
    """
    spark, previous_paths = frame.sparkSession, []
    for step in steps:
        path = new_folder(spark, label)
        with scratch_scope(spark):
            result_df = step(frame)
            releasing_shuffles(result_df).write.parquet(path)
        _delete_folders(spark, previous_paths)
        frame = files.read_table(spark, result_df.schema, path)
        previous_paths = [path]
    return frame


def materialize_bucketed(frame: DataFrame, label: str, key: str) -> DataFrame:
    """Like `materialize_and_release`, but bucketed so the table joins on ``key`` without a shuffle.

    Each task writes one file per bucket it has rows for, so the input should have few keys per
    partition or already be partitioned by the key.
    """
    spark = frame.sparkSession
    table_name = f"reelmark_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = frame.limit(0).write.bucketBy(
        min(get_shuffle_partitions(spark), max_buckets), key
    )
    writer.saveAsTable(
        table_name, "parquet", path=new_folder(spark, label), compression="zstd"
    )
    try:
        releasing_shuffles(frame).write.insertInto(table_name)
        spark.catalog.refreshTable(table_name)
        return spark.table(table_name)
    finally:
        # Bucketing metadata requires a catalog table. Once resolved, the DataFrame needs only the files.
        spark.sql(f"DROP TABLE {table_name}")


def releasing_shuffles(frame: DataFrame) -> DataFrame:
    """Rebind ``frame`` to a session that deletes shuffle files after each action."""
    return rebind_to_session(
        create_isolated_session(frame.sparkSession, {SHUFFLE_CLEANUP_SETTING: True}),
        frame,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the folders allocated by `new_folder` within the block when it exits successfully.

    On failure, the folders are kept for debugging.
    """
    tracked_paths: list[str] = []
    token = _scoped_folders.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
    _delete_folders(spark, tracked_paths)


def _delete_folders(spark: SparkSession, made: list[str]) -> None:
    """Recursively delete folders allocated by `new_folder`."""
    for path in made:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


@cache
def _get_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='reelmark-')}"
