"""SparkSession and configuration helpers. Jobs never modify the config of the caller's session."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Settings = Mapping[str, str | int | bool]

MAX_CONCURRENT_JOBS = 4


def build_session(
    app_name: str = "reelmark", settings: Settings | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )


def create_isolated_session(spark: SparkSession, settings: Settings) -> SparkSession:
    """Create a session with the config of ``spark`` and apply ``settings`` only to the new session."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block and unpersist it on exit.

    If ``frame`` is already persisted, the existing cache is reused and left in place.
    """
    if frame.storageLevel.useMemory or frame.storageLevel.useDisk:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to use otherwise idle task slots.

    Results are returned in the order of ``actions``. Exceptions are raised after all actions finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each action needs its own copy of the caller's job group and scratch scope.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def rebind_to_session(session: SparkSession, frame: DataFrame) -> DataFrame:
    """Rebind the plan of ``frame`` to ``session``. File scans keep their original session's config."""
    view_name = f"reelmark_{uuid.uuid4().hex}"
    frame.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
