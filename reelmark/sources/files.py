"""Helpers for tables, file listings and marker files on any Hadoop-compatible file system."""

import re
from collections.abc import Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, schema: StructType | str, *paths: str) -> DataFrame:
    """Read Parquet files with an explicit schema, without glob expansion of ``paths``."""
    return spark.read.schema(schema).parquet(*map(literally, paths))


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for ``path``, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in ``folder`` that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{literally(folder)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def move_within(spark: SparkSession, folder: str, moves: Mapping[str, str]) -> None:
    """Rename files in order, using paths relative to ``folder``. Completed moves are skipped."""
    file_system, _ = resolve_hadoop_path(spark, folder)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    for parent in {target.rpartition("/")[0] for target in moves.values()}:
        file_system.mkdirs(path_class(f"{folder}/{parent}"))
    for move in moves.items():
        source, target = (
            path_class(f"{folder}/{relative_path}") for relative_path in move
        )
        source_exists = file_system.exists(source)
        if not (
            file_system.rename(source, target)
            if source_exists
            else file_system.exists(target)
        ):
            raise OSError(f"could not move {source} to {target}")


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write ``text`` to a small marker file, overwriting any existing one."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a marker file written by `write_note`, or return an empty string if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def literally(path: str) -> str:
    """Escape glob characters, since Spark treats a path as literal on write but a glob on read."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
