"""Writer for globally sorted result tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from reelmark.sources.files import read_table


def write_sorted(
    df: DataFrame, path: str, sort_cols: Sequence[Column | str], n_files: int = 1
) -> DataFrame:
    """Overwrite ``path`` with ``df`` sorted by ``sort_cols`` and read the table back.

    Rows are computed in parallel, but a single task sorts and writes each file. Increase
    ``n_files`` for very large tables: files are range-partitioned and named in sort order.
    """
    if n_files < 1:
        raise ValueError("a table needs at least one file")
    partitioned_df = (
        df.repartitionByRange(n_files, *sort_cols) if n_files > 1 else df.repartition(1)
    )
    writer = partitioned_df.sortWithinPartitions(*sort_cols).write.option(
        "maxRecordsPerFile", 0
    )
    writer.mode("overwrite").parquet(path)
    return read_table(df.sparkSession, df.schema, path)
