"""Extract the partition id and row offset from ``monotonically_increasing_id`` values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's documented layout: row offset in the lower 33 bits, partition id in the upper bits.
ROW_BITS = 33


def get_partition_id(row_id: Column) -> Column:
    """Return the id of the partition that generated the row id."""
    return F.shiftright(row_id, ROW_BITS)


def get_row_offset(row_id: Column) -> Column:
    """Return the row's zero-based offset within its partition."""
    return row_id.bitwiseAND((1 << ROW_BITS) - 1)
