"""Helpers for adding computed columns to a DataFrame without column name collisions."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(name: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    The struct is wrapped in ``explode`` to block predicate pushdown. Otherwise, the optimizer would
    inline the expression into downstream filters and evaluate it several times per row.
    """
    temp_name = _temp_column_name()
    return _flatten_struct(
        df.select("*", F.explode(F.array(struct_col)).alias(temp_name)), temp_name
    )


def pack_columns(df: DataFrame, **keys: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid clashes with working columns like ``keys``."""
    return df.select(
        F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )


def unpack_columns(packed_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Reverse `pack_columns` and add ``new_columns``, replacing columns with the same names."""
    if not new_columns:
        return packed_df.select("row.*")
    temp_name = _temp_column_name()
    # In a single projection, the row's fields could shadow columns referenced by ``new_columns``.
    computed_df = packed_df.select("row", make_struct(**new_columns).alias(temp_name))
    return _flatten_struct(computed_df.select("row.*", temp_name), temp_name)


def _flatten_struct(df: DataFrame, column: str) -> DataFrame:
    return (
        df.drop(*df.schema[column].dataType.names)
        .select("*", f"{column}.*")
        .drop(column)
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
