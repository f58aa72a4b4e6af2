"""DataFrame builders, row assertions, and a pure-Python reference for the cleaning rules."""

import math
from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelmark.operators.cleaning import add_date_columns
from reelmark.plans.tuning import get_executed_plan
from reelmark.queries.registry import QUERY_MODULES
from reelmark.sources import schemas
from reelmark.sources.tables import create_small_df
from tests.awkward_tables import TABLE_SCHEMAS

SQL_STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in QUERY_MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}

# Maps DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "BIGINT[]": "array<bigint>",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def epoch(*datetime_args):
    return int(datetime(*datetime_args, tzinfo=UTC).timestamp())


def year_of(ts):
    return (datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=ts)).year


def make_raw_df(spark, rows):
    return create_small_df(spark, rows, schemas.RATINGS)


def make_silver_df(spark, rows):
    return add_date_columns(make_raw_df(spark, rows))


def make_movies_df(spark, rows):
    return create_small_df(spark, rows, schemas.MOVIES)


def collect_tuples(df, *columns):
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def read_table_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def write_lines(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def get_partition_sizes(df):
    """Return the row count of each non-empty partition, in ascending order."""
    return sorted(Counter(collect_tuples(df, F.spark_partition_id())).values())


def get_final_plan(df):
    df.collect()
    return get_executed_plan(df)


def get_shuffled_columns(df):
    """Execute ``df`` and return the shuffled column names, ignoring shuffles in cached plans."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    columns = set()
    for node in nodes:
        if node.nodeName() == "Exchange":
            columns.update(node.schema().fieldNames())
        children = node.children()
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else []
        nodes += [children.apply(index) for index in range(children.size())]
    return columns


def get_shuffle_file_sizes(spark):
    """Return the sizes in bytes of a local session's shuffle files, keyed by file name."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path.name] = path.stat().st_size
    return sizes


def list_data_files(directory):
    """List the relative paths of non-hidden Parquet files under ``directory``."""
    paths = (path.relative_to(directory) for path in Path(directory).rglob("*.parquet"))
    return sorted(str(path) for path in paths if not str(path).startswith("_"))


def compute_expected_clean_rows(rows, min_rating=0.5, max_rating=5.0):
    """Apply the cleaning rules in pure Python and return the valid rows."""
    complete_rows = [
        row[:4] for row in rows if None not in row[:3] and not math.isnan(row[2])
    ]
    sorted_rows = sorted(
        complete_rows, key=lambda row: (row[3] is not None, row[3] or 0, row[2])
    )
    latest_by_key = {row[:2]: row for row in sorted_rows}
    return [row for row in latest_by_key.values() if min_rating <= row[2] <= max_rating]


def parse_genres(text):
    return set() if text is None else set(text.split("|")) - {"(no genres listed)"}


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, within floating-point tolerance."""
    if not isinstance(actual, list):
        actual = actual.collect()
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(result, sql, data_dir, allow_empty=True):
    """Assert that column names, types and rows match the output of ``sql`` in DuckDB.

    ``result`` is a DataFrame or a ``(dtypes, rows)`` tuple.
    """
    dtypes, actual_rows = (
        result if isinstance(result, tuple) else (result.dtypes, result.collect())
    )
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        expected = conn.sql(sql)
        types = (
            SPARK_TYPES.get(str(type_), str(type_).lower()) for type_ in expected.types
        )
        assert dtypes == list(zip(expected.columns, types))
        expected_rows = expected.fetchall()
    assert expected_rows or allow_empty, "the data gives this query nothing to find"
    assert_same_rows(actual_rows, expected_rows)


def _sort_rows(rows):
    def normalize(value):
        return value.timestamp() if isinstance(value, datetime) else value

    def sort_key(value):
        if value is None or value != value:
            return (value is None, 0)
        return (2, round(value, 7) if isinstance(value, float) else value)

    return sorted(
        (tuple(map(normalize, row)) for row in rows),
        key=lambda row: [*map(sort_key, row)],
    )


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-13)
    return got == wanted
