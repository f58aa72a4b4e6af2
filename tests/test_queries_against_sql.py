"""Check that queries with reference SQL match the result of running that SQL in DuckDB."""

import pytest

from reelmark.queries.registry import QUERIES
from tests.support import SQL_STATEMENTS, assert_matches_sql

FIXED_ROW_COUNTS = {
    "join_strategy_report": 2,
    "shuffle_settings_report": 4,
    "gold_run_profile": 6,
}


def test_every_sql_statement_has_a_registered_query():
    assert SQL_STATEMENTS.keys() <= QUERIES.keys()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_data(run_query, spark, data_dir, name):
    assert_matches_sql(run_query(spark, data_dir), SQL_STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_data_at_scale(run_query, at_scale, awkward_dir, name):
    result = run_query(at_scale, awkward_dir)
    assert_matches_sql(result, SQL_STATEMENTS[name], awkward_dir, allow_empty=False)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(run_query, spark, empty_dir, name):
    _, rows = result = run_query(spark, empty_dir)
    if name in SQL_STATEMENTS:
        assert_matches_sql(result, SQL_STATEMENTS[name], empty_dir)
    else:
        assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
