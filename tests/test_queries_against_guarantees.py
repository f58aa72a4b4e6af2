"""Every query without a SQL statement keeps the promises in `tests.guarantees`."""

from functools import cache

import pytest

from reelmark.queries.registry import QUERIES
from tests.guarantees import CHECKS, Facts
from tests.support import SQL_STATEMENTS

get_reference_data = cache(Facts)


def test_every_query_has_reference_sql_or_invariant_check():
    assert CHECKS.keys() == QUERIES.keys() - SQL_STATEMENTS.keys()


@pytest.mark.parametrize("name", CHECKS)
def test_invariants_hold_on_sample_data(run_query, spark, data_dir, name):
    _, rows = run_query(spark, data_dir)
    CHECKS[name](rows, get_reference_data(data_dir))


@pytest.mark.parametrize("name", CHECKS)
def test_invariants_hold_on_synthetic_data_at_scale(
    run_query, at_scale, planted_dir, name
):
    _, rows = run_query(at_scale, planted_dir)
    CHECKS[name](rows, get_reference_data(planted_dir))
