import math
from datetime import date

import pytest

from reelmark import Rules
from reelmark.operators import cleaning
from reelmark.session import create_isolated_session
from reelmark.sources.schemas import RATING_COLUMNS
from tests.support import assert_same_rows, epoch, make_raw_df, collect_tuples

KEPT = [
    (2, 1, 4.0, 9),
    (3, 1, 3.0, 7),
    (4, 1, 1.0, 1),
    (5, 1, 0.5, None),
    (5, 2, 5.0, -1),
    (5, 3, 2.75, 0),
]
REJECTED_ROWS = [
    (1, 1, 4.0, 5, "duplicate"),
    (1, 1, 9.0, 9, "out_of_range"),
    (2, 1, 9.0, 5, "duplicate"),
    (3, 1, 2.0, 7, "duplicate"),
    (3, 1, 5.0, None, "duplicate"),
    (4, 1, math.nan, 2, "incomplete"),
    (4, 1, None, 3, "incomplete"),
    (5, 2, 5.0, -1, "duplicate"),
    (5, 2, 5.0, -1, "duplicate"),
    (None, 1, 3.0, 1, "incomplete"),
    (6, None, 3.0, 1, "incomplete"),
]
RAW_ROWS = KEPT + [row[:4] for row in REJECTED_ROWS]


@pytest.mark.parametrize(
    ("width", "rows"), [(1, RAW_ROWS), (8, RAW_ROWS[::-1]), (200, RAW_ROWS * 3)]
)
def test_clean_is_independent_of_order_duplicates_and_partitioning(spark, width, rows):
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": width})
    assert_same_rows(
        cleaning.clean(make_raw_df(session, rows)).select(RATING_COLUMNS), KEPT
    )


def test_clean_is_idempotent(spark):
    cleaned_df = cleaning.clean(make_raw_df(spark, RAW_ROWS))
    assert_same_rows(cleaning.clean(cleaned_df), cleaned_df.collect())


def test_rejected_rows_are_complement_of_valid_rows(spark):
    assert_same_rows(
        cleaning.get_rejected_rows(make_raw_df(spark, RAW_ROWS)), REJECTED_ROWS
    )


def test_stage_counts_account_for_every_row(spark):
    assert collect_tuples(
        cleaning.count_rows_by_stage(
            cleaning.deduplicate_with_counts(make_raw_df(spark, RAW_ROWS))
        )
    ) == [
        (0, "raw", 17, 0),
        (1, "complete", 13, 4),
        (2, "deduplicated", 7, 6),
        (3, "in_range", 6, 1),
    ]


def test_rating_range_is_configurable(spark):
    cleaned_df = cleaning.clean(
        make_raw_df(spark, RAW_ROWS), Rules(min_rating=5, max_rating=10)
    )
    assert_same_rows(
        cleaned_df.select(RATING_COLUMNS), [(1, 1, 9.0, 9), (5, 2, 5.0, -1)]
    )


def test_dates_use_utc_and_are_null_for_invalid_timestamps(spark):
    dates_by_ts = {
        epoch(2000, 1, 1): date(2000, 1, 1),
        epoch(2000, 1, 1) - 1: date(1999, 12, 31),
        -1: date(1969, 12, 31),
        None: None,
        2**63 - 1: None,
        -(2**63): None,
    }
    result_df = cleaning.add_date_columns(
        make_raw_df(spark, [(1, 1, 3.0, ts) for ts in dates_by_ts])
    )
    expected = [(ts, day, day and day.year) for ts, day in dates_by_ts.items()]
    assert collect_tuples(result_df, "ts", "rating_date", "rating_year") == expected


@pytest.mark.parametrize(
    "fault", [{"min_rating": 6}, {"max_rating": math.nan}, {"top_n": 0}]
)
def test_invalid_rules_raise_value_error(fault):
    with pytest.raises(ValueError):
        Rules(**fault)
