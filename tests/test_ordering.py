from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmark.operators.ordering import (
    explode_sequence,
    add_window_columns,
    add_global_row_number,
)
from reelmark.sources.tables import create_small_df
from tests.support import assert_same_rows, get_partition_sizes


def test_global_row_numbers_are_consecutive_across_partitions(at_scale):
    numbered_df = add_global_row_number(
        at_scale.range(1_000), [F.desc("id")], "position"
    )
    assert_same_rows(numbered_df, [(value, 1_000 - value) for value in range(1_000)])
    assert len(get_partition_sizes(numbered_df)) > 1


def test_range_partitioned_window_columns_match_native_window_functions(at_scale):
    rows = [("huge", step, None if step % 3 else step) for step in range(600)]
    rows += [(None, None, 1), (None, 1, 2), ("single", 1, 1)]
    df = create_small_df(at_scale, rows, "grp string, step int, value int")
    amount = F.zeroifnull("value")
    actual_df = add_window_columns(
        df,
        ["grp"],
        ["step"],
        running={"so_far": amount},
        following={"next": F.col("value")},
        overall={"total": amount},
    )
    window = Window.partitionBy("grp")
    expected_df = df.select(
        "*",
        F.sum(amount).over(window.orderBy("step")),
        F.lead("value").over(window.orderBy("step")),
        F.sum(amount).over(window),
    )
    assert_same_rows(actual_df, expected_df.collect())


def test_explode_sequence_splits_long_sequences_across_partitions(spark):
    lengths = {"none": 0, "one": 1, "one run": 1_024, "many runs": 20_000}
    exploded_df = explode_sequence(
        create_small_df(spark, [*lengths.items()], "name string, n int"), "n", "number"
    )
    expected = [
        (name, n, number + 1) for name, n in lengths.items() for number in range(n)
    ]
    assert_same_rows(exploded_df, expected)
    assert (
        spark.sparkContext.defaultParallelism == 1
        or max(get_partition_sizes(exploded_df)) < 20_000
    )
