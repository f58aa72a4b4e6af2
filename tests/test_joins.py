from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from reelmark.operators import sifting
from reelmark.operators.cleaning import get_rows_to_upsert
from reelmark.operators.joins import (
    HotKeys,
    RepeatedJoin,
    shuffle_hash_join,
    lookup_join,
)
from reelmark.operators.sifting import rows_with_keys, rows_without_keys
from reelmark.session import create_isolated_session
from reelmark.sources.scratch import materialize
from reelmark.sources.tables import create_small_df
from tests.support import (
    assert_same_rows,
    get_final_plan,
    get_partition_sizes,
    make_raw_df,
)

HOT_KEY = 7
FACTS = [
    *((HOT_KEY, number) for number in range(3_000)),
    *((None, number) for number in range(1_000)),
    *((number % 300, number) for number in range(1_000)),
]
LOOKUP = [
    (HOT_KEY, "twin"),
    (None, "nobody"),
    *((key, "even") for key in range(0, 400, 2)),
]


def make_fact_and_lookup_dfs(spark, lookup_rows=LOOKUP):
    return (
        create_small_df(spark, FACTS, "key bigint, number bigint"),
        create_small_df(spark, lookup_rows, "key bigint, label string"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_native_join(any_scale, how):
    fact_df, lookup_df = make_fact_and_lookup_dfs(
        any_scale, [*LOOKUP, (HOT_KEY, "twin")]
    )
    expected = fact_df.join(lookup_df, "key", how).collect()
    assert_same_rows(lookup_join(fact_df, lookup_df, "key", how), expected)


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1m", True), ("1k", False)])
def test_lookup_is_broadcast_only_within_threshold(spark, limit, is_broadcast):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": limit}
    )
    plan = get_final_plan(lookup_join(*make_fact_and_lookup_dfs(session), "key"))
    assert ("BroadcastExchange" in plan) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left"])
def test_shuffle_hash_join_avoids_broadcast_and_sort(spark, how):
    fact_df, lookup_df = make_fact_and_lookup_dfs(spark)
    joined_df = shuffle_hash_join(fact_df, lookup_df, ["key"], how, skew_of=fact_df)
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how).collect())
    assert "Broadcast" not in get_final_plan(
        joined_df
    ) and "Sort" not in get_final_plan(joined_df)


def test_lookup_join_distributes_hot_key_across_partitions(at_scale):
    session = create_isolated_session(at_scale, {"spark.sql.shuffle.partitions": 16})
    fact_df, lookup_df = make_fact_and_lookup_dfs(session)
    assert max(get_partition_sizes(fact_df.join(lookup_df, "key", "left"))) >= 3_000
    assert (
        max(get_partition_sizes(lookup_join(fact_df, lookup_df, "key", "left"))) < 1_000
    )


def test_uniformly_distributed_keys_are_not_salted(at_scale):
    assert not HotKeys.find(at_scale.range(1_000), ["id"]).salts


def test_lookup_join_rejects_full_join_and_mismatched_key_types(spark):
    fact_df, lookup_df = make_fact_and_lookup_dfs(spark)
    with pytest.raises(ValueError):
        lookup_join(fact_df, lookup_df, "key", "full")
    with pytest.raises(TypeError):
        lookup_join(
            fact_df, lookup_df.withColumn("key", F.col("key").cast("int")), "key"
        )


def test_repeated_join_is_correct_after_lineage_truncation(any_scale):
    fact_df, _ = make_fact_and_lookup_dfs(any_scale)
    lookup_df = create_small_df(
        any_scale, [(HOT_KEY, 0), (8, 0)], "key bigint, step bigint"
    )
    with RepeatedJoin(fact_df) as repeated_join:
        for _ in range(7):
            joined_df = repeated_join.join(lookup_df, "key")
            lookup_df = joined_df.groupBy("key").agg((F.max("step") + 1).alias("step"))
        assert_same_rows(
            joined_df, [(*row, 6) for row in FACTS if row[0] in (HOT_KEY, 8)]
        )


def test_key_filters_split_matched_and_unmatched_rows(any_scale):
    fact_df, lookup_df = make_fact_and_lookup_dfs(any_scale)
    lookup_keys = {key for key, _ in LOOKUP} - {None}
    keys_df = lookup_df.select("key")
    assert_same_rows(
        rows_with_keys(fact_df, keys_df),
        [row for row in FACTS if row[0] in lookup_keys],
    )
    assert_same_rows(
        rows_without_keys(fact_df, keys_df),
        [row for row in FACTS if row[0] not in lookup_keys],
    )


@pytest.mark.parametrize("sift", [rows_with_keys, rows_without_keys])
def test_key_filters_do_not_broadcast_when_broadcast_is_disabled(at_scale, sift):
    fact_df, lookup_df = make_fact_and_lookup_dfs(at_scale)
    assert "BroadcastExchange" not in get_final_plan(
        sift(fact_df, lookup_df.select("key"))
    )


def test_upsert_bloom_filters_existing_rows_when_batch_is_too_large_to_broadcast(
    at_scale,
):
    existing_df = materialize(
        make_raw_df(at_scale, [(user, 1, 3.0, 5) for user in range(500)]), "test"
    )
    batch_df = make_raw_df(at_scale, [(1, 1, 4.0, 6), (2, 1, 4.0, 4), (3, 2, 4.0, 4)])
    with patch.object(
        sifting, "materialize", side_effect=materialize
    ) as materialize_spy:
        upserts_df = get_rows_to_upsert(existing_df, batch_df)
    assert_same_rows(upserts_df, [(1, 1, 4.0, 6, 3.0, 5), (3, 2, 4.0, 4, None, None)])
    assert "might_contain" in get_final_plan(materialize_spy.call_args.args[0])
