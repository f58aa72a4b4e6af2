from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
from pyspark.sql import functions as F

from reelmark.llm.kernels.graphs import find_component_roots
from reelmark.llm.tiles import TILE_KEY, assign_tiles, compare_tiles, connect_members
from reelmark.session import create_isolated_session
from tests.llm.support import find_connected_components
from tests.support import collect_tuples


def make_single_bucket_df(spark, size):
    return spark.range(size).select(F.lit(7).alias("bucket"), F.col("id").alias("node"))


def test_each_pair_is_assigned_to_exactly_one_tile_of_bounded_size(spark):
    tiles = {}
    for row in assign_tiles(make_single_bucket_df(spark, 100), F.lit(1 / 20)).collect():
        tiles.setdefault(tuple(row[name] for name in TILE_KEY), []).append(
            (row.node, row.side)
        )
    pair_counts = Counter(
        (first, second)
        for tile in tiles.values()
        for (first, side), (second, other_side) in combinations(sorted(tile), 2)
        if side == -other_side
    )
    assert pair_counts == Counter(combinations(range(100), 2))
    assert max(map(len, tiles.values())) < 60


def test_finds_large_and_small_components_in_skewed_bucket_with_linear_work(spark):
    n_compared = spark.sparkContext.accumulator(0)

    def connect_by_label(nodes):
        n_compared.add(len(nodes))
        labels = nodes % 1_000 == 999
        return nodes, find_component_roots(nodes, labels[:, None] == labels)

    edges = connect_members(
        make_single_bucket_df(spark, 20_000), F.lit(1 / 100), connect_by_label, ["node"]
    )
    assert Counter(find_connected_components(20_000, collect_tuples(edges))) == {
        0: 19_980,
        999: 20,
    }
    assert n_compared.value < 2.5 * 20_000


def test_bulk_mode_passes_complete_tiles_in_bounded_batches(spark):
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    )
    tiles_df = (
        session.range(3_600)
        .selectExpr("floor(sqrt(id))", "0", "0", "id")
        .toDF(*TILE_KEY, "node")
    )

    def summarize_tiles(nodes, sizes):
        return nodes[np.cumsum(sizes) - 1], sizes, np.full(len(sizes), len(nodes))

    with patch("reelmark.llm.tiles.BYTES_PER_LOT", 2_000):
        summary_df = compare_tiles(
            tiles_df,
            summarize_tiles,
            ["node"],
            "node long, n long, lot long",
            in_bulk=True,
        )
        result = summary_df.collect()
    expected = [(bucket, 2 * bucket + 1) for bucket in range(60)]
    assert sorted((int(row.node**0.5), row.n) for row in result) == expected
    max_tile_rows, bytes_per_row = 119, 24
    assert any(row.lot > row.n for row in result)
    assert max(row.lot for row in result) <= max_tile_rows + 2_000 // bytes_per_row + 7
