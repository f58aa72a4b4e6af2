import random
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from reelmark.llm import queries, sharding
from reelmark.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_docs_df,
    select_fields,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    list_data_files,
    collect_tuples,
    read_table_rows,
)


def compute_expected_shards(entries, max_bytes, prefix=""):
    """Recursively split (doc_id, size, hash bits) entries into shards by hash prefix."""
    total_bytes = sum(size for _, size, _ in entries)
    if total_bytes <= max_bytes or len(entries) == 1:
        return [(doc_id, f"s{prefix}", total_bytes) for doc_id, *_ in entries]
    entries_by_bit = {
        bit: [entry for entry in entries if entry[2][len(prefix)] == bit]
        for bit in "01"
    }
    return [
        row
        for bit in "01"
        for row in compute_expected_shards(entries_by_bit[bit], max_bytes, prefix + bit)
    ]


@pytest.mark.parametrize(
    "spare_bits", [4, 1], ids=["few directories", "many directories"]
)
def test_shards_match_recursive_bucket_splitting(any_scale, spare_bits):
    rng = random.Random(1)
    docs = make_docs_df(
        any_scale, [(n, "é" * rng.choice([1, 20, 40, 300])) for n in range(120)]
    )
    hash_bits = F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0")
    expected = compute_expected_shards(
        collect_tuples(docs, "doc_id", F.octet_length("text"), hash_bits), 1_500
    )
    with patch.object(sharding, "SPARE_BITS", spare_bits):
        result = assign_shards(docs, 1_500)
    assert_same_rows(collect_tuples(result, "doc_id", "shard", "shard_bytes"), expected)
    assert len({len(shard) for _, shard, _ in expected}) > 2


def test_only_single_document_shards_exceed_size_limit(spark):
    rows = [*EDGE_CASE_ROWS, *[(7, "z" * 300)] * 12, *[(None, "w" * 400)] * 5]
    docs = with_clashing_columns(make_docs_df(spark, rows), "shard", "found")
    result = assign_shards(docs, 1_000).collect()
    assert_same_rows(select_fields(result, "doc_id", "text"), rows)
    sizes = Counter()
    counts = Counter(row.shard for row in result)
    for row in result:
        sizes[row.shard] += len((row.text or "").encode())
    assert all(row.shard_bytes == sizes[row.shard] for row in result)
    assert all(size <= 1_000 or counts[shard] == 1 for shard, size in sizes.items())
    assert not any(
        shard != other and shard.startswith(other) for shard in sizes for other in sizes
    )
    assert_extra_columns_preserved(result)


def test_writes_one_file_per_shard(spark, tmp_path):
    rows = [(n, "x" * 100) for n in range(50)]
    result = write_shards(make_docs_df(spark, rows), str(tmp_path / "shards"), 1_000)
    assert_same_rows(result.select("doc_id", "text"), rows)
    partition_dirs = [
        name.partition("/")[0] for name in list_data_files(tmp_path / "shards")
    ]
    assert partition_dirs == sorted(
        {f"shard={shard}" for (shard,) in collect_tuples(result, "shard")}
    )
    assert write_shards(make_docs_df(spark, []), str(tmp_path / "none")).collect() == []


def test_sharding_preserves_all_sample_documents(spark, data_dir):
    expected = [
        (row[0], len(row[1].encode())) for row in read_table_rows(data_dir, "documents")
    ]
    result = queries.shard_assignment(spark, data_dir)
    assert_same_rows(result.select("doc_id", "n_bytes"), expected)
