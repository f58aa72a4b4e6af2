import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelmark.sources.scratch import materialize
from reelmark.sources.tables import create_small_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_docs_df,
    select_fields,
    generate_text,
    replace_random_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows

BENCHMARK_ITEM = generate_text(13, 50)
SHARED_LINE = generate_text(12, 51)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    items = create_small_df(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    items.write.parquet(f"{corpus_dir}/benchmark.parquet")
    make_docs_df(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def documents(spark, rows):
    docs = make_docs_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return with_clashing_columns(
        docs, "kept", "clean_text", "n_lines", "n_hit", "class_id"
    )


def test_each_stage_drops_expected_documents(spark, folder):
    first = generate_text(100, 20)
    second = generate_text(100, 21)
    third = generate_text(400, 22)
    rows = [
        (10, f"Home | Shop | Help\n{first}\n{SHARED_LINE}"),
        (11, f"{SHARED_LINE}\n{second}"),
        (12, generate_text(100, 23).replace(" ", "!!! ")),
        (13, first),
        (14, second.replace(". ", ".\n")),
        (15, f"{generate_text(60, 24)} {BENCHMARK_ITEM}"),
        (16, f"{third} {BENCHMARK_ITEM}"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    dropped_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, folder), name)
        output_rows = docs.collect()
        assert docs.dtypes == input_df.dtypes
        assert all(
            row.n_chars == len(row.text) and row.n_hit == "n_hit" for row in output_rows
        )
        dropped_ids = {row.doc_id for row in input_df.collect()} - {
            row.doc_id for row in output_rows
        }
        dropped_by_stage.append(dropped_ids & set(range(10, 20)))
    assert dropped_by_stage == [{12}, {13}, {14}, {15}]

    expected = [(10, f"{first}\n{SHARED_LINE}"), (11, second), (16, f"{third} .")]
    expected += [
        (None, generate_text(60, 1)),
        (4, generate_text(70, 2)),
        (4, generate_text(80, 3)),
        (2**63 - 1, LONG_TEXT),
    ]
    tokenized = corpus_pipeline.tokenize(spark, docs, folder).collect()
    assert_same_rows(select_fields(tokenized, "doc_id", "text"), expected)


def test_drops_near_duplicate_with_edits_in_several_lines(spark, tmp_path):
    lines = [generate_text(n_words, 100 + n_words) for n_words in range(10, 41, 2)]
    edited = [replace_random_words(line, 1 - i % 2, i) for i, line in enumerate(lines)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(edited)), (3, generate_text(100, 30))]
    make_docs_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    items = create_small_df(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert_same_rows(select_fields(result, "doc_id", "text"), [rows[0], rows[2]])


@pytest.mark.parametrize("name", ["line_dedup", "decontamination"])
def test_downstream_stage_preserves_edge_case_rows(spark, folder, name):
    result = STAGES[name](spark, documents(spark, EDGE_CASE_ROWS), folder).collect()
    assert_same_rows(select_fields(result, "doc_id", "text"), EDGE_CASE_ROWS)
    assert_extra_columns_preserved(result)


def test_pipeline_handles_empty_input(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "text"]
        and result.collect() == []
    )
