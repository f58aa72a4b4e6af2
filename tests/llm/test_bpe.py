import hashlib
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmark.llm import queries
from reelmark.llm.bpe import Vocabulary, decode_ids, encode_texts
from reelmark.llm.kernels import byte_pairs
from reelmark.session import create_isolated_session
from reelmark.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_final_plan, read_table_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "''  \n\tstrevmldS1½.é漢😀\xa0\x1c\x85\u0301"
CHAR_CLASSES = byte_pairs.build_char_class_table()


def make_encoding(pattern, ranks):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="module")
def library(vocabulary):
    return make_encoding(PATTERN, vocabulary.ranks)


@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=14), max_size=5))
@settings(max_examples=1_000, deadline=None, database=None)
def test_pre_tokenize_matches_regex(texts):
    words, counts = byte_pairs.pre_tokenize(pa.array(texts, pa.string()), CHAR_CLASSES)
    expected = [regex.findall(PATTERN, text) for text in texts]
    assert words.cast(pa.string()).to_pylist() == sum(expected, [])
    assert counts.tolist() == [*map(len, expected)]


@pytest.mark.parametrize(
    ("kind", "pattern"), [("LETTER", r"\pL"), ("NUMBER", r"\pN"), ("SPACE", r"\s")]
)
def test_char_classes_match_tiktoken(kind, pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = make_encoding(pattern, ranks)
    expected = [*map(ord, bytes(encoding.encode_ordinary(all_chars)).decode())]
    assert (CHAR_CLASSES == getattr(byte_pairs, kind)).nonzero()[0].tolist() == expected


@given(st.text("aaeinrstéß", min_size=1, max_size=60))
@settings(max_examples=500, deadline=None, database=None)
def test_merge_word_matches_tiktoken(vocabulary, library, word):
    assert byte_pairs.merge_word(
        word.encode(), vocabulary.ranks
    ) == library.encode_ordinary(word)


def test_edge_cases_round_trip_across_blocks_and_batches(at_scale, vocabulary, library):
    spark = create_isolated_session(
        at_scale, {"spark.sql.execution.arrow.maxRecordsPerBatch": 200}
    )
    rows = [
        *EDGE_CASE_ROWS,
        (6, "<|endoftext|> it's"),
        *((n, generate_text(n, n)) for n in range(40)),
    ]
    docs_df = with_clashing_columns(make_docs_df(spark, rows), "ids", "block")
    encoded_df = encode_texts(docs_df, vocabulary, block_bytes=500)
    expected = [
        (n, library.encode_ordinary(text or ""), (text or "").encode())
        for n, text in rows
    ]
    decoded_df = decode_ids(encoded_df, vocabulary)
    assert_same_rows(decoded_df, expected)
    # Words are shuffled once for tokenization and once back. Positions and IDs are not shuffled.
    assert get_final_plan(decoded_df).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "ab a")]])
def test_round_trip_with_tiny_inputs_and_large_token_ids(spark, rows):
    large_id_vocab = Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"ab": 70_000}
    )
    expected = [
        (1, [70_000, 32, 97] if text else [], (text or "").encode()) for _, text in rows
    ]
    assert_same_rows(
        decode_ids(
            encode_texts(make_docs_df(spark, rows), large_id_vocab), large_id_vocab
        ),
        expected,
    )


def test_unknown_token_id_decodes_to_null(spark, vocabulary):
    rows = [(1, [64, -5]), (2, [64, None]), (3, None), (4, [64] * 9)]
    decoded_df = decode_ids(
        create_small_df(spark, rows, "doc_id bigint, ids array<int>"), vocabulary
    )
    assert_same_rows(
        decoded_df.drop("ids"), [(1, None), (2, None), (3, b""), (4, b"a" * 9)]
    )


def test_sample_data_encoding_matches_tiktoken(spark, data_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text, *_ in read_table_rows(data_dir, "documents"):
        ids = library.encode_ordinary(text)
        expected.append(
            (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        )
    assert_same_rows(queries.token_round_trip(spark, data_dir), expected)
