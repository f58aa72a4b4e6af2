"""Test that operators that shuffle return the same rows despite repeated loss of shuffle output."""

from reelmark.llm.bpe import Vocabulary, decode_ids, encode_texts
from reelmark.llm.jaccard_join import cluster_by_jaccard
from reelmark.llm.line_dedup import dedup_lines
from reelmark.session import run_concurrently
from tests.llm.support import make_docs_df
from tests.llm.test_jaccard_join import brute_force_clusters, generate_near_duplicates
from tests.llm.test_line_dedup import brute_force_line_dedup
from tests.support import assert_same_rows
from tests.test_executor_loss import losses

__all__ = ["losses"]


def test_partition_recomputation_preserves_results(at_scale):
    rows = generate_near_duplicates()
    vocabulary = Vocabulary.read()
    docs = make_docs_df(at_scale, rows)
    clusters, deduplicated, decoded = run_concurrently(
        at_scale,
        lambda: cluster_by_jaccard(docs).collect(),
        lambda: dedup_lines(docs).collect(),
        lambda: decode_ids(encode_texts(docs, vocabulary, 4_000), vocabulary)
        .drop("ids")
        .collect(),
    )
    assert_same_rows(clusters, list(brute_force_clusters(rows)))
    assert_same_rows(deduplicated, list(brute_force_line_dedup(rows)))
    assert_same_rows(decoded, [(doc_id, text.encode()) for doc_id, text in rows])
