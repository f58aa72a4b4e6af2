"""Helpers for small text datasets. All words, addresses and numbers in these tests are synthetic."""

import random

from pyspark.sql import functions as F

from reelmark.sources.tables import create_small_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()

# Column names that the operators use internally or that require quoting.
CLASHING_NAMES = (
    "row",
    "node",
    "hash",
    "digest",
    "bucket",
    "rank",
    "words",
    "slot",
    "_salt",
    "a.b",
    "hits",
)


def generate_text(n_words, seed=0, syllables=SYLLABLES):
    """Generate a single line of sentences made of synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return (
        " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))
        + "."
    )


def replace_random_words(text, n_replacements, seed=0):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = "".join(rng.choices("qrst", k=7))
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(400, seed) for seed in range(1_000, 1_300))

# Nulls, empty and very long texts, duplicate rows, duplicate IDs and boundary-value IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n"),
    (None, generate_text(60, 1)),
    (None, None),
    (4, generate_text(70, 2)),
    (4, generate_text(70, 2)),
    (4, generate_text(80, 3)),
    (-(2**63), "Ünï 😀 cödé\xa0x İ 漢字かな\x00\x1c\x85 end."),
    (2**63 - 1, LONG_TEXT),
    (5, "y" * 30_000),
]


def make_docs_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(df, *extra_names):
    """Add columns containing their own names, plus a map column that cannot be hashed or sorted."""
    extra_cols = (F.lit(name).alias(name) for name in (*CLASHING_NAMES, *extra_names))
    return df.select("*", *extra_cols, F.create_map(F.lit(1), F.lit(2)).alias("tags"))


def assert_extra_columns_preserved(rows):
    assert rows
    for row in rows:
        assert [row[name] for name in CLASHING_NAMES] == list(CLASHING_NAMES)
        assert row.tags == {1: 2}


def select_fields(rows, *names):
    return [tuple(row[name] for name in names) for row in rows]


def find_connected_components(n_nodes, edges):
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return [find_root(node) for node in range(n_nodes)]
