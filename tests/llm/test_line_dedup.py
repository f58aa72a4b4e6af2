import random
import re
import time
from bisect import bisect_left
from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmark.llm import line_dedup, queries
from reelmark.llm.kernels import edits, simhash
from reelmark.llm.kernels.arrays import GOLDEN_RATIO_64, mix
from reelmark.llm.kernels.edits import (
    EditSimilarityChecker,
    edit_distance,
    is_similar,
    is_within_edit_distance,
)
from reelmark.llm.kernels.words import split_normalized_words, split_words
from reelmark.llm.line_dedup import LineSimilarityConfig, dedup_lines
from reelmark.llm.tiles import connect_members
from reelmark.plans.tuning import get_executed_plan
from reelmark.session import create_isolated_session
from reelmark.sources import files, scratch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    find_connected_components,
    make_docs_df,
    select_fields,
    generate_text,
    replace_random_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table_rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed_lines")


def find_similar_pairs(forms, min_percent):
    """Try all pairs of lines, which come sorted by length, without any sketch.

    To save time, two lines of over 40 characters must share a fifth of their word pairs.
    """
    lengths = [*map(len, forms)]
    word_pairs = [set(map(" ".join, pairwise(form.split()))) for form in forms]
    for second, own in enumerate(word_pairs):
        least = len(own) / 5 if lengths[second] > 40 else 0
        for first in range(
            bisect_left(lengths, lengths[second] * min_percent / 100), second
        ):
            if len(own & word_pairs[first]) >= least:
                if is_similar(forms[first], forms[second], min_percent):
                    yield first, second


def brute_force_line_dedup(rows, similarity=LineSimilarityConfig()):
    """The documents must not tie on their ids for any line."""
    places = {}
    for doc_id, text in set(rows):
        for number, line in enumerate((text or "").split("\n")):
            if form := " ".join(re.findall(r"[^\W_]+", line.lower())):
                places.setdefault(form, []).append(
                    (doc_id is None, doc_id, text, number)
                )
    forms = sorted(places, key=len)
    links = find_similar_pairs(forms, similarity.min_percent)
    groups = {}
    for form, root in zip(forms, find_connected_components(len(forms), links)):
        groups.setdefault(root, []).extend(places[form])
    removed = {place[1:] for group in groups.values() for place in sorted(group)[1:]}
    for doc_id, text in rows:
        lines = text.split("\n") if text else []
        kept = [
            line
            for number, line in enumerate(lines)
            if (doc_id, text, number) not in removed
        ]
        yield doc_id, text and "\n".join(kept), len(lines), len(lines) - len(kept)


def test_the_result_equals_a_comparison_of_all_lines_also_in_tiles(at_scale):
    spark = create_isolated_session(
        at_scale, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    )
    rng = random.Random(4)
    bases = [generate_text(n_words, n_words) for n_words in (3, 40, 150, 300)]
    lines = [
        replace_random_words(rng.choice(bases), seed % 3, seed) for seed in range(150)
    ]
    rows = [*EDGE_CASE_ROWS, *((100 + n, "\n".join(lines[n::50])) for n in range(50))]
    docs = with_clashing_columns(make_docs_df(spark, rows), "n_lines", "removed")
    with patch.multiple(line_dedup, FINGERPRINTS_PER_CHUNK=6, LINES_PER_CHUNK=5):
        found = dedup_lines(docs).collect()
    expected = list(brute_force_line_dedup(rows))
    assert expected != list(
        brute_force_line_dedup(rows, LineSimilarityConfig(min_percent=100))
    )
    assert_same_rows(select_fields(found, *RESULT_COLUMNS), expected)
    assert_extra_columns_preserved(found)


def test_the_first_occurrence_stays_and_word_order_matters(spark):
    line = generate_text(400, 1)
    backwards = " ".join(reversed(line.split()))
    rows = [
        (None, "Good day!"),
        (2, f"GOOD   day\n\n{replace_random_words(line, 1)}\n---\n{backwards}"),
        (1, f"{line}\n\n“Good—day”\n---\ngood day"),
    ]
    expected = [
        (None, "", 1, 1),
        (2, f"\n---\n{backwards}", 5, 2),
        (1, f"{line}\n\n“Good—day”\n---", 5, 1),
    ]
    assert_same_rows(dedup_lines(make_docs_df(spark, rows)), expected)


def test_a_row_that_repeats_often_is_verified_once(spark):
    line = generate_text(400, 1)
    rows = [*[(1, line)] * 300, (2, replace_random_words(line, 1))]
    with patch.object(
        line_dedup, "connect_members", side_effect=connect_members
    ) as connect:
        found = dedup_lines(make_docs_df(spark, rows))
    assert connect.call_args.args[0].count() == 2
    assert_same_rows(found, [*[(1, line, 1, 0)] * 300, (2, "", 1, 1)])


def test_sketches_leave_the_disk_before_lines_are_verified(spark):
    folders = {}
    on_disk = []
    new_folder = scratch.new_folder

    def note_folder(session, label):
        folders[label] = new_folder(session, label)
        return folders[label]

    def note_disk(*arguments):
        on_disk.append(
            {label for label, path in folders.items() if files.exists(spark, path)}
        )
        return connect_members(*arguments)

    line = generate_text(40, 1)
    with patch.object(scratch, "new_folder", note_folder):
        with patch.object(line_dedup, "connect_members", note_disk):
            found = dedup_lines(
                make_docs_df(spark, [(1, line), (2, replace_random_words(line, 1))])
            )
    assert {"line-sketches", "near-sketches"} <= folders.keys() - on_disk[-1]
    assert_same_rows(found, [(1, line, 1, 0), (2, "", 1, 1)])


def test_one_crowded_band_does_not_turn_all_bands_into_rows(spark):
    lines = [generate_text(40, seed) for seed in range(20)]
    lines += [replace_random_words(lines[0], 1, seed) for seed in range(10)]
    sketches = line_dedup._compute_sketches(
        make_docs_df(spark, list(enumerate(lines))), 80
    )
    stored = {}
    band, n_members = (
        sketches.groupBy("band_0").count().sort("count", ascending=False).first()
    )

    def note_table(frame, label):
        stored[label] = get_executed_plan(frame), frame.count()
        return scratch.materialize(frame, label)

    expected = set(line_dedup._bucket_similar_sketches(sketches, 88).collect())
    with patch.multiple(
        line_dedup, _crowded_bands=lambda _: [band], materialize=note_table
    ):
        assert (
            set(line_dedup._bucket_similar_sketches(sketches, 88).collect()) == expected
        )
    plan, n_rows = stored["crowded-bands"]
    after_exploding = plan.partition("Generate")[0]
    assert n_rows == n_members > 1 and not re.search("Join|Filter", after_exploding)


def test_crowded_bands_are_gathered_without_another_scan_of_the_sketches(spark):
    lines = [replace_random_words(generate_text(40, 1), 1, seed) for seed in range(10)]
    sketches = line_dedup._compute_sketches(
        make_docs_df(spark, list(enumerate(lines))), 80
    )
    stored = {}
    bands = [
        band for row in sketches.select(simhash.BAND_COLUMNS).collect() for band in row
    ]

    def note_table(frame, label):
        stored[label] = set(frame.inputFiles()), frame.count()
        return scratch.materialize(frame, label)

    expected = set(line_dedup._bucket_similar_sketches(sketches, 88).collect())
    with patch.multiple(
        line_dedup,
        _crowded_bands=lambda _: bands,
        materialize=note_table,
        ENTRIES_PER_PASS=200,
    ):
        assert (
            set(line_dedup._bucket_similar_sketches(sketches, 88).collect()) == expected
        )
    read, n_rows = stored["crowded-bands"]
    assert expected and n_rows == len(bands)
    assert read and read.isdisjoint(sketches.inputFiles())


def test_a_crowded_band_is_spread_over_all_shards_and_comes_back_whole():
    nodes = mix(np.arange(4_000, dtype=np.uint64)).view(np.int64)
    crowded = np.int32([-7])
    columns = {name: nodes for name in ("node", *simhash.SIMHASH_COLUMNS)}
    batch = pa.record_batch({**columns, "band_0": crowded.repeat(len(nodes))})
    parcels = pa.Table.from_batches(
        simhash.pack_entries([batch], ["band_0"], crowded, 8)
    )
    shards = [parcels.slice(number, 1) for number in range(8)]
    found = pa.concat_tables(
        simhash.cluster_packed_entries(shard, crowded, 88) for shard in shards
    )
    crowds = found["crowd"].to_pylist()
    assert found["node"].null_count == len(found) and max(map(len, crowds)) < 600
    assert sorted(entry["node"] for crowd in crowds for entry in crowd) == sorted(
        nodes.tolist()
    )


def test_a_line_has_the_same_sketches_alone_and_among_lines_of_other_lengths():
    texts = [
        generate_text(400, 1),
        "é字",
        None,
        generate_text(12, 2),
        "--",
        generate_text(3, 3),
        generate_text(70, 4),
        "a",
    ]
    alone = [
        simhash.sketch_lines(pa.array([text], pa.string()), 80)[0].as_py()
        for text in texts
    ]
    with patch.multiple(simhash, GRAMS_AT_ONCE=50, BLOCKS_AT_ONCE=7):
        assert simhash.sketch_lines(pa.array(texts), 80).to_pylist() == alone


def test_one_pass_over_the_texts_gives_digests_and_sketches(spark):
    n_texts = spark.sparkContext.accumulator(0)
    map_slices = line_dedup.map_slices

    def counting(texts, kernel, *arguments):
        return map_slices(
            texts, lambda part: n_texts.add(len(part)) or kernel(part), *arguments
        )

    rows = [(seed, generate_text(40, seed)) for seed in range(12)]
    with patch.object(line_dedup, "map_slices", counting):
        assert_same_rows(
            dedup_lines(make_docs_df(spark, rows)), [(*row, 1, 0) for row in rows]
        )
    assert n_texts.value == len(rows)


def test_equal_lines_of_a_batch_are_sketched_once():
    line = generate_text(2_000, 1)
    texts = pa.array([f"---\n{line}", *[line.upper()] * 200])
    with patch.object(
        simhash, "_sketch_grams", side_effect=simhash._sketch_grams
    ) as sketch:
        entries = simhash.sketch_lines(texts, 80).flatten()
    n_sketched = [len(call.args[1]) for call in sketch.call_args_list]
    assert len(n_sketched) > 1 and sum(n_sketched) == 1
    assert entries.field("line_no").to_pylist() == [1, *[0] * 200]
    assert len(entries.field("digest").unique()) == 1


def test_equal_lines_of_different_tasks_are_one_node_and_the_first_stays(at_scale):
    line = generate_text(100, 1)[:380]
    footer = generate_text(30, 2)
    rows = [(doc_id, f"{line}\n{footer}") for doc_id in (4, 3, 2, 1)]
    rows.append((5, replace_random_words(line, 1)))
    docs = make_docs_df(at_scale, rows).repartitionByRange(5, F.desc("doc_id"))
    with patch.object(
        line_dedup, "connect_members", side_effect=connect_members
    ) as connect:
        found = select_fields(dedup_lines(docs).collect(), "doc_id", "n_removed_lines")
    assert connect.call_args.args[0].select("node").distinct().count() == 2
    assert dict(found) == {1: 0, 2: 2, 3: 2, 4: 2, 5: 1}


def test_an_empty_table_stays_empty(spark):
    assert dedup_lines(make_docs_df(spark, [])).collect() == []


def perturb_to_similarity_threshold(line, seed):
    """The line with as many words changed as an edit similarity of 0.8 allows."""
    rng, words = random.Random(seed), line.split()
    for place in rng.sample(range(len(words)), len(words)):
        old, words[place] = words[place], generate_text(1, rng.random()).strip(".")
        if not is_similar(line, " ".join(words), 80):
            words[place] = old
            break
    return " ".join(words)


def test_nine_in_ten_lines_at_the_threshold_are_found_at_any_length(spark):
    sizes = (6, 10, 20, 40, 60, 100, 250)
    rows = []
    for size in sizes:
        lines = [
            generate_text(size, 1_000 * size + seed).replace(".", "")
            for seed in range(60)
        ]
        copies = [
            perturb_to_similarity_threshold(line, seed)
            for seed, line in enumerate(lines)
        ]
        rows += [(-size, "\n".join(lines)), (size, "\n".join(copies))]
    found = dedup_lines(make_docs_df(spark, rows)).collect()
    removed = dict(select_fields(found, "doc_id", "n_removed_lines"))
    assert all(removed[-size] == 0 and removed[size] >= 54 for size in sizes), removed


def test_bands_that_take_turns_find_what_brute_force_finds(spark):
    lines = [generate_text(size, size).replace(".", "") for size in range(8, 70)]
    lines += [replace_random_words(line, 1) + " qrst" for line in lines]
    pairs = combinations(enumerate(lines), 2)
    expected = {
        later for (_, first), (later, second) in pairs if is_similar(first, second, 80)
    }
    with patch.object(line_dedup, "ENTRIES_PER_PASS", 2_000):
        found = dedup_lines(make_docs_df(spark, list(enumerate(lines)))).collect()
    assert len(expected) > 55
    assert {row.doc_id for row in found if row.n_removed_lines} == expected


def test_lines_of_few_words_reach_the_edit_check(spark):
    # The misspellings are made up for the test.
    firsts = [
        "All rights reserved",
        "Unsubscribe",
        "Read the full story",
        "la " * 30,
        "Home",
    ]
    seconds = [
        "All right reserved",
        "Unsubscribed",
        "Read the full storey",
        "la " * 33,
        "Hose",
    ]
    rows = [(1, "\n".join(firsts)), (2, "\n".join(seconds))]
    assert_same_rows(
        dedup_lines(make_docs_df(spark, rows)), [(*rows[0], 5, 0), (2, "Hose", 5, 4)]
    )


@given(
    *[
        st.lists(st.sampled_from(["a", "b", "é", "abcdefghij"]), max_size=30).map(
            "".join
        )
    ]
    * 2
)
@settings(max_examples=300, deadline=None, database=None)
def test_edit_similarity_equals_the_textbook_table(first, second):
    row = list(range(len(second) + 1))
    for number, sign in enumerate(first, 1):
        above, row = row, [number]
        for place, other in enumerate(second):
            row.append(
                min(above[place] + (sign != other), above[place + 1] + 1, row[-1] + 1)
            )
    assert edit_distance(first, second) == row[-1]
    assert is_similar(first, second, 60) == (
        5 * row[-1] <= 2 * max(len(first), len(second))
    )


@given(st.text("abé", max_size=40), st.text("abé", max_size=40), st.integers(1, 9))
@settings(max_examples=500, deadline=None, database=None)
def test_the_banded_distance_is_exact(first, second, n_columns):
    distance = edit_distance(first, second)
    with patch.object(edits, "COLUMNS_PER_BAND", n_columns):
        assert is_within_edit_distance(first, second, distance)
        assert not is_within_edit_distance(first, second, distance - 1)


@pytest.mark.parametrize("min_percent", [50, 80])
def test_pairs_settled_together_get_the_verdict_of_single_ones(min_percent):
    rng, lines = random.Random(5), []
    for length in (1, 5, 20, 64, 65, 128, 190, 512):
        base = rng.choices("abcé字 ", k=length)
        for share in np.linspace(0, 0.6, 20):
            edited = (
                rng.choice(["", "a", "𝄞b"]) if rng.random() < share else s for s in base
            )
            lines.append("".join(edited))
    pairs = [
        (a, b) for a in range(len(lines)) for b in range(len(lines)) if abs(a - b) < 14
    ]
    are_links, are_open = EditSimilarityChecker(
        np.array(lines, object), min_percent
    ).settle(*np.array(pairs).T)
    expected = np.array([is_similar(lines[a], lines[b], min_percent) for a, b in pairs])
    assert are_open.mean() < 0.15 and (are_links == expected & ~are_open).all()


def test_a_crowd_of_short_lines_is_not_compared_pair_by_pair():
    rng = random.Random(6)
    lines = sorted({"the " + "".join(rng.choices("abcdefgh", k=7)) for _ in range(300)})
    pairs = list(combinations(range(len(lines)), 2))
    links = [(a, b) for a, b in pairs if is_similar(lines[a], lines[b], 80)]
    tile = (
        np.arange(len(lines)),
        np.array(lines, object),
        *np.zeros((4, len(lines)), np.int64),
    )
    with patch.object(simhash, "is_similar", side_effect=is_similar) as one_by_one:
        found = np.column_stack(
            simhash.verify_tile(*tile, max_bits=88, min_percent=80)
        ).tolist()
    assert links and find_connected_components(
        len(lines), found
    ) == find_connected_components(len(lines), links)
    assert one_by_one.call_count < len(pairs) / 100


def test_tiny_tiles_share_one_edit_check_but_their_lines_stay_apart():
    lines = []
    for size in range(20, 220):
        lines += [
            generate_text(size),
            replace_random_words(generate_text(size), size * (size % 7) // 12 + 1),
        ]
    nodes = np.arange(len(lines))
    sizes = np.full(len(lines) // 2, 2)
    expected = {
        (n + 1, n) for n in nodes[::2] if is_similar(lines[n], lines[n + 1], 80)
    }
    tiles = nodes, np.array(lines, object), *np.zeros((4, len(lines)), np.int64)
    with patch.object(simhash, "is_similar", side_effect=is_similar) as one_by_one:
        found = simhash.verify_tile(*tiles, max_bits=88, min_percent=80, sizes=sizes)
    assert 0 < len(expected) < len(sizes) and set(zip(*found)) == expected
    assert not one_by_one.called


@given(
    st.lists(st.text("ab字", max_size=40), min_size=2, max_size=8),
    st.integers(0, 100),
    st.integers(1, 9),
)
@settings(max_examples=300, deadline=None, database=None)
def test_pairs_decided_early_get_the_exact_verdict(lines, min_percent, n_columns):
    pairs = np.array(list(combinations(range(len(lines)), 2)))
    with patch.object(edits, "COLUMNS_PER_STEP", n_columns):
        are_links, are_open = EditSimilarityChecker(
            np.array(lines, object), min_percent
        ).settle(*pairs.T)
    assert are_links.tolist() == [
        is_similar(lines[a], lines[b], min_percent) for a, b in pairs
    ]
    assert not are_open.any()


def test_sketches_made_in_blocks_equal_those_of_single_lines():
    counts = np.array([1, 2, 14, 15, 16, 254, 255, 256, 3_000])
    grams = mix(np.arange(counts.sum(), dtype=np.uint64))
    with patch.object(simhash, "BLOCKS_AT_ONCE", 7):
        simhashes, bands = simhash._sketch_grams(grams, counts)
    factors = mix(np.arange(1, 97, dtype=np.uint64)).astype(np.uint32) | 1
    for line, own in enumerate(np.split(grams, np.cumsum(counts)[:-1])):
        for found in simhashes[:, line]:
            own = mix(own + GOLDEN_RATIO_64)
            votes = (
                np.unpackbits(own.view(np.uint8), bitorder="little")
                .reshape(-1, 64)
                .sum(0)
            )
            casting = np.unpackbits(mix(own[:1]).view(np.uint8))
            assert (
                found == np.packbits(2 * votes + casting > len(own)).view(np.int64)[0]
            )
        minima = np.outer(factors, own.astype(np.uint32) | 1).min(axis=1, keepdims=True)
        assert (bands[:, [line]] == simhash._hash_bands(minima)).all()


def test_words_of_any_script_are_cut_without_a_pattern_over_the_text():
    codes = [*range(0xD800), *range(0xE000, 0x33000), 0xE0100, 0x10FFFF]
    texts = pa.array([None, "", *(f"{chr(code)}a{chr(code) * 2}É" for code in codes)])
    pattern = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pN\pM]"
    expected = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), pattern, r" \1 ")
    )
    with patch.object(pc, "replace_substring_regex", side_effect=AssertionError):
        found = split_normalized_words(texts)
    assert (
        found.values.equals(expected.values)
        and (found.offsets == expected.offsets).all()
    )


def test_small_and_large_bands_are_clustered_like_all_their_pairs():
    rng = np.random.default_rng(7)
    bands = rng.permutation(np.repeat(np.arange(6), [1, 2, 9, 90, 100, 300]))
    bits = rng.integers(0, 64, (4, len(bands)))
    is_near = np.bitwise_count(bits[:, :, None] ^ bits[:, None]).sum(axis=0) <= 4
    roots = find_connected_components(
        len(bands), np.argwhere(is_near & (bands[:, None] == bands)).tolist()
    )
    expected = {
        (node, root) for node, root in enumerate(roots) if roots.count(root) > 1
    }
    found = simhash.cluster_tile(np.arange(len(bands)), bands, *bits, max_bits=4)
    assert expected and set(zip(*found)) == expected


def test_a_misleading_anchor_does_not_part_long_near_copies():
    start = generate_text(200, 1)
    left = generate_text(6_000, 2)
    right = generate_text(7_000, 3)
    anchor = "0123456789ab"
    half = start + anchor + left
    line = half + (anchor + right)[: len(half)]
    assert is_similar(line, half + line[len(half) + 1 :], 80)


def test_very_long_lines_are_compared_in_linear_time():
    line, shuffled = (generate_text(100_000, seed, ["ba", "ce"]) for seed in (1, 2))
    periodic = "a b c d e " * 60_000
    started = time.process_time()
    assert is_similar(line, replace_random_words(line, 2_000), 80)
    assert is_similar(periodic, periodic[100_000:], 80)
    assert not is_similar(line, shuffled, 80)
    assert time.process_time() - started < 60


def test_the_sample_equals_a_comparison_of_all_lines(spark, data_dir):
    rows = [row[:2] for row in read_table_rows(data_dir, "documents")]
    assert_same_rows(
        queries.deduplicated_lines(spark, data_dir), list(brute_force_line_dedup(rows))
    )
