import os
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeline.llm.arrays import lengths_to_offsets
from spokeline.llm.bwt import merge_transforms, transform_shards
from spokeline.llm.minimizers import split_into_fragments
from spokeline.llm.repeats import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    find_repeated_spans,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4)


def flatten_strings(strings):
    return np.frombuffer(b"".join(strings), np.uint8), lengths_to_offsets(
        [len(s) for s in strings]
    )


def sorted_suffixes(strings):
    """Return sorted (suffix, string index, start) tuples, breaking ties by string index."""
    return sorted(
        (s[start:], n, start)
        for n, s in enumerate(strings)
        for start in range(len(s) + 1)
    )


@settings(deadline=None, database=None)
@given(SHARDS, st.integers(1, 45), st.sampled_from([1, 4, 32]))
def test_merged_bwt_matches_naive_suffix_sort(shards, depth, stride):
    strings = [string for shard in shards for string in shard]
    transforms = transform_shards(
        *flatten_strings(strings), lengths_to_offsets([len(shard) for shard in shards])
    )
    rows = [(shard, *suffix) for shard in shards for suffix in sorted_suffixes(shard)]
    for symbol, (shard, _, string_idx, start) in zip(
        transforms.symbols, rows, strict=True
    ):
        assert start == 0 or symbol == shard[string_idx][start - 1]

    merged = merge_transforms(transforms, depth, stride)

    prefixes = [rows[row_idx][1][:depth] for row_idx in merged.interleave]
    assert prefixes == [suffix[:depth] for suffix, *_ in sorted_suffixes(strings)]
    exact_lcp = np.array(
        [0, *(len(os.path.commonprefix(pair)) for pair in pairwise(prefixes))]
    )
    assert (
        (0 <= exact_lcp - merged.common_prefix)
        & (exact_lcp - merged.common_prefix < stride)
    ).all()
    assert ((merged.common_prefix == depth) == (exact_lcp == depth)).all()


def test_fragments_cover_each_window_once_and_equal_windows_share_anchor():
    rng = random.Random(1)
    strings = [
        bytes(rng.choices(b"ab", k=size)) for size in (0, 11, 12, 40_000, 3, 30_000)
    ]
    strings.append(b"a" * 2000)
    anchors, positions = {}, []
    for fragments in split_into_fragments(*flatten_strings(strings), window=12, gram=4):
        for string_idx, offset, n_windows, anchor, _ in zip(
            *(values.tolist() for values in fragments)
        ):
            for start in range(offset, offset + n_windows):
                positions.append((string_idx, start))
                assert (
                    anchors.setdefault(strings[string_idx][start : start + 12], anchor)
                    == anchor
                )
    assert positions == [
        (n, start) for n, s in enumerate(strings) for start in range(len(s) - 11)
    ]


def expected_cuts(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc_id, _), text, spans in zip(
        rows, texts, find_repeated_spans(texts, window)
    ):
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        kept_bytes = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        expected.append((doc_id, spans, kept_bytes))
    return expected


def test_removes_repeated_spans_and_preserves_unique_text(spark, many_tasks):
    passage = generate_prose(80, 0)
    long_text = generate_prose(15_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_prose(40, seed)} {passage} {generate_prose(40, -seed - 50)}"
            for seed in range(2, 8)
        ],
        f"<{passage[:199]}>",
        long_text,
        long_text[50_000:50_200],
        generate_prose(60, 8) * 2,
        "a" * 200,
        "b" * 201,
    ]
    duplicate_row = (90, generate_prose(70, 9))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (90, generate_prose(70, 10)),
        (None, passage),
        (None, "short"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "spans", "runs", "key_low", "input_row"
    )

    result_df = remove_repeats(docs).select("doc_id", "spans", "kept_bytes", "runs")

    assert_same_rows(result_df, [(*row, "clash") for row in expected_cuts(rows, 200)])


@pytest.mark.parametrize("window", [1, 11])
def test_finds_all_repeats_with_skewed_anchors(spark, window):
    rng = random.Random(window)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randrange(40))) + chr(48 + n))
        for n in range(70)
    ]
    result_df = remove_repeats(documents(spark, rows), window, crowd_size=3)
    assert_same_rows(
        result_df.select("doc_id", "spans", "kept_bytes"), expected_cuts(rows, window)
    )


def test_detects_large_duplicate_group_across_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "8")
    duplicate_text = generate_prose(80, 0)[:230]
    rows = [
        *enumerate(
            [duplicate_text] * 300
            + [generate_prose(60, 1) + duplicate_text[20:], generate_prose(60, 2)]
        )
    ]
    result_df = remove_repeats(documents(spark, rows).coalesce(2))
    assert_same_rows(
        result_df.select("doc_id", "spans", "kept_bytes"), expected_cuts(rows, 200)
    )


def test_partial_utf8_character_is_dropped_from_text_but_kept_in_bytes(spark):
    result_df = remove_repeats(
        documents(spark, [(1, "1 shared é!"), (2, "2 shared è?")]), 8
    )
    assert_same_rows(
        result_df.select("kept_bytes", "kept_text"),
        [(b"1\xa9!", "1!"), (b"2\xa8?", "2?")],
    )
