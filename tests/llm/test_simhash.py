import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from spokeline.llm import simhash
from spokeline.llm.covering_code import replicate
from spokeline.llm.hamming_links import find_spanning_edges
from spokeline.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows


def to_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def plain_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_int64(sum(1 << bit for bit in bits))


def find_close_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def flip_bits(value, bits):
    return to_int64(value ^ sum(1 << bit for bit in bits))


@pytest.mark.parametrize("bytes_at_once", [1, 10, 1 << 16])
def test_chunked_simhash_matches_reference(monkeypatch, bytes_at_once):
    monkeypatch.setattr(simhash, "_BYTES_AT_ONCE", bytes_at_once)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_prose(n_words, n_words) for n_words in range(30)],
        "a " * 70_000,
    ]
    encoded = pa.array([(text or "").encode() for text in texts])
    assert simhash._compute_simhashes(encoded, 3).to_pylist() == list(
        map(plain_simhash, texts)
    )


def test_fingerprints_within_three_bits_are_replicated_to_a_home_anchor():
    centre = to_int64(random.Random(0).getrandbits(64))
    bit_flips = [
        bits for n_bits in range(4) for bits in combinations(range(64), n_bits)
    ]
    neighbours = np.array([flip_bits(centre, bits) for bits in bit_flips])
    colocated = set()
    for half in (0, 1):
        centre_replicas = replicate(np.array([centre]), half, 3)
        neighbour_replicas = replicate(neighbours, half, 3)
        (home_anchor,) = centre_replicas.anchor[centre_replicas.is_home]
        colocated.update(
            neighbour_replicas.fingerprint[neighbour_replicas.anchor == home_anchor]
        )
    assert colocated == set(neighbours)


@pytest.mark.parametrize(("distance", "cell_size"), [(3, 4096), (3, 8), (4, 4096)])
def test_spanning_edges_preserve_connected_components(
    spark, set_conf, distance, cell_size
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    rng = random.Random(distance)
    values = [to_int64(rng.getrandbits(64)) for _ in range(20)] + [0, -1]
    for _ in range(300):
        values.append(
            flip_bits(rng.choice(values), rng.sample(range(64), rng.randint(1, 5)))
        )
    same_low_half = [rng.getrandbits(14) << 32 for _ in range(60)]
    values = sorted({*values, *same_low_half})

    fingerprints_df = make_dataframe(
        spark, [(value,) for value in values], "fingerprint LONG"
    ).coalesce(2)
    edges = collect_sorted_rows(
        find_spanning_edges(fingerprints_df, distance, cell_size)
    )

    assert find_connected_components(values, edges) == find_connected_components(
        values, find_close_pairs(values, distance)
    )


def corpus():
    text = generate_prose(1500, 0)
    near_duplicates = [
        f"{text} {generate_prose(n_words, n_words)}" for n_words in range(0, 120, 10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        text.upper(),
        "É a",
        "é a",
        generate_prose(40_000, 1),
    ]
    return [
        *enumerate(texts),
        (3, "one"),
        (3, "same id"),
        (None, "one"),
        (None, "no id at all"),
    ]


def test_near_duplicate_groups_match_brute_force(spark, many_tasks):
    rows = corpus()
    fingerprints = [plain_simhash(text) for _, text in rows]
    groups = find_connected_components(
        fingerprints, find_close_pairs(set(fingerprints), 3)
    )
    assert max(map(len, groups.values())) > 2

    def get_group_min_id(fingerprint):
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in groups[fingerprint]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "text_hash"
    ).coalesce(2)
    expected = [
        (row[0], fingerprint, get_group_min_id(fingerprint))
        for row, fingerprint in zip(rows, fingerprints)
    ]
    assert_same_rows(find_near_duplicate_groups(docs), expected)

    deduplicated_df = drop_near_duplicates(docs)
    representatives = [
        (get_group_min_id(min(group)), "clash") for group in set(groups.values())
    ]
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "fingerprint"), representatives)
