"""Near-duplicate detection with SimHash (Charikar, 2002; Manku et al., 2007).

Fingerprints are deduplicated before comparison, so any number of exact copies becomes a single
graph node. ``hamming_links`` connects the distinct fingerprints with no false negatives.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, xxhash64

from spokeline.executors import make_arrow_udf
from spokeline.graph.components import connected_components
from spokeline.llm.columns import pack, unpack, to_utf8_bytes
from spokeline.llm.hamming_links import find_spanning_edges
from spokeline.operators.lookup import join_lookup
from spokeline.sources.scratch import materialize, release

_HASH_SEED = 42
_BITS = 64
# Chunk size that keeps the per-bit shingle counts from overflowing uint16.
_BYTES_AT_ONCE = 1 << 16
_WHITE_SPACE = re.compile(rb"\s")
_ROW_KEY = ["id_hash", "text_hash"]


def simhash(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    ASCII letters are lowercased. A bit is set if it is set in the XXH64 hash of more than half of
    the word shingles, including duplicates. Text with fewer than ``shingle_words`` words is treated
    as one shingle, and text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return make_arrow_udf(
        partial(_compute_simhashes, shingle_words=shingle_words), "LONG"
    )(to_utf8_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and is null only if all of its ids are null.
    """
    groups = _with_group_representatives(docs, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest ``doc_id``."""
    is_representative = col("member") == col("leader")
    representatives = (
        _with_group_representatives(docs, shingle_words, max_distance)
        .filter(is_representative)
        .select("leader.*")
    )
    distinct_rows = pack(docs, **_row_key()).dropDuplicates(_ROW_KEY)
    return unpack(distinct_rows.join(representatives, _ROW_KEY, "left_semi"))


def _row_key() -> dict[str, Column]:
    return dict(zip(_ROW_KEY, (xxhash64("doc_id"), xxhash64("text"))))


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``member`` struct, which sorts by id, and its group's minimum as ``leader``."""
    keys = [key.alias(name) for name, key in _row_key().items()]
    member = struct(isnull("doc_id").alias("lacks_id"), "doc_id", *keys).alias("member")
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    members = materialize(docs.select("doc_id", member, fingerprint))
    nodes = materialize(
        members.groupBy("fingerprint").agg(
            F.min("member").alias("first"), count("*").alias("n_members")
        )
    )

    components = connected_components(find_spanning_edges(nodes, max_distance))
    labeled_nodes = nodes.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    duplicates = materialize(
        labeled_nodes.filter("component IS NOT NULL OR n_members > 1").select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = duplicates.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    lookup = join_lookup(duplicates, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    result = join_lookup(members, lookup, ["fingerprint"], "left")
    release(nodes, duplicates)
    return result.withColumn("leader", coalesce("leader", "member"))


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    bit_counts = np.zeros((len(texts), _BITS), np.int64)
    n_shingles = np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts.to_pylist()):
        for hashes in _iter_shingle_hashes(text, shingle_words):
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
            bit_counts[row] += bits.reshape(-1, _BITS).sum(0, np.uint16)
            n_shingles[row] += len(hashes)
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view("<i8")
    )


def _iter_shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all shingles, tokenizing the text one chunk at a time."""
    words: list[bytes] = []
    start, is_short = 0, True
    while start < len(text):
        space_match = _WHITE_SPACE.search(text, start + _BYTES_AT_ONCE)
        stop = space_match.end() if space_match else len(text)
        words += text[start:stop].lower().split()
        if len(words) >= shingle_words:
            yield _hash_shingles(words, shingle_words)
            words = words[len(words) - shingle_words + 1 :]
            is_short = False
        start = stop
    if is_short and words:
        yield _hash_shingles(words, len(words))


def _hash_shingles(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(shingle_words))),
    )
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
