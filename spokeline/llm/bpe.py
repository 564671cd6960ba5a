"""Byte-level byte-pair encoding (BPE) and decoding using the ranks in a ``.tiktoken`` file.

Text is pre-tokenized with a regex, and each match is encoded independently: the adjacent pair with
the lowest rank is merged, leftmost first on ties, until no pair has a rank. A segment tree over
the byte positions finds that pair, so a match of n bytes takes O(n log n), however long it is.
"""

import base64
from array import array
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from spokeline.executors import make_arrow_udf
from spokeline.llm import arrays
from spokeline.llm.columns import to_valid_text

# The pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = 1 << 31
_MATCHES_AT_ONCE = 1 << 18
_DECODE_BATCH_IDS = 1 << 17
_MAX_CACHED_MATCHES = 1 << 19
_MAX_CACHED_MATCH_LENGTH = 32


def bpe_encode(
    text: str | Column, vocabulary: str, pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode the full text as token ids, without special tokens.

    Null or empty text produces an empty array. ``pattern`` must have no capturing groups.
    """
    encode = partial(_encode_texts, vocabulary=vocabulary, pattern=pattern)
    return make_arrow_udf(encode, "ARRAY<INT>")(to_valid_text(text))


def bpe_decode(ids: str | Column, vocabulary: str) -> Column:
    """Decode token ids to bytes. A null array produces empty bytes; an unknown id fails the job."""
    return make_arrow_udf(partial(_decode_id_lists, vocabulary=vocabulary), "BINARY")(
        ids
    )


def bpe_encode_and_decode(
    text: str | Column, vocabulary: str, pattern: str = SPLIT_PATTERN
) -> Column:
    """Return a struct of token ``ids``, their packed form ``id_bytes``, and the ``decoded`` bytes.

    Chaining ``bpe_encode`` and ``bpe_decode`` is equivalent, but needs a second Python worker per
    task.
    """
    round_trip = partial(_encode_and_decode, vocabulary=vocabulary, pattern=pattern)
    schema = "ids ARRAY<INT>, id_bytes BINARY, decoded BINARY"
    return make_arrow_udf(round_trip, schema)(to_valid_text(text))


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one match of the split pattern and return its token ids."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # A token is indexed by the position of its first byte. Its leaf holds rank * size + position
    # for the pair that it starts, so the minimum is the lowest-ranked pair, leftmost on ties.
    no_pair = _NO_RANK * size
    leaves = [
        get_rank(piece[pos : pos + 2], _NO_RANK) * size + pos for pos in range(size - 1)
    ]
    tree = _build_min_tree([*leaves, no_pair])
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size - 1))

    while tree[1] < no_pair:
        left = tree[1] % size
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        next_rank = _NO_RANK
        if end < size:
            prev_pos[end] = left
            next_rank = get_rank(piece[left : next_pos[end]], _NO_RANK)
        if left:
            prev = prev_pos[left]
            _update_min_tree(
                tree, size + prev, get_rank(piece[prev:end], _NO_RANK) * size + prev
            )
        _update_min_tree(tree, size + right, no_pair)
        _update_min_tree(tree, size + left, next_rank * size + left)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def _build_min_tree(leaves: list[int]) -> list[int]:
    """Build a segment tree in which node i holds the minimum of nodes 2i and 2i + 1.

    The root is node 1, and the leaves are stored last.
    """
    tree = leaves * 2
    for node in range(len(leaves) - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    return tree


def _update_min_tree(tree: list[int], node: int, value: int) -> None:
    """Set a leaf and update its ancestors, stopping at the first one that is unchanged."""
    while node and tree[node] != value:
        tree[node] = value
        sibling = tree[node ^ 1]
        if sibling < value:
            value = sibling
        node >>= 1


@lru_cache(maxsize=2)
def load_ranks(vocabulary: str) -> dict[bytes, int]:
    """Load token ranks from a file with one base64 token and its rank per line."""
    fields = Path(vocabulary).read_bytes().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


class _PackedIdCache(dict):
    """A bounded cache from regex matches to their token ids, packed as 32-bit integers."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self._ranks = load_ranks(vocabulary)

    def __missing__(self, match: str) -> bytes:
        ids = array("i", merge_pairs(match.encode(), self._ranks)).tobytes()
        if len(self) == _MAX_CACHED_MATCHES:
            self.clear()
        if len(match) <= _MAX_CACHED_MATCH_LENGTH:
            self[match] = ids
        return ids


_get_packed_id_cache = lru_cache(maxsize=1)(_PackedIdCache)


def _encode_texts(texts: pa.Array, vocabulary: str, pattern: str) -> pa.Array:
    splitter = regex.compile(pattern)
    get_ids = _get_packed_id_cache(vocabulary).__getitem__
    packed = [
        b"".join(
            [
                b"".join(map(get_ids, matches))
                for matches in _iter_match_batches(text, splitter)
            ]
        )
        for text in texts.to_pylist()
    ]
    ids = np.frombuffer(b"".join(packed), np.int32)
    return arrays.to_list_array(
        ids, arrays.lengths_to_offsets(list(map(len, packed))) // ids.itemsize
    )


def _iter_match_batches(text: str, splitter: regex.Pattern) -> Iterator[list[str]]:
    """Yield matches in bounded batches, since Python objects use far more memory than the text."""
    # Hold the GIL to avoid the overhead of releasing it for every match.
    if len(text) <= _MATCHES_AT_ONCE:
        yield splitter.findall(text, concurrent=False)
        return
    matches = map(regex.Match.group, splitter.finditer(text, concurrent=False))
    while batch := list(islice(matches, _MATCHES_AT_ONCE)):
        yield batch


@lru_cache(maxsize=2)
def _tokens_by_id(vocabulary: str) -> pa.Array:
    tokens = {rank: token for token, rank in load_ranks(vocabulary).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def _decode_id_lists(id_lists: pa.Array, vocabulary: str) -> pa.Array:
    """Decode rows in small batches, since token offsets use far more memory than the text."""
    row_slices = arrays.balanced_slices(_list_offsets(id_lists), _DECODE_BATCH_IDS)
    decoded = [
        _concat_tokens(id_lists[row_slice], vocabulary) for row_slice in row_slices
    ]
    return pa.chunked_array(decoded, pa.binary()).combine_chunks()


def _list_offsets(id_lists: pa.Array) -> np.ndarray:
    return arrays.lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())


def _concat_tokens(id_lists: pa.Array, vocabulary: str) -> pa.Array:
    tokens = _tokens_by_id(vocabulary).take(id_lists.flatten())
    if tokens.null_count:
        raise ValueError(f"some ids are null or not in {vocabulary}")
    data, token_offsets = arrays.flatten_bytes(tokens)
    return arrays.to_binary_array(data, token_offsets[_list_offsets(id_lists)])


def _encode_and_decode(texts: pa.Array, vocabulary: str, pattern: str) -> pa.Array:
    ids = _encode_texts(texts, vocabulary, pattern)
    fields = [ids, arrays.pack_uint32(ids), _decode_id_lists(ids, vocabulary)]
    return pa.StructArray.from_arrays(fields, ["ids", "id_bytes", "decoded"])
