"""Token counting. Texts are encoded in Arrow batches, and only the counts are returned to Spark."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from spokeline.executors import make_arrow_udf
from spokeline.llm import arrays
from spokeline.llm.columns import to_valid_text
from spokeline.llm.vocabularies import (
    split_at_boundaries,
    load_tokenizer,
    find_safe_boundaries,
)


def token_count(
    text: str | Column,
    vocabulary: str,
    piece_bytes: int = 1024,
    batch_bytes: int = 1 << 18,
) -> Column:
    """Count the tokens in each text using a ``.json`` or ``.model`` vocabulary. Null counts as 0.

    No special tokens are added. Texts longer than ``piece_bytes`` are split at safe boundaries,
    and the chunks are encoded in batches of similar byte size, so one very long text needs no
    more memory than many short ones. A span with no safe boundary is encoded as a single chunk.
    """
    count_fn = partial(
        _count_tokens,
        vocabulary=vocabulary,
        piece_bytes=piece_bytes,
        batch_bytes=batch_bytes,
    )
    return make_arrow_udf(count_fn, "LONG")(to_valid_text(text))


def _count_tokens(
    texts: pa.Array, vocabulary: str, piece_bytes: int, batch_bytes: int
) -> pa.Array:
    tokenizer = load_tokenizer(vocabulary)
    data, offsets = arrays.flatten_bytes(texts)
    split_points = (
        _find_split_points(data, offsets, piece_bytes)
        if tokenizer.can_cut
        else offsets[:0]
    )
    chunk_offsets, text_offsets = split_at_boundaries(offsets, split_points)
    chunks = arrays.to_binary_array(data, chunk_offsets).view(pa.string())
    is_first_chunk = np.zeros(len(chunks), bool)
    is_first_chunk[text_offsets[:-1]] = True

    token_counts = np.zeros(len(chunks), np.int64)
    for batch_slice in arrays.balanced_slices(chunk_offsets, batch_bytes):
        inputs = [
            chunk if is_first else tokenizer.after_cut(chunk)
            for chunk, is_first in zip(
                chunks[batch_slice].to_pylist(), is_first_chunk[batch_slice]
            )
        ]
        token_counts[batch_slice] = [len(ids) for ids in tokenizer.encode(inputs)]
    return pa.array(np.diff(arrays.lengths_to_offsets(token_counts)[text_offsets]))


def _find_split_points(
    data: np.ndarray, offsets: np.ndarray, piece_bytes: int
) -> np.ndarray:
    """Return the first safe boundary at or after each multiple of ``piece_bytes`` in each text."""
    boundaries = find_safe_boundaries(data, offsets)
    text_idx = arrays.offsets_to_row_indices(boundaries.searchsorted(offsets))
    chunk_idx = (boundaries - offsets[text_idx]) // piece_bytes
    return boundaries[
        (chunk_idx > 0)
        & (arrays.is_run_start(chunk_idx) | arrays.is_run_start(text_idx))
    ]
