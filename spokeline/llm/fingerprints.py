"""Document fingerprints using a homomorphic multiset hash (Bellare and Micciancio, 1997).

A paragraph is a non-empty line. Each is hashed to a vector of 128 signed 16-bit integers, and a
fingerprint is the sum of these vectors modulo 2^32. It therefore depends on paragraph counts but
not on their order, and can be updated for insertions and deletions without the rest of the text.

The sums use a wider integer type than their terms, so they are also a random projection of the
paragraph counts. This supports similarity scoring as well as equality checks.
"""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from spokeline.executors import make_arrow_udf
from spokeline.llm import arrays
from spokeline.llm.columns import to_utf8_bytes

_DIMENSIONS = 128
_TERM_DTYPE = np.dtype("<i2")
_SUM_DTYPE = np.dtype("<i4")
_PARAGRAPH_BATCH_SIZE = 4096

EMPTY_FINGERPRINT = bytes(_DIMENSIONS * _SUM_DTYPE.itemsize)


def fingerprint(text: str | Column) -> Column:
    """Compute a text's binary fingerprint: all zeros if the text is null or has no paragraphs."""
    return make_arrow_udf(_compute_fingerprints, "BINARY")(to_utf8_bytes(text))


def update_fingerprint(
    old: str | Column, inserted: str | Column, deleted: str | Column
) -> Column:
    """Update a fingerprint incrementally from the fingerprints of inserted and deleted paragraphs.

    A null fingerprint is treated as ``EMPTY_FINGERPRINT``, here and in ``fingerprint_similarity``.
    """
    return make_arrow_udf(_update_fingerprints, "BINARY")(
        *map(_fingerprint_or_empty, (old, inserted, deleted))
    )


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1; exactly 1 if they are equal.

    Estimates the cosine similarity of the paragraph counts, with a standard error of at most 0.09.
    """
    return make_arrow_udf(_compute_similarities, "DOUBLE")(
        _fingerprint_or_empty(left), _fingerprint_or_empty(right)
    )


def _fingerprint_or_empty(fingerprints: str | Column) -> Column:
    return coalesce(fingerprints, lit(EMPTY_FINGERPRINT))


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    return _to_binary(_sum_paragraph_hashes(texts))


def _update_fingerprints(
    old: pa.Array, inserted: pa.Array, deleted: pa.Array
) -> pa.Array:
    return _to_binary(_to_vectors(old) + _to_vectors(inserted) - _to_vectors(deleted))


def _compute_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    left_vectors, right_vectors = (
        _to_vectors(side).astype(np.float64) for side in (left, right)
    )
    norms = np.linalg.norm(left_vectors, axis=1) * np.linalg.norm(right_vectors, axis=1)
    cosines = np.einsum("ij,ij->i", left_vectors, right_vectors) / np.maximum(norms, 1)
    return pa.array(
        np.where((left_vectors == right_vectors).all(axis=1), 1.0, cosines.clip(0, 1))
    )


def _sum_paragraph_hashes(texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(texts), _DIMENSIONS), _SUM_DTYPE)
    for total, text in zip(sums, texts.to_pylist()):
        counts = Counter(filter(None, text.split(b"\n")))
        paragraphs = list(counts)
        frequencies = np.fromiter(counts.values(), _SUM_DTYPE)
        for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
            batch_slice = slice(start, start + _PARAGRAPH_BATCH_SIZE)
            total += frequencies[batch_slice] @ _hash_paragraphs(
                paragraphs[batch_slice]
            )
    return sums


def _hash_paragraphs(paragraphs: list[bytes]) -> np.ndarray:
    digests = (
        hashlib.shake_128(text).digest(_DIMENSIONS * _TERM_DTYPE.itemsize)
        for text in paragraphs
    )
    return np.frombuffer(b"".join(digests), _TERM_DTYPE).reshape(-1, _DIMENSIONS)


def _to_vectors(fingerprints: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(fingerprints)
    if (np.diff(offsets) != len(EMPTY_FINGERPRINT)).any():
        raise ValueError(f"a fingerprint has {len(EMPTY_FINGERPRINT)} bytes")
    return data.view(_SUM_DTYPE).reshape(-1, _DIMENSIONS)


def _to_binary(vectors: np.ndarray) -> pa.Array:
    offsets = np.arange(len(vectors) + 1) * len(EMPTY_FINGERPRINT)
    return arrays.to_binary_array(vectors.ravel().view(np.uint8), offsets)
