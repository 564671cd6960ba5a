"""Tokenize texts within a task, using a cache to avoid re-encoding repeated words."""

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokeline.llm import arrays
from spokeline.llm.vocabularies import (
    JsonTokenizer,
    split_at_boundaries,
    load_tokenizer,
    find_safe_boundaries,
)

_MEMORY_WORDS = 1 << 20
_CACHE_BYTES = 1 << 25
_ENCODE_BYTES = 1 << 16


class TextEncoder:
    """Tokenizer wrapper that caches recent words. Its output matches tokenizing whole texts."""

    def __init__(self, vocabulary: str):
        self._tokenizer = load_tokenizer(vocabulary)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        data, offsets = arrays.flatten_bytes(texts)
        # Only these tokenizers encode a word the same way at the start of a text and mid-text.
        can_split_words = (
            isinstance(self._tokenizer, JsonTokenizer) and self._tokenizer.can_cut
        )
        split_points = (
            find_safe_boundaries(data, offsets) if can_split_words else offsets[:0]
        )
        word_offsets, text_offsets = split_at_boundaries(offsets, split_points)
        ids, id_offsets = arrays.flatten_lists(
            self._look_up(arrays.to_binary_array(data, word_offsets))
        )
        return ids, id_offsets[text_offsets]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices)
        if len(self._words) > _MEMORY_WORDS or self._words.nbytes > _CACHE_BYTES:
            self._words, self._ids = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices)

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return each word's cache index."""
        # This argument order builds the hash table from the batch's words, not the whole cache.
        batch_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        batch_slices = arrays.balanced_slices(
            arrays.flatten_bytes(new_words)[1], _ENCODE_BYTES
        )
        new_ids = [
            self._encode_words(new_words[batch_slice]) for batch_slice in batch_slices
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return cache_indices

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded = self._tokenizer.encode(words.view(pa.string()).to_pylist())
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return arrays.to_list_array(
            ids, arrays.lengths_to_offsets(list(map(len, encoded)))
        )


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """Return the encoder for a vocabulary file, cached per process."""
    return TextEncoder(vocabulary)
