"""Vectorized word and character statistics for batches of texts."""

import string
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokeline.llm import arrays

CHARACTER_CLASSES = tuple(
    "lower upper caseless digit space punctuation symbol other".split()
)
# Characters typical of markup and spam, counted as symbols regardless of Unicode category.
SYMBOLS = "#*$%&|<>"

# Maps a Unicode general category, or its first letter, to a character class.
_CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "Lt": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "Z": "space",
    "P": "punctuation",
    "S": "symbol",
}
# Sentence punctuation and quotation marks to strip from both ends of a word.
_WORD_STRIP_CHARS = ".,;:!?()\"'¿¡«»„“”‘’…"
_BATCH_BYTES = 1 << 19


class TextBatch:
    """A batch of non-null texts. Each statistic is an array with one entry per text."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        words = tokens.flatten().filter(is_word).dictionary_encode()
        self._spellings = words.dictionary
        self._word_spelling = words.indices.to_numpy().astype(np.int64)
        self._word_text = tokens.value_parent_indices().filter(is_word).to_numpy()

    @cached_property
    def n_words(self) -> np.ndarray:
        """Number of words."""
        return self._per_text(None)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Total length of all words, in code points."""
        return self._per_text(
            pc.utf8_length(self._spellings).to_numpy()[self._word_spelling]
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of characters that are in ``SYMBOLS``."""
        data, offsets = arrays.flatten_bytes(self.texts)
        is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
        return np.diff(np.flatnonzero(is_symbol.take(data)).searchsorted(offsets))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        texts = self.texts.cast(pa.binary()).to_pylist()
        non_blank_lines = (
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        )
        return np.array(
            [len(lines) - len(set(lines)) for lines in non_blank_lines], np.int64
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a word trigram that occurs more than once in the text."""
        word_ids = self._word_spelling
        text_ids = self._word_text
        base = len(self._spellings)
        starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
        bigrams = _factorize(
            (text_ids[starts] * base + word_ids[starts]) * base + word_ids[starts + 1]
        )
        trigrams = _factorize(bigrams * base + word_ids[starts + 2])
        repeated = starts[np.bincount(trigrams)[trigrams] > 1]
        is_covered = np.zeros(len(word_ids), bool)
        is_covered[repeated] = is_covered[repeated + 1] = is_covered[repeated + 2] = (
            True
        )
        return self._per_text(is_covered)

    @cached_property
    def class_counts(self) -> np.ndarray:
        """Histogram over ``CHARACTER_CLASSES``, with one row per text."""
        counts = np.zeros((len(self.texts), len(CHARACTER_CLASSES)), np.int64)
        for row, text in enumerate(self.texts.to_pylist()):
            classes = _build_char_class_lookup().take(
                np.frombuffer(text.encode("utf-32-le"), "<i4")
            )
            counts[row] = np.bincount(classes, minlength=len(CHARACTER_CLASSES))
        return counts

    @cached_property
    def terms(self) -> pa.DictionaryArray:
        """Normalized form of each distinct word: lowercased, without surrounding punctuation."""
        return pc.utf8_lower(
            pc.utf8_trim(self._spellings, _WORD_STRIP_CHARS)
        ).dictionary_encode()

    def term_totals(self, text_mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Return the terms in the texts selected by ``text_mask`` and their total counts."""
        term_ids = self.terms.indices.to_numpy()[self._word_spelling]
        counts = np.bincount(term_ids[text_mask[self._word_text]])
        present_ids = np.flatnonzero(counts)
        return self.terms.dictionary.take(present_ids), counts[present_ids]

    def term_counts(self, terms: list[str]) -> np.ndarray:
        """Return a document-term matrix for ``terms``, with a final column for all other words."""
        n_bins = len(terms) + 1
        bins = pc.index_in(self.terms.dictionary, pa.array(terms, pa.string()))
        word_to_bin = bins.fill_null(len(terms)).take(self.terms.indices).to_numpy()
        flat_indices = self._word_text * n_bins + word_to_bin[self._word_spelling]
        return np.bincount(flat_indices, minlength=len(self.texts) * n_bins).reshape(
            -1, n_bins
        )

    def _per_text(self, word_values: np.ndarray | None) -> np.ndarray:
        return np.bincount(self._word_text, word_values, len(self.texts)).astype(
            np.int64
        )


def iter_text_batches(texts: pa.Array) -> Iterator[TextBatch]:
    """Yield the texts in batches small enough for their word tables to fit in the CPU cache."""
    for row_slice in arrays.balanced_slices(
        arrays.flatten_bytes(texts)[1], _BATCH_BYTES
    ):
        yield TextBatch(texts[row_slice])


def normalize_counts(counts: np.ndarray | list[float]) -> np.ndarray:
    """Normalize counts to sum to 1 along the last axis. All-zero rows remain zero."""
    return np.asarray(counts) / np.maximum(np.sum(counts, axis=-1, keepdims=True), 1)


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as dense integer codes, one per distinct key."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


@cache
def _build_char_class_lookup() -> np.ndarray:
    @cache
    def get_class_index(category: str) -> int:
        name = _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY.get(
            category[0], "other"
        )
        return CHARACTER_CLASSES.index(name)

    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter(map(get_class_index, categories), np.uint8)
    classes[list(string.whitespace.encode())] = CHARACTER_CLASSES.index("space")
    classes[list(SYMBOLS.encode())] = CHARACTER_CLASSES.index("symbol")
    return classes
