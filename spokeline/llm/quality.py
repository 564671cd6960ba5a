"""Document quality filters: minimum length, repetition ratio and similarity to natural language.

The language filter compares a document's character-class and common-word histograms with each
language reference using Jensen-Shannon distance. A match with any language passes, so a wrong or
missing language label never causes a document to be dropped. Documents whose own language has no
reference skip this filter.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from spokeline.executors import make_arrow_udf
from spokeline.llm.columns import to_valid_text, with_struct_fields
from spokeline.llm.language_references import LanguageReference, learn_references
from spokeline.llm.text_statistics import (
    CHARACTER_CLASSES,
    TextBatch,
    normalize_counts,
    iter_text_batches,
)

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
QUALITY_COLUMNS = {
    **dict.fromkeys(BASE_COUNT_COLUMNS, "LONG"),
    "base_failed": "BOOLEAN",
    "kept": "BOOLEAN",
    "nearest_lang": "STRING",
    "char_distance": "DOUBLE",
    "word_distance": "DOUBLE",
}


@dataclass(frozen=True)
class DistanceLimit:
    """Threshold, from 0 to 1, on the distance between a histogram and its reference.

    Histograms with fewer than ``min_length`` observations always pass. For the rest, the threshold
    is relaxed by ``noise_allowance`` times the divergence expected from sampling noise.
    """

    max_distance: float
    min_length: int
    noise_allowance: float

    def allows(self, counts: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return a mask of the rows of ``counts`` that pass the distance check."""
        sample_sizes = counts.sum(axis=1)
        sampling_noise = (counts.shape[1] - 1) / (
            8 * np.log(2) * np.maximum(sample_sizes, 1)
        )
        thresholds = np.sqrt(
            self.max_distance**2 + self.noise_allowance * sampling_noise
        )
        return (sample_sizes < self.min_length) | (distances <= thresholds)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for the character and word histogram distances.

    Numbers are normal in any language, so digits making up at most ``free_digit_share`` of a text
    are excluded from its histogram.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    free_digit_share: float = 0.2
    characters: DistanceLimit = DistanceLimit(
        max_distance=0.16, min_length=200, noise_allowance=2
    )
    words: DistanceLimit = DistanceLimit(
        max_distance=0.30, min_length=80, noise_allowance=2
    )

    def passes_base(self, batch: TextBatch) -> np.ndarray:
        """Return a mask of the texts that pass the word count and repetition checks."""
        is_repetitive = (
            100 * batch.n_repeat_words > self.max_repeat_percent * batch.n_words
        )
        return (batch.n_words >= self.min_words) & ~is_repetitive

    def class_counts(self, batch: TextBatch) -> np.ndarray:
        """Return each text's character-class histogram, minus the digit allowance."""
        is_digit = np.array(CHARACTER_CLASSES) == "digit"
        digit_allowance = self.free_digit_share * batch.class_counts.sum(
            axis=1, keepdims=True
        )
        return (batch.class_counts - is_digit * digit_allowance).clip(0)


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageReference] | None = None,
) -> DataFrame:
    """Add ``QUALITY_COLUMNS`` to every document. Null text has no words and is rejected.

    If ``references`` is omitted, they are learned per ``lang`` from the documents that pass the
    base rules. Only the base rules apply to a document whose ``lang`` has no reference. Distances
    are measured to the nearest reference, and are null if there are no references.
    """
    if references is None:
        references = learn_references(docs, rules.passes_base)
    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in QUALITY_COLUMNS.items()
    )
    assess_udf = make_arrow_udf(
        partial(_assess, rules=rules, references=references), result_schema
    )
    return with_struct_fields(
        docs, assess_udf(to_valid_text("text"), _has_reference(docs, references))
    )


def jensen_shannon_distance(
    counts: np.ndarray, reference: Sequence[float]
) -> np.ndarray:
    """Return each row's base-2 Jensen-Shannon distance (0 to 1) to the reference distribution."""
    probs = normalize_counts(counts)
    reference = np.asarray(reference)
    divergence = (
        _entropy((probs + reference) / 2) - (_entropy(probs) + _entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _pool_common_words(histograms: np.ndarray) -> np.ndarray:
    """Collapse word histograms into two bins: common words and all other words."""
    return np.stack([histograms[..., :-1].sum(axis=-1), histograms[..., -1]], axis=-1)


def _has_reference(docs: DataFrame, references: Sequence[LanguageReference]) -> Column:
    """Check for a reference matching ``lang``, or for any reference if that column is missing."""
    if "lang" not in map(str.lower, docs.columns):
        return lit(bool(references))
    return to_valid_text("lang").isin([reference.lang for reference in references])


def _assess(
    texts: pa.Array,
    has_reference: pa.Array,
    rules: QualityRules,
    references: Sequence[LanguageReference],
) -> pa.Array:
    is_exempt = ~has_reference.to_numpy(zero_copy_only=False)
    results, start = [], 0
    for batch in iter_text_batches(texts):
        passes_base = rules.passes_base(batch)
        passes_language, nearest = _find_nearest_language(batch, rules, references)
        passes_language |= is_exempt[start : start + len(passes_language)]
        start += len(passes_language)
        counts = {name: getattr(batch, name) for name in BASE_COUNT_COLUMNS}
        columns = {
            **counts,
            "base_failed": ~passes_base,
            "kept": passes_base & passes_language,
            **nearest,
        }
        results.append(pa.record_batch(columns).to_struct_array())
    return pa.concat_arrays(results)


def _find_nearest_language(
    batch: TextBatch, rules: QualityRules, references: Sequence[LanguageReference]
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return a mask of the texts that match any language, and the nearest-language columns."""
    n_texts = len(batch.texts)
    class_counts = rules.class_counts(batch)
    passes_language = np.zeros(n_texts, bool)
    nearest_langs = np.full(n_texts, None)
    distances = np.full((2, n_texts), np.inf)
    for reference in references:
        word_counts = batch.term_counts(reference.common_words)
        char_dist = jensen_shannon_distance(class_counts, reference.class_shares)
        word_dist = jensen_shannon_distance(word_counts, reference.word_shares)
        passes_chars = rules.characters.allows(class_counts, char_dist)
        # Two bins have less sampling noise, so they detect a lack of common words even in short texts.
        pooled_counts = _pool_common_words(word_counts)
        pooled_dist = jensen_shannon_distance(
            pooled_counts, _pool_common_words(np.array(reference.word_shares))
        )
        passes_pooled = rules.words.allows(pooled_counts, pooled_dist)
        passes_language |= (
            passes_chars & passes_pooled & rules.words.allows(word_counts, word_dist)
        )

        is_nearer = (char_dist + word_dist < distances.sum(axis=0)) & (
            batch.n_words > 0
        )
        nearest_langs[is_nearer] = reference.lang
        distances[:, is_nearer] = char_dist[is_nearer], word_dist[is_nearer]
    is_unknown = np.isinf(distances[0])
    return passes_language, {
        "nearest_lang": pa.array(nearest_langs, pa.string()),
        "char_distance": pa.array(distances[0], mask=is_unknown),
        "word_distance": pa.array(distances[1], mask=is_unknown),
    }
