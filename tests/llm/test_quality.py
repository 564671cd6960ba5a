import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from spokeline.llm.language_references import learn_references
from spokeline.llm.quality import (
    BASE_COUNT_COLUMNS,
    QualityRules,
    assess_quality,
    jensen_shannon_distance,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def to_caseless_script(text, first_letter):
    """Simulate another language by mapping a-z to the code points starting at ``first_letter``."""
    return text.lower().translate(
        {ord("a") + n: ord(first_letter) + n for n in range(26)}
    )


def test_base_counts_and_verdicts_without_language_references(spark):
    fragments = ["a", "b", "é", "#", "<", " ", " ", " ", "\n", "\r\n", "\xa0", "\x1c"]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "".join(random.Random(seed).choices(fragments, k=2 * seed))
            for seed in range(200)
        ],
        *[generate_prose(n_words, 0) for n_words in (49, 50, 50, 120_000)],
    ]
    quality_df = assess_quality(
        documents(spark, enumerate(texts)).coalesce(1), references=[]
    )
    expected_counts = [reference_counts(text) for text in texts]
    assert_same_rows(
        quality_df.select(
            "doc_id", *BASE_COUNT_COLUMNS, "base_failed", "kept", "char_distance"
        ),
        [(n, *row, not row[-1], None) for n, row in enumerate(expected_counts)],
    )


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_histograms():
    distances = jensen_shannon_distance(np.array([[7, 0], [0, 3], [2, 2]]), [1.0, 0.0])
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_rejects_texts_matching_no_language_reference(spark):
    def to_synthetic_language(text):
        return text.translate(str.maketrans("aeiot", "éàxyz"))

    clean_rows = [(generate_prose(50 + 20 * seed, seed), "en") for seed in range(30)]
    clean_rows += [
        (to_synthetic_language(generate_prose(300, seed)), None) for seed in range(10)
    ]
    clean_rows += [
        (to_synthetic_language(generate_prose(400, 40)), "en"),
        (generate_prose(400, 41), "rare"),
    ]
    clean_rows += [
        (f"{generate_prose(50, 42)} Call 5550100 or 5550199 from 0900 to 1730.", "en")
    ]
    # Synthetic, deliberately corrupted texts.
    words = generate_prose(600, 50).split()
    corrupted_texts = [
        " ".join(words).upper(),
        " | ".join(dict.fromkeys(words)),
        "### ".join(words),
        " ".join(word for word in words if len(word) > 5),
        " ".join(map(str, range(1000, 1060))),
    ]
    rows = [
        (n, *row)
        for n, row in enumerate(
            [*clean_rows, *[(text, "en") for text in corrupted_texts]]
        )
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "n_words", "term"
    ).coalesce(2)

    results = sorted(assess_quality(docs).collect())

    assert not any(row.base_failed for row in results)
    assert [row.kept for row in results] == [True] * len(clean_rows) + [False] * len(
        corrupted_texts
    )
    assert [row.nearest_lang for row in results[40:42]] == ["", "en"]
    assert {row.term for row in results} == {"clash"}


def test_learns_reference_for_rare_language_in_large_corpus(spark):
    rare_texts = [
        to_caseless_script(generate_prose(300, seed), "가") for seed in range(5)
    ]
    # Synthetic, deliberately corrupted text.
    rare_texts.append("### ".join(rare_texts[0].split()))
    rows = [(n, text, "ko") for n, text in enumerate(rare_texts)]
    rows += [(n, generate_prose(50, n), "en") for n in range(6, 14_000)]

    results = sorted(
        assess_quality(documents(spark, rows)).filter("lang = 'ko'").collect()
    )

    assert [row.kept for row in results] == [True] * 5 + [False]
    assert {row.nearest_lang for row in results} == {"ko"}


def test_falls_back_to_base_rules_for_language_without_reference(spark):
    rare_text = to_caseless_script(generate_prose(300, 0), "क")
    rows = [(n, generate_prose(20_000, n), "en") for n in range(6)]
    rows += [(6, rare_text, "hi"), (7, rare_text[:100], "hi"), (8, rare_text, "en")]
    docs = documents(spark, rows).coalesce(1)
    references = learn_references(docs, QualityRules().passes_base)

    def collect_kept_flags(docs):
        return [
            row.kept
            for row in sorted(assess_quality(docs, references=references).collect())
        ]

    assert collect_kept_flags(docs) == [True] * 7 + [False] * 2
    assert collect_kept_flags(docs.drop("lang")) == [True] * 6 + [False] * 3


def test_rejects_texts_without_common_words_at_or_above_min_length(spark):
    def downsample_short_words(text):
        return " ".join(
            word for n, word in enumerate(text.split()) if len(word) > 5 or n % 3 == 0
        )

    # Synthetic keyword lists.
    keywords = [word for word in generate_prose(600, 100).split() if len(word) > 5]
    keyword_rows = [
        (n_words, " ".join(keywords[:n_words]), "en") for n_words in (79, 80, 100, 130)
    ]
    clean_rows = [
        (1000 + seed, downsample_short_words(generate_prose(120 + seed, seed)), "en")
        for seed in range(60)
    ]
    references = learn_references(
        documents(spark, clean_rows).coalesce(1), QualityRules().passes_base
    )
    assert not {word.lower().strip(".") for word in keywords[:130]} & {
        *references[0].common_words
    }

    docs = documents(spark, keyword_rows + clean_rows).coalesce(1)
    results = sorted(assess_quality(docs, references=references).collect())

    assert not any(row.base_failed for row in results)
    assert [row.doc_id for row in results if not row.kept] == [80, 100, 130]
