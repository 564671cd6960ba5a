"""Tests for token counts and byte-level BPE against the reference tokenizer libraries."""

import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spokeline.llm import bpe, token_ids
from spokeline.llm.bpe import (
    SPLIT_PATTERN,
    bpe_decode,
    bpe_encode,
    bpe_encode_and_decode,
    load_ranks,
    merge_pairs,
)
from spokeline.llm.token_counts import token_count
from spokeline.llm.vocabularies import load_tokenizer, vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows

_TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\t\xa0 \x85▁aé漢7.'",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_prose(20_000, 0),
    *[
        "".join(random.Random(seed).choices(_TEXT_FRAGMENTS, k=seed % 40))
        for seed in range(600)
    ],
]


def reference_token_ids(name):
    """Return the reference library's token IDs for each text, encoded without chunking."""
    path = vocabulary_path(name)
    texts = [text or "" for text in TEXTS]
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode(
            texts, num_threads=1
        )
    if name.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ranks = load_ranks(path)
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize(
    ("name", "can_cut"),
    [
        ("piece_bpe_32k.model", True),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_chunking_preserves_token_counts(spark, name, can_cut):
    path = vocabulary_path(name)
    docs = documents(spark, enumerate(TEXTS)).coalesce(1)
    finely_chunked_count = token_count("text", path, piece_bytes=1, batch_bytes=500)
    counts_df = docs.select(
        "doc_id", token_count("text", path), finely_chunked_count.alias("finest")
    )
    assert load_tokenizer(path).can_cut == can_cut
    assert_same_rows(
        counts_df,
        [(n, len(ids), len(ids)) for n, ids in enumerate(reference_token_ids(name))],
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(token_ids, "_MEMORY_WORDS", 300)
    encoder = token_ids.TextEncoder(vocabulary_path(name))
    actual = []
    for batch_start in range(0, len(TEXTS), 50):
        ids, offsets = encoder.encode(
            pa.array([text or "" for text in TEXTS[batch_start : batch_start + 50]])
        )
        actual += [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == reference_token_ids(name)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_bpe_matches_tiktoken_and_round_trips(spark, name):
    path = vocabulary_path(name)
    docs = documents(spark, enumerate(TEXTS)).coalesce(1)
    ids = bpe_encode("text", path)
    expected = [
        (n, ids, (TEXTS[n] or "").encode())
        for n, ids in enumerate(reference_token_ids(name))
    ]
    assert_same_rows(docs.select("doc_id", ids, bpe_decode(ids, path)), expected)
    assert_same_rows(
        docs.select("doc_id", bpe_encode_and_decode("text", path)),
        [
            (n, (ids, struct.pack(f"<{len(ids)}I", *ids), text))
            for n, ids, text in expected
        ],
    )


def test_batching_regex_matches_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_MATCHES_AT_ONCE", 7)
    name = "byte_bpe_50k.tiktoken"
    texts = pa.array([text or "" for text in TEXTS])
    ids = bpe._encode_texts(texts, vocabulary_path(name), SPLIT_PATTERN)
    assert ids.to_pylist() == reference_token_ids(name)


@settings(deadline=None, database=None)
@given(
    st.text("ab", min_size=6, max_size=40),
    st.lists(st.text("ab", min_size=2, max_size=5)),
)
def test_merges_leftmost_lowest_rank_pair_first(text, tokens):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])}
    parts = [letter.encode() for letter in text]
    while pairs := [
        (ranks[left + right], i)
        for i, (left, right) in enumerate(zip(parts, parts[1:]))
        if left + right in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert merge_pairs(text.encode(), ranks) == [ranks[part] for part in parts]


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_id(spark):
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    df = spark.range(1, numPartitions=1)
    assert df.select(bpe_decode(lit(None).cast("array<int>"), path)).first()[0] == b""
    with pytest.raises(Exception, match="99999"):
        df.select(bpe_decode(lit([99999]), path)).collect()
