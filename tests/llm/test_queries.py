"""Tests for the named queries and the corpus pipeline, run against stored tables."""

import hashlib
import html
import re
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from spokeline.llm import queries
from spokeline.llm.vocabularies import vocabulary_path
from spokeline.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, assert_same_rows, collect_sorted_rows


def read_table_rows(data_dir, table, *columns):
    return collect_sorted_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.token_file_round_trip,
        queries.repeated_passages,
        queries.warc_round_trip,
        queries.page_texts,
        queries.token_counts,
        queries.near_duplicates,
        queries.quality_verdicts,
        queries.bpe_round_trip,
        corpus_pipeline.run,
    ],
)
def test_returns_empty_result_for_empty_tables(spark, tmp_path, query):
    pq.write_table(
        make_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(make_arrow_table([], PAGES_SCHEMA), tmp_path / "pages.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_token_file_round_trip_matches_reference_tokenizer(spark, data_dir):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    expected, start = [], 0
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_same_rows(queries.token_file_round_trip(spark, data_dir), expected)


def test_page_texts_extracts_article_content(spark, data_dir):
    expected = []
    for page_id, url, page_html in read_table_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = "".join(
            re.findall("<article>(.*)</article>", page_html or "", re.DOTALL)
        )
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("<h1>|<p>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir), expected)


def test_quality_verdicts_match_held_out_labels(spark, data_dir):
    quality_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    predictions = dict(collect_sorted_rows(quality_df.select("doc_id", "kept")))
    labels = read_table_rows(data_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, predictions[doc_id])
        for doc_id, label in labels
        if doc_id in predictions
    )
    assert confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_each_pipeline_stage_produces_expected_output(spark):
    passage = generate_prose(70, 0)
    original = generate_prose(2000, 1)
    clean_texts = {n: generate_prose(150, n) for n in range(10, 40)}
    rows = [(n, text, "en", "abc"[n % 3]) for n, text in clean_texts.items()]
    rows += [
        (1, original, "en", "a"),
        (1, original, "en", "a"),
        (2, f"{original} More.", None, None),
        (3, f"{generate_prose(60, 3)} {passage}", "en", "a"),
        (4, f"{passage} {generate_prose(60, 4)}", "en", "a"),
        # Synthetic, deliberately corrupted text.
        (5, "$$$ ".join(generate_prose(200, 5).split()), "en", "a"),
        *[(None, text, None, None) for text in EDGE_CASE_TEXTS],
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "ids").coalesce(2)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        docs = materialize(stage(spark, docs, ""))
        results.append(docs.collect())
    filtered, deduplicated, trimmed, mixed, encoded = results

    assert sorted(row.doc_id for row in filtered) == [1, 1, 2, 3, 4, *clean_texts]
    assert sorted(row.doc_id for row in deduplicated) == [1, 3, 4, *clean_texts]
    unique_parts = {
        1: original,
        3: f"{generate_prose(60, 3)} ",
        4: f" {generate_prose(60, 4)}",
    }
    assert {row.doc_id: row.text for row in trimmed} == {**clean_texts, **unique_parts}
    assert all(row.n_chars == len(row.text) for row in trimmed + mixed)
    word_counts = [
        sum(len(row.text.split()) for row in mixed if row.source == name)
        for name in "abc"
    ]
    assert [8 * count / sum(word_counts) for count in word_counts] == pytest.approx(
        [5, 2, 1], rel=0.01
    )
    digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    ]
    assert sorted((row.doc_id, row.decoded_sha256) for row in encoded) == sorted(
        digests
    )


@pytest.mark.parametrize(
    ("stage", "doc_ids"),
    [
        (corpus_pipeline.keep_good_documents, []),
        (corpus_pipeline.keep_one_per_group, [1]),
        (corpus_pipeline.cut_repeated_passages, [None, None, 1, 2]),
        (corpus_pipeline.mix_sources, []),
        (corpus_pipeline.encode_documents, [None, None, 1, 2]),
    ],
)
def test_each_pipeline_stage_handles_null_and_blank_text(spark, stage, doc_ids):
    docs = documents(
        spark, [(None, None), (None, None), (1, ""), (2, " \n", "en", "a")]
    )
    result_df = stage(
        spark, with_conflicting_columns(docs, "size", "KEPT", "decoded").coalesce(1), ""
    )
    assert collect_sorted_rows(result_df.select("doc_id")) == [
        (doc_id,) for doc_id in doc_ids
    ]
