"""Tests for Python worker memory usage during and after processing. All input is synthetic."""

import mmap
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from spokeline.executors import make_arrow_udf, map_batches
from spokeline.llm import arrays, bpe, language_references
from spokeline.llm.bwt import merge_transforms, transform_shards
from spokeline.llm.quality import QualityRules
from spokeline.llm.vocabularies import vocabulary_path
from tests.llm.support import generate_prose

MB = 1 << 20


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("as_column", [True, False])
def test_worker_releases_freed_memory_between_batches(spark, set_conf, as_column):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    set_conf("spark.sql.execution.arrow.maxBytesPerBatch", "1")

    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    def allocate_memory(ids):
        initial_rss = get_rss_bytes()
        buffers = [pa.repeat(1, MB // 8) for _ in range(100)]
        return pa.array(
            [[initial_rss, get_rss_bytes(), sum(buffer.nbytes for buffer in buffers)]]
        )

    def allocate_per_batch(batches):
        return ({"sizes": allocate_memory(batch["id"])} for batch in batches)

    df = spark.range(2, numPartitions=1)
    if as_column:
        sizes_df = df.select(make_arrow_udf(allocate_memory, "ARRAY<LONG>")("id"))
    else:
        sizes_df = map_batches(df, allocate_per_batch, "sizes ARRAY<LONG>")

    (_, peak_rss, allocated_bytes), (rss_after_batch, _, _) = (
        row[0] for row in sizes_df.collect()
    )
    assert peak_rss - rss_after_batch > 0.75 * allocated_bytes


def test_bwt_merge_keeps_one_stride_of_jump_tables_in_memory():
    n_copies, length = 500, 300
    copies = np.tile(
        np.frombuffer(generate_prose(80, 0).encode()[:length], np.uint8), n_copies
    )
    shards = transform_shards(
        copies, np.arange(n_copies + 1) * length, np.array([0, 200, 500])
    )

    merged, peak_bytes = measure_peak_memory(merge_transforms, shards, 200)

    assert (merged.common_prefix == 200).sum() == (n_copies - 1) * (length - 199)
    assert peak_bytes < 130 * len(shards.symbols)


def test_bpe_decode_peak_memory_is_under_four_bytes_per_token():
    vocab_path = vocabulary_path("byte_bpe_50k.tiktoken")
    texts = [generate_prose(1000, 0), ""]
    ids = bpe._encode_texts(pa.array(texts), vocab_path, bpe.SPLIT_PATTERN)
    repeated_ids = pa.concat_arrays([ids] * 2000)

    decoded, peak_bytes = measure_peak_memory(
        bpe._decode_id_lists, repeated_ids, vocab_path
    )

    assert decoded.to_pylist() == [text.encode() for text in texts] * 2000
    assert peak_bytes < 4 * len(repeated_ids.flatten())


def test_word_counts_are_emitted_per_batch():
    batches = iter(
        [
            pa.record_batch({"lang": ["en"], "text": [generate_prose(n, n)]})
            for n in (60, 70)
        ]
    )

    batch_counts = language_references._count_features(
        batches, QualityRules().passes_base
    )

    n_words = [
        pc.sum(counts["n"].filter(counts["term"].is_valid())).as_py()
        for counts in batch_counts
    ]
    assert n_words == [60, 70]
