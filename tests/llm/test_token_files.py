from itertools import accumulate

import numpy as np
import pytest
import tokenizers

from spokeline.llm.rans import (
    CorruptDataError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from spokeline.llm.token_files import (
    TokenFileSettings,
    read_token_files,
    write_token_files,
)
from spokeline.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def encode_token_ids(ids):
    table = FrequencyTable.of(np.bincount(ids))
    return encode_block(ids, table), FrequencyTable.from_bytes(table.to_bytes())


@pytest.mark.parametrize("n_tokens", [1, 2, 255, 257, 70_001, 600_000])
@pytest.mark.parametrize("n_ids", [1, 2, 70_000])
def test_block_encoding_round_trips(n_tokens, n_ids):
    ids = np.random.default_rng(n_tokens).zipf(1.2, n_tokens) % n_ids
    block, table = encode_token_ids(ids)
    assert np.array_equal(decode_block(block, n_tokens, table), ids)


def test_block_size_is_near_entropy_and_segments_decode_independently():
    ids = np.random.default_rng(0).zipf(1.2, 800_000) % 50_000
    block, table = encode_token_ids(ids)
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert len(block) < 1.05 * entropy_bytes

    # Deliberately corrupt the last segment by zeroing eight bytes.
    corrupted_block = block[:-4000] + bytes(8) + block[-3992:]
    middle_ids = decode_block(corrupted_block, len(ids), table, range(300_000, 700_000))
    assert np.array_equal(middle_ids, ids[300_000:700_000])
    with pytest.raises(CorruptDataError):
        decode_block(corrupted_block, len(ids), table)


def test_token_files_round_trip_in_doc_id_order_and_detect_corruption(
    spark, tmp_path, many_tasks
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(9000, 0),
        *[generate_prose(30, seed) for seed in range(40)],
    ]
    rows = [*zip(range(100, -200, -3), texts), (7, "tie"), (7, "tie"), (None, "no id")]
    output_dir = tmp_path / "token files"
    vocab_path = vocabulary_path("byte_bpe_50k.json")
    docs = with_conflicting_columns(documents(spark, rows), "start", "ids")
    settings = TokenFileSettings(block_tokens=300, stripe_blocks=2)

    manifest = write_token_files(docs, str(output_dir), vocab_path, settings).collect()
    # Simulate a partial file left behind by a lost executor.
    (output_dir / "part-000000-lost.rans").write_bytes(b"RANSTOK1 cut off")
    actual = collect_sorted_rows(
        read_token_files(spark, str(output_dir)).select("start", "doc_id", "ids")
    )

    tokenizer = tokenizers.Tokenizer.from_file(vocab_path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 0]) for doc_id, text in rows
    ]
    assert sorted(map(repr, expected)) == sorted(repr(row[1:]) for row in actual)
    assert [doc_id for _, doc_id, _ in actual] == [
        *sorted(row[0] for row in rows[:-1]),
        None,
    ]
    assert [row[0] for row in actual] == [
        0,
        *accumulate(len(row[2]) for row in actual[:-1]),
    ]
    table_locations = {(block.file, block.table_offset) for block in manifest}
    assert (
        1
        < len({block.file for block in manifest})
        < len(table_locations)
        < len(manifest)
    )

    filtered_df = read_token_files(spark, str(output_dir), range(-10, 8)).select(
        "start", "doc_id", "ids"
    )
    assert collect_sorted_rows(filtered_df) == [
        row for row in actual if row[1] in range(-10, 8)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), vocab_path)

    file = output_dir / manifest[0].file
    file.write_bytes(file.read_bytes()[:-9] + b"corrupted")
    with pytest.raises(Exception, match=f"{file.name}: the frame at byte"):
        read_token_files(spark, str(output_dir)).collect()
