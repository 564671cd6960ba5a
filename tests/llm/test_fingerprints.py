import hashlib
import struct

import pytest

from spokeline.llm.fingerprints import (
    EMPTY_FINGERPRINT,
    update_fingerprint,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose
from tests.support import make_dataframe

PARAGRAPHS = [generate_prose(12, seed) for seed in range(40)]


def reference_fingerprint(text):
    sums = [0] * 128
    for paragraph in filter(None, (text or "").encode().split(b"\n")):
        terms = struct.unpack("<128h", hashlib.shake_128(paragraph).digest(256))
        sums = [(total + term) % 2**32 for total, term in zip(sums, terms)]
    return struct.pack("<128I", *sums)


def test_fingerprint_is_sum_of_paragraph_hashes(spark):
    long_text = "\n".join(map(str, range(5000)))
    texts = [*EDGE_CASE_TEXTS, "a\nb", "b\n\na\n", "a\nb\nb", long_text]
    df = make_dataframe(spark, [(text,) for text in texts], "text STRING")
    fingerprints = dict(df.select("text", fingerprint("text")).collect())

    assert fingerprints == {text: reference_fingerprint(text) for text in texts}
    assert fingerprints["a\nb"] == fingerprints["b\n\na\n"] != fingerprints["a\nb\nb"]
    assert fingerprints[None] == fingerprints[""] == EMPTY_FINGERPRINT
    assert (
        make_dataframe(spark, [], "text STRING").select(fingerprint("text")).collect()
        == []
    )


def test_incremental_update_matches_full_recompute(spark):
    # 300,000 identical paragraphs make most sums overflow and wrap around.
    edits = [
        ("a\nb\nc", "d\na", "b", "a\na\nc\nd"),
        (None, "a", None, "a"),
        ("a\n" * 300_000, "b", "a\n" * 299_999, "a\nb"),
    ]
    df = make_dataframe(
        spark, edits, "old STRING, inserted STRING, deleted STRING, new STRING"
    )
    updated = update_fingerprint(*map(fingerprint, ("old", "inserted", "deleted")))
    assert all(
        is_equal for (is_equal,) in df.select(updated == fingerprint("new")).collect()
    )


def test_similarity_reflects_paragraph_overlap(spark):
    text = "\n".join(PARAGRAPHS[:20])
    pairs = [
        (text, "\n".join(PARAGRAPHS[offset : offset + 20])) for offset in (0, 10, 20)
    ]
    df = make_dataframe(
        spark, [*pairs, (text, None), (None, "")], "left STRING, right STRING"
    )
    similarities = [
        row[0]
        for row in df.select(
            fingerprint_similarity(*map(fingerprint, df.columns))
        ).collect()
    ]
    assert similarities == [
        1,
        pytest.approx(0.5, abs=0.2),
        pytest.approx(0, abs=0.25),
        0,
        1,
    ]
