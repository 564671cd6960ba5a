"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``pages.parquet`` (page_id, url, html). Large outputs are summarized as sizes and digests.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from spokeline.llm import warc
from spokeline.llm.bpe import bpe_encode_and_decode
from spokeline.llm.columns import to_utf8_bytes, with_struct_fields
from spokeline.llm.main_text import extract_main_text
from spokeline.llm.mixing import Source, plan_mix
from spokeline.llm.quality import QUALITY_COLUMNS, assess_quality
from spokeline.llm.repeats import remove_repeats
from spokeline.llm.simhash import find_near_duplicate_groups
from spokeline.llm.token_counts import token_count
from spokeline.llm.token_files import read_token_files, write_token_files
from spokeline.llm.vocabularies import vocabulary_path
from spokeline.sources.scratch import materialize, scratch_folder

CONTEXT_TOKENS = 4096
WEIGHT_CYCLE = (5, 2, 1)

_ID_BYTES = 4


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web pages table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def cycling_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the ``WEIGHT_CYCLE`` weights to the sources in round-robin order."""
    return dict(zip(sources, cycle(WEIGHT_CYCLE)))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix."""
    usage = plan_mix(read_documents(spark, sf_dir), cycling_weights).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and read back token files, returning each document's offset, length and checksum."""
    folder = scratch_folder(spark, "tokens").path
    write_token_files(
        read_documents(spark, sf_dir), folder, vocabulary_path("byte_bpe_50k.json")
    )
    return read_token_files(spark, folder, packed=True).select(
        "doc_id",
        "start",
        (_length_as_long("ids") / _ID_BYTES).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and return per-document removal statistics."""
    n_bytes = _length_as_long(to_utf8_bytes("text"))
    return remove_repeats(
        read_documents(spark, sf_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - _length_as_long("kept_bytes")).alias("n_removed"),
        _size("spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and read back WARC files, returning each page's record metadata."""
    folder = scratch_folder(spark, "archives").path
    warc.write_warc(read_pages(spark, sf_dir), folder)
    entries = materialize(warc.scan_warc(spark, folder, with_payloads=False))
    records = warc.resolve_revisits(warc.get_valid_records(entries))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = read_pages(spark, sf_dir).select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", _length_as_long("text"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    counts = read_documents(spark, sf_dir).select(
        "doc_id",
        _length_as_long(to_utf8_bytes("text")).alias("n_bytes"),
        token_count("text", vocabulary_path("piece_bpe_32k.model")).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filters."""
    return assess_quality(read_documents(spark, sf_dir)).select(
        "doc_id", *QUALITY_COLUMNS
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and decoded bytes."""
    return encode_and_decode(read_documents(spark, sf_dir)).drop("ids")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and decoded bytes."""
    ranks_path = vocabulary_path("byte_bpe_50k.tiktoken")
    return with_struct_fields(docs, bpe_encode_and_decode("text", ranks_path)).select(
        "doc_id",
        _size("ids").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _length_as_long(column: str | Column) -> Column:
    return length(column).cast("long")


def _size(column: str) -> Column:
    return size(column).cast("long")
