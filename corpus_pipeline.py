"""Corpus pipeline: quality filtering, near and substring deduplication, mixing and tokenization.

Each stage takes the session, the previous stage's output and the data directory. All stages
except the last return exactly ``DOCUMENT_COLUMNS``. Null text is treated as an empty string, and
every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from spokeline.llm.mixing import plan_mix
from spokeline.llm.quality import assess_quality
from spokeline.llm.queries import cycling_weights, encode_and_decode, read_documents
from spokeline.llm.repeats import remove_repeats
from spokeline.llm.simhash import drop_near_duplicates
from spokeline.sources.scratch import materialize, release

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules."""
    return assess_quality(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 200-byte substrings that occur more than once, keeping every document."""
    return _replace_text(remove_repeats(docs.select(*DOCUMENT_COLUMNS)), "kept_text")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, one row per draw, so ids may repeat or be absent."""
    mix_plan = plan_mix(docs.select(*DOCUMENT_COLUMNS), cycling_weights)
    return _replace_text(mix_plan.documents(), "text")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and of the decoded bytes."""
    return encode_and_decode(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def _replace_text(docs: DataFrame, text_column: str) -> DataFrame:
    text = col(text_column)
    updated_df = docs.withColumns({"text": text, "n_chars": length(text).cast("long")})
    return updated_df.select(*DOCUMENT_COLUMNS)
