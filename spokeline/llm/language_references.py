"""Build per-language reference profiles from a corpus: character classes and most common words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    percentile,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from spokeline.executors import map_batches
from spokeline.llm.columns import to_valid_text
from spokeline.llm.text_statistics import TextBatch, normalize_counts, iter_text_batches
from spokeline.sources.scratch import materialize, release

_COUNT_KEY_TYPES = {
    "lang": pa.string(),
    "term": pa.string(),
    "kind": pa.int32(),
    "share": pa.int32(),
}
_COUNTS_SCHEMA = "lang STRING, term STRING, kind INT, share INT, n LONG"
_SHARE_BINS = 1000
_VALID_WORD_PATTERN = r"^[\p{L}\p{M}']{1,40}$"

TextFilter = Callable[[TextBatch], np.ndarray]


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class and word distributions.

    ``word_shares`` has one entry per common word, plus a final entry for all other words.
    """

    lang: str
    class_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


def learn_references(
    docs: DataFrame,
    is_usable: TextFilter,
    n_common_words: int = 24,
    min_docs: int = 5,
) -> list[LanguageReference]:
    """Build a reference for each ``lang`` from all its usable documents. Null is treated as "".

    Each character class's share is the median across documents, so it is robust to a minority of
    junk documents. A language needs at least ``min_docs`` documents, regardless of corpus size.
    """
    texts = docs.select(
        to_valid_text("lang").alias("lang"), to_valid_text("text").alias("text")
    )
    counts = materialize(
        map_batches(
            texts, partial(_count_features, is_usable=is_usable), _COUNTS_SCHEMA
        )
        .groupBy(*_COUNT_KEY_TYPES)
        .agg(F.sum("n").alias("n"))
    )
    class_shares = _median_class_shares(
        counts.filter(col("kind").isNotNull()), min_docs
    )
    common_words = _get_common_words(
        counts.filter(col("term").isNotNull()), n_common_words
    )
    language_rows = class_shares.join(common_words, "lang").collect()
    release(counts)
    return [
        LanguageReference(
            lang=row.lang,
            class_shares=normalize_counts(
                [entry.share for entry in row.classes]
            ).tolist(),
            common_words=[entry.term for entry in row.words],
            word_shares=normalize_counts(
                [*(entry.n for entry in row.words), row.rest]
            ).tolist(),
        )
        for row in sorted(language_rows)
    ]


def _count_features(
    batches: Iterator[pa.RecordBatch], is_usable: TextFilter
) -> Iterator[dict]:
    """Yield per-language term counts and document histograms of each character class's share.

    Each batch is pre-aggregated separately. The final aggregation is left to Spark, which can
    spill a large vocabulary to disk.
    """
    for rows in batches:
        partial_counts: list[pa.Table] = []
        for lang in rows["lang"].unique():
            for batch in iter_text_batches(
                rows["text"].filter(pc.equal(rows["lang"], lang))
            ):
                partial_counts += _count_batch_features(lang, batch, is_usable(batch))
        yield _sum_counts(partial_counts)


def _count_batch_features(
    lang: pa.Scalar, batch: TextBatch, usable_mask: np.ndarray
) -> list[pa.Table]:
    def build_count_table(
        counts: np.ndarray, **keys: np.ndarray | pa.Array
    ) -> pa.Table:
        null_keys = {
            name: pa.nulls(len(counts), dtype)
            for name, dtype in _COUNT_KEY_TYPES.items()
        }
        return pa.table(
            {**null_keys, "lang": pa.repeat(lang, len(counts)), **keys, "n": counts}
        )

    terms, term_counts = batch.term_totals(usable_mask)
    shares = np.rint(
        _SHARE_BINS * normalize_counts(batch.class_counts[usable_mask])
    ).astype(np.int32)
    class_ids = np.indices(shares.shape, np.int32)[1]
    return [
        build_count_table(term_counts, term=terms),
        build_count_table(
            np.ones(shares.size, np.int64), kind=class_ids.ravel(), share=shares.ravel()
        ),
    ]


def _sum_counts(partial_counts: list[pa.Table]) -> dict:
    groups = pa.concat_tables(partial_counts).group_by(
        list(_COUNT_KEY_TYPES), use_threads=False
    )
    sums = groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
    return {name: sums[name].combine_chunks() for name in sums.column_names}


def _median_class_shares(histograms: DataFrame, min_docs: int) -> DataFrame:
    medians = histograms.groupBy("lang", "kind").agg(
        percentile("share", 0.5, col("n")).alias("share"), F.sum("n").alias("n_docs")
    )
    class_shares = sort_array(collect_list(struct("kind", "share"))).alias("classes")
    return medians.filter(col("n_docs") >= min_docs).groupBy("lang").agg(class_shares)


def _get_common_words(term_counts: DataFrame, n_common: int) -> DataFrame:
    """Return each language's top ``words`` with counts, and the remaining count as ``rest``."""
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "term"))
    top_words = (
        term_counts.filter(col("term").rlike(_VALID_WORD_PATTERN))
        .withColumn("rank", rank)
        .filter(col("rank") <= n_common)
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("rank", "term", "n"))).alias("words"),
            F.sum("n").alias("n_common"),
        )
    )
    totals = term_counts.groupBy("lang").agg(F.sum("n").alias("n_all"))
    return totals.join(top_words, "lang", "left").select(
        "lang",
        coalesce("words", array()).alias("words"),
        (col("n_all") - zeroifnull("n_common")).alias("rest"),
    )
