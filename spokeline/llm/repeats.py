"""Exact substring deduplication across a corpus (Lee et al., 2022).

A corpus is too large to index on one machine, so windows are partitioned by minimizer anchor,
which preserves all matches. Text with a unique anchor cannot repeat and is not indexed. Identical
fragments are indexed once, with their occurrence count. ``repeat_search`` then finds the repeated
windows by merging Burrows-Wheeler transforms.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from spokeline.executors import make_arrow_udf, map_batches
from spokeline.llm import arrays
from spokeline.llm.columns import (
    pack,
    get_packed_column,
    unpack,
    to_utf8_bytes,
    with_struct_fields,
)
from spokeline.llm.minimizers import Fragments, split_into_fragments
from spokeline.llm.repeat_search import find_repeats_in_fragments
from spokeline.operators.lookup import Lookup, join_lookup, salted_join
from spokeline.sources.scratch import materialize, materialize_observed, release

_EXTRACT_BYTES = 1 << 22

# Strings and fragments are each identified by two 64-bit hashes.
_STRING_KEY = ["key_high", "key_low"]
_FRAGMENT_KEY = ["anchor", "digest"]
_OCCURRENCE_SCHEMA = """
    key_high LONG, key_low LONG, weight LONG,
    anchor LONG, digest LONG, start INT, n_windows INT, recurs BOOLEAN
"""
_FRAGMENT_SCHEMA = "anchor LONG, digest LONG, n_windows INT, weight LONG, data BINARY"
_DEDUPED_TEXT_SCHEMA = (
    "spans ARRAY<STRUCT<start: LONG, end: LONG>>, kept_bytes BINARY, kept_text STRING"
)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, crowd_size: int = 2048
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    ``docs`` must have ``doc_id`` and ``text``. The result adds ``spans`` (the merged byte ranges
    removed, end-exclusive), ``kept_bytes`` and ``kept_text``, which also drops any partial UTF-8
    characters. Null text is treated as empty, and duplicate rows count as repeats.

    ``crowd_size`` is a skew threshold that affects only the execution plan: anchors with more
    distinct fragments than this are repartitioned by individual window.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    keyed = pack(docs, key_high=xxhash64("doc_id"), key_low=xxhash64("text"))
    text_bytes = to_utf8_bytes(get_packed_column("text"))
    strings = keyed.select(
        *_STRING_KEY, text_bytes.alias("data"), lit(1).cast("long").alias("weight")
    )
    # Shorter n-grams produce fewer fragments; longer ones produce fewer coincidental matches.
    gram = -(-min_bytes // 4)
    repeats = _find_repeated_windows(strings, min_bytes, gram, crowd_size)
    # Materialize the runs so Spark can split join partitions skewed by heavily duplicated rows.
    runs = materialize(
        repeats.groupBy(*_STRING_KEY).agg(
            collect_set(struct("first", "last")).alias("runs")
        )
    )
    release(repeats)
    remove_spans_udf = make_arrow_udf(
        partial(_remove_spans, window=min_bytes), _DEDUPED_TEXT_SCHEMA
    )
    results = with_struct_fields(
        keyed.join(runs, _STRING_KEY, "left"), remove_spans_udf(text_bytes, "runs")
    )
    return unpack(
        results, {name: col(name) for name in ("spans", "kept_bytes", "kept_text")}
    )


def _find_repeated_windows(
    strings: DataFrame, window: int, gram: int, crowd_size: int
) -> DataFrame:
    """Return a materialized table of runs (key, first, last) of repeated window start offsets."""
    occurrences = _find_shared_anchor_occurrences(strings, window, gram)
    fragments, metrics = materialize_observed(
        _deduplicate_fragments(strings, occurrences, window), size=F.sum(length("data"))
    )
    total_bytes = metrics["size"] or 0
    hot_anchors = Lookup.store(
        fragments.groupBy("anchor")
        .count()
        .filter(col("count") > crowd_size)
        .select("anchor")
    )
    temp_tables = [occurrences, fragments, hot_anchors.rows]
    if hot_anchors.is_empty or gram == window:
        fragment_runs = find_repeats_in_fragments(fragments, total_bytes, window)
    else:
        # When the n-gram size equals the window size, each anchor identifies one distinct window.
        skewed = join_lookup(fragments, hot_anchors, ["anchor"], "left_semi")
        skewed_strings = skewed.withColumnsRenamed(
            dict(zip(_FRAGMENT_KEY, _STRING_KEY))
        )
        skewed_runs = _find_repeated_windows(
            skewed_strings.drop("n_windows"), window, window, crowd_size
        )
        temp_tables.append(skewed_runs)
        non_skewed = join_lookup(fragments, hot_anchors, ["anchor"], "left_anti")
        fragment_runs = find_repeats_in_fragments(
            non_skewed, total_bytes, window
        ).union(skewed_runs)

    absolute_bounds = [
        (col("start") + col(bound)).alias(bound) for bound in ("first", "last")
    ]
    occurrence_runs = salted_join(
        occurrences, fragment_runs, fragments.select(*_FRAGMENT_KEY, "weight")
    )
    repeats = materialize(occurrence_runs.select(*_STRING_KEY, *absolute_bounds))
    release(*temp_tables)
    return repeats


def _find_shared_anchor_occurrences(
    strings: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return a materialized table of fragment occurrences whose anchor appears more than once."""
    list_fragments = partial(_list_fragments, window=window, gram=gram)
    all_occurrences = materialize(
        map_batches(strings, list_fragments, _OCCURRENCE_SCHEMA)
    )
    is_shared = F.sum(col("weight") + col("recurs").cast("long")) > 1
    anchors = all_occurrences.groupBy("anchor").agg(
        when(is_shared, count("*")).alias("n_places")
    )
    shared = materialize(anchors.dropna())
    occurrences = materialize(
        salted_join(all_occurrences.drop("recurs"), shared, shared, "left_semi")
    )
    release(all_occurrences, shared)
    return occurrences


def _deduplicate_fragments(
    strings: DataFrame, occurrences: DataFrame, window: int
) -> DataFrame:
    """Return each distinct fragment with its total weight and the bytes from one occurrence."""
    distinct = occurrences.groupBy(*_FRAGMENT_KEY).agg(
        F.sum("weight").alias("weight"),
        F.min(struct(*_STRING_KEY, "start", "n_windows")).alias("place"),
    )
    request = struct(*_FRAGMENT_KEY, "weight", "place.start", "place.n_windows")
    requests = distinct.groupBy(
        *[col("place")[name].alias(name) for name in _STRING_KEY]
    ).agg(collect_list(request).alias("requests"))
    sources = (
        strings.drop("weight").dropDuplicates(_STRING_KEY).join(requests, _STRING_KEY)
    )
    extract = partial(_extract_fragments, window=window)
    return map_batches(sources.select("data", "requests"), extract, _FRAGMENT_SCHEMA)


def _list_fragments(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[dict]:
    for batch in batches:
        data, offsets = arrays.flatten_bytes(batch["data"])
        if len(data) < window:
            continue
        fragments = Fragments(
            *map(
                np.concatenate, zip(*split_into_fragments(data, offsets, window, gram))
            )
        )
        contents = _iter_byte_slices(
            data,
            offsets[fragments.string] + fragments.start,
            fragments.n_windows + window - 1,
        )
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64)
        yield {
            **{
                name: batch[name].take(fragments.string)
                for name in (*_STRING_KEY, "weight")
            },
            **fragments._asdict(),
            "digest": digests.view(np.int64),
        }


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[dict]:
    for batch in batches:
        data, offsets = arrays.flatten_bytes(batch["data"])
        requests = batch["requests"].flatten()
        row_indices = batch["requests"].value_parent_indices().to_numpy()
        starts = offsets[row_indices] + requests.field("start").to_numpy()
        lengths = requests.field("n_windows").to_numpy() + window - 1
        for chunk in arrays.balanced_slices(
            arrays.lengths_to_offsets(lengths), _EXTRACT_BYTES
        ):
            yield {
                **{
                    field.name: requests.field(field.name)[chunk]
                    for field in requests.type
                },
                "data": list(_iter_byte_slices(data, starts[chunk], lengths[chunk])),
            }


def _iter_byte_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[memoryview]:
    ends = starts + lengths
    return map(memoryview(data).__getitem__, map(slice, starts.tolist(), ends.tolist()))


def _remove_spans(texts: pa.Array, runs: pa.Array, window: int) -> pa.Array:
    results = []
    for data, text_runs in zip(texts.to_pylist(), runs.to_pylist()):
        spans: list[dict[str, int]] = []
        for first, last in sorted(
            (run["first"], run["last"]) for run in text_runs or ()
        ):
            if spans and first <= spans[-1]["end"]:
                spans[-1]["end"] = last + window
            else:
                spans.append({"start": first, "end": last + window})
        bounds = [0, *(bound for span in spans for bound in span.values()), len(data)]
        retained_chunks = [
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ]
        text = "".join(chunk.decode(errors="ignore") for chunk in retained_chunks)
        results.append((spans, b"".join(retained_chunks), text))
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    fields = {
        "spans": pa.list_(span_type),
        "kept_bytes": pa.binary(),
        "kept_text": pa.string(),
    }
    return pa.array(results, pa.struct(fields))
