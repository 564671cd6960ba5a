"""Mix sources to target weights using fixed-size token blocks. A token here is a word.

1. The token budget is allocated by weight, with each source capped at ``max_epochs`` epochs.
2. The mix is a sequence of blocks, each assigned to the source with the highest Sainte-Laguë
   quotient. A shard is a contiguous range of that sequence, so it has an integer quota per source,
   and any prefix of the shards matches the targets as closely as whole blocks allow.
3. A seed shuffles each source's documents into a circular token sequence and selects the block
   where sampling starts. Shards fill their quotas sequentially from there. No token repeats until
   all others have been sampled, and documents are split only at quota boundaries.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    ltrim,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spokeline.executors import map_batches
from spokeline.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from spokeline.llm.columns import WORD_PATTERN, pack, get_packed_column, unpack
from spokeline.operators.lookup import Lookup, join_lookup
from spokeline.sources.scratch import materialize, release

# The plan holds one entry per source. A corpus over this limit is rejected, never truncated.
MAX_SOURCES = 100_000

# Block size shrinks until the smallest target spans this many blocks, bounding its rounding error.
_MIN_BLOCKS_PER_SOURCE = 200
_SEGMENTS_PER_PARTITION = 8
_WORD_START_PATTERN = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixSettings:
    """Mix configuration. ``budget`` is the mix size as a multiple of the corpus size."""

    budget: float = 1.0
    max_epochs: int = 3
    max_block_tokens: int = 2048
    shard_tokens: int = 1 << 26
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``quotas`` has the columns source, shard, first_block and n_blocks."""

    block_tokens: int
    quotas: DataFrame
    _documents: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its size, source_size, target and tokens sampled (taken)."""
        size_cols = {name: col(name) for name in ("size", "source_size", "target")}
        zero = lit(0).cast("long")
        sampled_tokens = aggregate(
            "draws", zero, lambda acc, span: acc + span.end - span.start
        )
        return unpack(self._documents, {**size_cols, "taken": sampled_tokens})

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with one row per occurrence of a document in a ``shard``.

        ``text`` holds ``n_tokens`` tokens starting at ``first_token``, and is unchanged if they
        cover the whole document. Documents without tokens are never sampled.
        """
        spans = self._documents.select("*", inline("draws")).drop("draws")
        span_cells = spans.withColumn("cell", _explode_cells(col("start"), col("end")))
        start = greatest("start", "quota_start")
        end = least("end", "quota_end")
        # A span and a quota can match in several cells (range join bins). Deduplicate by keeping
        # the cell where their overlap starts.
        overlaps = join_lookup(
            span_cells, self._quota_cells(), ["source_key", "cell"]
        ).filter((start < end) & (col("cell") == _int_div(start, "cell_tokens")))
        first_token = start - col("origin")
        n_tokens = end - start
        text = when(n_tokens == col("size"), get_packed_column("text"))
        text = text.otherwise(
            _slice_tokens(get_packed_column("text"), first_token, n_tokens)
        )
        position_cols = {
            "shard": col("shard"),
            "first_token": first_token,
            "n_tokens": n_tokens,
        }
        return unpack(overlaps, {"text": text, **position_cols})

    def _quota_cells(self) -> DataFrame:
        """Return each quota's sampled token range, exploded to one row per overlapping cell."""
        start = col("first_block") * self.block_tokens
        end = start + col("n_blocks") * self.block_tokens
        return self.quotas.select(
            _source_key().alias("source_key"),
            "shard",
            start.alias("quota_start"),
            end.alias("quota_end"),
            _explode_cells(start, end).alias("cell"),
        )


def plan_mix(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of documents with ``doc_id``, ``text`` and ``source`` columns.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sources
    in code-point order, nulls last. Null is treated as a regular source, and sources without a
    weight are not sampled. Null text has no tokens. The mix is deterministic for the same rows and
    seed, regardless of partitioning.
    """
    spark = docs.sparkSession
    shuffled = _with_random_order(docs, settings.seed)
    segments = materialize(
        shuffled.groupBy("source", "source_key", "segment").agg(
            F.sum("size").alias("size")
        )
    )
    sources = _plan_sources(_collect_source_sizes(segments), weights, settings)
    quotas = materialize(_compute_shard_quotas(spark, sources))

    segment_end = F.sum("size").over(
        Window.partitionBy("source_key").orderBy("segment")
    )
    segment_starts = segments.select(
        "source_key", "segment", (segment_end - col("size")).alias("segment_start")
    )
    stats = Lookup.store(
        _with_source_stats(segment_starts, sources, quotas, settings.seed)
    )
    release(segments)

    window = Window.partitionBy("source_key", "segment").orderBy(
        "order", get_packed_column("doc_id"), "size"
    )
    offset = F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "size"
    )
    enriched = join_lookup(
        shuffled.withColumn("before", offset), stats, ["source_key", "segment"]
    )
    documents = enriched.withColumn("draws", _sampled_spans(settings.max_epochs))
    return MixPlan(sources.block_tokens, quotas, documents)


@dataclass(frozen=True)
class _SourceAllocation:
    names: list[Source]
    sizes: list[int]
    targets: list[Fraction]
    max_blocks: list[int]
    block_tokens: int
    n_blocks: int
    shard_blocks: int

    @property
    def n_shards(self) -> int:
        return -(-self.n_blocks // self.shard_blocks)

    @property
    def cell_tokens(self) -> list[int]:
        """Cell size per source: roughly one quota's tokens, so each cell overlaps few quotas."""
        return [
            max(self.block_tokens, target // max(self.n_shards, 1))
            for target in self.targets
        ]

    def blocks_before(self, shard: int) -> np.ndarray:
        n_blocks = min(shard * self.shard_blocks, self.n_blocks)
        return np.array(allocate_sainte_lague(self.targets, self.max_blocks, n_blocks))


def _source_key() -> Column:
    """Return the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _with_random_order(docs: DataFrame, seed: int) -> DataFrame:
    """Add a random sort key, ``order``, whose leading bits split large sources into segments."""
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = xxhash64(lit(seed).cast("long"), "doc_id", "text")
    return pack(
        docs,
        source=col("source").cast("string"),
        source_key=_source_key(),
        size=coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long"),
        order=sort_key,
        segment=shiftright(
            sort_key, 64 - (_SEGMENTS_PER_PARTITION * n_partitions).bit_length()
        ),
    )


def _collect_source_sizes(segments: DataFrame) -> dict[Source, int]:
    totals = segments.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix can have at most {MAX_SOURCES} sources; group them first"
        )
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def _plan_sources(
    sizes: Mapping[Source, int], weights: Weights, settings: MixSettings
) -> _SourceAllocation:
    names = list(sizes)
    source_weights = weights(names) if callable(weights) else weights
    if any(weight < 0 for weight in source_weights.values()):
        raise ValueError("weights must not be negative")
    caps = [settings.max_epochs * size for size in sizes.values()]
    budget = Fraction(settings.budget) * sum(sizes.values())
    targets = allocate_capped_shares(
        budget, [Fraction(source_weights.get(name, 0)) for name in names], caps
    )
    min_target = min(filter(None, targets), default=0)
    block_tokens = max(
        1, min(settings.max_block_tokens, min_target // _MIN_BLOCKS_PER_SOURCE)
    )
    return _SourceAllocation(
        names=names,
        sizes=list(sizes.values()),
        targets=targets,
        max_blocks=[cap // block_tokens for cap in caps],
        block_tokens=block_tokens,
        n_blocks=round(sum(targets) / block_tokens),
        shard_blocks=max(1, settings.shard_tokens // block_tokens),
    )


def _compute_shard_quotas(spark: SparkSession, sources: _SourceAllocation) -> DataFrame:
    schema = (
        "source STRING, shard LONG, first_block LONG, n_blocks LONG, cell_tokens LONG"
    )
    n_tasks = sources.n_shards * len(sources.names) // MAX_SOURCES + 1
    shards = spark.range(sources.n_shards, numPartitions=n_tasks)
    return map_batches(
        shards, partial(_apportion_blocks, sources=sources), schema
    ).filter("n_blocks > 0")


def _apportion_blocks(
    batches: Iterator[pa.RecordBatch], sources: _SourceAllocation
) -> Iterator[dict]:
    for batch in batches:
        for shard in batch["id"].to_pylist():
            first_blocks = sources.blocks_before(shard)
            yield {
                "source": sources.names,
                "shard": [shard] * len(sources.names),
                "first_block": first_blocks,
                "n_blocks": sources.blocks_before(shard + 1) - first_blocks,
                "cell_tokens": sources.cell_tokens,
            }


def _with_source_stats(
    df: DataFrame, sources: _SourceAllocation, quotas: DataFrame, seed: int
) -> DataFrame:
    """Add each source's size, target, sampled token count (``drawn``) and sampling start offset."""
    columns = {
        "source": pa.array(sources.names, pa.string()),
        "source_size": pa.array(sources.sizes, pa.int64()),
        "target": pa.array(map(float, sources.targets), pa.float64()),
        "cell_tokens": pa.array(sources.cell_tokens, pa.int64()),
    }
    source_stats = df.sparkSession.createDataFrame(pa.table(columns))
    source_stats = source_stats.withColumn("source_key", _source_key()).drop("source")
    sampled_totals = quotas.groupBy(_source_key().alias("source_key")).agg(
        (F.sum("n_blocks") * sources.block_tokens).alias("drawn")
    )
    n_source_blocks = greatest(
        _int_div("source_size", lit(sources.block_tokens)), lit(1)
    )
    first_block = pmod(xxhash64(lit(seed).cast("long"), "source_key"), n_source_blocks)
    return (
        df.join(broadcast(source_stats), "source_key")
        .join(broadcast(sampled_totals), "source_key", "left")
        .fillna({"drawn": 0})
        .withColumn("ring_start", first_block * sources.block_tokens)
    )


def _sampled_spans(max_epochs: int) -> Column:
    """Return a document's spans within its source's sampled tokens.

    ``origin`` is the document's start offset before clipping to the sampled range.
    """
    epoch_size = greatest("source_size", lit(1))
    first_origin = pmod(
        col("segment_start") + col("before") - col("ring_start"), epoch_size
    )

    def build_span(epoch: Column) -> Column:
        origin = first_origin + epoch * epoch_size
        start = greatest(origin, lit(0))
        end = least(origin + col("size"), "drawn")
        return struct(origin.alias("origin"), start.alias("start"), end.alias("end"))

    # Epoch -1 covers the document that straddles the sampling start offset.
    epochs = sequence(lit(-1), lit(max_epochs - 1))
    return F.filter(transform(epochs, build_span), lambda span: span.start < span.end)


def _explode_cells(start: Column, end: Column) -> Column:
    first_cell, last_cell = (
        _int_div(offset, "cell_tokens") for offset in (start, end - 1)
    )
    return explode(sequence(first_cell, last_cell))


def _int_div(dividend: Column | str, divisor: Column | str) -> Column:
    return call_function("div", dividend, divisor)


def _slice_tokens(text: Column, first_token: Column, n_tokens: Column) -> Column:
    """Return ``n_tokens`` tokens starting at ``first_token``, each with its trailing whitespace."""
    tokens = split(ltrim(text, lit(" \t\n\v\f\r")), _WORD_START_PATTERN)
    return array_join(
        F.slice(tokens, first_token.cast("int") + 1, n_tokens.cast("int")), ""
    )
