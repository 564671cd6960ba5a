"""Write a corpus as entropy-coded token ids in ``doc_id`` order, and read it block by block.

A folder contains ``.rans`` files (see ``token_format``) and a manifest with one row per block. The
manifest lets Spark distribute blocks across tasks and prune those outside the requested range.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from spokeline.executors import map_batches
from spokeline.llm import arrays, task_files, token_format
from spokeline.llm.columns import to_valid_text
from spokeline.llm.rans import CorruptDataError, FrequencyTable
from spokeline.llm.token_format import Block
from spokeline.llm.token_ids import text_encoder
from spokeline.operators.running import running_sum, with_running_aggregates
from spokeline.sources.scratch import materialize, release

_MANIFEST_SCHEMA = """
    part INT, file STRING, table_offset LONG, block_offset LONG,
    n_docs LONG, n_tokens LONG, min_doc_id LONG, max_doc_id LONG
"""
_ENCODE_BYTES = 3 << 20
_TOKENS_PER_READ_TASK = 1 << 24


@dataclass(frozen=True)
class TokenFileSettings:
    """Writer settings. A task buffers one stripe: ``stripe_blocks`` blocks sharing a frequency table."""

    end_id: int = 0
    block_tokens: int = 1 << 20
    stripe_blocks: int = 8


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    settings: TokenFileSettings = TokenFileSettings(),
) -> DataFrame:
    """Tokenize each ``text``, append the EOS token, and write the token ids to a new folder.

    Documents are sorted by integer ``doc_id``, nulls last, with ties broken by a hash of the
    text. A null or empty text produces only the EOS token. Returns the manifest, where ``start``
    is the global token offset of each block.
    """
    folder = task_files.create_output_folder(docs.sparkSession, path)
    texts = docs.select(col("doc_id").cast("long"), to_valid_text("text").alias("text"))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_file, folder=folder, vocabulary=vocabulary, settings=settings
    )
    blocks = materialize(map_batches(sorted_texts, write_partition, _MANIFEST_SCHEMA))
    end_offset = running_sum(col("n_tokens"))
    blocks_with_end = with_running_aggregates(
        blocks, [], ["block_offset"], {"end": end_offset}, segment="part"
    )
    blocks_with_start = blocks_with_end.withColumn(
        "start", col("end") - col("n_tokens")
    ).drop("part", "end")
    manifest = task_files.commit_manifest(blocks_with_start, folder)
    release(blocks)
    return manifest


def read_token_files(
    spark: SparkSession, path: str, doc_ids: range | None = None, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, token ``ids`` and global token offset (``start``).

    If ``doc_ids`` is given, only segments containing documents in that range are decoded. If
    ``packed`` is true, ids are returned as little-endian uint32 bytes instead of an array. Corrupt
    data fails the job and is never returned.
    """
    blocks = task_files.read_manifest(spark, path)
    if doc_ids is not None:
        blocks = blocks.filter(
            (col("max_doc_id") >= doc_ids.start) & (col("min_doc_id") < doc_ids.stop)
        )
    n_tasks = (
        blocks.agg(F.sum("n_tokens")).first()[0] or 0
    ) // _TOKENS_PER_READ_TASK + 1
    partitioned_blocks = blocks.repartitionByRange(
        n_tasks, "start"
    ).sortWithinPartitions("start")
    folder = task_files.qualify_path(spark, path)
    ids_type = "BINARY" if packed else "ARRAY<INT>"
    read_partition = partial(
        _read_blocks, folder=folder, doc_ids=doc_ids, packed=packed
    )
    return map_batches(
        partitioned_blocks, read_partition, f"doc_id LONG, start LONG, ids {ids_type}"
    )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: str,
    settings: TokenFileSettings,
) -> Iterator[dict]:
    encoded_batches = (
        _encode_batch(batch[row_slice], vocabulary, settings.end_id)
        for batch in batches
        for row_slice in arrays.balanced_slices(
            arrays.flatten_bytes(batch["text"])[1], _ENCODE_BYTES
        )
    )
    blocks = _rechunk_blocks(encoded_batches, settings.block_tokens)
    stripe = list(islice(blocks, settings.stripe_blocks))
    if not stripe:
        return
    file_name = task_files.make_attempt_file_name(".rans")
    with task_files.create_file(f"{folder}/{file_name}") as file:
        file.write(token_format.MAGIC)
        while stripe:
            for block, offsets in zip(stripe, token_format.write_stripe(file, stripe)):
                yield _build_manifest_entry(file_name, block, *offsets)
            stripe.clear()
            stripe.extend(islice(blocks, settings.stripe_blocks))


def _encode_batch(batch: pa.RecordBatch, vocabulary: str, end_id: int) -> Block:
    ids, offsets = text_encoder(vocabulary).encode(batch["text"])
    entries = np.zeros(batch.num_rows, token_format.ENTRY_DTYPE)
    entries["doc_id"] = batch["doc_id"].fill_null(0)
    entries["has_id"] = batch["doc_id"].is_valid()
    entries["n_tokens"] = np.diff(offsets) + 1
    return Block(entries, np.insert(ids, offsets[1:], end_id))


def _rechunk_blocks(blocks: Iterable[Block], block_tokens: int) -> Iterator[Block]:
    """Regroup whole documents into blocks of at least ``block_tokens``. The last may be smaller."""
    pending: list[Block] = []
    for block in blocks:
        entries, ids = map(np.concatenate, zip(*pending, block))
        while len(ids) >= block_tokens:
            offsets = arrays.lengths_to_offsets(entries["n_tokens"])
            n_docs = offsets.searchsorted(block_tokens)
            yield Block(entries[:n_docs], ids[: offsets[n_docs]].copy())
            entries = entries[n_docs:]
            ids = ids[offsets[n_docs] :]
        pending = [Block(entries, ids)] if len(entries) else []
    yield from pending


def _build_manifest_entry(
    file_name: str, block: Block, table_offset: int, block_offset: int
) -> dict:
    doc_ids = block.entries["doc_id"][block.entries["has_id"]].tolist()
    return {
        "part": [TaskContext.get().partitionId()],
        "file": [file_name],
        "table_offset": [table_offset],
        "block_offset": [block_offset],
        "n_docs": [len(block.entries)],
        "n_tokens": [len(block.ids)],
        "min_doc_id": [min(doc_ids, default=None)],
        "max_doc_id": [max(doc_ids, default=None)],
    }


def _read_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, doc_ids: range | None, packed: bool
) -> Iterator[dict]:
    for batch in batches:
        for manifest_entry in batch.to_pylist():
            address = f"{folder}/{manifest_entry['file']}"
            try:
                for columns in _read_block(address, manifest_entry, doc_ids):
                    yield (
                        {**columns, "ids": arrays.pack_uint32(columns["ids"])}
                        if packed
                        else columns
                    )
            except CorruptDataError as exc:
                raise CorruptDataError(f"{address}: {exc}") from exc


def _read_block(
    address: str, manifest_entry: dict, doc_ids: range | None
) -> Iterator[dict]:
    with task_files.open_file(address) as file:
        block = token_format.read_block(file, manifest_entry["block_offset"])
    doc_slice = slice(0, len(block.entries))
    if doc_ids is not None:
        non_null_doc_ids = block.entries["doc_id"][block.entries["has_id"]]
        doc_slice = slice(*non_null_doc_ids.searchsorted([doc_ids.start, doc_ids.stop]))
    if doc_slice.start < doc_slice.stop:
        entries, ids = block.decode(
            _load_frequency_table(address, manifest_entry["table_offset"]), doc_slice
        )
        yield {
            "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
            "start": manifest_entry["start"]
            + arrays.lengths_to_offsets(block.entries["n_tokens"])[doc_slice],
            "ids": arrays.to_list_array(
                ids.view(np.int32), arrays.lengths_to_offsets(entries["n_tokens"])
            ),
        }


@lru_cache(maxsize=1)
def _load_frequency_table(address: str, offset: int) -> FrequencyTable:
    with task_files.open_file(address) as file:
        return token_format.read_table(file, offset)
