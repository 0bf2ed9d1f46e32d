"""Write and read a corpus as compressed token ids in ascending ``doc_id`` order.

A shard is one Parquet file of range-coded blocks (``range_coder``), each stored with the ids and lengths of the
complete documents it contains. Parquet is only the container format: it lets Spark commit, split and prune the files
on any file system, and rewrite the shard of a failed task.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tiercast.llm.arrays import (
    to_list_array,
    bounded_slices,
    from_binary_array,
    lengths_to_offsets,
)
from tiercast.llm.joins import join_broadcast_or_salted
from tiercast.llm.range_coder import decode_block, encode_block
from tiercast.llm.text import SLICE_BYTES, prepare_workers, normalize_text
from tiercast.llm.tokens import Vocabulary
from tiercast.operators.workers import exclude_loaded_modules_from_gc
from tiercast.session import LARGE_VALUE_PARQUET_OPTIONS, materialize_as_parquet

BLOCK_IDS = 8_000_000
BLOCK_SCHEMA = (
    "shard int, start_in_shard bigint, n_ids bigint, vocabulary string, doc_ids array<bigint>, lengths array<bigint>, "
    "block binary"
)

_WRITER_OPTIONS = LARGE_VALUE_PARQUET_OPTIONS | {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


def _batch_into_blocks(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into blocks of at most ``block_ids`` ids. An oversized document gets its own block."""
    buffer = []
    for batch in batches:
        for row_slice in bounded_slices(
            from_binary_array(batch["text"])[0], SLICE_BYTES
        ):
            ids = to_list_array(*vocabulary.encode(batch["text"][row_slice]))
            buffer.append(
                pa.record_batch({"doc_id": batch["doc_id"][row_slice], "ids": ids})
            )
            if sum(len(chunk["ids"].flatten()) for chunk in buffer) > block_ids:
                documents = pa.concat_batches(buffer)
                *full_slices, last_slice = bounded_slices(
                    documents["ids"].offsets.to_numpy(), block_ids
                )
                yield from (documents[block_slice] for block_slice in full_slices)
                buffer = [documents[last_slice]]
    if buffer:
        buffer = [pa.concat_batches(buffer)]
    yield from buffer


def _encode_shard(
    vocabulary: Vocabulary, block_ids: int, batches: Iterator[pa.RecordBatch]
):
    exclude_loaded_modules_from_gc()
    start = 0
    for documents in _batch_into_blocks(batches, vocabulary, block_ids):
        ids = documents["ids"].flatten().to_numpy()
        list_offsets = np.array([0, len(documents)])
        yield pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "start_in_shard": [start],
                "n_ids": [len(ids)],
                "vocabulary": [vocabulary.digest],
                "doc_ids": to_list_array(list_offsets, documents["doc_id"]),
                "lengths": to_list_array(
                    list_offsets, documents["ids"].value_lengths().cast(pa.int64())
                ),
                "block": [encode_block(ids, vocabulary.size)],
            }
        )
        start += len(ids)


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, block_ids: int = BLOCK_IDS
) -> None:
    """Tokenize the ``text`` of ``docs`` and write the ids to a new ``path``, appending an end id to each document.

    Null or empty text produces only the end id, and text is never truncated. Rows with a duplicate ``doc_id`` are all
    written, ordered by text hash; a null ``doc_id`` sorts first. Other columns are ignored. Empty input produces files
    with no blocks.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), normalize_text().alias("text"))
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = sorted_texts.mapInArrow(
        partial(_encode_shard, vocabulary, block_ids), BLOCK_SCHEMA
    )
    blocks.write.options(**_WRITER_OPTIONS).parquet(path)


def _decode_blocks(
    with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    exclude_loaded_modules_from_gc()
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            ids = decode_block(block.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            columns = {
                "doc_id": doc_ids.values,
                "start": start.as_py() + offsets[:-1],
                "n_tokens": lengths.values,
                "ids_crc32": [
                    zlib.crc32(doc_tokens)
                    for doc_tokens in np.split(ids, offsets[1:-1])
                ],
            }
            yield pa.record_batch(
                columns
                | (
                    {"ids": to_list_array(offsets, ids.astype(np.int32))}
                    if with_ids
                    else {}
                )
            )


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode to one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

    ``start`` is the document's global token offset. A corrupt block fails the job with ``CorruptBlockError``.
    """
    prepare_workers(spark)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shard_offset = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    joined = join_broadcast_or_salted(
        blocks,
        materialize_as_parquet(shards.select("shard", shard_offset.alias("earlier"))),
        "shard",
    )
    joined = joined.select(
        (col("earlier") + col("start_in_shard")).alias("start"),
        "doc_ids",
        "lengths",
        "block",
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (
        ", ids array<int>" if with_ids else ""
    )
    return joined.mapInArrow(partial(_decode_blocks, with_ids), schema)
