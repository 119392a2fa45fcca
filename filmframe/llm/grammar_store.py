"""Store a tokenized corpus as grammar-compressed shards with random access.

A store is a directory with two Parquet tables. ``shards`` has one row per shard: its document ids and
lengths, and its bit-packed rules, expansion lengths and final sequence. A *part* is the sequence of shards
written by one task, and ``parts`` records each part's start offset in the global token stream.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from filmframe.llm.batches import (
    slice_by_size,
    list_offsets,
    make_list_array,
    map_batches,
    sizes_to_offsets,
    slice_texts,
)
from filmframe.llm.frames import exclusive_scan
from filmframe.llm.grammar import MIN_USES, Grammar, compress, pack_bits, unpack_bits
from filmframe.llm.wordwise import SLICE_BYTES, Encode, build_library_encoder
from filmframe.operators.joins import broadcast_if_small
from filmframe.sources.tables import read_table, table_path

SHARD_TOKENS = 1 << 20
# Bytes of text per task. Each task tokenizes a distinct word only once, so larger partitions are more efficient.
_MIN_PART_BYTES = 1 << 20
_MAX_PART_BYTES = 160 << 20
_PACKED_FIELDS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "n_terminals": pa.int64(),
    }
    | {"doc_ids": pa.list_(pa.int64()), "doc_tokens": pa.list_(pa.int64())}
    | dict.fromkeys(_PACKED_FIELDS, pa.binary())
)
# Shard rows are large, so the Parquet writer must check its buffer sizes after every row.
_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    min_uses: int = MIN_USES,
) -> None:
    """Tokenize every document, append ``end_id``, and write a new store in ascending ``doc_id`` order.

    A null or empty text is encoded as just ``end_id``. Every row is stored, including duplicates; null ids
    sort first and ties are broken by text hash. A document longer than ``shard_tokens`` gets its own
    shard. Empty input produces an empty store. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    n_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    parallelism = min(spark.sparkContext.defaultParallelism, n_bytes / _MIN_PART_BYTES)
    n_partitions = math.ceil(max(parallelism, n_bytes / _MAX_PART_BYTES))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for shard in _split_into_shards(
            _tokenize_batches(batches, build_library_encoder(tokenizer_json), end_id),
            shard_tokens,
        ):
            row = {
                "part": TaskContext.get().partitionId(),
                "offset": offset,
            } | _compress_shard(shard, min_uses)
            offset += row["n_tokens"]
            yield pa.RecordBatch.from_pylist([row], _SHARD_SCHEMA)

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    path = table_path(folder, "shards")
    map_batches(
        sorted_texts, encode_partition, from_arrow_schema(_SHARD_SCHEMA)
    ).write.options(**_WRITE_OPTIONS).parquet(path)
    parts = (
        read_table(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    exclusive_scan(parts, ["part"], {"part_start": "part_tokens"}).write.parquet(
        table_path(folder, "parts")
    )


def read_token_store(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 1 << 62
) -> DataFrame:
    """Read a store's documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    ``start`` and ``stop`` select a range of the token stream, and documents that cross its boundaries
    are truncated. Only the rules that overlap the range are expanded.
    """
    parts = read_table(spark, table_path(folder, "parts"))
    parts = parts.where(
        (col("part_start") < stop) & (col("part_start") + col("part_tokens") > start)
    )
    first_part, last_part = parts.agg(F.min("part"), F.max("part")).first()
    shards = (
        read_table(spark, table_path(folder, "shards"))
        .where(col("part").between(first_part, last_part))
        .join(broadcast_if_small(parts), "part")
        .withColumn("start", col("part_start") + col("offset"))
        .where(
            greatest("start", lit(start))
            < least(col("start") + col("n_tokens"), lit(stop))
        )
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _decompress_shard(batch.slice(row, 1).to_pylist()[0], start, stop)

    return map_batches(
        shards,
        decode_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encode: Encode, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_texts(batch["text"], SLICE_BYTES):
            ids = encode(batch["text"][row_slice])
            offsets = list_offsets(ids)
            ids_with_eos = make_list_array(
                offsets + np.arange(len(offsets)),
                np.insert(ids.flatten().to_numpy(), offsets[1:], end_id),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "ids": ids_with_eos}
            )


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        docs = pa.concat_batches([*pending, batch])
        *full_shards, last_shard = (
            docs[row_slice]
            for row_slice in slice_by_size(
                np.diff(list_offsets(docs["ids"])), shard_tokens
            )
        )
        yield from full_shards
        pending = [last_shard]
    yield from pending


def _compress_shard(shard: pa.RecordBatch, min_uses: int) -> dict:
    tokens = shard["ids"].flatten().to_numpy()
    grammar = compress(tokens, min_uses)
    return {
        "n_tokens": len(tokens),
        "n_terminals": grammar.n_terminals,
        "doc_ids": shard["doc_id"].to_pylist(),
        "doc_tokens": np.diff(list_offsets(shard["ids"])).tolist(),
    } | {name: pack_bits(getattr(grammar, name)) for name in _PACKED_FIELDS}


def _decompress_shard(shard: dict, start: int, stop: int) -> pa.RecordBatch:
    grammar = Grammar(
        shard["n_terminals"], *(unpack_bits(shard[name]) for name in _PACKED_FIELDS)
    )
    offsets = (sizes_to_offsets(shard["doc_tokens"]) + shard["start"]).clip(start, stop)
    tokens = grammar.expand(offsets[0] - shard["start"], offsets[-1] - shard["start"])
    documents = {
        "doc_id": pa.array(shard["doc_ids"], pa.int64()),
        "start": offsets[:-1],
        "n_tokens": np.diff(offsets),
        "ids": [ids.tobytes() for ids in np.split(tokens, offsets[1:-1] - offsets[0])],
    }
    return pa.record_batch(documents).filter(np.diff(offsets) > 0)
