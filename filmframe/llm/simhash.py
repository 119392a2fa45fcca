"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, min_by, struct

from filmframe.llm.batches import as_bytes, map_texts
from filmframe.llm.components import connected_components
from filmframe.llm.frames import filter_by_document_keys, document_key_columns
from filmframe.llm.gray_index import find_hamming_edges
from filmframe.operators.joins import lookup
from filmframe.sources.tables import materialize_table

SHINGLE_WORDS, MAX_DISTANCE, SEED = 4, 4, 42
_SLICE_BYTES = 1 << 21
# The largest batch whose per-bit counts fit in a uint16.
_SHINGLES_PER_BATCH = (1 << 16) - 1


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash: the bits that are set in over half the XXH64 hashes of the text's shingles.

    A-Z are lowercased and words are split on ASCII whitespace. A text shorter than a shingle counts as
    one shingle, and a null text or one without words has fingerprint 0.
    """
    return map_texts(
        text,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
        _SLICE_BYTES,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; the search is exact.
    Texts without words are grouped like any others. Duplicate rows are preserved, and ``component_id`` is
    null only if every id in the group is null. Empty input returns no rows.
    """
    grouped = _with_canonical_document(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id",
        "fingerprint",
        coalesce("keeper.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, the one with the lowest id, from each of the :func:`near_duplicate_groups`."""
    is_canonical = col("doc_id").eqNullSafe(col("keeper.doc_id")) & (
        col("text_hash") == col("keeper.text_hash")
    )
    grouped = _with_canonical_document(docs, shingle_words, max_distance).filter(
        "keeper IS NOT NULL"
    )
    key_counts = materialize_table(
        grouped.groupBy("doc_id", "text_hash", is_canonical.alias("stays")).count(),
        "duplicate_verdicts",
    )
    unique_docs = filter_by_document_keys(
        docs, key_counts.filter("NOT stays OR count > 1"), "anti"
    )
    duplicate_keys = key_counts.filter("stays AND count > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_rows = filter_by_document_keys(docs, duplicate_keys, "semi").select(
        *document_key_columns(), struct("*").alias("row")
    )
    deduplicated = duplicate_rows.groupBy("doc_id", "text_hash").agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _with_canonical_document(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, and the key of its group's canonical row (null for singletons).

    Fingerprints are deduplicated before the search, and texts are never shuffled.
    """
    fingerprints = materialize_table(
        docs.select(
            *document_key_columns(),
            fingerprint("text", shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("n_rows")
    )
    distinct = materialize_table(distinct, "distinct_fingerprints")
    roots = connected_components(
        find_hamming_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = distinct.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR n_rows > 1"
    )
    duplicates = materialize_table(
        duplicates.withColumn("root", coalesce("root", "fingerprint")),
        "shared_fingerprints",
    )
    canonical_keys = lookup(
        duplicates,
        duplicates.groupBy("root").agg(F.min("first").alias("keeper")),
        ["root"],
        "fingerprint",
    )
    return lookup(
        fingerprints,
        canonical_keys.select("fingerprint", "keeper"),
        ["fingerprint"],
        "doc_id",
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bit_counts = np.zeros((len(texts), 64), np.int64)
    n_shingles = np.zeros((len(texts), 1), np.int64)
    for row, text in enumerate(as_bytes(texts)):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
        while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            bit_counts[row] += bits.sum(axis=0, dtype=np.uint16)
            n_shingles[row] += len(bits)
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles).view(">i8").astype(np.int64)
    )
