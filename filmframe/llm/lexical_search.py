"""Exact BM25 ranking of all documents for a set of query items, using integer arithmetic.

A single scan converts the corpus to term vectors restricted to the query terms. Each task then builds and
searches FP-trees over its own partition, so the only corpus data shuffled are term counts and each task's
top-k documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    crc32,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    length,
    log,
    row_number,
    shiftright,
    struct,
)

from filmframe.llm.batches import (
    Batches,
    as_bytes,
    slice_by_size,
    list_offsets,
    make_list_array,
    map_batches,
    map_texts,
    sizes_to_offsets,
    run_starts,
    make_struct_array,
)
from filmframe.llm.fp_tree import DocumentTree, TopKDocuments, TermVectors
from filmframe.llm.frames import exclusive_scan
from filmframe.runtime import new_scratch_path
from filmframe.sources.tables import materialize_table

_VECTOR_SCHEMA = "n_terms bigint, terms array<binary>, counts array<int>"
_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"
_SLICE_BYTES = 1 << 22
_FILTER_BITS = 1 << 24
# Target number of terms per group of query items, and target size in bytes of a coalesced batch of vectors.
_GROUP_TERMS, _GATHERED_BYTES = 1 << 13, 1 << 23


@dataclass(frozen=True)
class LexicalSearch:
    """Retrieves the top ``k`` documents for each query item using BM25 with k1 = 0.8 and b = 0.9.

    A term is a run of digits, letters and non-ASCII characters, with A to Z lowercased. Given N documents with
    L terms in total, a term with document frequency df has IDF weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``,
    and a document of n terms has the length norm ``10 + 90nN div L``.

    The size settings affect performance only, never results. Items are sent to tasks in blocks of about
    ``block_bytes``, and each block requires one pass over the materialized vectors. Each tree stores at most
    ``tree_cells`` term counts.
    """

    k: int = 10
    block_bytes: int = 16 << 20
    tree_cells: int = 1 << 25

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError("k must be at least 1")

    def run(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``item_id``, 1-based ``rank``, ``doc_id`` and ``score`` for ``items`` (``item_id``, ``text``).

        Only positive scores are returned, and ties go to the lower ``doc_id``. Texts are not truncated; null and
        empty texts have no terms. ``docs`` is not deduplicated, and documents with a null id count in the corpus
        statistics but are never returned. Rows of ``items`` with the same id, including null, form one query.
        If either input is empty, the result is empty.
        """
        query_terms = items.select(
            col("item_id").cast("bigint"),
            map_texts("text", _build_term_vectors, _VECTOR_SCHEMA, _SLICE_BYTES).terms,
        )
        query_terms = query_terms.toDF("item_id", "terms").select(
            "item_id", explode("terms").alias("term")
        )
        query_terms = materialize_table(query_terms.distinct(), "item_terms")
        vector = map_texts(
            "text",
            partial(_build_term_vectors, wanted=_build_term_filter(query_terms)),
            _VECTOR_SCHEMA,
            _SLICE_BYTES,
        )
        vectors = docs.select(
            col("doc_id").cast("bigint"), vector.alias("vector")
        ).select("doc_id", "vector.*")
        vectors = materialize_table(vectors, "term_vectors")
        n_docs, n_terms = vectors.agg(
            count_if(col("n_terms") > 0), F.sum("n_terms")
        ).first()

        doc_freqs = (
            vectors.select(explode("terms").alias("term"))
            .groupBy("term")
            .agg(count("*").alias("df"))
        )
        idf = floor(1000 * log((2.0 * n_docs + 2) / (2 * col("df") + 1)))
        weighted_terms = (
            query_terms.join(doc_freqs, "term")
            .withColumn("weight", idf)
            .filter("weight > 0")
        )
        norm = expr(
            f"10 + (90 * cast(n_terms AS decimal(12)) * {n_docs}L) div {n_terms or 1}L"
        ).alias("norm")
        searchable_docs = vectors.filter(isnotnull("doc_id")).select(
            "doc_id", norm, "terms", "counts"
        )
        hits_path = new_scratch_path(docs.sparkSession, "search_hits")
        for block in self._blocks(weighted_terms):
            map_batches(
                searchable_docs, partial(self._search_task, block), _HITS_SCHEMA
            ).write.mode("append").parquet(hits_path)

        rank = (
            row_number()
            .over(Window.partitionBy("item_id").orderBy(desc("score"), "doc_id"))
            .alias("rank")
        )
        hits = docs.sparkSession.read.schema(_HITS_SCHEMA).parquet(hits_path)
        return hits.select("item_id", rank, "doc_id", "score").filter(
            col("rank") <= self.k
        )

    def _blocks(self, weighted_terms: DataFrame) -> Iterator[pa.Table]:
        """Yield at least one block of items with their ``terms``, shortest first. Items never span blocks."""
        items = weighted_terms.groupBy("item_id").agg(
            collect_list(struct("term", "df", "weight")).alias("terms"),
            F.sum(length("term") + 20).alias("n_bytes"),
        )
        with_offsets = exclusive_scan(
            materialize_table(items, "items"),
            ["n_bytes", "item_id"],
            {"place": "n_bytes"},
        )
        max_offset = with_offsets.agg(F.max("place")).first()[0] or 0
        for start in range(0, max_offset + 1, self.block_bytes):
            yield with_offsets.filter(
                col("place").between(start, start + self.block_bytes - 1)
            ).toArrow().sort_by("place")

    def _search_task(self, block: pa.Table, batches: Batches) -> Batches:
        """Search one partition, carrying the top-k results across trees so that earlier hits prune later searches."""
        sizes = pc.list_value_length(block["terms"]).to_numpy()
        groups = [
            _ItemGroup(block[chunk], self.k)
            for chunk in slice_by_size(sizes, _GROUP_TERMS)
        ]
        for documents in _coalesce_batches(batches):
            postings = _Postings(documents)
            for group in groups:
                for tree in postings.trees(group.vocabulary, self.tree_cells):
                    tree.search(group.queries, group.leaders)
        yield from (group.hits() for group in groups)


class _ItemGroup:
    """Query items that share the same trees, with their ``vocabulary`` sorted by descending document frequency."""

    def __init__(self, items: pa.Table, k: int):
        self._item_ids = items["item_id"].combine_chunks()
        term_lists = items["terms"].combine_chunks()
        terms, doc_freqs, weights = term_lists.flatten().flatten()
        self.vocabulary = terms.take(
            np.argsort(-doc_freqs.to_numpy(), kind="stable")
        ).unique()
        term_ids = pc.index_in(terms, self.vocabulary).to_numpy()
        self.queries = TermVectors(
            list_offsets(term_lists), term_ids, weights.to_numpy()
        )
        self.leaders = TopKDocuments(len(items), k)

    def hits(self) -> pa.RecordBatch:
        is_hit = self.leaders.scores > 0
        columns = [
            self._item_ids.take(is_hit.nonzero()[0]),
            self.leaders.doc_ids[is_hit],
            self.leaders.scores[is_hit],
        ]
        return pa.record_batch(columns, ["item_id", "doc_id", "score"])


class _Postings:
    """Term frequencies for a batch of documents, reusable across query vocabularies."""

    def __init__(self, documents: pa.RecordBatch):
        self._doc_ids = documents["doc_id"].to_numpy()
        self._norms = documents["norm"].to_numpy()
        self._owners = documents["terms"].value_parent_indices().to_numpy()
        self._terms = documents["terms"].flatten().dictionary_encode()
        self._counts = documents["counts"].flatten().to_numpy()

    def trees(self, vocabulary: pa.Array, max_cells: int) -> Iterator[DocumentTree]:
        """Yield trees that together index every document containing a term in ``vocabulary``."""
        vocab_ids = (
            pc.index_in(self._terms.dictionary, vocabulary).fill_null(-1).to_numpy()
        )
        term_ids = vocab_ids[self._terms.indices.to_numpy()]
        doc_indices = self._owners[term_ids >= 0]
        counts = self._counts[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        offsets = np.append(run_starts(doc_indices), len(doc_indices))
        docs_per_tree = max(max_cells // (2 * len(vocabulary)), 1)
        for start in range(0, len(offsets) - 1, docs_per_tree):
            bounds = offsets[start : start + docs_per_tree + 1]
            vectors = TermVectors(
                bounds - bounds[0],
                term_ids[bounds[0] : bounds[-1]],
                counts[bounds[0] : bounds[-1]],
            )
            rows = doc_indices[bounds[:-1]]
            yield DocumentTree(
                vectors, self._norms[rows], self._doc_ids[rows], len(vocabulary)
            )


def _coalesce_batches(batches: Batches) -> Batches:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _GATHERED_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _build_term_filter(query_terms: DataFrame) -> np.ndarray:
    """Build a 2 MB hash bitmap that matches every query term. False positives only cost extra storage."""
    slots = query_terms.select((crc32("term") % _FILTER_BITS).cast("int").alias("slot"))
    words = (
        slots.groupBy(shiftright("slot", 6))
        .agg(expr("bit_or(shiftleft(1L, slot % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[words[0].to_numpy()] = words[1].to_numpy()
    return bitmap


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of terms and per-text offsets. Non-ASCII bytes are never delimiters."""
    encoded = as_bytes(texts)
    codes = np.frombuffer(b" ".join([b"", *encoded, b""]).lower(), np.uint8)
    is_term_byte = (
        (codes > 127)
        | (codes - np.uint8(ord("a")) < 26)
        | (codes - np.uint8(ord("0")) < 10)
    )
    starts, ends = (
        np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1]).reshape(-1, 2).T
    )
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts).astype(np.int32)),
        pa.py_buffer(codes[is_term_byte]),
    ]
    text_offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in encoded])
    )
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers), text_offsets


def _build_term_vectors(texts: pa.Array, wanted: np.ndarray | None = None) -> pa.Array:
    """Return each text's total term count, plus the distinct terms that pass ``wanted`` and their frequencies."""
    terms, text_offsets = _terms(texts)
    encoded = terms.dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    n_distinct = max(len(encoded.dictionary), 1)
    keys = (
        np.repeat(np.arange(len(texts)) * n_distinct, np.diff(text_offsets)) + term_ids
    )
    if wanted is not None:
        slots = (
            np.fromiter(map(zlib.crc32, as_bytes(encoded.dictionary)), np.int64)
            % _FILTER_BITS
        )
        keys = keys[(wanted[slots // 64] >> (slots % 64) & 1).astype(bool)[term_ids]]
    keys, counts = np.unique(keys, return_counts=True)
    text_indices, term_ids = np.divmod(keys, n_distinct)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    term_lists = make_list_array(offsets, encoded.dictionary.take(term_ids))
    counts = make_list_array(offsets, counts.astype(np.int32))
    return make_struct_array(
        n_terms=np.diff(text_offsets), terms=term_lists, counts=counts
    )
