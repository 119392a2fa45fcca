"""Find and remove documents that contain items from an evaluation benchmark.

The LSH keys of the item windows (see :mod:`.cgk`) are stored in an index table. Corpus keys are prefiltered with
a Bloom filter of the index and joined to it, and each candidate text-item pair is verified by alignment.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    struct,
)

from filmframe.llm.alignment import MATCHES_TYPE, verified_copies
from filmframe.llm.batches import (
    Batches,
    list_offsets,
    make_list_array,
    map_batches,
    map_texts,
    make_struct_array,
    slice_texts,
)
from filmframe.llm.cgk import Walk, allowed_edits, group_size, sample_walks_for_recall
from filmframe.llm.frames import filter_by_document_keys, document_key_columns
from filmframe.llm.key_filters import BloomFilter, build_filters
from filmframe.llm.words import Words
from filmframe.operators.joins import lookup, salted_lookup
from filmframe.runtime import new_scratch_path, spread
from filmframe.sources.tables import materialize_table

_ITEM_SCHEMA = "words array<bigint>, size bigint, size_group bigint, edits bigint"
_INDEX_SCHEMA = (
    "part int, key bigint, place bigint, item_no bigint, size bigint, edits bigint"
)
_CANDIDATE_SCHEMA = "doc_id bigint, text_hash bigint, text string, hits array<struct<key: bigint, anchor: bigint>>"
_SLICE_BYTES = 1 << 21
# Hot keys with more entries than this, e.g. from a prompt shared by all items, are not expanded to their items.
_MAX_KEY_ENTRIES = 64
_WORDS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class Decontaminator:
    """Detects passages that differ from a benchmark item in at most ``max_edit_rate`` of its words.

    Matching ignores case, punctuation and whitespace. Exact matches are always found, and matches with the
    maximum number of edits are found with probability ``target_recall``. Every reported distance is verified.

    Each task holds at most ``filter_bytes`` of Bloom filters. If the benchmark needs more, the walks are split
    across several scans, so no embedding is recomputed. Only texts with a Bloom filter hit are shuffled.
    """

    max_edit_rate: float = 0.2
    target_recall: float = 0.95
    min_item_words: int = 8
    """Shorter items can match by chance. Their matches are reported but never cause a document to be dropped."""
    filter_bytes: int = 128 << 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.max_edit_rate < 1:
            raise ValueError("max_edit_rate must be at least 0 and below 1")

    def find(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document and matching item of ``benchmark`` (``item_id``, ``text``).

        The columns are ``doc_id``, ``item_id``, the edit ``distance`` in words, and the ``start`` and ``end``
        code point offsets of the closest match (the earliest on ties). Texts are searched in full. Null and
        empty texts and items match nothing, null ids are preserved, and duplicate rows are each reported.
        The result is empty if either input is empty.
        """
        return self._copies(docs, benchmark, 1).drop("text_hash")

    def drop(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop the documents in which :meth:`find` matches an item of at least ``min_item_words`` words."""
        return filter_by_document_keys(
            docs,
            materialize_table(
                self._copies(docs, benchmark, self.min_item_words), "leaks"
            ),
            "anti",
        )

    def _copies(
        self, docs: DataFrame, benchmark: DataFrame, min_words: int
    ) -> DataFrame:
        features = map_texts(
            "text",
            partial(_compute_item_features, self.max_edit_rate),
            _ITEM_SCHEMA,
            _SLICE_BYTES,
        ).alias("item")
        items = (
            spread(benchmark)
            .select(col("item_id").cast("bigint"), features)
            .select("item_id", "item.*")
        )
        items = materialize_table(
            items.withColumn("item_no", monotonically_increasing_id()), "items"
        )
        items = items.filter(col("size") >= max(min_words, 1))
        walks = [
            walk
            for (size,) in sorted(items.select("size_group").distinct().collect())
            for walk in sample_walks_for_recall(
                size, self.max_edit_rate, self.target_recall, self.seed
            )
        ]
        index = materialize_table(
            map_batches(items, partial(_build_index_entries, walks), _INDEX_SCHEMA),
            "item_keys",
        )

        texts = docs.select(*document_key_columns(), col("text").cast("string"))
        scratch_path = new_scratch_path(docs.sparkSession, "suspects")
        for scan, filters in enumerate(build_filters(index, self.filter_bytes)):
            scan_candidates = map_batches(
                texts, partial(_find_candidates, walks, filters), _CANDIDATE_SCHEMA
            )
            scan_candidates.withColumn("scan", lit(scan)).write.mode("append").parquet(
                scratch_path
            )
        suspects = docs.sparkSession.read.parquet(scratch_path)
        # Verify identical texts once, then join the result back to all their rows from a single scan.
        matches = _verified(_candidates(suspects, index, items), suspects, items)
        doc_matches = salted_lookup(
            suspects.select("doc_id", "text_hash", "scan"),
            matches,
            ["text_hash", "scan"],
            "doc_id",
        )
        return doc_matches.select("doc_id", "text_hash", inline("copies"))


def _compute_item_features(max_edit_rate: float, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    hashes = make_list_array(words.offsets, words.hashes().view(np.int64))
    sizes = np.diff(words.offsets)
    return make_struct_array(
        words=hashes,
        size=sizes,
        size_group=group_size(sizes),
        edits=allowed_edits(sizes, max_edit_rate),
    )


def _build_index_entries(walks: Sequence[Walk], batches: Batches) -> Batches:
    """Yield each item's keys for the walks of its size group, with their word offsets in the item as ``place``."""
    for items in batches:
        symbols = items["words"].flatten().to_numpy().astype(np.uint32)
        offsets = list_offsets(items["words"])
        for part, walk in enumerate(walks):
            group_rows = np.flatnonzero(items["size_group"].to_numpy() == walk.size)
            for keys, positions in walk.item_keys(
                symbols, offsets[group_rows], np.diff(offsets)[group_rows]
            ):
                rows = np.searchsorted(offsets, positions, "right") - 1
                entries = {
                    "part": np.full(len(keys), part, np.int32),
                    "key": keys,
                    "place": positions - offsets[rows],
                }
                yield pa.record_batch(
                    entries
                    | {
                        name: items[name].take(rows)
                        for name in ("item_no", "size", "edits")
                    }
                )


def _find_candidates(
    walks: Sequence[Walk], filters: Mapping[int, BloomFilter], batches: Batches
) -> Batches:
    """Yield the rows with Bloom filter hits. Each hit has a key and its starting word offset as ``anchor``."""
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"], _SLICE_BYTES)
    ):
        words = Words(rows["text"].fill_null(""))
        symbols = words.hashes().astype(np.uint32)
        hit_chunks = [np.empty((2, 0), np.int64)]
        for part, bloom_filter in filters.items():
            hit_chunks += map(
                np.stack, walks[part].text_keys(symbols, words.offsets, bloom_filter)
            )
        keys, positions = np.concatenate(hit_chunks, axis=1)
        order = np.argsort(positions)
        keys, positions = keys[order], positions[order]
        hit_offsets = np.searchsorted(positions, words.offsets)
        hits = make_struct_array(
            key=keys, anchor=positions - words.offsets[words.text_of(positions)]
        )
        yield rows.append_column("hits", make_list_array(hit_offsets, hits)).filter(
            np.diff(hit_offsets) > 0
        )


def _candidates(suspects: DataFrame, index: DataFrame, items: DataFrame) -> DataFrame:
    """Return candidate (``text_hash``, ``item_no``) pairs with the estimated word offset of the match as ``start``."""
    hits = suspects.select("text_hash", inline("hits")).distinct()
    matched_entries = materialize_table(
        index.join(suspects.select(explode("hits.key").alias("key")).distinct(), "key"),
        "met_keys",
    )
    search_radius = col("size") + 2 * col("edits")
    key_stats = matched_entries.groupBy("key").agg(
        count("*").alias("n_entries"), F.max(search_radius).alias("reach")
    )
    hot_keys = materialize_table(
        key_stats.filter(col("n_entries") > _MAX_KEY_ENTRIES).drop("n_entries"),
        "crowded_keys",
    )
    entries = collect_list(struct("item_no", "place", "edits")).alias("entries")
    flagged_entries = lookup(matched_entries, hot_keys, ["key"], "item_no")
    postings = flagged_entries.filter(isnull("reach")).groupBy("key").agg(entries)
    joined = salted_lookup(
        hits,
        postings.unionByName(hot_keys, allowMissingColumns=True),
        ["key"],
        "text_hash",
    )
    candidates = joined.select("text_hash", "anchor", inline("entries"))
    if not hot_keys.isEmpty():
        hot_key_items = items.join(
            flagged_entries.dropna(subset="reach").select("item_no").distinct(),
            "item_no",
        )
        candidates = candidates.unionByName(
            _match_by_rare_words(joined.dropna(subset="reach"), suspects, hot_key_items)
        )
    return candidates.select(
        "text_hash", "item_no", "edits", (col("anchor") - col("place")).alias("start")
    )


def _match_by_rare_words(
    hits: DataFrame, suspects: DataFrame, items: DataFrame
) -> DataFrame:
    """Match hot-key items on rare words. This is lossless: e edits leave one of the e + 1 rarest words intact."""
    words = materialize_table(
        items.select("item_no", "edits", posexplode("words").alias("place", "word")),
        "item_words",
    )
    words_with_counts = salted_lookup(
        words, words.groupBy("word").count(), ["word"], "item_no"
    )
    rarity_rank = row_number().over(
        Window.partitionBy("item_no").orderBy("count", "place")
    )
    rare_words = words_with_counts.withColumn("rarity", rarity_rank).filter(
        col("rarity") <= col("edits") + 1
    )

    low = greatest(col("anchor") - col("reach"), lit(0))
    high = col("anchor") + col("reach")
    spans = hits.groupBy("text_hash").agg(
        F.min(low).alias("low"), F.max(high).alias("high")
    )
    all_words = map_texts(
        "text", partial(_compute_item_features, 0.0), _ITEM_SCHEMA, _SLICE_BYTES
    )["words"]
    span_words = F.slice(
        all_words, (col("low") + 1).cast("int"), (col("high") - col("low")).cast("int")
    )
    passages = _with_text(spans, suspects).select(
        "text_hash", "low", posexplode(span_words).alias("offset", "word")
    )
    anchor = (col("low") + col("offset")).alias("anchor")
    return passages.join(rare_words, "word").select(
        "text_hash", anchor, "item_no", "place", "edits"
    )


def _verified(
    candidates: DataFrame, suspects: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each text's closest match per item in ``copies``. Nearby candidate starts are aligned as one passage."""
    start, edits = col("start"), col("edits")
    spans = candidates.groupBy(
        "text_hash", "item_no", floor(start / (2 * edits + 1))
    ).agg(F.min(start - edits).alias("low"), F.max(start + edits).alias("high"))
    cumulative_words = F.sum("size").over(
        Window.partitionBy("text_hash").orderBy("item_no", "low")
    )
    candidate_batches = (
        spans.join(items, "item_no")
        .withColumns(
            {
                "high": col("high") + col("size"),
                "lot": floor(cumulative_words / _WORDS_PER_BATCH),
            }
        )
        .groupBy("text_hash", "lot")
        .agg(
            collect_list(
                struct("item_no", "item_id", "words", "edits", "low", "high")
            ).alias("suspicions")
        )
    )
    matches = map_texts(
        "text", verified_copies, MATCHES_TYPE, _SLICE_BYTES, "suspicions"
    )
    return (
        _with_text(candidate_batches, suspects)
        .select("text_hash", "scan", inline(matches))
        .groupBy("text_hash", "scan", "item_no")
        .agg(F.min(struct("item_id", "distance", "start", "end")).alias("copy"))
        .groupBy("text_hash", "scan")
        .agg(collect_list("copy").alias("copies"))
    )


def _with_text(df: DataFrame, suspects: DataFrame) -> DataFrame:
    texts = suspects.groupBy("text_hash").agg(
        F.min("scan").alias("scan"), first("text").alias("text")
    )
    return df.join(texts, "text_hash")
