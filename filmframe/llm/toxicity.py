"""Detect toxic passages as the maximal scoring segments of a text's word log-odds.

Words are scored by their log-odds of occurring in a toxic document, under a Dirichlet prior (Monroe,
Colaresi and Quinn, 2008). One linear scan finds all maximal segments (Ruzzo and Tompa, 1999). Their
scores in clean text follow an extreme-value distribution, which gives each segment's significance for
the text's length and a way to combine several segments (Karlin and Altschul, 1993).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from filmframe.llm.batches import (
    make_list_array,
    map_texts,
    sizes_to_offsets,
    run_starts,
    make_struct_array,
)
from filmframe.llm.frames import bounded_sample
from filmframe.llm.words import Words, splitmix64_finalize
from filmframe.operators.joins import salted_lookup
from filmframe.sources.tables import materialize_table

MAX_LABELS = 500_000
# Maximum number of tokens shipped with the tasks, at 16 bytes each. A larger lexicon is joined to the texts.
MAX_BROADCAST_TOKENS = 2_000_000
# E-value cutoff for a passage: the expected number scoring at least as high in clean text of the same length.
SIGNIFICANCE = 0.05
# An out-of-vocabulary word is scored by its prefix of this length, which covers unseen inflections.
STEM_LETTERS = 4
# The Dirichlet prior's pseudo-count per token, split between the classes in proportion to their sizes.
PRIOR_COUNT = 2.0
# Minimum absolute log-odds and likelihood-ratio statistic for a token to get its own score; the rest are pooled.
MIN_LOG_ODDS, MIN_G_STATISTIC = 1.5, 15.0
# Per-word penalty that stops a passage from extending through harmless text.
WORD_COST = 0.02
CALIBRATION_FOLDS = 4

_SLICE_BYTES = 1 << 19
_SCAN_TYPE = "n_words bigint, segments array<struct<start: bigint, end: bigint, log_odds: double>>"
_EVIDENCE_STEP, _MAX_EVIDENCE = 0.25, 100.0
# Exact log-odds would have a decay rate of 1. A much steeper fit only reflects a few similar segments.
_MAX_DECAY = 3.0


@dataclass(frozen=True)
class Lexicon:
    """A ``table`` of ``log_odds`` for hashed words and stems, with a pooled ``background`` score for all others."""

    table: DataFrame
    background: float
    is_small: bool

    def scan(self, rows: DataFrame) -> DataFrame:
        """Replace ``text`` with ``scan``, a struct of its ``n_words`` and all its maximal ``segments``.

        A small lexicon is shipped with the tasks. For a large one, each text is joined to its matching entries.
        """
        passthrough_cols = [name for name in rows.columns if name != "text"]
        background = self.background
        if self.is_small:
            tokens, log_odds = (
                column.to_numpy()
                for column in self.table.toArrow().sort_by("token").columns
            )
            scan = map_texts(
                "text",
                partial(_scan_texts, tokens, log_odds, background),
                _SCAN_TYPE,
                _SLICE_BYTES,
            )
            return rows.select(*passthrough_cols, scan.alias("scan"))

        def scan_with_entries(texts: pa.Array, entries: pa.ListArray) -> pa.Array:
            tokens, log_odds = (
                field.to_numpy()
                for field in entries.flatten().sort(by="token").flatten()
            )
            return _scan_texts(tokens, log_odds, background, texts)

        numbered = materialize_table(
            rows.withColumn("row_no", monotonically_increasing_id()), "numbered_texts"
        )
        matched_tokens = salted_lookup(
            numbered.select("row_no", _explode_tokens()),
            self.table,
            ["token"],
            "row_no",
        ).dropna()
        entries = matched_tokens.groupBy("row_no").agg(
            collect_list(struct("token", "log_odds")).alias("entries")
        )
        scan = map_texts("text", scan_with_entries, _SCAN_TYPE, _SLICE_BYTES, "entries")
        return numbered.join(entries, "row_no", "left").select(
            *passthrough_cols, scan.alias("scan")
        )


def _scan_texts(
    tokens: np.ndarray, log_odds: np.ndarray, background: float, texts: pa.Array
) -> pa.Array:
    words = Words(texts)
    scores = np.full(words.offsets[-1], background)
    for text_tokens in _hash_stems_and_words(words) if len(tokens) else ():
        indices = np.searchsorted(tokens[:-1], text_tokens)
        in_lexicon = tokens[indices] == text_tokens
        scores[in_lexicon] = log_odds[indices[in_lexicon]]
    scores -= WORD_COST
    segment_rows = [
        (words.offsets[text_idx] + first, words.offsets[text_idx] + last, total)
        for text_idx in np.unique(words.text_of(np.flatnonzero(scores > 0)))
        for first, last, total in maximal_segments(
            scores[words.offsets[text_idx] : words.offsets[text_idx + 1]]
        )
    ]
    first_indices, last_indices, totals = np.array(segment_rows).reshape(-1, 3).T
    segments = make_struct_array(
        **words.spans(first_indices.astype(np.int64), last_indices.astype(np.int64)),
        log_odds=totals,
    )
    return make_struct_array(
        n_words=np.diff(words.offsets),
        segments=make_list_array(
            np.searchsorted(first_indices, words.offsets), segments
        ),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration parameters.

    Clean text of n words is expected to contain ``rate * n * exp(-decay * s)`` segments scoring at least s.
    A document is toxic if its evidence (negative log-probability in clean text) is at least ``threshold``.
    """

    lexicon: Lexicon
    rate: float
    decay: float
    threshold: float = -math.log(SIGNIFICANCE)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` from 0 to 1, ``predicted`` label and significant ``passages``.

        A passage has ``start`` and ``end`` in code points, ``log_odds`` and ``evidence``. Texts are
        scanned in full. A text with no positive-scoring word, such as a null or empty text, scores 0.
        Null ids are preserved, duplicate rows are each scored, and empty input returns no rows.
        """
        with_evidence = self.weigh(self.lexicon.scan(docs.select("doc_id", "text")))
        score = coalesce(1 / (1 + exp(self.threshold - col("evidence"))), lit(0.0))
        return with_evidence.select(
            "doc_id",
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
            "passages",
        )

    def weigh(self, scanned: DataFrame) -> DataFrame:
        """Derive ``passages`` and ``evidence`` from the ``scan`` column.

        The evidence is that of the best segment or of all passages combined, whichever is greater.
        """
        log_search_space = log(self.rate * col("scan.n_words"))
        segments = transform(
            "scan.segments",
            lambda s: s.withField(
                "evidence", self.decay * s.log_odds - log_search_space
            ),
        )
        scored = scanned.withColumn("segments", segments)
        scored = scored.withColumn(
            "passages",
            F.filter("segments", lambda s: s.evidence >= -math.log(SIGNIFICANCE)),
        )
        # r passages with total evidence x have a probability of approximately exp(-x) x^(r-1) / (r! (r-1)!).
        r = size("passages")
        x = aggregate(
            "passages.evidence", lit(0.0), lambda total, evidence: total + evidence
        )
        log_factorial = aggregate(
            sequence(lit(1), r), lit(0.0), lambda total, i: total + log(i)
        )
        combined_evidence = when(
            r > 1, x - (r - 1) * log(x) + 2 * log_factorial - log(r)
        )
        return scored.withColumn(
            "evidence", greatest(array_max("segments.evidence"), combined_evidence)
        )


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of every maximal scoring subsequence, in linear time."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    # Each candidate stores its bounds, the prefix sums before and after it, and the stack index of the
    # nearest earlier candidate with a lower starting sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for last, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
        strict=True,
    ):
        first, lower_idx = last, len(stack) - 1
        while lower_idx >= 0:
            other_first, _, other_low, other_high, next_lower_idx = stack[lower_idx]
            if other_low < low:
                if other_high >= high:
                    break
                first, low = other_first, other_low
                del stack[lower_idx:]
            lower_idx = next_lower_idx
        stack.append((first, last, low, high, lower_idx))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_shipped: int = MAX_BROADCAST_TOKENS,
) -> ToxicityModel:
    """Fit a model on at most ``max_labels`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The lexicon keeps every informative token, with no size limit. The model is calibrated on a holdout set,
    then the lexicon is refit on all examples. Null labels and ids are skipped, an id with both labels is
    toxic, and duplicates count once. If either class has no examples, every text scores 0.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    texts = docs.select("doc_id", "text")
    deduplicated_labels = _deduplicate_labels(
        texts.join(
            broadcast(bounded_sample(doc_labels, "doc_id", max_labels)), "doc_id"
        )
    )
    is_holdout = pmod(xxhash64("doc_id"), lit(CALIBRATION_FOLDS)) == 0
    examples = texts.join(broadcast(deduplicated_labels), "doc_id").withColumn(
        "set_aside", is_holdout
    )

    is_toxic = col("toxic")
    is_train = ~col("set_aside")
    conditions = {
        "toxic": is_toxic,
        "clean": ~is_toxic,
        "early_toxic": is_toxic & is_train,
        "early_clean": ~is_toxic & is_train,
    }
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    counts = materialize_table(
        examples.select("toxic", "set_aside", _explode_tokens())
        .groupBy("token")
        .agg(*count_exprs),
        "token_counts",
    )

    train_lexicon = _build_lexicon(
        counts, col("early_toxic"), col("early_clean"), max_shipped
    )
    model = _calibrate_model(train_lexicon, examples.filter("set_aside"))
    return replace(
        model, lexicon=_build_lexicon(counts, col("toxic"), col("clean"), max_shipped)
    )


def _hash_stems_and_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    return ~words.hashes(STEM_LETTERS).view(np.int64), words.hashes().view(np.int64)


def _explode_tokens() -> Column:
    return explode(
        map_texts("text", _distinct_tokens, "array<bigint>", _SLICE_BYTES)
    ).alias("token")


def _distinct_tokens(texts: pa.Array) -> pa.Array:
    """Return each text's distinct tokens, so that one repetitive text cannot make a word toxic."""
    words = Words(texts)
    pairs = np.column_stack(_hash_stems_and_words(words))
    sorted_tokens = (
        np.sort(tokens, axis=None) for tokens in np.split(pairs, words.offsets[1:-1])
    )
    distinct = [tokens[run_starts(tokens)] for tokens in sorted_tokens]
    return make_list_array(
        sizes_to_offsets([len(tokens) for tokens in distinct]), np.concatenate(distinct)
    )


def _minhash_signatures(texts: pa.Array, bands: int = 4, rows: int = 3) -> pa.Array:
    """Compute MinHash bands over word bigrams; near-duplicates almost always match in at least one band."""
    words = Words(texts)
    hashes = words.hashes()
    non_empty = np.flatnonzero(np.diff(words.offsets))
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[non_empty]] = 0
    bigram_hashes = hashes + splitmix64_finalize(prev_hashes)
    signatures = np.zeros((len(texts), bands), np.uint64)
    for permutation in range(bands * rows):
        bigram_hashes = splitmix64_finalize(bigram_hashes)
        signatures[non_empty, permutation % bands] += np.minimum.reduceat(
            bigram_hashes, words.offsets[non_empty]
        )
    return make_list_array(
        np.arange(len(texts) + 1) * bands, signatures.ravel().view(np.int64)
    )


def _deduplicate_labels(labelled: DataFrame) -> DataFrame:
    """Drop the labels of near-duplicates with higher ids, as a large cluster would bias all its words to its label."""
    signature = explode(
        map_texts("text", _minhash_signatures, "array<bigint>", _SLICE_BYTES)
    ).alias("signature")
    signatures = materialize_table(
        labelled.select("doc_id", "toxic", signature), "copy_signatures"
    )
    canonical_ids = signatures.groupBy("toxic", "signature").agg(
        F.min("doc_id").alias("doc_id")
    )
    duplicates = signatures.join(
        canonical_ids, ["toxic", "signature", "doc_id"], "anti"
    )
    return materialize_table(
        signatures.select("doc_id", "toxic")
        .distinct()
        .join(duplicates, "doc_id", "anti"),
        "original_labels",
    )


def _build_lexicon(
    counts: DataFrame, toxic_count: Column, clean_count: Column, max_shipped: int
) -> Lexicon:
    n_toxic, n_clean = counts.agg(F.sum(toxic_count), F.sum(clean_count)).first()
    if not n_toxic or not n_clean:
        return Lexicon(
            counts.limit(0).select("token", lit(0.0).alias("log_odds")),
            0.0,
            is_small=True,
        )
    toxic_share = n_toxic / (n_toxic + n_clean)

    def compute_g_term(count: Column, expected_share: float) -> Column:
        return when(
            count > 0,
            2 * count * log(count / ((toxic_count + clean_count) * expected_share)),
        ).otherwise(0.0)

    log_odds = log(toxic_count / toxic_share + PRIOR_COUNT) - log(
        clean_count / (1 - toxic_share) + PRIOR_COUNT
    )
    g_statistic = compute_g_term(toxic_count, toxic_share) + compute_g_term(
        clean_count, 1 - toxic_share
    )
    selected_tokens = counts.filter(
        (F.abs(log_odds) >= MIN_LOG_ODDS) & (g_statistic >= MIN_G_STATISTIC)
    )
    n_tokens, selected_toxic, selected_clean = (
        n or 0
        for n in selected_tokens.agg(
            F.count("*"), F.sum(toxic_count), F.sum(clean_count)
        ).first()
    )
    pooled_toxic = (n_toxic - selected_toxic) / toxic_share
    pooled_clean = (n_clean - selected_clean) / (1 - toxic_share)
    # The extreme-value distribution only applies if background words lower the score.
    background = min(
        math.log((pooled_toxic + PRIOR_COUNT) / (pooled_clean + PRIOR_COUNT)), 0.0
    )
    return Lexicon(
        selected_tokens.select("token", log_odds.alias("log_odds")),
        background,
        n_tokens <= max_shipped,
    )


def _calibrate_model(lexicon: Lexicon, examples: DataFrame) -> ToxicityModel:
    """Fit the tail distribution of segment scores in clean examples and pick the threshold with the fewest errors."""
    scanned = materialize_table(
        lexicon.scan(examples.select("toxic", "text")), "calibration_segments"
    )
    min_score = MIN_LOG_ODDS - WORD_COST
    excess = aggregate(
        "scan.segments.log_odds",
        lit(0.0),
        lambda total, score: total + score - min_score,
    )
    clean_totals = scanned.filter(~col("toxic")).agg(
        F.sum("scan.n_words"), F.sum(size("scan.segments")), F.sum(excess)
    )
    # Excesses over the minimum score are exponentially distributed. One pseudo-observation of 1 keeps the fit finite.
    n_words, n_segments, total_excess = (
        (value or 0) + 1 for value in clean_totals.first()
    )
    decay = min(n_segments / total_excess, _MAX_DECAY)
    model = ToxicityModel(
        lexicon, rate=n_segments / n_words * math.exp(decay * min_score), decay=decay
    )

    evidence_bin = (
        floor(least("evidence", lit(_MAX_EVIDENCE)) / _EVIDENCE_STEP) * _EVIDENCE_STEP
    )
    histogram = (
        model.weigh(scanned)
        .filter(col("evidence").isNotNull())
        .groupBy(evidence_bin, "toxic")
        .count()
        .collect()
    )
    thresholds = np.arange(
        math.ceil(model.threshold), _MAX_EVIDENCE, _EVIDENCE_STEP
    ).tolist()

    def count_errors(threshold: float) -> int:
        return sum(
            n
            for evidence, is_toxic, n in histogram
            if (evidence >= threshold) != is_toxic
        )

    return replace(model, threshold=min(thresholds, key=count_errors))
