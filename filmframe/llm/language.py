"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. An n-gram's vector is the product of its letters'
vectors, each rotated by its distance from the n-gram's end. A text's profile is the sum of its
n-grams' vectors, and a language's prototype is the sum of its texts' profiles.

Cosine similarity grows with the square root of a text's effective number of distinct n-grams (``variety``),
so a long text in another language can outscore a short one in the target language. Dividing by that square
root gives a length-normalized score (*affinity*), which indicates whether the text is in the language at all.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    sqrt,
    try_element_at,
    when,
)

from filmframe.functions.sql import array_literal
from filmframe.llm.batches import (
    make_list_array,
    map_batches,
    map_texts,
    run_starts,
    make_struct_array,
    slice_texts,
)
from filmframe.llm.frames import filter_by_document_keys, document_key_columns
from filmframe.llm.words import encode_characters
from filmframe.sources.tables import materialize_table

UNDETERMINED = "und"
# At the default dimensionality, unrelated profiles have a cosine similarity of about 0 +/- 0.02.
MIN_SCORE = 0.05
# Quantile used as a language's baseline affinity, and the minimum sample size needed to estimate it.
_UNUSUAL_SHARE, _MIN_CALIBRATION_TEXTS = 0.05, 20
# Reject texts below this fraction of the baseline affinity, minus a noise margin that scales as 1 / sqrt(variety).
_FOREIGN_SHARE, _CHANCE_ALLOWANCE = 0.5, 2.0
_SCORING_BYTES, _TRAINING_BYTES = 1 << 19, 1 << 21
_GRAMS_PER_BLOCK, _LANGUAGES_PER_BLOCK = 512, 512
# Above roughly this many occurrences per text, a matrix product sums an n-gram faster than adding each occurrence.
_COMMON_SHARE = 0.1


def _letter_code(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


@dataclass(frozen=True)
class ProfileEncoder:
    """Encodes texts as profiles, ignoring case and collapsing each run of non-letters into a single space."""

    dimensions: int = 2_048
    gram_letters: int = 3
    seed: int = 42

    def bundle(self, texts: pa.Array, groups: np.ndarray, n_groups: int) -> np.ndarray:
        """Return one profile per group of texts: the count-weighted sum of its n-gram vectors."""
        ngram_codes, ngram_ids, text_indices = self._grams(texts)
        return self._summed(ngram_codes, ngram_ids, groups[text_indices], n_groups)

    def profiles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's profile and effective number of distinct n-grams (``variety``).

        The estimate relies on a sum of n distinct n-gram vectors having about sqrt(n) times the norm of one.
        """
        ngram_codes, ngram_ids, text_indices = self._grams(texts)
        profiles = self._summed(ngram_codes, ngram_ids, text_indices, len(texts))
        squared_norms = np.einsum("td,td->t", profiles, profiles).clip(min=1)
        return (
            profiles,
            np.bincount(text_indices, minlength=len(texts)) ** 2.0
            * self.dimensions
            / squared_norms,
        )

    def _summed(
        self,
        ngram_codes: np.ndarray,
        ngram_ids: np.ndarray,
        rows: np.ndarray,
        n_groups: int,
    ) -> np.ndarray:
        """Sum n-gram vectors per group, adding frequent n-grams by matrix product and rare ones per occurrence."""
        alphabet, letter_ids = np.unique(ngram_codes, return_inverse=True)
        vectors = np.pad(
            self.letter_vectors(alphabet), ((0, 0), (self.gram_letters - 1, 0)), "wrap"
        )

        def encode_ngrams(ids: np.ndarray) -> np.ndarray:
            product = vectors[letter_ids[ids, 0], : self.dimensions]
            for offset in range(1, self.gram_letters):
                product *= vectors[
                    letter_ids[ids, offset], offset : offset + self.dimensions
                ]
            return product

        profiles = np.zeros((n_groups, self.dimensions))
        is_frequent = np.bincount(ngram_ids) > 2 + n_groups * _COMMON_SHARE
        frequent_ids = np.flatnonzero(is_frequent)
        frequent_mask = is_frequent[ngram_ids]
        flat_indices = (np.cumsum(is_frequent) - 1)[
            ngram_ids[frequent_mask]
        ] * n_groups + rows[frequent_mask]
        counts = (
            np.bincount(flat_indices, minlength=len(frequent_ids) * n_groups)
            .reshape(-1, n_groups)
            .astype(np.float32)
        )
        for block in _blocks(len(frequent_ids)):
            profiles += counts[block].T @ encode_ngrams(frequent_ids[block]).astype(
                np.float32
            )
        rare_ids = ngram_ids[~frequent_mask]
        rare_rows = rows[~frequent_mask]
        for block in _blocks(len(rare_ids)):
            starts = run_starts(rare_rows[block])
            for row, row_vectors in zip(
                rare_rows[block][starts],
                np.split(encode_ngrams(rare_ids[block]), starts[1:]),
                strict=True,
            ):
                profiles[row] += row_vectors.sum(axis=0, dtype=np.int16)
        return profiles

    def _grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the letter codes of each distinct n-gram, and the n-gram id and text index of each occurrence."""
        codes, starts = encode_characters(texts, _letter_code)
        is_letter = codes > 0
        keep_indices = np.flatnonzero(
            is_letter | np.concatenate([[True], is_letter[:-1]])
        )
        codes = codes[keep_indices]
        # Adjacent texts share the space that separates them.
        separators = np.searchsorted(keep_indices, starts) - 1
        text_indices = np.repeat(np.arange(len(texts)), np.diff(separators))
        n_windows = max(len(codes) - self.gram_letters + 1, 0)
        hashes = np.zeros(n_windows, np.uint64)
        for offset in range(self.gram_letters):
            hashes *= np.uint64(0x1FFFF7)
            hashes += codes[offset : offset + n_windows]
        positions = np.flatnonzero(
            text_indices[:n_windows]
            == text_indices[self.gram_letters - 2 :][:n_windows]
        )
        encoded = pa.array(hashes[positions]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        sample_positions = np.empty(len(encoded.dictionary), np.int64)
        sample_positions[ngram_ids] = positions
        return (
            codes[sample_positions[:, None] + np.arange(self.gram_letters)],
            ngram_ids,
            text_indices[positions],
        )

    def letter_vectors(self, alphabet: np.ndarray) -> np.ndarray:
        """Derive each letter's vector from its hash, so any script is supported and all tasks get the same vectors."""
        digests = (
            hashlib.shake_128(f"{self.seed}:{code}".encode()).digest(self.dimensions)
            for code in alphabet
        )
        return (
            np.frombuffer(b"".join(digests), np.int8).reshape(-1, self.dimensions) & 2
        ) - 1


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, their unit-norm prototypes and, after :meth:`calibrated`, their baseline affinities."""

    encoder: ProfileEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray
    usual_affinity: Mapping[str, float] = field(default_factory=dict)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``variety``.

        The score is the cosine similarity to the nearest prototype, clipped at 0. Texts are not truncated, and
        ties go to the first language in sorted order. The result is ``und`` with score 0 if the text is null
        or has no letters, or if the model has no languages.
        """
        return map_texts(
            text,
            self._predict_slice,
            "lang_pred string, score double, variety double",
            _SCORING_BYTES,
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row; see :meth:`predict`.

        Null ids and duplicate rows are preserved. Empty input gives an empty result.
        """
        predictions = docs.select("doc_id", self.predict("text").alias("found"))
        return predictions.select("doc_id", "found.lang_pred", "found.score")

    def calibrated(self, docs: DataFrame) -> LanguageModel:
        """Return a copy with per-language baseline affinities, estimated in one scan of the rows with a ``lang``.

        The baseline is a low quantile, so a large group of duplicates cannot raise it above typical texts. Null
        texts and texts without letters are ignored. A language with few texts uses the lower of its own baseline
        and the pooled baseline of all languages. If the pooled sample is also too small, no baselines are set.
        """
        return self._calibrated_on(
            docs.filter("lang IS NOT NULL").select(self.predict("text").alias("found"))
        )

    def keep_recognized(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows in a known language or, if the model has no languages, to rows containing a letter.

        Cosine similarity must exceed ``min_score``, which drops null texts and unknown scripts. A calibrated
        model also drops texts far below the baseline affinity: other languages in a known script, and gibberish.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(r"\p{L}"))
        return docs.filter(self._recognizes(self.predict("text"), min_score))

    def calibrate_and_keep(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the same rows as ``calibrated(docs).keep_recognized(docs)``, scoring each text only once.

        Scores are materialized without the texts and reused for both steps. Null texts are dropped, null ids
        do not affect filtering, and duplicate rows are kept or dropped together.
        """
        if not self.languages:
            return self.keep_recognized(docs, min_score)
        scored = docs.select(
            *document_key_columns(),
            isnotnull("lang").alias("labelled"),
            self.predict("text").alias("found"),
        )
        scored = materialize_table(scored, "language_scores")
        is_recognized = self._calibrated_on(scored.filter("labelled"))._recognizes(
            col("found"), min_score
        )
        return filter_by_document_keys(docs, scored.filter(~is_recognized), "anti")

    def _calibrated_on(self, scored: DataFrame) -> LanguageModel:
        predictions = scored.select("found.*")
        affinity = when(col("score") > 0, col("score") / sqrt("variety"))
        stats = predictions.rollup("lang_pred").agg(
            percentile_approx(affinity, _UNUSUAL_SHARE), count(affinity)
        )
        language_stats = {
            language: (value, n) for language, value, n in stats.collect() if n
        }
        pooled, n_pooled = language_stats.pop(None, (None, 0))
        if n_pooled < _MIN_CALIBRATION_TEXTS:
            return replace(self, usual_affinity={})
        baselines = {
            name: value if n >= _MIN_CALIBRATION_TEXTS else min(value, pooled)
            for name, (value, n) in language_stats.items()
        }
        return replace(
            self, usual_affinity=dict.fromkeys(self.languages, pooled) | baselines
        )

    def _recognizes(self, prediction: Column, min_score: float) -> Column:
        affinities = [
            self.usual_affinity.get(language, 0.0) for language in self.languages
        ]
        baselines = map_from_arrays(
            array_literal(self.languages, "string"), array_literal(affinities, "double")
        )
        threshold = try_element_at(baselines, prediction.lang_pred) * (
            _FOREIGN_SHARE * sqrt(prediction.variety) - _CHANCE_ALLOWANCE
        )
        return prediction.score > greatest(threshold, lit(min_score))

    def _predict_slice(self, texts: pa.Array) -> pa.Array:
        lang_ids, scores, variety = self._nearest(texts)
        return make_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(lang_ids),
            score=scores,
            variety=variety,
        )

    def _nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language index (``len(languages)`` if undetermined), cosine similarity and variety."""
        lang_ids, (scores, variety) = np.full(
            len(texts), len(self.languages)
        ), np.zeros((2, len(texts)))
        if self.languages:
            valid_rows = np.flatnonzero(
                pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            )
            profiles, variety = self.encoder.profiles(texts)
            profiles, scores[valid_rows] = _l2_normalize(profiles[valid_rows]), -np.inf
            for block in _blocks(len(self.languages), _LANGUAGES_PER_BLOCK):
                similarities = np.einsum("td,ld->tl", profiles, self.prototypes[block])
                is_better = similarities.max(axis=1) > scores[valid_rows]
                lang_ids[valid_rows[is_better]] = block.start + similarities[
                    is_better
                ].argmax(axis=1)
                scores[valid_rows[is_better]] = similarities[is_better].max(axis=1)
        return lang_ids, scores.clip(0, 1), variety


def fit_languages(
    docs: DataFrame, encoder: ProfileEncoder = ProfileEncoder()
) -> LanguageModel:
    """Fit one prototype per ``lang`` value, using all rows with non-null ``lang`` and ``text``.

    Each task emits one partial sum per language, regardless of row count. Rows are not deduplicated.
    A prototype takes 16 KB, so a model of all the world's languages would take about 100 MB.
    """
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).filter("lang IS NOT NULL")

    def sum_partition_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: Counter[str] = Counter()
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_texts(batch["text"], _TRAINING_BYTES)
        ):
            encoded = rows["lang"].dictionary_encode()
            profiles = encoder.bundle(
                rows["text"], encoded.indices.to_numpy(), len(encoded.dictionary)
            )
            for language, profile in zip(
                encoded.dictionary.to_pylist(), profiles, strict=True
            ):
                sums[language] += profile.astype(np.int64)
        for language, profile in sums.items():
            yield pa.record_batch(
                {
                    "lang": [language],
                    "profile": make_list_array([0, len(profile)], profile),
                }
            )

    partial_sums = map_batches(
        labelled.filter("text IS NOT NULL"),
        sum_partition_profiles,
        "lang string, profile array<bigint>",
    )
    components = (
        partial_sums.select("lang", posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    table = components.toArrow().sort_by([("lang", "ascending"), ("pos", "ascending")])
    prototypes = (
        table["sum"].to_numpy().reshape(-1, encoder.dimensions).astype(np.float64)
    )
    return LanguageModel(
        encoder, tuple(table["lang"].unique().to_pylist()), _l2_normalize(prototypes)
    )


def _blocks(n: int, size: int = _GRAMS_PER_BLOCK) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n, size))


def _l2_normalize(profiles: np.ndarray) -> np.ndarray:
    """Scale profiles to unit norm. They are integer-valued, so the clip only affects zero vectors, which stay zero."""
    return profiles / np.linalg.norm(profiles, axis=1, keepdims=True).clip(min=1)
