"""Group the spelling variants in a corpus by canonical form."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    left,
    length,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    sequence,
    struct,
    substr,
    translate,
    when,
)

from filmframe.llm.trie_frontier import MAX_LEVELS, STATES_PER_TASK, find_one_edit_pairs
from filmframe.operators.joins import choose_lookup_join
from filmframe.sources.tables import materialize_table

LATIN_LETTERS = "A-Za-zÀ-ÿ"


@dataclass(frozen=True)
class SpellingVariants:
    """Links each word to a neighbour at edit distance 1 that is at least ``dominance`` times as frequent.

    Words are runs of ``letters`` with at least ``min_length`` code points and ``min_count`` occurrences.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: float = 5
    letters: str = LATIN_LETTERS
    max_levels: int = MAX_LEVELS
    """Maximum trie depth. Affects performance only, not the result."""
    states_per_task: int = STATES_PER_TASK
    """Joins are salted when a node has more states than this. Does not affect the result."""

    def __post_init__(self) -> None:
        if self.dominance <= 1 or min(self.min_length, self.max_levels) < 1:
            raise ValueError(
                "dominance must be above 1, and min_length and max_levels at least 1"
            )

    def occurrences(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``word`` for every run of at least ``min_length`` letters, with A-Z lowercased.

        Texts are scanned in full. Null and empty texts produce no rows, null ids are preserved, and duplicate
        rows are each counted.
        """
        runs = regexp_extract_all(
            "text", lit(f"[{self.letters}]{{{self.min_length},}}"), 0
        )
        # lower() also changes non-ASCII capitals, so it is only used as a fast path for pure ASCII.
        lowercased = when(octet_length("run") == length("run"), lower("run")).otherwise(
            translate("run", string.ascii_uppercase, string.ascii_lowercase)
        )
        return docs.select("doc_id", explode(runs).alias("run")).select(
            "doc_id", lowercased.alias("word")
        )

    def group(self, occurrences: DataFrame) -> DataFrame:
        """Return one row per distinct ``word`` in ``occurrences`` that meets ``min_length`` and ``min_count``.

        ``n`` counts its occurrences and ``n_near`` its neighbours. ``form`` is the most frequent neighbour (the
        first by code point on ties) if it meets the ``dominance`` ratio; otherwise both it and its count
        ``form_n`` are null. ``root`` is the last form in the chain, or the word itself if it has no form. Null
        words are skipped, words of any length are compared in full, and empty input returns no rows.
        """
        counts = (
            occurrences.filter(length("word") >= self.min_length)
            .groupBy("word")
            .agg(count("*").alias("n"))
        )
        frequent = counts.filter(col("n") >= self.min_count)
        words = materialize_table(
            frequent.withColumn("word_id", monotonically_increasing_id()), "words"
        )
        top_neighbour = F.min(struct(-col("near.n"), "near"))["near"]
        neighbour_stats = (
            self._neighbours(words)
            .groupBy("word")
            .agg(count("*").alias("n_near"), top_neighbour.alias("best"))
        )
        form = when(col("best.n") >= self.dominance * col("n"), col("best"))
        word_forms = words.join(neighbour_stats, "word", "left").select(
            "word",
            form["word"].alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            form["n"].alias("form_n"),
        )
        word_forms = materialize_table(word_forms, "word_forms")
        with_roots = word_forms.join(
            self._roots(word_forms), "word", "left"
        ).withColumn("root", coalesce("root", "word"))
        return with_roots.select("word", "form", "root", "n", "n_near", "form_n")

    def _neighbours(self, words: DataFrame) -> DataFrame:
        """Pair each ``word`` with each of its neighbours as ``near``, a struct of ``word`` and ``n``."""
        pairs = find_one_edit_pairs(words, self.max_levels, self.states_per_task)
        for join_key, alias in (("word_id", "one"), ("near_id", "other")):
            pairs = pairs.join(
                words.select(
                    col("word_id").alias(join_key), struct("word", "n").alias(alias)
                ),
                join_key,
            )
        verified_pairs = pairs.filter(
            _is_one_edit_apart(col("one.word"), col("other.word"))
        )
        return verified_pairs.selectExpr(
            "stack(2, one.word, other, other.word, one) AS (word, near)"
        )

    def _roots(self, word_forms: DataFrame) -> DataFrame:
        """Return ``word`` and ``root`` for words that have a form, using pointer jumping.

        Each iteration doubles the number of hops. Counts grow by a factor of at least ``dominance`` per hop,
        which bounds the chain length.
        """
        variants = word_forms.filter(isnotnull("form"))
        max_count_ratio = variants.agg(F.max("form_n") / F.min("n")).first()[0] or 1
        roots = variants.select("word", col("form").alias("root"))
        n_hops = 1
        # Each hop changes a root's length by at most one, so this size estimate roughly holds across iterations.
        lookup = choose_lookup_join(roots)
        while n_hops < math.log(max_count_ratio, self.dominance):
            next_roots = lookup(
                roots, roots.toDF("root", "next_root"), ["root"], "word"
            )
            roots = materialize_table(
                next_roots.select("word", coalesce("next_root", "root").alias("root")),
                "word_roots",
            )
            n_hops *= 2
        return roots


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    """Return whether deleting or replacing one code point of ``word`` gives ``other``.

    The common prefix is found by binary search, since ``levenshtein`` takes quadratic time even with a threshold.
    """

    def extend_prefix(prefix_len: Column, exponent: Column) -> Column:
        candidate_len = prefix_len + F.pow(2, exponent).cast("int")
        return when(
            left(word, candidate_len) == left(other, candidate_len), candidate_len
        ).otherwise(prefix_len)

    def suffixes_match(prefix_len: Column) -> Column:
        suffixes = (substr(other, prefix_len + offset) for offset in (1, 2))
        return (word != other) & substr(word, prefix_len + 2).isin(*suffixes)

    return aggregate(
        sequence(floor(log2(length(word))), lit(0)),
        lit(0),
        extend_prefix,
        suffixes_match,
    )
