"""Resample corpus sources to target weights using Pareto order sampling (Rosen, 1997).

If a source's target is 2.3 times its size, every document gets two guaranteed copies and a sampled subset gets
a third. To select that subset, each document is assigned a ranking key: random odds divided by the odds of its
inclusion probability. A predetermined number of documents with the lowest keys is then selected.

Document lengths vary too much for a fixed document count to yield a fixed word count. Sampling is therefore
stratified by length class within each source, which also preserves the source's length distribution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from filmframe.functions.missing import finite_or_null
from filmframe.llm.frames import exclusive_scan
from filmframe.operators.joins import lookup, salted_lookup
from filmframe.operators.ranking import with_row_number
from filmframe.sources.tables import materialize_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CLASSES_PER_DOUBLING = 2


@dataclass(frozen=True)
class SourceMix:
    """Samples ``budget_share`` of the corpus word count, allocated across sources by weight.

    Each document appears at most ``max_copies`` times; budget that a small source cannot fill is redistributed
    to the others. Within a stratum, inclusion probability is proportional to the ``preference`` column (e.g. a
    quality score), or to word count by default. Documents without a positive preference are selected last.
    """

    budget_share: float = 1.0
    max_copies: int = 3
    preference: str | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_copies < 1:
            raise ValueError(
                "budget_share must not be negative, and max_copies must be at least 1"
            )

    def plan(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row of ``docs``.

        Sizes and targets are word counts. ``weights`` has ``source`` and ``weight`` columns. Sources without a
        positive weight are not sampled, duplicate weight rows are summed, and null is treated as its own source.
        Null and blank texts have size 0 and no copies, null ids are preserved, duplicate rows are counted
        separately, and empty input returns no rows. The result is deterministic for the same rows and seed.
        The text column is never shuffled.
        """
        columns = (
            "document.doc_id",
            "source_key.source",
            "size",
            "source_size",
            "target",
            "copies",
        )
        return self._allocated(docs, weights).select(*columns)

    def apply(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return the resampled corpus, with each row repeated according to :meth:`plan`.

        Rows with the same id, source and text are all represented by an arbitrary one of them.
        """
        selected = materialize_table(
            self._allocated(docs, weights)
            .filter("copies > 0")
            .select("document", "place", "copies"),
            "mix",
        )
        unique_docs = docs.select(
            _document_key(), struct("*").alias("row")
        ).dropDuplicates(["document"])
        joined = salted_lookup(selected, unique_docs, ["document"], "place")
        return joined.select(inline(array_repeat("row", col("copies"))))

    def _allocated(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        doc_sizes = materialize_table(self._sized(docs), "document_sizes")
        # Sum as decimals so the result does not depend on aggregation order.
        preference = col("preference").cast("decimal(24, 9)")
        strata = doc_sizes.groupBy("source_key", "length_class").agg(
            count("*").alias("n_docs"),
            F.sum("size").alias("n_words"),
            F.sum(preference).cast("double").alias("class_preference"),
            F.sum(preference * col("size").cast("int"))
            .cast("double")
            .alias("preferred_words"),
        )
        strata = materialize_table(strata, "length_classes")
        sample_sizes = _with_sample_sizes(strata, self._targets(strata, weights))
        sample_sizes = exclusive_scan(
            sample_sizes, ["source_key", "length_class"], {"first_place": "n_docs"}
        )
        stratified_docs = lookup(
            doc_sizes, sample_sizes, ["source_key", "length_class"], "row_no"
        )

        inclusion_prob = coalesce(
            try_divide(col("n_drawn") * col("preference"), "class_preference"), lit(0.0)
        )
        uniform = (
            shiftrightunsigned(xxhash64(lit(self.seed), "document"), 12) + 0.5
        ) / float(1 << 52)
        # An inclusion probability >= 1 gives a ranking key <= 0, so the document is always selected.
        ranking_key = try_divide(
            uniform / (1 - uniform) * (1 - inclusion_prob), inclusion_prob
        )
        candidates = stratified_docs.select(
            *(
                "document",
                "source_key",
                "size",
                "source_size",
                "target",
                "whole_copies",
                "first_place",
                "n_drawn",
            ),
            ranking_key.alias("quotient"),
            "row_no",
        )
        # Rank all strata in one global ordering so that a large stratum is split across many tasks.
        order = [
            "first_place",
            asc_nulls_last("quotient"),
            xxhash64("document"),
            "row_no",
        ]
        is_sampled = col("place") < col("first_place") + col("n_drawn")
        copies = when(
            col("size") > 0, col("whole_copies") + is_sampled.cast("int")
        ).otherwise(0)
        return with_row_number(candidates, order, "place", start=0).withColumn(
            "copies", copies
        )

    def _sized(self, docs: DataFrame) -> DataFrame:
        word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
            "bigint"
        )
        raw_preference = (
            col(self.preference).cast("double") if self.preference else lit(None)
        )
        preference = finite_or_null(col("given")) if self.preference else col("size")
        return docs.select(
            _document_key(),
            _source_key(),
            word_count.alias("size"),
            raw_preference.alias("given"),
        ).select(
            "document",
            "source_key",
            "size",
            coalesce(floor(_CLASSES_PER_DOUBLING * log2("size")), lit(-1)).alias(
                "length_class"
            ),
            greatest(preference, lit(0.0)).alias("preference"),
            monotonically_increasing_id().alias("row_no"),
        )

    def _targets(self, strata: DataFrame, weights: DataFrame) -> DataFrame:
        """Return each source's size and ``target``: its weight times a shared scale factor, up to its cap.

        This is a water-filling allocation. Sources reach their caps in ascending order of size / weight. Each
        possible number of capped sources gives a scale factor that is either correct or too low, so the
        maximum is the one that uses the full budget.
        """
        weight = greatest(finite_or_null(col("weight").cast("double")), lit(0.0))
        source_weights = weights.groupBy(_source_key()).agg(
            F.sum(weight).alias("weight")
        )
        sizes = strata.groupBy("source_key").agg(F.sum("n_words").alias("source_size"))
        cap = when(col("weight") > 0, self.max_copies * col("source_size")).otherwise(0)
        sources = materialize_table(
            sizes.join(source_weights, "source_key", "left").withColumn("cap", cap),
            "sources",
        )
        n_words, total_cap = (
            total or 0
            for total in sources.agg(F.sum("source_size"), F.sum("cap")).first()
        )

        order = [(col("cap") / col("weight")).desc(), "source_key"]
        prefix_sums = exclusive_scan(
            sources.filter("cap > 0"), order, {"caps": "cap", "weights": "weight"}
        )
        capped_words = total_cap - col("caps") - col("cap")
        candidate_scale = (float(self.budget_share * n_words) - capped_words) / (
            col("weights") + col("weight")
        )
        scale = prefix_sums.agg(F.max(candidate_scale)).first()[0] or 0.0
        return sources.select(
            "source_key",
            "source_size",
            least("cap", scale * col("weight")).alias("target"),
        )


def cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights cycling from 1 to ``period`` to the sources, sorted by code point with nulls last."""
    numbered = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number", start=0
    )
    return numbered.select("source", (col("number") % period + 1).alias("weight"))


def _source_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("source_key")


def _document_key() -> Column:
    return struct(
        "doc_id", xxhash64(isnull("source"), "source", "text").alias("digest")
    ).alias("document")


def _with_sample_sizes(strata: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the source's ``whole_copies`` and the sample size ``n_drawn`` to each stratum.

    A source has at most a few dozen strata. They are processed in descending length order, and each is allocated
    its share of the words remaining after whole copies. The error from rounding to whole documents carries over
    to the next stratum.
    """
    stats = struct(
        "length_class", "n_docs", "n_words", "class_preference", "preferred_words"
    )
    strata_by_source = strata.groupBy("source_key").agg(
        sort_array(collect_list(stats), asc=False).alias("classes")
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))

    def allocate(acc: Column, stratum: Column) -> Column:
        word_quota = acc.owed + (rate % 1) * stratum.n_words
        words_per_draw = coalesce(
            try_divide(stratum.preferred_words, stratum.class_preference),
            stratum.n_words / stratum.n_docs,
        )
        n = least(
            greatest(F.round(try_divide(word_quota, words_per_draw)), lit(0)),
            stratum.n_docs,
        ).cast("bigint")
        n = when(word_quota >= stratum.n_words, stratum.n_docs).otherwise(n)
        expected_words = when(n == stratum.n_docs, stratum.n_words).otherwise(
            n * words_per_draw
        )
        return struct(
            (word_quota - expected_words).alias("owed"),
            array_append(acc.sizes, n).alias("sizes"),
        )

    initial_state = struct(
        lit(0.0).alias("owed"), array().cast("array<bigint>").alias("sizes")
    )
    sample_sizes = aggregate("classes", initial_state, allocate)["sizes"]
    return strata_by_source.join(targets, "source_key").select(
        *targets.columns,
        floor(rate).cast("int").alias("whole_copies"),
        inline(
            zip_with(
                "classes",
                sample_sizes,
                lambda stratum, n: stratum.withField("n_drawn", n),
            )
        ),
    )
