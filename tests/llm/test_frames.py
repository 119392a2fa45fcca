"""Tests for the helpers shared by the corpus operators."""

from itertools import accumulate

import numpy as np
import pyarrow as pa

from filmframe.llm.frames import bounded_sample, exclusive_scan
from filmframe.llm.words import Words


def test_exclusive_scan_computes_running_sum_and_max_across_partitions(
    spark, many_partitions
):
    values = [i * 37 % 101 for i in range(500)]
    df = spark.range(500).selectExpr("id", "id * 37 % 101 AS value").repartition(4)
    rows = sorted(
        exclusive_scan(df, ["id"], {"sum": "value"}, {"most": "value"}).collect()
    )
    assert [row.sum for row in rows] == list(accumulate(values, initial=0))[:-1]
    assert [row.most for row in rows] == list(accumulate(values, max, initial=0))[:-1]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        sorted(bounded_sample(spark.range(5_000, numPartitions=n), "id", 50).collect())
        for n in (1, 7)
    )
    assert first == second and len(first) == 50
    assert bounded_sample(spark.range(50), "id", 50).count() == 50


def test_words_ignore_case_and_punctuation_and_preserve_offsets():
    texts = ["", "😀 Été, l'été_2", "?", "中文a"]
    words = Words(pa.array(texts))
    word_indices = np.arange(words.offsets[-1])
    spans = zip(
        words.text_of(word_indices), *words.spans(word_indices, word_indices).values()
    )
    assert [texts[text_index][start:end] for text_index, start, end in spans] == [
        "Été",
        "l",
        "été",
        "2",
        "中",
        "文",
        "a",
    ]
    assert words.hashes()[0] == words.hashes()[2] and len(set(words.hashes())) == 6
