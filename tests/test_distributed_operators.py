"""Tests for distributed operators on skewed data, with the large-table code paths forced."""

import random
import re
import tempfile
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, when
from filmframe.operators.dictionary import LabelDictionary
from filmframe.operators.joins import (
    broadcast_if_small,
    lookup,
    make_salted_joiner,
    salted_lookup,
)
from filmframe.operators.ranking import top_n_rows_per_group, with_row_number
from filmframe.operators.token_sets import binarize
from filmframe.operators.vocabulary import filter_by_frequent_tokens
from filmframe.plans.genres import build_genre_sets
from filmframe.runtime import materialize, shared_folder, create_small_df, spread
from filmframe.sources.catalog import read_catalog
from tests.support import collect_by_key, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows():
    """Generate ``(row_id, key, value)`` tuples where one key and one value each account for a third of the rows."""
    rng = random.Random(3)
    ids = rng.sample(range(-5000, 5000), 3000)
    return [
        (
            row_id,
            "hot" if n % 3 == 0 else rng.choice("abcdefg"),
            0.1 if n % 3 == 1 else rng.gauss(0, 5),
        )
        for n, row_id in enumerate(ids)
    ]


@pytest.fixture
def skewed(spark, rows):
    return create_small_df(
        spark, rows, "row_id bigint, key string, value double"
    ).repartition(5)


def test_row_numbers_are_consecutive_across_range_partitions(skewed, rows):
    numbered_df = with_row_number(
        skewed, [col("row_id").desc()], "number", within=["key"], start=0
    )
    key_counts, expected = Counter(), {}
    for row_id, key, _ in sorted(rows, reverse=True):
        expected[row_id] = key_counts[key]
        key_counts[key] += 1
    assert dict(numbered_df.select("row_id", "number").collect()) == expected
    max_partition_rows = max(
        n for _, n in numbered_df.groupBy(spark_partition_id()).count().collect()
    )
    assert max_partition_rows < len(rows) / 4


@pytest.mark.parametrize("n", [5, 1001])
def test_top_n_rows_per_group_below_and_above_optimizer_threshold(spark, n):
    df = spark.range(2500).withColumn("group", (col("id") >= 2400).cast("int"))
    actual = top_n_rows_per_group(df, "group", ["id"], n, "rank").collect()
    assert sorted(actual) == [(i, 0, i + 1) for i in range(n)] + [
        (2400 + i, 1, i + 1) for i in range(min(n, 100))
    ]


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_lookup_preserves_rows_and_broadcasts_only_below_threshold(
    spark, skewed, rows, max_bytes
):
    lookup_df = create_small_df(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "key string, code int"
    )
    joined_df = lookup(skewed, lookup_df, ["key"], "row_id", max_bytes)
    expected = [(row_id, {"hot": 1, "a": 2}.get(key)) for row_id, key, _ in rows]
    assert sorted(joined_df.select("row_id", "code").collect()) == sorted(expected)
    broadcast_columns = "".join(
        re.findall(r"BroadcastExchange\nInput.*", get_physical_plan(joined_df))
    )
    assert ("code#" in broadcast_columns) == bool(max_bytes)
    assert (
        "Broadcast"
        in get_physical_plan(
            skewed.join(broadcast_if_small(lookup_df, max_bytes), "key")
        )
    ) == bool(max_bytes)


def test_salting_distributes_hot_key_when_join_key_types_differ(spark):
    df = spark.range(6000).withColumn(
        "key", when(col("id") < 3000, 0).otherwise(col("id")).cast("int")
    )
    joined_df = salted_lookup(
        df, spark.range(6000).selectExpr("id AS key", "-id AS negated"), ["key"], "id"
    )
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert len(actual) == 6000 and all(row.negated == -row.key for row in actual)
    assert max(Counter(row.task for row in actual).values()) < 6000 / 4


def test_salted_joiner_is_reusable_across_lookup_tables(spark, skewed, rows):
    join = make_salted_joiner(skewed, ["key"], "row_id")
    for codes in ({"hot": 1, "a": 2}, {"hot": 3}):
        joined_df = join(
            create_small_df(spark, codes.items(), "key string, code int")
        ).select("row_id", "code")
        assert sorted(joined_df.collect()) == sorted(
            (row_id, codes.get(key)) for row_id, key, _ in rows
        )


@pytest.mark.parametrize("max_bytes", [0, 200, 1 << 20])
def test_label_encoding_is_independent_of_join_strategy(spark, max_bytes):
    schema = "row_id int, few string, many string"
    train_df = create_small_df(
        spark, [(n, "ba"[n % 2], f"v{n % 7}") for n in range(20)], schema
    )
    test_df = create_small_df(
        spark, [(1, "a", "v6"), (2, "b", "a"), (3, "v0", None), (4, None, "v0")], schema
    )
    encoded_df = LabelDictionary.fit(train_df, ["few", "many"]).encode(
        test_df, max_broadcast_bytes=max_bytes
    )
    assert sorted(encoded_df.collect()) == [
        (1, 0, 6),
        (2, 1, -1),
        (3, -1, None),
        (4, None, 0),
    ]


def test_label_encoding_drops_string_columns_before_row_id_shuffle(
    spark, many_partitions
):
    df = materialize(
        spark.range(20).selectExpr(
            "id AS row_id", "string(id % 2) AS few", "string(id % 7) AS many"
        )
    )
    encoded_df = LabelDictionary.fit(df, ["few", "many"]).encode(
        df, max_broadcast_bytes=200
    )
    shuffle_inputs = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: hashpartitioning\(row_id",
        get_physical_plan(encoded_df),
    )
    assert shuffle_inputs and not re.search(r"\b(few|many)#", " ".join(shuffle_inputs))
    assert sorted(encoded_df.collect()) == [(n, n % 2, n % 7) for n in range(20)]


def test_inline_and_joined_vocabularies_produce_same_rows_and_vectors(
    spark, awkward_dir
):
    catalog_df = read_catalog(spark, awkward_dir)
    genres_df = catalog_df.select("row_id", "genre")
    inline, joined = (
        collect_by_key(
            filter_by_frequent_tokens(genres_df, "genre", max_inline=n), "row_id"
        )
        for n in (1000, 0)
    )
    assert inline and inline == joined
    inline, joined = (
        binarize(build_genre_sets(catalog_df), max_inline=n) for n in (1000, 0)
    )
    assert inline.size == joined.size and collect_by_key(
        inline.rows, "row_id"
    ) == collect_by_key(joined.rows, "row_id")


def test_spread_only_repartitions_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, 3 * parallelism)
    assert spread(partitioned_df) is partitioned_df
    assert spread(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == parallelism


def test_cluster_requires_shared_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [shared_folder(configured_session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_local_session_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert (
        [shared_folder(SimpleNamespace(sparkContext=context, conf={}))]
        == checkpoint_dirs
        == [*map(str, tmp_path.iterdir())]
    )
