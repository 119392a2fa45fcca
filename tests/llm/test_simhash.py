"""Tests that SimHash fingerprints match a reference implementation and groups match an all-pairs comparison."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
import xxhash

from filmframe.llm.components import connected_components
from filmframe.llm.gray_index import gray_rank, find_hamming_edges
from filmframe.llm.queries import simhash_groups
from filmframe.llm.simhash import drop_near_duplicates, near_duplicate_groups
from filmframe.runtime import create_small_df
from tests.llm.support import (
    make_documents_df,
    generate_random_words,
    make_edge_case_documents,
)
from tests.support import apply_column_function, read_rows


def reference_fingerprint(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = Counter(
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes.items() if h >> bit & 1) > len(shingles)
    )


def brute_force_components(fingerprints, max_distance=4):
    """Return the lowest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = min_labels[min_labels]
    return labels.tolist()


def flip_random_bits(value, n_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64).tolist()


def test_gray_rank_decodes_reflected_gray_code(spark):
    ranks = [0, 1, 2, 3, 1000, 2**63 - 1, 2**63, 2**64 - 1]
    codes = to_signed_int64([rank ^ rank >> 1 for rank in ranks])
    assert apply_column_function(spark, gray_rank, codes, "bigint") == [
        rank - 2**63 for rank in ranks
    ]


@pytest.mark.parametrize(
    ("max_distance", "segment_entries", "partitions"),
    [(4, 60, 70), (4, 60, 2), (4, 10**4, 8), (7, 500, 8)],
)
def test_edges_preserve_chain_and_cluster_components(
    spark, many_partitions, max_distance, segment_entries, partitions
):
    rng = random.Random(max_distance)
    base_values = [rng.getrandbits(64) for _ in range(300)]
    boundary_values = [
        flip_random_bits(value, max_distance + i % 2, rng)
        for i, value in enumerate(base_values)
    ]
    dense_cluster = [
        flip_random_bits(base_values[0], rng.randint(1, 6), rng) for _ in range(400)
    ]
    chain = [0]
    while len(chain) < 40:
        chain.append(flip_random_bits(chain[-1], max_distance, rng))
    values = sorted(
        set(
            to_signed_int64(
                [*base_values, *boundary_values, *dense_cluster, *chain, 2**64 - 1]
            )
        )
    )
    labels = brute_force_components([value % 2**64 for value in values], max_distance)

    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    fingerprints_df = create_small_df(spark, zip(values), "fingerprint bigint")
    try:
        edges_df = find_hamming_edges(fingerprints_df, max_distance, segment_entries)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    roots = dict(connected_components(edges_df).collect())
    assert [roots.get(value, value) for value in values] == [
        values[label] for label in labels
    ]


def test_dense_cluster_produces_few_edges(spark):
    values = list(range(4096))
    edges_df = find_hamming_edges(
        create_small_df(spark, zip(values), "fingerprint bigint"), 4
    )
    assert len(values) - 1 <= edges_df.count() < 20 * len(values)


def test_long_shuffled_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(-100, 100), 200)
    edges_df = create_small_df(
        spark,
        [*zip(nodes, nodes[1:]), (500, 500), (600, 601), (601, 600)],
        "a bigint, b bigint",
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        nodes, -100
    ) | {600: 600, 601: 600}


def test_sample_document_groups_match_brute_force(spark, data_dir):
    rows = sorted(read_rows(data_dir, "documents"), key=lambda row: row["doc_id"])
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    labels = brute_force_components(fingerprints)
    expected = [
        (row["doc_id"], f"{fp:016x}", rows[label]["doc_id"])
        for row, fp, label in zip(rows, fingerprints, labels)
    ]
    assert sorted(map(tuple, simhash_groups(spark, data_dir).collect())) == expected


def test_edge_case_fingerprints_match_reference_and_blank_texts_share_group(spark):
    rows, docs_df = make_edge_case_documents(spark)
    expected = [
        (doc_id, reference_fingerprint(text), 0 if doc_id in (1, 2) else doc_id)
        for doc_id, text in rows
    ]
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in near_duplicate_groups(docs_df).collect()
    ]
    assert Counter(actual) == Counter(expected)


def test_drop_near_duplicates_keeps_one_original_row_per_group(spark):
    long_text = " ".join(generate_random_words(3_000, seed=1))
    rows = [
        (9, long_text + " more"),
        (5, long_text.upper()),
        (None, long_text),
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
    ]
    rows += [(None, "no id"), (None, "no id"), (1, None), (2, "")]
    docs_df = make_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    expected = [rows[1], (7, "twice"), (7, "other"), (None, "no id"), (1, None)]
    assert Counter(row[:2] for row in deduplicated_rows) == Counter(expected)
    assert set(deduplicated_rows) <= set(docs_df.collect())


def test_empty_input_returns_no_groups(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        near_duplicate_groups(docs_df).count()
        == drop_near_duplicates(docs_df).count()
        == 0
    )
