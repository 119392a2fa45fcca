"""Tests that documents in flat token files are detected regardless of block and file boundaries."""

import numpy as np
import pytest

from filmframe.llm.separator_scan import (
    to_arrow_uri,
    count_indexed_document_tokens,
    scan_documents,
)
from filmframe.runtime import create_small_df

SEPARATOR_ID = 257


def write_files(output_dir, chunks, dtype="<u2"):
    output_dir.mkdir(exist_ok=True)
    for file_number, chunk in enumerate(chunks, 8):
        np.array(chunk, dtype).tofile(output_dir / f"{file_number}.bin")
    return str(output_dir)


def scan_sequentially(stream):
    documents, start = [], 0
    for position, token in enumerate(stream):
        if token == SEPARATOR_ID or position == len(stream) - 1:
            documents.append(
                (len(documents), start, position + 1 - start, token == SEPARATOR_ID)
            )
            start = position + 1
    return documents


@pytest.mark.parametrize(
    ("dtype", "block_tokens", "tail"),
    [("<u2", 7, []), ("<u4", 1, [5, 6]), (">u2", 10**6, [5])],
)
def test_scans_documents_across_block_and_file_boundaries(
    spark, tmp_path, many_partitions, dtype, block_tokens, tail
):
    # 256 followed by 1 contains the separator's bytes across a token boundary, which must not count as a match.
    tokens = np.random.default_rng(1).choice([SEPARATOR_ID, 256, 1, 9], 400).tolist()
    stream = [SEPARATOR_ID, SEPARATOR_ID, *tokens, *[3] * 300, SEPARATOR_ID, *tail]
    chunks = [stream[:5], [], stream[5:500], stream[500:600], stream[600:]]
    docs_df = scan_documents(
        spark,
        write_files(tmp_path / "my tokens", chunks, dtype),
        SEPARATOR_ID,
        dtype,
        block_tokens,
    )
    assert sorted(map(tuple, docs_df.collect())) == scan_sequentially(stream)


@pytest.mark.parametrize(
    "pieces",
    [[], [[]], [[1, 2, 3]], [[SEPARATOR_ID]], [[4, SEPARATOR_ID], [4, SEPARATOR_ID]]],
)
def test_handles_empty_unterminated_and_duplicate_files(spark, tmp_path, pieces):
    docs_df = scan_documents(
        spark, write_files(tmp_path, pieces), SEPARATOR_ID, block_tokens=2
    )
    assert sorted(map(tuple, docs_df.collect())) == scan_sequentially(sum(pieces, []))


def test_converts_spark_paths_to_arrow_uris():
    assert (
        to_arrow_uri("s3a://example/my tokens/1.bin")
        == "s3://example/my%20tokens/1.bin"
    )
    assert (
        to_arrow_uri("hdfs://example:8020/s3a:/1.bin")
        == "hdfs://example:8020/s3a:/1.bin"
    )


def test_truncated_file_raises_with_file_name(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(ValueError, match="cut.bin"):
        scan_documents(spark, str(tmp_path), SEPARATOR_ID)


def test_maps_token_counts_to_doc_ids_and_rejects_index_size_mismatch(spark, tmp_path):
    write_files(
        tmp_path,
        [
            [5, SEPARATOR_ID],
            [SEPARATOR_ID, 1, 2, SEPARATOR_ID],
            [7, 7, 7, SEPARATOR_ID],
        ],
    )
    rows = [(4, "10", 0), (None, "9", 7), (4, "9", 3), (6, "8", 0)]
    index_rows = [
        (doc_id, f"{tmp_path}/{file_stem}.bin", position, "extra")
        for doc_id, file_stem, position in rows
    ]
    index_df = create_small_df(
        spark, index_rows, "doc_id bigint, file string, place int, n_tokens string"
    )
    counts = (
        count_indexed_document_tokens(index_df, SEPARATOR_ID)
        .orderBy("n_tokens")
        .collect()
    )
    assert counts == [(4, 1, True), (6, 2, True), (None, 3, True), (4, 4, True)]
    assert (
        count_indexed_document_tokens(index_df.limit(0), SEPARATOR_ID).collect() == []
    )
    with pytest.raises(ValueError, match="4 documents, but 3"):
        count_indexed_document_tokens(index_df.dropna(), SEPARATOR_ID)
