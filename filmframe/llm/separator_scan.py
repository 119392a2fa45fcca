"""Count tokens per document in flat token files that have no index."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    explode,
    length,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
    zip_with,
)

from filmframe.llm.batches import make_list_array
from filmframe.llm.frames import exclusive_scan
from filmframe.operators.ranking import with_row_number
from filmframe.sources.tables import materialize_table

BLOCK_TOKENS = 1 << 22
_BLOCKS_PER_TASK = 16


def scan_documents(
    spark: SparkSession,
    path: str | list[str],
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return zero-based ``doc_no``, ``start``, ``n_tokens`` and ``terminated`` for each document under ``path``.

    The files contain only token ids of the NumPy type ``dtype`` and form one stream, ordered by path
    length and then by path, so that ``9.bin`` comes before ``10.bin``. Tasks read fixed-size blocks
    by byte range through PyArrow's file systems and search them for ``end_id``. A prefix scan then
    gives each block the number of preceding documents and the end offset of the last one, so a
    document may span any number of blocks and files.

    ``n_tokens`` includes the end id, so it is 1 for an empty document. Tokens after the last end id form
    a document that is not ``terminated``. Empty files produce no rows, and a file truncated in the middle
    of an id raises ``ValueError``.
    """
    token_bytes = np.dtype(dtype).itemsize
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = materialize_table(
        listing.select("path", "length").filter("length > 0"), "token_files"
    )
    n_bytes, truncated_path = files.agg(
        F.sum("length"), F.min(when(col("length") % token_bytes != 0, col("path")))
    ).first()
    if truncated_path:
        raise ValueError(
            f"{truncated_path} does not hold whole ids of {token_bytes} bytes"
        )
    n_tokens = (n_bytes or 0) // token_bytes
    block_bytes = block_tokens * token_bytes

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            file_system, file_path = FileSystem.from_uri(to_arrow_uri(block["path"]))
            with file_system.open_input_file(file_path) as file:
                content = file.read_at(
                    min(block_bytes, block["length"] - block["offset"]), block["offset"]
                )
            tokens = np.frombuffer(content, dtype)
            block_start = (block["file_start"] + block["offset"]) // token_bytes
            is_end = tokens == end_id
            is_unterminated = block_start + len(tokens) == n_tokens and not is_end[-1]
            is_end[-1] |= is_unterminated
            ends = block_start + np.flatnonzero(is_end) + 1
            yield pa.record_batch(
                {
                    "block": [block_start],
                    "ends": make_list_array([0, len(ends)], ends),
                    "open": [is_unterminated],
                }
            )

    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_tokens / block_tokens / _BLOCKS_PER_TASK),
    )
    blocks = (
        exclusive_scan(files, [length("path"), "path"], {"file_start": "length"})
        .withColumn(
            "offset", explode(sequence(lit(0), col("length") - 1, lit(block_bytes)))
        )
        .repartition(n_partitions, "path", "offset")
    )
    document_ends = materialize_table(
        blocks.mapInArrow(
            find_document_ends, "block bigint, ends array<bigint>, open boolean"
        ),
        "document_ends",
    )
    return _merge_block_spans(document_ends)


def count_indexed_document_tokens(
    doc_index: DataFrame, end_id: int, dtype: str = "<u2"
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``terminated`` for each document in a materialized index table.

    The index locates documents by ``file`` and ``place``, which gives their order within a file but not their
    size. The result does not depend on how documents are split across files. Null and duplicate ids are
    preserved, and empty input returns no rows. Raises ``ValueError`` if the files and the index disagree on
    the number of documents.
    """
    files = [row.file for row in doc_index.select("file").distinct().collect()]
    counts = materialize_table(
        scan_documents(doc_index.sparkSession, files, end_id, dtype), "token_counts"
    )
    sort_keys = [length("file"), "file", "place"]
    numbered = with_row_number(
        doc_index.select("doc_id", "file", "place"), sort_keys, "doc_no", start=0
    )
    if (n_found := counts.count()) != (n_expected := doc_index.count()):
        raise ValueError(
            f"the files hold {n_found} documents, but {n_expected} are named"
        )
    return counts.join(numbered, "doc_no").select("doc_id", "n_tokens", "terminated")


def to_arrow_uri(path: str) -> str:
    """Convert a path listed by Spark to a URI for PyArrow, which supports ``s3:`` but not ``s3a:`` or ``s3n:``."""
    return quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")


def _merge_block_spans(blocks: DataFrame) -> DataFrame:
    summaries = blocks.select(
        "block", size("ends").alias("n_ends"), array_max("ends").alias("last_end")
    )
    block_offsets = exclusive_scan(
        summaries, ["block"], {"docs_before": "n_ends"}, {"end_before": "last_end"}
    )
    starts = concat(array("end_before"), F.slice("ends", 1, col("n_ends") - 1))
    spans = zip_with(
        starts,
        "ends",
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return (
        blocks.join(block_offsets.filter("n_ends > 0"), "block")
        .select(
            "docs_before", "n_ends", "open", posexplode(spans).alias("place", "span")
        )
        .select(
            (col("docs_before") + col("place")).alias("doc_no"),
            "span.start",
            (col("span.end") - col("span.start")).alias("n_tokens"),
            (~col("open") | (col("place") < col("n_ends") - 1)).alias("terminated"),
        )
    )
