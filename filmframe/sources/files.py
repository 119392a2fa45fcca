"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def has_committed_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains committed files, ignoring temporary files from failed writes."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    children = file_system.listStatusIterator(hadoop_path)
    while children.hasNext():
        if not children.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path`` if it exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.create(hadoop_path).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file, creating parent directories as needed, and return its URI."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def path_digest(spark: SparkSession, path: str) -> int | None:
    """Return the :func:`files_digest` of a file or directory, or None if it does not exist."""
    return files_digest(spark, [path]) if exists(spark, path) else None


def files_digest(spark: SparkSession, paths: list[str]) -> int | None:
    """Hash file metadata under ``paths`` to detect added, removed or rewritten files without reading them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
