"""Jobs that ingest CSV exports from other collectors."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from filmframe.operators.columns import replace_missing_with_null
from filmframe.operators.ranking import earliest_per_key, latest_per_key
from filmframe.runtime import materialize
from filmframe.schemas import RAW_COLUMNS, RAW_RECORD_SCHEMA
from filmframe.sources.csv_file import CsvFile
from filmframe.sources.csv_folder import CsvFolder
from filmframe.sources.exports import (
    get_malformed_lines,
    classify_lines,
    parse_export_records,
)
from filmframe.sources.files import exists
from filmframe.sources.keyed_table import KeyedTable
from filmframe.sources.tables import read_input, table_path, write_tables


def load_exports(lines: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write parsed rows to ``records``, and malformed lines with their rejection reason to ``quarantine``."""
    classified = classify_lines(lines)
    return write_tables(
        output_dir,
        records=parse_export_records(classified),
        quarantine=get_malformed_lines(classified),
    )


def import_raw_csv(
    spark: SparkSession, path: str, output_dir: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Import a CSV file or folder of raw records into a new ``titles_raw`` table.

    The 27 columns are mapped by position, and ``row_id`` is the record's position in the files. Fails
    if the table already exists, because collected records must never be overwritten.
    """
    target_path = table_path(output_dir, "titles_raw")
    # Fail fast: the write would also fail, but only after reading the whole file.
    if exists(spark, target_path):
        raise AnalysisException(f"{target_path} already exists")
    records = CsvFile(spark, path, encoding, null_flags=[""]).load(
        RAW_RECORD_SCHEMA, by_position=True
    )
    records.select(col("record_no").alias("row_id"), *RAW_COLUMNS).write.parquet(
        target_path
    )
    return read_input(spark, output_dir, "titles_raw")


def open_raw_csv(raw: DataFrame, path: str) -> CsvFolder:
    """Open the raw CSV folder, seeding it from ``raw`` if it is new or empty."""
    folder = CsvFolder(raw.sparkSession, path, RAW_RECORD_SCHEMA)
    folder.create_if_absent()
    if folder.read().isEmpty():
        folder.append(raw)
    return folder


def append_new_titles(folder: CsvFolder, lines: DataFrame) -> None:
    """Append the earliest incoming record for each title not already in the folder."""
    incoming = earliest_per_key(
        parse_export_records(classify_lines(lines)), ["title_id"], ["line_id"]
    )
    folder.append(
        incoming.join(
            folder.read().select("title_id").distinct(), "title_id", "left_anti"
        )
    )


def open_current_titles(raw: DataFrame, path: str) -> KeyedTable:
    """Open the table of current records. If it is new, seed it with the latest row per title in ``raw``."""
    table = KeyedTable(raw.sparkSession, path, RAW_RECORD_SCHEMA, "title_id")
    if table.next_version() == 0:
        table.upsert(
            replace_missing_with_null(
                latest_per_key(raw, ["title_id"], ["row_id"]), keep=["title_id"]
            )
        )
    return table


def upsert_exports(table: KeyedTable, lines: DataFrame) -> DataFrame:
    """Upsert the latest incoming record for each title, skipping unchanged records.

    Returns the ``action`` taken for each incoming title: inserted, updated or unchanged.
    """
    incoming = latest_per_key(
        parse_export_records(classify_lines(lines)), ["title_id"], ["line_id"]
    )
    record = struct(*RAW_COLUMNS)
    current = table.read().select("title_id", record.alias("current"))
    action = (
        when(col("current").isNull(), "inserted")
        .when(col("current") == record, "unchanged")
        .otherwise("updated")
    )
    changes = materialize(
        incoming.join(current, "title_id", "left").select(
            *RAW_COLUMNS, action.alias("action")
        )
    )
    table.upsert(changes.filter(col("action") != "unchanged"))
    return changes.select("title_id", "action")
