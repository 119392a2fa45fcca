"""Tests for tables, CSV folders and export ingestion. The edge-case strings are synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from filmframe.plans import deliveries as jobs
from filmframe.queries import deliveries, deliveries_sql
from filmframe.runtime import create_small_df
from filmframe.schemas import RAW_COLUMNS, SchemaError
from filmframe.sources.exports import classify_lines, parse_export_records
from filmframe.sources.keyed_table import KeyedTable
from filmframe.sources.tables import AppendTable, read_input, read_table
from tests.awkward_tables import csv_line
from tests.support import assert_matches_sql, collect_by_key, make_input_df

CHARACTERS = [
    *"a,\"\\\n\r #|\t'é",
    "\r\n",
    '""',
    "\N{CLAPPER BOARD}",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
]


@pytest.fixture
def pairs(spark):
    return StructType.fromDDL("id int, text string")


def _generate_random_text(rng):
    return "".join(rng.choices(CHARACTERS, k=rng.randrange(6)))


def _read_part_files(folder):
    return {path.name: path.read_bytes() for path in Path(folder).glob("part-*")}


def test_read_table_reports_missing_column(spark, tmp_path, pairs):
    spark.range(1).write.parquet(f"{tmp_path}/t")
    with pytest.raises(SchemaError, match="lacks the column.* text"):
        read_table(spark, f"{tmp_path}/t", pairs)


def test_read_table_casts_numeric_types_but_rejects_numeric_to_string(
    spark, tmp_path, pairs
):
    spark.range(1).selectExpr("'x' AS text", "id", "1 AS extra").write.parquet(
        f"{tmp_path}/wider"
    )
    assert read_table(spark, f"{tmp_path}/wider", pairs).dtypes == [
        ("id", "int"),
        ("text", "string"),
    ]
    spark.range(1).selectExpr("id", "id AS text").write.parquet(f"{tmp_path}/wrong")
    with pytest.raises(SchemaError, match="text as long, not as string"):
        read_table(spark, f"{tmp_path}/wrong", pairs)


def test_append_table_is_seeded_once_after_failed_write(spark, tmp_path, pairs):
    create_small_df(spark, [(1, "seed")], pairs).write.parquet(f"{tmp_path}/seed")
    (tmp_path / "table" / "_temporary").mkdir(parents=True)
    AppendTable(spark, f"{tmp_path}/table", pairs, f"{tmp_path}/seed").append(
        create_small_df(spark, [(2, "new")], pairs)
    )
    reopened_table = AppendTable(spark, f"{tmp_path}/table", pairs, f"{tmp_path}/seed")
    assert sorted(reopened_table.read().collect()) == [(1, "seed"), (2, "new")]


@pytest.mark.parametrize("ending", [b"\n", b"\r\n"])
def test_csv_import_maps_columns_by_position_and_rejects_reimport(
    spark, tmp_path, ending
):
    header = {name: name.upper().replace("_", " ") for name in RAW_COLUMNS}
    records = [
        dict.fromkeys(RAW_COLUMNS, "N/A")
        | {"title_id": f"tt{n}", "writer": 'Zoë "Q",\nJr.'}
        for n in (2, 1)
    ]
    (tmp_path / "raw.csv").write_bytes(
        b"".join(csv_line(row, "ISO-8859-1") + ending for row in [header, *records])
    )
    imported_df = jobs.import_raw_csv(
        spark, f"{tmp_path}/raw.csv", str(tmp_path), "ISO-8859-1"
    )
    assert [
        row.asDict() for row in imported_df.orderBy("row_id").drop("row_id").collect()
    ] == records
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.import_raw_csv(spark, f"{tmp_path}/raw.csv", str(tmp_path))


def test_export_fields_round_trip(spark):
    rng = random.Random(2)
    records = [
        {name: _generate_random_text(rng) for name in RAW_COLUMNS}
        | {"title_id": f"#{n}"}
        for n in range(200)
    ]
    lines = [
        {"line_id": n, "charset": "UTF-8", "line_bytes": csv_line(record)}
        for n, record in enumerate(records)
    ]
    actual = collect_by_key(
        parse_export_records(
            classify_lines(make_input_df(spark, "export_lines", lines))
        ).select(*RAW_COLUMNS),
        "title_id",
    )
    assert actual == {
        record["title_id"]: {name: text or None for name, text in record.items()}
        for record in records
    }


def test_malformed_lines_are_quarantined_with_raw_bytes(spark, awkward_dir, tmp_path):
    quarantine_df = jobs.load_exports(
        read_input(spark, awkward_dir, "export_lines"), str(tmp_path)
    )["quarantine"]
    lines = quarantine_df.filter("file_name = 'a.csv'").collect()
    reasons = {bytes(line.line_bytes).rstrip(b","): line.reason for line in lines}
    assert reasons == {
        b"": "empty",
        b"tt1,short": "wrong_width",
        b'tt2,"open': "bad_quotes",
        b'tt3,a"b': "bad_quotes",
        b'"tt4"x': "bad_quotes",
        b"N/A": "no_id",
        b'""': "no_id",
        b"tt5\xc3": "undecodable",
        b"tt6\xed\xa0\x80": "undecodable",
        b"tt7": "wrong_width",
    }


def test_export_append_is_idempotent_and_preserves_existing_files(
    spark, awkward_dir, tmp_path
):
    deliveries.append_raw_exports(spark, awkward_dir, str(tmp_path))
    files_before = _read_part_files(tmp_path / "titles_raw.csv")
    rerun_df = deliveries.append_raw_exports(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, deliveries_sql.MERGED_FOLDER_SQL, awkward_dir)
    files_after = _read_part_files(tmp_path / "titles_raw.csv")
    header = ",".join(RAW_COLUMNS).encode()
    assert files_before.items() <= files_after.items()
    assert all(
        content.startswith(header) and content.count(header) == 1
        for content in files_after.values()
    )


def test_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run, second_run = (
        collect_by_key(
            deliveries.upsert_current_titles(spark, awkward_dir, str(tmp_path)),
            "title_id",
        )
        for _ in range(2)
    )
    assert {record.pop("action") for record in first_run.values()} == {
        "inserted",
        "updated",
        "unchanged",
        "kept",
    }
    assert {record.pop("action") for record in second_run.values()} == {
        "unchanged",
        "kept",
    }
    assert first_run == second_run


def test_upserts_match_reference_dict_across_snapshots(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), pairs, "id", snapshot_every=3)
    expected = {}
    assert table.read().isEmpty()
    for version, keys in enumerate([(1, 2, 3), (2, 4), (2, 3), (), (1, 5)]):
        changes = {key: None if key == version else f"v{version}" for key in keys}
        table.upsert(create_small_df(spark, changes.items(), pairs))
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert [int(Path(folder).name[:12]) for folder in table.obsolete_folders()] == [
        0,
        1,
        2,
    ]


def test_keyed_table_ignores_replayed_and_uncommitted_versions(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), pairs, "id")
    table.upsert(create_small_df(spark, [(1, "first")], pairs), version=0)
    table.upsert(create_small_df(spark, [(1, "replayed")], pairs), version=0)
    create_small_df(spark, [(1, "unfinished")], pairs).write.parquet(
        f"{tmp_path}/{1:012d}-changes"
    )
    assert table.read().collect() == [(1, "first")]
    table.upsert(create_small_df(spark, [(2, "second")], pairs), version=1)
    assert sorted(table.read().collect()) == [(1, "first"), (2, "second")]
