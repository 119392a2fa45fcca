"""Fuzz tests checking that parsers never fail on synthetic random text and that Spark and DuckDB results match."""

import random

import pytest

from filmframe.queries import (
    cleaning,
    cleaning_sql,
    deliveries,
    deliveries_sql,
    exploration,
    exploration_sql,
)
from filmframe.schemas import RAW_COLUMNS
from tests.awkward_tables import GUIDE_TEXT
from tests.support import assert_matches_sql, write_inputs

TEXT_FRAGMENTS = [
    *"0 7 29 1998 2024 9223372036854775807 h m K M $ - + . , e ( ) | ' \" \\ N/A May February ٣".split(),
    " ",
    " ",
    " (",
    ", ",
    "\n",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{CLAPPER BOARD}",
]
FIELD_FRAGMENTS = [
    fragment.encode()
    for fragment in ("", "a", " ", "N/A", '"a,b"', '""', '"a""b"', '" "', *"\\\ré﻿￿")
]
MALFORMED_FRAGMENTS = [b'"', b",", b"\xff", b"\xe2\x82", b"\xc0\x80", b'a"']


def _generate_random_text(rng):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))


def _make_raw_row(rng, row_id):
    row = {name: _generate_random_text(rng) for name in RAW_COLUMNS} | {
        "row_id": row_id,
        "title_id": f"tt{row_id}",
    }
    release_date = f"{_generate_random_text(rng)}{rng.choice(['1998', '2024'])} ({_generate_random_text(rng)}{rng.choice([')', ') ', ''])}"
    return row | {
        "release_date": release_date,
        "parental_guide": GUIDE_TEXT[: row_id % (len(GUIDE_TEXT) + 1)],
    }


def _make_csv_line(rng, line_id):
    fields = rng.choices(FIELD_FRAGMENTS, k=len(RAW_COLUMNS))
    for _ in range(rng.randrange(3)):
        fields[rng.randrange(len(fields))] += rng.choice(MALFORMED_FRAGMENTS)
    line = {
        "line_id": line_id,
        "file_name": f"{line_id}.csv",
        "line_no": 1,
        "line_bytes": b",".join(fields),
    }
    return line | {"charset": rng.choice(["UTF-8", "ISO-8859-1"])}


@pytest.fixture(scope="module")
def garbage_dir(tmp_path_factory):
    rng, ids = random.Random(11), range(3000)
    return write_inputs(
        tmp_path_factory.mktemp("garbage"),
        titles_raw=[_make_raw_row(rng, row_id) for row_id in ids],
        export_lines=[_make_csv_line(rng, line_id) for line_id in ids],
        title_catalog=[
            {"row_id": row_id, "filming_locations": _generate_random_text(rng)}
            for row_id in ids
        ],
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(query, sql, id=query.__name__)
        for query, sql in (
            (cleaning.type_raw_titles, cleaning_sql.TYPED_RECORDS_SQL),
            (cleaning.split_release_dates, cleaning_sql.RELEASES_SQL),
            (cleaning.coerce_numeric_text, cleaning_sql.COERCED_NUMBERS_SQL),
            (cleaning.infer_column_types, cleaning_sql.COLUMN_TYPES_SQL),
            (deliveries.validate_raw_exports, deliveries_sql.FILE_REPORT_SQL),
            (deliveries.load_raw_exports, deliveries_sql.DELIVERED_RECORDS_SQL),
            (exploration.filming_country_counts, exploration_sql.FILMING_COUNTRIES_SQL),
        )
    ],
)
def test_random_text_parsing_matches_duckdb(spark, garbage_dir, query, sql):
    assert_matches_sql(query(spark, garbage_dir), sql, garbage_dir)
