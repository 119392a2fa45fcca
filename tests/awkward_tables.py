"""Small input tables covering edge cases. All names, numbers and malformed strings are synthetic."""

import csv
import io
import math
import random

from filmframe.schemas import (
    FEATURE_COLUMNS,
    LIST_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    TEXT_COLUMNS,
)
from tests.support import make_page_fetch, write_inputs

MISSING_VALUES = [None, "", "N/A", "N|/|A"]
LIST_VALUES = [
    "Drama",
    "Drama|Crime",
    "Crime|Drama|Drama",
    "drama",
    " Drama|",
    "||",
    "Drama|Noir|Crime",
    "N/A|Drama",
    "n/a",
    'Ana "Q" Roe|O\'Neil, Jr.',
    "Line\nbreak|Line\r\nbreak\r",
    "Zoë|Zoë",
    "～|\U0001f3ac",
    "back\\slash\\",
    "Tov, Ax|Rov, Bel ",
    "Tov, N/A",
    "Tov, ",
    "None",
    "#hash",
]
GUIDE_TEXT = (
    "{'Sex & Nudity': {'Severity': 'None', 'Number of vote:': 0, 'Total votes:': '1,200'},"
    " 'Violence & Gore': {'Severity': 'Mild', 'Number of vote:': 3, 'Total votes': 8},"
    " 'Profanity': {'Severity': 'Severe', 'Number of vote:': 7, 'Total votes': 'N/A', 'Total votes:': 9},"
    " 'Alcohol, Drugs & Smoking': {'Severity': 'Mild', 'Number of vote:': 1, 'Total votes:': 2},"
    " 'Frightening & Intense Scenes': {'Severity': 'Mild', 'Number of vote:': 5, 'Total votes:': 6}}"
)
INTEGER_VALUES = [
    "7",
    "1,204",
    "-3",
    "0",
    "007",
    "tbd",
    "1.5",
    " 7",
    "7\n",
    "9" * 20,
    "٣",
]
MONEY_VALUES = [
    "$25,000,000 (estimated)",
    "$ 900",
    "$1,000 net",
    "€9,000",
    "ZV$500",
    "$1.5 million",
    "$",
    "$" + "9" * 20,
]
# The first value for each column is well-formed.
RAW_VALUES = (
    dict.fromkeys(RAW_COLUMNS[1:], INTEGER_VALUES)
    | dict.fromkeys((*LIST_COLUMNS, "color", "certificate"), LIST_VALUES)
    | {
        "year": ["1998", "2008–2013", "c. 12345", "98"],
        "duration": [
            "2h 22m",
            "2h22min",
            "2h  5m",
            "45m",
            "about 2h",
            "2H",
            "9" * 19 + "h",
        ],
        "runtime": ["1h", "0m", " 3m"],
        "release_date": [
            "October 3, 1998 (Ax)",
            "mAY 2001 (Ax (North))",
            "1998 ()",
            "February 30, 2001 (Bel)",
            "October 3, 1998",
            "1998 (Expo 1999 (Bel))",
            "3 May 1998 (Ax)",
            "1998 (N/A)",
        ],
        "rating": ["7.4", "7", "7.", ".5", "7.4/10", "1.2.3", "1e1"],
        "budget": MONEY_VALUES,
        "gross_worldwide": MONEY_VALUES,
        "parental_guide": [
            GUIDE_TEXT,
            GUIDE_TEXT[:-1],
            GUIDE_TEXT[:90],
            GUIDE_TEXT + " and more",
            "{}",
            "[1]",
            "{'Other': 3, 'Profanity': {'Severity': '', 'Number of vote:': 1.5, 'Total votes': 4, 'Total votes:': 'N/A'}}",
        ],
    }
)


def _make_raw_record(rng, index):
    record = {"title_id": f"tt{index % 45}"}
    for name, values in RAW_VALUES.items():
        record[name] = (
            values[0] if index % 2 else rng.choice([*values, *MISSING_VALUES])
        )
    if index % 2:
        record |= {
            "votes": str(10**7 if index == 7 else index),
            "rating": f"{rng.uniform(4, 8):.1f}",
        }
    return record


def csv_line(record, encoding="UTF-8"):
    """Serialize a raw record to a CSV line, as bytes."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow([record.get(name) for name in RAW_COLUMNS])
    return buffer.getvalue().removesuffix("\r\n").encode(encoding, "replace")


def _make_export_lines(rng, raw_records):
    header = ",".join(RAW_COLUMNS).encode()
    commas = b"," * 26
    records = [
        raw_records[-1],
        *(
            _make_raw_record(rng, index) | {"title_id": f"tt{40 + index % 9}"}
            for index in range(14)
        ),
    ]
    malformed_lines = [
        b"",
        b"tt1,short",
        b'tt2,"open' + commas,
        b'tt3,a"b' + commas[1:],
        b'"tt4"x' + commas,
        b"N/A" + commas,
        b'""' + commas,
        b'"title_id"' + commas,
        b"tt5\xc3" + commas,
        b"tt6\xed\xa0\x80" + commas,
        b"tt7," + commas,
    ]
    files = {
        ("a.csv", "UTF-8"): [header, *map(csv_line, records), *malformed_lines],
        ("b.csv", "ISO-8859-1"): [
            *(csv_line(record, "ISO-8859-1") for record in records[1:5]),
            header,
            *malformed_lines,
        ],
        ("c.csv", "utf-8"): [header, b""],
    }
    lines = [
        {
            "file_name": name,
            "charset": charset,
            "line_no": line_no,
            "line_bytes": line_bytes,
        }
        for (name, charset), file_lines in files.items()
        for line_no, line_bytes in enumerate(file_lines, 1)
    ]
    return [line | {"line_id": 2 * index} for index, line in enumerate(lines)]


def _random_number(rng):
    return (
        rng.choice([None, math.nan, math.inf, -math.inf])
        if rng.random() < 0.04
        else round(rng.gauss(50, 30), 1)
    )


def _make_catalog_row(rng, index):
    row = {"row_id": 3 * index, "title_id": "tt0" if index % 3 == 0 else f"tt{index}"}
    row |= {
        name: rng.choice(
            MISSING_VALUES if rng.random() < 0.05 else LIST_VALUES + LIST_VALUES[:2] * 4
        )
        for name in TEXT_COLUMNS
    }
    row |= {name: _random_number(rng) for name in NUMERIC_COLUMNS}
    ranks = {
        name: rng.choice([*INTEGER_VALUES[:5] * 4, "tbd", None])
        for name in ("popularity", "popularity_delta")
    }
    return (
        row
        | ranks
        | {
            "color": "Color",
            "duration": 0.1,
            "nudity_votes": None,
            "nudity_severity": "N/A",
        }
    )


def _make_feature_row(rng, index):
    row = {"row_id": 2 * index, "title_id": "tt0" if index % 3 == 0 else f"tt{index}"}
    for name in (*FEATURE_COLUMNS, "rating"):
        row[name] = (
            _random_number(rng)
            if name in MEASURE_COLUMNS
            else rng.choice([None, *range(12)])
        )
    return row | {
        "color": 1,
        "sound_mix": None,
        "languages": 5 if index % 10 else index,
        "budget": -0.1,
    }


def _make_pages(rng):
    kinds = ["main", "credits", "technical", "guide", "quotes"]
    statuses = [200, 200, 200, 404, None]
    pages = [
        make_page_fetch(
            page_id,
            f"tt{50 if page_id % 3 == 0 else rng.randrange(43, 58)}",
            rng.choice(kinds),
            rng.choice([None, "", "<p>Are you a robot?"]),
            rng.choice(statuses),
            minute=rng.randrange(5),
        )
        for page_id in range(150)
    ]
    return pages + pages[:20]


def _make_listings():
    links_html = (
        '<A HREF=\'/title/tt90/?a=1&amp;b=2\'>x</A><a href="/title/tt1/"></a><a href="/title/tt90"></a>'
        '<a href="/title/"></a><a href="/TITLE/tt91/"></a><link href="/title/tt92/"><a name="top"></a>'
        '<!-- <a href="/title/tt93/"> --><script>"<a href="/title/tt94/">"</script><a class="x" href="/title/tt95/q">'
    )
    rows = [
        make_page_fetch(9, None, "", links_html),
        make_page_fetch(
            4, None, "", '<a href="/title/tt96/"></a><a href="/title/tt95/"></a>'
        ),
        make_page_fetch(2, None, "", '<a href="/title/tt97/"></a>', status=503),
        make_page_fetch(1, None, "", None),
    ]
    return rows + rows[:1]


def write_edge_case_tables(output_dir):
    """Write all input tables, each with duplicates, a skewed title key and every kind of missing value."""
    rng = random.Random(7)
    raw_records = [_make_raw_record(rng, index) for index in range(80)]
    raw_records += [raw_records[2]] * 30 + [{"title_id": "tt44"}, raw_records[1]]
    return write_inputs(
        output_dir,
        titles_raw=[
            record | {"row_id": 5 * index} for index, record in enumerate(raw_records)
        ],
        export_lines=_make_export_lines(rng, raw_records),
        title_catalog=[_make_catalog_row(rng, index) for index in range(120)],
        title_features=[_make_feature_row(rng, index) for index in range(120)],
        title_frontier=[
            {"seq": 100 - index, "title_id": f"tt{rng.randrange(30, 60)}"}
            for index in range(70)
        ],
        title_pages=_make_pages(rng),
        listing_pages=_make_listings(),
    )
