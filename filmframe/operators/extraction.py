"""Extract typed fields from stored title pages.

An :class:`Extractor` pairs HTML selectors with the rules that convert the matched text into
columns. Each page is parsed once, regardless of the number of extractors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lit,
    split_part,
    struct,
    transform,
    try_element_at,
    when,
)

from filmframe.functions.numbers import (
    agreeing_votes,
    decimal_number,
    digits,
    nonzero,
    short_count,
    total_votes,
    whole_number,
)
from filmframe.functions.text import join_list
from filmframe.operators import layout
from filmframe.operators.markup import Selector, select_texts
from filmframe.operators.pages import is_successful_fetch, filter_by_kind
from filmframe.runtime import limit_arrow_batches, spread
from filmframe.schemas import GUIDE_HEADINGS

Columns = dict[str, Column]


def _last_where(structs: Column, key: str, value: str) -> Column:
    return try_element_at(F.filter(structs, lambda item: item[key] == value), lit(-1))


def _extract_raw_fields(found: Columns) -> Columns:
    return {name: join_list(texts) for name, texts in found.items()}


def _extract_guide_sections(found: Columns) -> Columns:
    sections = arrays_zip(*(texts.alias(name) for name, texts in found.items()))
    columns = {}
    for prefix, heading in GUIDE_HEADINGS.items():
        section = _last_where(sections, "heading", heading)
        columns[f"{prefix}_severity"] = section["severity"]
        columns[f"{prefix}_votes"] = columns[f"{prefix}_total_votes"] = section[
            "summary"
        ]
    return columns


def _classify_badge(badge: Column) -> Column:
    badge_type = (
        when(badge.isin(*layout.TITLE_TYPES), "title_type")
        .when(badge.rlike("[0-9]{4}"), "year")
        .when(
            badge.contains(layout.TV_CERTIFICATE_MARKER)
            | badge.isin(*layout.FILM_CERTIFICATES),
            "certificate",
        )
        .when(badge.rlike("[0-9][hm]"), "duration")
    )
    return struct(badge_type.alias("meaning"), badge.alias("text"))


def _extract_badges_and_genres(found: Columns) -> Columns:
    badges = transform(found["badges"], _classify_badge)
    badge_types = ("title_type", "year", "certificate", "duration")
    columns = {
        badge_type: _last_where(badges, "meaning", badge_type)["text"]
        for badge_type in badge_types
    }
    return columns | {"genre": join_list(found["genre"])}


def _parse_watchlist_count(text: Column) -> Column:
    return when(
        text.contains(layout.WATCHLIST_MARKER),
        short_count(split_part(text, lit(" "), lit(3))),
    )


@dataclass(frozen=True)
class Extractor:
    """Selectors and parsing rules for a group of fields on one kind of page."""

    kind: str
    selectors: Mapping[str, Selector]
    to_texts: Callable[[Columns], Columns] = _extract_raw_fields
    """Maps the selector matches to one string column per field."""
    parsers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    """Parsers for the numeric fields."""
    zero_is_missing: tuple[str, ...] = ()
    """Vote count fields where zero is treated as missing, since pages show zero when nobody has voted."""

    def field_names(self) -> list[str]:
        """Return the output column names."""
        return list(self.to_texts({name: col(name) for name in self.selectors}))


_GUIDE_COUNT_PARSERS = {
    f"{prefix}_{suffix}": parser
    for prefix in GUIDE_HEADINGS
    for suffix, parser in (("votes", agreeing_votes), ("total_votes", total_votes))
}

CREW = Extractor("credits", layout.CREW_SELECTORS)
TECHNICAL_EXTRACTOR = Extractor("technical", layout.TECHNICAL_SELECTORS)
GUIDE_EXTRACTOR = Extractor(
    "guide",
    layout.GUIDE_SELECTORS,
    _extract_guide_sections,
    _GUIDE_COUNT_PARSERS,
    tuple(_GUIDE_COUNT_PARSERS),
)
BASIC_EXTRACTOR = Extractor("main", layout.BASIC_SELECTORS, _extract_badges_and_genres)
DETAILS_EXTRACTOR = Extractor("main", layout.DETAILS_SELECTORS)
BOX_OFFICE_EXTRACTOR = Extractor("main", layout.BOX_OFFICE_SELECTORS)
SCORES_EXTRACTOR = Extractor(
    "main",
    layout.SCORES_SELECTORS,
    parsers={
        "watchlist_count": _parse_watchlist_count,
        "critic_reviews": short_count,
        "metascore": digits,
    },
)
RAW_RATING_EXTRACTOR = Extractor(
    "main",
    layout.RATING_SELECTORS,
    parsers={"votes": short_count},
    zero_is_missing=("votes",),
)
RATING_EXTRACTOR = replace(
    RAW_RATING_EXTRACTOR,
    parsers={
        "rating": decimal_number,
        "votes": short_count,
        "popularity": whole_number,
        "popularity_delta": whole_number,
    },
)
ALL_EXTRACTORS = (
    CREW,
    TECHNICAL_EXTRACTOR,
    GUIDE_EXTRACTOR,
    BASIC_EXTRACTOR,
    DETAILS_EXTRACTOR,
    BOX_OFFICE_EXTRACTOR,
    SCORES_EXTRACTOR,
    RATING_EXTRACTOR,
)


def extract_fields(pages_df: DataFrame, *extractors: Extractor) -> DataFrame:
    """Replace ``html`` with the extracted columns. Operates row by row, so it also supports streaming.

    Each row's ``kind`` must be handled by one of the extractors. For a failed fetch, the body is
    never sent to the Python worker and all extracted fields are null.
    """
    limit_arrow_batches(pages_df.sparkSession)
    selectors: dict[str, dict[str, Selector]] = defaultdict(dict)
    text_exprs, numeric_exprs, count_cols = {}, {}, []
    for extractor in extractors:
        selectors[extractor.kind].update(extractor.selectors)
        text_exprs |= extractor.to_texts(
            {name: col(f"_found.{name}") for name in extractor.selectors}
        )
        numeric_exprs |= {
            name: parser(col(name)) for name, parser in extractor.parsers.items()
        }
        count_cols += extractor.zero_is_missing
    matches = select_texts(
        col("kind"), when(is_successful_fetch(), col("html")), dict(selectors)
    )
    parsed_df = (
        pages_df.withColumn("_found", matches)
        .withColumns(text_exprs)
        .drop("html", "_found")
        .withColumns(numeric_exprs)
    )
    return parsed_df.withColumns({name: nonzero(col(name)) for name in count_cols})


def extract_pages(pages_df: DataFrame, extractor: Extractor) -> DataFrame:
    """Return ``page_id``, ``title_id`` and the extracted fields for each distinct page of the extractor's kind.

    Pages are deduplicated after extraction, so only the small extracted rows are shuffled.
    """
    filtered_df = filter_by_kind(pages_df, extractor.kind).select(
        "page_id", "title_id", "kind", "status", "html"
    )
    return (
        extract_fields(spread(filtered_df), extractor).drop("kind", "status").distinct()
    )
