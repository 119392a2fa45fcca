"""Parsers for years, durations and release dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    try_add,
    try_multiply,
    when,
)

from filmframe.functions.sql import array_literal
from filmframe.functions.text import null_if_empty

_MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)


def first_year(text: Column) -> Column:
    """Extract the first four consecutive digits as a year: ``2008-2013`` -> 2008."""
    return regexp_substr(text, lit("[0-9]{4}")).cast("bigint")


def duration_minutes(text: Column) -> Column:
    """Parse a leading ``2h 22m``, ``2h`` or ``45m`` into minutes, ignoring any trailing text."""
    pattern = r"\A(?:([0-9]+)h ?)?(?:([0-9]+)m)?"
    hours, minutes = (
        concat(lit("0"), regexp_extract(text, pattern, group)).try_cast("bigint")
        for group in (1, 2)
    )
    return when(
        text.rlike(r"\A[0-9]+[hm]"), try_add(try_multiply(hours, lit(60)), minutes)
    )


def split_release_text(text: Column) -> tuple[Column, Column]:
    """``October 3, 1998 (France)`` → (date text, place). Both are null without the brackets."""
    pattern = r"(?s)\A(.*[0-9]{4}) \((.*)\)\z"
    return null_if_empty(regexp_extract(text, pattern, 1)), null_if_empty(
        regexp_extract(text, pattern, 2)
    )


def parse_release_date(text: Column) -> Column:
    """``October 3, 1998``, ``October 1998`` or ``1998`` → the first day that the text covers."""
    pattern = r"\A(?:([A-Za-z]+) (?:([0-9]{1,2}), )?)?((?!0000)[0-9]{4})\z"
    month_name, day, year = (
        regexp_extract(text, pattern, group) for group in (1, 2, 3)
    )
    # array_position returns 0 for an unknown month name, so the date cast yields null.
    month = when(month_name == "", 1).otherwise(
        array_position(array_literal(_MONTHS, "string"), lower(month_name))
    )
    date_text = concat_ws(
        "-", year, month.cast("string"), when(day == "", "1").otherwise(day)
    )
    return when(text.rlike(pattern), date_text.try_cast("date"))
