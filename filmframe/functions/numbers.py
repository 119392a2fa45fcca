"""Parsers for the number formats used on film pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    when,
)

from filmframe.functions.missing import finite_or_null
from filmframe.functions.text import first_word


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text only if it fully matches ``pattern``. A plain cast would accept padding and exponents."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def digits(text: Column) -> Column:
    """Parse a digit-only string: ``74`` -> 74. Return null for other input or on 64-bit overflow."""
    return _cast_if_matches(text, "[0-9]+", "bigint")


def whole_number(text: Column) -> Column:
    """Parse an integer with optional thousands separators: ``-1,204`` -> -1204."""
    return _cast_if_matches(replace(text, lit(",")), "-?[0-9]+", "bigint")


def decimal_number(text: Column) -> Column:
    """Parse an unsigned decimal such as ``7.4`` or ``7`` as a double."""
    return finite_or_null(_cast_if_matches(text, r"[0-9]+(?:\.[0-9]+)?", "double"))


def coerce_number(text: Column) -> Column:
    """Strip everything except digits and decimal points, then cast to double: ``EUR 9,000`` -> 9000.0."""
    numeric_text = regexp_replace(text, "[^0-9.]+", "")
    return finite_or_null(
        _cast_if_matches(numeric_text, r"[0-9]++\.?[0-9]*|\.[0-9]+", "double")
    )


def short_count(text: Column) -> Column:
    """Parse an optionally abbreviated count such as ``987``, ``12K`` or ``4.1M``, rounding down.

    The decimal point is shifted in the string, so floating-point error cannot turn 4.1M into 4,099,999.
    """
    pattern = r"\A([0-9]+)(?:\.([0-9]+))?[KM]\z"
    exponent = when(text.endswith("K"), 3).otherwise(6)
    fraction = rpad(regexp_extract(text, pattern, 2), exponent, "0")
    expanded = concat(regexp_extract(text, pattern, 1), fraction)
    return digits(when(text.rlike(pattern), expanded).otherwise(text))


def nonzero(count: Column) -> Column:
    """Replace a zero count with null."""
    return when(count != 0, count)


def parse_dollars(text: Column) -> Column:
    """``$25,000,000 (estimated)`` → 25000000. Other currencies give null; nothing is converted."""
    return when(
        text.startswith("$"),
        digits(first_word(replace(replace(text, lit("$")), lit(",")))),
    )


def _extract_summary_part(text: Column, group: int) -> Column:
    """Return the text before (group 1) or after (group 2) `` of ``, or an empty string unless it occurs exactly once."""
    return regexp_extract(text, r"(?s)\A(?>(.*?) of )(?!.* of )(.*)", group)


def agreeing_votes(summary: Column) -> Column:
    """Extract the number of agreeing votes: ``1,234 of 2,000 chose this`` -> 1234."""
    return whole_number(_extract_summary_part(summary, 1))


def total_votes(summary: Column) -> Column:
    """Extract the total number of votes: ``1,234 of 2,000 chose this`` -> 2000."""
    return whole_number(first_word(_extract_summary_part(summary, 2)))
