"""Parse and serialize the parental guide, stored in raw records as a nested, single-quoted Python dict literal."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    format_string,
    from_json,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from filmframe.functions.missing import NO_VALUE, text_or_null
from filmframe.functions.numbers import whole_number
from filmframe.schemas import GUIDE_HEADINGS

# Keys within each category. Older records omit the colon from the total votes key.
_SEVERITY = "Severity"
_VOTES = "Number of vote:"
_TOTAL = "Total votes:"
_OLD_TOTAL = "Total votes"

_CATEGORY_SCHEMA = StructType(
    [StructField(key, StringType()) for key in (_SEVERITY, _VOTES, _TOTAL, _OLD_TOTAL)]
)
_GUIDE_SCHEMA = StructType(
    [StructField(heading, _CATEGORY_SCHEMA) for heading in GUIDE_HEADINGS.values()]
)
_ENVELOPE_SCHEMA = StructType(
    [StructField("guide", _GUIDE_SCHEMA), StructField("whole", BooleanType())]
)
_LENIENT_JSON_OPTIONS = (
    "allowSingleQuotes",
    "allowUnquotedControlChars",
    "allowUnquotedFieldNames",
    "allowBackslashEscapingAnyCharacter",
)

_PYTHON_CONSTANTS = ("None", "True", "False", "nan", "inf", "-inf")
_QUOTED = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_BRACKET = r"[()]|,\s*+[\])}]"
# Unlike a dictionary, a set has no colon outside its quoted strings.
_SET = rf"""\{{\s*+(?:{_QUOTED}|[^{{}}:'"]++)++\}}"""
_SET_OR_BYTES = rf"{_SET}|set\(\)|b(?:{_QUOTED})"
_JSON_RUN = rf"(?:{_QUOTED}|[\s\d.:}}\[\]]++|(?!{_SET})\{{|,(?!\s*+[\])}}]))++"
# Matches a run of JSON-compatible text, or a single set, bytes literal, bracket, unquoted word or other character.
_TOKEN_PATTERN = rf"(?s){_JSON_RUN}|{_SET_OR_BYTES}|{_BRACKET}|-?[A-Za-z]++|."
_ESCAPE_OR_TEXT = (
    r"(?s)\\x\p{XDigit}{2}|\\U00(?:0[1-9a-fA-F]|10)\p{XDigit}{4}|\\.?|[^\\]++"
)

# The standard format written by collectors: categories in page order, with values that need no unescaping.
_PLAIN_TEXT = r"'([\w /,.-]*+)'"
_PLAIN_COUNT = rf"(?:(0|[1-9][0-9]{{0,17}}+)|{_PLAIN_TEXT})"
_PLAIN_CATEGORY = (
    rf"\{{'{_SEVERITY}': {_PLAIN_TEXT}, '{_VOTES}': {_PLAIN_COUNT}, "
    rf"'(?:{_TOTAL}|{_OLD_TOTAL}(?:': '{NO_VALUE}', '{_TOTAL})?)': {_PLAIN_COUNT}\}}"
)
_PLAIN_GUIDE = (
    r"\A\{"
    + ", ".join(
        f"'{heading}': {_PLAIN_CATEGORY}" for heading in GUIDE_HEADINGS.values()
    )
    + r"\}\z"
)
# Each category has five capture groups: the severity, plus an unquoted and a quoted form of each count.
_PLAIN_VALUES = "|".join(
    f"${n}|${n + 1}${n + 2}|${n + 3}${n + 4}"
    for n in range(1, 5 * len(GUIDE_HEADINGS), 5)
)


def parse_guide(text: Column) -> Column:
    """Parse the dict literal once into an array of 15 strings for :func:`guide_columns`.

    A single regex handles the standard format. Other formats fall back to the JSON parser, which is several times slower.
    """
    joined = regexp_replace(text, rf"(?s){_PLAIN_GUIDE}|\A.*", _PLAIN_VALUES)
    # For any other format the capture groups are empty, leaving only the separators.
    regex_values = split(nullif(joined, lit("|" * _PLAIN_VALUES.count("|"))), r"\|")
    return coalesce(regex_values, _parse_as_json(text))


def _parse_as_json(text: Column) -> Column:
    """Extract the guide values from an arbitrarily formatted dict literal.

    A sentinel field is appended that the JSON parser reaches only if the dict is complete
    and has no trailing text, so a truncated guide yields no partial values.
    """
    wrapped = concat(
        lit("{'guide': "),
        _rewrite_matches(text, _TOKEN_PATTERN, _token_to_json),
        lit(", 'whole': true}"),
    )
    envelope = from_json(
        wrapped, _ENVELOPE_SCHEMA, dict.fromkeys(_LENIENT_JSON_OPTIONS, "true")
    )
    # Bind the envelope to a lambda variable so the JSON is parsed once rather than once per value.
    return transform(array(envelope), _extract_envelope_values)[0]


def _extract_envelope_values(envelope: Column) -> Column:
    values = []
    for heading in GUIDE_HEADINGS.values():
        category = envelope["guide"][heading]
        values += [
            category[_SEVERITY],
            category[_VOTES],
            coalesce(category[_TOTAL], category[_OLD_TOTAL]),
        ]
    return when(envelope["whole"], array(*values))


def _rewrite_matches(
    text: Column, pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    return array_join(transform(regexp_extract_all(text, lit(pattern), 0), rewrite), "")


def _token_to_json(piece: Column) -> Column:
    """Rewrite Python-only syntax for the JSON parser: constants, sets, bytes, tuples, trailing commas and escapes."""
    return (
        when(
            piece.isin(*_PYTHON_CONSTANTS)
            | piece.rlike(rf"(?s)^(?:{_SET_OR_BYTES})\z"),
            f"'{NO_VALUE}'",
        )
        .when(
            piece.rlike(rf"^(?:{_BRACKET})\z"),
            translate(right(piece, lit(1)), "()", "[]"),
        )
        .when(
            piece.contains("\\"),
            _rewrite_matches(piece, _ESCAPE_OR_TEXT, _escape_to_json),
        )
        .otherwise(piece)
    )


def _escape_to_json(piece: Column) -> Column:
    hex_digits = substring(piece, 3, 8)
    return (
        when(
            piece.startswith(r"\x") & (hex_digits != ""),
            concat(lit(r"\u00"), hex_digits),
        )
        .when(
            piece.startswith(r"\U") & (hex_digits != ""),
            decode(unhex(hex_digits), "UTF-32"),
        )
        .otherwise(piece)
    )


def guide_columns(parsed: Column) -> dict[str, Column]:
    """Return the severity, agreeing votes and total votes columns for each category."""
    columns = {}
    for index, prefix in enumerate(GUIDE_HEADINGS):
        columns[f"{prefix}_severity"] = text_or_null(parsed[3 * index])
        columns[f"{prefix}_votes"] = whole_number(parsed[3 * index + 1])
        columns[f"{prefix}_total_votes"] = whole_number(parsed[3 * index + 2])
    return columns


def serialize_guide() -> Column:
    """Serialize a row's 15 guide columns to the dict literal that :func:`parse_guide` reads."""
    entries, values = [], []
    for prefix, heading in GUIDE_HEADINGS.items():
        entries.append(
            f"'{heading}': {{'{_SEVERITY}': '%s', '{_VOTES}': %s, '{_TOTAL}': %s}}"
        )
        values.append(coalesce(_escape_text(col(f"{prefix}_severity")), lit(NO_VALUE)))
        for count_col in (f"{prefix}_votes", f"{prefix}_total_votes"):
            values.append(coalesce(col(count_col).cast("string"), lit(f"'{NO_VALUE}'")))
    return format_string("{" + ", ".join(entries) + "}", *values)


def _escape_text(text: Column) -> Column:
    for character, escape in (
        ("\\", r"\\"),
        ("'", r"\'"),
        ("\n", r"\n"),
        ("\r", r"\r"),
    ):
        text = replace(text, lit(character), lit(escape))
    return text
