"""String helpers for trimming, word extraction and pipe-delimited lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    regexp_extract,
    split,
    substring_index,
    when,
)

from filmframe.functions.missing import text_or_null

LIST_SEPARATOR = "|"

# Use Unicode whitespace, which includes the no-break space. Spark's trim() removes only the ASCII space.
_NOT_SPACE = r"\P{IsWhite_Space}"


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_extract(text, f"(?s){_NOT_SPACE}(?:.*{_NOT_SPACE})?", 0)


def first_word(text: Column) -> Column:
    """Return the first whitespace-delimited word, or an empty string if there is none."""
    return regexp_extract(text, f"{_NOT_SPACE}+", 0)


def last_segment(text: Column) -> Column:
    """Return the trimmed text after the last comma, or null if missing: ``Lyon, Rhone, France`` -> ``France``."""
    return text_or_null(trim_whitespace(substring_index(text, ",", -1)))


def split_list(text: Column) -> Column:
    """Split a pipe-delimited list into its non-empty elements, in order and untrimmed. Return null if missing."""
    return array_remove(split(text_or_null(text), "\\" + LIST_SEPARATOR), "")


def join_list(tokens: Column) -> Column:
    """Join the non-null tokens of an array with pipes. Return null if the result is empty."""
    return null_if_empty(array_join(tokens, LIST_SEPARATOR))
