"""Helpers for normalizing and counting missing values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from filmframe.functions.sql import quoted

NO_VALUE = "N/A"
# Values treated as missing on an exact match. The last one appears when a collector joins the
# characters of "N/A" as if they were a list.
MISSING_PLACEHOLDERS = ("", NO_VALUE, "N|/|A")


def text_or_null(
    text: Column, placeholders: Sequence[str] = MISSING_PLACEHOLDERS
) -> Column:
    """Replace text that exactly matches one of ``placeholders`` with null."""
    return when(~text.isin(*placeholders), text)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < math.inf, number)


def count_nulls(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns))
