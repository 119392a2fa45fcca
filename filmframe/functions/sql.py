"""SQL identifier and literal helpers for expressions too large to build with individual Column API calls."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(number: float) -> str:
    """Format a finite number as an SQL double literal with full precision."""
    return f"{float(number)!r}D"


def array_literal(values: Sequence[float | str], element_type: str) -> Column:
    """Build an array literal, sent to the JVM as a single JSON string and constant-folded there."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
