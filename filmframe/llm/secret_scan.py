"""Detect and redact credentials in text using only built-in Spark functions.

Known credential formats are matched by regex. In addition, every long run of a character class is a candidate,
and is reported if any sliding window over it has high Shannon entropy and the allowlist does not exclude it.
"""

from __future__ import annotations

import codecs
import math
import operator
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exists,
    greatest,
    least,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


@dataclass(frozen=True)
class PatternRule:
    """Reports matches of ``pattern`` whose capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def accepts(self, match: Column) -> Column:
        """Return whether a match of the pattern is a secret."""
        return (
            length(regexp_extract(match, self.pattern, self.group)) >= self.min_length
        )


@dataclass(frozen=True)
class EntropyRule:
    """Reports runs of ``alphabet`` where any ``window`` has an entropy of at least ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """The candidate regex, matching maximal runs of at least ``window`` alphabet characters."""
        char_class = "".join(
            rf"\x{{{ord(character):x}}}" for character in self.alphabet
        )
        return f"(?<![{char_class}])[{char_class}]{{{self.window},}}"

    def accepts(self, candidate: Column) -> Column:
        """Return whether a candidate meets the entropy threshold."""
        return self.highest_entropy(candidate) >= self.min_bits - _ROUNDING_TOLERANCE

    def highest_entropy(self, candidate: Column) -> Column:
        """Return the maximum entropy over the candidate's sliding windows, in bits per character.

        A window's entropy is log2(w) - sum(c log2 c) / w over its character counts c. Advancing the window
        changes two counts, so only two terms of the sum need updating.
        """
        terms = lit(
            [count * math.log2(max(count, 1)) for count in range(self.window + 1)]
        )
        char_codes = transform(
            split(candidate, ""), lambda char: position(char, lit(self.alphabet)) - 1
        )

        def update_count(state: Column, code: Column, delta: int) -> Column:
            count = state.counts[code]
            counts = transform(
                state.counts,
                lambda old, index: when(index == code, old + delta).otherwise(old),
            )
            total = state.total + terms[count + delta] - terms[count]
            return struct(
                counts.alias("counts"),
                total.alias("total"),
                state.lowest.alias("lowest"),
            )

        def find_min_window_sum(codes: Column) -> Column:
            def advance_window(state: Column, index: Column) -> Column:
                shrunk = when(
                    index >= self.window,
                    update_count(state, codes[index - self.window], -1),
                ).otherwise(state)
                advanced = _evaluate_once(
                    shrunk, lambda current: update_count(current, codes[index], 1)
                )
                is_full = index >= self.window - 1
                return _evaluate_once(
                    advanced,
                    lambda new: new.withField(
                        "lowest", least(new.lowest, when(is_full, new.total))
                    ),
                )

            counts = array_repeat(lit(0), len(self.alphabet))
            initial_state = struct(
                counts.alias("counts"),
                lit(0.0).alias("total"),
                lit(math.inf).alias("lowest"),
            )
            return aggregate(
                sequence(lit(0), size(codes) - 1),
                initial_state,
                advance_window,
                lambda state: state.lowest,
            )

        return (
            math.log2(self.window)
            - _evaluate_once(char_codes, find_min_window_sum) / self.window
        )


_ROUNDING_TOLERANCE = 1e-9
# Values assigned to a credential keyword, cloud access key ids, and long hexadecimal strings.
PATTERN_RULES = (
    PatternRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    PatternRule("access", "AKIA[A-Z0-9]{14,}"),
    PatternRule("hex", "[0-9a-f]{16,}"),
)
# Nearly every random key drawn from an alphabet meets that alphabet's threshold.
ENTROPY_RULES = (
    EntropyRule("random_hex", string.hexdigits, 20, 2.8),
    EntropyRule("random_base32", string.ascii_uppercase + "234567", 20, 3.3),
    EntropyRule(
        "random_base64", string.ascii_letters + string.digits + "+/_-", 24, 3.85
    ),
)
# High-entropy false positives: multi-word identifiers and paths, UUIDs, placeholders and alphabet sequences.
ALLOWLIST_PATTERNS = (
    r"^[+/_-]*+(?:(?:[A-Z]{0,2}[a-z]++(?:[A-Z][a-z]{2,}+)*+|[A-Z]++|[0-9]++)[0-9]{0,4}+(?:[+/_-]++|$))++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)(?<![a-z0-9])[a-z0-9]*?(?:example|placeholder|changeme|abcdefghij|0123456789)[a-z0-9]*+",
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets using pattern rules, entropy rules and an allowlist.

    The ``allowed`` patterns exclude only the substrings of an entropy candidate that they match, so a key next to
    a placeholder is still detected. They never apply to pattern rules.
    """

    pattern_rules: tuple[PatternRule, ...] = PATTERN_RULES
    entropy_rules: tuple[EntropyRule, ...] = ENTROPY_RULES
    allowed: tuple[str, ...] = ALLOWLIST_PATTERNS

    def spans(self, text: Column) -> Column:
        """Return the secrets in the full text as ``kind``, ``start`` and exclusive ``end`` in code points.

        Spans are ordered by start and then by rule. Spans of the same kind never overlap; those of different
        kinds may. A null or empty text has no spans.
        """
        text = coalesce(text, lit(""))
        allowlist_regex = (
            "|".join(f"(?:{pattern})" for pattern in self.allowed) or "(?!)"
        )

        def make_entropy_predicate(rule: EntropyRule) -> Callable[[Column], Column]:
            def is_secret(fragment: Column) -> Column:
                return when(
                    length(fragment) >= rule.window,
                    ~fragment.rlike(allowlist_regex) & rule.accepts(fragment),
                )

            return lambda match: exists(
                split(match, allowlist_regex), is_secret
            ).eqNullSafe(True)

        checks = [(rule, rule.accepts) for rule in self.pattern_rules]
        checks += [(rule, make_entropy_predicate(rule)) for rule in self.entropy_rules]
        rule_spans = [
            _matches(text, rule.pattern, predicate, index)
            for index, (rule, predicate) in enumerate(checks)
        ]
        kinds = lit([rule.kind for rule, _ in checks])
        return transform(
            sort_array(concat(*rule_spans)),
            lambda span: struct(
                kinds[span.rule].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the text's :meth:`spans` as ``secrets`` for every row, including duplicates.

        Null ids are preserved, and empty input returns no rows.
        """
        return docs.select("doc_id", self.spans(col("text")).alias("secrets"))

    def redact(self, docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Return all rows with each secret replaced by ``mask``, merging overlapping spans.

        Null texts stay null, and empty input returns no rows.
        """
        text = col("text")

        def apply_mask(spans: Column) -> Column:
            return when(size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(text)

        return docs.withColumn("text", _evaluate_once(self.spans(text), apply_mask))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` for ``func``. Spark would otherwise recompute it per reference, and per element in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def _inclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the inclusive scan of a non-empty array by doubling; appending to an array would be quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return _evaluate_once(
        values,
        lambda bound: aggregate(
            sequence(lit(0), ceil(log2(size(bound)))), bound, scan_step
        ),
    )


def _matches(
    text: Column, pattern: str, predicate: Callable[[Column], Column], rule_index: int
) -> Column:
    """Return ``start``, ``rule`` and ``end`` of accepted matches, using a prefix sum of match and gap lengths."""

    def locate_matches(matches: Column, is_accepted: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _inclusive_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )

        def make_span(match: Column, end: Column) -> Column:
            return struct(
                (end - length(match)).alias("start"),
                lit(rule_index).alias("rule"),
                end.alias("end"),
            )

        spans = F.filter(
            zip_with(matches, ends, make_span), lambda _, index: is_accepted[index]
        )
        return when(array_contains(is_accepted, True), spans).otherwise(array())

    def get_accepted_spans(matches: Column) -> Column:
        return _evaluate_once(
            transform(matches, predicate),
            lambda is_accepted: locate_matches(matches, is_accepted),
        )

    return _evaluate_once(regexp_extract_all(text, lit(pattern), 0), get_accepted_spans)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the gaps between spans with ``mask``. UTF-32 allows slicing without scanning the preceding text."""
    byte_order_mark = lit(codecs.BOM_UTF32_BE)
    starts = concat(array(lit(0)), _inclusive_scan(spans.end, greatest))
    ends = concat(spans.start, array(length(text)))

    def extract_gaps(encoded: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = substring(encoded, 4 * start + 1, 4 * (end - start))
            return when(
                start <= end, decode(concat(byte_order_mark, gap_bytes), "UTF-32")
            )

        return zip_with(starts, ends, extract_gap)

    return array_join(_evaluate_once(encode(text, "UTF-32"), extract_gaps), mask)
