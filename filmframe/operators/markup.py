"""Extract text from HTML. This is the only extraction step that runs in Python.

Spark's ``xpath`` functions reject unclosed tags, and a regular expression cannot handle nesting.
This module only extracts strings, in Arrow batches; type conversion and record assembly stay in the
JVM. The parser matches ``html.parser``, as verified by the tests, but is about three times as fast.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from html import unescape
from itertools import islice, pairwise, repeat
from xml.etree.ElementTree import Element, SubElement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

FIRST, SECOND, LAST, EACH = 0, 1, -1, None

# Matches a tag body, up to the first ">" outside a quoted attribute value.
_TAG_BODY_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?[^>=]*+)*+"""
# Matches a comment, an entire script or style element, or a tag. Each may be truncated at the end of the page.
_MARKUP_RE = re.compile(
    rf"""(<(?: !--.*?(?:-->|\Z)
             | script(?=[\s>]).*?(?:</script\s*>|\Z)
             | style(?=[\s>]).*?(?:</style\s*>|\Z)
             | [a-z/!?]{_TAG_BODY_PATTERN}>? ))""",
    re.DOTALL | re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_TAG_RE = re.compile(
    rf"<(/?)(?!(?:script|style)[\s>])([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>",
    re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# HTML elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPENS, _CLOSES, _STANDS_ALONE = range(3)
# Parsed pages take many times their raw size as Python objects, so process about this many bytes at a time.
_SLICE_BYTES = 1 << 20

Tag = tuple[int, str, dict[str, str]]


@dataclass(frozen=True)
class Step:
    """A selector step that matches descendants or following siblings of the current element."""

    tag: str
    any_class: tuple[str, ...] = ()
    whole_class: str | None = None
    id: str | None = None
    test_id: str | None = None
    pick: int | None = FIRST
    sibling: bool = False

    def take(self, element: Element | None, root: Element) -> list[Element | None]:
        """Return the matching elements, or ``[None]`` if ``pick`` is an index with no match."""
        matches = (
            []
            if element is None
            else list(filter(self._matches, self._candidates(element, root)))
        )
        return matches if self.pick is EACH else matches[self.pick :][:1] or [None]

    def _candidates(self, element: Element, root: Element) -> Iterable[Element]:
        if self.sibling:
            siblings = list(next(parent for parent in root.iter() if element in parent))
            return (
                sibling
                for sibling in siblings[siblings.index(element) + 1 :]
                if sibling.tag == self.tag
            )
        return islice(element.iter(self.tag), int(element.tag == self.tag), None)

    def _matches(self, element: Element) -> bool:
        return (
            (self.test_id is None or self.test_id == element.get("data-testid"))
            and (self.whole_class is None or self.whole_class == element.get("class"))
            and (self.id is None or self.id == element.get("id"))
            and (
                not self.any_class
                or not set(self.any_class).isdisjoint(element.get("class").split())
            )
        )


@dataclass(frozen=True)
class Selector:
    """Follows a path of steps and extracts an attribute or the text of each matched element.

    Text nodes are stripped individually. With ``keep_spacing``, only the concatenated text is stripped.
    """

    path: tuple[Step, ...]
    keep_spacing: bool = False
    attribute: str | None = None

    def select(self, root: Element) -> list[str | None]:
        """Return one value per branch of the path. Unmatched branches yield None to keep lists aligned."""
        elements: list[Element | None] = [root]
        for step in self.path:
            elements = [
                match for element in elements for match in step.take(element, root)
            ]
        return [
            None if element is None else self._read(element) for element in elements
        ]

    def _read(self, element: Element) -> str | None:
        if self.attribute:
            return element.get(self.attribute)
        text_nodes = element.itertext()
        return (
            "".join(
                text_nodes if self.keep_spacing else map(str.strip, text_nodes)
            ).strip()
            or None
        )


def _parse_tag(markup: str) -> Tag:
    if not (match := _TAG_RE.fullmatch(markup)):
        return _STANDS_ALONE, "", {}
    slash = match[1]
    name = match[2].lower()
    body = match[3]
    attributes = {
        key.lower(): unescape("".join(value))
        for key, *value in _ATTRIBUTE_RE.findall(body)
    }
    attributes["class"] = " ".join(attributes.get("class", "").split())
    is_self_closing = name in _VOID_TAGS or _ATTRIBUTE_RE.sub("", body).endswith("/")
    return (
        _CLOSES if slash else _STANDS_ALONE if is_self_closing else _OPENS,
        name,
        attributes,
    )


def parse_html(html: str, tag_cache: dict[str, Tag]) -> Element:
    """Parse a page into an element tree. An end tag also closes any unclosed descendants.

    Pages from the same site repeat tags, so each distinct tag string is parsed once and stored in ``tag_cache``.
    """
    tokens = _MARKUP_RE.split(html)
    open_elements = [Element("")]
    open_counts = defaultdict(int)
    for markup, text in zip(tokens[1::2], tokens[2::2], strict=True):
        tag_type, name, attributes = tag_cache.get(markup) or tag_cache.setdefault(
            markup, _parse_tag(markup)
        )
        text = text and unescape(text)
        if tag_type == _OPENS:
            element = SubElement(open_elements[-1], name, attributes)
            element.text = text
            open_elements.append(element)
            open_counts[name] += 1
        elif tag_type == _STANDS_ALONE:
            SubElement(open_elements[-1], name, attributes).tail = text
        elif open_counts[name]:
            while (element := open_elements.pop()).tag != name:
                open_counts[element.tag] -= 1
            open_counts[name] -= 1
            element.tail = text
        else:
            SubElement(open_elements[-1], "").tail = text
    return open_elements[0]


def _slice_by_bytes(pages: pa.Array) -> list[slice]:
    """Return contiguous slices of about ``_SLICE_BYTES`` each, without splitting a page."""
    end_offsets = np.cumsum(
        pc.binary_length(pages).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    return [
        slice(start, stop) for start, stop in pairwise([0, *boundaries, len(pages)])
    ]


def select_texts(
    kind: Column, html: Column, selectors: Mapping[str, Mapping[str, Selector]]
) -> Column:
    """Return a struct with one ``array<string>`` per named selector; ``selectors`` is keyed by page kind.

    Each page is parsed once, regardless of the number of selectors. Fields for other page kinds,
    and all fields of a null page, are null.
    """
    field_names = [
        name for kind_selectors in selectors.values() for name in kind_selectors
    ]
    arrow_type = pa.struct([(name, pa.list_(pa.string())) for name in field_names])

    def extract_page(
        page_kind: str, text: str | None, tag_cache: dict[str, Tag]
    ) -> dict[str, list[str | None]]:
        if text is None:
            return {}
        root = parse_html(text, tag_cache)
        return {
            name: selector.select(root)
            for name, selector in selectors[page_kind].items()
        }

    def extract_slice(kinds: pa.Array, pages: pa.Array) -> pa.Array:
        return pa.array(
            list(map(extract_page, kinds.to_pylist(), pages.to_pylist(), repeat({}))),
            arrow_type,
        )

    @arrow_udf(
        StructType([StructField(name, ArrayType(StringType())) for name in field_names])
    )
    def select(kinds: pa.Array, pages: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [extract_slice(kinds[rows], pages[rows]) for rows in _slice_by_bytes(pages)]
        )

    return select(kind, html)
