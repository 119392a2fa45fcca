"""Pure-Python reference implementation of page extraction for tests, built on the standard library's HTML parser."""

import ast
import re
from collections import defaultdict
from decimal import Decimal
from html.parser import HTMLParser

from filmframe.operators.layout import TITLE_TYPES
from filmframe.operators.pages import URL_SUFFIXES
from filmframe.schemas import GUIDE_HEADINGS

ITEM_CLASS = "ipc-metadata-list-item__list-content-item"
LINK_SELECTOR = f'a"{ITEM_CLASS} {ITEM_CLASS}--link"'
ENTRY_SELECTOR = "li.ipc-inline-list__item"


class Node:
    """An HTML element. Missing elements are represented by empty nodes, so lookups can be chained safely."""

    def __init__(self, tag="", attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def fits(self, selector):
        """Match a selector: ``tag`` followed by any of ``.class``, ``"exact class list"``, ``#id`` and ``@test-id``."""
        classes = (self.attributes.get("class") or "").split()
        node_selectors = {
            self.tag,
            f'"{" ".join(classes)}"',
            f"#{self.attributes.get('id')}",
            *(f".{name}" for name in classes),
        }
        return set(re.findall(r'"[^"]*"|[.#@]?[\w-]+', selector)) <= node_selectors | {
            f"@{self.attributes.get('data-testid')}"
        }

    def each(self, selector):
        return [
            n
            for n in self.walk()
            if isinstance(n, Node) and selector.startswith(n.tag) and n.fits(selector)
        ]

    def first(self, *selectors):
        node = self
        for selector in selectors:
            node = (node.each(selector) or [Node()])[0]
        return node

    def text(self, spaced=False):
        fragments = [fragment for fragment in self.walk() if isinstance(fragment, str)]
        return (
            "".join(
                fragments if spaced else [fragment.strip() for fragment in fragments]
            ).strip()
            or None
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node()

    def handle_starttag(self, tag, attrs):
        self.current.children.append(Node(tag, attrs, self.current))
        if tag not in ("br", "img", "link", "meta", "wbr"):
            self.current = self.current.children[-1]

    def handle_endtag(self, tag):
        self.handle_comment("")
        node = self.current
        while node.parent and node.tag != tag:
            node = node.parent
        self.current = node.parent or self.current

    def handle_comment(self, data):
        self.current.children.append(Node())

    def handle_data(self, data):
        children = self.current.children
        children.append(
            children.pop() + data
            if children and isinstance(children[-1], str)
            else data
        )


def parse_html(html):
    """Parse an HTML page and return its root node."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _join_node_texts(nodes, spaced=False):
    return "|".join(filter(None, (node.text(spaced) for node in nodes))) or None


def _parse_int(text):
    text = (text or "").replace(",", "")
    return int(text) if re.fullmatch("-?[0-9]+", text) else None


def _parse_unsigned_int(text):
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?[KM]", text or ""):
        return int(Decimal(text[:-1]) * {"K": 1000, "M": 1000000}[text[-1]])
    return int(text) if re.fullmatch("[0-9]+", text or "") else None


def _extract_credits(root):
    fields = {}
    for role in ("director", "writer"):
        heading = root.first(f"h4#{role}.dataHeaderWithBorder")
        siblings = (
            heading.parent.children[heading.parent.children.index(heading) :]
            if heading.parent
            else []
        )
        table_selector = 'table"simpleTable simpleCreditsTable"'
        tables = [
            node
            for node in siblings
            if isinstance(node, Node) and node.fits(table_selector)
        ]
        fields[role] = _join_node_texts(
            [row.first("td.name") for table in tables[:1] for row in table.each("tr")],
            spaced=True,
        )
    cast_rows = [
        row
        for row in root.first("table.cast_list").each("tr")
        if row.fits("tr.odd") or row.fits("tr.even")
    ]
    return fields | {
        "cast_members": _join_node_texts(
            cell.first("a") for row in cast_rows for cell in row.each("td")[1:2]
        )
    }


def _extract_technical_specs(root):
    item_selector = "li#{}.ipc-metadata-list__item".format
    return {
        "runtime": root.first(
            item_selector("runtime"), ENTRY_SELECTOR, f"span.{ITEM_CLASS}"
        ).text(),
        "sound_mix": _join_node_texts(
            link
            for entry in root.first(item_selector("soundmixes")).each(ENTRY_SELECTOR)
            for link in entry.each(LINK_SELECTOR)
        ),
        "color": root.first(
            item_selector("colorations"), ENTRY_SELECTOR, LINK_SELECTOR
        ).text(),
    }


def _extract_parental_guide(root):
    sections = root.each('section"ipc-page-section ipc-page-section--base"')
    sections_by_heading = {
        section.first("h3.ipc-title__text").text(spaced=True): section
        for section in sections
    }
    fields = {}
    for prefix, heading in GUIDE_HEADINGS.items():
        section = sections_by_heading.get(heading, Node())
        parts = (section.first("span@severity-summary").text(spaced=True) or "").split(
            " of "
        )
        votes, total = (
            (parts[0], parts[1].split()[0]) if len(parts) == 2 else (None, None)
        )
        fields[f"{prefix}_severity"] = section.first("div.ipc-signpost__text").text(
            spaced=True
        )
        fields[f"{prefix}_votes"], fields[f"{prefix}_total_votes"] = (
            _parse_int(votes) or None,
            _parse_int(total) or None,
        )
    return fields


def _extract_badges(root):
    fields = dict.fromkeys(("title_type", "year", "certificate", "duration"))
    header = root.first(
        'ul"ipc-inline-list ipc-inline-list--show-dividers sc-ec65ba05-2 joVhBE baseAlt"'
    )
    for badge in filter(None, (entry.text() for entry in header.each(ENTRY_SELECTOR))):
        if badge in TITLE_TYPES:
            fields["title_type"] = badge
        elif re.search("[0-9]{4}", badge):
            fields["year"] = badge
        elif "TV-" in badge or badge in ("G", "PG", "PG-13", "R"):
            fields["certificate"] = badge
        elif re.search("[0-9][hm]", badge):
            fields["duration"] = badge
    return fields


def _extract_main_fields(root):
    fields, details = _extract_badges(root), root.first("section@Details")
    chip_lists = root.each(
        'div"ipc-chip-list--baseAlt ipc-chip-list ipc-chip-list--nowrap sc-3ac15c8d-4 eFIDNe"'
    )
    chips = [
        chip
        for chip_list in chip_lists
        for chip in chip_list.each('a"ipc-chip ipc-chip--on-baseAlt"')
    ]
    test_id_suffixes = {
        "countries": "origin",
        "filming_locations": "filminglocations",
        "gross_worldwide": "cumulativeworldwidegross",
    }
    for name in ("countries", "languages", "companies", "filming_locations"):
        last_match = details.each(
            f"li@title-details-{test_id_suffixes.get(name, name)}"
        )[-1:]
        fields[name] = _join_node_texts(
            link for item in last_match for link in item.each(LINK_SELECTOR)
        )
    for name in ("budget", "gross_worldwide"):
        item_selector = f"li@title-boxoffice-{test_id_suffixes.get(name, name)}"
        fields[name] = root.first(
            "section@BoxOffice", item_selector, ENTRY_SELECTOR, f"span.{ITEM_CLASS}"
        ).text()
    watchlist_text = (
        root.first('div"sc-11817e04-1 bTLZoL"', "div@tm-box-wl-count").text() or ""
    )
    metascore = (
        root.first('span"sc-b0901df4-0 bXIOoL metacritic-score-box"').text() or ""
    )
    return fields | {
        "genre": _join_node_texts(chip.first("span.ipc-chip__text") for chip in chips),
        "release_date": details.first(
            "li@title-details-releasedate", LINK_SELECTOR
        ).text(),
        "watchlist_count": (
            _parse_unsigned_int("".join(watchlist_text.split(" ")[2:3]))
            if "Added by" in watchlist_text
            else None
        ),
        "critic_reviews": _parse_unsigned_int(
            root.first(
                'li"ipc-inline-list__item sc-b782214c-1 flXrcD"', "span.score"
            ).text()
        ),
        "metascore": int(metascore) if re.fullmatch("[0-9]+", metascore) else None,
        "rating": root.first(
            "div@hero-rating-bar__aggregate-rating__score", "span.sc-d541859f-1"
        ).text(),
        "votes": _parse_unsigned_int(root.first('div"sc-d541859f-3 dwhNqC"').text())
        or None,
        "popularity": root.first("div@hero-rating-bar__popularity__score").text(),
        "popularity_delta": root.first("div@hero-rating-bar__popularity__delta").text(),
    }


def get_page_kind(fetch):
    """Return the page kind for a fetch's URL, or None if it is not recognized."""
    return {suffix: kind for kind, suffix in URL_SUFFIXES.items()}.get(
        fetch["url"].rsplit("/", 1)[-1]
    )


def extract_raw_fields(fetch):
    """Extract all fields for a fetch's page kind, leaving rating and popularity as strings."""
    root = parse_html(fetch["html"] or "") if fetch["status"] == 200 else Node()
    return {
        "main": _extract_main_fields,
        "credits": _extract_credits,
        "technical": _extract_technical_specs,
        "guide": _extract_parental_guide,
    }[get_page_kind(fetch)](root)


def extract_typed_fields(fetch):
    """Extract all fields for a fetch's page kind, parsing rating and popularity as numbers."""
    fields = extract_raw_fields(fetch)
    if "rating" in fields:
        rating = fields["rating"] or ""
        fields["rating"] = (
            float(rating) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", rating) else None
        )
        fields |= {
            name: _parse_int(fields[name])
            for name in ("popularity", "popularity_delta")
        }
    return fields


def make_rating_page(rating, votes="1K"):
    """Build a synthetic main page containing only a rating and its vote count."""
    return (
        f'<div data-testid="hero-rating-bar__aggregate-rating__score"><span class="sc-d541859f-1 x">{rating}</span>'
        f'</div><div class="sc-d541859f-3 dwhNqC">{votes}</div>'
    )


def assert_record_matches_fetches(record, fetches):
    """Assert that a raw record matches its expected source fetches, one per page kind."""
    fields = {
        name: value
        for fetch in fetches
        for name, value in extract_raw_fields(fetch).items()
    }
    guide = ast.literal_eval(record["parental_guide"])
    for prefix, heading in GUIDE_HEADINGS.items():
        actual = [
            guide[heading][key]
            for key in ("Severity", "Number of vote:", "Total votes:")
        ]
        assert actual == [
            fields.pop(f"{prefix}_{suffix}") or "N/A"
            for suffix in ("severity", "votes", "total_votes")
        ]
    expected = {
        name: "N/A" if value is None else str(value) for name, value in fields.items()
    }
    assert {name: record[name] for name in fields} == expected
    assert len(fields) == 25


def group_successful_fetches(fetches):
    """Group fetches by title and page kind, skipping unknown kinds and fetches with no HTTP status."""
    grouped = defaultdict(lambda: defaultdict(list))
    for fetch in fetches:
        if get_page_kind(fetch) and fetch["status"] is not None:
            grouped[fetch["title_id"]][get_page_kind(fetch)].append(fetch)
    return grouped
