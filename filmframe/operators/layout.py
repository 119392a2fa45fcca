"""HTML selectors for each field on the film site's pages.

The IDs and class names come from the site's markup. Several are auto-generated and change between
site releases; this is the only module to update when they do.
"""

from __future__ import annotations

from dataclasses import replace

from filmframe.operators.markup import EACH, FIRST, LAST, SECOND, Selector, Step

TITLE_LINK_PREFIX = "/title/tt"

# Known header badge values.
TITLE_TYPES = (
    "Movie",
    "TV Series",
    "Short",
    "TV Episode",
    "TV Mini Series",
    "TV Movie",
    "TV Special",
    "TV Short",
    "Video Game",
    "Video",
    "Music Video",
    "Podcast Series",
    "Podcast Episode",
)
FILM_CERTIFICATES = ("G", "PG", "PG-13", "R")
TV_CERTIFICATE_MARKER = "TV-"
WATCHLIST_MARKER = "Added by"

_CONTENT_CLASS = "ipc-metadata-list-item__list-content-item"
_LIST_ITEM_STEP = Step("li", any_class=("ipc-inline-list__item",))
_LINK_STEP = Step("a", whole_class=f"{_CONTENT_CLASS} {_CONTENT_CLASS}--link")
_VALUE_STEP = Step("span", any_class=(_CONTENT_CLASS,))
_EACH_ENTRY = replace(_LIST_ITEM_STEP, pick=EACH)
_EACH_LINK = replace(_LINK_STEP, pick=EACH)


def _text_selector(*path: Step) -> Selector:
    return Selector(path)


def _credits_selector(heading_id: str) -> Selector:
    path = (
        Step("h4", id=heading_id, any_class=("dataHeaderWithBorder",)),
        Step("table", whole_class="simpleTable simpleCreditsTable", sibling=True),
        Step("tr", pick=EACH),
        Step("td", any_class=("name",)),
    )
    return Selector(path, keep_spacing=True)


def _technical_spec_step(item_id: str) -> Step:
    return Step("li", id=item_id, any_class=("ipc-metadata-list__item",))


def _guide_section_selector(step: Step) -> Selector:
    section = Step(
        "section", whole_class="ipc-page-section ipc-page-section--base", pick=EACH
    )
    return Selector((section, step), keep_spacing=True)


def _detail_selector(name: str, item_index: int, link_step: Step) -> Selector:
    return _text_selector(
        Step("section", test_id="Details"),
        Step("li", test_id=f"title-details-{name}", pick=item_index),
        link_step,
    )


def _box_office_selector(name: str) -> Selector:
    return _text_selector(
        Step("section", test_id="BoxOffice"),
        Step("li", test_id=f"title-boxoffice-{name}"),
        _LIST_ITEM_STEP,
        _VALUE_STEP,
    )


LISTING_SELECTORS = {"hrefs": Selector((Step("a", pick=EACH),), attribute="href")}

CREW_SELECTORS = {
    "director": _credits_selector("director"),
    "writer": _credits_selector("writer"),
    "cast_members": _text_selector(
        Step("table", any_class=("cast_list",)),
        Step("tr", any_class=("odd", "even"), pick=EACH),
        Step("td", pick=SECOND),
        Step("a"),
    ),
}

TECHNICAL_SELECTORS = {
    "runtime": _text_selector(
        _technical_spec_step("runtime"), _LIST_ITEM_STEP, _VALUE_STEP
    ),
    "sound_mix": _text_selector(
        _technical_spec_step("soundmixes"), _EACH_ENTRY, _EACH_LINK
    ),
    "color": _text_selector(
        _technical_spec_step("colorations"), _LIST_ITEM_STEP, _LINK_STEP
    ),
}

GUIDE_SELECTORS = {
    "heading": _guide_section_selector(Step("h3", any_class=("ipc-title__text",))),
    "severity": _guide_section_selector(Step("div", any_class=("ipc-signpost__text",))),
    "summary": _guide_section_selector(Step("span", test_id="severity-summary")),
}

BASIC_SELECTORS = {
    "badges": _text_selector(
        Step(
            "ul",
            whole_class="ipc-inline-list ipc-inline-list--show-dividers sc-ec65ba05-2 joVhBE baseAlt",
        ),
        _EACH_ENTRY,
    ),
    "genre": _text_selector(
        Step(
            "div",
            whole_class="ipc-chip-list--baseAlt ipc-chip-list ipc-chip-list--nowrap sc-3ac15c8d-4 eFIDNe",
            pick=EACH,
        ),
        Step("a", whole_class="ipc-chip ipc-chip--on-baseAlt", pick=EACH),
        Step("span", any_class=("ipc-chip__text",)),
    ),
}

DETAILS_SELECTORS = {
    "release_date": _detail_selector("releasedate", FIRST, _LINK_STEP),
    "countries": _detail_selector("origin", LAST, _EACH_LINK),
    "languages": _detail_selector("languages", LAST, _EACH_LINK),
    "companies": _detail_selector("companies", LAST, _EACH_LINK),
    "filming_locations": _detail_selector("filminglocations", LAST, _EACH_LINK),
}

BOX_OFFICE_SELECTORS = {
    "budget": _box_office_selector("budget"),
    "gross_worldwide": _box_office_selector("cumulativeworldwidegross"),
}

SCORES_SELECTORS = {
    "watchlist_count": _text_selector(
        Step("div", whole_class="sc-11817e04-1 bTLZoL"),
        Step("div", test_id="tm-box-wl-count"),
    ),
    "critic_reviews": _text_selector(
        Step("li", whole_class="ipc-inline-list__item sc-b782214c-1 flXrcD"),
        Step("span", any_class=("score",)),
    ),
    "metascore": _text_selector(
        Step("span", whole_class="sc-b0901df4-0 bXIOoL metacritic-score-box")
    ),
}

RATING_SELECTORS = {
    "rating": _text_selector(
        Step("div", test_id="hero-rating-bar__aggregate-rating__score"),
        Step("span", any_class=("sc-d541859f-1",)),
    ),
    "votes": _text_selector(Step("div", whole_class="sc-d541859f-3 dwhNqC")),
    "popularity": _text_selector(
        Step("div", test_id="hero-rating-bar__popularity__score")
    ),
    "popularity_delta": _text_selector(
        Step("div", test_id="hero-rating-bar__popularity__delta")
    ),
}
