"""Classify an HTML element's role in a page from its tag and its class, id and role attributes."""

from __future__ import annotations

import re

# HTML tags grouped by role. Inline elements are not listed.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p hgroup pre blockquote ul ol li dl dt dd figure figcaption details summary "
    "table caption thead tbody tfoot tr".split()
)
CELL_TAGS = frozenset({"td", "th"})
_BOILERPLATE_TAGS = frozenset(
    "nav menu aside footer address form fieldset dialog".split()
)
_PAGE_TAGS = frozenset({"html", "body", "main"})
BLOCK_TAGS = (
    PROSE_TAGS
    | CELL_TAGS
    | _BOILERPLATE_TAGS
    | _PAGE_TAGS
    | frozenset("article section header div center".split())
)

# Common class, id and role keywords for boilerplate, article content and generic layout containers.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset(
    "abstract caption chapter intro lead lede paragraph quote standfirst summary".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container content entry form header icons inline inner "
    "item left links list main page panel post posts primary reader right section site slot stories text thread top "
    "unit user wrap wrapper".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

PROSE = "prose"
WRAPPER = "wrapper"
HEADER = "header"
DOUBTFUL = "doubtful"
FURNITURE = "furniture"


def classify_element(tag: str, names: str, title: str = "") -> str:
    """Return an element's role given its tag, space-separated ``names`` and leading heading ``title``.

    A name indicates boilerplate only if all its non-layout words do: 'comment-list' is boilerplate (`FURNITURE`),
    while 'related-work' is ambiguous (`DOUBTFUL`). Ambiguous paragraphs and titled sections are treated as prose.
    """
    if tag in _PAGE_TAGS:
        return WRAPPER
    word_sets = [_words(name) for name in (*names.split(), title)]
    boilerplate_flags = [
        words - _LAYOUT_WORDS <= _BOILERPLATE_WORDS
        for words in word_sets
        if words & _BOILERPLATE_WORDS
    ]
    if tag in _BOILERPLATE_TAGS or any(boilerplate_flags):
        return FURNITURE
    if tag in PROSE_TAGS or tag in CELL_TAGS:
        return PROSE
    if tag == "header" or any("header" in words for words in word_sets[:-1]):
        return HEADER
    if title or tag == "section":
        return PROSE
    return (
        DOUBTFUL
        if boilerplate_flags
        else PROSE if any(words & _ARTICLE_WORDS for words in word_sets) else WRAPPER
    )


def _words(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)}
