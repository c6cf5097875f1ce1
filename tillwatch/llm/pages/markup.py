"""Heuristics for classifying HTML elements by tag, role and class name."""

import re
from dataclasses import dataclass

from tillwatch.llm.pages.tags import parse_attributes


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Standard HTML tags, grouped by how they affect text extraction.
VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
NON_TEXT_TAGS = _word_set(
    "audio button canvas iframe label noscript object script select style svg template textarea title video"
)
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
CONTAINER_TAGS = _word_set("article center div form main section td")
BOILERPLATE_TAGS = _word_set("aside dialog footer menu nav")
BLOCK_TAGS = (
    _word_set(
        "address blockquote caption dd details dl dt fieldset figcaption figure header hgroup hr legend li ol p pre"
    )
    | _word_set("summary table tbody tfoot th thead tr ul")
    | HEADING_TAGS
    | CONTAINER_TAGS
    | BOILERPLATE_TAGS
)

# Maps each start tag to the open elements it implicitly closes. Every block-level tag closes an open paragraph.
IMPLIED_END_TAGS = {
    **dict.fromkeys(BLOCK_TAGS, _word_set("p")),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
    **dict.fromkeys(["dd", "dt"], _word_set("p dd dt")),
    **dict.fromkeys(["td", "th"], _word_set("p td th")),
    "li": _word_set("p li"),
    "tr": _word_set("p td th tr"),
}

# Keywords in roles, classes and ids that indicate boilerplate, page headers and main content, respectively.
BOILERPLATE_WORDS = _word_set("""
    ad ads adsbygoogle adsense adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus feedback foot footer
    gdpr menu modal nav navbar navigation newsletter notice notices notification pager pagination paywall popup promo
    promotion recommended related replies reply respond responses search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar widget widgets
    """)
HEADER_WORDS = _word_set("header masthead topbar")
CONTENT_WORDS = _word_set("article content entry main post story")
# Boilerplate keywords that also appear on article wrappers, e.g. content-sidebar-wrap.
LAYOUT_WORDS = _word_set("side sidebar widget widgets")
# Boilerplate keywords that, when used in an id, more often name a section of the article.
SECTION_WORDS = _word_set("discussion feedback responses")

# An aria-label of up to this many words describes the type of element. Longer labels are treated as titles.
MAX_ARIA_LABEL_WORDS = 2

# Class modifiers that describe the page rather than the element, e.g. has-sidebar, page-with-ads and comments-open.
_MODIFIER_PATTERN = re.compile(
    r"(?:^|[-_])(?:(?:and|category|has|no|tag|with|without)[-_].*|[a-z]++[-_](?:closed|disabled|enabled|free|open)$)",
    re.IGNORECASE,
)
# A boilerplate keyword concatenated with a position prefix or component suffix, e.g. topnav and commentlist.
_COMPOUND_BOILERPLATE_WORD = re.compile(
    rf"(?:bottom|left|main|page|right|side|site|sub|top)?({'|'.join(sorted(BOILERPLATE_WORDS))})"
    r"(?:area|bar|block|box|container|form|links|list|section|slot|unit|wrap|wrapper)?"
)
_RELEVANT_ATTRIBUTE = re.compile(
    r"\b(?:class|id|role|itemprop|style|hidden|aria-label|data-ad)\b", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMBER = re.compile(r"\d+")


@dataclass(frozen=True, slots=True)
class ElementInfo:
    """An element's ``label`` (tag, id and classes), the ``words`` in its id, classes and role, and its visibility."""

    label: str
    words: frozenset[str] = frozenset()
    is_hidden: bool = False


_EMPTY_ELEMENT_INFO = ElementInfo("")


def parse_element_info(tag: str, attributes: str) -> ElementInfo:
    """Parse a start tag. Ids are used only on non-heading block elements, since elsewhere they are link anchors."""
    if not (attributes and _RELEVANT_ATTRIBUTE.search(attributes)):
        return _EMPTY_ELEMENT_INFO
    attrs = parse_attributes(attributes)
    get_attr = attrs.get
    classes = sorted(
        filter(
            None,
            (_MODIFIER_PATTERN.sub("", name) for name in get_attr("class", "").split()),
        )
    )
    id_selector = (
        f"#{get_attr('id')}"
        if get_attr("id") and tag in BLOCK_TAGS and tag not in HEADING_TAGS
        else ""
    )
    names = " ".join([*classes, get_attr("role", ""), get_attr("itemprop", "")])
    hidden_flags = (
        get_attr("hidden") is not None,
        get_attr("aria-hidden") == "true",
        _HIDDEN_STYLE.search(get_attr("style", "")),
    )
    words = _extract_name_words(names) | (
        _extract_name_words(id_selector) - SECTION_WORDS
    )
    if tag in ("div", "section"):
        words |= _get_declared_boilerplate_words(attrs)
    return ElementInfo(
        ".".join([tag + id_selector, *classes]), words, any(hidden_flags)
    )


def generalise_label(label: str) -> str:
    """Lowercase a label and replace page-specific numbers, as in ``div#post-1234``, with a wildcard."""
    return _NUMBER.sub("*", label.lower())


def _get_declared_boilerplate_words(attrs: dict[str, str]) -> frozenset[str]:
    """Return boilerplate keywords from ad network attributes (e.g. ``data-ad-slot``) or a short ``aria-label``."""
    if any(name.split("-")[:2] == ["data", "ad"] for name in attrs):
        return _word_set("ad")
    aria_words = attrs.get("aria-label", "").split()
    if not 0 < len(aria_words) <= MAX_ARIA_LABEL_WORDS:
        return frozenset()
    return _extract_name_words(aria_words[-1]) & BOILERPLATE_WORDS - SECTION_WORDS


def _extract_name_words(names: str) -> frozenset[str]:
    words = map(str.lower, _NAME_WORD.findall(names))
    return frozenset(
        (
            compound[1]
            if (compound := _COMPOUND_BOILERPLATE_WORD.fullmatch(word))
            else word
        )
        for word in words
    )
