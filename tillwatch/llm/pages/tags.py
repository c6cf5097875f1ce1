"""A lenient HTML tokeniser that accepts any input and runs in linear time.

On the Python versions this library supports, the standard library's parser raises on some malformed declarations and
takes quadratic time on unclosed tags.
"""

import html
import re
from collections.abc import Iterator

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Inside raw text elements, only the matching end tag is parsed as markup.
_RAW_TEXT_END_TAGS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Numeric references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{1000,};?")


def iter_tags(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(preceding_text, tag, is_end_tag, raw_attributes)`` for each markup token.

    Comments, declarations and the end of input have an empty tag. Raw text content, such as scripts, is skipped.
    """
    offset = 0
    while match := _MARKUP.search(page, offset):
        end_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield page[offset : match.start()], tag, bool(end_slash), attributes
        offset = match.end()
        if (
            tag in _RAW_TEXT_END_TAGS
            and not end_slash
            and not is_self_closing(attributes)
        ):
            end_match = _RAW_TEXT_END_TAGS[tag].search(page, offset)
            offset = end_match.start() if end_match else len(page)
    yield page[offset:], "", False, ""


def is_self_closing(attributes: str) -> bool:
    """Check whether a start tag ends in a slash that is not part of an unquoted value such as ``href=/news/``."""
    return attributes.endswith("/") and (
        attributes.endswith(('"/', "'/")) or "=" not in attributes.rsplit(None, 1)[-1]
    )


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first value of any duplicate."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(attributes))
    }


def decoded(text: str) -> str:
    """Decode the HTML character references in ``text``."""
    return (
        html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
