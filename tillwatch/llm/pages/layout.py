"""Parse HTML into a tree of boxes and their text blocks in linear time."""

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from tillwatch.llm.pages import markup
from tillwatch.llm.pages.markup import ElementInfo
from tillwatch.llm.pages.tags import is_self_closing, decoded, iter_tags


@dataclass(slots=True, eq=False)
class Box:
    """A block-level element spanning the page's text blocks from ``start`` (inclusive) to ``end`` (exclusive).

    ``is_furniture`` marks boilerplate around the article. A box is a *boilerplate candidate* when only its name
    suggests boilerplate; ``suspicions`` holds the matching keywords. ``prose`` and ``link_text`` count the visible
    characters directly in the box, outside and inside links respectively.
    """

    tag: str
    label: str
    parent: "Box | None" = None
    start: int = 0
    end: int = 0
    is_furniture: bool = False
    suspicions: frozenset[str] = frozenset()
    is_named_content: bool = False
    in_article: bool = False
    prose: int = 0
    link_text: int = 0
    links: int = 0


class TextBlock(NamedTuple):
    """The text between two block boundaries, with whitespace normalised."""

    text: str
    box: Box


def parse_layout(html: str) -> tuple[list[Box], list[TextBlock]]:
    """Return the page's boxes in pre-order, starting with the body, and its text blocks in document order."""
    parser = _LayoutParser()
    for text, tag, is_end, attributes in iter_tags(html):
        if text:
            parser.add_text(text)
        if tag and not is_end:
            parser.open(tag, attributes)
        if is_end or is_self_closing(attributes):
            parser.close(tag)
    parser.finish()
    return parser.boxes, parser.blocks


class _LayoutParser:
    """Tracks open elements on a stack, each with its enclosing box and whether its text is excluded."""

    def __init__(self):
        self.boxes = [Box("body", "body")]
        self.blocks = []
        self._open = [("body", self.boxes[0], False)]
        # Stack indices of the open elements, keyed by tag.
        self._places = defaultdict(list)
        self._text, self._in_link = [], False

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in markup.BLOCK_TAGS
        if is_block or tag == "br":
            self._end_block()
        if tag in markup.VOID_TAGS or tag in ("html", "head", "body"):
            return
        implied_ends = markup.IMPLIED_END_TAGS.get(tag, ())
        while (
            self._open[-1][1].tag in implied_ends
            and self._open[-1][0] not in markup.NON_TEXT_TAGS
        ):
            self.close(self._open[-1][1].tag)
        if tag == "a":
            self.close(tag)
            self._in_link = "href" in attributes.lower()

        _, box, is_excluded = self._open[-1]
        element_info = markup.parse_element_info(tag, attributes)
        if is_block:
            box = self._new_box(tag, element_info, box)
        elif element_info.words & markup.BOILERPLATE_WORDS and not (
            self._places["pre"] or self._places["code"]
        ):
            is_excluded = True
        box.links += tag == "a"
        self._places[tag].append(len(self._open))
        self._open.append(
            (
                tag,
                box,
                is_excluded or element_info.is_hidden or tag in markup.NON_TEXT_TAGS,
            )
        )

    def close(self, tag: str) -> None:
        """Close an element and its descendants. As in a browser, closing a visible inline element never ends a block."""
        self._in_link &= tag != "a"
        if stack_indices := self._places.get(tag):
            index = stack_indices[-1]
            _, box, is_excluded = self._open[index]
            if tag in markup.BLOCK_TAGS or is_excluded or box is self._open[-1][1]:
                while len(self._open) > index:
                    self._close_innermost()

    def add_text(self, text: str) -> None:
        _, box, is_excluded = self._open[-1]
        if not is_excluded:
            self._text.append(decoded(text))
            if self._in_link:
                box.link_text += len(text.strip())
            else:
                box.prose += len(text.strip())

    def finish(self) -> None:
        while len(self._open) > 1:
            self._close_innermost()
        self._end_block()
        self.boxes[0].end = len(self.blocks)

    def _new_box(self, tag: str, element_info: ElementInfo, parent: Box) -> Box:
        box = Box(tag, element_info.label or tag, parent, len(self.blocks))
        box.in_article = parent.in_article or parent.tag == "article"
        box.is_named_content = tag == "main" or bool(
            element_info.words & markup.CONTENT_WORDS
        )
        # The HTML standard uses nested <article> elements for comments on the outer article.
        box.is_furniture = tag in markup.BOILERPLATE_TAGS or (
            tag == "article" and box.in_article
        )
        is_header = tag == "header" or bool(element_info.words & markup.HEADER_WORDS)
        is_page_header = is_header and not (
            box.in_article or box.is_named_content or parent.is_named_content
        )
        box.suspicions = element_info.words & markup.BOILERPLATE_WORDS
        if is_page_header or tag == "form":
            box.suspicions |= {"header" if is_page_header else "form"}
        self.boxes.append(box)
        return box

    def _close_innermost(self) -> None:
        tag, box, _ = self._open[-1]
        if tag in markup.BLOCK_TAGS:
            self._end_block()
            box.end = len(self.blocks)
        self._open.pop()
        self._places[tag].pop()
        self._in_link &= tag != "a"

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(TextBlock(text, self._open[-1][1]))
            self._text.clear()
