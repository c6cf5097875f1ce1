"""Score a page's containers by how likely they are to hold the main article."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import xxhash

from tillwatch.llm.pages import markup
from tillwatch.llm.pages.layout import TextBlock, Box, parse_layout

# Fraction of a container's prose weight propagated to its parent, so a wrapper scores below the article it contains.
INHERITED_SHARE = 0.5
# Score multipliers for an <article> tag, a name like "content", and containing the headline. The headline bonus is
# just large enough for a container with both headline and text to outscore the container with the text alone.
ARTICLE_BONUS = 3.0
NAME_BONUS = 1.5
HEADLINE_BONUS = 2.2
# A container below this character count holds at most a headline and byline, so the article is in an ancestor.
HEAD_CHARACTERS = 200
# Link count and link density thresholds for classifying a list or container as a menu.
MENU_LINKS, MENU_LINK_SHARE = 3, 0.75


@dataclass(slots=True)
class _Tally:
    """Subtree statistics for a box, excluding boilerplate. ``furniture`` holds the excluded boxes' keywords."""

    prose: int
    link_text: int
    links: int
    has_landmark: bool
    has_heading: bool
    has_content: bool = False
    furniture: frozenset[str] = frozenset()

    @classmethod
    def of(cls, box: Box) -> "_Tally":
        return cls(
            box.prose,
            box.link_text,
            box.links,
            box.tag in ("h1", "main"),
            box.tag in markup.HEADING_TAGS,
        )

    def add(self, child: Box, child_stats: "_Tally") -> None:
        if child.is_furniture:
            self.furniture |= child.suspicions
            return
        self.prose += child_stats.prose
        self.link_text += child_stats.link_text
        self.links += child_stats.links
        self.has_landmark |= child_stats.has_landmark
        self.has_heading |= child_stats.has_heading
        self.has_content |= (
            child_stats.has_content or child.is_named_content or child.tag == "article"
        )
        self.furniture |= child_stats.furniture


class Page:
    """A parsed page with a score and a hash of the generalised tag/class path for each container."""

    def __init__(self, html: str):
        self._boxes, self._blocks = parse_layout(html)
        self._mark_furniture()
        self._scores = self._score_containers()
        self._paths = {self._boxes[0]: 0}
        for box in self._boxes[1:]:
            self._paths[box] = self._paths[box.parent]
            if box in self._scores:
                path_segment = markup.generalise_label(box.label).encode()
                self._paths[box] = (
                    xxhash.xxh3_64_intdigest(path_segment, seed=self._paths[box.parent])
                    >> 1
                )

    def best_path(self) -> int | None:
        """Return the top-scoring container's path hash as this page's vote, or None if the page has no prose."""
        best = max(self._scores, key=self._scores.get)
        return self._paths[best] if self._scores[best] else None

    def main_text(self, consensus_paths: Sequence[int]) -> tuple[str, bool]:
        """Return the first non-empty text at ``consensus_paths``, and whether any of those paths matched.

        If none match, the page does not follow its host's templates, so fall back to its top-scoring container.
        """
        matches = [
            [box for box in self._scores if self._paths[box] == path]
            for path in consensus_paths
        ]
        if not any(matches):
            return self._text_of(list(self._scores)), False
        return (
            next(
                filter(None, (self._text_of(boxes) for boxes in matches if boxes)), ""
            ),
            True,
        )

    def _text_of(self, containers: list[Box]) -> str:
        """Extract the text of the top-scoring container and any same-label siblings the article is split across.

        If the headline is just outside that container, extraction starts at the headline. If the container is only
        a single paragraph or table cell under the headline, the rest of the headline's container is included too.
        """
        best = max(containers, key=self._scores.get)
        parts = [best]
        if best.label not in ("div", "td"):
            siblings = [
                box
                for box in reversed(self._scores)
                if box.parent is best.parent and box.label == best.label
            ]
            parts = [box for box in siblings if box is best or not self._is_teaser(box)]
        spans = [(part.start, part.end) for part in parts]
        if ancestor := self._frame_with_headline(parts[0]):
            is_paragraph = best.end - best.start == 1 and best.label in ("div", "td")
            spans = (
                [(ancestor.start, ancestor.end)]
                if is_paragraph
                else [(ancestor.start, parts[0].start), *spans]
            )
        return "\n".join(
            block.text
            for start, end in spans
            for block in self._kept_blocks(start, end)
        )

    def _frame_with_headline(self, box: Box) -> Box | None:
        """If ``box`` has no headline, find the ancestor container below the body that starts with its headline."""
        first_block, ancestor = self._opening(box), box
        if first_block is None or first_block.box.tag in markup.HEADING_TAGS:
            return None
        while ancestor.parent and self._opening(ancestor) is first_block:
            ancestor = _find_enclosing_container(ancestor)
        headline = self._opening(ancestor).box
        if (
            not ancestor.parent
            or headline.tag not in markup.HEADING_TAGS
            or _find_enclosing_container(headline) is not ancestor
        ):
            return None
        inner_tags = {
            block.box.tag for block in self._kept_blocks(headline.end, box.end)
        }
        return (
            ancestor
            if all(headline.tag < tag for tag in inner_tags & markup.HEADING_TAGS)
            else None
        )

    def _kept_blocks(self, start: int, end: int) -> list[TextBlock]:
        return [
            block for block in self._blocks[start:end] if not block.box.is_furniture
        ]

    def _opening(self, box: Box) -> TextBlock | None:
        """Return the first non-boilerplate block in ``box``, if any."""
        first = bisect_left(self._kept_places, box.start)
        return next(
            (
                self._blocks[index]
                for index in self._kept_places[first : first + 1]
                if index < box.end
            ),
            None,
        )

    @cached_property
    def _kept_places(self) -> list[int]:
        return [
            index
            for index, block in enumerate(self._blocks)
            if not block.box.is_furniture
        ]

    def _is_teaser(self, box: Box) -> bool:
        """Check whether ``box`` is an article that starts with a heading containing only link text."""
        first_box = self._blocks[box.start].box if box.start < box.end else box
        return (
            box.tag == "article"
            and first_box.tag in markup.HEADING_TAGS
            and not first_box.prose
        )

    def _heads_paragraphs(self, box: Box, stats: _Tally) -> bool:
        """Check whether ``box`` is a header with a heading and no links, directly followed by a sibling paragraph."""
        if (
            box.suspicions != {"header"}
            or not stats.has_heading
            or stats.links
            or box.end == len(self._blocks)
        ):
            return False
        next_box = self._blocks[box.end].box
        return (
            next_box.tag == "p"
            and next_box.parent is box.parent
            and box.parent.tag != "body"
        )

    def _beyond_suspicion(self) -> set[Box]:
        """Return the boxes outside every known or candidate boilerplate subtree."""
        unflagged = {self._boxes[0]}
        for box in self._boxes[1:]:
            if box.parent in unflagged and not (box.is_furniture or box.suspicions):
                unflagged.add(box)
        return unflagged

    def _mark_furniture(self) -> None:
        """Classify each box as boilerplate or content.

        A boilerplate candidate is kept if it contains a landmark (``<h1>`` or ``<main>``) and most of the prose. It is
        also kept if it looks like an article wrapper and nothing outside the candidates looks like an article, or if
        it is the article's own header.
        """
        stats_by_box = {box: _Tally.of(box) for box in self._boxes}
        unflagged = self._beyond_suspicion()
        total_prose, unflagged_prose = (
            sum(box.prose for box in boxes) for boxes in (self._boxes, unflagged)
        )
        lacks_article = not any(box.tag in ("article", "h1") for box in unflagged)
        for box in self._boxes[:0:-1]:
            stats = stats_by_box[box]
            is_mostly_links = (
                stats.links >= MENU_LINKS
                and stats.link_text > MENU_LINK_SHARE * (stats.link_text + stats.prose)
            )
            is_menu = (
                is_mostly_links
                and not stats.has_landmark
                and box.tag not in ("p", "li", "article")
            )
            is_page_wrapper = (
                stats.has_landmark
                and 2 * stats.prose > total_prose
                and box.end - box.start > 1
            )
            box.is_furniture |= is_menu
            if box.suspicions and not (
                is_page_wrapper or self._heads_paragraphs(box, stats)
            ):
                box.is_furniture |= not (
                    lacks_article
                    and stats.prose > unflagged_prose
                    and _is_layout_wrapper(box, stats)
                )
            stats_by_box[box.parent].add(box, stats)
        for box in self._boxes[1:]:
            box.is_furniture |= box.parent.is_furniture

    def _score_containers(self) -> dict[Box, float]:
        """Score each container. Descendants are ordered before their ancestors so that they win ties."""
        content_boxes = [box for box in self._boxes if not box.is_furniture]
        weights = {box: float(box.prose) for box in content_boxes}
        with_headline = set()
        scores = {}
        for box in content_boxes[:0:-1]:
            is_container = box.tag in markup.CONTAINER_TAGS
            if box.tag == "h1" or (
                box in with_headline
                and not (is_container and weights[box] >= HEAD_CHARACTERS)
            ):
                with_headline.add(box.parent)
            if is_container:
                bonus = (
                    ARTICLE_BONUS
                    if box.tag == "article"
                    else NAME_BONUS if box.is_named_content else 1.0
                )
                scores[box] = (
                    weights[box]
                    * bonus
                    * (HEADLINE_BONUS if box in with_headline else 1.0)
                )
            weights[box.parent] += weights[box] * (
                INHERITED_SHARE if is_container and not box.in_article else 1.0
            )
        return scores | {content_boxes[0]: weights[content_boxes[0]]}


def _find_enclosing_container(box: Box) -> Box:
    """Return the nearest ancestor container of ``box``, falling back to the body."""
    box = box.parent
    while box.parent and box.tag not in markup.CONTAINER_TAGS:
        box = box.parent
    return box


def _is_layout_wrapper(candidate: Box, stats: _Tally) -> bool:
    """Check whether a boilerplate candidate is a page-wide form or a layout wrapper named after one of its parts."""
    if candidate.suspicions == {"form"}:
        return stats.has_heading and (
            stats.has_content or stats.prose >= HEAD_CHARACTERS
        )
    has_layout_parts = (
        stats.has_content
        or stats.has_landmark
        or bool(stats.furniture & candidate.suspicions)
    )
    return (
        candidate.suspicions <= markup.LAYOUT_WORDS
        and stats.has_heading
        and has_layout_parts
    )
