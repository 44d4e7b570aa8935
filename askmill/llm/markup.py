"""Parse an HTML page into block elements and text blocks, and score each container.

The parser tolerates malformed HTML: missing or unmatched end tags, and truncated input. It runs
in linear time and does not recurse, regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from askmill.llm.tags import (
    BREAK_TAGS,
    CONTAINER_TAGS,
    IGNORED_TAGS,
    IMPLIED_END_TAGS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    parse_element,
    tokenize_html,
)

# Fraction of a container's weight that propagates to its parent.
_DECAY = 0.6

# Score multipliers for containing a headline at any depth, and for being its content container.
_HOLDS_HEADLINE, _IS_HEADED = 2.0, 4.0

_SENTENCE_ENDS = tuple('.!?…。"”»')

# Headings of comment and related-content sections, in English, French, German and Spanish.
_TRAILING_SECTION_PATTERN = re.compile(
    r"(?:\d+ |no |readers?'? )?(?:comments?|responses|replies|commentaires?|kommentare?"
    r"|comentarios?)(?: ?\(\d+\))?:?|leave a (?:reply|comment)|related (?:posts|articles|stories)",
    re.IGNORECASE,
)


class _PageTextStats(NamedTuple):
    """Statistics on a page's non-link text. The "plain" fields exclude boilerplate elements."""

    chars: int
    plain_chars: int
    has_plain_article: bool


@dataclass(eq=False, slots=True)
class Block:
    """A block element (box). ``path`` hashes its path from the root; counts include children."""

    element: Element
    parent: Block | None
    path: int
    inline: list[tuple[str, bool, bool]]
    first_block: int
    end_block: int | None = None
    weight: float = 0.0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    paragraphs: int = 0
    bonus: float | None = None
    holds: set[str] = field(default_factory=set)
    has_boxes: bool = False
    has_heading: bool = False
    in_article: bool = False
    in_boilerplate: bool = False
    is_response: bool = False
    is_dropped: bool = False

    @property
    def score(self) -> float:
        """The weight of nearby non-link text, boosted for article markup and the headline."""
        default_bonus = self.element.bonus * (
            _HOLDS_HEADLINE if self.holds & HEADING_TAGS else 1
        )
        return self.weight * (self.bonus or default_bonus)

    @property
    def steps(self) -> str:
        return " > ".join(reversed([box.element.step for box in self.upwards()]))

    @property
    def is_text(self) -> bool:
        """Whether this counts as its container's own text. Some sites use divs as paragraphs."""
        is_bare_div = self.element.step == "div" and not self.has_boxes
        return (
            self.element.tag in TEXT_BLOCK_TAGS
            or is_bare_div
            and self.parent.parent is not None
        )

    def upwards(self) -> Iterator[Block]:
        """Yield this element, then its ancestors up to the root."""
        box = self
        while box:
            yield box
            box = box.parent


class Page:
    """A parsed page. ``containers`` lists the main-content candidates in document order."""

    def __init__(self, html: str):
        self._top = Block(parse_element("body", ""), None, 0, [("", False, False)], 0)
        self._boxes, self._open = [self._top], Counter()
        self._blocks: list[tuple[Block, str]] = []
        self._pending: list[str] = []
        self._pending_links = 0
        self._article_has_begun = False
        for text, is_end_tag, tag, attributes in tokenize_html(html):
            if text:
                self._add_text(unescape(text))
            if tag in BREAK_TAGS:
                self._end_block()
            elif is_end_tag:
                self._close(tag)
            elif tag not in IGNORED_TAGS:
                self._start(parse_element(tag, attributes), attributes.endswith("/"))
        self._end_block()
        self._weigh()
        self._favour_headed_box()
        self.containers = [
            box
            for box in self._boxes
            if box.element.tag not in TEXT_BLOCK_TAGS and not box.is_dropped
        ]

    def best(self) -> Block | None:
        """Return the highest-scoring container (the first on ties), or None if none has text."""
        return max(
            (box for box in self.containers if box.weight), key=_get_score, default=None
        )

    def text(self, box: Block) -> str:
        """Return a container's text blocks, one per line, excluding boilerplate.

        An article may be split across containers, so those with the same path and name are
        included. Only an ``article`` element containing the headline is treated as self-contained.
        """
        is_named = box.element.written or box.element.tag in ("article", "section")
        may_be_split = is_named and not (
            box.element.tag == "article" and "h1" in box.holds
        )
        parts = [
            other
            for other in self.containers
            if other is box
            or may_be_split
            and (other.path, other.element) == (box.path, box.element)
        ]
        spans = (self._blocks[part.first_block : part.end_block] for part in parts)
        return "\n".join(
            text for span in spans for owner, text in span if not owner.is_dropped
        )

    def _add_text(self, text: str) -> None:
        _, is_excluded, is_link = self._top.inline[-1]
        if not is_excluded:
            self._pending.append(text)
            self._pending_links += len(text.strip()) if is_link else 0

    def _end_block(self) -> None:
        if not self._pending:
            return
        if text := " ".join("".join(self._pending).split()):
            link_chars = min(self._pending_links, len(text))
            self._blocks.append((self._top, text))
            self._top.chars += len(text)
            self._top.link_chars += link_chars
            self._top.weight += _text_weight(len(text), link_chars)
            if (
                text.endswith(_SENTENCE_ENDS)
                and self._top.element.tag not in HEADING_TAGS
            ):
                self._top.paragraphs += 1
                self._article_has_begun |= not self._open["header"]
        self._pending, self._pending_links = [], 0

    def _start(self, element: Element, is_self_closing: bool) -> None:
        if element.tag not in TEXT_BLOCK_TAGS and element.tag not in CONTAINER_TAGS:
            _, is_excluded, is_link = self._top.inline[-1]
            # In a code block, classes such as "comment" are only syntax highlighting.
            is_boilerplate = element.is_boilerplate and not self._open["pre"]
            is_site_title = (
                element.is_home_link and self._open["h1"] and not self._top.in_article
            )
            is_excluded = (
                is_excluded
                or element.is_hidden
                or is_boilerplate
                or bool(is_site_title)
            )
            self._top.links += element.tag == "a"
            if not is_self_closing:
                self._top.inline.append(
                    (element.tag, is_excluded, is_link or element.tag == "a")
                )
            return
        self._end_block()
        tags_to_close = IMPLIED_END_TAGS.get(element.tag, ())
        while (
            (tag := self._top.element.tag) == "p"
            or tag in HEADING_TAGS
            or tag in tags_to_close
        ):
            self._pop()
        parent = self._top
        inherited_state = ("", *self._top.inline[-1][1:])
        path = xxh3_64_intdigest(element.step.encode(), parent.path) >> 1
        self._top = Block(element, parent, path, [inherited_state], len(self._blocks))
        self._top.in_article = parent.in_article or element.bonus > 1
        self._top.in_boilerplate = parent.in_boilerplate or element.is_boilerplate
        parent.has_boxes = True
        if element.tag == "article":
            # Per the HTML standard, an article nested in another's text is a response to it.
            self._article_has_begun &= self._open["article"] > 0
            self._top.is_response = (
                self._article_has_begun and not element.names_article
            )
        self._boxes.append(self._top)
        self._open[element.tag] += 1

    def _close(self, tag: str) -> None:
        if self._open[tag] or tag == "p":
            self._end_block()
            while self._open[tag] and self._pop() != tag:
                pass
            return
        # Match an inline end tag within the current box only, closing at most a few unclosed tags.
        inline_stack = self._top.inline
        for depth in range(len(inline_stack) - 1, max(len(inline_stack) - 9, 0), -1):
            if inline_stack[depth][0] == tag:
                del inline_stack[depth:]
                return

    def _pop(self) -> str:
        box, self._top = self._top, self._top.parent
        box.end_block = len(self._blocks)
        self._open[box.element.tag] -= 1
        return box.element.tag

    def _weigh(self) -> None:
        """Aggregate weights and counts bottom-up, then prune boilerplate top-down."""
        content_boxes = [box for box in self._boxes if not box.in_boilerplate]
        page_stats = _PageTextStats(
            sum(box.chars - box.link_chars for box in self._boxes),
            sum(box.chars - box.link_chars for box in content_boxes),
            any(
                _is_headline(box) or box.element.tag == "article"
                for box in content_boxes
            ),
        )
        for box in reversed(self._boxes[1:]):
            if box.element.tag in ("main", "article") or _is_headline(box):
                box.holds.add(box.element.tag)
            box.has_heading |= (
                box.element.tag in HEADING_TAGS or box.element.tag == "th"
            )
            box.is_dropped = _is_boilerplate(box, page_stats) or self._is_afterword(box)
            if not box.is_dropped:
                box.parent.weight += box.weight * (1 if box.is_text else _DECAY)
                box.parent.chars += box.chars
                box.parent.link_chars += box.link_chars
                box.parent.links += box.links
                box.parent.paragraphs += box.paragraphs
                box.parent.holds |= box.holds
                box.parent.has_heading |= box.has_heading
        headers = set()
        has_headline = "h1" in self._boxes[0].holds
        for box in self._boxes[1:]:
            # On sites that reserve h1 for the site title, an article starts with an h2.
            is_first_in_parent = box.first_block == box.parent.first_block
            if box.element.tag == "h2" and is_first_in_parent and not has_headline:
                box.parent.holds.add("h2")
            # Keep only the headings from an article, section or table header.
            is_header_boilerplate = box.parent in headers and not box.has_heading
            box.is_dropped = (
                box.is_dropped or box.parent.is_dropped or is_header_boilerplate
            )
            if box.parent in headers or _is_article_header(box, page_stats):
                headers.add(box)

    def _is_afterword(self, box: Block) -> bool:
        """Detect a comment or related-content section from its position or heading."""
        if box.element.tag in TEXT_BLOCK_TAGS or not box.chars or "h1" in box.holds:
            return False
        owner, text = self._blocks[box.first_block]
        if (
            owner.element.tag not in HEADING_TAGS
            or not _TRAILING_SECTION_PATTERN.fullmatch(text)
        ):
            return box.is_response
        # A tutorial may have a legitimate section titled just "Comments".
        return not (box.in_article and text.isalpha() and box.chars > len(text))

    def _favour_headed_box(self) -> None:
        """Boost the headline's content container relative to its layout ancestors."""
        headlines = [
            box for box in self._boxes if _is_headline(box) and not box.is_dropped
        ]
        headline = max(headlines, key=lambda box: box.in_article, default=None)
        if not headline or not (container := _find_headline_container(headline)):
            return
        for box in container.upwards():
            box.bonus = 1.0
        container.bonus = container.element.bonus * _IS_HEADED
        if container.element.tag == "article" or container.element.names_article:
            # All text inside explicit article markup is content, so skip the depth decay.
            container.weight = _text_weight(container.chars, container.link_chars)


def _get_score(box: Block) -> float:
    return box.score


def _text_weight(chars: int, link_chars: int) -> float:
    return chars - 0.9 * link_chars


def _is_headline(box: Block) -> bool:
    return box.element.tag == "h1" and box.chars > 0


def _find_headline_container(headline: Block) -> Block | None:
    """Return the headline's enclosing ``article``, or else the nearest container with prose.

    A single paragraph is inconclusive, as it may be a summary above a separate body. So is a
    headline in its own wrapper or next to an ``article``, as it may be the site title.
    """
    ancestors = [box for box in headline.upwards() if box.element.tag in CONTAINER_TAGS]
    if article := next(
        (box for box in ancestors if box.element.tag == "article"), None
    ):
        return article
    candidates = [box for box in ancestors if box.paragraphs][:2]
    if not candidates or candidates[0].paragraphs < 2:
        return None
    container = max(candidates, key=lambda box: box.element.names_article)
    owns_headline = container is ancestors[0] or container.element.bonus > 1
    return container if owns_headline and "article" not in container.holds else None


def _wraps_article(box: Block, page_stats: _PageTextStats) -> bool:
    """Detect a main-content wrapper. Some layouts wrap the page in a form or a sidebar class."""
    if "main" in box.holds or box.element.tag == "form" and "article" in box.holds:
        return True
    if "h1" not in box.holds or box.element.tag in BOILERPLATE_TAGS:
        return False
    has_sole_headline = not page_stats.has_plain_article and not box.element.is_masthead
    return (
        2 * box.chars > page_stats.chars
        or has_sole_headline
        and box.chars > page_stats.plain_chars
    )


def _is_article_header(box: Block, page_stats: _PageTextStats) -> bool:
    is_header_in_article = box.element.is_header and box.in_article and box.has_heading
    return is_header_in_article and not _wraps_article(box, page_stats)


def _is_boilerplate(box: Block, page_stats: _PageTextStats) -> bool:
    if box.element.is_hidden:
        return True
    if box.element.is_boilerplate:
        return not _wraps_article(box, page_stats) and not _is_article_header(
            box, page_stats
        )
    is_link_list = (
        box.links > 1 and box.link_chars > 0.6 * box.chars and box.holds <= {"article"}
    )
    return is_link_list and box.element.tag in ("div", "section", "td", "ul", "ol")
