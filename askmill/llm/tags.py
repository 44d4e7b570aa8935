"""Tokenize HTML and derive content and boilerplate hints from tag names and attributes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# HTML tags grouped by their role in extraction. Any other element is treated as inline text.
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
TEXT_BLOCK_TAGS = HEADING_TAGS | _word_set(
    "p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr th figure"
    " figcaption details summary hgroup"
)
BOILERPLATE_TAGS = _word_set("nav header footer aside menu dialog")
CONTAINER_TAGS = BOILERPLATE_TAGS | _word_set(
    "article main section div center td form fieldset"
)
_SKIPPED_TAGS = _word_set(
    "script style title textarea noscript noframes iframe template"
)
_CONTROL_TAGS = _word_set("button select label svg object canvas audio video")
IGNORED_TAGS = _word_set(
    "html head body area base col embed img input link meta param source track wbr"
)
BREAK_TAGS = _word_set("br hr")

# The open elements that each start tag implicitly closes, besides a paragraph or heading.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_WORDS = _word_set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner"
    " nav navbar navigation menu menubar toolbar topbar breadcrumb breadcrumbs pagination pager"
    " header masthead footer contentinfo copyright sidebar aside complementary widget related"
    " recommended share sharing social cookie cookies consent gdpr notice alert popup modal dialog"
    " newsletter subscribe signup login search comment comments reply replies respond discussion"
    " adsbygoogle adbox topnav subnav sidenav side rail foot legal disclaimer teaser disqus"
)
_ARTICLE_WORDS = _word_set("article post entry story")
_CONTENT_WORDS = _ARTICLE_WORDS | _word_set("main content")
_MASTHEAD_WORDS = _word_set("header masthead banner nav navbar navigation topbar")
_NON_ARTICLE_HEADER_WORDS = _BOILERPLATE_WORDS - {"header"} | {"site"}

_TAG_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?", re.IGNORECASE) for name in _SKIPPED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+\d*|[A-Z]+\d*")
# State and topic classes, and serial numbers in class names, are stripped: they vary within a site.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![^\s_-])(?:has|is|no|with|tag|category)[-_]\S*"
)
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d+\b|\d{3,}")


class Element(NamedTuple):
    """A parsed start tag: normalized selector (``step``), raw classes (``written``) and hints."""

    tag: str
    step: str
    written: str
    is_hidden: bool
    is_header: bool
    is_masthead: bool
    is_home_link: bool
    is_boilerplate: bool
    names_article: bool
    bonus: float


def tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each tag."""
    position = 0
    while match := _TAG_PATTERN.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _SKIPPED_TAGS and not slash and not attributes.endswith("/"):
            end_match = _END_TAG_PATTERNS[tag].search(html, position)
            position = end_match.end() if end_match else len(html)
        yield text, bool(slash) or not tag or tag in _SKIPPED_TAGS, tag, attributes
    yield html[position:], True, "", ""


@lru_cache(maxsize=1024)
def parse_element(tag: str, attributes: str) -> Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = _MODIFIER_CLASS_PATTERN.sub("", attrs.get("class", ""))
    element_id = attrs.get("id", "")
    hints = (
        f"{classes} {element_id} {attrs.get('role', '')} {attrs.get('itemprop', '')}"
    )
    # Heading and anchor ids are usually generated from their text, so they are not used as hints.
    words = {
        word.lower()
        for word in _WORD_PATTERN.findall(hints if tag in CONTAINER_TAGS else classes)
    }
    normalized_classes = sorted(set(_SERIAL_NUMBER_PATTERN.sub("", classes).split()))
    suffix = (
        "".join(f".{class_name}" for class_name in normalized_classes)
        or element_id
        and f"#{_SERIAL_NUMBER_PATTERN.sub('', element_id)}"
    )
    return Element(
        tag=tag,
        step=tag + suffix,
        written=attrs.get("class", ""),
        is_hidden=(
            tag in _CONTROL_TAGS
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        ),
        is_header=(tag == "header" or "header" in words)
        and not words & _NON_ARTICLE_HEADER_WORDS,
        is_masthead=bool(words & _MASTHEAD_WORDS),
        is_home_link=attrs.get("href") == "/" or attrs.get("rel") == "home",
        is_boilerplate=tag in BOILERPLATE_TAGS
        or tag == "form"
        or bool(words & _BOILERPLATE_WORDS),
        names_article=bool(words & _ARTICLE_WORDS),
        bonus=(
            2.0
            if tag == "article"
            else 1.5 if tag == "main" or words & _CONTENT_WORDS else 1.0
        ),
    )
