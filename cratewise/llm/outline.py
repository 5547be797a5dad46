"""Parse an HTML page into a tree of layout elements and a list of text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import pairwise

# HTML tags, grouped by their effect on text and layout.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center dialog div dl fieldset footer form header main menu nav ol section table td ul".split()
)
TEXT_BLOCK_TAGS = frozenset(
    """address blockquote caption dd details dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li p pre summary th
    tr""".split()
)
BLOCK_BOUNDARY_TAGS = CONTAINER_TAGS | TEXT_BLOCK_TAGS | {"br", "hr"}
# Elements whose end tag may be missing: start tag -> (tags it implicitly closes, tags that limit the scope).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# Tags, ARIA roles and id or class keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply search
    share sharing sidebar social sponsor sponsored subscribe topbar widget""".split()
)
# A keyword after one of these, as in "has-sidebar" or "tag-social", does not identify the element's role.
QUALIFIER_KEYWORDS = frozenset("category has no tag with without".split())
# A header combined with one of these, as in "post-header", is part of the article.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
LANDMARKS = frozenset({"article", "main"})

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass
class LayoutElement:
    """A node in the page's layout tree. ``label`` is its tag followed by the tokens of its role, classes and id.

    Siblings with the same label share ``twin``, the index of the first one. ``ordinal`` distinguishes them where
    position affects layout; it is 0 for paragraphs and elements inside an article. ``style`` lists the child labels
    and the tags of the element's own text blocks. ``headline`` is true if the element's own text includes an ``h1``.
    """

    label: str
    parent: int
    twin: int
    ordinal: int
    frame: bool = False
    landmark: bool = False
    headline: bool = False
    chars: int = 0
    link_chars: int = 0
    style: list[str] = field(default_factory=list)


@dataclass
class _OpenElement:
    """An unclosed element on the parser stack, with the state its content inherits."""

    tag: str
    branch: int
    unread: bool = False
    in_article: bool = False
    owns_headers: bool = False


class PageOutline(HTMLParser):
    """A page's layout elements (``branches``, parents first) and ``blocks`` of (element index, text) in page order.

    Plain paragraphs, headings and list items belong to the enclosing layout element, as do unnamed containers inside
    an ``article``. The parser tolerates arbitrarily malformed markup.
    """

    def __init__(self, html: str):
        super().__init__()
        self.branches = [LayoutElement("page", parent=-1, twin=0, ordinal=0)]
        self.blocks: list[tuple[int, str]] = []
        self._stack = [_OpenElement("", 0)]
        self._depths: dict[str, list[int]] = {}
        self._siblings: Counter[int] = Counter()
        self._twins: dict[tuple[int, str], int] = {}
        self._text: list[str] = []
        self.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
        self.close()
        self._end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_BOUNDARY_TAGS:
            self._end_block()
            if tag != "br":
                self._close_from(self._depth("p"))
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags), default=0) for tags in IMPLIED_END_TAGS[tag]
            )
            self._close_from(close_depth if close_depth > scope_depth else 0)
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return

        parent = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        element = _OpenElement(
            tag,
            parent.branch,
            parent.unread or tag in SKIPPED_TAGS,
            parent.in_article,
            parent.owns_headers,
        )
        if attributes and (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        ):
            element.unread = True
        if tag in BLOCK_BOUNDARY_TAGS and not element.unread:
            self._enter_block(element, attributes)
        self._depths.setdefault(tag, []).append(len(self._stack))
        self._stack.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_BOUNDARY_TAGS:
            self._end_block()
        self._close_from(self._depth(tag))

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unread:
            self._text.append(data)
            if self._depth("a") and not self._depth("h1"):
                self.branches[self._stack[-1].branch].link_chars += len(
                    " ".join(data.split())
                )

    def _enter_block(self, element: _OpenElement, attributes: dict[str, str]) -> None:
        tag, parent = element.tag, element.branch
        # Ignore heading and paragraph ids: they are anchors derived from the text and carry no layout information.
        names = f"{attributes.get('role', '')} {attributes.get('class', '')} {attributes.get('id', '') if tag in CONTAINER_TAGS else ''}"
        tokens = (
            [token.lower() for token in _NAME_WORD_PATTERN.findall(names)]
            if attributes
            else []
        )
        keywords = {
            token
            for previous, token in pairwise(["", *tokens])
            if previous not in QUALIFIER_KEYWORDS
        }
        is_landmark = tag in LANDMARKS or attributes.get("role") in LANDMARKS
        element.owns_headers |= is_landmark or bool(keywords & ARTICLE_KEYWORDS)
        markers = BOILERPLATE_KEYWORDS & keywords | BOILERPLATE_TAGS & {tag}
        is_boilerplate = bool(markers - {"header"} if element.owns_headers else markers)
        is_layout_container = tag in CONTAINER_TAGS and not element.in_article
        if is_boilerplate or is_landmark or tokens or is_layout_container:
            label = " ".join([tag, *tokens])
            element.branch = len(self.branches)
            first_index = self._twins.setdefault((parent, label), element.branch)
            self.branches.append(
                LayoutElement(
                    label,
                    parent,
                    first_index,
                    self._siblings[first_index],
                    is_boilerplate,
                    is_landmark,
                )
            )
            self.branches[parent].style.append(label)
            self._siblings[first_index] += is_layout_container
        else:
            self.branches[parent].style.append(tag)
        element.in_article |= tag == "article"

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while depth and len(self._stack) > depth:
            if self._stack[-1].tag in BLOCK_BOUNDARY_TAGS:
                self._end_block()
            self._depths[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                index = self._stack[-1].branch
                self.blocks.append((index, text))
                self.branches[index].chars += len(text)
                self.branches[index].headline |= self._depth("h1") > 0
            self._text.clear()
