"""Parse HTML into lines with text and tag counts, using the standard library's event-based parser.

Pages are often minified, so a line is a block as a browser would render it. No DOM tree is built.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that hold a single text block, and containers that group those blocks.
_TEXT_BLOCK_TAGS = HEADING_TAGS.union(
    "address blockquote caption dd dl dt figcaption figure hr li ol p pre table tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div footer form header main menu nav section".split()
)
_SEPARATOR_TAGS = frozenset("br td th".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Elements whose text is not rendered as prose, and boilerplate elements around the main content.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# A class such as "has-sidebar" describes the page layout, not the element itself.
_LAYOUT_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_CHARS_PER_CHUNK = 1 << 16


class ContainerSignature(NamedTuple):
    """The tag, classes and depth shared by containers that serve the same purpose in a page template."""

    tag: str = "body"
    classes: str | None = None
    depth: int = 0


class Line(NamedTuple):
    """A text block extracted from a page.

    Attributes:
        text: Text with character references decoded and whitespace collapsed to single spaces.
        tags: Number of tags in this line and between it and the previous line.
        link_share: Fraction of the text that is inside links (link density).
        element: Tag name of the enclosing block element.
        containers: Ids of the enclosing container and its parent container; 0 is the body.
        frame: Id of the nearest enclosing element marked up as boilerplate, such as a menu, ad, comment
            or form; 0 if there is none.
        article: Id of the nearest enclosing ``article`` or ``main`` element; 0 if there is none.
        kind: Signature of the enclosing container.
        shared_depth: Number of containers that enclose both this line and the previous line.
    """

    text: str
    tags: int
    link_share: float
    element: str
    containers: tuple[int, int]
    frame: int
    article: int
    kind: ContainerSignature
    shared_depth: int


class _Scope(NamedTuple):
    """An open element and the state inherited by its descendants."""

    tag: str = ""
    element: str = "body"
    containers: tuple[int, int] = (0, 0)
    kind: ContainerSignature = ContainerSignature()
    frame: int = 0
    form: int = 0
    article: int = 0
    in_link: bool = False
    unshown: bool = False


def parse_lines(html: str) -> list[Line]:
    """Return the non-empty lines of a page. Unclosed elements and unmatched end tags are tolerated."""
    parser = _LineParser()
    # Browsers treat a marked section as a comment, but some parser versions reject unknown ones.
    html = html.replace("<![", "<! [")
    for start in range(0, len(html), _CHARS_PER_CHUNK):
        parser.feed(html[start : start + _CHARS_PER_CHUNK])
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._scopes, self._open = [_Scope()], Counter()
        self._parts: list[str] = []
        self._tags = self._link_chars = self._elements = self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS
        if is_block and not self._scopes[-1].unshown:
            self._end_line()
        if is_block and self._scopes[-1].element == "p":
            self._leave("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self._scopes[-1].tag,
            self._scopes[-1].element,
        ):
            self._leave(tag)
        if tag in _SEPARATOR_TAGS:
            self._parts.append(" ")
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._scopes.append(self._scope_of(tag, dict(attrs), is_block))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open[tag]:
            if (tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS) and not self._scopes[
                -1
            ].unshown:
                self._end_line()
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not scope.unshown:
            self._parts.append(data)
            if scope.in_link:
                self._link_chars += len(" ".join(data.split()))

    def close(self) -> None:
        super().close()
        self._end_line()

    def _scope_of(
        self, tag: str, attributes: dict[str, str | None], is_block: bool
    ) -> _Scope:
        parent = self._scopes[-1]
        # Per the HTML standard, a nested article is a comment on the outer article.
        is_boilerplate = _is_boilerplate(tag, attributes, bool(parent.article)) or (
            tag == "article" and self._open[tag] > 0
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_article = tag in ("article", "main") or attributes.get("role") == "main"
        self._elements += 1
        containers = parent.containers
        signature = parent.kind
        if is_article or (tag in _CONTAINER_TAGS and tag not in ("body", "header")):
            containers = (self._elements, containers[0])
            signature = ContainerSignature(
                tag, attributes.get("class"), signature.depth + 1
            )
        boilerplate_id = self._elements if is_boilerplate else parent.frame
        form_id = self._elements if tag == "form" else parent.form
        return _Scope(
            tag,
            tag if is_block else parent.element,
            containers,
            signature,
            0 if tag == "main" else boilerplate_id,
            # Some frameworks wrap the whole page in one form.
            0 if is_article else form_id,
            containers[0] if is_article else parent.article,
            parent.in_link or (tag == "a" and "href" in attributes),
            parent.unshown
            or is_hidden
            or tag in _NON_TEXT_TAGS
            or (is_boilerplate and not is_block),
        )

    def _leave(self, tag: str) -> None:
        while self._open[tag]:
            current = self._scopes[-1]
            parent = self._scopes[-2]
            if (current.element, current.containers) != (
                parent.element,
                parent.containers,
            ) and not current.unshown:
                self._end_line()
            self._open[self._scopes.pop().tag] -= 1
            self._shared_depth = min(self._shared_depth, parent.kind.depth)
            if current.tag == tag:
                return

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        scope = self._scopes[-1]
        if text:
            scope_fields = (
                scope.element,
                scope.containers,
                max(scope.frame, scope.form),
                scope.article,
                scope.kind,
            )
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    self._link_chars / len(text),
                    *scope_fields,
                    self._shared_depth,
                )
            )
            self._tags, self._shared_depth = 0, scope.kind.depth
        self._parts, self._link_chars = [], 0


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> bool:
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    non_layout_names = " ".join(
        name for name in names if not name.startswith(_LAYOUT_PREFIXES)
    )
    parts = {part.lower() for part in _NAME_PART_PATTERN.findall(non_layout_names)}
    is_page_header = "header" in parts and not in_article
    return (
        is_page_header
        or attributes.get("role") in _BOILERPLATE_ROLES
        or not _BOILERPLATE_NAMES.isdisjoint(parts)
    )
