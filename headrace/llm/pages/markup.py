"""Parse an HTML page into a token sequence: start and end tags of block elements, and the text blocks between them.

Each token hashes its content together with its path from the root, so the same tag or text under two different paths
produces two different tokens. Text tokens are negative. Unclosed elements are closed automatically, and malformed
markup never raises an error.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section select summary table tbody td
    tfoot th thead tr ul audio canvas object svg template video""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tags and class/id/role keywords that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe
    toolbar widget""".split()
)
# Names starting with one of these words describe the element's state or topic (e.g. "has-sidebar"), not its purpose.
_QUALIFIER_WORDS = frozenset("category has is no tag with without".split())

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
_PHRASING_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `role` is the hash of its path from the root, and `is_furniture` flags boilerplate.

    `standing` is the content level: 2 inside an element marked as an article, 1 elsewhere inside an element marked as
    the main content, and 0 otherwise.
    """

    tag: str
    role: int
    parent: Element | None = None
    is_furniture: bool = False
    standing: int = 0
    is_inline: bool = False


@dataclass(slots=True)
class TextBlock:
    """A block of text. `place` is its index in the token list, and `linked` is the number of characters inside links."""

    place: int
    content: str
    linked: int
    element: Element


@dataclass
class Page:
    tokens: list[int] = field(default_factory=list)
    texts: list[TextBlock] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    parser, pos = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > pos:
            parser.add_text(html[pos : match.start()])
        pos = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(html[pos:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._current = Element("", 0)
        self._page = Page(elements=[self._current])
        self._open_tags: dict[str, int] = {}
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False

    def add_text(self, text: str) -> None:
        if not self._current.is_inline:
            self._parts.append(unescape(text))
            self._linked += self._in_link and len(self._parts[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or attributes.endswith("/") and tag == "svg":
            if tag == "hr":
                self._end_text()
            self._parts.append(" " if tag == "br" else "")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _BLOCK_TAGS and tag not in _PHRASING_TAGS:
            self.end("p", may_be_stray=False)
            while self._current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close()
            self._open(
                tag,
                *_classify_element(tag, attributes),
                is_inline=self._current.is_inline,
            )
        elif (
            tag in _PHRASING_TAGS
            or self._open_tags.get(tag)
            or attributes
            and _classify_element(tag, attributes)[1]
        ):
            self._open(tag, "", True, 0, is_inline=True)

    def end(self, tag: str, may_be_stray: bool = True) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags.get(tag):
            while self._close() != tag:
                pass
        elif tag == "p" and may_be_stray:
            self._end_text()

    def finish(self) -> Page:
        while self._current.parent:
            self._close()
        self._end_text()
        return self._page

    def _open(
        self,
        tag: str,
        name: str,
        is_boilerplate: bool,
        content_level: int,
        is_inline: bool,
    ) -> None:
        parent = self._current
        path_hash = xxh64_intdigest(f"{tag}.{name}".encode(), parent.role) >> 1
        is_boilerplate = (
            is_boilerplate
            or parent.is_furniture
            or tag == "header"
            and not parent.standing
        )
        if not is_inline:
            self._end_text()
            self._page.tokens.append(path_hash)
        self._current = Element(
            tag,
            path_hash,
            parent,
            is_boilerplate,
            max(content_level, parent.standing),
            is_inline,
        )
        self._page.elements.append(self._current)
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def _close(self) -> str:
        element = self._current
        if not element.is_inline:
            self._end_text()
            self._page.tokens.append(element.role ^ 1)
            self._in_link = False
        self._current = element.parent
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_text(self) -> None:
        if not self._parts:
            return
        if content := " ".join("".join(self._parts).split()):
            self._page.texts.append(
                TextBlock(len(self._page.tokens), content, self._linked, self._current)
            )
            self._page.tokens.append(
                ~(xxh64_intdigest(content.encode(), self._current.role) >> 1)
            )
        self._parts, self._linked = [], 0


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, int]:
    """Return the element's normalised name (digits removed), whether it is marked as boilerplate, and its content level."""
    content_level = {"main": 1, "article": 2}.get(tag, 0)
    if not attributes or tag in ("html", "head", "body"):
        return "", tag in _BOILERPLATE_TAGS, content_level
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    name_words = [
        words
        for name in names
        if (words := [word.lower() for word in _NAME_WORD_PATTERN.findall(name)])
    ]
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    has_keyword = any(
        words[0] not in _QUALIFIER_WORDS and not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        for words in name_words
    )
    content_level = max(
        content_level,
        attrs.get("role") == "main",
        2 * (attrs.get("itemprop") == "articleBody"),
    )
    return (
        "-".join(name_words[0]) if name_words else "",
        bool(tag in _BOILERPLATE_TAGS or is_hidden or has_keyword),
        content_level,
    )
