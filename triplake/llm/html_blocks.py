"""Split an HTML page into text blocks, each linked to its node in the element tree.

Malformed markup is common on the web. Unclosed elements are closed with their parent, unmatched
end tags are ignored, and parsing time is linear in the length of the page.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects very long integer strings, and a nine-digit character reference is already invalid.
_LONG_REFERENCE = re.compile(r"&#0*(\d{1,9})\d*")

# HTML elements grouped by how they are parsed.
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_BLOCK_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = {"blockquote", "p", "pre"}
# Open elements that each start tag implicitly closes. Any block tag also closes an open `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that usually indicate boilerplate or main content.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies dialog discussion disqus footer gdpr header login masthead menu menubar modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
_CONTENT_WORDS = set("article articlebody content entry main post story".split())
# Classes such as `has-sidebar` or `tag-social` are modifiers and do not identify the element's role.
_MODIFIER_WORDS = set("category has is no tag with without".split())


class Role(IntEnum):
    """An element's role inferred from markup, ordered from least to most likely main content."""

    BOILERPLATE = 0
    UNMARKED = 1
    CONTENT = 2
    ARTICLE = 3


@dataclass(eq=False, slots=True)
class Element:
    """A node in the element tree.

    `size` counts the non-link characters in its subtree; `holder` is the nearest enclosing block.
    """

    tag: str
    parent: "Element | None" = None
    holder: "Element | None" = None
    depth: int = 0
    role: Role = Role.UNMARKED
    is_header: bool = False
    hidden: bool = False
    linked: bool = False
    holds_main: bool = False
    size: int = 0


@dataclass(slots=True)
class Block:
    """Whitespace-normalised text with its enclosing block `element` and its link density."""

    text: str
    element: Element
    link_share: float


def text_blocks(html: str) -> list[Block]:
    """Return a page's visible, non-empty text blocks in order, with character references decoded.

    A block ends at a block element boundary or a line break (`<br>`).
    """
    page = _Page()
    pos = 0
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            page.add_text(html[pos : markup.start()])
        (is_end_tag, name, attributes), pos = markup.groups(), markup.end()
        if name is None:
            continue
        tag = name.lower()
        if is_end_tag:
            page.close(tag)
        elif tag not in _RAW_TEXT_ENDS:
            page.open(tag, attributes)
        elif not attributes.endswith("/"):
            pos = _RAW_TEXT_ENDS[tag].search(html, pos).end()
    page.add_text(html[pos:])
    page.end_block()
    _propagate_roles(page.elements)
    return page.blocks


class _Page:
    """Parser state holding the elements and blocks parsed so far."""

    def __init__(self):
        root = Element("")
        root.holder = root
        self.elements, self.blocks = [root], []
        self._current, self._open = root, Counter()
        self._pieces, self._linked = [], 0

    def add_text(self, text: str) -> None:
        if not self._current.hidden:
            text = unescape(
                _LONG_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
            )
            self._pieces.append(text)
            self._linked += len(" ".join(text.split())) if self._current.linked else 0

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, self._current.holder, self._linked / len(text))
            )
            self._current.holder.size += len(text) - self._linked
        self._pieces, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (unclosed := self._current.holder.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.close(unclosed)
        elif tag == "a" == self._current.tag:
            self.close(tag)
        elif tag == "br":
            self.end_block()
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return

        parent = self._current
        element = Element(
            tag, parent, parent.holder, parent.depth + (tag in _BLOCK_TAGS)
        )
        element.linked, element.hidden = (
            parent.linked,
            parent.hidden or tag in _SKIPPED_TAGS,
        )
        _classify_element(element, attributes)
        # Outside prose, treat an inline element with a role as a block, as CSS would likely style it.
        in_prose = parent.holder.tag in PARAGRAPH_TAGS | HEADING_TAGS
        if tag in _BLOCK_TAGS or (element.role != Role.UNMARKED and not in_prose):
            self.end_block()
            element.holder = element
        self.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if not self._open[tag]:
            return
        while True:
            if self._current.holder is self._current:
                self.end_block()
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                return


def _classify_element(element: Element, attributes: str) -> None:
    """Set the element's role and flags from its own tag and `attributes`."""
    tag, words = element.tag, set()
    if attributes:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        element.linked |= tag == "a" and "href" in attrs
        if tag not in ("html", "body") and attrs.keys() != {"href"}:
            if "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", "")):
                element.hidden = True
            # Ignore heading ids: they tend to repeat the title, which can contain any words.
            hint_keys = ("class", "role", "itemprop") + (
                () if tag in HEADING_TAGS else ("id",)
            )
            for name in " ".join(attrs.get(key, "") for key in hint_keys).split():
                parts = [part.lower() for part in _NAME_PART.findall(name)]
                words.update(parts if _MODIFIER_WORDS.isdisjoint(parts) else ())

    element.is_header = tag == "header" or words & _BOILERPLATE_WORDS == {"header"}
    element.holds_main = tag in ("main", "h1") or "main" in words
    if tag != "main" and (tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS):
        element.role = Role.BOILERPLATE
    elif tag == "article":
        element.role = Role.ARTICLE
    elif tag == "main" or words & _CONTENT_WORDS:
        element.role = Role.CONTENT


def _propagate_roles(elements: list[Element]) -> None:
    """Propagate roles down the tree. Boilerplate takes precedence unless it is just a page wrapper.

    If there are multiple articles, the main one is the one with the headline, or else the longest.
    """
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        element.parent.holds_main |= element.holds_main
    for element in elements[1:]:
        parent = element.parent
        can_be_wrapper = element.tag not in _BOILERPLATE_TAGS or element.tag == "form"
        wraps_page = element.holds_main and 2 * element.size > elements[0].size
        if can_be_wrapper and wraps_page and not element.is_header:
            element.role = max(element.role, Role.UNMARKED)
        # A header inside an article contains its headline, so it inherits the parent's role.
        if element.is_header and parent.role >= Role.CONTENT:
            element.role = parent.role
        if Role.BOILERPLATE in (element.role, parent.role):
            element.role = Role.BOILERPLATE
        else:
            element.role = max(element.role, parent.role)

    article_elements = [element for element in elements if element.role == Role.ARTICLE]
    articles = [
        element for element in article_elements if element.parent.role != Role.ARTICLE
    ]
    main_article = max(
        articles, key=lambda article: (article.holds_main, article.size), default=None
    )
    for element in article_elements:
        if element is not main_article and element.parent.role != Role.ARTICLE:
            element.role = element.parent.role
