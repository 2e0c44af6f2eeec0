"""Parse HTML, including malformed markup, into a tree of block elements and their text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Block-level elements, void elements, and elements whose content is ignored.
_BLOCK_TAGS = set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table td th tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open tags it implicitly closes and the ancestor tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad adbox ads adsbygoogle adslot advert advertisement advertising adverts aside banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookiebar cookies copyright disqus foot footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond responses share side sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
# Names with these words describe an element's features or topic, not its role (e.g. "has-sidebar").
_QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element whose ``parent`` is its nearest block-level ancestor."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    furniture: bool = False
    unseen: bool = False


@dataclass(slots=True)
class Block:
    """A run of text directly inside a block element, with whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


@dataclass(slots=True)
class Page:
    """A page's block elements (parents first) and text blocks, both in document order."""

    elements: list[Element]
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse a full HTML page, decoding its character references."""
    parser = _BlockParser()
    # HTMLParser may reject "<![", which opens a comment, and very long numeric references.
    parser.feed(re.sub(r"&#\d{100,}", "&#xFFFD", html).replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.page


class _BlockParser(HTMLParser):
    """Tracks open block elements and the innermost block's inline elements on separate stacks."""

    def __init__(self) -> None:
        super().__init__()
        self.page = Page([Element("body")])
        self._open = [self.page.elements[0]]
        self._open_tags = Counter()
        self._inline: list[Element] = []
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._inside_unseen_tag():
            self._end_implied(tag)
            if tag not in _VOID_TAGS:
                self.page.elements.append(self._enter(self._open, tag, dict(attrs)))
        elif tag == "br":
            self._store_text()
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            element = self._enter(self._inline, tag, dict(attrs))
            element.unseen |= element.furniture and not self._in("pre", "code")

    def handle_endtag(self, tag: str) -> None:
        if not self._in(tag):
            return
        if tag not in _BLOCK_TAGS or any(
            element.tag == tag for element in self._inline
        ):
            self._leave(self._inline, tag)
        else:
            self.end_block()
            self._leave(self._open, tag)

    def handle_data(self, data: str) -> None:
        if not (self._inline or self._open)[-1].unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in("a") else 0

    def end_block(self) -> None:
        """Flush the buffered text and close any open inline elements."""
        self._store_text()
        self._leave(self._inline, None)

    def _store_text(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.page.blocks.append(
                Block(self._open[-1], text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _enter(
        self, stack: list[Element], tag: str, attrs: dict[str, str | None]
    ) -> Element:
        style = (attrs.get("style") or "").replace(" ", "").lower()
        is_hidden = tag in _IGNORED_TAGS or "hidden" in attrs or "display:none" in style
        names = " ".join(
            attrs.get(attr) or "" for attr in ("class", "id", "role")
        ).split()
        markers = {tag} & _BOILERPLATE_TAGS | {
            word for name in names for word in _boilerplate_markers(name)
        }
        if self._in("article", "main"):
            markers.discard("header")
        is_user_comment = tag == "article" and self._in("article")
        element = Element(
            tag,
            self._open[-1],
            re.sub(r"\d+", "", attrs.get("class") or ""),
            furniture=bool(markers) or is_user_comment,
            unseen=is_hidden or (self._inline or self._open)[-1].unseen,
        )
        stack.append(element)
        self._open_tags[tag] += 1
        return element

    def _leave(self, stack: list[Element], tag: str | None) -> None:
        while stack:
            closed_tag = stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _end_implied(self, tag: str) -> None:
        self.end_block()
        if re.fullmatch(r"p|h\d", self._open[-1].tag):
            self._leave(self._open, self._open[-1].tag)
        tags_to_close, scope = _IMPLIED_END_TAGS.get(tag, (set(), set()))
        if self._in(*tags_to_close):
            nearest = next(
                e.tag for e in reversed(self._open) if e.tag in tags_to_close | scope
            )
            if nearest in tags_to_close:
                self._leave(self._open, nearest)

    def _in(self, *tags: str) -> bool:
        return any(self._open_tags[tag] for tag in tags)

    def _inside_unseen_tag(self) -> bool:
        return bool(self._inline) and self._inline[-1].unseen


def _boilerplate_markers(name: str) -> set[str]:
    words = set(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", name)))
    return set() if words & _QUALIFIERS else words & _BOILERPLATE_WORDS
