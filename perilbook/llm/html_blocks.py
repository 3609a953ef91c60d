"""Parse HTML into visible text blocks annotated with their markup context."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by layout role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    """audio button canvas datalist iframe noscript object option script select style svg template textarea
    title video""".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section td".split()
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags and role, id and class keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = set("aside dialog footer menu nav search".split())
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer
    gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply share sharing side sidebar signup skip social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_CONTENT_KEYWORDS = set("article articlebody content entry main post story".split())

# Classes with these prefixes describe an element's features or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element and the state it inherits from its ancestors.

    ``container`` is the nearest element that groups blocks, and ``article`` is the outermost ``<article>``.
    ``main`` is true within an element marked as main content, and ``furniture`` flags boilerplate.
    """

    tag: str
    parent: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None
    block_tag: str = ""
    main: bool = False
    furniture: bool = False
    header: bool = False
    form: bool = False
    link: bool = False
    unseen: bool = False


@dataclass
class Block:
    """A run of text between block boundaries, with whitespace collapsed."""

    text: str
    link_share: float
    element: Element

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.element.block_tag in _HEADING_TAGS

    @property
    def is_furniture(self) -> bool:
        """Whether the markup identifies the block as boilerplate (menu, ad, form, comment, header, etc.)."""
        element = self.element
        is_main_heading = element.main and self.is_heading
        return (
            element.furniture or element.form or element.header and not is_main_heading
        )


def extract_text_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, handling unclosed and unmatched tags roughly as a browser would."""
    parser = _BlockParser()
    # HTMLParser raises on overlong numeric character references, and on some marked sections that browsers
    # treat as comments.
    html = _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    parser.feed(html.removeprefix("\ufeff").replace("<![", "<!-["))
    # Flush trailing text and drop any incomplete tag, which ``close`` would retry in quadratic time.
    parser.feed("<br>")
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._current = self._holder = Element("")
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block_tag, ()):
                self._close(self._current.block_tag)
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _VOID_TAGS:
            self._current = _create_child_element(self._current, tag, dict(attrs))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._current
        if element.unseen:
            return
        if element.furniture != self._holder.furniture:
            self.end_block()
        self._holder = element
        self._pieces.append(data)
        if element.link:
            self._linked += len("".join(data.split()))

    def end_block(self) -> None:
        """Flush the buffered text, emitting a block unless it is blank."""
        if self._pieces:
            if words := "".join(self._pieces).split():
                text = " ".join(words)
                self.blocks.append(
                    Block(
                        text, self._linked / (len(text) - len(words) + 1), self._holder
                    )
                )
            self._pieces, self._linked = [], 0

    def _close(self, tag: str) -> None:
        while True:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str | None]
) -> Element:
    element = Element(**vars(parent))
    element.tag, element.parent = tag, parent
    element.link |= tag == "a" and "href" in attributes
    element.unseen |= tag in _NON_TEXT_TAGS
    tokens = set()
    if attributes and tag not in ("html", "body"):
        element.unseen |= "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        # Skip code blocks, whose classes are for syntax highlighting, and headings, whose ids repeat their text.
        if parent.block_tag != "pre" and tag not in _HEADING_TAGS:
            tokens = {
                token.lower()
                for token in _NAME_TOKEN_PATTERN.findall(
                    _MODIFIER_CLASS_PATTERN.sub("", attr_text)
                )
            }
    element.furniture |= tag in _BOILERPLATE_TAGS or not tokens.isdisjoint(
        _BOILERPLATE_KEYWORDS
    )
    if tag not in _BLOCK_TAGS:
        return element

    element.block_tag = tag
    element.container = element if tag in _CONTAINER_TAGS else parent.container
    element.article = parent.article or (element if tag == "article" else None)
    element.header |= tag == "header" or "header" in tokens
    element.form |= tag == "form"
    # Reset inherited flags: some sites wrap the whole page in a form, or in an element named after its sidebar.
    if tag in ("article", "main") or not tokens.isdisjoint(_CONTENT_KEYWORDS):
        element.main, element.form = True, tag == "form"
    if tag == "main" or attributes.get("role") == "main":
        element.furniture = element.header = False
    return element
